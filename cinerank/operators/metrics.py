"""Regression metrics and cold-start policies for scored ratings.

Each metric is one aggregation (partial aggregates per partition, then a
merge), so only one row reaches the driver however large the input.  A NaN
or NULL prediction marks an unscorable row: ``drop`` leaves it out, ``fill``
replaces it with a constant, and ``keep`` lets it poison the metric as
Spark's ``RegressionEvaluator`` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRIC_NAMES = ("mse", "rmse", "mae", "r2", "var")


def is_scorable(prediction: str | Column = "prediction") -> Column:
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return p.isNotNull() & ~F.isnan(p)


def metric_over_scored(name: str, label: Column, prediction: Column) -> Column:
    """The metric ``name`` as an aggregate over rows with a prediction; null without any.  NaN must be null by then."""
    y = F.when(prediction.isNotNull(), label.cast("double"))
    p = prediction.cast("double")
    mse = F.avg((y - p) * (y - p))
    match name:
        case "mse":
            return mse
        case "rmse":
            return F.sqrt(mse)
        case "mae":
            return F.avg(F.abs(y - p))
        case "r2":
            return F.when(F.var_pop(y) > 0, 1 - mse / F.var_pop(y))
        case "var":
            return F.var_pop(p) + F.pow(F.avg(p) - F.avg(y), 2)
    raise ValueError(f"unknown metric {name!r}; choose from {', '.join(METRIC_NAMES)}")


def regression_summary(scored: DataFrame, label: str = "rating", prediction: str = "prediction",
                       group_cols: list[str] | None = None) -> DataFrame:
    """One row (per group) with mse, rmse, mae, r2, var, n_scored and n_cold.

    Metrics cover scorable rows only; n_cold counts the rest.  With no
    scorable row every metric is null rather than an error.
    """
    ok = is_scorable(prediction)
    p = F.when(ok, F.col(prediction))
    return scored.groupBy(*(group_cols or [])).agg(
        *[metric_over_scored(name, F.col(label), p).alias(name) for name in METRIC_NAMES],
        F.count(F.when(ok, 1)).alias("n_scored"), F.count(F.when(~ok, 1)).alias("n_cold"))


def regression_metrics_long(scored: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """The metrics of :func:`regression_summary` as one row per metric name."""
    wide = regression_summary(scored, label, prediction)
    stack = "stack(5, " + ", ".join(f"'{m}', `{m}`" for m in METRIC_NAMES) + ") as (metric, value)"
    return wide.selectExpr(stack, "n_scored", "n_cold")


def rmse_dropping_cold(scored: DataFrame, label: str = "rating", prediction: str = "prediction",
                       group_cols: list[str] | None = None) -> DataFrame:
    """RMSE over scorable rows with n_test (all rows) and n_scored, per group."""
    summary = regression_summary(scored, label, prediction, group_cols)
    return summary.select(
        *(group_cols or []), "rmse", (F.col("n_scored") + F.col("n_cold")).alias("n_test"), "n_scored",
        F.col("n_cold").alias("n_dropped"),
    )


def rmse_keeping_cold(scored: DataFrame, label: str = "rating", prediction: str = "prediction",
                      group_cols: list[str] | None = None) -> DataFrame:
    """RMSE over every row, as ``RegressionEvaluator`` computes it: NaN once any row is unscorable."""
    y = F.col(label).cast("double")
    p = F.coalesce(F.col(prediction).cast("double"), F.lit(float("nan")))
    groups = list(group_cols or [])
    aggs = [
        F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~is_scorable(prediction), 1)).alias("n_cold"),
    ]
    return scored.groupBy(*groups).agg(*aggs) if groups else scored.agg(*aggs)


def fill_cold(scored: DataFrame, fill_value: Column | float, prediction: str = "prediction",
              flag_col: str | None = "is_filled") -> DataFrame:
    """Replace unscorable predictions (and only predictions) with ``fill_value``."""
    value = fill_value if isinstance(fill_value, Column) else F.lit(float(fill_value))
    cold = ~is_scorable(prediction)
    out = scored
    if flag_col:
        out = out.withColumn(flag_col, cold)
    return out.withColumn(prediction, F.when(cold, value.cast("double")).otherwise(F.col(prediction).cast("double")))


def rmse_filling_cold(scored: DataFrame, fill_value: float, label: str = "rating",
                      prediction: str = "prediction") -> DataFrame:
    """RMSE over all rows after filling unscorable predictions with ``fill_value``."""
    filled = fill_cold(scored, fill_value, prediction, "_filled")
    y = F.col(label).cast("double")
    e = y - F.col(prediction)
    return filled.agg(
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.lit(fill_value).cast("double").alias("fill_value"),
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(F.col("_filled"), 1)).alias("n_filled"),
    )
