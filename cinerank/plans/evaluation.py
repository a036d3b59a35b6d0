"""Evaluation jobs scored by the item-mean baseline.

The baseline predicts a movie's mean training rating and is unscorable (NaN)
when the row's user or movie has no training row, exactly as a factor model
is.  It is deterministic, so these jobs check the evaluation machinery
(splits, cold-start policies, metrics, rankings) to the last digit; the same
operators serve ALS predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import evaluation, metrics, published_lists, ranking, splits
from cinerank.operators.predictors import MeanPredictor, leave_part_out_item_mean
from cinerank.sources import tables, uploads

SEED = 42
TRAIN_PCT = 80


def valid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.ratings_columns(tables.valid_ratings(tables.ratings(spark, base_dir)))


def split_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return splits.holdout_split(valid_rows(spark, base_dir), TRAIN_PCT, SEED)


def scored_test_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows of the 80:20 split with the item-mean prediction (NaN when unscorable)."""
    scored = leave_part_out_item_mean(split_rows(spark, base_dir), [], "is_train")
    return scored.where(~F.col("is_train")).drop("is_train")


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """mse, rmse, mae, r2 and explained variance over scorable test rows."""
    return metrics.regression_metrics_long(scored_test_rows(spark, base_dir))


def cold_start_drop_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE over scorable rows, with scored and dropped counts."""
    return metrics.rmse_dropping_cold(scored_test_rows(spark, base_dir)).select("rmse", "n_scored", "n_dropped")


def cold_start_fill_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE after filling unscorable predictions with the mean of all valid ratings."""
    fill = valid_rows(spark, base_dir).agg(F.avg("rating")).first()[0]
    return metrics.rmse_filling_cold(scored_test_rows(spark, base_dir), fill if fill is not None else float("nan"))


def cold_start_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows whose user, movie or both never occur among training rows."""
    rows = split_rows(spark, base_dir)
    train = rows.where(F.col("is_train"))
    users = train.select("userId").distinct().withColumn("_ku", F.lit(True))
    items = train.select("movieId").distinct().withColumn("_ki", F.lit(True))
    flagged = rows.join(users, "userId", "left").join(items, "movieId", "left")
    test = ~F.col("is_train")
    cu, cm = test & F.col("_ku").isNull(), test & F.col("_ki").isNull()
    return flagged.agg(
        F.count(F.when(F.col("is_train"), 1)).alias("n_train"),
        F.count(F.when(test, 1)).alias("n_test"),
        F.count(F.when(cu, 1)).alias("n_cold_user"),
        F.count(F.when(cm, 1)).alias("n_cold_movie"),
        F.count(F.when(cu & cm, 1)).alias("n_cold_both"),
        F.count(F.when(cu | cm, 1)).alias("n_unscorable"),
    )


def baseline_predictors_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE of the global, user and movie mean predictors fitted on training rows."""
    rows = split_rows(spark, base_dir)
    train = rows.where(F.col("is_train")).drop("is_train")
    test = rows.where(~F.col("is_train")).drop("is_train")
    out = None
    for name, kind in (("global", "global"), ("user", "user"), ("movie", "item")):
        model = MeanPredictor(kind, require_both=False).fit(train)
        summary = metrics.rmse_dropping_cold(model.transform(test)).select(
            F.lit(name).alias("predictor"), "rmse", "n_scored", "n_test"
        )
        out = summary if out is None else out.unionByName(summary)
    return out


def repeated_holdout(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Per-round and mean test RMSE over k fresh 3:1 splits."""
    return evaluation.repeated_holdout_item_mean(valid_rows(spark, base_dir), k)


def kfold_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-fold and mean RMSE for 4-fold and 10-fold cross-validation, all in one pass."""
    return evaluation.kfold_item_mean(valid_rows(spark, base_dir), [4, 10], SEED)


def predictions_with_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorable test rows joined to the catalog's title and genres."""
    scored = scored_test_rows(spark, base_dir).where(metrics.is_scorable("prediction"))
    cat = tables.catalog(spark, base_dir).select("movieId", "title", "genres")
    return scored.join(cat, "movieId", "inner").select(
        "userId", "movieId", "rating", "prediction", "title", "genres"
    )


def dcg_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """DCG and ideal DCG of each user's scorable test rows."""
    return ranking.dcg_per_user(scored_test_rows(spark, base_dir))


def ndcg_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user NDCG with unscorable rows dropped, and as an unfiltered sort ranks them."""
    return ranking.ndcg_per_user(scored_test_rows(spark, base_dir))


def ndcg_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, max and min per-user NDCG."""
    return ranking.ndcg_summary(ranking.ndcg_per_user(scored_test_rows(spark, base_dir)))


def ndcg_at_k(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per-user NDCG@k and its mean over users."""
    return ranking.ndcg_at_k(scored_test_rows(spark, base_dir), k)


def ranked_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorable test rows with their predicted and ideal positions."""
    ranked = ranking.ranked_predictions(scored_test_rows(spark, base_dir))
    return ranked.select("userId", "movieId", "rating", "prediction", "predicted_rank", "ideal_rank")


def recommendations_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users whose published top ten changed between the two latest runs, to check a release."""
    return published_lists.list_changes(tables.load_table(spark, base_dir, "recommendation_lists"))


def recommendation_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many published recommendations users went on to rate and to like, by uploaded ratings."""
    rated = uploads.accepted_rating_lines(tables.rating_files(spark, base_dir))
    return published_lists.list_outcomes(tables.load_table(spark, base_dir, "recommendation_lists"), rated)
