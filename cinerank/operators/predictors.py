"""Simple rating predictors: global, user and item means.

They serve as the bar a learned model must beat and as deterministic
stand-ins that let evaluation code be checked exactly.  Each has the
``fit(train) -> model`` / ``model.transform(df)`` shape of a Spark ML
estimator, so evaluation code treats them and ALS alike.  An unscorable row
(user or item unseen in training) gets NaN, as ALS does.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.splits import Part, with_part_hashes


def _nan():
    return F.lit(float("nan"))


@dataclass
class MeanModel:
    """Predicts a per-key mean learned from training rows."""

    kind: str
    means: DataFrame | None
    global_mean: float | None
    known_users: DataFrame
    known_items: DataFrame
    userCol: str
    itemCol: str
    predictionCol: str
    require_both: bool

    def transform(self, df: DataFrame) -> DataFrame:
        out = df.join(self.known_users, self.userCol, "left").join(self.known_items, self.itemCol, "left")
        if self.kind == "global":
            out = out.withColumn("_mean", F.lit(self.global_mean).cast("double"))
        else:
            key = self.userCol if self.kind == "user" else self.itemCol
            out = out.join(self.means, key, "left")
        if self.require_both:
            known = F.col("_ku").isNotNull() & F.col("_ki").isNotNull()
        elif self.kind == "user":
            known = F.col("_ku").isNotNull()
        elif self.kind == "item":
            known = F.col("_ki").isNotNull()
        else:
            known = F.lit(True)
        pred = F.when(known & F.col("_mean").isNotNull(), F.col("_mean")).otherwise(_nan())
        return out.select(*df.columns, pred.alias(self.predictionCol))


class MeanPredictor:
    """Estimator for the mean of training ratings, per item, per user or overall.

    ``require_both`` makes a row unscorable unless both its user and its item
    occur in training, which mimics the cold-start behaviour of a factor model.
    """

    def __init__(self, kind: str = "item", userCol: str = "userId", itemCol: str = "movieId",
                 ratingCol: str = "rating", predictionCol: str = "prediction", require_both: bool = True):
        if kind not in ("global", "user", "item"):
            raise ValueError("kind must be 'global', 'user' or 'item'")
        self.kind = kind
        self.userCol, self.itemCol, self.ratingCol = userCol, itemCol, ratingCol
        self.predictionCol = predictionCol
        self.require_both = require_both

    def fit(self, train: DataFrame) -> MeanModel:
        known_users = train.select(self.userCol).distinct().withColumn("_ku", F.lit(True))
        known_items = train.select(self.itemCol).distinct().withColumn("_ki", F.lit(True))
        key = {"user": self.userCol, "item": self.itemCol}.get(self.kind)
        means = global_mean = None
        if key is not None:
            means = train.groupBy(key).agg(F.avg(self.ratingCol).alias("_mean"))
        else:
            # Fitting is eager, as for any Spark estimator: one scalar reaches the driver.
            global_mean = train.agg(F.avg(self.ratingCol)).first()[0]
        return MeanModel(self.kind, means, global_mean, known_users, known_items, self.userCol, self.itemCol,
                         self.predictionCol, self.require_both)


def leave_part_out_item_mean(df: DataFrame, scope_cols: list[str], part_col: str, user: str = "userId",
                             item: str = "movieId", rating: str = "rating",
                             prediction: str = "prediction") -> DataFrame:
    """Score each row by its item's mean rating over the other parts of its scope.

    Rows are grouped into scopes (one evaluation set-up each, for instance one
    fold count) and parts (folds, or train/test).  For a row in part p, the
    training rows are the rows of the same scope outside p; the prediction is
    the item's mean over them, NaN when the user or the item has none.

    One aggregation per (scope, part, key) yields every fold's model at once:
    the statistic without part p is the key's total minus its part-p share.
    Item and user keys are aggregated together (each row contributes one
    entry per key kind), so k folds cost one extra scan, not k fits.
    """
    scope = list(scope_cols)
    keys = F.explode(F.array(
        F.struct(F.lit(0).alias("kind"), F.col(item).cast("bigint").alias("key")),
        F.struct(F.lit(1).alias("kind"), F.col(user).cast("bigint").alias("key")),
    ))
    entries = df.select(*scope, part_col, rating, keys.alias("_k")).select(
        *scope, part_col, rating, F.col("_k.kind").alias("_kind"), F.col("_k.key").alias("_key")
    )
    per_part = entries.groupBy(*scope, "_kind", "_key", part_col).agg(
        F.count(F.lit(1)).alias("_c"), F.sum(rating).alias("_s")
    )
    # The totals are window sums over the aggregated rows, one partition per (scope, kind, key).
    whole = Window.partitionBy(*scope, "_kind", "_key")
    stats = per_part.select(
        *scope, "_kind", "_key", part_col,
        (F.sum("_c").over(whole) - F.col("_c")).alias("_n"),
        (F.sum("_s").over(whole) - F.col("_s")).alias("_sum"),
    )
    items = stats.where(F.col("_kind") == 0).select(
        *scope, F.col("_key").alias(item), part_col, F.col("_n").alias("_item_n"), F.col("_sum").alias("_item_s")
    )
    users = stats.where(F.col("_kind") == 1).select(
        *scope, F.col("_key").alias(user), part_col, F.col("_n").alias("_user_n")
    )
    scored = df.join(items, [*scope, item, part_col], "left").join(users, [*scope, user, part_col], "left")
    known = (F.col("_item_n") > 0) & (F.col("_user_n") > 0)
    pred = F.when(known, F.col("_item_s") / F.col("_item_n")).otherwise(_nan())
    return scored.select(*df.columns, pred.alias(prediction))


def item_means_without(ratings: DataFrame, parts: Sequence[Part], user: str = "userId", item: str = "movieId",
                       rating: str = "rating", predictions: str = "predictions") -> DataFrame:
    """Score each row in every one of ``parts`` by its item's mean rating outside that part.

    ``predictions`` has one entry for each part: null where the row is no test
    row, NaN where its user or item has no training row.  All means come from
    one aggregation by item, and all known users from one by user, so rows are
    never copied.  Users are joined first, as their flags are narrower.
    """
    rows = with_part_hashes(ratings.select(user, item, rating), parts, user, item)
    users = rows.groupBy(user).agg(F.array(*[F.bool_or(~part.holds()) for part in parts]).alias("_known"))
    items = rows.groupBy(item).agg(F.array(*[F.avg(F.when(~part.holds(), F.col(rating))) for part in parts]).alias("_means"))
    scores = [F.when(part.holds(), F.coalesce(F.when(F.col("_known")[i], F.col("_means")[i]), _nan())) for i, part in enumerate(parts)]
    return rows.join(users, user, "left").join(items, item, "left").select(user, item, rating, F.array(*scores).alias(predictions))
