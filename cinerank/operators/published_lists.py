"""What became of published recommendation lists (run_at, userId, rank, movieId, source)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.profile import by_user

GOOD = 4.0


def _runs(lists: DataFrame) -> DataFrame:
    """Each run with the one after it, its age (1 is the latest) and the number of runs; one small row a run."""
    runs = lists.select("run_at").distinct()
    by_time = Window.orderBy("run_at")
    return runs.select(
        "run_at", F.lead("run_at").over(by_time).alias("next_run"),
        F.row_number().over(Window.orderBy(F.desc("run_at"))).alias("age"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n_runs"))


def list_changes(lists: DataFrame, n: int = 10) -> DataFrame:
    """Users whose first ``n`` movies differ between the two latest runs; no rows with fewer than two runs.

    A movie listed twice in a run has its better position there.
    """
    recent = _runs(lists).where("n_runs >= 2 and age <= 2").select("run_at", "age")
    listed = by_user(lists.where(F.col("rank").between(1, n)).join(recent, "run_at").select("userId", "movieId", "rank", "age"))
    # Hardly any rows share a movie and its user, so they are sorted: a hash table would hold them all.
    rows = Window.partitionBy("userId", "movieId").orderBy("age", "rank")
    position = lambda age: F.min(F.when(F.col("age") == age, F.col("rank"))).over(rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    movies = listed.select("userId", position(1).alias("new"), position(2).alias("old"), F.row_number().over(rows).alias("row")).where("row = 1")
    moved = F.abs(F.col("new") - F.col("old"))
    return movies.groupBy("userId").agg(
        F.count_if(F.col("old").isNull()).alias("n_entered"),
        F.count_if(F.col("new").isNull()).alias("n_left"),
        F.count_if(moved > 0).alias("n_moved"),
        F.coalesce(F.sum(moved), F.lit(0)).cast("long").alias("positions_moved"),
    ).where("n_entered + n_left + n_moved > 0")


def list_outcomes(lists: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per run, source and rank: how many listed movies their users rated, and liked, before the next run.

    ``ratings`` (userId, movieId, rating, timestamp in epoch seconds) may repeat
    rows; each recommendation counts once.
    """
    seconds = lambda c: F.expr(f"cast(cast({c} - timestamp_ntz'1970-01-01 00:00:00' as interval second) as decimal(18, 6))")
    runs = _runs(lists).select("run_at", seconds("run_at").alias("since"), seconds("next_run").alias("until"))
    listed = lists.select("run_at", "userId", "rank", "movieId", "source").distinct().join(runs, "run_at")
    rated = ratings.select(F.col("userId").alias("user"), F.col("movieId").alias("movie"), "rating", "timestamp")
    in_time = (F.col("timestamp") >= F.col("since")) & (F.col("until").isNull() | (F.col("timestamp") < F.col("until")))
    each = listed.join(rated, (F.col("userId") == F.col("user")) & (F.col("movieId") == F.col("movie")) & in_time, "left").groupBy(
        "run_at", "source", "rank", "userId", "movieId").agg(F.max("rating").alias("best"))
    return each.groupBy("run_at", "source", "rank").agg(
        F.count(F.lit(1)).alias("n_recommended"), F.count("best").alias("n_rated"),
        F.count_if(F.col("best") > GOOD).alias("n_liked"),
    ).withColumn("rated_share", F.col("n_rated") / F.col("n_recommended"))
