"""Published recommendation lists that stay current while ratings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinerank.functions.dense import rank_in_groups
from cinerank.sources import versioned
from cinerank.sources.uploads import parse_rating_lines


def latest_lists(lists: DataFrame, n: int = 10) -> DataFrame:
    """(userId, rank, movieId, published_rank) of the newest run in ``lists`` (run_at, userId, rank, movieId).

    A movie listed twice has its better position.
    """
    newest = lists.agg(F.max("run_at").alias("run_at"))
    listed = lists.where(F.col("rank").between(1, n)).join(newest, "run_at", "left_semi")
    return _renumbered(listed.groupBy("userId", "movieId").agg(F.min("rank").cast("int").alias("published_rank")))


def _renumbered(movies: DataFrame) -> DataFrame:
    ranked = rank_in_groups(movies, ["userId"], {"rank": [F.col("published_rank").asc(), F.col("movieId").asc()]})
    return ranked.select("userId", F.col("rank").cast("int").alias("rank"), "movieId", "published_rank")


def start_live_lists(files: DataFrame, published: DataFrame, table_root: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Take movies out of their user's list as accepted upload lines name them; those behind move up.

    The table under ``table_root`` starts as ``published`` (as ``latest_lists``
    gives it) and gets a new version with each batch that changes a list, so
    readers (``versioned.read_current``) always see whole lists.  Taking a
    movie out twice changes nothing: the result is the same for repeated
    lines and files, any order of arrival, and batches that are run again
    after a stop.  The stream therefore needs no state.
    """
    spark = files.sparkSession
    if not versioned.versions(spark, table_root):
        versioned.write_next(published, table_root, 0)
    lines = parse_rating_lines(files, deduplicate=False).where(F.col("reason").isNull())

    def update(batch: DataFrame, batch_id: int) -> None:
        lists, version = versioned.read_current(spark, table_root)
        rated = lists.join(batch.select("userId", "movieId"), ["userId", "movieId"], "left_semi").select("userId", "movieId").persist()
        try:
            if not rated.isEmpty():
                versioned.write_next(_renumbered(lists.join(rated, ["userId", "movieId"], "left_anti").drop("rank")), table_root, version)
        finally:
            rated.unpersist()

    writer = lines.select("userId", "movieId").writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
