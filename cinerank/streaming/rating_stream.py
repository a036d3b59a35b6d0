"""Streaming ingestion, latest-rating state, per-movie counts and daily volume.

Every query shares one front end: deliveries are de-duplicated with streaming
state, then lines are parsed and validated by the same column expressions as
the batch loader.  The state keeps one small key per file and never expires, so
a file counts however late it is delivered.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinerank.functions.columns import utc_day
from cinerank.sources.uploads import parse_rating_lines
from cinerank.sources.versioned import exists

LATENESS_SECONDS = 259200


def deduplicated_files(files: DataFrame) -> DataFrame:
    """Drop repeated deliveries (equal path, received_at and body) from a stream of files."""
    keyed = files.withColumn("_digest", F.sha2(F.col("body"), 256))
    return keyed.dropDuplicates(["path", "received_at", "_digest"]).drop("_digest")


def parsed_lines(files: DataFrame) -> DataFrame:
    """Parsed upload lines of a stream of files, each delivery once, with a reason for rejects."""
    return parse_rating_lines(deduplicated_files(files), deduplicate=False)


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    # Overwriting the batch's own folder makes a replayed batch replace, not duplicate, its output.
    df.write.mode("overwrite").parquet(_batch_dir(root, batch_id))


def start_ingest(files: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append accepted lines to ``table_dir`` and rejected lines to ``quarantine_dir`` as they arrive."""
    lines = parsed_lines(files)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            accepted = batch.where(F.col("reason").isNull()).select(
                "path", "received_at", "line_no", "userId", "movieId", "rating", "timestamp"
            )
            rejected = batch.where(F.col("reason").isNotNull()).select(
                "path", "received_at", "line_no", "text", "reason"
            )
            _write_batch(accepted, table_dir, batch_id)
            _write_batch(rejected, quarantine_dir, batch_id)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All rows written by a batch-folder sink, without the batch column."""
    return spark.read.parquet(root).drop("batch")


def start_latest_ratings(files: DataFrame, state_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep each pair's latest accepted line as streaming state and write every batch's changes.

    The winner has the greatest timestamp, then the later arrival, the greater
    path, the larger line number.  A late line replaces the held one only if
    its timestamp is newer.  The state lives in the checkpoint's state store.
    """
    lines = parsed_lines(files).where(F.col("reason").isNull())
    latest = lines.groupBy("userId", "movieId").agg(
        F.max(F.struct("timestamp", "received_at", "path", "line_no", "rating")).alias("w")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select("userId", "movieId", "w"), state_dir, batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_latest_ratings(spark: SparkSession, state_dir: str) -> DataFrame:
    """The upserted table: for each pair, the newest version written by any batch."""
    changes = spark.read.parquet(state_dir)
    merged = changes.groupBy("userId", "movieId").agg(F.max("w").alias("w"))
    return merged.select(
        "userId", "movieId", F.col("w.rating").alias("rating"), F.col("w.timestamp").alias("timestamp")
    )


def start_movie_counts(files: DataFrame, counts_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Running count and mean of accepted lines per movie, updated incrementally per batch."""
    lines = parsed_lines(files).where(F.col("reason").isNull())
    counts = lines.groupBy("movieId").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.withColumn("batch_id", F.lit(batch_id)), counts_dir, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_movie_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Current counts: each movie's row from the latest batch that changed it."""
    changes = spark.read.parquet(counts_dir)
    latest = changes.groupBy("movieId").agg(F.max(F.struct("batch_id", "n_ratings", "sum_rating")).alias("w"))
    return latest.select(
        "movieId", F.col("w.n_ratings").alias("n_ratings"), (F.col("w.sum_rating") / F.col("w.n_ratings")).alias(
            "avg_rating")
    )


def start_daily_volume(files: DataFrame, out_dir: str, checkpoint_dir: str, lateness_seconds: int = LATENESS_SECONDS,
                       available_now: bool = True) -> StreamingQuery:
    """Daily counts of accepted lines with an event-time lateness limit.

    A line is too late when its timestamp is more than ``lateness_seconds``
    before the greatest accepted timestamp among files that arrived strictly
    earlier.  ``marks/`` keeps the greatest timestamp of each arrival time, so
    files that arrive at once are judged alike even in different micro-batches.
    Kept lines add to their day and too-late lines to the day's drop count.  A
    day is emitted to ``closed/`` once the threshold passes its end;
    ``read_daily_volume`` gives the final counts of every day.
    """
    spark = files.sparkSession
    lines = parsed_lines(files).where(F.col("reason").isNull())
    marks_dir = os.path.join(out_dir, "marks")
    parts_dir = os.path.join(out_dir, "parts")
    closed_dir = os.path.join(out_dir, "closed")

    def before(folder: str, schema: str, batch_id: int) -> DataFrame:
        """Rows that earlier batches wrote; a replayed batch doesn't see its own."""
        if not exists(spark, folder):
            return spark.createDataFrame([], schema)
        return spark.read.schema(f"{schema}, batch bigint").parquet(folder).where(F.col("batch") < batch_id).drop("batch")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            own = batch.groupBy("received_at").agg(F.max("timestamp").alias("max_ts"))
            marks = before(marks_dir, "received_at timestamp_ntz, max_ts bigint", batch_id)
            first = F.lit(own.agg(F.min("received_at").cast("string")).first()[0]).cast("timestamp_ntz")
            # Marks before this batch's first arrival matter only by their maximum.
            older = marks.where(F.col("received_at") < first).agg(F.max("max_ts")).first()[0]
            near = marks.where(F.col("received_at") >= first).unionByName(own)
            # One row per arrival time from this batch's first on: the window spans a handful of rows.
            earlier = Window.orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
            limits = near.groupBy("received_at").agg(F.max("max_ts").alias("max_ts")).select(
                "received_at", F.greatest(F.max("max_ts").over(earlier), F.lit(older).cast("bigint")).alias("_earlier_max"))
            marked = batch.join(limits, "received_at", "left")
            late = F.coalesce(F.col("timestamp") < F.col("_earlier_max") - lateness_seconds, F.lit(False))
            parts = marked.select(utc_day("timestamp").alias("day"), "userId", late.alias("late"))
            _write_batch(
                parts.groupBy("day", "userId", "late").agg(F.count(F.lit(1)).alias("n")), parts_dir, batch_id
            )
            _write_batch(own, marks_dir, batch_id)
            newest = marks.unionByName(own).agg(F.max("max_ts")).first()[0]
            if newest is not None:
                emitted = before(closed_dir, "day date", batch_id)
                # A day closes when the lateness threshold has passed its end.
                ended = (F.unix_date("day").cast("bigint") + 1) * 86400 <= F.lit(newest - lateness_seconds)
                done = spark.read.parquet(parts_dir).where((F.col("batch") <= batch_id) & ended)
                _write_batch(_daily_summary(done.join(emitted, "day", "left_anti")), closed_dir, batch_id)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _daily_summary(parts: DataFrame) -> DataFrame:
    kept = ~F.col("late")
    summary = parts.groupBy("day").agg(
        F.sum(F.when(kept, F.col("n")).otherwise(0)).cast("bigint").alias("n_ratings"),
        F.count_distinct(F.when(kept, F.col("userId"))).alias("n_users"),
        F.sum(F.when(~kept, F.col("n")).otherwise(0)).cast("bigint").alias("n_dropped"),
    )
    return summary


def read_daily_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final per-day counts over every processed batch."""
    return _daily_summary(spark.read.parquet(os.path.join(out_dir, "parts")))
