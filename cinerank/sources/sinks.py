"""Table writers: year-partitioned ratings, whole-table replacement, staging and quarantine.

All writers take an explicit destination.  ``scratch_root`` picks a shared
location from the session (its checkpoint folder, else its warehouse) for
jobs that must write and read back; it never invents a machine-local folder.
"""

from __future__ import annotations

import json
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.columns import utc_year
from cinerank.session import configured_checkpoint_dir


def scratch_root(spark: SparkSession) -> str:
    """A shared folder for intermediate tables: the checkpoint folder, else the warehouse."""
    root = configured_checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the scratch root for one run of one job."""
    return os.path.join(scratch_root(spark), "cinerank-runs", f"{name}-{int(time.time())}-{uuid.uuid4().hex[:8]}")


def write_ratings_by_year(ratings: DataFrame, path: str, time_col: str = "timestamp") -> None:
    """Append-or-replace ratings partitioned by UTC year of the rating time.

    Dynamic partition overwrite replaces only the years present in
    ``ratings``; other years already in the table stay as they are.  Rows are
    clustered by year before writing so each task writes few files, and adaptive
    execution splits a large year over several tasks.
    """
    out = ratings.withColumn("year", utc_year(time_col))
    (
        out.hint("rebalance", "year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(path)
    )


def read_ratings_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Read the year-partitioned table back; a filter on year prunes whole partitions."""
    df = spark.read.parquet(path)
    return df.select("userId", "movieId", "rating", "timestamp", F.col("year").cast("int").alias("year"))


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a Parquet table as a whole with the rows of ``df``."""
    df.write.mode("overwrite").parquet(path)


def record_run(spark: SparkSession, path: str, info: dict) -> None:
    """Append one JSON line describing a job run (settings, time) to a small run log table."""
    row = {"run_at": time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()), "info": json.dumps(info, sort_keys=True)}
    spark.createDataFrame([row]).write.mode("append").json(path)
