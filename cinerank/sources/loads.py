"""Tables that grow by loads, each of which readers see as a whole or not at all.

A load writes its rows of every table to ``<root>/<table>/load=<id>`` and, last
of all, the deliveries it read to ``<root>/deliveries/load=<id>``.  Readers take
only loads whose deliveries are complete.  What a stopped load left behind is
therefore never read, and the next run loads the same files under a new id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cinerank.sources import versioned

DELIVERIES = "deliveries"


def new_load() -> str:
    return uuid.uuid4().hex


def write(df: DataFrame, root: str, table: str, load: str) -> None:
    """Write one table's rows of a load; writing its ``DELIVERIES`` makes the load visible."""
    df.write.parquet(f"{root}/{table}/load={load}")


def read(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """All rows of a table from finished loads; None before the first load has finished."""
    finished = versioned.complete_folders(spark, f"{root}/{DELIVERIES}", "load=")
    return spark.read.parquet(*[f"{root}/{table}/load={load}" for load in finished]) if finished else None
