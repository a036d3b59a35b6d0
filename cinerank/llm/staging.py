"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cinerank.session import release_dropped


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``, or under the warehouse if that is unset.

    The folder is deleted when the Spark driver ends.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back: later plans start from the files, not from its lineage."""
    spark = df.sparkSession
    path = f"{new_folder(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_parts(parts: Iterable[DataFrame], name: str) -> DataFrame:
    """``stage`` for a table that comes in parts: the shuffle files of each are freed before the next is made."""
    path = None
    for part in parts:
        spark, schema = part.sparkSession, part.schema
        path = path or f"{new_folder(spark, name)}/table"
        part.write.mode("append").parquet(path)
        del part
        release_dropped(spark)
    return spark.read.schema(schema).parquet(path)


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``stage`` for a large table that is deleted at the end of the block; what it led to must be written by then."""
    spark = df.sparkSession
    folder = new_folder(spark, name)
    df.write.parquet(f"{folder}/table")
    yield spark.read.schema(df.schema).parquet(f"{folder}/table")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
