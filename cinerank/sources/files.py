"""Readers for ratings and catalogs stored as CSV, JSON or Parquet files.

CSV files are read with explicit schemas (no inference pass over the data)
and with ``escape='"'``, so a quoted title holding doubled quotes and a comma,
such as ``"Say ""Hi"", Sam (2001)"``, stays one field.  ``multiLine`` keeps a
quoted line break inside its field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinerank.sources.tables import CATALOG_SCHEMA, RATINGS_SCHEMA


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = False) -> DataFrame:
    """A headed CSV file or folder; with no schema the types are inferred (one extra pass)."""
    reader = (
        spark.read.option("header", True).option("escape", '"').option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if multiline:
        reader = reader.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ratings CSV with header userId,movieId,rating,timestamp."""
    return read_csv(spark, path, RATINGS_SCHEMA)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Catalog CSV with header movieId,title,genres; quoted fields may span lines."""
    return read_csv(spark, path, CATALOG_SCHEMA, multiline=True)


def read_format(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
    """The same tables from another file format (parquet, json, orc, csv)."""
    if fmt == "csv":
        return read_csv(spark, path, schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def register_views(spark: SparkSession, frames: dict[str, DataFrame]) -> list[str]:
    """Expose frames as session temp views so they can be queried with ``spark.sql``."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return sorted(frames)
