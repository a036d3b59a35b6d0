"""The four tables of the rating service and their schemas.

* ``movie_ratings`` -- the ratings snapshot: userId, movieId, rating, timestamp.
* ``movie_catalog`` -- one row per movie: movieId, title, genres.
* ``rating_files`` / ``catalog_files`` -- raw uploaded CSV files, one row per
  received file: path, received_at, body.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.functions.columns import is_valid_rating

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS = {
    "movie_ratings": RATINGS_SCHEMA,
    "movie_catalog": CATALOG_SCHEMA,
    "rating_files": FILES_SCHEMA,
    "catalog_files": FILES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<base_dir>/<name>.parquet``.

    Only the columns a query later selects are read (column pruning) and its
    filters reach the scan (predicate pushdown); nothing is cached here.
    """
    return spark.read.parquet(table_path(base_dir, name))


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "movie_ratings")


def catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "movie_catalog")


def rating_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "rating_files")


def catalog_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "catalog_files")


def valid_ratings(df: DataFrame, rating_col: str = "rating") -> DataFrame:
    """Rows whose score is on the half-star scale; repeats are kept."""
    return df.where(is_valid_rating(rating_col))


def ratings_columns(df: DataFrame) -> DataFrame:
    return df.select("userId", "movieId", "rating", "timestamp")


def empty_like(df: DataFrame) -> DataFrame:
    """A zero-row frame with the same schema (the identity of a union)."""
    return df.where(F.lit(False))
