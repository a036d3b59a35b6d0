"""Ingestion and data-quality jobs: uploaded files, validation, de-duplication and merges."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import ids, quality, splits
from cinerank.plans import loading
from cinerank.sources import loads, sinks, tables


def load_ratings_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every rating-file delivery once into a ratings table and return the accepted rows.

    Rejected lines land in a quarantine table and files with a bad header in
    a skipped-files table beside it (see ``loading.load_rating_files``).
    """
    root = out_dir or sinks.new_run_dir(spark, "rating-uploads")
    loading.load_rating_files(spark, tables.rating_files(spark, base_dir), root)
    return loads.read(spark, root, "ratings")


def load_catalog_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage every catalog-file delivery once and return the accepted records."""
    root = out_dir or sinks.new_run_dir(spark, "catalog-uploads")
    loading.stage_catalog_files(spark, tables.catalog_files(spark, base_dir), root)
    return loads.read(spark, root, "staging")


def validate_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows failing each data rule of the snapshot."""
    return quality.quality_report(tables.ratings(spark, base_dir), tables.catalog(spark, base_dir))


def quarantine_bad_ratings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean rows and quarantined rows to two tables; return every row with its reason."""
    root = out_dir or sinks.new_run_dir(spark, "quarantine")
    clean, held = os.path.join(root, "clean"), os.path.join(root, "quarantine")
    loading.split_clean_and_quarantine(tables.ratings(spark, base_dir), tables.catalog(spark, base_dir), clean, held)
    back = spark.read.parquet(clean).withColumn("reason", F.lit(None).cast("string"))
    return back.unionByName(spark.read.parquet(held))


def dedupe_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's current valid rating of each movie."""
    return quality.latest_per_pair(tables.valid_ratings(tables.ratings(spark, base_dir)))


def upsert_ratings(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge accepted upload lines into a ratings table started from the valid snapshot; latest wins."""
    root = table_root or sinks.new_run_dir(spark, "ratings-table")
    snapshot = tables.ratings_columns(tables.valid_ratings(tables.ratings(spark, base_dir)))
    loading.merge_rating_uploads(spark, root, tables.rating_files(spark, base_dir), snapshot)
    return loading.read_table(spark, root).select("userId", "movieId", "rating", "timestamp", "source")


def upsert_catalog(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge accepted catalog records into a catalog table started from the snapshot catalog."""
    root = table_root or sinks.new_run_dir(spark, "catalog-table")
    loading.merge_catalog_files(spark, root, tables.catalog_files(spark, base_dir), tables.catalog(spark, base_dir))
    return loading.read_table(spark, root).select("movieId", "title", "genres", "updated_at")


def index_ids(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dense 0..n-1 indexes for user ids and for movie ids, written as a table and read back."""
    path = os.path.join(out_dir or sinks.new_run_dir(spark, "id-index"), "ids")
    sinks.replace_table(ids.id_index(tables.ratings(spark, base_dir)), path)
    return spark.read.parquet(path)


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid ratings with the seeded 80:20 training flag."""
    valid = tables.ratings_columns(tables.valid_ratings(tables.ratings(spark, base_dir)))
    return splits.holdout_split(valid, 80, 42)


def kfold_assign(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Valid ratings with their fold out of k."""
    valid = tables.ratings_columns(tables.valid_ratings(tables.ratings(spark, base_dir)))
    return splits.kfold_assign(valid, k, 42)


def small_subset_by_users(spark: SparkSession, base_dir: str, fraction: float = 0.1,
                          out_dir: str | None = None) -> DataFrame:
    """All rows of a seeded tenth of the users, written as their own table and read back."""
    path = os.path.join(out_dir or sinks.new_run_dir(spark, "subset"), "ratings")
    sinks.replace_table(tables.ratings_columns(splits.subset_by_users(tables.ratings(spark, base_dir), fraction, 42)),
                        path)
    return spark.read.parquet(path)


def write_ratings_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid ratings partitioned by UTC year and return the table as read back."""
    valid = tables.ratings_columns(tables.valid_ratings(tables.ratings(spark, base_dir)))
    path = out_dir or os.path.join(sinks.new_run_dir(spark, "ratings-by-year"), "ratings")
    sinks.write_ratings_by_year(valid, path)
    return sinks.read_ratings_by_year(spark, path)
