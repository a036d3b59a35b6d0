"""Single-step jobs: the filters, joins, scans and cold-start policies the larger jobs are built from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import metrics, profile
from cinerank.plans.evaluation import scored_test_rows, valid_rows
from cinerank.sources import files, sinks, tables


def filter_rating(spark: SparkSession, base_dir: str, above: float = 4.0) -> DataFrame:
    """Rating rows with a score strictly above ``above`` (4 by default: the "good" ratings)."""
    return tables.ratings(spark, base_dir).where(F.col("rating") > above)


def filter_user(spark: SparkSession, base_dir: str, user_id: int = 10) -> DataFrame:
    """Every rating row of one user."""
    return tables.ratings(spark, base_dir).where(F.col("userId") == user_id)


def join_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating rows with their movie's title and genres; rows of movies missing from the catalog drop out."""
    cat = tables.catalog(spark, base_dir).select("movieId", "title", "genres")
    return tables.ratings(spark, base_dir).join(cat, "movieId", "inner").select(
        "userId", "movieId", "rating", "timestamp", "title", "genres"
    )


def drop_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored holdout rows with unscorable (NaN) predictions removed."""
    return scored_test_rows(spark, base_dir).where(metrics.is_scorable("prediction"))


def fill_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored holdout rows with unscorable predictions replaced by the mean valid rating."""
    fill = valid_rows(spark, base_dir).agg(F.avg("rating")).first()[0]
    if fill is None:  # without a valid rating there is no holdout row to fill either
        fill = float("nan")
    return metrics.fill_cold(scored_test_rows(spark, base_dir), fill, flag_col=None)


def sort_by_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorable holdout rows in descending predicted order, ties by movie id (a global range sort)."""
    return drop_missing(spark, base_dir).orderBy(F.col("prediction").desc(), F.col("movieId").asc())


def csv_scan(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalog written as headed CSV and read back with quoting rules: titles with commas and quotes survive."""
    path = os.path.join(out_dir or sinks.new_run_dir(spark, "catalog-csv"), "movies")
    writer = tables.catalog(spark, base_dir).write.mode("overwrite").option("header", True).option("escape", '"')
    # Blanks at either end of a title are data, so the writer must not trim them.
    writer.option("quoteAll", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    return files.read_catalog_csv(spark, path)


def format_scan(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ratings written as JSON lines and read back with an explicit schema."""
    path = os.path.join(out_dir or sinks.new_run_dir(spark, "ratings-json"), "ratings")
    tables.ratings(spark, base_dir).write.mode("overwrite").json(path)
    return files.read_format(spark, path, "json", tables.RATINGS_SCHEMA)


MONTHLY_GENRE_RATERS = """
WITH active AS (
  SELECT /*+ REPARTITION(userId) */ userId, genres, trunc(date_from_unix_date(CAST(floor(timestamp / 86400) AS INT)), 'MM') AS month
  FROM {ratings} JOIN {catalog} USING (movieId)
), raters AS (
  SELECT DISTINCT userId, month, genre
  FROM active LATERAL VIEW explode(split(genres, '[|]')) AS genre
)
SELECT genre, month, count(userId) AS n_raters
FROM raters
GROUP BY genre, month
"""


def sql_view(spark: SparkSession, base_dir: str, ratings: str = "ratings_view", catalog: str = "catalog_view") -> DataFrame:
    """How many users rated each genre in each month, in SQL over session views of the ratings and the catalog."""
    files.register_views(spark, {ratings: tables.ratings(spark, base_dir), catalog: tables.catalog(spark, base_dir)})
    return spark.sql(MONTHLY_GENRE_RATERS.format(ratings=ratings, catalog=catalog))


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact numbers of distinct users and movies in one pass."""
    return profile.overview(tables.ratings(spark, base_dir)).select("nb_users", "nb_movies")
