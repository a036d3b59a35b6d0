"""Profiling jobs: what the ratings and the catalog look like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import profile
from cinerank.sources import tables

RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]


def describe_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of each ratings column, invalid scores included."""
    return profile.describe(tables.ratings(spark, base_dir), RATING_COLUMNS)


def ratings_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct users, distinct movies and movies with a score above 4."""
    return profile.overview(tables.ratings(spark, base_dir))


def ratings_per_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per rated movie in movie id order."""
    return profile.ratings_per_item(tables.ratings(spark, base_dir))


def matrix_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users, movies, ratings, matrix cells and percent filled."""
    return profile.matrix_density(tables.ratings(spark, base_dir))


def rating_matrix_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating count and mean per block of 100,000 user ids by 10,000 movie ids."""
    return profile.rating_matrix_grid(tables.ratings(spark, base_dir), 100000, 10000)


def user_rating_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: valid rows, distinct movies, mean, min and max score."""
    return profile.user_rating_profile(tables.valid_ratings(tables.ratings(spark, base_dir)))


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per distinct score, null and out-of-range scores included."""
    return profile.rating_histogram(tables.ratings(spark, base_dir))


def movie_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalog movie with its valid-rating count, mean and sample stddev."""
    valid = tables.valid_ratings(tables.ratings(spark, base_dir))
    return profile.item_rating_stats(valid, tables.catalog(spark, base_dir))


def genre_rating_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies, valid ratings and mean score per genre name."""
    valid = tables.valid_ratings(tables.ratings(spark, base_dir))
    return profile.genre_rating_profile(valid, tables.catalog(spark, base_dir))


def daily_rating_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct raters and mean valid score per UTC day."""
    return profile.daily_volume(tables.ratings(spark, base_dir))


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC year: rows and approximate distinct users and movies."""
    return profile.approx_distinct_by_year(tables.ratings(spark, base_dir))


def approx_rating_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rated movie: valid-rating count and approximate median and 90th percentile."""
    return profile.approx_item_quantiles(tables.valid_ratings(tables.ratings(spark, base_dir)))


def user_activity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per number of distinct movies rated, with the running total."""
    return profile.user_activity_histogram(tables.valid_ratings(tables.ratings(spark, base_dir)))


def movie_popularity_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most-rated catalog movies."""
    valid = tables.valid_ratings(tables.ratings(spark, base_dir))
    return profile.top_popular(valid, tables.catalog(spark, base_dir), 100)


def orphan_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies rated in the snapshot but missing from the catalog."""
    return profile.orphan_items(tables.ratings(spark, base_dir), tables.catalog(spark, base_dir))


def global_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and count of valid ratings."""
    valid = tables.valid_ratings(tables.ratings(spark, base_dir))
    return valid.agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings"))


def eligible_users(spark: SparkSession, base_dir: str, minimum: int = 5) -> DataFrame:
    """Users whose valid ratings cover at least ``minimum`` distinct movies."""
    valid = tables.valid_ratings(tables.ratings(spark, base_dir))
    return profile.distinct_items_per_user(valid).where(F.col("n_movies") >= minimum)
