"""Profiling aggregates over a ratings table and its catalog.

Every function is one declarative plan: partial aggregation runs map-side,
filters and projections reach the Parquet scan, and only aggregated rows are
shuffled.  Joins to the catalog happen after ratings are pre-aggregated per
movie wherever the answer allows, so the skewed popular movies never travel
as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import is_valid_rating, utc_day, utc_year

DESCRIBE_STATS = ("count", "mean", "stddev", "min", "max")


def describe(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min and max of numeric columns, one row per statistic.

    Unlike ``DataFrame.describe`` the values stay numeric (DOUBLE), and all
    twenty statistics come from a single aggregation pass.
    """
    cols = columns or [f.name for f in df.schema.fields if f.dataType.typeName() in
                       ("long", "integer", "double", "float", "short", "byte", "decimal")]
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(F.col(c)).cast("double").alias(f"count__{c}"),
            F.avg(x).alias(f"mean__{c}"),
            F.stddev_samp(x).alias(f"stddev__{c}"),
            F.min(x).alias(f"min__{c}"),
            F.max(x).alias(f"max__{c}"),
        ]
    wide = df.agg(*aggs)
    rows = ", ".join(
        f"'{s}', " + ", ".join(f"`{s}__{c}`" for c in cols) for s in DESCRIBE_STATS
    )
    names = ", ".join(["summary", *[f"`{c}`" for c in cols]])
    return wide.selectExpr(f"stack({len(DESCRIBE_STATS)}, {rows}) as ({names})")


def overview(df: DataFrame, user: str = "userId", item: str = "movieId", rating: str = "rating",
             good_above: float = 4.0) -> DataFrame:
    """Rows, distinct users, distinct items and items with a score strictly above ``good_above``.

    All four numbers come from one scan instead of four separate count jobs.
    """
    return df.agg(
        F.count(F.lit(1)).alias("nb_ratings"),
        F.count_distinct(user).alias("nb_users"),
        F.count_distinct(item).alias("nb_movies"),
        F.count_distinct(F.when(F.col(rating) > good_above, F.col(item))).alias("nb_good_movies"),
    )


def ratings_per_item(df: DataFrame, item: str = "movieId") -> DataFrame:
    """(item, counts): rows per rated item, ordered by item id."""
    return df.groupBy(item).agg(F.count(F.lit(1)).alias("counts")).orderBy(item)


def matrix_density(df: DataFrame, user: str = "userId", item: str = "movieId") -> DataFrame:
    """Users, items, ratings, matrix cells and percent filled (null for an empty matrix)."""
    base = df.agg(
        F.count_distinct(user).alias("nb_users"),
        F.count_distinct(item).alias("nb_movies"),
        F.count(F.lit(1)).alias("nb_ratings"),
    )
    size = F.col("nb_users") * F.col("nb_movies")
    return base.select(
        "nb_users", "nb_movies", "nb_ratings", size.alias("matrix_size"),
        F.when(size > 0, F.col("nb_ratings") / size * 100).alias("percentage"),
    )


def rating_matrix_grid(df: DataFrame, user_width: int = 100000, item_width: int = 10000, user: str = "userId",
                       item: str = "movieId", rating: str = "rating") -> DataFrame:
    """Count and mean score per block of user ids by block of item ids.

    This is the aggregated picture of the sparse rating matrix; the raw
    ratings never leave the cluster.
    """
    return df.groupBy(
        F.floor(F.col(user) / user_width).cast("bigint").alias("user_block"),
        F.floor(F.col(item) / item_width).cast("bigint").alias("movie_block"),
    ).agg(F.count(F.lit(1)).alias("n_ratings"), F.avg(rating).alias("avg_rating"))


def by_user(df: DataFrame, user: str = "userId") -> DataFrame:
    """``df`` with all rows of a user in one partition, for steps that need no other shuffle."""
    return df.repartition(user)


def _with_first_of_item(valid: DataFrame, user: str, item: str) -> DataFrame:
    """Append ``_first``, true in one row of each user and item.

    Few rows share both, so a hash table of such pairs would hold nearly all
    rows of a task.  Sorted rows take less memory, and go to disk if they must.
    """
    before = F.lag(item).over(Window.partitionBy(user).orderBy(item))
    return by_user(valid, user).withColumn("_first", F.col(item).isNotNull() & ~before.eqNullSafe(F.col(item)))


def user_rating_profile(valid: DataFrame, user: str = "userId", item: str = "movieId",
                        rating: str = "rating") -> DataFrame:
    """Per user: rows, distinct items, mean, min and max score."""
    return _with_first_of_item(valid, user, item).groupBy(user).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_if("_first").alias("n_movies"),
        F.avg(rating).alias("avg_rating"),
        F.min(rating).alias("min_rating"),
        F.max(rating).alias("max_rating"),
    )


def rating_histogram(df: DataFrame, rating: str = "rating") -> DataFrame:
    """Rows per distinct score (null included), its share of all rows, and whether it is valid."""
    counts = df.groupBy(F.col(rating).alias("rating")).agg(F.count(F.lit(1)).alias("n_rows"))
    # The window runs over the histogram (one row per distinct score), not over ratings.
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(
        "rating", "n_rows", (F.col("n_rows") / total).alias("share"), is_valid_rating("rating").alias("valid")
    )


def _item_stats(valid: DataFrame, item: str, rating: str) -> DataFrame:
    return valid.groupBy(item).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg(rating).alias("avg_rating"),
        F.stddev_samp(rating).alias("stddev_rating"),
    )


def item_rating_stats(valid: DataFrame, catalog: DataFrame, item: str = "movieId",
                      rating: str = "rating") -> DataFrame:
    """Every catalog item with its valid-rating count (0 when unrated), mean and sample stddev."""
    stats = _item_stats(valid, item, rating)
    joined = catalog.select(item, "title", "genres").join(stats, item, "left")
    return joined.select(
        item, "title", "genres", F.coalesce(F.col("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
        "avg_rating", "stddev_rating",
    )


def genre_rating_profile(valid: DataFrame, catalog: DataFrame, item: str = "movieId",
                         rating: str = "rating") -> DataFrame:
    """Per genre name: catalog movies, their valid ratings and the mean score.

    Ratings are reduced to (count, sum) per movie before they meet the
    exploded genre list, so the join carries one row per movie, not per rating.
    """
    per_item = valid.groupBy(item).agg(F.count(F.lit(1)).alias("_n"), F.sum(rating).alias("_s"))
    genres = catalog.select(item, F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("genre"))
    joined = genres.join(per_item, item, "left")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_ratings"),
        (F.sum("_s") / F.sum("_n")).alias("avg_rating"),
    )


def daily_volume(df: DataFrame, user: str = "userId", rating: str = "rating", time: str = "timestamp") -> DataFrame:
    """Per UTC day of the rating time: rows, distinct users and mean valid score."""
    return df.groupBy(utc_day(time).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(user).alias("n_users"),
        F.avg(F.when(is_valid_rating(rating), F.col(rating))).alias("avg_rating"),
    )


def approx_distinct_by_year(df: DataFrame, user: str = "userId", item: str = "movieId", time: str = "timestamp",
                            rsd: float = 0.01) -> DataFrame:
    """Per UTC year: exact rows and HyperLogLog++ estimates of distinct users and items.

    The sketches merge map-side, so memory per year is fixed (about 2^14
    registers at the default ``rsd``) however many ratings a year holds.
    """
    return df.groupBy(utc_year(time).alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(user, rsd).alias("approx_users"),
        F.approx_count_distinct(item, rsd).alias("approx_movies"),
    )


def approx_item_quantiles(valid: DataFrame, item: str = "movieId", rating: str = "rating",
                          accuracy: int = 10000) -> DataFrame:
    """Per item: exact count and approximate median and 90th percentile of valid scores.

    ``percentile_approx`` keeps a mergeable quantile summary, so a movie that
    holds a tenth of all rows is summarised in pieces, not sorted in one task.
    """
    q = F.percentile_approx(rating, [0.5, 0.9], accuracy)
    return valid.groupBy(item).agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("_q")).select(
        item, "n_ratings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def distinct_items_per_user(valid: DataFrame, user: str = "userId", item: str = "movieId") -> DataFrame:
    """(user, n_movies): distinct items each user rated validly."""
    return _with_first_of_item(valid, user, item).groupBy(user).agg(F.count_if("_first").alias("n_movies"))


def user_activity_histogram(valid: DataFrame, user: str = "userId", item: str = "movieId") -> DataFrame:
    """Users per distinct-item count n, and cumulative users with n or fewer."""
    per_user = distinct_items_per_user(valid, user, item)
    hist = per_user.groupBy(F.col("n_movies").alias("n")).agg(F.count(F.lit(1)).alias("n_users"))
    # The running sum orders the histogram rows (one per distinct n), not users.
    running = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.withColumn("cum_users", F.sum("n_users").over(running))


def item_popularity(valid: DataFrame, catalog: DataFrame, item: str = "movieId", rating: str = "rating") -> DataFrame:
    """Catalog items with at least one valid rating: count and mean."""
    stats = valid.groupBy(item).agg(F.count(F.lit(1)).alias("n_ratings"), F.avg(rating).alias("avg_rating"))
    return stats.join(catalog.select(item, "title"), item, "inner")


def top_popular(valid: DataFrame, catalog: DataFrame, n: int = 100, item: str = "movieId",
                rating: str = "rating") -> DataFrame:
    """The n most-rated catalog items (ties by id), ranked 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of
    n rows per partition; the rank window then runs over at most n rows.
    """
    top = item_popularity(valid, catalog, item, rating).orderBy(F.col("n_ratings").desc(), F.col(item).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("n_ratings").desc(), F.col(item).asc()))
    return top.select(rank.alias("rank"), item, "title", "n_ratings", "avg_rating")


def orphan_items(df: DataFrame, catalog: DataFrame, user: str = "userId", item: str = "movieId") -> DataFrame:
    """Items rated but absent from the catalog, with their rows and distinct users."""
    per_item = df.groupBy(item).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(user).alias("n_users"))
    return per_item.join(catalog.select(item), item, "left_anti")
