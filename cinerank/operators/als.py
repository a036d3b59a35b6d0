"""Alternating-least-squares factor models (Spark ML's blocked ALS).

The prediction for a pair is the dot product of the user's and the item's
latent vectors, with no bias term and no clipping.  A user or item absent
from training scores NaN, not null.  Fitting is eager, and scoring counts the
items first.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import reduce
from operator import add

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import dot
from cinerank.session import ensure_checkpoint_dir

MAX_ID = 2147483647
ROWS_PER_BLOCK = 10_000_000
MOST_SENT = 4_000_000


@dataclass(frozen=True)
class FactorSettings:
    """ALS settings; the defaults are Spark's (rank 10, 10 iterations, regParam 0.1).

    Block counts left as None follow the number of ratings
    (:func:`default_blocks`).  Each iteration shuffles all factors twice, and
    Spark keeps these files until the next checkpoint, so every iteration
    makes one.  A checkpoint holds only the items' factors.
    """

    rank: int = 10
    max_iter: int = 10
    reg_param: float = 0.1
    implicit: bool = False
    alpha: float = 1.0
    nonnegative: bool = False
    num_user_blocks: int | None = None
    num_item_blocks: int | None = None
    checkpoint_interval: int = 1
    seed: int = 42

    def as_dict(self) -> dict:
        return asdict(self)


def check_ids(df: DataFrame, user: str = "userId", item: str = "movieId") -> int:
    """Raise a clear error before fitting if an id is null or beyond 32 bits; returns the number of rows.

    ALS indexes users and items by 32-bit integers.  Wider keys should be
    mapped to dense indexes first (``cinerank.operators.ids``).
    """
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col(user).isNull(), 1)).alias("null_users"),
        F.count(F.when(F.col(item).isNull(), 1)).alias("null_items"),
        F.min(user).alias("min_user"), F.max(user).alias("max_user"),
        F.min(item).alias("min_item"), F.max(item).alias("max_item"),
    ).first()
    if stats["null_users"] or stats["null_items"]:
        raise ValueError(
            f"ALS needs non-null ids: {stats['null_users']} null {user} and {stats['null_items']} null {item} values"
        )
    for name, lo, hi in ((user, stats["min_user"], stats["max_user"]), (item, stats["min_item"], stats["max_item"])):
        if lo is not None and (lo < -MAX_ID - 1 or hi > MAX_ID):
            raise ValueError(
                f"ALS needs 32-bit ids but {name} ranges over [{lo}, {hi}]; map ids to dense indexes first"
            )
    return stats["n"]


def default_blocks(n_rows: int) -> int:
    """Blocks of at most about ten million ratings, the same on every cluster.

    A user's factors are sent to each block that holds one of their movies, so
    more blocks mean more data to shuffle.
    """
    return max(10, -(-n_rows // ROWS_PER_BLOCK))


def make_als(settings: FactorSettings = FactorSettings(), user: str = "userId", item: str = "movieId",
             rating: str = "rating", cold_start: str = "nan", n_rows: int = 0) -> ALS:
    blocks = default_blocks(n_rows)
    return ALS(
        rank=settings.rank, maxIter=settings.max_iter, regParam=settings.reg_param,
        implicitPrefs=settings.implicit, alpha=settings.alpha, nonnegative=settings.nonnegative,
        numUserBlocks=settings.num_user_blocks or blocks, numItemBlocks=settings.num_item_blocks or blocks,
        checkpointInterval=settings.checkpoint_interval, seed=settings.seed,
        userCol=user, itemCol=item, ratingCol=rating, coldStartStrategy=cold_start,
    )


def fit_als(ratings: DataFrame, settings: FactorSettings = FactorSettings(), user: str = "userId",
            item: str = "movieId", rating: str = "rating", validate: bool = True) -> ALSModel:
    """Fit ALS on (user, item, rating) rows; repeated rows count as separate ratings."""
    n_rows = check_ids(ratings, user, item) if validate else ratings.count()
    ensure_checkpoint_dir(ratings.sparkSession)
    als = make_als(settings, user, item, rating, n_rows=n_rows)
    return als.fit(ratings.select(user, item, rating))


def factor_table(model: ALSModel) -> DataFrame:
    """Both factor sets as (kind, id, features): kind is 'user' or 'movie'."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("bigint").alias("id"), "features")
    items = model.itemFactors.select(F.lit("movie").alias("kind"), F.col("id").cast("bigint").alias("id"), "features")
    return users.unionByName(items)


def sent_if_small(items: DataFrame) -> DataFrame:
    """Items, or their factors, for a join that leaves the other side in place, unless there are too many for an executor's memory."""
    return F.broadcast(items) if items.count() <= MOST_SENT else items


def score(model: ALSModel, df: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Append the model's prediction (FLOAT, NaN for an unknown user or item).

    Rows are shuffled by user only.  Shuffled by item as well, each would carry
    its user's factors along, which take far more room than a rating.
    """
    def id_of(name: str) -> Column:
        fits = F.col(name).cast("double").between(-MAX_ID - 1, MAX_ID)
        return F.when(fits, F.col(name).cast("int")).otherwise(F.raise_error(F.lit(f"{name} is null or beyond 32 bits")))

    users = model.userFactors.select(F.col("id").alias("_user_id"), F.col("features").alias("_user"))
    items = model.itemFactors.select(F.col("id").alias("_item_id"), F.col("features").alias("_item"))
    joined = df.join(users, id_of(model.getUserCol()) == F.col("_user_id"), "left").join(
        sent_if_small(items), id_of(model.getItemCol()) == F.col("_item_id"), "left")
    product = reduce(add, [F.col("_user")[i] * F.col("_item")[i] for i in range(model.rank)])
    out = joined.select(*df.columns, F.coalesce(product, F.lit(float("nan")).cast("float")).alias(prediction))
    return out.where(~F.isnan(prediction)) if model.getColdStartStrategy() == "drop" else out


def score_pairs(model: ALSModel, pairs: DataFrame, user: str = "userId", item: str = "movieId") -> DataFrame:
    """Score (user, item) pairs with flags telling whether each side has a factor.

    Pairs with an id outside 32 bits simply have no factor: the factor
    tables are joined on BIGINT ids rather than cast into ALS's integer range.
    """
    uf = model.userFactors.select(F.col("id").cast("bigint").alias(user), F.col("features").alias("_uf"))
    itf = model.itemFactors.select(F.col("id").cast("bigint").alias(item), F.col("features").alias("_if"))
    joined = pairs.join(uf, user, "left").join(sent_if_small(itf), item, "left")
    known_u = F.col("_uf").isNotNull()
    known_i = F.col("_if").isNotNull()
    product = dot(F.col("_uf"), F.col("_if")).cast("float")
    return joined.select(
        *pairs.columns, known_u.alias("known_user"), known_i.alias("known_movie"),
        F.when(known_u & known_i, product).otherwise(F.lit(float("nan")).cast("float")).alias("prediction"),
    )


def save_model(model: ALSModel, path: str, overwrite: bool = False) -> None:
    """Write factors and settings; an existing model is replaced only when asked."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> ALSModel:
    return ALSModel.load(path)
