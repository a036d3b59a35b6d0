"""Reproducible splits and folds keyed by a hash of the (user, item) pair.

``DataFrame.randomSplit`` changes with partitioning even when seeded, so every
split here is a pure function of the pair and a seed: all copies of a pair
fall on the same side, and the result does not depend on row order, partition
count or cluster size.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import pair_hash


def with_pair_hash(df: DataFrame, seed: int | str = 42, user: str = "userId", item: str = "movieId",
                   hash_col: str = "h") -> DataFrame:
    return df.withColumn(hash_col, pair_hash(user, item, seed))


def holdout_flag(train_pct: int = 80, seed: int | str = 42, user: str = "userId",
                 item: str = "movieId") -> Column:
    """True for a training row: ``h mod 100 < train_pct``."""
    return (pair_hash(user, item, seed) % 100) < train_pct


def holdout_split(df: DataFrame, train_pct: int = 80, seed: int | str = 42, user: str = "userId",
                  item: str = "movieId", flag_col: str = "is_train") -> DataFrame:
    """Append a boolean training flag for a train_pct : (100 - train_pct) split."""
    if not 0 < train_pct < 100:
        raise ValueError("train_pct must lie strictly between 0 and 100")
    return df.withColumn(flag_col, holdout_flag(train_pct, seed, user, item))


def kfold_column(k: int, seed: int | str = 42, user: str = "userId", item: str = "movieId") -> Column:
    """Fold number ``h mod k`` from 0."""
    if k < 2:
        raise ValueError("k must be at least 2: one fold alone leaves nothing to train on")
    return (pair_hash(user, item, seed) % k).cast("int")


def kfold_assign(df: DataFrame, k: int = 4, seed: int | str = 42, user: str = "userId",
                 item: str = "movieId", fold_col: str = "fold") -> DataFrame:
    """Append the fold (0..k-1) of each row; copies of a pair share a fold."""
    return df.withColumn(fold_col, kfold_column(k, seed, user, item))


class Part(NamedTuple):
    """Test rows of one evaluation: their pair hash under ``seed`` leaves ``rest`` when divided by ``k``.  All others train."""

    seed: int | str
    k: int
    rest: int

    @property
    def hash_column(self) -> str:
        return f"_hash_{self.seed}"

    def holds(self) -> Column:
        """Whether a row of :func:`with_part_hashes` is a test row."""
        return F.col(f"`{self.hash_column}`") % self.k == self.rest


def kfold_parts(ks: list[int], seed: int | str = 42) -> dict[tuple[int, ...], Part]:
    """The folds of each k in ``ks``, by (k, fold)."""
    if min(ks) < 2:
        raise ValueError("k must be at least 2: one fold alone leaves nothing to train on")
    return {(k, fold): Part(seed, k, fold) for k in ks for fold in range(k)}


def repeated_holdout_parts(k: int = 4) -> dict[tuple[int, ...], Part]:
    """k independent (k-1):1 splits, by round from 1; their test rows overlap, as with repeated random splits."""
    if k < 2:
        raise ValueError("k must be at least 2")
    return {(r,): Part(r, k, 0) for r in range(1, k + 1)}


def with_part_hashes(df: DataFrame, parts: Iterable[Part], user: str = "userId", item: str = "movieId") -> DataFrame:
    """Append one hash column for each seed that ``parts`` use."""
    return df.withColumns({part.hash_column: pair_hash(user, item, part.seed) for part in parts})


def validation_split(df: DataFrame, validation_pct: int = 10, n_folds: int = 3, seed: int | str = 42,
                     user: str = "userId", item: str = "movieId") -> DataFrame:
    """Hold out ``validation_pct`` percent for validation and fold the rest.

    ``is_validation`` is ``h mod 100 >= 100 - validation_pct``; search rows get
    ``fold = floor(h / 100) mod n_folds`` so folds are independent of the
    validation cut.
    """
    h = pair_hash(user, item, seed)
    return df.withColumn("is_validation", (h % 100) >= (100 - validation_pct)).withColumn(
        "fold", (F.floor(h / 100) % n_folds).cast("int")
    )


def subset_by_users(df: DataFrame, fraction: float = 0.1, seed: int | str = 42, user: str = "userId") -> DataFrame:
    """All rows of a seeded pseudo-random share of the users, unchanged.

    A user is chosen when ``md5('<seed>:<user>')`` read as a 32-bit fraction is
    below ``fraction``; the choice depends on nothing but the id and the seed,
    so reruns and larger inputs keep the same users.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    text = F.concat(F.lit(f"{seed}:"), F.col(user).cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return df.where(h < F.lit(int(fraction * 2**32)))
