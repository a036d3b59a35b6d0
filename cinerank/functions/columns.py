"""Scalar column expressions.

Everything here is a composition of ``pyspark.sql.functions`` so it stays
inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale: half stars from 0.5 to 5.0.  Anything else (null, 0,
# negative, off-step such as 3.7, above 5) is an invalid score.
VALID_RATINGS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(rating: str | Column = "rating") -> Column:
    """True for a score on the half-star scale, false for anything else including null."""
    r = _col(rating)
    return F.coalesce(r.isin(*VALID_RATINGS), F.lit(False))


def pair_hash(user: str | Column = "userId", item: str | Column = "movieId", seed: int | str = 42) -> Column:
    """Seeded hash of a (user, item) pair as an unsigned 32-bit number (BIGINT).

    The first eight hex digits of ``md5('<seed>:<user>:<item>')``.  It depends
    only on the pair, so every copy of a pair lands on the same side of a
    split, and the split does not change with partitioning or cluster size.
    """
    text = F.concat(
        F.lit(f"{seed}:"), _col(user).cast("string"), F.lit(":"), _col(item).cast("string")
    )
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def utc_day(epoch_seconds: str | Column = "timestamp") -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(epoch_seconds) / SECONDS_PER_DAY).cast("int"))


def utc_year(epoch_seconds: str | Column = "timestamp") -> Column:
    """UTC calendar year of an epoch-seconds value."""
    return F.year(utc_day(epoch_seconds))


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two equal-length numeric arrays, accumulated in double."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def norm(a: str | Column) -> Column:
    return F.sqrt(dot(a, a))


def cosine(a: str | Column, b: str | Column) -> Column:
    """Cosine similarity of two vectors; null when either has zero length."""
    denominator = norm(a) * norm(b)
    return F.when(denominator > 0, dot(a, b) / denominator)
