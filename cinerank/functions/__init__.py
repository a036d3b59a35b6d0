"""Column expressions shared by the operators (all JVM-side built-ins)."""

from cinerank.functions.columns import (
    VALID_RATINGS,
    cosine,
    dot,
    is_valid_rating,
    pair_hash,
    utc_day,
    utc_year,
)
from cinerank.functions.dense import dense_index

__all__ = [
    "VALID_RATINGS",
    "cosine",
    "dense_index",
    "dot",
    "is_valid_rating",
    "pair_hash",
    "utc_day",
    "utc_year",
]
