"""Models of ratings that name users and movies by text."""

import os

import numpy as np
import pytest

from cinerank.functions.dense import dense_index

# Made-up names that differ in nothing but case, blanks, a line break or Unicode form.
TITLES = ["Up", "up", "UP", " Up", "Up ", "Up\n", "Café", "Café", "\U0001f3ac", "～", "", "Z"]


def test_text_index_is_the_rank_by_bytes(spark):
    names = [*TITLES, None, "Up"] + [f"user-{i}" for i in range(3000)]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.idx for r in dense_index(df, "name", n_buckets=7).collect()}
    ordered = sorted({n for n in names if n is not None}, key=str.encode)
    assert got == {n: i for i, n in enumerate(ordered)}
    assert dense_index(df.where("name is null"), "name").collect() == []


@pytest.fixture(scope="module")
def ratings():
    return [(f"user {u}" if u % 2 else f"User {u - 1}", TITLES[(u * 5 + i) % len(TITLES)], (u * 7 + i * 3) % 10 / 2 + 0.5)
            for u in range(40) for i in range(6)]
