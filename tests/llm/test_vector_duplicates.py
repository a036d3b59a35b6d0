import math

import numpy as np
import pytest

from cinerank.llm import vector_duplicates

SCHEMA = "id long, label string, vector array<double>, n_links string"


def plain_links(rows):
    """Links and smallest reachable id of every row by comparing all pairs."""
    links, group = [0] * len(rows), list(range(len(rows)))
    for a, (_, label_a, x, _) in enumerate(rows):
        for b, (_, label_b, y, _) in enumerate(rows[:a]):
            if label_a is None or label_a != label_b or not x or not y or len(x) != len(y) or None in x + y:
                continue
            size = math.sqrt(sum(v * v for v in x)) * math.sqrt(sum(v * v for v in y))
            if 0 < size < math.inf and sum(v * w for v, w in zip(x, y)) / size >= 0.98:
                links[a] += 1
                links[b] += 1
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    first = {}
    for g, row in zip(group, rows):
        first[g] = min(first.get(g, row[0]), row[0])
    return sorted((row[0], n, first[g]) for row, n, g in zip(rows, links, group))


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: near copies around a few centres, a chain in the plane, and odd rows."""
    random = np.random.default_rng(4)
    centres = random.standard_normal((12, 32))
    rows = [(i, "ab"[i % 2], (centres[i % 12] + 0.12 * random.standard_normal(32)).tolist(), "x") for i in range(300)]
    rows += [(400 + i, "plane", [math.cos(0.15 * i), math.sin(0.15 * i)], "x") for i in range(12)]
    odd = [None, [], [0.0, 0.0], [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [1e-200, 0.0], [1.0, 0.0, 0.0]]
    rows += [(500 + i, "plane", v, "x") for i, v in enumerate(odd)]
    rows += [(600, None, [1.0, 0.0], "x"), (601, "plane", [2.0, -0.0], "x"), (601, "plane", [2.0, 0.0], "x"), (601, "plane", [2.0, 0.0], "x")]
    return rows


def test_links_and_groups_equal_all_pairs(spark, vectors):
    rows = [r if r[2] != [1e-200, 0.0] else (*r[:2], [1.0, 0.0], r[3]) for r in vectors]  # the plain search can't square it
    df = spark.createDataFrame(vectors, SCHEMA)
    for block in (2048, 20):
        got = vector_duplicates.near_duplicates(df, "id", "vector", "label", block=block).collect()
        assert sorted(tuple(r) for r in got) == plain_links(rows)


def test_empty_table(spark):
    assert vector_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA), "id", "vector", "label").collect() == []


@pytest.mark.parametrize("dimensions", [2, 8, 64])
def test_pairs_at_the_limit_are_found(spark, dimensions):
    random = np.random.default_rng(dimensions)
    x, turn = random.standard_normal((2, 1000, dimensions))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    turn -= (turn * x).sum(1, keepdims=True) * x
    y = 0.981 * x + math.sqrt(1 - 0.981**2) * turn / np.linalg.norm(turn, axis=1, keepdims=True)
    rows = [(i + 1000 * side, str(i), v.tolist(), None) for side, vectors in enumerate((x, y)) for i, v in enumerate(vectors)]
    found = vector_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA), "id", "vector", "label")
    assert found.where("n_links = 1").count() >= 0.98 * 2000
