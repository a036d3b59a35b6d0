"""Approximate aggregates stay within their stated error of the exact answer."""

import math

from cinerank.plans import profiling
from tests.conftest import duck_over


def test_distinct_counts_per_year_within_five_percent(spark, odd_dir):
    exact = {
        y: (n, u, m)
        for y, n, u, m in duck_over(odd_dir).execute(
            "SELECT CAST(year(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)) AS INTEGER) AS y,"
            " count(*), count(DISTINCT userId), count(DISTINCT movieId) FROM movie_ratings GROUP BY 1"
        ).fetchall()
    }
    got = {r.year: r for r in profiling.approx_distinct_counts(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for y, (n, u, m) in exact.items():
        assert got[y].n_rows == n
        for est, true in ((got[y].approx_users, u), (got[y].approx_movies, m)):
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)


def test_quantiles_within_one_percent_of_positions(spark, odd_dir):
    lists = {}
    rows = duck_over(odd_dir).execute(
        "SELECT movieId, list(rating ORDER BY rating) FROM movie_ratings"
        " WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) GROUP BY movieId"
    ).fetchall()
    for movie, values in rows:
        lists[movie] = values
    got = profiling.approx_rating_quantiles(spark, odd_dir).collect()
    assert len(got) == len(lists)
    for r in got:
        values = lists[r.movieId]
        n = len(values)
        assert r.n_ratings == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            allowed = {values[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert value in allowed
