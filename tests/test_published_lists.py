"""Changes and outcomes of published lists, on small made-up runs."""

from datetime import datetime

from cinerank.operators import published_lists

LISTS = "run_at timestamp_ntz, userId long, rank int, movieId long, source string"
RATINGS = "userId long, movieId long, rating double, timestamp long"
DAYS = [datetime(1970, 1, 1 + i) for i in range(3)]


def test_changes_compare_the_two_latest_runs(spark):
    rows = [(DAYS[0], 1, 1, 99, "model"),
            (DAYS[1], 1, 1, 10, "model"), (DAYS[1], 1, 2, 11, "model"), (DAYS[1], 1, 3, 12, "model"),
            (DAYS[2], 1, 1, 11, "model"), (DAYS[2], 1, 1, 11, "model"), (DAYS[2], 1, 3, 12, "model"), (DAYS[2], 1, 2, 13, "model"),
            (DAYS[1], 2, 1, 10, "model"), (DAYS[2], 2, 1, 10, "popular"), (DAYS[2], 3, 1, 10, "model"), (DAYS[2], 4, 11, 10, "model")]
    lists = spark.createDataFrame(rows, LISTS)
    assert sorted(map(tuple, published_lists.list_changes(lists).collect())) == [(1, 1, 1, 1, 1), (3, 1, 0, 0, 0)]
    assert published_lists.list_changes(lists.where("userId = 4")).count() == 0


def test_outcomes_count_ratings_until_the_next_run(spark):
    lists = spark.createDataFrame(
        [(DAYS[0], 1, 1, 10, "model"), (DAYS[0], 1, 1, 10, "model"), (DAYS[0], 2, 1, 10, "model"), (DAYS[1], 1, 1, 10, "model")], LISTS)
    ratings = spark.createDataFrame(
        [(1, 10, 4.5, 0), (1, 10, 4.5, 0), (2, 10, 5.0, -1), (2, 10, 4.0, 86399), (1, 10, 4.0, 2**62)], RATINGS)
    found = sorted(map(tuple, published_lists.list_outcomes(lists, ratings).collect()))
    assert found == [(DAYS[0], "model", 1, 2, 2, 1, 1.0), (DAYS[1], "model", 1, 1, 1, 0, 1.0)]
