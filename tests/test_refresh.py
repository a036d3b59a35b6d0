"""A refresh that is stopped after any of its writes and run again."""

import datetime as dt

import pytest

from cinerank.operators.als import FactorSettings
from cinerank.sources.tables import FILES_SCHEMA, RATINGS_SCHEMA
from cinerank.sources.uploads import accepted_catalog_records

SETTINGS = FactorSettings(rank=2, max_iter=1)
PARTS = ("ratings", "catalog", "rejected_lines", "rejected_records", "deliveries", "lists")


def upload(name, day, *lines):
    """A made-up uploaded file."""
    return name, dt.datetime(2024, 1, day), "\n".join(lines)


RATINGS_1 = upload("r1.csv", 1, "userId,movieId,rating,timestamp", "1,2,4.5,100", "9,3,2.0,100", "9,3,oops,100")
RATINGS_2 = upload("r2.csv", 2, "movieId,userId,rating,timestamp", "2,1,1.0,200", "4,9,5.0,200")
CATALOG_1 = upload("c1.csv", 1, "movieId,title,genres", "4,New (2024),Drama", "x,Bad,Drama")


def test_catalog_records_end_at_line_feeds_only(spark):
    body = 'movieId,title,genres\r\n5,Lone\rReturn,Drama\r\n6,"Two\nlines",Drama\n'
    rows = accepted_catalog_records(spark.createDataFrame([("c.csv", dt.datetime(2024, 1, 1), body)], FILES_SCHEMA)).collect()
    assert sorted((r.record_no, r.title) for r in rows) == [(1, "Lone\rReturn"), (2, "Two\nlines")]
