"""Table sinks and streaming jobs over small made-up uploads."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cinerank.sources import sinks
from cinerank.sources.tables import FILES_SCHEMA
from cinerank.streaming import rating_stream

DAY = 86400
BASE = 1_704_067_200  # 2024-01-01 00:00:00 UTC


def test_year_partitions_overwrite_only_what_is_written(spark, scratch):
    path = os.path.join(scratch, "ratings")
    rows = [(1, 1, 4.0, BASE - DAY), (1, 2, 3.0, BASE + DAY), (2, 2, 2.0, BASE + 2 * DAY)]
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    sinks.write_ratings_by_year(df, path)
    back = sinks.read_ratings_by_year(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(
        [(1, 1, 4.0, BASE - DAY, 2023), (1, 2, 3.0, BASE + DAY, 2024), (2, 2, 2.0, BASE + 2 * DAY, 2024)])
    sinks.write_ratings_by_year(df.where(F.col("timestamp") == BASE + DAY), path)
    back = sinks.read_ratings_by_year(spark, path)
    years = {r.year: r.n for r in back.groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert years == {2023: 1, 2024: 1}


def _land(folder, rows, start):
    schema = pa.schema([("path", pa.string()), ("received_at", pa.timestamp("us")), ("body", pa.string())])
    os.makedirs(folder, exist_ok=True)
    for i, (path, received, body) in enumerate(rows, start=start):
        target = os.path.join(folder, f"f{i:04d}.parquet")
        pq.write_table(pa.table({"path": [path], "received_at": [received], "body": [body]}, schema=schema), target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _files(day, lines):
    return "userId,movieId,rating,timestamp\n" + "".join(f"{u},{m},{r},{t}\n" for u, m, r, t in lines)


# Made-up deliveries in arrival order; the second is delivered twice and the
# third carries a line that is too late (more than three days behind).
UPLOADS = [
    ("u1.csv", dt.datetime(2024, 1, 10), _files(0, [(1, 1, 4.0, BASE + 9 * DAY), (2, 1, 3.0, BASE + 9 * DAY)])),
    ("u2.csv", dt.datetime(2024, 1, 11), _files(0, [(1, 1, 2.0, BASE + 10 * DAY), (1, 2, 5.0, BASE + 10 * DAY)])),
    ("u2.csv", dt.datetime(2024, 1, 11), _files(0, [(1, 1, 2.0, BASE + 10 * DAY), (1, 2, 5.0, BASE + 10 * DAY)])),
    ("u3.csv", dt.datetime(2024, 1, 12), _files(0, [(3, 2, 1.0, BASE + 2 * DAY), (3, 3, 4.5, BASE + 10 * DAY),
                                                      (1, 1, 9.0, BASE + 11 * DAY)])),
]


def _run_two_legs(spark, scratch, start, uploads=UPLOADS):
    landing = os.path.join(scratch, "landing")
    checkpoint = os.path.join(scratch, "checkpoint")
    for lo, hi in ((0, 2), (2, 4)):
        _land(landing, uploads[lo:hi], lo)
        stream = spark.readStream.schema(FILES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        start(stream, checkpoint).awaitTermination()


def test_ingest_is_exactly_once_across_a_restart(spark, scratch):
    out, quarantine = os.path.join(scratch, "out"), os.path.join(scratch, "quarantine")
    _run_two_legs(spark, scratch, lambda s, c: rating_stream.start_ingest(s, out, quarantine, c))
    rows = rating_stream.read_batches(spark, out).collect()
    assert sorted((r.path, r.line_no) for r in rows) == [
        ("u1.csv", 2), ("u1.csv", 3), ("u2.csv", 2), ("u2.csv", 3), ("u3.csv", 2), ("u3.csv", 3)]
    assert [r.reason for r in rating_stream.read_batches(spark, quarantine).collect()] == ["bad_rating"]


def test_latest_ratings_state(spark, scratch):
    state = os.path.join(scratch, "latest")
    _run_two_legs(spark, scratch, lambda s, c: rating_stream.start_latest_ratings(s, state, c))
    got = {(r.userId, r.movieId): (r.rating, r.timestamp) for r in rating_stream.read_latest_ratings(spark, state).collect()}
    assert got == {(1, 1): (2.0, BASE + 10 * DAY), (2, 1): (3.0, BASE + 9 * DAY), (1, 2): (5.0, BASE + 10 * DAY),
                   (3, 2): (1.0, BASE + 2 * DAY), (3, 3): (4.5, BASE + 10 * DAY)}


def test_movie_counts(spark, scratch):
    counts = os.path.join(scratch, "counts")
    _run_two_legs(spark, scratch, lambda s, c: rating_stream.start_movie_counts(s, counts, c))
    got = {r.movieId: (r.n_ratings, r.avg_rating) for r in rating_stream.read_movie_counts(spark, counts).collect()}
    assert got == {1: (3, 3.0), 2: (2, 3.0), 3: (1, 4.5)}


def test_daily_volume_drops_too_late_lines(spark, scratch):
    out = os.path.join(scratch, "daily")
    _run_two_legs(spark, scratch, lambda s, c: rating_stream.start_daily_volume(s, out, c))
    got = {r.day: (r.n_ratings, r.n_users, r.n_dropped) for r in rating_stream.read_daily_volume(spark, out).collect()}
    assert got == {dt.date(2024, 1, 10): (2, 2, 0), dt.date(2024, 1, 11): (3, 2, 0), dt.date(2024, 1, 3): (0, 0, 1)}
    closed = spark.read.parquet(os.path.join(out, "closed")).collect()
    assert [(r.day, r.n_dropped) for r in closed] == [(dt.date(2024, 1, 3), 1)]


def test_files_that_arrive_at_once_are_judged_alike(spark, scratch):
    # Made-up deliveries: the second and third arrive together but come in different batches.
    at = dt.datetime(2024, 1, 20)
    uploads = [("a.csv", at - dt.timedelta(days=1), _files(0, [(1, 1, 4.0, BASE + 5 * DAY)])),
               ("b.csv", at, _files(0, [(1, 2, 4.0, BASE + 19 * DAY)])),
               ("c.csv", at, _files(0, [(2, 1, 3.0, BASE + 4 * DAY), (2, 2, 3.0, BASE)])),
               ("late.csv", at - dt.timedelta(days=21), _files(0, [(3, 1, 2.0, BASE)]))]
    out = os.path.join(scratch, "daily")
    _run_two_legs(spark, scratch, lambda s, c: rating_stream.start_daily_volume(s, out, c), uploads)
    got = {r.day: (r.n_ratings, r.n_dropped) for r in rating_stream.read_daily_volume(spark, out).collect()}
    first = dt.datetime.fromtimestamp(BASE, dt.timezone.utc).date()
    day = lambda n: first + dt.timedelta(days=n)
    assert got == {day(0): (1, 1), day(4): (1, 0), day(5): (1, 0), day(19): (1, 0)}
