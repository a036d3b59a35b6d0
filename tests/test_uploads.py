"""Parsing of uploaded rating and catalog files, including malformed input."""

import datetime as dt
from cinerank.sources import uploads

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)

# Made-up upload bodies that exercise every rule: byte order mark, CRLF,
# swapped and extra columns, blank lines, a missing final newline and
# assorted broken lines.
GOOD = "\ufeffuserId,movieId,rating,timestamp\r\n1,10,4.0,100\r\n\r\n2,20, 3.5 ,200\r\n"
SWAPPED = "movieId,userId,rating,timestamp,client\n30,3,5.0,300,web\n31,3,4.25,301,web\n32,3,4,302,app"
BROKEN = (
    "userId,movieId,rating,timestamp\n"
    "4,40,four,400\n"        # non-numeric score
    "4,41,NaN,401\n"         # NaN is not a half step
    "4,42,\"3,5\",402\n"     # quoted comma makes five fields
    "4.0,43,3.0,403\n"       # id written as a decimal
    "4,99999999999,3.0,404\n"  # id beyond 32 bits
    "4,44,3.0,2024-01-01\n"  # ISO date in place of epoch seconds
    "4,45,3.0\n"             # missing field
    "0,46,3.0,406\n"         # id out of range
    "4,47,5.0,407\n"         # fine
    "4,47,5.0,407\n"         # repeated line, kept
)
BAD_HEADER = "user,movie,score,time\n1,2,3.0,4\n"


def files_frame(spark, rows):
    return spark.createDataFrame(rows, "path string, received_at timestamp_ntz, body string")


def test_accepted_lines(spark):
    files = files_frame(spark, [
        ("a.csv", T0, GOOD), ("a.csv", T0, GOOD),  # one delivery recorded twice
        ("a-retry1.csv", T0 + dt.timedelta(days=1), GOOD),
        ("b.csv", T0, SWAPPED), ("c.csv", T0, BROKEN), ("d.csv", T0, BAD_HEADER), ("e.csv", T0, ""),
    ])
    rows = uploads.accepted_rating_lines(files).collect()
    got = sorted((r.path, r.line_no, r.userId, r.movieId, r.rating, r.timestamp) for r in rows)
    assert got == [
        ("a-retry1.csv", 2, 1, 10, 4.0, 100), ("a-retry1.csv", 4, 2, 20, 3.5, 200),
        ("a.csv", 2, 1, 10, 4.0, 100), ("a.csv", 4, 2, 20, 3.5, 200),
        ("b.csv", 2, 3, 30, 5.0, 300), ("b.csv", 4, 3, 32, 4.0, 302),
        ("c.csv", 10, 4, 47, 5.0, 407), ("c.csv", 11, 4, 47, 5.0, 407),
    ]


def test_rejected_lines_and_skipped_files(spark):
    files = files_frame(spark, [("c.csv", T0, BROKEN), ("b.csv", T0, SWAPPED), ("d.csv", T0, BAD_HEADER)])
    reasons = {(r.path, r.line_no): r.reason for r in uploads.rejected_rating_lines(files).collect()}
    assert reasons == {
        ("c.csv", 2): "bad_rating", ("c.csv", 3): "bad_rating", ("c.csv", 4): "field_count",
        ("c.csv", 5): "bad_user_id", ("c.csv", 6): "bad_movie_id", ("c.csv", 7): "bad_timestamp",
        ("c.csv", 8): "field_count", ("c.csv", 9): "bad_user_id", ("b.csv", 3): "bad_rating",
    }
    skipped = uploads.skipped_rating_files(files).collect()
    assert [r.path for r in skipped] == ["d.csv"]


# A made-up catalog upload with quoted commas, doubled quotes, a line break
# inside quotes, CRLF endings, and malformed records.
CATALOG = (
    "\ufeffmovieId,title,genres\r\n"
    "1,\"Harbor, The (1999)\",A|B\r\n"
    "2,\"Call Me \"\"Ember\"\", Oren (1990)\",C\r\n"
    "3,\"Two\nLines (2001)\",D\r\n"
    "4,Unquoted, with comma (2002),E\r\n"
    "5,No genres (2003)\r\n"
    "tt0004501,Imdb id (2004),F\r\n"
    "6, Padded  ,G|H"
)


def test_catalog_records(spark):
    files = files_frame(spark, [("m.csv", T0, CATALOG), ("m.csv", T0, CATALOG)])
    got = sorted((r.record_no, r.movieId, r.title, r.genres) for r in uploads.accepted_catalog_records(files).collect())
    assert got == [
        (1, 1, "Harbor, The (1999)", "A|B"),
        (2, 2, 'Call Me "Ember", Oren (1990)', "C"),
        (3, 3, "Two\nLines (2001)", "D"),
        (7, 6, " Padded  ", "G|H"),
    ]
    rejected = sorted((r.record_no, r.reason) for r in uploads.rejected_catalog_records(files).collect())
    assert rejected == [(4, "field_count"), (5, "field_count"), (6, "bad_movie_id")]
