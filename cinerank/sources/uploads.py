"""Parsing of raw uploaded CSV files that arrive as rows of (path, received_at, body).

Rating files are line-oriented: a body is split into lines with built-in
string functions and every line is validated with column expressions, all
inside the JVM.  Catalog files follow full CSV quoting (quoted commas,
doubled quotes, line breaks inside quotes); their bodies go through Python's
``csv`` module in an Arrow-batched pandas UDF, one small file per call, and
the records it returns are validated and typed by Spark again.

A file row that repeats another in all three columns is the same delivery
and is read once; a retry under a different path is a different file.
"""

from __future__ import annotations

import csv
import io
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.functions.columns import is_valid_rating

RATING_FIELDS = ("userId", "movieId", "rating", "timestamp")
MAX_ID = 2147483647
BOM = "\ufeff"


def distinct_deliveries(files: DataFrame) -> DataFrame:
    """One row per delivery: rows equal in path, received_at and body count once.

    The comparison runs on a digest of the body, so the shuffle keys stay
    small even though whole bodies travel with them.  The number of partitions
    is fixed: Spark would merge them by their compressed size, and leave one
    task with all lines to parse.
    """
    key = ["path", "received_at", "_digest"]
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = files.withColumn("_digest", F.sha2(F.col("body"), 256)).repartition(parts, *key)
    return keyed.dropDuplicates(key).drop("_digest")


def _strip_bom(body: Column) -> Column:
    return F.regexp_replace(body, "^" + BOM, "")


def _id_ok(text: Column) -> Column:
    value = text.try_cast("bigint")
    return text.rlike("^[0-9]+$") & value.between(1, MAX_ID)


def split_rating_lines(files: DataFrame) -> DataFrame:
    """Explode each file into numbered lines with its header's column positions.

    Output: path, received_at, line_no (header = 1), text (without line end),
    and the 1-based positions of the four rating fields in the header (0 when
    missing), plus ``n_header`` fields.
    """
    body = _strip_bom(F.col("body"))
    header = F.split(F.regexp_replace(F.substring_index(body, "\n", 1), "\r$", ""), ",", -1)
    header = F.transform(header, lambda h: F.trim(h))
    staged = files.select("path", "received_at", body.alias("_body"), header.alias("_header"))
    positions = [F.array_position(F.col("_header"), name).cast("int").alias(f"_pos_{name}") for name in RATING_FIELDS]
    lines = staged.select(
        "path", "received_at", F.size("_header").alias("n_header"), *positions,
        F.posexplode(F.split(F.col("_body"), "\n", -1)).alias("_pos", "_raw"),
    )
    return lines.select(
        "path", "received_at", (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("_raw", "\r$", "").alias("text"), "n_header", *[f"_pos_{n}" for n in RATING_FIELDS],
    )


def parse_rating_lines(files: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Every non-blank data line of every delivery, typed where possible, with a rejection reason.

    ``reason`` is null for an accepted line; otherwise the first failing rule:
    ``bad_header`` (the file lacks one of userId, movieId, rating, timestamp),
    ``field_count``, ``bad_user_id``, ``bad_movie_id``, ``bad_rating`` or
    ``bad_timestamp``.  Blank lines and header lines are left out.  Without
    ``deduplicate``, ``files`` must hold each delivery once.
    """
    lines = split_rating_lines(distinct_deliveries(files) if deduplicate else files)
    data = lines.where((F.col("line_no") > 1) & (F.trim(F.col("text")) != ""))
    fields = F.split(F.col("text"), ",", -1)
    data = data.withColumn("_fields", fields)

    def field(name: str) -> Column:
        pos = F.col(f"_pos_{name}")
        return F.when(pos > 0, F.trim(F.try_element_at(F.col("_fields"), F.greatest(pos, F.lit(1)))))

    u, m, r, t = (field(n) for n in RATING_FIELDS)
    # A cast alone would also take suffixes such as "4d".
    rating_value = F.when(r.rlike(r"^[+-]?[0-9]*\.?[0-9]+(?:[eE][+-]?[0-9]+)?$|^[+-]?[0-9]+\.$"), r.try_cast("double"))
    header_ok = F.lit(True)
    for name in RATING_FIELDS:
        header_ok = header_ok & (F.col(f"_pos_{name}") > 0)
    count_ok = F.size("_fields") == F.col("n_header")
    reason = (
        F.when(~header_ok, F.lit("bad_header"))
        .when(~count_ok, F.lit("field_count"))
        .when(~F.coalesce(_id_ok(u), F.lit(False)), F.lit("bad_user_id"))
        .when(~F.coalesce(_id_ok(m), F.lit(False)), F.lit("bad_movie_id"))
        .when(~is_valid_rating(rating_value), F.lit("bad_rating"))
        .when(~F.coalesce(t.rlike("^-?[0-9]+$") & t.try_cast("bigint").isNotNull(), F.lit(False)),
              F.lit("bad_timestamp"))
    )
    accepted = reason.isNull()
    return data.select(
        "path", "received_at", "line_no", "text",
        F.when(accepted, u.try_cast("bigint")).alias("userId"),
        F.when(accepted, m.try_cast("bigint")).alias("movieId"),
        F.when(accepted, rating_value).alias("rating"),
        F.when(accepted, t.try_cast("bigint")).alias("timestamp"),
        reason.alias("reason"),
    )


def accepted_rating_lines(files: DataFrame) -> DataFrame:
    """Accepted upload lines: path, received_at, line_no, userId, movieId, rating, timestamp."""
    parsed = parse_rating_lines(files)
    return parsed.where(F.col("reason").isNull()).select(
        "path", "received_at", "line_no", "userId", "movieId", "rating", "timestamp"
    )


def rejected_rating_lines(files: DataFrame) -> DataFrame:
    """Quarantined upload lines with path, line number, text and reason (bad-header files excluded)."""
    parsed = parse_rating_lines(files)
    return parsed.where(F.col("reason").isNotNull() & (F.col("reason") != "bad_header")).select(
        "path", "received_at", "line_no", "text", "reason"
    )


def skipped_rating_files(files: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Non-empty deliveries whose header lacks one of the four rating columns."""
    lines = split_rating_lines(distinct_deliveries(files) if deduplicate else files).where(F.col("line_no") == 1)
    ok = F.lit(True)
    for name in RATING_FIELDS:
        ok = ok & (F.col(f"_pos_{name}") > 0)
    return lines.where(~ok & (F.trim("text") != "")).select(
        "path", "received_at", F.col("text").alias("header"), F.lit("bad_header").alias("reason")
    )


CSV_RECORD = T.StructType(
    [
        T.StructField("record_no", T.IntegerType()),
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)


@F.pandas_udf(T.ArrayType(CSV_RECORD))
def _csv_records(bodies: pd.Series) -> pd.Series:
    """Split CSV bodies into records with the standard quoting rules; the header is dropped."""

    def parse(body: str | None) -> list[dict]:
        if not body:
            return []
        if body.startswith(BOM):
            body = body[1:]
        # An unclosed quote makes the rest of a file one field, of any length; its record is rejected later.
        csv.field_size_limit(max(csv.field_size_limit(), len(body)))
        # The csv module also ends records at a lone carriage return, which here is part of a title.
        stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in body)
        records = csv.reader(io.StringIO(re.sub("\r(?!\n)", stand_in, body), newline=""))
        records = [[field.replace(stand_in, "\r") for field in rec] for rec in records]
        return [
            {"record_no": i, "n_fields": len(rec), "fields": rec}
            for i, rec in enumerate(records[1:], start=1)
        ]

    return bodies.map(parse)


def parse_catalog_records(files: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Every data record of every catalog delivery, with a rejection reason or null.

    Reasons: ``field_count`` (not exactly movieId, title, genres) and
    ``bad_movie_id`` (not a decimal integer in 1..2147483647).
    """
    recs = (distinct_deliveries(files) if deduplicate else files).select(
        "path", "received_at", F.explode(_csv_records(F.col("body"))).alias("_r")
    )
    recs = recs.select("path", "received_at", F.col("_r.record_no").alias("record_no"),
                       F.col("_r.n_fields").alias("n_fields"), F.col("_r.fields").alias("_f"))
    movie_text = F.try_element_at(F.col("_f"), F.lit(1))
    reason = F.when(F.col("n_fields") != 3, F.lit("field_count")).when(
        ~F.coalesce(_id_ok(movie_text), F.lit(False)), F.lit("bad_movie_id")
    )
    ok = reason.isNull()
    return recs.select(
        "path", "received_at", "record_no",
        F.when(ok, movie_text.try_cast("bigint")).alias("movieId"),
        F.when(ok, F.try_element_at(F.col("_f"), F.lit(2))).alias("title"),
        F.when(ok, F.try_element_at(F.col("_f"), F.lit(3))).alias("genres"),
        F.array_join(F.col("_f"), ",").alias("text"),
        reason.alias("reason"),
    )


def accepted_catalog_records(files: DataFrame) -> DataFrame:
    parsed = parse_catalog_records(files)
    return parsed.where(F.col("reason").isNull()).select(
        "path", "received_at", "record_no", "movieId", "title", "genres"
    )


def rejected_catalog_records(files: DataFrame) -> DataFrame:
    parsed = parse_catalog_records(files)
    return parsed.where(F.col("reason").isNotNull()).select("path", "received_at", "record_no", "text", "reason")
