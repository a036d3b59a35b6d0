"""CSV, JSON and Parquet round trips and SQL over temp views."""

import os

from cinerank.sources import files, tables


def test_quoted_titles_stay_whole(spark, scratch):
    path = os.path.join(scratch, "movies.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('movieId,title,genres\n1,"Harbor, The (1999)",A|B\n2,"Say ""Hi"", Sam (2001)",C\n'
                 '3,"Two\nLines",D\n')
    rows = {r.movieId: r.title for r in files.read_catalog_csv(spark, path).collect()}
    assert rows == {1: "Harbor, The (1999)", 2: 'Say "Hi", Sam (2001)', 3: "Two\nLines"}


def test_round_trips_through_three_formats(spark, smoke_dir, scratch):
    ratings = tables.ratings(spark, smoke_dir)
    expected = sorted(map(tuple, ratings.collect()), key=repr)
    for fmt in ("csv", "json", "parquet"):
        out = os.path.join(scratch, fmt)
        writer = ratings.write.mode("overwrite")
        (writer.option("header", True).csv(out) if fmt == "csv" else writer.format(fmt).save(out))
        back = files.read_format(spark, out, fmt, tables.RATINGS_SCHEMA).select(*ratings.columns)
        assert sorted(map(tuple, back.collect()), key=repr) == expected


def test_sql_over_views_matches_dataframe(spark, smoke_dir):
    ratings = tables.ratings(spark, smoke_dir)
    files.register_views(spark, {"ratings_sql": ratings})
    by_sql = spark.sql("SELECT movieId, max(timestamp) AS last FROM ratings_sql GROUP BY movieId").collect()
    by_df = ratings.groupBy("movieId").agg({"timestamp": "max"}).collect()
    assert sorted(map(tuple, by_sql)) == sorted(map(tuple, by_df))


def test_empty_relation_is_the_identity_of_union(spark, smoke_dir):
    ratings = tables.ratings(spark, smoke_dir)
    assert tables.empty_like(ratings).unionByName(ratings).count() == ratings.count()
