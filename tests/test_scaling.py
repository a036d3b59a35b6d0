"""Plans and settings that keep memory and disk in bounds as tables grow."""

import os
import re

from pyspark.sql import functions as F

from cinerank.operators import als, profile, published_lists
from cinerank.plans import primitives
from cinerank.sources import uploads


def test_every_iteration_of_a_fit_frees_its_shuffle_files(spark):
    assert als.make_als().getCheckpointInterval() == 1


def test_blocks_grow_with_the_ratings():
    assert [als.default_blocks(n) for n in (0, 100_000_000, 600_000_000)] == [10, 10, 60]


def test_distinct_movies_of_users_take_one_shuffle_and_no_table_of_pairs(spark):
    rows = spark.createDataFrame([(1, 2, 3.0), (1, 3, 4.0), (1, 2, 4.0), (2, 2, 5.0), (2, None, 1.0)], "userId long, movieId long, rating double")
    for grouped in (profile.user_rating_profile(rows), profile.distinct_items_per_user(rows)):
        plan = grouped._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "HashAggregate(keys=[userId#" in plan
        assert not re.search(r"Aggregate\(keys=\[userId#\d+L, movieId", plan)
    assert {(r.userId, r.n_movies) for r in profile.distinct_items_per_user(rows).collect()} == {(1, 2), (2, 1)}


def test_list_changes_group_users_after_their_only_shuffle(spark):
    lists = spark.sql("select timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(r.id) as run_at, u.id as userId, "
                      "cast(1 as int) as rank, u.id + r.id as movieId, 'model' as source from range(2) r cross join range(3) u")
    changed = published_lists.list_changes(lists)
    plan = changed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(userId") == 1
    assert not re.search(r"Aggregate\(keys=\[userId#\d+L, movieId", plan)
    assert {tuple(r) for r in changed.collect()} == {(u, 1, 1, 0, 0) for u in range(3)}


def test_genre_raters_count_each_user_once_a_month(spark, scratch):
    spark.sql("select * from values (1L, 1L, 3D, 0L), (1L, 1L, 4D, 86400L), (1L, 2L, 4D, 0L), (2L, 1L, 1D, 0L), (2L, 1L, 1D, 3000000L) "
              "as t(userId, movieId, rating, timestamp)").write.parquet(os.path.join(scratch, "movie_ratings.parquet"))
    spark.sql("select * from values (1L, 'a', 'Drama|War'), (2L, 'b', 'War') as t(movieId, title, genres)").write.parquet(
        os.path.join(scratch, "movie_catalog.parquet"))
    got = primitives.sql_view(spark, scratch)
    shuffles = re.findall(r"hashpartitioning\(([^)]*)", got._jdf.queryExecution().executedPlan().toString())
    assert not any("genre#" in keys and "userId" in keys for keys in shuffles)
    assert {(r.genre, str(r.month), r.n_raters) for r in got.collect()} == {
        ("Drama", "1970-01-01", 2), ("War", "1970-01-01", 2), ("Drama", "1970-02-01", 1), ("War", "1970-02-01", 1)}


def test_scored_ratings_are_shuffled_without_factors(spark):
    rows = spark.createDataFrame([(u, m, float(1 + (u * m) % 5)) for u in range(6) for m in range(5)], "userId long, movieId long, rating double")
    model = als.fit_als(rows, als.FactorSettings(rank=3, max_iter=2))
    asked = rows.unionByName(spark.createDataFrame([(99, 1, 3.0), (1, 99, 3.0)], rows.schema))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # no side is small by itself
    try:
        scored = als.score(model, asked)
        plan = scored._jdf.queryExecution().executedPlan().toString()
        got = {(r.userId, r.movieId): r.prediction for r in scored.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastHashJoin") == 1
    assert not re.search(r"hashpartitioning\([^)]*movieId", plan)
    expected = {(r.userId, r.movieId): r.prediction for r in model.transform(asked).collect()}
    assert {k: repr(v) for k, v in got.items()} == {k: repr(v) for k, v in expected.items()} and len(got) == 32


def test_uploads_are_parsed_by_several_tasks(spark):
    files = spark.range(40).selectExpr(
        "concat('f', id) as path", "timestamp_ntz'2024-01-01 00:00:00' as received_at",
        "concat('userId,movieId,rating,timestamp\n', id + 1, ',1,4.0,0') as body")
    lines = uploads.accepted_rating_lines(files.union(files)).withColumn("part", F.spark_partition_id()).collect()
    assert len(lines) == 40 and len({r.part for r in lines}) > 1
