"""Splits are disjoint, complete and independent of partitioning; dense indexes are exact ranks."""

from cinerank.functions.dense import dense_index
from cinerank.operators import splits
from cinerank.sources import tables


def test_holdout_is_independent_of_partitioning(spark, smoke_dir):
    rows = tables.valid_ratings(tables.ratings(spark, smoke_dir))
    a = splits.holdout_split(rows.repartition(1)).groupBy("is_train").count().collect()
    b = splits.holdout_split(rows.repartition(7, "timestamp")).groupBy("is_train").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_copies_of_a_pair_share_a_side_and_a_fold(spark):
    df = spark.createDataFrame([(5, 7, 1.0, 1), (5, 7, 2.0, 2), (5, 7, 3.0, 3)], "userId long, movieId long, rating double, timestamp long")
    assert splits.holdout_split(df).select("is_train").distinct().count() == 1
    assert splits.kfold_assign(df, 10).select("fold").distinct().count() == 1


def test_known_hash_value(spark):
    df = spark.createDataFrame([(10, 5)], "userId long, movieId long")
    # md5('42:10:5') starts with 8e606f0f, which is 2388684559 as an unsigned 32-bit number.
    assert splits.with_pair_hash(df).first().h == 2388684559


def test_folds_are_disjoint_and_complete(spark, smoke_dir):
    rows = tables.valid_ratings(tables.ratings(spark, smoke_dir))
    parts = splits.kfold_parts([4, 10])
    assert list(parts) == [(4, f) for f in range(4)] + [(10, f) for f in range(10)]
    held = splits.with_part_hashes(rows, parts.values())
    for k in (4, 10):
        times = sum(part.holds().cast("int") for key, part in parts.items() if key[0] == k)
        assert [r.times for r in held.select(times.alias("times")).distinct().collect()] == [1]


def test_repeated_holdout_rounds_differ(spark, smoke_dir):
    rows = tables.valid_ratings(tables.ratings(spark, smoke_dir))
    parts = splits.repeated_holdout_parts(4)
    held = splits.with_part_hashes(rows, parts.values())
    tests = [set(map(tuple, held.where(parts[r,].holds()).select("userId", "movieId").collect())) for r in (1, 2)]
    assert tests[0] != tests[1]


def test_subset_keeps_whole_users(spark, smoke_dir):
    rows = tables.ratings(spark, smoke_dir)
    sub = splits.subset_by_users(rows, 0.1)
    chosen = sub.select("userId").distinct()
    assert rows.join(chosen, "userId", "left_semi").count() == sub.count()
    share = chosen.count() / rows.select("userId").distinct().count()
    assert 0.05 < share < 0.15


def test_dense_index_is_rank_and_stable(spark):
    values = [(v,) for v in (900, 5, 2**40, 17, 5, 33, 2**35)]
    df = spark.createDataFrame(values, "id long")
    first = {r.id: r.idx for r in dense_index(df, "id", n_buckets=3).collect()}
    second = {r.id: r.idx for r in dense_index(df.repartition(5), "id", n_buckets=2).collect()}
    distinct = sorted({v for (v,) in values})
    assert first == {v: i for i, v in enumerate(distinct)}
    assert first == second
