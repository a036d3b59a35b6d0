"""Factor-model invariants and exact recommendation lists checked by brute force."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators import als
from cinerank.sources import tables


@pytest.fixture(scope="module")
def valid(spark, smoke_dir):
    return tables.ratings_columns(tables.valid_ratings(tables.ratings(spark, smoke_dir))).cache()


@pytest.fixture(scope="module")
def model(valid):
    return als.fit_als(valid, als.FactorSettings())


def _factors(frame):
    return {int(r.id): np.array(r.features, dtype=np.float64) for r in frame.collect()}


def _user_rows(valid):
    rows = {}
    for r in valid.select("userId", "movieId", "rating").collect():
        rows.setdefault(r.userId, []).append((r.movieId, r.rating))
    return rows


def test_user_factors_solve_normal_equations(valid, model):
    users, items = _factors(model.userFactors), _factors(model.itemFactors)
    rank = len(next(iter(items.values())))
    worst = 0.0
    for u, rows in _user_rows(valid).items():
        a = np.zeros((rank, rank))
        b = np.zeros(rank)
        for m, r in rows:
            v = items[m]
            a += np.outer(v, v)
            b += r * v
        a += 0.1 * len(rows) * np.eye(rank)
        worst = max(worst, np.linalg.norm(a @ users[u] - b) / np.linalg.norm(b))
    assert worst < 1e-4


def test_in_sample_rmse_beats_the_global_mean(valid, model):
    scored = als.score(model, valid)
    ours = scored.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).first()[0]
    base = valid.agg(F.stddev_pop("rating")).first()[0]
    assert ours < base


def test_prediction_is_dot_product_and_nan_when_unknown(spark, model):
    users, items = _factors(model.userFactors), _factors(model.itemFactors)
    u, m = next(iter(users)), next(iter(items))
    pairs = spark.createDataFrame([(u, m), (u, 10**9), (10**9, m), (2**40, m)], "userId long, movieId long")
    rows = {(r.userId, r.movieId): r for r in als.score_pairs(model, pairs).collect()}
    assert rows[(u, m)].prediction == pytest.approx(float(users[u] @ items[m]), rel=1e-5)
    assert np.isnan(rows[(u, 10**9)].prediction) and rows[(u, 10**9)].known_movie is False
    assert np.isnan(rows[(10**9, m)].prediction) and rows[(10**9, m)].known_user is False
    assert rows[(2**40, m)].known_user is False
    narrow = pairs.where(F.col("userId") < 2**31)
    scored = als.score(model, narrow).collect()
    assert sum(np.isnan(r.prediction) for r in scored) == 2
    assert dict(scored[0].asDict()).keys() >= {"userId", "movieId", "prediction"}


def test_wide_or_null_ids_are_rejected_before_fitting(spark):
    wide = spark.createDataFrame([(1, 2**33, 4.0)], "userId long, movieId long, rating double")
    with pytest.raises(ValueError, match="32-bit"):
        als.fit_als(wide)
    nulls = spark.createDataFrame([(None, 1, 4.0)], "userId long, movieId long, rating double")
    with pytest.raises(ValueError, match="null"):
        als.fit_als(nulls)


def test_implicit_factors_solve_their_equations(valid):
    model = als.fit_als(valid, replace(als.FactorSettings(), implicit=True, alpha=1.0))
    users, items = _factors(model.userFactors), _factors(model.itemFactors)
    v_all = np.array(list(items.values()))
    gram = v_all.T @ v_all
    rank = gram.shape[0]
    worst = 0.0
    for u, rows in list(_user_rows(valid).items())[:200]:
        a = gram.copy()
        b = np.zeros(rank)
        for m, r in rows:
            v = items[m]
            c = 1 + r
            a += (c - 1) * np.outer(v, v)
            b += c * v
        a += 0.1 * len(rows) * np.eye(rank)
        worst = max(worst, np.linalg.norm(a @ users[u] - b) / np.linalg.norm(b))
    assert worst < 1e-4


def test_nonnegative_factors(valid):
    model = als.fit_als(valid, replace(als.FactorSettings(), nonnegative=True))
    feats = als.factor_table(model).select(F.explode("features").alias("x"))
    assert feats.where("x < 0").count() == 0


def test_save_and_load_round_trip_refuses_overwrite(model, scratch):
    path = f"{scratch}/model"
    als.save_model(model, path)
    with pytest.raises(Exception):
        als.save_model(model, path)
    loaded = als.load_model(path)
    a = sorted(map(tuple, als.factor_table(model).collect()), key=repr)
    b = sorted(map(tuple, als.factor_table(loaded).collect()), key=repr)
    assert a == b
    als.save_model(model, path, overwrite=True)


def test_nonnegative_factors_are_optimal_for_their_users(valid):
    model = als.fit_als(valid, replace(als.FactorSettings(), nonnegative=True))
    users, items = _factors(model.userFactors), _factors(model.itemFactors)
    rank = len(next(iter(items.values())))
    worst = 0.0
    for u, rows in list(_user_rows(valid).items())[:300]:
        a = 0.1 * len(rows) * np.eye(rank)
        b = np.zeros(rank)
        for m, r in rows:
            a += np.outer(items[m], items[m])
            b += r * items[m]
        grad = a @ users[u] - b
        scale = max(1.0, np.linalg.norm(b))
        # Optimality over u >= 0: zero gradient on free entries, no descent direction on bound ones.
        free = users[u] > 1e-6
        worst = max(worst, np.max(np.abs(grad[free]), initial=0.0) / scale,
                    np.max(-grad[~free], initial=0.0) / scale)
    assert worst < 1e-3


def test_holdout_eval_reports_nan_exactly_when_rows_are_cold(spark, smoke_dir):
    from cinerank.plans import models

    rows = {r.side: r for r in models.holdout_eval(spark, smoke_dir).collect()}
    assert rows["train"].n_cold == 0 and np.isfinite(rows["train"].rmse)
    assert (rows["test"].n_cold > 0) == bool(np.isnan(rows["test"].rmse))


def test_published_lists_split_users_between_sources(spark, smoke_dir, scratch):
    from cinerank.plans import models

    lists = models.publish_recommendations(spark, smoke_dir, scratch)
    per_user = lists.groupBy("userId").agg(F.countDistinct("source").alias("n")).where("n > 1")
    assert per_user.count() == 0
    popular = lists.where("source = 'popular'").select("userId", "rank", "movieId")
    fallback = models.cold_user_fallback(spark, smoke_dir).select("userId", "rank", "movieId")
    assert sorted(map(tuple, popular.collect())) == sorted(map(tuple, fallback.collect()))
    assert spark.read.json(f"{scratch}/runs").count() == 1
