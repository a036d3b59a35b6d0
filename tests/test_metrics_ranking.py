"""Hand-checkable goldens for metrics, cold-start policies, ties and NDCG."""

import math

import pytest
from pyspark.sql import functions as F

from cinerank.operators import metrics, profile

NAN = float("nan")

# (userId, movieId, rating, prediction): a wrong order, a one-row user, a tie
# broken by movie id, a perfect order and an unscorable (cold) movie.
TINY_PREDICTIONS = [
    (1, 10, 3.0, 4.5), (1, 20, 5.0, 4.0), (1, 30, 1.0, 2.0),
    (2, 10, 4.0, 3.5),
    (3, 10, 2.0, 3.0), (3, 20, 4.0, 3.0),
    (4, 10, 5.0, 4.0), (4, 20, 3.0, 3.0), (4, 99, 1.0, NAN),
]

TINY_RATINGS = [
    (1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0), (2, 10, 4.5), (2, 30, 0.5), (3, 20, 4.0), (3, 40, 2.0), (10, 10, 5.0),
]


@pytest.fixture(scope="module")
def preds(spark):
    return spark.createDataFrame(TINY_PREDICTIONS, "userId long, movieId long, rating double, prediction double")


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame(TINY_RATINGS, "userId long, movieId long, rating double")


def test_profile_of_tiny_ratings(tiny):
    o = profile.overview(tiny).first()
    assert (o.nb_ratings, o.nb_users, o.nb_movies, o.nb_good_movies) == (8, 4, 4, 1)
    d = profile.matrix_density(tiny).first()
    assert d.percentage == pytest.approx(50.0)
    stats = {r.summary: r for r in profile.describe(tiny, ["rating"]).collect()}
    assert stats["mean"].rating == pytest.approx(3.5)
    assert stats["stddev"].rating == pytest.approx(1.581139, abs=1e-6)


def test_empty_input_gives_null_density_and_metrics(spark):
    empty = spark.createDataFrame([], "userId long, movieId long, rating double, prediction double")
    d = profile.matrix_density(empty).first()
    assert (d.nb_users, d.nb_ratings, d.percentage) == (0, 0, None)
    m = metrics.regression_summary(empty).first()
    assert m.rmse is None and m.n_scored == 0


def test_rmse_under_three_cold_start_policies(preds):
    keep = metrics.rmse_keeping_cold(preds).first()
    assert math.isnan(keep.rmse) and keep.n_cold == 1
    drop = metrics.rmse_dropping_cold(preds).first()
    assert drop.rmse == pytest.approx(0.968246, abs=1e-6)
    assert (drop.n_scored, drop.n_dropped) == (8, 1)
    fill = metrics.rmse_filling_cold(preds, 28 / 9).first()
    assert fill.rmse == pytest.approx(1.152620, abs=1e-6)
    assert fill.n_filled == 1


def test_fill_touches_predictions_only(spark):
    df = spark.createDataFrame([(1, 1, None, NAN)], "userId long, movieId long, rating double, prediction double")
    row = metrics.fill_cold(df, 3.0).first()
    assert row.rating is None and row.prediction == 3.0


def test_regression_metrics_after_drop(preds):
    m = {r.metric: r.value for r in metrics.regression_metrics_long(preds).collect()}
    assert m["mse"] == pytest.approx(0.9375)
    assert m["mae"] == pytest.approx(0.875)
    assert m["r2"] == pytest.approx(0.459459, abs=1e-6)
    assert m["var"] == pytest.approx(0.546875)
    assert m["rmse"] == pytest.approx(math.sqrt(0.9375))


def test_regression_metrics_agree_with_spark_evaluator(preds):
    from pyspark.ml.evaluation import RegressionEvaluator

    scorable = preds.where(~F.isnan("prediction"))
    ours = {r.metric: r.value for r in metrics.regression_metrics_long(preds).collect()}
    for name in ("mse", "rmse", "mae", "r2", "var"):
        theirs = RegressionEvaluator(metricName=name, labelCol="rating").evaluate(scorable)
        assert ours[name] == pytest.approx(theirs, rel=1e-9)


def test_listings_come_back_in_order(spark, smoke_dir):
    from cinerank.plans import primitives, profiling

    movies = [r.movieId for r in profiling.ratings_per_movie(spark, smoke_dir).collect()]
    assert movies == sorted(movies) and len(movies) > 1
    scored = [(-r.prediction, r.movieId) for r in primitives.sort_by_prediction(spark, smoke_dir).collect()]
    assert scored == sorted(scored) and len(scored) > 1
