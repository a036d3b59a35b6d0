"""Factor-model jobs: fitting, scoring, evaluation, tuning and recommendation lists.

All models are Spark ML ALS with the settings in ``FactorSettings``: rank 10,
10 iterations and regParam 0.1 unless a job says otherwise.  Splits are the
seeded pair-hash splits of ``cinerank.operators.splits``.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.dense import rank_in_groups
from cinerank.operators import als, evaluation, metrics, profile, quality, ranking, recommend, saved_models, splits, taste, tuning
from cinerank.operators.profile import distinct_items_per_user
from cinerank.plans.evaluation import SEED, TRAIN_PCT, valid_rows
from cinerank.session import release_dropped
from cinerank.sources import sinks, tables, uploads, versioned

DEFAULT = als.FactorSettings()
TOP_N = 10
MIN_RATED = 5


def _fit(settings: als.FactorSettings = DEFAULT):
    return lambda train: als.fit_als(train, settings, validate=False)


def als_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """User and movie factors of the default explicit model over all valid ratings."""
    return als.factor_table(als.fit_als(valid_rows(spark, base_dir), DEFAULT))


def als_implicit_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Factors of the implicit-feedback model (confidence 1 + alpha * rating)."""
    return als.factor_table(als.fit_als(valid_rows(spark, base_dir), replace(DEFAULT, implicit=True, alpha=1.0)))


def als_nonnegative_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Factors of the explicit model constrained to non-negative entries."""
    return als.factor_table(als.fit_als(valid_rows(spark, base_dir), replace(DEFAULT, nonnegative=True)))


def als_in_sample_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE of the default model on the very rows it was trained on."""
    rows = valid_rows(spark, base_dir)
    model = als.fit_als(rows, DEFAULT)
    return metrics.rmse_dropping_cold(als.score(model, rows)).select("rmse", "n_scored")


def _holdout(spark: SparkSession, base_dir: str):
    rows = splits.holdout_split(valid_rows(spark, base_dir), TRAIN_PCT, SEED)
    train = rows.where(F.col("is_train")).drop("is_train")
    test = rows.where(~F.col("is_train")).drop("is_train")
    return train, test


def als_predict(spark: SparkSession, base_dir: str, factors_dir: str | None = None) -> DataFrame:
    """Holdout test rows scored by a model of the training rows (NaN when unscorable).

    The fitted factors are kept as a side table for later inspection or scoring.
    """
    train, test = _holdout(spark, base_dir)
    model = als.fit_als(train, DEFAULT)
    path = factors_dir or os.path.join(sinks.new_run_dir(spark, "holdout-factors"), "factors")
    sinks.replace_table(als.factor_table(model), path)
    return als.score(model, test).select("userId", "movieId", "rating", "timestamp", "prediction")


def holdout_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-sample and holdout RMSE of the default model, NaN where any row is unscorable."""
    train, test = _holdout(spark, base_dir)
    model = als.fit_als(train, DEFAULT)
    sides = []
    for side, frame in (("train", train), ("test", test)):
        m = metrics.rmse_keeping_cold(als.score(model, frame)).select(
            F.lit(side).alias("side"), "rmse", "n_rows", "n_cold"
        )
        sides.append(m)
    return sides[0].unionByName(sides[1])


def user_recommendations(spark: SparkSession, base_dir: str, user_id: int = 10) -> DataFrame:
    """One user's scorable, catalogued holdout movies, best predicted first, with title and genres."""
    train, test = _holdout(spark, base_dir)
    model = als.fit_als(train, DEFAULT)
    mine = test.where(F.col("userId") == user_id)
    scored = als.score(model, mine).where(metrics.is_scorable("prediction"))
    cat = tables.catalog(spark, base_dir).select("movieId", "title", "genres")
    joined = scored.join(cat, "movieId", "inner")
    order = [F.col("prediction").desc(), F.col("movieId").asc()]
    ranked = rank_in_groups(joined, ["userId"], {"position": order})
    return ranked.select(
        F.col("position").cast("int"), "userId", "movieId", "rating", "prediction", "title", "genres"
    )


def _full_model(spark: SparkSession, base_dir: str):
    rows = valid_rows(spark, base_dir)
    return rows, als.fit_als(rows, DEFAULT)


def top_n_all_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's ten best-scored movies among all the model knows."""
    _, model = _full_model(spark, base_dir)
    return recommend.top_n_items(model, TOP_N)


def top_n_unseen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's ten best-scored catalog movies without any row by that user."""
    _, model = _full_model(spark, base_dir)
    seen = tables.ratings(spark, base_dir).select("userId", "movieId")
    scratch = sinks.new_run_dir(spark, "top-n-unseen")
    lists = recommend.top_n_unseen(model, seen, tables.catalog(spark, base_dir), scratch, TOP_N)
    del model  # lists are made from a copy in files, so what the fit left can go first
    release_dropped(spark)
    return lists


def top_users_per_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's ten users with the highest predicted score."""
    _, model = _full_model(spark, base_dir)
    return recommend.top_n_users(model, TOP_N)


def similar_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's ten nearest movies by cosine similarity of factors."""
    _, model = _full_model(spark, base_dir)
    return recommend.similar_items(model, sinks.new_run_dir(spark, "similar-movies"), TOP_N)


def score_requested_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores for the distinct user-movie pairs named in accepted upload lines."""
    _, model = _full_model(spark, base_dir)
    pairs = uploads.accepted_rating_lines(tables.rating_files(spark, base_dir)).select("userId", "movieId").distinct()
    return als.score_pairs(model, pairs)


def _cold_users(valid: DataFrame) -> DataFrame:
    per_user = distinct_items_per_user(valid)
    return per_user.where((F.col("n_movies") >= 1) & (F.col("n_movies") < MIN_RATED)).select("userId")


def cold_user_fallback(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Popular unseen catalog movies for users with one to four rated movies, written as a table."""
    valid = valid_rows(spark, base_dir)
    seen = tables.ratings(spark, base_dir).select("userId", "movieId")
    lists = recommend.popular_unseen(valid, seen, tables.catalog(spark, base_dir), _cold_users(valid), TOP_N)
    path = os.path.join(out_dir or sinks.new_run_dir(spark, "fallback"), "recommendations")
    sinks.replace_table(lists, path)
    return spark.read.parquet(path)


def recommendation_lists(spark: SparkSession, model, valid: DataFrame, seen: DataFrame, cat: DataFrame) -> DataFrame:
    """Every user's ten-movie list with title and genres: model picks with enough ratings, popular picks otherwise."""
    per_user = distinct_items_per_user(valid)
    warm = per_user.where(F.col("n_movies") >= MIN_RATED).select("userId")
    cold = per_user.where(F.col("n_movies") < MIN_RATED).select("userId")
    scratch = sinks.new_run_dir(spark, "recommendation-lists")
    picks = recommend.top_n_unseen(model, seen, cat, scratch, TOP_N, users=warm).select(
        "userId", "rank", "movieId", F.lit("model").alias("source")
    )
    popular = recommend.popular_unseen(valid, seen, cat, cold, TOP_N).select(
        "userId", "rank", "movieId", F.lit("popular").alias("source")
    )
    lists = picks.unionByName(popular).join(cat.select("movieId", "title", "genres"), "movieId", "inner")
    return lists.select("userId", "rank", "movieId", "title", "genres", "source")


def build_recommendation_lists(spark: SparkSession, base_dir: str) -> tuple[DataFrame, als.FactorSettings]:
    """All lists from the snapshot and the settings of their model."""
    valid, model = _full_model(spark, base_dir)
    seen = tables.ratings(spark, base_dir).select("userId", "movieId")
    lists = recommendation_lists(spark, model, valid, seen, tables.catalog(spark, base_dir))
    del model
    release_dropped(spark)
    return lists, DEFAULT


def publish_recommendations(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build all lists, publish them as the table's next version, log the run, and read the table back.

    Readers (``versioned.read_current``) see the previous lists until the new ones are complete.
    """
    lists, settings = build_recommendation_lists(spark, base_dir)
    root = out_dir or sinks.new_run_dir(spark, "recommendations")
    table = os.path.join(root, "recommendations")
    versioned.write_next(lists, table, max(versioned.versions(spark, table), default=0))
    sinks.record_run(spark, os.path.join(root, "runs"), {"job": "publish_recommendations", **settings.as_dict()})
    return versioned.read_current(spark, table)[0]


def _search(spark: SparkSession, base_dir: str, reuse: bool = False):
    """The grid search on 90% of the valid ratings, and the other 10%; ``reuse`` loads an earlier search of the same rows."""
    rows = splits.validation_split(valid_rows(spark, base_dir), 10, 3, SEED)
    searched = rows.where(~F.col("is_validation"))
    validation = rows.where(F.col("is_validation")).drop("is_validation", "fold")
    root = os.path.join(sinks.scratch_root(spark), "cinerank-models")
    result = saved_models.search(searched, root, reuse, ranks=(1, 5, 10), max_iters=(20,), reg_params=(0.05, 0.1, 0.5))
    return result, validation


def grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-fold cross-validated RMSE of nine ALS settings on 90% of ratings."""
    result, _ = _search(spark, base_dir)
    return tuning.grid_table(spark, result)


def tuned_validation(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """RMSE of the refit winning setting on the untouched 10% validation rows; the model is saved to ``model_dir``, if given."""
    result, validation = _search(spark, base_dir, reuse=True)
    if model_dir:
        als.save_model(result.best_model, model_dir)
    return tuning.validate_best(result, validation)


def _tuned_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation rows scored by the refit winner of the grid search, NaN where it cannot."""
    result, validation = _search(spark, base_dir, reuse=True)
    result.best_model.setColdStartStrategy("nan")
    return als.score(result.best_model, validation)


def tuned_ndcg_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the tuned model ranks each user's validation rows."""
    return ranking.ndcg_per_user(_tuned_scores(spark, base_dir)).select("userId", "ndcg", "n_items", "n_cold")


def tuned_user_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's catalogued validation movies as the tuned model ranks them, with title and genres."""
    scored = _tuned_scores(spark, base_dir).where(metrics.is_scorable("prediction"))
    joined = scored.join(tables.catalog(spark, base_dir).select("movieId", "title", "genres"), "movieId")
    order = [F.col("prediction").desc(), F.col("movieId").asc(), F.col("rating").desc(), F.col("timestamp").asc()]
    return rank_in_groups(joined, ["userId"], {"position": order}).select(
        "userId", F.col("position").cast("int"), "movieId", "rating", "timestamp", "prediction", "title", "genres")


def repeated_holdout_als(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Mean holdout RMSE of the default model over four fresh 3:1 splits."""
    rows = valid_rows(spark, base_dir)
    als.check_ids(rows)
    return evaluation.repeated_holdout_evaluate(rows, k, _fit(DEFAULT))


def kfold_als(spark: SparkSession, base_dir: str) -> DataFrame:
    """4-fold and 10-fold cross-validated RMSE of the default model."""
    rows = valid_rows(spark, base_dir)
    als.check_ids(rows)
    return evaluation.kfold_evaluate(rows, [4, 10], _fit(DEFAULT), SEED)


def save_model_factors(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit, persist factors and settings, load without refitting, and return the loaded factors."""
    _, model = _full_model(spark, base_dir)
    path = model_dir or os.path.join(sinks.new_run_dir(spark, "model"), "als")
    als.save_model(model, path, overwrite=False)
    return als.factor_table(als.load_model(path))


def als_ndcg_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """NDCG of the default model's holdout predictions: unscorable rows dropped, and kept first."""
    train, test = _holdout(spark, base_dir)
    model = als.fit_als(train, DEFAULT)
    per_user = ranking.ndcg_per_user(als.score(model, test))
    dropped = ranking.ndcg_summary(per_user, "ndcg").select(
        F.lit("drop").alias("cold_start"), "n_users", "mean_ndcg", "max_ndcg", "min_ndcg")
    kept = ranking.ndcg_summary(per_user, "ndcg_ref").select(
        F.lit("keep").alias("cold_start"), "n_users", "mean_ndcg", "max_ndcg", "min_ndcg")
    return dropped.unionByName(kept)


END_TO_END_SCHEMA = (
    "nb_users bigint, nb_movies bigint, nb_ratings bigint, percentage double, best_rank int, best_max_iter int, "
    "best_reg_param double, validation_rmse double, n_validation bigint, n_ndcg_users bigint, mean_ndcg double, "
    "max_ndcg double, min_ndcg double, mean_ndcg_ref double, n_listed bigint"
)


def end_to_end(spark: SparkSession, base_dir: str, user_id: int = 10) -> DataFrame:
    """The whole study on one input: density, tuning, validation RMSE, NDCG and one user's list.

    The grid search picks settings on 90% of the valid ratings; its refit
    winner scores the other 10%, which feed the validation RMSE, the per-user
    NDCG summary (cold rows dropped, and kept as an unfiltered sort ranks
    them) and the ranked list of ``user_id``'s validation movies.  One row of
    scalar results.
    """
    density = profile.matrix_density(tables.ratings(spark, base_dir)).first()
    result, validation = _search(spark, base_dir)
    metric = tuning.validate_best(result, validation).first()
    model = result.best_model
    model.setColdStartStrategy("nan")
    scored = als.score(model, validation)
    per_user = ranking.ndcg_per_user(scored)
    ndcg = ranking.ndcg_summary(per_user, "ndcg").first()
    ndcg_ref = ranking.ndcg_summary(per_user, "ndcg_ref").first()
    cat = tables.catalog(spark, base_dir).select("movieId")
    listed = scored.where((F.col("userId") == user_id) & metrics.is_scorable("prediction")).join(cat, "movieId").count()
    best = result.best
    row = (
        density.nb_users, density.nb_movies, density.nb_ratings, density.percentage, best.rank, best.max_iter,
        float(best.reg_param), metric.rmse, metric.n_validation, ndcg.n_users, ndcg.mean_ndcg, ndcg.max_ndcg,
        ndcg.min_ndcg, ndcg_ref.mean_ndcg, listed,
    )
    return spark.createDataFrame([row], END_TO_END_SCHEMA)


def profile_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrated movies of the genres that users with one to four rated movies scored high."""
    valid = valid_rows(spark, base_dir)
    current = quality.latest_per_pair(valid).join(_cold_users(valid), "userId", "left_semi")
    counts = valid.groupBy("movieId").agg(F.count(F.lit(1)).alias("n_ratings"))
    seen = tables.ratings(spark, base_dir).select("userId", "movieId").join(_cold_users(valid), "userId", "left_semi")
    return taste.profile_lists(current, seen, tables.catalog(spark, base_dir), counts, TOP_N)
