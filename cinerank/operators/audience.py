"""Audiences for movies that nobody has rated, from how much each user likes their genres.

Movies with the same set of genres share one audience, so users are scored
for sets of genres.  Each task keeps only the best of its own users for each
set, and only those are exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.dense import rank_in_groups
from cinerank.operators.taste import MID_SCALE, genre_set

SETS_AT_ONCE = 4096
USERS_AT_ONCE = 2048


def _best(score: np.ndarray, users: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` greatest positive scores, ties by smallest user id."""
    liking = np.flatnonzero(score > 0)
    if len(liking) > n:
        liking = liking[score[liking] >= np.partition(score[liking], -n)[-n]]
    return liking[np.lexsort((users[liking], -score[liking]))][:n]


def _audiences(liking: DataFrame, sets: list[list[str]], n: int) -> DataFrame:
    """(genres, userId, score): the ``n`` best users of every partition of ``liking`` for each of ``sets``."""
    names = sorted({genre for genres in sets for genre in genres})
    places = {genre: i for i, genre in enumerate(names)}
    member = np.array([[genre in genres for genre in names] for genres in map(set, sets)], float).T
    sizes = member.sum(axis=0)

    def keep_best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(sets)
        for batch in batches:
            for at in range(0, len(batch), USERS_AT_ONCE):
                rows = batch.iloc[at:at + USERS_AT_ONCE]
                table = np.zeros((len(rows), len(names)))
                for i, (genres, likings) in enumerate(zip(rows["genres"], rows["likings"])):
                    for genre, value in zip(genres, likings):
                        if genre in places:
                            table[i, places[genre]] = value
                scores = table @ member / sizes
                for i in np.flatnonzero((scores > 0).any(axis=0)):
                    users = np.append(best[i][0], rows["userId"].to_numpy())
                    score = np.append(best[i][1], scores[:, i])
                    first = _best(score, users, n)
                    best[i] = users[first], score[first]
        for genres, (users, score) in zip(sets, best):
            if len(users):
                yield pd.DataFrame({"genres": [genres] * len(users), "userId": users, "score": score})

    return liking.mapInPandas(keep_best, "genres array<string>, userId long, score double")


def launch_lists(current: DataFrame, rated: DataFrame, catalog: DataFrame, n: int = 100) -> DataFrame:
    """(movieId, rank, userId, score, title): the ``n`` users who suit each catalog movie without any rating best.

    ``current`` holds one rating per user and movie, and ``rated`` every movie
    that has a row.  A user's liking of a genre is the sum of rating - 2.75
    over their catalog movies of that genre, and the score for a movie the mean
    liking of its genres.  Only scores above 0 count; ties go to the smaller
    user id.  Movies without a genre have no audience.
    """
    films = catalog.select("movieId", "title", genre_set().alias("genres")).where(F.size("genres") > 0)
    new = films.join(rated.select("movieId").distinct(), "movieId", "left_anti").persist()
    liking = current.join(films, "movieId").select("userId", F.explode("genres").alias("genre"), (F.col("rating") - MID_SCALE).alias("liking"))
    liking = liking.groupBy("userId", "genre").agg(F.sum("liking").alias("liking"))
    people = liking.groupBy("userId").agg(F.collect_list(F.struct("genre", "liking")).alias("all")).select(
        "userId", F.col("all.genre").alias("genres"), F.col("all.liking").alias("likings"))

    # Sets of genres grow with the names in use, not with movies; however many there are, each pass takes a bounded number.
    sets = [list(r.genres) for r in new.select("genres").distinct().toLocalIterator()]
    passes = [_audiences(people, sets[at:at + SETS_AT_ONCE], n) for at in range(0, len(sets), SETS_AT_ONCE)]
    if not passes:
        return new.select("movieId", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("userId"), F.lit(0.0).alias("score"), "title").where(F.lit(False))
    best = passes[0]
    for more in passes[1:]:
        best = best.unionByName(more)
    ranked = rank_in_groups(best, ["genres"], {"rank": [F.col("score").desc(), F.col("userId").asc()]}).where(F.col("rank") <= n)
    return new.join(ranked, "genres").select("movieId", F.col("rank").cast("int").alias("rank"), "userId", "score", "title")
