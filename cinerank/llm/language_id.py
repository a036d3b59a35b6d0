"""Language of a text by the nearest of several centroids per language.

A text becomes a TF-IDF vector of hashed letter trigrams of unit length.  Each
language has a few centroids, found by clustering sample texts, so that its
different kinds of text need not share one mean.  The closest centroid by
cosine names the language; a text further from it than nearly all texts it was
built from is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.staging import stage

BITS = 12
DIMS = 1 << BITS
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
UNKNOWN = "und"


class Centroids(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    vectors: np.ndarray
    radius: np.ndarray  # least cosine of an accepted text


def trigram_counts(text: str) -> np.ndarray:
    """Counts of hashed trigrams over the lower-case letters of a whole text, other characters as single blanks."""
    words = text.lower().encode("utf-8", "replace").translate(LETTERS).split()
    x = np.frombuffer(b" " + b" ".join(words) + b"  ", np.uint8).astype(np.uint32)
    grams = (x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761)
    return np.bincount(grams >> (32 - BITS), minlength=DIMS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from mutually distant seeds: centroids and each row's cosine to its own."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        nearest = (vectors @ centres.T).max(axis=1)
        centres = np.vstack([centres, vectors[nearest.argmin()]])
    for _ in range(rounds):
        member = (vectors @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([vectors[member == i].sum(axis=0) if (member == i).any() else centres[i]
                                  for i in range(len(centres))]))
    return centres, vectors @ centres.T


def fit(labelled: DataFrame, per_language: int = 1000, centroids: int = 4, outliers: float = 0.005) -> Centroids:
    """Learn from (text, lang) rows; rows without text or language are left out.

    About ``per_language`` different texts of each language are used, picked by
    the hash of the text, or all of them if there are fewer.  ``outliers`` is the share of them that the rejection
    distance of their centroid leaves outside.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    digest = F.xxhash64("text")
    counts = {r.lang: r["count"] for r in rows.select("lang", digest).distinct().groupBy("lang").count().collect()}
    if not counts:
        return Centroids([], np.ones(DIMS), np.zeros((0, DIMS)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    sample = rows.where(F.pmod(digest, F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003).distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [trigram_counts(text) for text in batch["text"]]
            grams = [np.flatnonzero(x) for x in found]
            yield pd.DataFrame({"lang": batch["lang"], "grams": grams, "counts": [x[g] for x, g in zip(found, grams)]})

    sparse = stage(sample.mapInPandas(count, "lang string, grams array<int>, counts array<long>"), "language-sample")
    n = sparse.count()
    idf = np.full(DIMS, np.log(1 + n))
    for r in sparse.select(F.explode("grams").alias("gram")).groupBy("gram").count().collect():
        idf[r.gram] = np.log((1 + n) / (1 + r["count"])) + 0.01

    def clustered(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.zeros((len(group), DIMS), np.float32)
        for i, (grams, counts) in enumerate(zip(group["grams"], group["counts"])):
            vectors[i, grams] = counts
        centres, cosines = cluster(_unit(vectors * idf.astype(np.float32)), centroids)
        own = cosines.argmax(axis=1)
        radius = [float(np.quantile(cosines[own == i, i], outliers)) if (own == i).any() else 1.0
                  for i in range(len(centres))]
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": list(centres.astype(np.float64)), "radius": radius})

    found = sparse.groupBy("lang").applyInPandas(clustered, "lang string, centre array<double>, radius double").collect()
    found.sort(key=lambda r: (r.lang, r.centre))
    return Centroids([r.lang for r in found], idf, np.array([r.centre for r in found]), np.array([r.radius for r in found]))


def predict(docs: DataFrame, model: Centroids) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row of ``docs`` (doc_id, text).

    The score is the cosine to the nearest centroid.  A text that is null or
    has no letter is ``und`` with score 0 and rejected, as is every text if
    the model has no language.
    """
    vectors, radius, languages = model.vectors.astype(np.float32), model.radius, np.array([*model.languages, UNKNOWN])
    idf = model.idf.astype(np.float32)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = rows.column("text").to_pylist()
                known = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts]) & bool(len(vectors))
                best, score = np.full(len(texts), len(languages) - 1), np.zeros(len(texts))
                if known.any():
                    tf = np.stack([trigram_counts(t) for t, k in zip(texts, known) if k]).astype(np.float32)
                    cosines = _unit(tf * idf) @ vectors.T
                    best[known], score[known] = cosines.argmax(axis=1), cosines.max(axis=1).clip(0, 1)
                rejected = ~known | (score < np.append(radius, 2)[best])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(languages[best].tolist(), pa.string()), pa.array(score), pa.array(rejected)],
                    names=["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        nearest, "doc_id long, lang_pred string, score double, rejected boolean")
