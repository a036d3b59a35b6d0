"""Quality classifier trained without labelled documents.

Simple heuristics each vote on a text: good, poor or no opinion.  Expectation-
maximisation over the votes of all documents estimates how reliable each one
is, and so how likely every text is to be good.  A linear scorer over hashed
character pairs and the votes learns these probabilities and generalises to
texts on which the heuristics are silent or disagree.

A null or empty text, on which no heuristic has an opinion, is as likely to be
good as any other.  Long texts are judged whole; repeated rows are judged alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm import weak_labels
from cinerank.llm.weak_labels import ABSTAIN, NO, YES

DIMS = 1024
HEURISTICS = 6
VOTE_MARK = 0.3  # about the size of a frequent byte pair's feature
SYMBOLS = b"#*$%&|<>{}[]~^\\"
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123)) + bytes(range(128, 256))


def _graded(value: float, good: float, poor: float) -> int:
    """YES up to ``good``, NO from ``poor`` on, no opinion between."""
    return YES if value <= good else NO if value >= poor else ABSTAIN


def votes(text: str) -> list[int]:
    """Votes of the heuristics: symbols, capitals, letters, echoed words, variety of words, repeated lines.

    Only the first has an opinion on texts of fewer than ten words.
    """
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [ABSTAIN] * HEURISTICS
    size = sum(map(len, words))
    count = lambda chars: size_all - len(raw.translate(None, chars))
    size_all = len(raw)
    symbols = _graded(count(SYMBOLS) / size, 0.01, 0.05)
    if len(words) < 10:
        return [symbols] + [ABSTAIN] * (HEURISTICS - 1)
    letters = count(LETTERS)
    echoes = sum(a == b for a, b in zip(words, words[1:]))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [
        symbols,
        _graded(count(CAPITALS) / max(1, letters), 0.15, 0.5),
        _graded(1 - letters / size, 0.1, 0.3),
        _graded(echoes / len(words), 0.02, 0.2),
        _graded(1 - len(set(words)) / math.sqrt(len(words)) / 4, 0.6, 0.85),
        _graded(1 - len(set(lines)) / len(lines), 0.1, 0.4),
    ]


def features(text: str, voted: list[int]) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs, marks for the votes of either kind, and a constant."""
    x = np.frombuffer(b" " + text.encode("utf-8", "replace") + b" ", np.uint8).astype(np.uint32)
    pairs = ((x[:-1] << 8 | x[1:]) * np.uint32(2654435761)) >> 22
    out = np.sqrt(np.bincount(pairs, minlength=DIMS) / len(pairs)).astype(np.float32)
    marks = [VOTE_MARK * (vote == side) for side in (NO, YES) for vote in voted]
    return np.concatenate([out, np.array([*marks, 1], np.float32)])


def train(x: np.ndarray, p: np.ndarray, rounds: int = 400, ridge: float = 1e-4) -> np.ndarray:
    """Weights of a logistic scorer for soft labels ``p``, by accelerated gradient descent."""
    step = 4 / max(1e-9, float((x * x).sum(axis=1).mean()))
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(rounds):
        slope = x.T @ (1 / (1 + np.exp(-x @ ahead)) - p) / len(x) + ridge * ahead
        new = ahead - step * slope
        ahead, w = new + i / (i + 3) * (new - w), new
    return w


def _mapped(docs: DataFrame, row, schema: str, *types: pa.DataType) -> DataFrame:
    """One output row per document from ``row(text)``; a null text counts as empty."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                out = list(zip(*(row(text.as_py() or "") for text in part.column("text"))))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, t) for c, t in zip(out, types))], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def fit(docs: DataFrame, max_texts: int = 8000) -> np.ndarray:
    """Scorer weights from the votes on all ``docs`` (doc_id, text).

    The scorer itself is trained on about ``max_texts`` texts, picked by the
    hash of the text.  Without documents its weights are 0.
    """
    voted = _mapped(docs, lambda text: (votes(text),), "doc_id long, votes array<int>", pa.list_(pa.int32()))
    counts = {tuple(r.votes): r["count"] for r in voted.groupBy("votes").count().collect()}
    model = weak_labels.fit(counts, separate_faults=True)
    share = min(1.0, max_texts / max(1, sum(counts.values())))
    sample = docs.where(F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(1_000_003)) < share * 1_000_003)

    def example(text: str) -> tuple[list[int], bytes]:
        voted = votes(text)
        return voted, features(text, voted).tobytes()

    rows = _mapped(sample, example, "doc_id long, votes array<int>, x binary", pa.list_(pa.int32()), pa.binary())
    rows = rows.dropDuplicates(["x"]).orderBy("doc_id").collect()
    if not rows:
        return np.zeros(DIMS + 2 * HEURISTICS + 1, np.float32)
    x = np.frombuffer(b"".join(r.x for r in rows), np.float32).reshape(len(rows), -1)
    return train(x, model.posterior(np.array([r.votes for r in rows])).astype(np.float32))


def probability(text: str, weights: np.ndarray) -> float:
    """How likely a text is good."""
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, float(features(text, votes(text)) @ weights)))))


def score(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """(doc_id, score, kept) for every row of ``docs``: the probability that its text is good, and whether it reaches ``threshold``."""
    def one(text: str) -> tuple[float, bool]:
        p = probability(text, weights)
        return p, p >= threshold

    return _mapped(docs, one, "doc_id long, score double, kept boolean", pa.float64(), pa.bool_())


def keep_good(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text reaches ``threshold``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(
                [probability(text.as_py() or "", weights) >= threshold for text in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
