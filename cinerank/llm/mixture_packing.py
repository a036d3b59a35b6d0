"""Pack documents into fixed-length token sequences that follow a source mixture.

Every source is a queue of tokens.  Deficit round-robin serves the queues in
quanta: the queue that is furthest behind its target share goes next, so each
window of the output holds the sources in the target proportions to within one
quantum, and what a window owes a source is carried into the next.

The schedule has a closed form.  Quantum j of queue s is due at (j + 1) / w_s;
the number of quanta of any other queue that are due earlier is a division, and
so is the place of each token in the output.  A task therefore needs only the
place of its documents within their queues, and deficits carry across tasks
without any task waiting for another.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.staging import stage

# Pre-tokenisation pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 0
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256  # one id wherever a text holds it, as in the vocabulary's JSON file
QUEUES = 4096
SHARES = 2**20
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 32  # longer runs without a blank are encoded each time, so the words remembered stay within about 200 MB
SLICE = 2**20  # numbers that the schedule works on at once


class Encoder:
    """Byte-level BPE ids as little-endian 16-bit numbers, remembering words seen before."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: SPECIAL_ID})
        self._words: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return array("H", self._bpe.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """A space after anything but white space always starts a new pre-token, so words can be encoded apart.

        Runs of white space form tokens of their own; texts where a space ends
        or continues one are encoded whole.
        """
        if SPECIAL in text:
            return array("H", self._bpe.encode(text, allowed_special="all")).tobytes()
        if "  " in text or not text:
            return self._ids(text)
        known = self._words
        if len(known) > CACHED_WORDS:
            known.clear()
        first, *rest = text.split(" ")
        if rest and first[-1:].isspace():
            return self._ids(text)
        out = [self._ids(first)]
        for i, word in enumerate(rest, 1):
            ids = known.get(word)
            if ids is None:
                ids = self._ids(" " + word)
                if word[-1:].isspace():
                    if i < len(rest):
                        return self._ids(text)
                elif len(word) <= CACHED_LENGTH:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def _tokenised(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    part, used = TaskContext.get().partitionId(), {}
    encode = encoder(path).encode
    end = array("H", [END_ID]).tobytes()
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            ids = [encode(text.as_py() or "") + end for text in rows.column("text")]
            queues, starts = rows.column("queue").to_pylist(), []
            for queue, own in zip(queues, ids):
                starts.append(used.get(queue, 0))
                used[queue] = starts[-1] + len(own) // 2
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(queues, pa.int32()), pa.array([part] * len(ids), pa.int32()),
                 pa.array(starts, pa.int64()), pa.array([len(x) // 2 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "queue", "part", "start", "doc_tokens", "ids"])


class Schedule:
    """Where the tokens of each queue go in the output."""

    def __init__(self, tokens: Mapping[int, int], weights: Mapping[int, float], quantum: int):
        self.queues = {queue: i for i, queue in enumerate(sorted(tokens))}
        self.tokens = np.array([tokens[q] for q in self.queues], np.int64)
        share = np.array([weights[q] for q in self.queues], np.float64)
        self.shares = np.maximum(1, np.rint(share / share.sum() * SHARES)).astype(np.int64)
        self.quantum = quantum

    def places(self, queue: int, quanta: np.ndarray) -> np.ndarray:
        """Output position of the first token of each given quantum of a queue.

        Long documents are worked through in slices, so memory does not grow with quanta times queues.
        """
        size = max(1, SLICE // len(self.shares))
        return np.concatenate([self._places(queue, quanta[at:at + size]) for at in range(0, len(quanta), size)])

    def _places(self, queue: int, quanta: np.ndarray) -> np.ndarray:
        own = self.queues[queue]
        due = (quanta[:, None] + 1) * self.shares[None, :]
        earlier = np.where(np.arange(len(self.shares)) < own, due // self.shares[own],
                           (due - 1) // self.shares[own])
        earlier[:, own] = quanta
        return np.minimum(earlier * self.quantum, self.tokens[None, :]).sum(axis=1)


def cut(start: int, length: int, queue: int, schedule: Schedule, window: int) -> Iterator[tuple[int, int, int, int]]:
    """Pieces (offset in the document, length, sequence, offset there) of one document of a queue."""
    first, last = start // schedule.quantum, (start + length - 1) // schedule.quantum
    quanta = np.arange(first, last + 1)
    begin = np.maximum(quanta * schedule.quantum, start)
    end = np.minimum((quanta + 1) * schedule.quantum, start + length)
    place = schedule.places(queue, quanta) + begin - quanta * schedule.quantum
    open_piece = None
    for at, size, where in zip((begin - start).tolist(), (end - begin).tolist(), place.tolist()):
        while size:
            n = min(size, window - where % window)
            if open_piece and open_piece[2] == where // window and open_piece[3] + open_piece[1] == where % window:
                open_piece = (open_piece[0], open_piece[1] + n, *open_piece[2:])
            else:
                if open_piece:
                    yield open_piece
                open_piece = (at, n, where // window, where % window)
            at, size, where = at + n, size - n, where + n
    if open_piece:
        yield open_piece


def pack(docs: DataFrame, vocabulary: str | None = None, window: int = 1024, quantum: int = 256,
         mixture: Mapping[str, float] | None = None) -> DataFrame:
    """Pieces of all documents, each with its place in a sequence of at most ``window`` tokens.

    ``docs`` has doc_id, text and source.  A document is its byte-level BPE ids
    followed by id 0; a null or empty text is that one id.  ``vocabulary`` is
    the rank file, by default that in the folder TOKENIZER_DIR names.
    ``mixture`` weighs sources (unnamed ones count 1); without it each source
    has the share of its tokens, so all queues run dry together.  A queue that
    ends early leaves its place to the others.  Each source that ``mixture``
    names has a queue of its own.  The others, documents without a source
    included, are hashed to 4,096 queues and weighed by queue.

    Returns doc_id, start, length, doc_tokens, sequence_id, offset and ids
    (little-endian 32-bit).  Sequences are full but for the last one.  An empty
    table gives no rows; repeated rows are packed each time they occur.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    queue = F.pmod(F.xxhash64(F.coalesce(F.col("source").cast("string"), F.lit(""))), F.lit(QUEUES)).cast("int")
    named = {source: QUEUES + i for i, source in enumerate(mixture or {})}
    if named:
        own = F.create_map(*[F.lit(x) for item in named.items() for x in item])
        queue = F.coalesce(F.try_element_at(own, F.coalesce(F.col("source").cast("string"), F.lit(""))), queue)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"), queue.alias("queue"))
    tokens = stage(rows.mapInArrow(
        lambda batches: _tokenised(batches, path),
        "doc_id long, queue int, part int, start long, doc_tokens long, ids binary"), "tokens")

    sums = tokens.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("n"))
    before = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    totals = {r.queue: r.n for r in sums.groupBy("queue").agg(F.sum("n").alias("n")).collect()}
    weights: dict[int, float] = dict(totals)
    if mixture is not None:
        weights = dict.fromkeys(totals, 1.0) | {named[source]: float(weight) for source, weight in mixture.items()}
    schedule = Schedule(totals, weights, quantum) if totals else None

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                out: list[list] = [[] for _ in range(7)]
                for doc, queue_id, start, n, ids in zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns)):
                    wide = np.frombuffer(ids, "<u2").astype("<u4").tobytes()
                    for piece, size, sequence, offset in cut(start, n, queue_id, schedule, window):
                        for column, value in zip(out, (doc, piece, size, n, sequence, offset, wide[4 * piece:4 * (piece + size)])):
                            column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in out[:6]), pa.array(out[6], pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    placed = tokens.join(bases, ["queue", "part"]).select(
        "doc_id", "queue", (F.col("start") + F.col("base")).alias("start"), "doc_tokens", "ids")
    return placed.mapInArrow(
        pieces, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
