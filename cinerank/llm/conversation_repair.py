"""Cheapest repair of conversations: an optional system turn, then user and assistant in turn.

A turn may be kept, given the role of user or assistant, or deleted, and empty
turns may be inserted.  What the rest of a conversation costs depends only on
the role that came last, so it is a vector of four numbers, worked out from the
last turn to the first.

A long conversation is cut into chunks that are worked out at the same time,
each from a guessed vector at its end.  Only differences within a vector
matter, and they soon no longer depend on the guess.  So a chunk is worked out
again only if the vector that its successor begins with differs from the one it
was given by more than a constant, and passes end when there is none left.
A last walk from the first turn on then follows the cheapest edits.  It reads
texts in order and keeps none, so a conversation may be of any length.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.staging import stage

BLANKS = " \t\n\v\f\r"
CHANGE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs; keeping a turn is free, keeping a text that is cut off is not
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)

# What came last: nothing, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FOLLOWS = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
DUE = (USER, USER, ASSISTANT, USER)  # the role that an inserted or changed turn gets after each
ROLE = {USER: "user", ASSISTANT: "assistant"}
END = bytes([0, 2 * INSERT, INSERT, 0])

Vector = bytes  # of four costs


@lru_cache(maxsize=65536)
def costs_before(symbol: int, after: Vector) -> tuple[int, ...]:
    """Cost of the rest from a turn on, for each role before it, given the cost after it.

    ``symbol`` is the turn's role (START for any other) plus four times its fault.
    """
    fault, role = divmod(symbol, 4)
    costs = []
    for last in range(4):
        options = [DELETE + after[last]]
        if fault < BLANK:
            extra = CUT_OFF * (fault == TRUNCATED)
            options.append(CHANGE + extra + after[DUE[last]])
            if (last, role) in FOLLOWS:
                options.append(extra + after[role])
        costs.append(min(options))
    for _ in range(2):  # at most two turns are inserted in a row
        costs = [min(cost, INSERT + costs[DUE[last]]) for last, cost in enumerate(costs)]
    return tuple(costs)


def vector_before(symbols: bytes, end: Vector) -> Vector:
    """Cost vector before a run of turns, less its smallest entry."""
    for symbol in reversed(symbols):
        costs = costs_before(symbol, end)
        least = min(costs)
        end = bytes([c - least for c in costs])
    return end


@lru_cache(maxsize=65536)
def edits(symbol: int, after: Vector, last: int) -> tuple[tuple[tuple[str, int], ...], int, int]:
    """((initial, role), ...), cost and last role of the cheapest edits at a turn, the first by alphabet on ties."""
    costs, (fault, role), taken, spent = costs_before(symbol, after), divmod(symbol, 4), [], 0
    extra = CUT_OFF * (fault == TRUNCATED)
    while True:
        if costs[last] == DELETE + after[last]:
            return (*taken, ("D", last)), spent + DELETE, last
        if costs[last] == INSERT + costs[DUE[last]]:
            last = DUE[last]
            taken.append(("I", last))
            spent += INSERT
            continue
        if (last, role) in FOLLOWS and costs[last] == extra + after[role]:
            return (*taken, ("K", role)), spent + extra, role
        return (*taken, ("R", DUE[last])), spent + CHANGE + extra, DUE[last]


KEYS = "conv_id long, turn long, role string, digest binary"
CHUNKS = f"{KEYS}, chunk long, open boolean, symbols binary, end binary, head binary"


def _chunked(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Chunks of the sorted turns of one partition.

    ``open`` marks those whose conversation may go on in another chunk; the
    others got the right vector at once.
    """
    chunks, first, symbols, at, inner, before = [], None, bytearray(), 0, False, None

    def close(whole: bool) -> None:
        chunks.append((*first[:4], (first[4] << 33) + at, not whole, bytes(symbols), END, vector_before(symbols, END)))

    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            conv, _, role, _, _, fault, later = row
            if first is not None and (conv != first[0] or len(symbols) == size):
                close(inner and conv != first[0])
                inner, first, symbols, at = conv != first[0], None, bytearray(), at + 1
            if fault < BLANK and (later or row[:4] == before):
                fault = DUPLICATE
            first, before = first or row, row[:4]
            symbols.append(INITIALS.get(role[:1], START) + 4 * fault)
        yield _batch(chunks, CHUNK_TYPES)
        chunks = []
    if first is not None:
        close(False)
        yield _batch(chunks, CHUNK_TYPES)


CHUNK_TYPES = {"conv_id": pa.int64(), "turn": pa.int64(), "role": pa.string(), "digest": pa.binary(), "chunk": pa.int64(),
               "open": pa.bool_(), "symbols": pa.binary(), "end": pa.binary(), "head": pa.binary()}


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def _worked_out_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for *row, symbols, end, head, due in zip(*[c.to_pylist() for c in batch.columns]):
            rows.append((*row, symbols, end, head) if due is None else (*row, symbols, due, vector_before(symbols, due)))
        yield _batch(rows, CHUNK_TYPES)


def _sorted_keys(turns: DataFrame) -> DataFrame:
    """Turns with null roles and texts as one space, and with what orders them: turn, role and a digest of both texts."""
    texts = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    return texts.withColumn("digest", F.unhex(F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)))


def _chunks(rows: DataFrame, size: int) -> DataFrame:
    """All chunks with the cost vectors at their ends, right up to a constant."""
    spark = rows.sparkSession
    body = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(body == "", BLANK).when(F.substring(body, -1, 1).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    keys = stage(rows.select("conv_id", "turn", "role", "digest", fault.alias("fault")), "turn-keys")
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    repeated = (keys.where(F.col("fault") < BLANK).groupBy(F.col("conv_id").alias("of"), F.col("digest").alias("same"))
                .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    marked = keys.join(repeated, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("same")), "left")
    order = ["conv_id", "turn", "role", "digest"]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = stage(
        marked.select(*order, "fault", F.coalesce(place > F.col("first"), F.lit(False)).alias("later"))
        .repartitionByRange(ranges, *order).sortWithinPartitions(*order)
        .select(*order, F.spark_partition_id().cast("long").alias("part"), "fault", "later")
        .mapInArrow(lambda batches: _chunked(batches, size), CHUNKS), "turn-chunks")

    linked = chunks.where("open")
    following = F.lead("head").over(Window.partitionBy("conv_id").orderBy("chunk"))
    while True:
        due = linked.select("chunk", "end", F.coalesce(following, F.lit(END)).alias("due")).where("due != end")
        due = stage(due.select("chunk", "due"), "due-vectors")
        if due.isEmpty():
            return chunks.where("not open").unionByName(linked)
        linked = stage(linked.join(due, "chunk", "left").select(*CHUNK_TYPES, "due").mapInArrow(_worked_out_again, CHUNKS), "turn-chunks")


def _in_order(turns: DataFrame, conversations: DataFrame | None, chunk: int) -> DataFrame:
    """Each conversation's turns in order, every chunk before the first of its turns."""
    rows = _sorted_keys(turns)
    both = rows.withColumn("kind", F.lit(2)).unionByName(
        _chunks(rows, chunk).drop("open", "head").withColumn("kind", F.lit(1)), allowMissingColumns=True)
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        both = both.unionByName(ids.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", "kind", "chunk").select(
        "conv_id", "turn", "role", "text", "kind", "symbols", "end")


class _Walk:
    """Follows the cheapest edits through one conversation."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.last, self.cost, self.written = conv_id, START, 0, 0
        self.plan, self.audit, self.digest = deque(), [], hashlib.sha256()
        self.faults, self.illegal, self.initial = [0] * 4, 0, None
        self.lowest, self.highest, self.distinct = None, None, 0

    def add_chunk(self, symbols: bytes, end: Vector) -> None:
        part = deque()
        for i in range(len(symbols) - 1, -1, -1):
            part.appendleft((symbols[i], end))
            end = vector_before(symbols[i:i + 1], end)
        self.plan.extend(part)

    def take(self, turn: int | None, role: str, text: str) -> list[tuple]:
        symbol, after = self.plan.popleft()
        self.faults[symbol // 4] += 1
        self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        if turn is not None and turn != self.highest:
            self.lowest, self.highest, self.distinct = turn if self.lowest is None else self.lowest, turn, self.distinct + 1
        steps, cost, self.last = edits(symbol, after, self.last)
        self.cost += cost
        return self._write(steps, role, text)

    def finish(self) -> list[tuple]:
        steps, last = [], self.last
        while END[last]:
            last = DUE[last]
            steps.append(("I", last))
        self.cost += INSERT * len(steps)
        return self._write(steps, "", "")

    def _write(self, steps, role: str, text: str) -> list[tuple]:
        turns = []
        for edit, state in steps:
            self.audit.append(edit)
            if edit != "D":
                new = (role if edit == "K" else ROLE[state], "" if edit == "I" else text)
                self.digest.update(f"{chr(10) if self.written else ''}{new[0]}:{new[1]}".encode())
                turns.append((self.conv_id, self.written, edit, *new))
                self.written += 1
        return turns

    def summary(self) -> tuple:
        gaps = 0 if self.highest is None else self.highest - self.lowest + 1 - self.distinct
        return (self.conv_id, gaps, self.faults[BLANK], self.faults[DUPLICATE], self.faults[TRUNCATED], self.illegal,
                self.cost, "".join(self.audit), self.digest.hexdigest())


TURNS = {"conv_id": pa.int64(), "position": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string()}
SUMMARY = {"conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
           "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}


def _walked(batches: Iterator[pa.RecordBatch], summaries: bool) -> Iterator[pa.RecordBatch]:
    walk, types = None, SUMMARY if summaries else TURNS
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            out = []
            for conv, turn, role, text, kind, symbols, end in zip(*[c.to_pylist() for c in batch.slice(at, 1000).columns]):
                if walk is None or conv != walk.conv_id:
                    if walk is not None:
                        turns = walk.finish()
                        out += [walk.summary()] if summaries else turns
                    walk = _Walk(conv)
                if kind == 1:
                    walk.add_chunk(symbols, end)
                elif kind == 2:
                    turns = walk.take(turn, role, text)
                    out += [] if summaries else turns
            yield _batch(out, types)
    if walk is not None:
        turns = walk.finish()
        yield _batch([walk.summary()] if summaries else turns, types)


def repair(turns: DataFrame, chunk: int = 4096) -> DataFrame:
    """The repaired conversations of ``turns`` (conv_id, turn, role, text): (conv_id, position, edit, role, text).

    ``edit`` is K for a kept turn, R for one with a new role and I for an
    inserted one.  Further columns are ignored, and an empty table gives an
    empty result; see ``audit`` for ties, nulls and faults.
    """
    return _in_order(turns, None, chunk).mapInArrow(
        lambda batches: _walked(batches, False), "conv_id long, position long, edit string, role string, text string")


def audit(turns: DataFrame, conversations: DataFrame | None = None, chunk: int = 4096) -> DataFrame:
    """One row per conversation: its faults, and the cost, edits and digest of its cheapest repair.

    Turns are taken by number, nulls first, those of one number by role and
    then by a digest of the text.  A null role or text counts as one space;
    turns without ``conv_id`` are one conversation.  A turn's fault is the
    first of: blank text, role and text as in an earlier turn (so repeated rows
    are duplicates), text that doesn't end in ``.``, ``!`` or ``?``.  The first
    two must go.  ``gaps`` counts missing turn numbers, and ``illegal``
    neighbours whose roles can't follow each other.  ``audit`` has one letter
    for each Keep, Rerole, Delete and Insert; of equally cheap repairs it is the
    first by alphabet.  ``repaired_sha256`` is that of the lines ``role:text``.

    ``conversations`` (conv_id) names further ones to report although they have
    no turns.  ``chunk`` is the most turns that are worked out in one go.
    """
    return _in_order(turns, conversations, chunk).mapInArrow(
        lambda batches: _walked(batches, True),
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
