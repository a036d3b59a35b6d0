"""Near-duplicate vectors by a pivot-permutation index.

Seeded random directions serve as reference points.  A vector is described by
the few it lies nearest to, in order, and entered in the inverted lists of the
first ones.  Two vectors of one list that share enough reference points are
candidates, and their exact cosine decides.

Equal vectors count as one.  A long list is cut into blocks, and every pair of
blocks is compared in a task of its own.  It returns no pairs, only how many
links each vector has there and to which group it belongs, so that thousands
of near copies never turn into all of their pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.components import connected_components
from cinerank.llm.staging import stage

NEAREST = 5  # reference points that describe a vector
LISTED = 3  # the nearest of them, in whose lists it is entered
SHARED = 2  # reference points that two candidates have in common at least
STRIP = 256  # rows of a block compared at once


def reference_points(count: int, dimensions: int) -> np.ndarray:
    """Up to ``count`` random directions, the same on every machine; rows of unit length.

    Few dimensions get fewer: where points lie closer together than similar
    vectors do, such vectors no longer have the same ones nearby.
    """
    count = min(count, max(8, dimensions * dimensions // 8))
    points = np.random.default_rng([count, dimensions]).standard_normal((count, dimensions))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _described(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """Usable vectors with a digest and their nearest reference points."""
    points: dict[int, np.ndarray] = {}
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
            for i, value in enumerate(rows.column("vector")):
                numbers = value.values
                if numbers is None or numbers.null_count or not len(numbers):
                    continue
                vector = numbers.to_numpy(zero_copy_only=False) + 0.0  # turns -0.0 into 0.0, which equals it
                if np.isfinite(vector).all() and vector.any():
                    by_length.setdefault(len(vector), []).append((i, vector))
            order, digests, nearest = [], [], []
            for length, found in by_length.items():
                if length not in points:
                    points[length] = reference_points(count, length)
                matrix = np.stack([v for _, v in found])
                closeness = matrix @ points[length].T
                top = np.argpartition(-closeness, NEAREST, axis=1)[:, :NEAREST]
                top = np.take_along_axis(top, np.argsort(-np.take_along_axis(closeness, top, 1), axis=1), 1)
                order += [i for i, _ in found]
                digests += [hashlib.blake2b(v.tobytes(), digest_size=16).digest() for v in matrix]
                nearest += list(top.astype(np.int32))
            kept = rows.take(pa.array(order, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [kept.column("id"), kept.column("label"), kept.column("vector"), pa.array(digests, pa.binary()),
                 pa.array(nearest, pa.list_(pa.int32()))], names=["id", "label", "vector", "digest", "nearest"])


def _root(parent: np.ndarray) -> np.ndarray:
    """Every node's root, by pointer jumping."""
    while True:
        above = parent[parent]
        if (above == parent).all():
            return parent
        parent = above


def _joined(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after the links (a, b) have been added."""
    while True:
        parent = _root(parent)
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))


def _compared(rows: pa.Table, least: float) -> pa.Table:
    """(node, n_links, root) of the vectors of two blocks of one list, or of one block with itself."""
    block, low = rows["block"].to_numpy(), rows["low"][0].as_py()
    rows = rows.take(pa.array(np.argsort(block != low, kind="stable")))
    split = int((block == low).sum())
    whole = rows["low"][0].as_py() == rows["high"][0].as_py()
    pivot = rows["pivot"][0].as_py()
    nodes, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
    flat = lambda name: rows[name].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(nodes), -1)
    unit, nearest = flat("vector").astype(np.float64), flat("nearest")
    unit /= np.abs(unit).max(axis=1, keepdims=True)  # so that no square is too large or small
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links, parent, right = np.zeros(len(nodes), np.int64), np.arange(len(nodes)), slice(0 if whole else split, len(nodes))
    for at in range(0, split, STRIP):
        left = slice(at, min(at + STRIP, split))
        shared = np.zeros((left.stop - at, len(nodes) - right.start), np.uint8)
        earlier = np.zeros(shared.shape, bool)
        for i in range(NEAREST):
            for j in range(NEAREST):
                same = nearest[left, i][:, None] == nearest[right, j][None, :]
                shared += same
                if i < LISTED and j < LISTED:  # the pair meets in another list too, and counts in the first
                    earlier |= same & (nearest[left, i] < pivot)[:, None]
        candidates = (shared >= SHARED) & ~earlier
        if not candidates.any():
            continue
        linked = candidates & (unit[left] @ unit[right].T >= least)
        if whole:
            linked[np.arange(left.stop - at), np.arange(at, left.stop)] = False
        else:
            links[right] += copies[left] @ linked
        links[left] += linked @ copies[right]
        a, b = np.nonzero(linked)
        parent = _joined(parent, a + at, b + right.start)
    found = links > 0
    return pa.table({"node": nodes[found], "n_links": links[found], "root": nodes[_root(parent)][found]})


def near_duplicates(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, least: float = 0.98,
                    block: int = 2048) -> DataFrame:
    """(id, n_links, component_id) for every row of ``vectors``.

    Two vectors of one label are linked if their cosine in double precision is
    ``least`` or more and the index finds them.  Just above 0.98 it misses about
    one pair in a hundred; it is not meant for much lower values.  ``n_links``
    counts the vectors linked directly, and ``component_id`` is the smallest id
    reachable by links.

    Rows stay alone whose label or vector is null, or whose vector is empty,
    zero, or holds a null or non-finite number.  Vectors of different length
    are never linked.  Repeated rows are vectors of their own.  No more than
    two blocks of ``block`` vectors are compared in one task.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    points = 2 ** math.ceil(math.log2(max(64, math.sqrt(rows.count()))))  # lists grow with the root of the table
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    described = stage(rows.where("label is not null and vector is not null").mapInArrow(
        lambda batches: _described(batches, points),
        f"id long, label {kinds['label']}, vector {kinds['vector']}, digest binary, nearest array<int>"), "described-vectors")

    same = described.groupBy("label", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"), F.min(F.struct("vector", "nearest")).alias("one"))
    nodes = stage(same.select("label", "digest", "copies", "first", "one.*", F.monotonically_increasing_id().alias("node")), "distinct-vectors")

    entries = nodes.select("node", "copies", "vector", "nearest", "label", F.size("vector").alias("length"),
                           F.explode(F.slice("nearest", 1, LISTED)).alias("pivot"))
    one_list = ["label", "length", "pivot"]
    sizes = nodes.select("label", F.size("vector").alias("length"), F.explode(F.slice("nearest", 1, LISTED)).alias("pivot"))
    sizes = stage(sizes.groupBy(*one_list).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 1"),
                  "long-lists")
    dealt = entries.join(sizes, one_list, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = dealt.select(*one_list, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                       "block", "node", "copies", "vector", "nearest")
    comparison = [*one_list, "low", "high"]  # each is dealt out on its own, also if the lists were joined by their keys
    found = stage(met.repartition(*comparison).groupBy(*comparison).applyInArrow(
        lambda table: _compared(table, least), "node long, n_links long, root long"), "vector-links")

    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("n_links").alias("found"))
    placed = nodes.select("label", "digest", "copies", "first", "node").join(links, "node", "left").join(components, "node", "left").select(
        "label", "digest", (F.col("copies") - 1 + F.coalesce("found", F.lit(0))).alias("n_links"), "first",
        F.coalesce("component", "node").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = placed.join(smallest, "component").select("label", "digest", "n_links", "component_id")
    linked = described.select("id", "label", "digest").join(groups, ["label", "digest"]).select("id", "n_links", "component_id")
    alone = rows.select("id", "label", "vector").where(~_usable("vector") | F.col("label").isNull())
    return linked.unionByName(alone.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")))


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: not null or empty, all numbers finite, one of them not zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))
