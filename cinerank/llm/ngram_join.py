"""Exact Jaccard join of documents on word n-grams by vertical partitioning.

The order of all n-grams (by hash) is cut into fragments, and each document's
set falls into one segment per fragment.  Two sets as similar as asked differ
in so few n-grams that, with more fragments than that, some segment is the
same in both.  Equal segments therefore find every similar pair, and a phrase
that many documents share does not, as its n-grams are spread over fragments
filled up by the rest of each text.  For the pairs found, each fragment counts
its own part of the overlap, and the parts are summed per pair.

Documents with equal sets count as one.  Within a group of equal segments only
links to the group's first member, or to the first in a block of documents, are
tried at first, then one link between each component there and the next.
Further pairs are tried just where members still lie in different components,
so a large group of near copies never turns into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.components import connected_components
from cinerank.llm.staging import stage, stage_parts, staged
from cinerank.session import release_dropped

COUNTED_FRAGMENTS = 8
KEY_PARTS = 4  # a power of two
MOST_SENT = 4_000_000  # ids sent to every executor, about 200 MB
LEAST_BITS = 512
ODD = np.uint64(0x9E3779B97F4A7C15)
FIRST_SIZE = 8  # sets up to this size form the first size class; each further one reaches half as far again


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of a standard mixing generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of a text's distinct word n-grams; a text of fewer words is one n-gram."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(n, len(words))
    grams = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        grams = _mix(grams * ODD + hashes[i:len(hashes) - width + 1 + i])
    return np.unique(grams)


def size_classes(size: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """(class, fragments, differences) for each size class in which a set of this size is indexed.

    That is its own class and, if larger partners lie there, the next.
    ``differences`` is how many n-grams a similar set of that class can differ in.
    """
    upper, c = FIRST_SIZE, 0
    while upper < size:
        upper, c = upper * 3 // 2, c + 1
    for _ in range(2):
        most = 2 * upper * (100 - percent) // (100 + percent)
        own = min(size * (100 - percent) // percent, (size + upper) * (100 - percent) // (100 + percent))
        yield c, most + most // 16 + 2, own
        if 100 * size < percent * (upper + 1):
            return
        upper, c = upper * 3 // 2, c + 1


def segment_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys that are equal for equal segments of one size class; two similar sets share one at least.

    Empty segments say little, as many sets have them.  Where two sets have no
    other segment in common, they differ in every segment that is not empty,
    so a set with more of those than possible differences leaves them out.
    """
    if not len(grams):
        return np.zeros(0, np.int64)
    sums, keys = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(grams))]), []
    for c, fragments, differences in size_classes(len(grams), percent):
        edges = (np.arange(1, fragments, dtype=np.float64) * (2.0**64 / fragments)).astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(grams, edges), [len(grams)]])
        own = _mix((sums[cuts[1:]] - sums[cuts[:-1]]) * ODD + (np.arange(fragments) + (c << 40)).astype(np.uint64))
        filled = cuts[1:] > cuts[:-1]
        keys.append(own[filled] if filled.sum() > differences else own)
    return np.concatenate(keys).view(np.int64)


def _parity(grams: np.ndarray, bits: int) -> np.ndarray:
    """Bits that are each the parity of the n-grams that fall on it: sets differ in at least as many n-grams as bits.

    ``bits`` is a power of two; the halves of a longer row add up to the shorter one.
    """
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _whole_parity(grams: np.ndarray) -> np.ndarray:
    """Parity with at least one bit for each n-gram."""
    return _parity(grams, max(LEAST_BITS, 1 << max(0, len(grams) - 1).bit_length()))


def _indexed(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            sets = [ngram_set(text.as_py(), n) for text in rows.column("text")]
            digests = [np.array([_mix(g).sum(), _mix(g * ODD).sum()], np.uint64).view(np.int64) for g in sets]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.list_(pa.int64())),
                 pa.array([_whole_parity(g) for g in sets], pa.list_(pa.int64())),
                 pa.array([_parity(g, LEAST_BITS) for g in sets], pa.list_(pa.int64())),
                 pa.array([segment_keys(g, percent) for g in sets], pa.list_(pa.int64()))],
                names=["doc_id", "size", "digest", "parity", "brief", "keys"])


def _keyed(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[pa.RecordBatch]:
    """(key, block, doc_id): each key of a part once per block of documents, with block null and its first document there.

    All documents of a block that share a key follow with that first document
    as their block.  So a key has no more rows without a block than there are
    blocks, however many documents have it.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            lists = rows.column("keys")
            docs = np.repeat(rows.column("doc_id").to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False))
            keys = lists.flatten().to_numpy()
            own = keys & (KEY_PARTS - 1) == part
            keys, docs = keys[own], docs[own]
            order = np.lexsort((docs, keys))
            keys, docs = keys[order], docs[order]
            first = np.ones(len(keys), bool)
            first[1:] = keys[1:] != keys[:-1]
            group = np.cumsum(first) - 1
            heads = docs[first]
            shared = np.bincount(group, minlength=len(heads))[group] > 1
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([keys[first], keys[shared]])),
                pa.concat_arrays([pa.nulls(len(heads), pa.int64()), pa.array(heads[group[shared]], pa.int64())]),
                pa.array(np.concatenate([heads, docs[shared]]), pa.int64())], names=["key", "block", "doc_id"])


def _segments(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    edges = (np.arange(1, COUNTED_FRAGMENTS, dtype=np.float64) * (2.0**64 / COUNTED_FRAGMENTS)).astype(np.uint64)
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows, ids, fragments, grams = batch.slice(at, 1000), [], [], []
            for doc, text in zip(rows.column("doc_id").to_pylist(), rows.column("text")):
                own = ngram_set(text.as_py(), n)
                for i, part in enumerate(np.split(own.view(np.int64), np.searchsorted(own, edges))):
                    if len(part):
                        ids.append(doc), fragments.append(i), grams.append(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(fragments, pa.int32()), pa.array(grams, pa.list_(pa.int64()))],
                names=["doc_id", "fragment", "grams"])


def _named(sets: DataFrame, side: str, *others: str) -> DataFrame:
    """Columns of one side, a or b, of a join of documents."""
    return sets.select(*others, F.col("doc_id").alias(side), F.col("size").alias(f"size_{side}"),
                       F.col("parity").alias(f"parity_{side}"))


# Parity bits in which two sets differ, after the longer row of bits was folded; similar sets have at most one length between them.
DIFFERING_BITS = """
aggregate(zip_with(
    if(size(parity_a) > size(parity_b), zip_with(slice(parity_a, 1, size(parity_b)), slice(parity_a, size(parity_b) + 1, size(parity_b)), (x, y) -> x ^ y), parity_a),
    if(size(parity_b) > size(parity_a), zip_with(slice(parity_b, 1, size(parity_a)), slice(parity_b, size(parity_a) + 1, size(parity_a)), (x, y) -> x ^ y), parity_b),
    (x, y) -> bit_count(x ^ y)), 0, (sum, bits) -> sum + bits)
"""


def _possible(percent: int) -> Column:
    """Whether sizes and parities leave room for the similarity; never false for a similar pair."""
    return (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")) & (
        (100 + percent) * F.expr(DIFFERING_BITS) <= (100 - percent) * (F.col("size_a") + F.col("size_b")))


def _sent(ids: DataFrame) -> DataFrame:
    """``ids`` to be sent to the large table they are joined with, which then stays in place, unless they are too many."""
    return F.broadcast(ids) if ids.count() <= MOST_SENT else ids


def _similar(pairs: DataFrame, sets: DataFrame, rows: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose overlap, counted per fragment and summed, is large enough.

    Sizes and parities rule most pairs out, so only the documents of those that
    are left get segments, which are deleted once the overlaps are known.
    """
    side = lambda x: _named(sets, x)
    possible = (pairs.join(side("a"), "a").join(side("b"), "b").where(_possible(percent))
                .select("a", "b", (F.col("size_a") + F.col("size_b")).alias("total")))
    # Written first, as small tables of known size allow to pick texts and segments out in place.
    possible = stage(possible, "possible-pairs")
    compared = stage(possible.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "documents-compared")
    segments = rows.join(_sent(compared), "doc_id", "left_semi").mapInArrow(
        lambda batches: _segments(batches, n), "doc_id long, fragment int, grams array<long>")
    with staged(segments, "segments") as segments:
        left = segments.select(F.col("doc_id").alias("a"), "fragment", F.col("grams").alias("grams_a"))
        right = segments.select(F.col("doc_id").alias("b"), "fragment", F.col("grams").alias("grams_b")).join(
            possible.select("b").distinct(), "b", "left_semi")
        parts = possible.join(left, "a").join(right, ["b", "fragment"])
        overlap = parts.groupBy("a", "b", "total").agg(F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("common"))
        return stage(overlap.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b"), "links")


def _split_groups(members: DataFrame, joined: DataFrame) -> DataFrame:
    """(key, doc_id, component, low) of the segment groups in several components, ``low`` being the first of them."""
    placed = members.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(split.select("key", "low"), "key")


def _unique(docs: DataFrame) -> bool:
    """Whether every row has a doc_id of its own."""
    counts = docs.groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return not counts.agg(F.max((F.col("n") > 1) | F.col("id").isNull())).first()[0]


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` for every row, written out, as a second reading might number them otherwise."""
    return stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")


def _row_groups(numbered: DataFrame, n: int, percent: int) -> DataFrame:
    """(_row, doc_id, n_shingles, first): ``first`` has the smallest doc_id of the row's group and its _row."""
    groups = _groups(numbered.select(F.col("_row").alias("doc_id"), "text"), n, percent).withColumnRenamed("doc_id", "_row")
    placed = stage(groups.join(numbered.select("_row", F.col("doc_id").cast("long").alias("doc_id")), "_row"), "row-groups")
    firsts = placed.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return placed.join(firsts, "component_id").drop("component_id")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Words are separated by ASCII white space and A-Z is lower-cased.  Documents
    whose n-gram sets have a Jaccard similarity of ``percent`` / 100 or more are
    linked, and a component is named by its smallest doc_id.  Documents without
    words, null texts included, have no n-grams and stay alone.  Rows that
    repeat a doc_id are documents of their own; a table that has any is copied
    once to number its rows.  ``percent`` must be 70 or more.
    """
    rows = docs.select("doc_id", "text")
    if _unique(rows):
        return _groups(rows, n, percent)
    return _row_groups(_numbered(rows), n, percent).select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The row with the smallest doc_id of each group that ``near_duplicates`` finds; one of them if it is repeated."""
    if _unique(docs):
        copies = stage(_groups(docs.select("doc_id", "text"), n, percent).where("doc_id != component_id").select("doc_id"), "copies")
        return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    numbered = _numbered(docs)
    copies = _row_groups(numbered, n, percent).where("_row != first._row").select("_row")
    return numbered.join(copies, "_row", "left_anti").select(*docs.columns)


def _equal_segments(keyed: DataFrame, part: int) -> DataFrame:
    """(key, doc_id, head): documents that share one of a part of all keys, and the first of them."""
    rows = keyed.mapInArrow(lambda batches: _keyed(batches, part), "key long, block long, doc_id long")
    group = Window.partitionBy("key", "block")
    return rows.withColumns({"head": F.min("doc_id").over(group), "last": F.max("doc_id").over(group)}).where(
        "head < last").select("key", "doc_id", "head")


def _components(members: DataFrame, sets: DataFrame, rows: DataFrame, n: int, percent: int) -> DataFrame:
    """(node, component) of the similar documents among those that share a segment.

    The overlaps of each round are written before the next, and the shuffle
    files they took are freed.
    """
    def similar(pairs: DataFrame) -> DataFrame:
        release_dropped(sets.sparkSession)
        return _similar(pairs, sets, rows, n, percent)

    stars = members.where("doc_id != head").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct()
    joined = stage(connected_components(similar(stars)), "joined")

    # In each segment group that still lies in several components, they are strung together by one pair each.
    # Groups overlap and pick other documents, so this joins most that belong together.
    ends = _split_groups(members, joined).groupBy("key", "component").agg(
        F.min(F.struct(F.xxhash64("key", "doc_id").alias("lot"), "doc_id")).alias("end"))
    before = F.lag("end.doc_id").over(Window.partitionBy("key").orderBy("end"))
    neighbours = ends.select(before.alias("a"), F.col("end.doc_id").alias("b")).where("a is not null")
    strung = neighbours.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    strung = stage(strung, "pairs-strung")
    joined = stage(connected_components(joined.toDF("a", "b").unionByName(similar(strung))), "joined")

    # What is still apart is tried in full.  One side leaves out the group's first component.
    placed = stage(_split_groups(members, joined).join(sets.select("doc_id", "size", F.col("brief").alias("parity")), "doc_id"), "split-groups")
    apart = _named(placed.where("component != low"), "a", "key", F.col("component").alias("component_a"))
    every = _named(placed, "b", "key", "low", F.col("component").alias("component_b"))
    across = (F.col("component_a") != F.col("component_b")) & ((F.col("component_b") == F.col("low")) | (F.col("a") < F.col("b")))
    rest = apart.withColumnRenamed("key", "k").join(every, (F.col("k") == F.col("key")) & across & _possible(percent)).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    tried = stars.unionByName(strung)
    more = similar(rest.join(tried, ["a", "b"], "left_anti"))
    return connected_components(joined.toDF("a", "b").unionByName(more))


def _groups(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``near_duplicates`` of rows with unique ids."""
    if percent < 70:
        raise ValueError("percent must be at least 70")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    index = rows.mapInArrow(
        lambda batches: _indexed(batches, n, percent),
        "doc_id long, size long, digest array<long>, parity array<long>, brief array<long>, keys array<long>")
    with staged(index, "ngram-index") as keyed:
        index = stage(keyed.drop("keys"), "ngram-sets")
        whole = index.select("doc_id", "size", F.col("digest")[0].alias("d0"), F.col("digest")[1].alias("d1")).where("size > 0")
        firsts = whole.groupBy("size", "d0", "d1").agg(F.min("doc_id").alias("first"))
        classes = stage(whole.join(firsts, ["size", "d0", "d1"]).select("doc_id", "first"), "equal-sets")
        repeated = stage(classes.where("doc_id != first").select("doc_id"), "repeated-sets")
        distinct = keyed.join(_sent(repeated), "doc_id", "left_anti").select("doc_id", "keys")
        members = stage_parts((_equal_segments(distinct, part) for part in range(KEY_PARTS)), "equal-segments")

    involved = stage(members.select("doc_id").distinct(), "documents-involved")
    sets = stage(index.select("doc_id", "size", "parity", "brief").join(involved, "doc_id", "left_semi"), "candidate-sets")
    components = _components(members, sets, rows, n, percent)
    release_dropped(docs.sparkSession)
    return (
        index.select("doc_id", F.col("size").alias("n_shingles"))
        .join(classes, "doc_id", "left")
        .join(components.withColumnRenamed("node", "first"), "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
    )
