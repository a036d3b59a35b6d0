"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

The rows of each tree are ranked, and two neighbours at a time become one node
that holds the digest of theirs.  The binary digits of the rank say who meets
whom, so the lowest digit column is grouped away, then the next, and every
node nests its children.  After eight digits a block of 256 rows is one nested
struct.  Its digest takes part as a row of the next tier, until every tree has
a single node, and the trees' own digests form one last tree.

Proofs come out on the way back: a block and the proof of its top node meet in
one aggregation, nested transforms hand the siblings down, and an explode
returns the rows.  No task holds more than one block at a time, whatever share
of the rows one tree has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.staging import stage

DIGITS = 8  # binary digits of a rank within one block
ADDED = ("steps", "subroot", "root")

# The nodes under ``nodes``, each with the step that leads up to it before its parent's own steps.
CHILDREN = """
flatten(transform(nodes, parent -> transform(parent.node.pair, child -> struct(
    child.node as node,
    if(below > {width}, concat(array(struct(
        if(child.digit = 1, get(parent.node.pair, 0).node.hash, '') as before,
        if(child.digit = 0, coalesce(get(parent.node.pair, 1).node.hash, ''), '') as after)), parent.steps), parent.steps) as steps))))
"""


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the joined texts."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: each value as ``<UTF-8 bytes>:<value>``, or ``-`` if it is null.

    The lengths keep apart rows whose texts only look alike once joined.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def proof_digest(steps: str | Column = "steps") -> Column:
    """Digest of all siblings of a proof, from the row up to the root."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(leaf: str | Column, steps: str | Column = "steps") -> Column:
    """The root that follows from a leaf digest and its proof; it differs from the real one if the row was changed."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, leaf, lambda at, s: digest(s["before"], at, s["after"]))


def prove(leaves: DataFrame, tree: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``steps``, ``subroot`` and ``root`` for each row.

    Rows with an equal value of ``tree`` form one tree, ordered by ``order``
    (nulls first, ties by digest); null is a tree of its own.  ``steps`` lists
    the texts to put ``before`` and ``after`` the digest at each level up to
    ``root``; both are empty where a node has no sibling.  ``subroot`` is the
    digest of the row's tree.  Repeated rows are leaves of their own.  Columns
    of ``leaves`` named like the three new ones are replaced; an empty table
    gives an empty result.
    """
    kept = [c for c in leaves.columns if c not in ADDED]
    nodes = _ranked(leaves.select(*kept), tree, order, leaf)
    tiers = []
    while True:
        blocks = stage(_rolled_up(nodes), "manifest-blocks")
        tiers.append(blocks)
        if blocks.where("n > 1").isEmpty():
            break
        nodes = _as_leaves(blocks)

    # The digests of all trees, of which there are as many as values of ``tree``, form the last one.
    everything = Window.orderBy("tree")
    subroots = _as_leaves(blocks).select(
        F.lit(None).cast("string").alias("tree"), (F.row_number().over(everything) - 1).cast("long").alias("rank"),
        F.count(F.lit(1)).over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"),
        F.struct(F.col("node.hash").alias("hash"), F.struct(F.col("tree").alias("tree"), F.col("node.hash").alias("subroot")).alias("item")).alias("node"))
    forest = []
    while True:
        top = stage(_rolled_up(subroots), "manifest-blocks")
        forest.append(top)
        if top.where("n > 1").isEmpty():
            break
        subroots = _as_leaves(top)
    none = F.array().cast("array<struct<before:string,after:string>>")
    paths = top.select("tree", "rank", none.alias("steps"), F.struct(F.lit("").alias("subroot"), F.col("node.hash").alias("root")).alias("roots"))
    for blocks in reversed(forest):
        paths = _handed_down(blocks, paths)
    paths = paths.select(
        F.col("item.tree").alias("tree"), F.lit(0).cast("long").alias("rank"), "steps",
        F.struct(F.col("item.subroot").alias("subroot"), F.col("roots.root").alias("root")).alias("roots"))
    for blocks in reversed(tiers[1:]):
        paths = _handed_down(blocks, paths).select("tree", F.col("item.rank").alias("rank"), "steps", "roots")
    return _handed_down(tiers[0], paths).select("item.*", "steps", "roots.subroot", "roots.root")


def _ranked(leaves: DataFrame, tree: str, order: str, leaf: str) -> DataFrame:
    """(tree, rank, n, node) for each leaf: its place among the ``n`` of its tree.

    Range partitions hold consecutive rows, so a row's rank is its position in
    its partition plus the rows of its tree in earlier ones.
    """
    spark = leaves.sparkSession
    flat = stage(leaves.select(F.col(tree).cast("string").alias("tree"), F.col(order).alias("by"), F.col(leaf).alias("hash"),
                               F.struct("*").alias("item")), "manifest-leaves")
    keys = ["tree", "by", "hash"]
    placed = stage(
        flat.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys).sortWithinPartitions(*keys)
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "manifest-order")
    whole = Window.partitionBy("tree")
    starts = (
        placed.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("here"), F.min("at").alias("first"))
        .select(F.col("tree").alias("of"), F.col("part").alias("in"), "first", F.sum("here").over(whole).alias("n"),
                (F.sum("here").over(whole.orderBy("part")) - F.col("here")).alias("before")))
    return placed.join(starts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in"))).select(
        "tree", (F.col("before") + F.col("at") - F.col("first")).alias("rank"), "n", F.struct("hash", "item").alias("node"))


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """(tree, rank, n, node) of blocks: ``node`` nests the 256 nodes whose ranks differ in the last eight digits.

    A tree of ``n`` nodes is done once one is left; from then on it passes through unchanged.
    """
    digits = [f"cast(shiftright(rank, {level}) & 1 as int) as d{level}" for level in range(DIGITS)]
    rows = nodes.selectExpr("tree", "n", f"shiftright(rank, {DIGITS}) as block", *digits, "node").repartition("tree", "block")
    for level in range(DIGITS):
        above = [f"d{i}" for i in range(level + 1, DIGITS)]
        rows = rows.groupBy("tree", "n", "block", *above).agg(F.expr(f"sort_array(collect_list(struct(d{level} as digit, node)))").alias("pair"))
        hashes = "array_join(pair.node.hash, '')"
        rows = rows.selectExpr("tree", "n", "block", *above,
                               f"struct(if(n > {2**level}, sha2({hashes}, 256), {hashes}) as hash, pair) as node")
    return rows.select("tree", F.col("block").alias("rank"), F.col("n").alias("below"),
                       F.ceil(F.col("n") / 2**DIGITS).cast("long").alias("n"), "node")


def _as_leaves(blocks: DataFrame) -> DataFrame:
    """Blocks as nodes of the next tier, which need only their digest."""
    return blocks.select("tree", "rank", "n", F.struct(F.col("node.hash").alias("hash"), F.struct("rank").alias("item")).alias("node"))


def _handed_down(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    """(tree, item, steps, roots) for every node nested in ``blocks``, whose own steps are in ``paths``."""
    both = blocks.select("tree", "rank", "below", "node").unionByName(paths.select("tree", "rank", "steps", "roots"), allowMissingColumns=True)
    met = both.groupBy("tree", "rank").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("below", "node", "steps", "roots")])
    met = met.select("tree", "roots", "below", F.array(F.struct("node", "steps")).alias("nodes"))
    for level in reversed(range(DIGITS)):
        met = met.withColumn("nodes", F.expr(CHILDREN.format(width=2**level)))
    return met.select("tree", "roots", F.explode("nodes").alias("found")).select(
        "tree", F.col("found.node.item").alias("item"), "found.steps", "roots")
