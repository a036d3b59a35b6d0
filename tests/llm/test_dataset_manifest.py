import hashlib

from pyspark.sql import functions as F

from cinerank.llm import dataset_manifest as manifest

SCHEMA = "id long, shelf string, text string, steps string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(hashes):
    """Root and, for every leaf, the (before, after) texts on its way up."""
    paths, at = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for i, a in enumerate(at):
            other = a ^ 1
            paths[i].append((hashes[other] if other < a else "", hashes[other] if a < other < len(hashes) else ""))
            at[i] = a // 2
        hashes = [sha("".join(hashes[i:i + 2])) for i in range(0, len(hashes), 2)]
    return hashes[0], paths


def expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(*row[:3]), row[2]))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    subs = {t: plain_tree([x[2] for x in sorted(trees[t], key=lambda x: x[:3])]) for t in names}
    root, tops = plain_tree([subs[t][0] for t in names])
    found = []
    for name, top in zip(names, tops):
        for x, path in zip(sorted(trees[name], key=lambda x: x[:3]), subs[name][1]):
            found.append((x[2], tuple(path + top), subs[name][0], root))
    return sorted(found)


def proofs(spark, rows):
    leaves = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", manifest.row_digest("id", "shelf", "text"))
    return manifest.prove(leaves, "shelf", "id")


def test_matches_a_plain_tree_over_several_blocks_and_odd_rows(spark):
    # Made-up rows: one tree of several blocks, small ones, a null tree, null and repeated ids, non-Latin and long texts.
    rows = [(i * 3 % 701, "large", f"text {i}", "x") for i in range(701)]
    rows += [(1, None, None, "x"), (None, "é", "ü" * 5000, None), (7, "é", "", "x"), (7, "é", "", "x"), (7, "é", "b", "x"), (5, "Z", "one", "x")]
    got = [(r.leaf, tuple((s.before, s.after) for s in r.steps), r.subroot, r.root) for r in proofs(spark, rows).collect()]
    assert sorted(got) == expected(rows)


def test_only_unchanged_rows_lead_to_the_root(spark):
    rows = [(i, "ab"[i % 2], f"text {i}", None) for i in range(21)]
    changed = F.when(F.col("id") == 4, "altered").otherwise(F.col("text"))
    seen = proofs(spark, rows).select("id", (manifest.fold(manifest.row_digest("id", "shelf", changed)) == F.col("root")).alias("fits"))
    assert {r.id for r in seen.collect() if not r.fits} == {4}


def test_single_row_and_empty_table(spark):
    row = proofs(spark, [(1, "a", "b", None)]).first()
    assert row.steps == [] and row.leaf == row.subroot == row.root == leaf(1, "a", "b")
    assert proofs(spark, []).collect() == []
