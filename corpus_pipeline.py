"""From raw documents to packed training sequences.

Poor documents go first, so that the costlier stages see less: those that the
learned rules or the classifier reject.  Then one document of each group of
near copies stays, personal data is replaced, and the rest is packed.  Every
stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import mixture_packing, ngram_join, personal_data, quality_classifier, quality_rules
from cinerank.llm.staging import stage
from cinerank.sources.tables import load_table


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the decision list learned from ``labels``.

    The row number keeps the filter above the statistics; moved below them, it
    would compute them anew for each use of a column.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    judged = quality_rules.judge(rows, load_table(spark, sf_dir, "labels"), "document")
    numbered = judged.select("document", "kept", F.monotonically_increasing_id().alias("row"))
    return numbered.where("kept and row >= 0").select("document.*")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weakly supervised classifier finds good."""
    return quality_classifier.keep_good(docs, quality_classifier.fit(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares four fifths of its five-word shingles."""
    return ngram_join.drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data and secrets replaced by their kind."""
    clean = personal_data.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their token ids and their place in sequences of 1,024 tokens."""
    return mixture_packing.pack(docs)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_good),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each but the last is written to the shared folder and read again."""
    docs = load_table(spark, sf_dir, "documents")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
