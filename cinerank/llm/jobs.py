"""The operators applied to whole tables: ``documents``, ``pages``, ``embeddings`` and ``labels``.

Each job takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import (language_id, mixture_packing, ngram_join, personal_data, piece_transducer,
                          quality_classifier, quality_rules, topk_search, url_filters, vector_duplicates, warc)
from cinerank.llm.url_filters import Rule
from cinerank.sources.tables import load_table

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL's rule, or else by those of its aliases."""
    return url_filters.judge(load_table(spark, base_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, by centroids learned from three quarters of them; the rest is held out for testing."""
    docs = load_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit(docs.where(~held_out))
    return language_id.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is good, by a scorer that learned from heuristics alone."""
    docs = load_table(spark, base_dir, "documents")
    return quality_classifier.score(docs, quality_classifier.fit(docs))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document, with length and digest of the text decoded from them."""
    decoded = piece_transducer.decode(piece_transducer.encode(load_table(spark, base_dir, "documents")))
    return decoded.select("doc_id", "ids", F.length("text").cast("long").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector, searched exhaustively."""
    vectors = topk_search.integer_vectors(load_table(spark, base_dir, "embeddings"), "vec_id", "embedding")
    return topk_search.top_k(vectors.where("id % 20 = 0"), vectors)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers, and secrets."""
    found = personal_data.find(load_table(spark, base_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.PATTERNS)],
        F.sha2(personal_data.span_text("base_spans"), 256).alias("base_sha256"), personal_data.span_text("spans").alias("spans"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.near_duplicates(load_table(spark, base_dir, "documents"), n=3, percent=90)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1,024 tokens."""
    pieces = mixture_packing.pack(load_table(spark, base_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page as a WARC record and list the records as read back."""
    return warc.archive(load_table(spark, base_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned decision list keeps it."""
    judged = quality_rules.judge(load_table(spark, base_dir, "documents"), load_table(spark, base_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors with one label whose cosine is 0.98 or more; the smallest id of each group is kept."""
    groups = vector_duplicates.near_duplicates(load_table(spark, base_dir, "embeddings"), "vec_id", "embedding", "label")
    return groups.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
