"""Quality filter by a decision list learned from labelled documents.

Text statistics are computed with array functions inside each row, so no word
is ever shuffled.  Sequential covering then learns rules such as "many symbols
and long words" that single out poor documents: a rule is grown condition by
condition on two thirds of the labelled rows, pruned on the rest, and kept only
if it rarely hits a good document there.  The result is one ordered conditional
expression that anybody can read.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3
FEATURES = ("symbol_share", "capital_share", "repeat_share", "duplicate_share", "word_length", "distinct_share")


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.feature] > self.threshold if self.above else rows[self.feature] <= self.threshold


Rule = tuple[Condition, ...]


def text_statistics(docs: DataFrame, *carried: str) -> DataFrame:
    """Counts and shares for every row of ``docs`` (doc_id, text); a null text has no words.

    Columns named in ``carried`` are passed on.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    more than once in the text; ``n_dup_lines`` the lines with a word that
    equal an earlier line.
    """
    text = F.col("text")
    split = docs.select("doc_id", *carried, F.coalesce(text, F.lit("")).alias("text")).select(
        "doc_id", *carried, "text", F.regexp_extract_all("text", F.lit(WORDS), 0).alias("words"))
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    # Windows as (hash, position); once sorted, equal ones are neighbours.
    windows = F.sort_array(F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, *[F.get("words", i + j) for j in range(1, WINDOW)]).alias("h"), i.alias("i"))))
    counted = split.select(
        "doc_id", *carried, F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.size(F.array_distinct("words")).alias("n_distinct"),
        lines.alias("lines"), windows.alias("windows"))
    neighbours = lambda x, i: (x["h"] == F.get("windows", i - 1)["h"]) | (x["h"] == F.get("windows", i + 1)["h"])
    starts = counted.withColumn("n_lines", F.size("lines")).withColumn(
        "n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).withColumn(
        "starts", F.sort_array(F.transform(F.filter("windows", neighbours), lambda x: x["i"]))).drop("windows", "lines")
    # A window covers three words, less where the next repeated window begins.
    covered = F.aggregate(F.transform("starts", lambda x, i: F.least(F.coalesce(F.get("starts", i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
                          F.lit(0), lambda a, x: a + x)
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return starts.withColumn("n_repeat_words", covered.cast("long")).select(
        "doc_id", *carried, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbol_share"), share("n_capitals", "word_chars").alias("capital_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"), share("n_dup_lines", "n_lines").alias("duplicate_share"),
        share("word_chars", "n_words").alias("word_length"), share("n_distinct", "n_words").alias("distinct_share"))


def _hits(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule])


def _grow(rows: dict[str, np.ndarray], poor: np.ndarray, longest: int) -> Rule:
    """Add the condition with the largest information gain until no good document is hit."""
    rule: Rule = ()
    inside = np.ones(len(poor), bool)
    while len(rule) < longest and (~poor[inside]).any():
        p, n = poor[inside].sum(), inside.sum()
        best, gain = None, 1e-9
        for feature in FEATURES:
            values = rows[feature]
            steps = np.unique(np.quantile(values[inside], np.linspace(0, 1, 41)))
            for threshold in (steps[1:] + steps[:-1]) / 2:
                for above in (True, False):
                    hit = inside & ((values > threshold) if above else (values <= threshold))
                    if (k := (hit & poor).sum()) and (g := k * (np.log2(k / hit.sum()) - np.log2(p / n))) > gain:
                        best, gain = Condition(feature, above, float(threshold)), g
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(rows)
    return rule


def learn(labelled: DataFrame, max_rules: int = 8, longest: int = 3, precision: float = 0.97) -> list[Rule]:
    """Rules for poor documents from rows of statistics with ``quality`` (1 good, 0 poor).

    A rule stays only if at least ``precision`` of what it hits among the rows
    set aside is poor.  The rows are collected, so bound their number.
    """
    found = labelled.where("quality is not null").select("doc_id", "quality", *FEATURES).orderBy("doc_id").collect()
    rows = {f: np.array([r[f] for r in found], float) for f in FEATURES}
    poor = np.array([r.quality == 0 for r in found], bool)
    aside = np.random.default_rng(0).random(len(found)) < 1 / 3
    rules: list[Rule] = []
    left = np.ones(len(found), bool)
    while len(rules) < max_rules and (poor & left & ~aside).any():
        part = lambda mask: {f: v[mask] for f, v in rows.items()}
        rule = _grow(part(left & ~aside), poor[left & ~aside], longest)
        test, truth = part(left & aside), poor[left & aside]

        def worth(r: Rule) -> float:
            hit = _hits(r, test)
            return (hit & truth).sum() / (hit.sum() + 0.5)

        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=())
        if not rule:
            break
        hit = _hits(rule, test)
        if not hit.any() or (hit & truth).sum() < precision * hit.sum():
            break
        rules.append(rule)
        left &= ~_hits(rule, rows)
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """Number, from 1, of the first rule that a row of statistics meets; null if none."""
    out = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        condition = rules[number - 1][0].column()
        for other in rules[number - 1][1:]:
            condition &= other.column()
        out = F.when(condition, F.lit(number)).otherwise(out)
    return out


def judge(docs: DataFrame, labels: DataFrame, *carried: str, max_labelled: int = 20_000) -> DataFrame:
    """Statistics, ``base_failed``, ``rule`` and ``kept`` for every row of ``docs`` (doc_id, text).

    Texts under 50 words, or over half made of repeated three-word windows,
    fail without further look.  ``labels`` (doc_id, quality) teaches the rules;
    about ``max_labelled`` of its rows are used, picked by hash.  Without both
    good and poor labels there are no rules.  Columns named in ``carried`` are passed on.
    """
    known = labels.select("doc_id", "quality").where("doc_id is not null and quality is not null")
    share = min(1.0, max_labelled / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    texts = docs.select("doc_id", "text").join(sample, "doc_id")
    quality = sample.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rules = learn(text_statistics(texts).join(quality, "doc_id"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (text_statistics(docs, *carried).withColumn("base_failed", failed).withColumn("rule", first_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
