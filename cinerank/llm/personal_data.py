"""Personal data and secrets in texts, found with DataFrame functions alone.

E-mail and IP addresses, card and phone numbers have fixed forms.  Secrets such
as access tokens do not: any long mix of letters and digits may be one.  Three
labellers vote on each such candidate: the shape of the string, a list of words
that name secrets, and how it is attached to the word before it.  Expectation-
maximisation estimates how reliable each labeller is from all candidates, and
the resulting probabilities train the final classifier, a sum of weights over
the candidate's own features.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm import weak_labels
from cinerank.llm.weak_labels import ABSTAIN, NO, YES

# Patterns start only where a run of their characters starts or right after the
# previous match, and never give characters back, so long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A character that each kind needs: texts without it skip the pattern.
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
SECRET = r"(?<![A-Za-z0-9])(?=[0-9]*+[A-Za-z])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{16,}+"
# A phone number by its usual groups of digits, to tell it from other numbers right after it.
GROUPED_PHONE = r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])"
# Addresses and card numbers within a longer run of numbers, by the first number of each, so that they may overlap.
# A card is one group of digits or has the groups printed on cards; the last pattern is for those of 19 digits.
WITHIN = (
    ("ip", r"(?<![0-9])(?=([0-9]++(?:\.[0-9]++){3}))[0-9]"),
    ("card", r"(?<![0-9])(?=([0-9]{12,19}(?![0-9])|[0-9]{4}(?:[\x20-][0-9]{4}){3}(?![0-9])|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{4,5}(?![0-9])))[0-9]"),
    ("card", r"(?<![0-9])(?=([0-9]{4}(?:[\x20-][0-9]{4}){3}[\x20-][0-9]{3}(?![0-9])))[0-9]"),
)
SECRET_NAMES = ("token", "key", "apikey", "secret", "password", "passwd", "pwd", "auth", "bearer", "credential")
KINDS = (*PATTERNS, "secret")
SPAN = "array<struct<start:int,kind:int,end:int>>"
BLOCK = 256


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Every leftmost match as (value, gap, before): its ``group``, and length and end of the text since the last match."""
    pairs = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.split(text, pattern, -1), lambda value, gap: F.struct(
        value.alias("value"), F.length(gap).alias("gap"), F.right(gap, F.lit(24)).alias("before")))
    return F.filter(pairs, lambda m: m["value"].isNotNull())  # the last gap has no match after it


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a card number's check digit is right: every second digit from the right counts double."""
    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + worth(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = lambda x: F.regexp_replace(x, "^0+(?=[0-9])", "")
        return F.forall(F.split(value, r"\."), lambda x: (F.length(part(x)) <= 3) & (F.lpad(part(x), 3, "0") <= "255"))
    if kind == "card":
        return F.when(F.length(_digits(value)).between(12, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """A long array in runs of ``BLOCK``; appending to an array copies it, so results are collected run by run."""
    return F.transform(F.sequence(F.lit(1), F.size(items), F.lit(BLOCK)), lambda at: F.slice(items, at, F.lit(BLOCK)))


def _spans(matches: Column, kind: int, valid, taken: int | None = None) -> Column:
    """Positions of the valid matches, in code points with the end exclusive.

    ``taken`` is how many characters each match used up, if not its whole value.
    """
    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + F.length(m["value"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return F.struct((end if taken is None else start + taken).alias("at"), F.when(valid(m), F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def run(state: Column, block: Column) -> Column:
        none = F.struct(state["at"].alias("at"), F.array().cast(SPAN).alias("spans"))
        return _let(F.aggregate(block, none, step), lambda found: F.struct(
            found["at"].alias("at"), F.concat(state["runs"], F.array(found["spans"])).alias("runs")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("runs"))
    spans = F.aggregate(_blocks(matches), start, run, lambda s: F.flatten(s["runs"]))
    return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(SPAN))


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


def _features(m: Column) -> dict[str, Column]:
    """What the labellers and the classifier see of a candidate; each takes few values."""
    value, before = m["value"], m["before"]
    digits = F.length(_digits(value)) / F.length(value)
    name = F.lower(F.regexp_extract(before, r"([A-Za-z]+)[^A-Za-z]*$", 1))
    return {
        "length": F.least(F.floor(F.length(value) / 8), F.lit(8)).cast("int"),
        "digits": F.floor(digits * 5).cast("int"),
        "hex": value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$").cast("int"),
        "named": name.isin(*SECRET_NAMES).cast("int"),
        "attached": F.when(before.rlike(r"[=:]\s*[\"']?$"), 2).when(before.rlike(r"[\"'(]$"), 1).otherwise(0),
    }


def _votes(length: int, digits: int, hex: int, named: int, attached: int) -> tuple[int, int, int]:
    """Shape, word list and context; a labeller with no opinion abstains."""
    shape = YES if hex or (length >= 4 and digits >= 1) else NO if digits == 0 else ABSTAIN
    return shape, YES if named else NO, (NO, ABSTAIN, YES)[attached]


def learn_secrets(docs: DataFrame) -> dict[str, float]:
    """Weights of the secret classifier by feature value, learned from every candidate in ``docs`` (text).

    The candidates are counted by feature values, of which there are at most a
    few thousand combinations.  Empty without candidates.
    """
    found = docs.where(_has_digit(F.col("text"))).select(F.explode(_matches(F.col("text"), SECRET)).alias("m"))
    features = _features(F.col("m"))
    combinations = [r.asDict() for r in found.select(*[c.alias(n) for n, c in features.items()])
                    .groupBy(*features).agg(F.count(F.lit(1)).alias("n")).collect()]
    counts: dict[tuple[int, ...], int] = defaultdict(int)
    for row in combinations:
        counts[_votes(*(row[f] for f in features))] += row["n"]
    if not counts:
        return {}
    model = weak_labels.fit(counts)
    patterns = list(counts)
    posterior = dict(zip(patterns, model.posterior(weak_labels.np.array(patterns)).tolist()))
    sides: dict[str, list[float]] = defaultdict(lambda: [1.0, 1.0])
    totals = [1.0, 1.0]
    for row in combinations:
        p = posterior[_votes(*(row[f] for f in features))]
        for side, share in enumerate((1 - p, p)):
            totals[side] += share * row["n"]
            for feature in features:
                sides[f"{feature}={row[feature]}"][side] += share * row["n"]
    weights = {name: math.log(yes / totals[1]) - math.log(no / totals[0]) for name, (no, yes) in sides.items()}
    return weights | {"": math.log(totals[1] / totals[0])}


def _is_secret(m: Column, weights: dict[str, float]) -> Column:
    table = F.create_map(*[F.lit(x) for item in weights.items() for x in item])
    return sum((F.coalesce(F.try_element_at(table, F.concat(F.lit(f"{name}="), value.cast("string"))), F.lit(0.0))
                for name, value in _features(m).items()), F.lit(weights[""])) > 0


def find(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Add ``base_spans`` and ``spans`` to every row of ``docs``; a null text holds nothing.

    A span is (start, kind, end), kind an index into ``KINDS``; both arrays are
    in order.  ``spans`` also holds secrets, and addresses, card and phone numbers
    run together with other numbers, where they overlap no base span.
    ``weights`` come from ``learn_secrets``, by default on the same rows.  All
    columns of ``docs`` stay, but for any named ``base_spans`` or ``spans``.
    """
    weights = learn_secrets(docs) if weights is None else weights
    docs = docs.drop("base_spans", "spans")
    own = "_" * (1 + max(len(c) - len(c.lstrip("_")) for c in docs.columns))  # begins no column of docs
    text, none = F.col("text"), F.array().cast("array<struct<value:string,gap:int,before:string>>")
    found = {}
    for kind, pattern in PATTERNS.items():
        may = _has_digit(text) if NEEDS[kind] is None else F.contains(text, F.lit(NEEDS[kind]))
        if kind == "ip":
            may = text.rlike(r"[0-9]\.[0-9]")
        found[f"{own}{kind}"] = F.when(may, _matches(text, pattern)).otherwise(none)
    found[f"{own}secret"] = F.when(_has_digit(text), _matches(text, SECRET)).otherwise(none) if weights else none
    found[f"{own}grouped"] = F.when(F.contains(text, F.lit("+")), _matches(text, GROUPED_PHONE)).otherwise(none)
    phones = _spans(F.col(f"{own}grouped"), KINDS.index("phone"), lambda m: F.lit(True))
    spans = [_spans(F.col(f"{own}{kind}"), i, lambda m, kind=kind: _valid(kind, m["value"])) for i, kind in enumerate(PATTERNS)]
    secrets = _spans(F.col(f"{own}secret"), len(PATTERNS), lambda m: _is_secret(m, weights)) if weights else F.array().cast(SPAN)

    def within(kind: str, pattern: str) -> Column:
        """Looked for only where a base match was no valid address or card number."""
        failed = F.exists(f"{own}{kind}", lambda m: ~_valid(kind, m["value"]))
        matches = F.when(failed, _matches(text, pattern, 1)).otherwise(none)
        return _spans(matches, KINDS.index(kind), lambda m: _valid(kind, m["value"]), taken=1)

    overlaps = lambda s: F.exists("base_spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return (
        docs.withColumns(found)
        .withColumns({"base_spans": F.sort_array(F.concat(*spans)), f"{own}more": F.concat(secrets, phones, *[within(*x) for x in WITHIN])})
        .withColumn("spans", F.sort_array(F.concat("base_spans", F.filter(f"{own}more", lambda s: ~overlaps(s)))))
        .drop(*found, f"{own}more")
    )


def span_text(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with each span of its text replaced by the kind in angle brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"<{kind.upper()}>") for kind in KINDS])

    def step(state: Column, s: Column) -> Column:
        part = F.concat(F.substring(state["text"], state["at"] - state["from"] + 1, s["start"] - state["at"]), F.get(names, s["kind"]))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["from"].alias("from"), state["text"].alias("text"), F.when(
            s["start"] >= state["at"], F.concat(state["parts"], F.array(part))).otherwise(state["parts"]).alias("parts"))

    def run(state: Column, block: Column) -> Column:
        """Cuts the part of the text that the run covers first, as each substring counts characters from the start."""
        covered = F.substring(F.col("text"), state["at"] + 1, F.greatest(F.element_at(block, -1)["start"] - state["at"], F.lit(0)))
        start = F.struct(state["at"].alias("at"), state["at"].alias("from"), covered.alias("text"), F.array().cast("array<string>").alias("parts"))
        return _let(F.aggregate(block, start, step), lambda done: F.struct(
            done["at"].alias("at"), F.concat(state["runs"], F.array(F.array_join(done["parts"], ""))).alias("runs")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("runs"))
    whole = F.aggregate(_blocks(F.col("spans")), start, run, lambda s: F.concat(
        F.array_join(s["runs"], ""), F.substring(F.col("text"), s["at"] + 1, F.lit(2**31 - 1))))
    found = find(docs.select("text", F.struct("*").alias("document")), weights)
    text = F.when(F.size("spans") > 0, whole).otherwise(F.col("text"))
    return found.select(*[text.alias(c) if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns])
