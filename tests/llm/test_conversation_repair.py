import hashlib
import random
import re

import pytest

from cinerank.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, digest string"
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def in_order(turns):
    key = lambda t: hashlib.sha256(f"{len(t[1].encode())}:{t[1]}{t[2]}".encode()).digest()
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), key(t)))


def plain_repair(turns):
    """(blank, duplicate, truncated, cost, audit, lines) by keeping the best repair for every last role."""
    seen, faults = set(), []
    for _, role, text in turns:
        ink = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not ink else "duplicate" if (role, text) in seen else "" if ink[-1] in ".!?" else "truncated")
        seen.add((role, text))

    def better(best, last, found):
        if last not in best or found[:2] < best[last][:2]:
            best[last] = found

    def with_inserts(best):
        for _ in range(4):
            for last, (cost, audit, lines) in list(best.items()):
                for role in set(AFTER[last]) & set("ua"):
                    better(best, role, (cost + 3, audit + "I", (*lines, NAMES[role] + ":")))
        return best

    best = with_inserts({"": (0, "", ())})
    for (_, role, text), fault in zip(turns, faults):
        new = {}
        for last, (cost, audit, lines) in best.items():
            better(new, last, (cost + 4, audit + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            extra = 3 * (fault == "truncated")
            if role[:1] and role[:1] in AFTER[last]:
                better(new, role[:1], (cost + extra, audit + "K", (*lines, f"{role}:{text}")))
            for other in set(AFTER[last]) & set("ua"):
                better(new, other, (cost + extra + 3, audit + "R", (*lines, f"{NAMES[other]}:{text}")))
        best = with_inserts(new)
    cost, audit, lines = min((best[last] for last in ("", "a") if last in best), key=lambda b: b[:2])
    return *[faults.count(f) for f in ("blank", "duplicate", "truncated")], cost, audit, lines


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns: 40 short conversations, and one so long that its chunks depend on each other."""
    pick = random.Random(11)
    roles, texts = ["user", "assistant", "assistant", "system", "tool", "u", None, ""], ["a.", "b", "", None, " \t", "Was?  ", "é!"]
    short = [(pick.randrange(40), pick.choice([None, *range(9)]), pick.choice(roles), pick.choice(texts) and f"{pick.choice(texts)}{i % 50}.", "x")
             for i in range(300)]
    long = [(99, i // 2, pick.choice(roles), pick.choice([f"{i}.", f"{i}", "again."]), "x") for i in range(400)]
    return short + long + [(None, 0, "user", "no id.", "x"), (100, 0, "user", "long " * 50000 + ".", "x")]


def by_conversation(rows):
    groups = {}
    for conv, turn, role, text, _ in rows:
        groups.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    return {conv: in_order(turns) for conv, turns in groups.items()}


def test_audit_equals_a_plain_search_whatever_the_chunks(spark, conversations):
    df = spark.createDataFrame(conversations, SCHEMA).repartition(5)
    got = {r.conv_id: r for r in conversation_repair.audit(df, chunk=7).collect()}
    groups = by_conversation(conversations)
    assert set(got) == set(groups)
    for conv, turns in groups.items():
        blank, duplicate, truncated, cost, audit, lines = plain_repair(turns)
        numbers = {t for t, _, _ in turns if t is not None}
        assert tuple(got[conv])[1:] == (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, blank, duplicate, truncated,
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repaired_turns_are_those_of_the_plain_search(spark, conversations):
    got = {}
    for r in conversation_repair.repair(spark.createDataFrame(conversations, SCHEMA)).collect():
        got.setdefault(r.conv_id, {})[r.position] = f"{r.role}:{r.text}"
    for conv, turns in by_conversation(conversations).items():
        assert tuple(v for _, v in sorted(got.get(conv, {}).items())) == plain_repair(turns)[-1]


def test_conversations_without_turns_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.audit(none).collect() == conversation_repair.repair(none).collect() == []
    row, = conversation_repair.audit(none, spark.createDataFrame([(5,), (5,)], "conv_id long")).collect()
    assert tuple(row) == (5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
