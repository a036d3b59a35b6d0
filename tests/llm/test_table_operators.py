import io
import zlib
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinerank.llm import mixture_packing, topk_search, url_filters, warc
from cinerank.llm.components import connected_components
from cinerank.llm.url_filters import Rule


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.05, (300, 12))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (None, [1.0])]
    table = topk_search.integer_vectors(spark.createDataFrame(rows + odd, "id long, v array<double>"), "id", "v")
    found = topk_search.top_k(table.where("id % 20 = 0"), table, k=20, query_block=7, candidate_block=50).collect()
    whole = np.floor(vectors * 64).astype(int)
    expected = []
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:20]
        expected += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_packing_weighs_each_named_source_on_its_own(spark, tokenizer_dir):
    weights = {f"site{i}": 1 + i % 3 for i in range(120)}
    rows = [(i, "word " * 400, source) for i, source in enumerate(weights)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = mixture_packing.pack(docs, f"{tokenizer_dir}/byte_bpe_50k.tiktoken", quantum=16, mixture=weights).collect()
    early = dict.fromkeys(range(120), 0)
    for p in pieces:
        early[p.doc_id] += p.length if p.sequence_id < 12 else 0
    unit = 12 * 1024 / sum(weights.values())
    assert all(abs(early[i] - unit * w) <= 17 for i, w in enumerate(weights.values()))


def test_packing_covers_every_token_in_the_mixture(spark, tokenizer_dir):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"word{x}" for x in rng.integers(0, 99, n)) for n in rng.integers(1, 900, 60)]
    texts += [None, "", "a  b   c \n\n d", "x " * 9000]
    rows = [(i, t, None if i == 3 else f"s{i % 3}") for i, t in enumerate(texts)]
    pieces = mixture_packing.pack(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5), quantum=64).collect()
    bpe = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    for i, text in enumerate(texts):
        own = sorted((p.start, p.ids) for p in pieces if p.doc_id == i)
        ids = np.frombuffer(b"".join(x for _, x in own), "<u4").tolist()
        assert ids == [*bpe.encode(text or "", add_special_tokens=False).ids, 0]
    fill = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill.get(p.sequence_id, 0) and p.length * 4 == len(p.ids)
        fill[p.sequence_id] = p.offset + p.length
    assert [n for s, n in sorted(fill.items())][:-1] == [1024] * (len(fill) - 1)
    total = sum(fill.values())
    share = lambda chosen, s: sum(p.length for p in chosen if p.doc_id != 3 and p.doc_id % 3 == s)
    for s in range(3):
        half = [p for p in pieces if p.sequence_id < len(fill) // 2]
        assert abs(share(half, s) - share(pieces, s) / total * 1024 * (len(fill) // 2)) < 3 * 64


def test_schedule_serves_whichever_queue_is_due_first():
    tokens, weights, quantum = {3: 95, 5: 400, 9: 7, 11: 250}, {3: 1.0, 5: 4.0, 9: 1.0, 11: 2.0}, 10
    schedule = mixture_packing.Schedule(tokens, weights, quantum)
    due = sorted((Fraction(j + 1) / int(weights[q]), q, j) for q, n in tokens.items() for j in range(-(-n // quantum)))
    at = 0
    for _, queue, j in due:
        assert schedule.places(queue, np.array([j])).tolist() == [at]
        at += min(quantum, tokens[queue] - j * quantum)


def test_schedule_of_a_long_document_is_worked_through_in_slices(monkeypatch):
    schedule = mixture_packing.Schedule(dict.fromkeys(range(50), 10_000), dict.fromkeys(range(50), 1.0), 16)
    whole = schedule.places(7, np.arange(600))
    monkeypatch.setattr(mixture_packing, "SLICE", 500)
    assert schedule.places(7, np.arange(600)).tolist() == whole.tolist()


def test_packing_an_empty_table_and_repeated_rows(spark, tokenizer_dir):
    docs = spark.createDataFrame([(1, "one two", "a"), (1, "one two", "a")], "doc_id long, text string, source string")
    vocabulary = f"{tokenizer_dir}/byte_bpe_50k.tiktoken"
    assert mixture_packing.pack(docs.limit(0), vocabulary).count() == 0
    assert sorted((p.doc_id, p.start, p.length, p.offset) for p in mixture_packing.pack(docs, vocabulary).collect()) == [(1, 0, 3, 0), (1, 0, 3, 3)]


def test_long_runs_without_a_blank_are_not_remembered(tokenizer_dir):
    encoder = mixture_packing.Encoder(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    encoder.encode(f"a short {'語' * 2000} word")
    assert set(encoder._words) == {"short", "word"}


def test_ids_equal_those_of_the_vocabulary_in_odd_texts(tokenizer_dir):
    bpe = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    encoder = mixture_packing.Encoder(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    texts = ["a <|endoftext|> b<|endoftext|>", "a \u00a0 \u00a0 b", "a\n \n b", "\u00a0 a", "a b\n", "a b\n c", "\n", "<|endof text|>"]
    for text in texts * 2:  # the second time with remembered words
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == bpe.encode(text, add_special_tokens=False).ids


def test_archives_round_trip(spark):
    pages = [(1, "http://a/x y\r\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "http://c", ""),
             (5, "http://d", "long " * 50000)] + [(10 + i, f"http://e/{i}", f"<html>page {i} of many</html>") for i in range(50)]
    found = {r.page_id: r for r in warc.archive(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(found) == len(pages)
    assert found[1].html == "<p>é</p>" and found[1].url == "http://a/x%20y%0D%0A"
    assert (found[2].record_type, found[2].refers_to, found[2].html, found[2].payload_bytes) == ("revisit", 1, None, 9)
    assert (found[3].record_type, found[4].refers_to) == ("response", 3)
    assert found[5].html == "long " * 50000
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive(empty).count() == 0


def test_archive_without_dictionary_is_refused():
    with pytest.raises(ValueError):
        next(warc.read_file(io.BytesIO(zlib.compress(b"x" * 99))))


RULES = (Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "good.org", "/"), Rule("block", "bad.org", "/"))


def test_url_decisions_follow_aliases(spark):
    canonical = lambda to: f'<link href="{to}" rel="canonical">'
    pages = [
        (1, "https://Shop.EXAMPLE.com/en/1?x#y", None), (2, "https://example.com", ""), (3, None, None), (4, "no scheme", None),
        (5, "http://mirror.net/a", canonical("http://bad.org/a")), (6, "http://bad.org/a", None),
        (7, "http://m.mirror.net/a/?utm_source=feed", None),
        (8, "http://copy.net/b", '<meta http-equiv="refresh" content="0; url=http://bad.org/b">'),
        (9, "http://bad.org/b", canonical("http://good.org/b")), (10, "http://good.org/b", None), (11, "http://mirror.net/other", None),
    ]
    found = {r.page_id: r for r in url_filters.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()}
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("shop.example.com", "/en/1", "example.com/en/", "block")
    assert (found[2].path, found[2].rule) == ("", None) and (found[3].host, found[4].path) == ("", "")
    assert [found[i].verdict for i in (5, 6, 7)] == ["block"] * 3
    assert found[8].verdict == "allow" and found[9].verdict == "block"  # allow wins for aliases, a page's own rule for itself
    assert found[11].verdict == "allow"


def test_links_are_resolved_against_their_page(spark):
    page = "https://shop.net/list/old?id=1"
    links = {
        "//other.org/x": "other.org/x", "item.html": "shop.net/list/item", "?id=2": "shop.net/list/old?id=2",
        "/top?next=http://a.org/": "shop.net/top?next=http://a.org/", "../up/./b": "shop.net/up/b", "../../../c": "shop.net/c",
        "http://other.org/x?b=2&amp;a=1": "other.org/x?a=1&b=2", "#part": None, "mailto:x": None,
    }
    for html in ('<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'):
        pages = spark.createDataFrame([(page, html.format(x)) for x in links], "url string, html string")
        found = {r.b for r in url_filters.alias_edges(pages).collect()}
        assert found == set(links.values()) - {None}
    pages = [(1, "http://mirror.net/a", '<link rel="canonical" href="//bad.org/a?x=1&amp;y=2">'), (2, "http://bad.org/a?x=1&y=2", None),
             (3, "http://mirror.net", '<link rel="canonical" href="a">')]
    found = url_filters.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "block"}
