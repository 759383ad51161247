"""Page archives, conversation repair, lexical search, and long or unlucky inputs of older operators, each against a plain version."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import pytest

from stockshift.llm import credentials, dialogue, lexical, toxicity, warc


# --- page archives -----------------------------------------------------------

@pytest.fixture(scope="module")
def pages(spark):
    long, shared = "<p>é" + "x" * 100_000, "y" * 1000
    rows = [(1, "http://a.example/ b\r\nc", long, 1), (2, None, shared, 1), (3, "u", shared, 1), (4, "u", "z" * 999, 1), (5, "u", "z" * 999, 1),
            (6, "u", None, 1), (7, "u", "", 1), (8, "u", long, 1), (9, "u", "WARC/1.1\r\nContent-Length: 9\r\n\r\n0\r\n\r\n", 1), (None, "u", "none", 1)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, payload long")


def test_archives_return_every_page(spark, pages, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_archives(pages, path, segment=5000, chunk=700)
    found = {r.record_id.split(":")[2]: r for r in warc.read_archives(spark, path).collect()}
    want = {str(r.page_id).lower(): (r.html or "").encode() for r in pages.collect()}
    assert set(found) == set(want)
    for page, payload in want.items():
        row = found[page]
        assert row.payload_bytes == len(payload) and row.payload_digest == "sha1:" + hashlib.sha1(payload).hexdigest()
        newer = {"1": "8", "2": "3"}.get(page)
        assert row.record_type == ("revisit" if newer else "response")
        assert row.payload is None if newer else bytes(row.payload) == payload
        assert (row.refers_to or "::").split(":")[2] == (newer or "")


def test_incomplete_records_have_no_payload(spark, tmp_path):
    records = warc.page_records("1", "u", b"x" * 300, "0", None, 100, 50)
    for name, kept in {"all": records[::-1], "gap": records[:2] + records[3:], "end": records[:-1], "first": records[:1]}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.warc").write_bytes(b"".join(r + b"\r\n\r\n" for r in kept))
        row, = warc.read_archives(spark, str(tmp_path / name)).collect()
        assert (row.payload_bytes == 300) == (name == "all") and (row.payload is not None) == (name == "all")


def test_broken_chunks_are_no_payload():
    assert warc.unchunked(warc.chunked(b"abcdef", 4)) == b"abcdef" and warc.unchunked(warc.chunked(b"", 4)) == b""
    assert all(warc.unchunked(framed) is None for framed in (b"", b"4\r\nabc", b"x\r\nabc\r\n0\r\n\r\n", b"3\r\nabcd\r\n0\r\n\r\n"))


# --- conversations -----------------------------------------------------------

def _cheapest_by_enumeration(turns):
    best = (2 * len(turns), "D" * len(turns))

    def go(i, roles, cost, audit):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        if audit.count("I") < 3:
            for role in "ua":
                go(i, roles + role, cost + 5, audit + "I")
        if i < len(turns):
            go(i + 1, roles, cost + 2, audit + "D")
            if turns[i] != "-":
                kept = cost + 5 * turns[i].isupper()
                go(i + 1, roles + turns[i].lower(), kept, audit + "K")
                for role in "ua":
                    go(i + 1, roles + role, kept + 1, audit + "R")

    go(0, "", 0, "")
    return best


@pytest.mark.parametrize("block", [32, 2])
def test_cheapest_edits_equal_enumeration(monkeypatch, block):
    monkeypatch.setattr(dialogue, "BLOCK", block)
    draw = random.Random(5)
    for _ in range(150):
        turns = "".join(draw.choice("ssuuuuaaaaUAS-o") for _ in range(draw.randint(0, 6)))
        assert dialogue.cheapest_edits(turns) == _cheapest_by_enumeration(turns)


def test_conversations_are_counted_and_repaired(spark):
    # Made-up turns with every kind of fault.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "user", "Bye."), (1, 6, "assistant", "so lo"),
            (2, None, "user", " \n"), (2, 1, None, None), (None, 3, "user", "A."), (None, 4, "assistant", "B.")]
    rows += [(3, i, "ua"[i % 2] + "x", f"{i}.") for i in range(3000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in dialogue.audit_conversations(turns).collect()}
    text = "system:Be kind.\nuser:Hi?\nassistant:Hello."
    assert tuple(found[1]) == (1, 2, 0, 1, 1, 1, 6, "KKKDDD", hashlib.sha256(text.encode()).hexdigest())
    assert tuple(found[2])[1:8] == (0, 2, 0, 0, 1, 4, "DD") and tuple(found[None])[1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert found[3].cost == 0 and found[3].audit == "K" * 3000
    repaired = dialogue.repair_conversations(turns).filter("conv_id = 1").orderBy("position").collect()
    assert "\n".join(f"{r.role}:{r.text}" for r in repaired) == text
    assert dialogue.audit_conversations(turns.limit(0)).count() == 0


# --- lexical search ----------------------------------------------------------

def _ranked(docs, queries, k):
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")))
    held = [(i, terms(text)) for i, text in docs if terms(text)]
    count, size = len(held), sum(c.total() for _, c in held)
    df, out = Counter(t for _, c in held for t in c), []
    for item, text in queries:
        scores = []
        for i, c in held:
            m = 75 + 25 * c.total() * count // size
            scores.append((-sum(n * math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                                for t, n in terms(text).items() if c[t]), i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return sorted(out)


def test_search_equals_scoring_all(spark, monkeypatch):
    monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", 3)
    draw = random.Random(2)
    say = lambda n: " ".join(f"W{int(draw.paretovariate(0.6)) % 500}é" for _ in range(n))
    copy = say(40)
    docs = [(i, say(draw.randint(1, 80))) for i in range(300)] + [(300 + i, copy) for i in range(60)] + [(400, say(20_000)), (401, None), (402, ""), (403, "- !"), (404, "again " * 3000)]
    queries = [(i, say(15)) for i in range(6)] + [(6, copy), (7, "again again W1é"), (8, None), (9, "unheard"), (10, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    assert sorted(map(tuple, lexical.search(table, asked, k=7).collect())) == _ranked(docs, queries, 7)
    assert lexical.search(table.limit(0), asked).count() == 0 and lexical.search(table, asked.limit(0)).count() == 0


# --- older operators on long and unlucky inputs ------------------------------

def test_long_texts_with_many_secrets_take_linear_time(spark):
    # Made-up hexadecimal strings in place of real keys, and links that stay.
    hashes = [hashlib.md5(str(i).encode()).hexdigest() for i in range(100_000)]
    text = "é begins\n" + "\n".join(hashes) + " end"
    docs = spark.createDataFrame([(1, text, 0), (2, "clean", 0), (3, None, 0), (4, "token=" + "a1" * 5000 + " x", 0), (5, text[:400], 0)], "doc_id long, text string, new int")
    spans = {r.doc_id: r.spans for r in credentials.find_secrets(docs).collect()}
    want = [(m.start(), m.end()) for m in re.finditer("[0-9a-f]{24,}", text)]
    assert [(s.start, s.end) for s in spans[1] if s.kind == "hex"] == want and set(spans) == {1, 4, 5}
    got = {r.doc_id: r.text for r in credentials.redact(docs).collect()}
    assert got[1] == re.sub("[0-9a-f]{24,}", "[SECRET]", text) and (got[2], got[3], got[4]) == ("clean", None, "[SECRET] x")
    assert got[5] == re.sub("[0-9a-f]{24,}", "[SECRET]", text[:400])


@pytest.mark.parametrize("toxic", [None, "", "vile " * 400_000])
def test_toxicity_learns_from_any_table(spark, toxic):
    docs = spark.createDataFrame([(1, toxic), (2, "a fine day"), (3, "vile"), (4, "a fine day")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (9, 1)], "doc_id long, toxic int")
    model = toxicity.fit_from_labels(docs, labels)
    scores, _ = toxicity.score_texts(["a fine day", None], model, 0.7)
    assert (scores < 0.7).all()


def test_chain_marginals_equal_enumeration():
    import numpy as np

    draw = np.random.default_rng(4)
    evidence, change = draw.normal(size=7), draw.normal(size=(2, 2))
    owner = np.array([0, 0, 0, 0, 1, 1, 1])
    got, _ = toxicity.marginals(evidence, owner, change)
    for first, last in ((0, 4), (4, 7)):
        weight = {states: math.exp(sum(e * s for e, s in zip(evidence[first:last], states)) + sum(change[a, b] for a, b in itertools.pairwise(states)))
                  for states in itertools.product((0, 1), repeat=last - first)}
        for i in range(last - first):
            want = sum(w for states, w in weight.items() if states[i]) / sum(weight.values())
            assert abs(got[first + i] - want) < 1e-9
