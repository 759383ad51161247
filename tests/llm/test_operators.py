"""Each operator against a plain version on small made-up rows, odd rows included."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash

from stockshift.llm import credentials, decontaminate, neighbours, packing, repeats, sharding, simhash, token_files, toxicity, url_filter
from stockshift.llm.components import connected_components
from stockshift.llm.tokens import TextEncoder, tokenizer_path

DOCS = "doc_id long, text string, root string, n_words long"
VOCABULARY = [f"w{i}" for i in range(400)]


def _texts():
    draw = np.random.default_rng(3)
    say = lambda n: " ".join(draw.choice(VOCABULARY, n))
    shared, base = say(60), say(200)
    near = [base.replace(base.split()[i], f"x{i}", 1) for i in (5, 50, 150)]
    texts = [say(30), f"{say(20)} {shared} {say(5)}", f"{shared}\n{say(40)}", base, base, *near, "", None, "  ", "one", "one two",
             " ".join(["again"] * 90), f"Ünï {say(35)}\t{say(10)}  end", say(9000), shared]
    return [(None if i == 2 else i, t, "clash", None) for i, t in enumerate(texts)] + [(4, base, "clash", None)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, missing and empty texts, a long one and repeated ids."""
    return spark.createDataFrame(_texts(), DOCS).cache()


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("paired_up_to", [64, 1])
def test_links_connect_all_close_fingerprints(spark, paired_up_to):
    draw = np.random.default_rng(1)
    centres = draw.integers(-(1 << 62), 1 << 62, 20)
    values = sorted({int(c ^ np.int64(1 << int(a)) ^ np.int64(1 << int(b))) for c in centres for a, b in draw.integers(0, 62, (15, 2))} | {0, -1})
    found = connected_components(simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2, paired_up_to))
    root = {v: v for v in values} | {r["node"]: r["root"] for r in found.collect()}
    group = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[v]] == group[v] for v in values):
            break
    assert root == group


def test_fingerprint_counts_shingle_bits():
    text = "The quick brown FOX jumps over the quick brown fox"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text) & ((1 << 64) - 1) == want
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


def test_one_document_of_each_group_is_kept(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    assert {r["component_id"] for r in rows if r["doc_id"] in (3, 4)} == {3}
    assert all(r["component_id"] == 8 for r in rows if r["doc_id"] in (8, 9, 10))
    assert len({(r["doc_id"], r["text_key"]) for r in rows if r["keep"]}) == len({r["component_id"] for r in rows})


def test_repeated_passages_go(docs):
    split = [_words(t) for _, t, _, _ in _texts()]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    want = []
    for (doc_id, *_), words in zip(_texts(), split):
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        want.append((doc_id, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    got = repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept").collect()
    assert Counter(map(tuple, got)) == Counter(want)


def test_windows_of_benchmark_items(spark, docs):
    items = [(1, _texts()[1][1]), (2, "one"), (3, None), (4, "..."), (5, _texts()[14][1].upper())]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    owners = defaultdict(set)
    for item, text in items:
        for i in range(max(1, len(split(text)) - 9) if split(text) else 0):
            owners[tuple(split(text)[i : i + 10])].add(str(item))
    want = []
    for doc_id, text, *_ in _texts():
        w = split(text)
        at = [(i, i + n) for n in (1, 10) for i in range(len(w) - n + 1) if tuple(w[i : i + n]) in owners]
        want.append((doc_id, len(w), len({j for a, b in at for j in range(a, b)}), tuple(sorted({o for a, b in at for o in owners[tuple(w[a:b])]}))))
    got = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in got.collect()) == Counter(want)


def test_ids_equal_those_of_whole_texts():
    from tokenizers import Tokenizer

    texts = ["a  b\n  c", "it's 'tis, ok.  y", "Straße İb ΣΑΣ é", "x\x1cy \x85 z", "", " lead\n", "<|endoftext|> a", "foo,bar. Foo, 3.14"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        whole = Tokenizer.from_file(tokenizer_path(name))
        got = [np.frombuffer(b, "<u4").tolist() for b in TextEncoder(tokenizer_path(name)).encode(texts)]
        assert got == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_fills_sequences_without_gaps(docs):
    rows = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), capacity=512).collect()
    sequences = defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == r["length"] and zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 512
    assert len(sequences) <= 1.05 * sum(r["length"] for r in rows) / 512 + 1


def test_blocks_share_their_last_sequences(spark):
    sizes = np.random.default_rng(6).integers(1, 200, 3000).tolist()
    placed = packing.pack(spark.createDataFrame(list(enumerate(sizes)), "piece_key long, length long"), capacity=1000, block_size=150).collect()
    filled = Counter()
    for r in placed:
        filled[r["sequence_id"]] += sizes[r["piece_key"]]
    assert sorted(r["piece_key"] for r in placed) == list(range(3000)) and max(filled.values()) <= 1000
    assert len(filled) <= -(-sum(sizes) // 1000) + 2


def test_evolution_never_loses_or_overfills():
    sizes = np.random.default_rng(2).integers(200, 600, 120).tolist()
    bins = packing.evolve(sizes, 1000, seed=4)
    assert sorted(i for b in bins for i in b) == list(range(120))
    assert max(sum(sizes[i] for i in b) for b in bins) <= 1000


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype("<u4")
    packed = token_files.pack_bits(ids, bits)
    assert len(packed) == -(-1001 * bits // 8) and (token_files.unpack_bits(packed, 1001, bits) == ids).all()


def test_token_files_round_trip(docs):
    path, at, want = tokenizer_path("byte_bpe_50k.json"), 0, []
    texts = sorted(_texts(), key=lambda r: (r[0] is not None, r[0] or 0))
    for (doc_id, *_), ids in zip(texts, TextEncoder(path).encode([t for _, t, *_ in texts])):
        ids += (2).to_bytes(4, "little")
        want.append((doc_id, at, len(ids) // 4, zlib.crc32(ids)))
        at += len(ids) // 4
    assert Counter(map(tuple, token_files.token_file_documents(docs, path, 50257, 2).collect())) == Counter(want)


def test_one_more_shard_takes_rows_only_into_itself(spark, docs):
    rows = sharding.assign_shards(spark.range(3000).selectExpr("id as doc_id", "'' as text").union(docs.select("doc_id", "text")), 24).collect()
    slots = defaultdict(list)
    for r in rows:
        assert r["grown_shard"] in (r["shard"], 24)
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.6 * len(rows) / 24 and 40 < sum(r["grown_shard"] == 24 for r in rows) < 220


def test_weak_credentials_need_a_partner(spark):
    """The credentials are made up for this test."""
    opaque = "Zx9" * 12
    texts = ["é password=abcdef1 x", "password=abc", "AKIA" + "B2" * 9, f"user=bob {opaque}", f"only {opaque}", "user=bob", None, "",
             f"https://h.example/x {'y ' * 400}{opaque}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in credentials.find_secrets(docs).collect()}
    assert found == {0: [("assign", 2, 18)], 2: [("access", 0, 22)], 3: [("account", 0, 8), ("opaque", 9, 45)]}
    clean = {r["doc_id"]: r["text"] for r in credentials.redact(docs).collect()}
    assert clean[0] == "é [SECRET] x" and clean[3] == "[SECRET] [SECRET]" and all(clean[i] == texts[i] for i in (1, 4, 5, 6, 7, 8))


def test_ordinary_links_and_paths_stay(spark):
    """The links, paths and credentials are made up for this test."""
    link = "https://en.wiki.example/wiki/List_of_2016_Summer_Olympics_medal_winners"
    key, opaque = "wJa1rXUtn/K7MDENGbPx+RfiCYzEXAMPLE9KEY", "Zx9" * 12
    texts = [f"See {link} for more.", f"{link} and {link}?page=2", f"{link} src/main/java/org/example2/tools/MyClass and well-known-facts-about-the-1990s-in-town",
             f"https://docs.example/d/{opaque}/edit, https://h.example/x", f"https://h.example/x?token=abcdef1 {'y ' * 200}", f"client_id={opaque}"]
    told = [(f"https://h.example/x {key}", "[SECRET] [SECRET]"), (f"{key} at https://h.example/x", "[SECRET] at [SECRET]"),
            ("s3://store/x 550e8400-e29b-41d4-a716-446655440000", "[SECRET] [SECRET]"), (f"user=bob https://h.example/{opaque}", "[SECRET] https://h.[SECRET]")]
    want = [*texts[:4], texts[4].replace("token=abcdef1", "[SECRET]"), texts[5], *[b for _, b in told]]
    docs = spark.createDataFrame(list(enumerate([*texts, *[a for a, _ in told]])), "doc_id long, text string")
    assert [r["text"] for r in credentials.redact(docs).orderBy("doc_id").collect()] == want


def test_neighbours_match_an_exhaustive_search(spark):
    draw = np.random.default_rng(9)
    near = draw.normal(size=(1, 16)) + 0.05 * draw.normal(size=(150, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([near, draw.normal(size=(250, 16)), np.ones((20, 16))]))]
    odd = [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16), (None, [1.0] * 16)]
    found = defaultdict(list)
    from pyspark.sql import functions as F

    for r in neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    ids, units = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    right = 0
    for q in range(0, len(rows), 50):
        score = np.round(units @ units[q], 12)
        score[q] = -2
        right += len(set(found[q]) & set(ids[np.lexsort((ids, -score))[:5]].tolist()))
    assert right >= 0.9 * 5 * len(found) and len(found) == 9


def test_far_queries_stream_past_their_block():
    """Results of one batch of queries come before the next batch is read, and equal an exhaustive search."""
    draw, read = np.random.default_rng(4), []
    vectors = draw.normal(size=(600, 16))
    codes = np.packbits(vectors @ neighbours.learn_rotation(vectors) >= 0, axis=1, bitorder="little").view("<i8").ravel()
    rows = lambda at, asks, block: pd.DataFrame({"id": at, "code": codes[at], "embedding": list(vectors[at]), "asks": asks, "block": block})

    def batches():
        for block in (0, 1):
            own = np.arange(300 * block, 300 * block + 300)
            for at, asks in ((own[:200], False), (own[200:], False), (np.arange(0, 40), True), (np.arange(40, 80), True)):
                read.append(asks)
                yield rows(at, asks, block)

    units, found = vectors / np.linalg.norm(vectors, axis=1)[:, None], []
    for n, part in enumerate(neighbours.search_blocks(batches(), 7, 5, 150)):
        assert sum(read) == n + 1
        found += [(n // 2, q, v) for q, v in zip(part["query_id"], part["vec_id"])]
    right = 0
    for block in (0, 1):
        for q in range(80):
            score = units[300 * block : 300 * block + 300] @ units[q]
            best = [300 * block + i for i in np.argsort(-score) if 300 * block + i != q][:5]
            right += len({(block, q, v) for v in best} & set(found))
    assert len(found) == 800 and right >= 0.98 * 800


def test_longest_rule_wins(spark):
    urls = ["http://A.example.NET/en/1", "http://x.net/", "http://x.net", "https://badnet/", None, "no address", "http://b.org/fr/?q#f"]
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    got = {r["page_id"]: r for r in url_filter.judge_pages(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [got[i]["rule"] for i in range(7)] == ["example.net/en/", "net/", None, None, None, None, "org/fr/"]
    assert (got[0]["host"], got[0]["path"], got[4]["host"], got[6]["path"]) == ("a.example.net", "/en/1", "", "/fr/")
    assert all(r["verdict"] in ("allow", "block") for r in got.values())


def test_held_out_toxic_texts_are_found(spark):
    """Texts and the words that count as toxic are made up for this test."""
    draw = np.random.default_rng(5)
    say = lambda bad: " ".join([*draw.choice(VOCABULARY, 60), *([f"grumf{draw.choice(list('abcde'))}", "zork"] if bad else [])])
    truth = [int(i % 3 == 0) for i in range(300)]
    texts = [say(t) for t in truth]
    model = toxicity.fit_chain_model(texts[:200], truth[:200])
    scores, spans = toxicity.score_texts([*texts[200:], None, "", "a ZORK é zork"], model, 0.7)
    assert ((scores[:100] >= 0.7) == np.array(truth[200:], bool)).mean() > 0.95
    assert scores[100] == scores[101] == 0 and spans[102] == [(2, 6), (9, 13)]


def test_long_toxic_texts_are_learned_from(spark):
    """Texts and the word that counts as toxic are made up for this test."""
    say = lambda i, times: " ".join([*np.random.default_rng(i).choice(VOCABULARY, 60), *(["zork"] if i % 2 else [])] * times)
    docs = spark.createDataFrame([(i, say(i, 50 if i % 2 else 1)) for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    scores, _ = toxicity.score_texts([say(101, 1), say(102, 1)], toxicity.fit_from_labels(docs, labels), 0.7)
    assert scores[0] >= 0.7 > scores[1]
    scores, _ = toxicity.score_texts([say(102, 1)], toxicity.fit_from_labels(docs, labels, max_characters=5000), 0.7)
    assert scores[0] < 0.7


def test_short_benchmark_items_remove_nothing(spark, tmp_path):
    import corpus_pipeline

    passage = " ".join(VOCABULARY[:10])
    spark.createDataFrame([(1, "yes"), (2, "New York"), (3, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "yes, this is New York"), (2, f"yes {passage}")], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()] == [1]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    path = tokenizer_path("byte_bpe_50k.json")
    for out in (simhash.near_duplicates(none), repeats.remove_repeats(none), decontaminate.contamination(none, bench), packing.pack_documents(none, path),
                token_files.token_file_documents(none, path, 50257, 2), sharding.assign_shards(none, 4), credentials.redact(none)):
        assert out.count() == 0


def test_stages_keep_columns_whose_names_clash(spark, tmp_path):
    """Texts, labels and the password are made up for this test."""
    import corpus_pipeline

    spark.createDataFrame([(1, " ".join(VOCABULARY[:12]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 0), (None, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    names = ("spans", "text_key", "keep", "n_hit", "score", "fingerprint")
    texts = [(1, "token=abcdef1 alone"), (2, f"x {' '.join(VOCABULARY[:12])}"), (3, None), (None, ""), (5, "some other words here"), (5, "some other words here")]
    docs = spark.createDataFrame([(*r, *names) for r in texts], ", ".join(["doc_id long", "text string", *[f"{n} string" for n in names]]))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert Counter(map(tuple, docs.collect())) == Counter([(1, "[SECRET] alone", *names), (3, None, *names), (5, "some other words here", *names)])


def test_pipeline_keeps_clean_documents(spark, sf01):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf01)
        assert kept.columns == docs.columns
    assert 0.6 * docs.count() < kept.count() < docs.count()
