"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, addresses and numbers here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from contrail.llm import languages, leaks, main_text, packing, parsing, repeats, sanitise, simhash, token_files, url_filter
from contrail.llm.components import components
from contrail.llm.queries import tokenizer_file
from contrail.llm.tokens import TextEncoder

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, component_id long, spans string"


def words(rng, n, of="abcdefgh"):
    return " ".join("".join(rng.choices(of, k=rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts, first=1):
    rows = [(first + k, t, "en", None, None, 7, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [words(rng, n) for n in (0, 1, 3, 4, 40, 90, 200, 200, 2500)]
    near = [t.replace(" a", " b", 1) for t in base[4:]]
    shared = words(rng, 60)
    mixed = [f"{words(rng, 20)} {shared} {words(rng, 15)}" for _ in range(6)]
    return [None, "", *base, *base[3:6], *near, *mixed, "é" * 150, "x" * 400, "  \n ", base[5].upper()]


def test_every_operator_takes_an_empty_table_and_null_ids(spark):
    empty = documents(spark, [])
    bench = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert simhash.near_duplicates(spark, empty).count() == 0
    assert repeats.remove_repeats(spark, empty).count() == 0
    assert leaks.find_leaks(spark, empty, bench).count() == 0
    assert main_text.extract(pages).count() == 0
    assert url_filter.judge(pages, {"org/": "allow"}).count() == 0
    assert languages.predictions(empty).count() == 0
    assert sanitise.span_report(spark, empty).count() == 0
    assert packing.pack(spark, empty, tokenizer_file()).count() == 0
    assert parsing.compare_neighbours(empty).count() == 0
    assert token_files.token_table(spark, empty, tokenizer_file()).count() == 0


def test_near_duplicates_match_all_pairs(spark, texts):
    def plain(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(w[k : k + 4]) for k in range(max(1, len(w) - 3))] if w else []
        h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {k + 1: plain(t) for k, t in enumerate(texts)}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = min(group[a], group[b])
    got = {r.doc_id: (r.print % 2**64, r.component_id) for r in simhash.near_duplicates(spark, documents(spark, texts)).collect()}
    assert got == {k: (prints[k], group[k]) for k in prints}


def test_vantage_point_trees_miss_no_pair():
    rng = np.random.default_rng(3)
    points = rng.integers(0, 2**63, 1500, np.uint64)
    near = points[:600].copy()
    for _ in range(4):
        near ^= np.uint64(1) << rng.integers(0, 64, 600).astype(np.uint64)
    points = np.unique(np.concatenate([points, near]))
    want = {(i, j) for i, j in zip(*np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 4), strict=True)}
    row, shard, home = simhash.shards(points, 4, 3)
    got = set()
    for s in np.unique(shard):
        here, own = row[shard == s], row[(shard == s) & home]
        mask, radius = simhash.blocks(4)[s >> 3]
        for i, j in simhash.near_pairs(points[own], points[here], mask, radius, 4):
            got |= set(zip(own[i].tolist(), here[j].tolist(), strict=True))
    assert got == want


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(20, 60)] + [(5, k) for k in range(100, 130)] + [(7, 7), (130, 129)]
    got = {r.node: r.component for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 20 for k in range(20, 61)} | {k: 5 for k in (5, *range(100, 131))}


def test_repeated_passages_match_a_scan(spark, texts):
    seen, want = set(), {}
    for k, text in enumerate(texts):
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for at in range(len(raw) - 99):
            part = raw[at : at + 100]
            if part in seen:
                covered[at : at + 100] = b"\1" * 100
            seen.add(part)
        kept = bytes(c for c, v in zip(raw, covered, strict=True) if not v)
        runs = len(re.findall(b"\1+", bytes(covered)))
        want[k + 1] = (len(raw), sum(covered), runs, hashlib.sha256(kept).hexdigest())
    got = repeats.remove_repeats(spark, documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want


def test_leaks_are_found_with_edits_and_clean_texts_are_not(spark):
    rng = random.Random(9)
    items = [words(rng, n, "abcdefghijklmnop") for n in (12, 30, 60)]
    edited = items[2].split()
    edited[4] = edited[30] = "other"
    del edited[45]
    texts = [f"{words(rng, 50)} {items[0]} {words(rng, 9)}", items[1].upper(), " ".join(edited), words(rng, 900, "abcdefghijklmnop"), None, ""]
    bench = spark.createDataFrame([(k, t) for k, t in enumerate([*items, None, "a b"])], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in leaks.find_leaks(spark, documents(spark, texts), bench).collect()}
    assert got == {(1, 0): 0, (2, 1): 0, (3, 2): 3}


def test_no_leak_is_missed_at_the_full_edit_allowance(spark):
    rng = random.Random(12)
    items, texts = [], []
    for n in [*range(1, 21)] * 15:
        items.append(" ".join("".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(n)))
        edited = items[-1].split()
        for _ in range(n // 5):
            k = rng.randrange(len(edited))
            edited[k : k + 1] = rng.choice([[], ["other"], [edited[k], "other"]])
        texts.append(f"{words(rng, 20)} {' '.join(edited)} {words(rng, 20)}")
    bench = spark.createDataFrame(list(enumerate(items, 1)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in leaks.find_leaks(spark, documents(spark, texts), bench).collect()}
    assert set(got) == {(k, k) for k in range(1, len(items) + 1)}
    assert all(edits <= len(items[k - 1].split()) // 5 for (k, _), edits in got.items())


def test_leaks_of_short_items_and_scripts_without_spaces(spark):
    items = ["Who wrote Hamlet?", "法国的首都是哪里？", "日本で一番高い山は何ですか", "เมืองหลวงของไทยคืออะไร"]
    texts = [f"{a}{t}{b}" for t, (a, b) in zip(items, [("So: ", " Me."), ("请问，", "谢谢。"), ("では", "。"), ("ถาม", "ครับ")], strict=True)] + ["who wrote it", "法国", "Hamlet"]
    bench = spark.createDataFrame(list(enumerate(items, 1)), "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in leaks.find_leaks(spark, documents(spark, texts), bench).collect()}
    assert got == {(k, k, 0) for k in range(1, 5)}


def test_main_text_of_unclosed_and_empty_pages(spark):
    page = '<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy</div><article><h1>Head &amp; tail</h1><p><b>One\n two<br><p>Three<div class="comments"><p>Me too</div></article><footer>F'
    rows = [(k, "u", page) for k in range(20)] + [(20, None, None), (21, "u", ""), (22, "u", "<nav>only</nav>")]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Head & tail\nOne two\nThree"
    assert [got[k] for k in (20, 21, 22)] == ["", "", ""]


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    rows = languages.predictions(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    model = languages.train(docs)
    odd = languages.identify(documents(spark, [None, "", "12 !", "?"]), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}


def test_personal_data_by_plain_patterns():
    text = "x.a+1@mail.example.com, 1.2.3.4 999.1.1.1 4111 1111 1111 1111 4111-1111-1111-1112 +1 (555) 010-9999 @b a@b c@@d.ef"
    kinds = [(sanitise.KINDS[rank], text[a:b]) for a, rank, b in sanitise.base_spans(text)]
    assert ("email", "x.a+1@mail.example.com") in kinds and ("ip", "1.2.3.4") in kinds and ("phone", "+1 (555) 010-9999") in kinds
    assert [k for k, _ in kinds].count("email") == 1 and [k for k, _ in kinds].count("ip") == 1
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(2)
    for _ in range(3000):
        t = "".join(rng.choices("ab.@- ", k=14))
        assert [(a, b) for a, rank, b in sanitise.base_spans(t) if rank == 0] == [m.span() for m in pattern.finditer(t)]


def test_terms_that_disclose_an_entity_are_masked(spark):
    rng = random.Random(4)
    told = [f"{words(rng, 6)} zanzibar me@mail.example.com {words(rng, 6)}" for _ in range(6)]
    clean = [words(rng, 30) for _ in range(200)]
    got = {r.doc_id: r for r in sanitise.sanitise(spark, documents(spark, told + clean + [None])).collect()}
    assert all("[TERM] [EMAIL]" in got[k].text for k in range(1, 7))
    assert [got[k + 7].text for k in range(200)] == clean and got[207].text is None


def test_disclosing_terms_are_masked_wherever_they_stand(spark):
    rng = random.Random(6)
    far = [f"Zanzibar {words(rng, 40)} me@mail.example.com {words(rng, 30)} zanzibar" for _ in range(6)]
    alone = [f"{words(rng, 8)} ZANZIBAR {words(rng, 8)}", f"{words(rng, 8)} zanzibars"]
    clean = [words(rng, 30) for _ in range(200)]
    docs = documents(spark, far + alone + clean)
    got = {r.doc_id: r.text for r in sanitise.sanitise(spark, docs).collect()}
    assert [got[k + 1] for k in range(6)] == [re.sub("(?i)zanzibar", "[TERM]", t).replace("me@mail.example.com", "[EMAIL]") for t in far]
    assert got[7] == alone[0].replace("ZANZIBAR", "[TERM]") and [got[k + 8] for k in range(201)] == [alone[1], *clean]
    at = alone[0].index("ZANZIBAR")
    assert {r.doc_id: r.spans for r in sanitise.span_report(spark, docs).collect()}[7] == f"term:{at}:{at + 8}"


def test_packing_is_gapless_and_tight(spark, texts):
    texts = texts + [words(random.Random(k), 5 + 7 * k) for k in range(150)]
    rows = packing.pack(spark, documents(spark, texts), tokenizer_file(), 256).collect()
    encoder = TextEncoder(tokenizer_file())
    whole, sequences = {}, {}
    for r in rows:
        whole.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for k, text in enumerate(texts):
        ids = np.frombuffer(encoder.plain(text or "") + b"\1\0\0\0", np.uint32)
        parts = sorted(whole[k + 1], key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in parts] == [(a, len(ids[a : a + 256]), zlib.crc32(ids[a : a + 256].tobytes())) for a in range(0, len(ids), 256)]
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 2


def test_token_segments_round_trip(spark, texts):
    rng = np.random.default_rng(1)
    for n in (1, 255, 256, 257, 3000):
        ids = np.where(rng.random(n) < 0.05, rng.integers(0, 2**32, n), rng.integers(40, 900, n)).astype(np.uint32)
        got, lengths = token_files.unpack_segment(token_files.pack_segment(ids, np.array([n])))
        assert (got == ids).all() and lengths.tolist() == [n]
    start, encoder = 0, TextEncoder(tokenizer_file())
    got = {r.doc_id: tuple(r)[1:] for r in token_files.token_table(spark, documents(spark, texts), tokenizer_file()).collect()}
    for k, text in enumerate(texts):
        raw = encoder.plain(text or "") + b"\1\0\0\0"
        assert got[k + 1] == (start, len(raw) // 4, zlib.crc32(raw))
        start += len(raw) // 4


def test_words_are_encoded_as_whole_texts_are():
    encoder = TextEncoder(tokenizer_file(), remember=50)
    for text in ("don't I'll 's IT'S", "áb É ΑΣ İx á e", "<|endoftext|>x", "a\x1cb\x85c 12ab3 x_y ² ª...", "Word. word, WORD!!"):
        assert encoder.encode([text])[0].tobytes() == encoder.plain(text) + b"\1\0\0\0"


def test_fingerprints_of_edited_and_next_texts(spark, texts):
    got = {r.doc_id: r for r in parsing.compare_neighbours(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    by_text = {}
    for k, text in enumerate(texts):
        text, after = text or "", texts[(k + 1) % len(texts)] or ""
        half = len(text) // 2
        new = text[: len(text) - half] + after[:half]
        assert (got[k + 1].n_chars, got[k + 1].edited_sha256) == (len(text), hashlib.sha256(new.encode()).hexdigest())
        assert by_text.setdefault(text, got[k + 1].fingerprint) == got[k + 1].fingerprint
    rng = random.Random(8)
    a, b = words(rng, 600), words(rng, 600)
    prints = parsing.of_texts([a, "shifted " + a, b])
    assert parsing.likeness(prints[:1], prints[1:2])[0] > 0.9 and parsing.likeness(prints[:1], prints[2:])[0] < 0.1


def test_url_rules_and_models(spark):
    urls = [None, "no scheme", "HTTP://A.Example.ORG/en/12?q", "http://example.org/es/x", "http://notexample.org#f", "http://x.com/fr", "http://x.com/fr/1"]
    urls += [f"http://good{k}.org/{k}" for k in range(60)] + [f"http://bad{k}.com/de/win" for k in range(60)] + ["http://good.net/5", "http://bad.net/de/win"]
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge(rows, rules).collect()}
    assert [(got[k].host, got[k].path, got[k].rule) for k in range(7)] == [
        ("", "", None), ("", "", None), ("a.example.org", "/en/12", "example.org/en/1"), ("example.org", "/es/x", "example.org/es/"),
        ("notexample.org", "", None), ("x.com", "/fr", None), ("x.com", "/fr/1", "com/fr/"),
    ]
    assert got[127].verdict == "allow" and got[128].verdict == "block"
