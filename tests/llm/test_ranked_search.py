"""Ranked search against scoring every document. All texts are made up for the test."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from contrail.llm import ranked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k):
    held = [(i, Counter(split(t)), len(split(t))) for i, t in docs if i is not None and split(t)]
    total, length = len(held), sum(n for *_, n in held)
    df = Counter(w for _, c, _ in held for w in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c, n in held:
            m = 100 - 25 + 25 * n * total // length
            score = sum(floor(1000 * log((2 * total + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in split(text) if w in c)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1, 3000, 1 << 21])
def test_rankings_equal_those_of_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(ranked, "BLOCK_PAIRS", block)
    rng = random.Random(block)
    words = [f"{a}{b}" for a in "aBcdéß語" for b in "xyz0"]
    shares = [1 / (k + 1) for k in range(len(words))]
    docs = [(k, rng.choice([" ", "-", "\n"]).join(rng.choices(words, shares, k=rng.randint(0, 60)))) for k in range(400)]
    docs += [(400 + k, docs[7][1]) for k in range(40)] + [(None, "bx by"), (900, None), (901, ""), (902, "._-\x7f"), (903, "only once"), (904, "bx " * 90_000)]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for k in range(25)] + [(30, docs[7][1]), (31, "missing"), (32, ""), (33, "ONCE, once")]
    columns = "id long, text string, rank int"
    table = spark.createDataFrame([(*d, 1) for d in docs], columns).withColumnRenamed("id", "doc_id").repartition(5)
    asked = spark.createDataFrame([(*i, 1) for i in [*items, items[3], (34, None), (None, "bx")]], columns).withColumnRenamed("id", "item_id")
    got = sorted(map(tuple, ranked.best_matches(spark, table, asked, 20).collect()))
    assert got == plain(docs, items, 20)


def test_passes_give_the_same_rankings(spark, monkeypatch):
    docs = spark.createDataFrame([(k, f"a{k % 7} b{k % 5} c") for k in range(60)], "doc_id long, text string")
    items = spark.createDataFrame([(k, f"a{k} b{k} c") for k in range(9)], "item_id long, text string")
    want = ranked.best_matches(spark, docs, items, 4).collect()
    monkeypatch.setattr(ranked, "PASS_CHARS", 20)
    assert sorted(ranked.best_matches(spark, docs, items, 4).collect()) == sorted(want) and len(want) == 36


def test_lists_are_not_read_to_their_ends():
    n = 50_000
    impacts = np.random.default_rng(2).integers(1, 1000, 2 * n)
    impacts[:80] = 5000
    block = ranked.Block(np.full(n, 2), np.tile([0, 1], n), impacts, 2)
    looked_up, scores = [], block.scores
    block.scores = lambda docs, weights: looked_up.append(len(docs)) or scores(docs, weights)
    top = block.best(np.array([0, 1]), np.array([3, 2]), 20, np.arange(n), np.zeros((0, 2), np.int64))
    assert top[:, 1].tolist() == list(range(20)) and sum(looked_up) < 500


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert ranked.best_matches(spark, docs, items).count() == 0
    assert ranked.best_matches(spark, some, items).count() == 0
    assert ranked.best_matches(spark, docs, some.withColumnRenamed("doc_id", "item_id")).count() == 0
