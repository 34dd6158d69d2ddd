"""Fill-in-the-middle texts against plain string slices. All texts are made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from contrail.llm import fill_middle


def plain(doc_id, text):
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[k : k + 8], 16) for k in (0, 8, 16, 24))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_outputs_equal_slices_and_restore_the_text(spark):
    rng = random.Random(1)
    pieces = ["word ", "é", "語", "🙂", "\n", "<", "P>", "<S", "<M", ">", "\x00"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 50))) for _ in range(900)]
    texts += ["", "x", "<P>", "a<S>b", "<M>" * 9, "語" * 70_000 + "plain " * 300_000 + "🙂é" * 40_000]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(9000, None, "x"), (None, "no id", "x"), (5, texts[5], "x")]
    made = fill_middle.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3))
    got = made.select("*", fill_middle.restored(made.output, made.form).alias("back")).collect()
    want = [(i, *plain(i, t or ""), t or "") for i, t, _ in rows]
    key = lambda r: (r[0] is None, r[0])
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("text", ["", "a", "é" * 3, "a" * 5000 + "語" * 5000 + "é🙂" * 2000, "".join(random.Random(3).choices("aé語🙂", k=30_000))])
def test_rank_index_is_exact(text):
    index = fill_middle.RankIndex(np.frombuffer(text.encode(), np.uint8))
    want = np.cumsum([0, *(len(c.encode()) for c in text)])
    assert index.offsets(np.arange(len(text) + 1)).tolist() == want.tolist()
    assert index.ranks(want).tolist() == list(range(len(text) + 1))
    assert len(index.first) <= 1 + len(text) // 100


def test_empty_table(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
