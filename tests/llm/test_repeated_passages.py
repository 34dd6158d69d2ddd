"""Repeated passages in texts cut from a few long ones, against a scan of all strings. All texts are made up for the test."""

import hashlib
import random

import numpy as np

from contrail.llm import repeats


def scan(texts):
    """Per doc_id: bytes covered by strings of 100 bytes that also start earlier, and the hash of the rest."""
    seen, found = set(), {}
    for k, text in enumerate(texts, 1):
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for at in range(len(raw) - 99):
            part = raw[at : at + 100]
            if part in seen:
                covered[at : at + 100] = b"\1" * 100
            seen.add(part)
        kept = bytes(c for c, v in zip(raw, covered, strict=True) if not v)
        found[k] = (sum(covered), hashlib.sha256(kept).hexdigest())
    return found


def test_overlapping_copies_match_a_scan(spark):
    rng = random.Random(1)

    def words(n):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))

    base, line, texts = [words(300) for _ in range(10)], words(25), [None, "", "x" * 300_000]
    for _ in range(1200):
        text = rng.choice(base)
        a, b = sorted(rng.choices(range(len(text)), k=2))
        texts.append(words(rng.randint(0, 20)) + line[rng.randrange(20) :] + words(1) + text[a:b] + rng.choice(["", "x" * 200, "ab" * 90, "é" * 70]))
    rng.shuffle(texts)
    numbered = list(enumerate(texts, 1))
    rows = spark.createDataFrame(numbered + numbered[:300], "doc_id long, text string").repartition(7)
    got = repeats.remove_repeats(spark, rows).collect()
    assert len(got) == len(texts) + 300 and len(set(map(str, got))) == len(texts)
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in got} == scan(texts)


def test_suffixes_are_ranked_by_their_first_bytes():
    raw = bytes(random.Random(2).choices(b"ab", k=3000)) + b"ab" * 200
    rank = repeats.suffix_ranks(np.frombuffer(raw, np.uint8), 100)
    whole = len(raw) - 99
    order = {s: k for k, s in enumerate(sorted({raw[a : a + 100] for a in range(whole)}))}
    got = np.unique(rank[:whole], return_inverse=True)[1]
    assert got.tolist() == [order[raw[a : a + 100]] for a in range(whole)]
