"""Byte-level BPE against the tiktoken library. All texts are made up for the test."""

import random

import numpy as np
import pytest
import tiktoken

from contrail.llm import byte_pairs
from contrail.llm.queries import byte_ranks_file


@pytest.fixture(scope="module")
def library():
    ranks = byte_pairs.vocabulary(byte_ranks_file()).ranks
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(4)
    alphabet = ["a", "b", "th", "e", "ing", " ", "  ", "\n", "\t", "'", "'s", "'ll", "1", "²", "é", "é", "語", "🙂", " ", "　", "\x00", "\x1c", "<|endoftext|>", "-", "_"]
    return ["", " ", *("".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(2000)), "a" * 5000, "🙂é" * 3000, " " * 900 + "x"]


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    texts = odd_texts()
    rows = [(k, t, 5) for k, t in enumerate(texts)] + [(len(texts), None, 5), (None, "null id", 5), (3, texts[3], 5)]
    made = byte_pairs.encode(spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3), byte_ranks_file())
    got = made.select("*", byte_pairs.decoded(made.ids, byte_ranks_file()).alias("text")).collect()
    want = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows]
    key = lambda r: (r[0] is None, r[0])
    assert sorted(((r.doc_id, r.ids, bytes(r.text)) for r in got), key=key) == sorted(want, key=key)


def test_long_texts_are_encoded_in_sections(library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "SECTION", 50)
    words, texts = byte_pairs.vocabulary(byte_ranks_file()), ["\n ".join(odd_texts()[:300]), "x" * 400, " y" * 400, "   ".join("abc" * 90)]
    found = [[] for _ in texts]
    for k, ids in words.encode(texts):
        found[k] += ids.tolist()
    assert found == [library.encode_ordinary(t) for t in texts]


def test_every_token_is_found_in_its_own_slot():
    words = byte_pairs.vocabulary(byte_ranks_file())
    assert len(words.tokens) == len(words.ranks) == len(set(words.tokens.to_pylist()))
    slots = words.hash.find(byte_pairs._hashes(words.tokens))
    assert (slots == np.arange(len(words.tokens))).all()


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1000])
def test_perfect_hash_of_any_size(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n, np.uint64)
    assert sorted(byte_pairs.PerfectHash(keys).find(keys).tolist()) == list(range(n))


def test_empty_table(spark):
    assert byte_pairs.encode(spark.createDataFrame([], "doc_id long, text string"), byte_ranks_file()).count() == 0
