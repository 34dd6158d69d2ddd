"""Benchmark items that occur in documents, also with some words edited.

Texts are sequences of words. An item that may have k edited words is cut into k + 1 parts, so at
least one part stands unchanged in every passage that counts as a copy. The hashes of the parts find
all such passages, and the exact edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import byte_slices, lower_case, mixed, range_hashes

# Letters and digits make words; capital letters count as lower case.
WORD_BYTE = np.array([b > 127 or chr(b).isalnum() for b in range(256)])

# Words of a part that its key is made of, at most.
KEY_WORDS = 8
# Items that one pass over the documents searches for.
ITEMS_PER_PASS = 20_000


def unspaced(data: np.ndarray, inside: np.ndarray, cut: np.ndarray) -> None:
    """Cut scripts that are written without spaces into characters, and take their punctuation out of ``inside``."""
    at = np.flatnonzero(data >= 0xE0)
    if not len(at):
        return
    lead, second, third = (data[at + k].astype(np.int64) for k in range(3))
    code = np.where(lead < 0xF0, (lead & 15) << 12 | (second & 63) << 6 | third & 63, (lead & 7) << 18 | (second & 63) << 12 | (third & 63) << 6)
    between = lambda *ranges: np.logical_or.reduce([(code >= a) & (code <= b) for a, b in ranges])
    # Thai and Lao, Burmese, Khmer, kana, Chinese characters
    alone = between((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
    cut[at[alone]] = True
    cut[at[alone] + np.where(lead[alone] < 0xF0, 3, 4)] = True
    marks = at[between((0x2010, 0x2027), (0x3000, 0x3004), (0x3008, 0x3020), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF5B, 0xFF65))]
    for k in range(3):
        inside[marks + k] = False


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and each text's offsets in them."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = WORD_BYTE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    unspaced(data, inside[1:-1], cut)
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return range_hashes(lower_case(data), starts, ends), np.searchsorted(starts, offsets)


def extended(key: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The keys of word sequences that are one word longer."""
    return mixed(key * np.uint64(0x9E3779B97F4A7C15) + word)


class ItemIndex:
    """Benchmark items by the keys of their parts."""

    def __init__(self, ids: list[int], texts: list[str], similarity: float):
        self.ids, parts = ids, [words_of(d, o) for _, _, d, o in byte_slices(pa.array(texts, pa.string()))]
        self.items = [w[a:b] for w, o in parts for a, b in zip(o, o[1:], strict=False)]
        self.sizes = np.array([len(w) for w in self.items], np.int64)
        self.allowed = ((1 - similarity) * self.sizes + 1e-9).astype(np.int64)
        words = np.concatenate([np.zeros(0, np.uint64), *self.items])
        self.known = np.zeros(1 << 20, bool)
        self.known[words >> np.uint64(44)] = True
        owner = np.repeat(np.arange(len(ids)), self.sizes)
        self.shift = np.uint64(64 - max(16, (8 * len(words)).bit_length()))
        self.members = np.zeros(1 << (64 - int(self.shift)), bool)
        self.members[self._member(words, owner)] = True
        first, places = np.cumsum(self.sizes) - self.sizes, {}
        for k, (size, edits) in enumerate(zip(self.sizes.tolist(), self.allowed.tolist(), strict=True)):
            cuts = [j * size // (edits + 1) for j in range(edits + 2)]
            for a, b in pairwise(cuts):
                if a < b:
                    places.setdefault(min(b - a, KEY_WORDS), []).append((k, a))
        self.tables = {}
        for length, rows in places.items():
            item, offset = np.array(rows, np.int64).T
            at, key = first[item] + offset, np.zeros(len(rows), np.uint64)
            for k in range(length):
                key = extended(key, words[at + k])
            order, present = np.argsort(key, kind="stable"), np.zeros(1 << 20, bool)
            present[key >> np.uint64(44)] = True
            self.tables[length] = key[order], item[order], offset[order], present

    def _member(self, words: np.ndarray, item: np.ndarray) -> np.ndarray:
        return mixed(words + (item.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def candidates(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(first word of the window, item, text) of all places that share a part with an item; a window may begin before its text."""
        known = self.known[words >> np.uint64(44)]
        at = np.arange(len(words))
        key = np.zeros(len(words), np.uint64)
        for length in range(1, max(self.tables, default=0) + 1):
            fits = at + length <= len(words)
            fits[fits] = known[at[fits] + length - 1]
            at, key = at[fits], key[fits]
            key = extended(key, words[at + length - 1])
            if length not in self.tables:
                continue
            table, owner, offset, present = self.tables[length]
            hit = np.flatnonzero(present[key >> np.uint64(44)])
            low, high = (np.searchsorted(table, key[hit], side) for side in ("left", "right"))
            text = np.searchsorted(ends, at[hit], "right") - 1
            n = np.where(at[hit] + length <= ends[text + 1], high - low, 0)
            sums = np.concatenate([[0], np.cumsum(n)])
            for lo in range(0, int(sums[-1]), 1 << 16):
                pair = np.arange(lo, min(lo + (1 << 16), int(sums[-1])))
                of = np.searchsorted(sums, pair, "right") - 1
                row = low[of] + pair - sums[of]
                yield at[hit[of]] - offset[row], owner[row], text[of]

    def likely(self, words: np.ndarray, start: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Whether the window has as many words of the item as a copy needs."""
        count, size, slack = np.zeros(len(start), np.int64), self.sizes[item], self.allowed[item]
        order = np.argsort(-(size + 2 * slack), kind="stable")
        start, item, width = (start - slack)[order], item[order], (size + 2 * slack)[order]
        for k in range(int(width[0]) if len(width) else 0):
            n = int(np.searchsorted(-width, -k, "left"))
            at = start[:n] + k
            count[:n] += self.members[self._member(words[np.clip(at, 0, len(words) - 1)], item[:n])]
        out = np.empty(len(order), bool)
        out[order] = count >= (size - slack)[order]
        return out

    def distances(self, words: np.ndarray, start: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray, slack: np.ndarray) -> np.ndarray:
        """Least number of word edits between each item and any part of its window, given ``slack`` more words on each side."""
        size = self.sizes[item]
        columns = np.arange(int((size + 2 * slack).max()))
        at = (start - slack)[:, None] + columns
        inside = (at >= low[:, None]) & (at < np.minimum(high, start + size + slack)[:, None])
        window = np.where(inside, words[np.clip(at, 0, len(words) - 1)], np.uint64(0))
        row, steps = np.zeros((len(start), len(columns) + 1), np.int32), np.arange(len(columns) + 1, dtype=np.int32)
        best = size.copy()
        used, item = np.unique(item, return_inverse=True)
        padded = np.zeros((len(used), int(size.max())), np.uint64)
        for k, of in enumerate(used):
            padded[k, : self.sizes[of]] = self.items[of]
        for n in range(padded.shape[1]):
            differs = (window != padded[item, n][:, None]) | ~inside
            new = np.minimum(row[:, :-1] + differs, row[:, 1:] + 1)
            row = np.minimum.accumulate(np.concatenate([np.full((len(start), 1), n + 1, np.int32), new], axis=1) - steps, axis=1) + steps
            ends = size == n + 1
            best[ends] = row[ends].min(axis=1)
        return best


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, edits, similarity) of every benchmark item found in a document.

    An item is found if some passage of the document turns into it by edits of at most
    ``1 - similarity`` of its words. Every passage of every document is compared with all items;
    large benchmarks take several passes of a bounded number of items. Items without a word and null
    texts match nothing; rows without a doc_id are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null and text is not null")
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and text is not null")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = None
    for k in range(passes):
        part = sorted(map(tuple, items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).distinct().collect()))
        one = _search(rows, ItemIndex([i for i, _ in part], [t for _, t in part], similarity))
        found = one if found is None else found.union(one)
    return found.groupBy("doc_id", "item_id").agg(F.min_by(F.struct("edits", "similarity"), "edits").alias("m")).select("doc_id", "item_id", "m.*")


def _search(rows: DataFrame, index: ItemIndex) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for lo, _, data, offsets in byte_slices(batch.column(1)):
                words, ends = words_of(data, offsets)
                found = [np.zeros((0, 3), np.int64)]
                for start, item, text in index.candidates(words, ends):
                    keep = index.likely(words, start, item)
                    found.append(np.unique(np.stack([item[keep], text[keep], start[keep]], axis=1), axis=0))
                item, text, start = np.unique(np.concatenate(found), axis=0).T
                order = np.argsort(index.sizes[item], kind="stable")
                item, text, start = item[order], text[order], start[order]
                edits, allowed = np.zeros(len(start), np.int64), index.allowed[item]
                for k in range(0, len(start), 512):
                    s = slice(k, k + 512)
                    edits[s] = index.distances(words, start[s], item[s], ends[text[s]], ends[text[s] + 1], allowed[s])
                best = np.lexsort((edits, item, text))
                best = best[edits[best] <= allowed[best]]
                pairs = np.stack([text[best], item[best]], axis=1)
                keep = best[np.unique(pairs, axis=0, return_index=True)[1]]
                share = 1 - edits[keep] / index.sizes[item[keep]]
                columns = [ids[lo + text[keep]], np.array(index.ids, np.int64)[item[keep]], edits[keep], share]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "item_id", "edits", "similarity"])

    return rows.mapInArrow(run, "doc_id long, item_id long, edits long, similarity double")
