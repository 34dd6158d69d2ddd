"""The documents that match a set of texts best, by the words that they share.

Documents are read once: each keeps the query words that it holds, with their counts. They are then
ranked in blocks. A block has one list for each word, its documents with the greatest impact first, and
the Best Position Algorithm reads the lists of an item side by side: a document's whole score is looked
up when it first turns up, and each list knows its first place that no list has shown yet. What is
still unseen scores at most the sum of the impacts there, so reading stops once that is below the last
place of the ranking. The rankings of all blocks make the whole one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.sources.tables import shared_scratch

# Letters and digits of ASCII and all other characters make terms; only A-Z count as lower case.
TERM_BYTES = bytes((b | 32 if 65 <= b <= 90 else b) if b > 127 or chr(b).isalnum() else 32 for b in range(256))

# Characters of items that one pass over the documents ranks for, and (document, word) pairs of a block.
PASS_CHARS = 1 << 26
BLOCK_PAIRS = 1 << 21


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def write_matches(docs: DataFrame, words: dict[bytes, int], path: str) -> None:
    """Store (doc_id, length, words, counts) of every document with a term; words are those in ``words``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = words.get
        for batch in batches:
            names, lengths, found, counts, ends = [], [], [], [], [0]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                all_terms = terms(text.as_py())
                if all_terms:
                    held = Counter(map(number, all_terms))
                    held.pop(None, None)
                    names.append(doc)
                    lengths.append(len(all_terms))
                    found += held.keys()
                    counts += held.values()
                    ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, t)) for x, t in ((found, pa.int32()), (counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(lengths, pa.int64()), *lists], ["doc_id", "length", "words", "counts"])

    docs.mapInArrow(run, "doc_id long, length long, words array<int>, counts array<long>").write.parquet(path)


class Block:
    """Some documents with their words' impacts: by document, and as one list for each word, greatest impact first."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray, impacts: np.ndarray, n_words: int):
        self.words, self.impacts, self.ends = words, impacts, np.concatenate([[0], np.cumsum(sizes)])
        doc = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((-impacts, words))
        self.listed, self.listed_impacts = doc[order], impacts[order]
        self.starts = np.searchsorted(words[order], np.arange(n_words + 1))

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Whole scores of some documents, by direct access to their words."""
        starts, sizes = self.ends[docs], self.ends[docs + 1] - self.ends[docs]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)
        sums = np.concatenate([[0], np.cumsum(weights[self.words[at]] * self.impacts[at])])
        return sums[ends] - sums[ends - sizes]

    def best(self, words: np.ndarray, weights: np.ndarray, k: int, ids: np.ndarray, top: np.ndarray) -> np.ndarray:
        """``top``, rows of (-score, doc_id) in order, with this block's documents ranked in.

        ``words`` are the item's different words and ``weights`` the weights of all words for it.
        """
        first, last = self.starts[words], self.starts[words + 1]
        unseen, place, read, step = np.ones(len(self.ends) - 1, bool), first.copy(), first.copy(), 16
        while True:
            open_lists = place < last
            limit = int((weights[words[open_lists]] * self.listed_impacts[place[open_lists]]).sum())
            if limit == 0 or (len(top) == k and limit < -top[-1, 0]):
                return top
            parts = [self.listed[a : min(a + step, b)] for a, b in zip(read.tolist(), last.tolist(), strict=True)]
            docs = np.unique(np.concatenate(parts))
            docs = docs[unseen[docs]]
            if len(docs):
                unseen[docs] = False
                found = self.scores(docs, weights)
                rows = np.stack([-found, ids[docs]], axis=1)[found > 0]
                top = np.concatenate([top, rows])
                top = top[np.lexsort((top[:, 1], top[:, 0]))][:k]
            read = np.minimum(read + step, last)
            for j, (a, b) in enumerate(zip(place.tolist(), last.tolist(), strict=True)):
                while a < b:
                    ahead = unseen[self.listed[a : min(a + 4 * step, b)]]
                    gap = int(ahead.argmax())
                    if ahead[gap]:
                        a += gap
                        break
                    a += len(ahead)
                place[j] = a
            read = np.maximum(read, place)
            step *= 2


def best_matches(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` documents that match each item best, with a score above 0.

    Equal scores rank by ascending doc_id. Items and documents without an id are left out, and null texts
    have no terms. A document row that occurs twice is ranked twice; an item row that occurs twice counts
    once, and different texts under one item_id are one item. Large sets of items take several passes.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    asked = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and text is not null")
    passes = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS
    found = None
    for part in range(passes):
        queries: dict[int, Counter] = {}
        for item, text in sorted(map(tuple, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).distinct().collect())):
            queries.setdefault(item, Counter()).update(terms(text))
        one = _rank(spark, rows, queries, k)
        found = one if found is None else found.union(one)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _rank(spark: SparkSession, docs: DataFrame, queries: dict[int, Counter], k: int) -> DataFrame:
    """(item_id, doc_id, score) of each task's best documents."""
    words = {w: i for i, w in enumerate(sorted(set().union(*queries.values())))}
    path = shared_scratch(spark, "matches")
    write_matches(docs, words, path)
    stored = spark.read.parquet(path)
    n_docs, n_terms = stored.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = dict(map(tuple, stored.select(F.explode("words").alias("word")).groupBy("word").count().collect()))
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(words))]
    asked = [(item, [words[w] for w in q], [weights[words[w]] * n for w, n in q.items()]) for item, q in queries.items() if q]

    def ranked(tops: list[np.ndarray], parts: list[pa.RecordBatch]) -> list[np.ndarray]:
        batch = pa.Table.from_batches(parts).combine_chunks()
        ids, lengths = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy()
        lists, counts = (batch.column(c).combine_chunks() for c in ("words", "counts"))
        sizes = lists.value_lengths().to_numpy()
        norm = np.repeat(100 - 25 + 25 * lengths * n_docs // n_terms, sizes)
        tf = counts.flatten().to_numpy()
        block = Block(sizes, lists.flatten().to_numpy(), 1_000_000_000 * tf // (1000 * tf + 12 * norm), len(words))
        own = np.zeros(len(words), np.int64)
        for j, (_, of, weight) in enumerate(asked):
            own[of] = weight
            tops[j] = block.best(np.array(of), own, k, ids, tops[j])
            own[of] = 0
        return tops

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops, parts, pairs = [np.zeros((0, 2), np.int64)] * len(asked), [], 0
        for batch in batches:
            parts.append(batch)
            pairs += len(batch.column(2).flatten())
            if pairs >= BLOCK_PAIRS:
                tops, parts, pairs = ranked(tops, parts), [], 0
        if parts:
            tops = ranked(tops, parts)
        names = np.repeat(np.array([q[0] for q in asked], np.int64), [len(t) for t in tops])
        best = np.concatenate([np.zeros((0, 2), np.int64), *tops])
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(best[:, 1]), pa.array(-best[:, 0])], ["item_id", "doc_id", "score"])

    return stored.mapInArrow(run, "item_id long, doc_id long, score long")
