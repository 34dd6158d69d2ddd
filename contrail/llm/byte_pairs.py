"""Byte-level BPE: token ids of texts by a file of ranked byte strings, and the texts of token ids.

A text is split into words, numbers, marks and white space, and each piece is encoded by itself. A
minimal perfect hash finds the pieces that are tokens as they stand; the others are merged from single
bytes, the lowest rank first, by a heap over linked bytes.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.batches import mixed, range_hashes

# How the ranks' authors split texts; no piece goes on from other characters into white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters that are split at once, about.
SECTION = 1 << 18
# Merged pieces that a worker process remembers.
REMEMBERED = 600_000


def _hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each value of a ``large_binary`` array."""
    _, offsets, data = strings.buffers()
    ends = np.frombuffer(offsets, np.int64)[strings.offset : strings.offset + len(strings) + 1]
    whole = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return range_hashes(whole, ends[:-1] - ends[0], ends[1:] - ends[0])


class PerfectHash:
    """Numbers a fixed set of n distinct 64-bit keys from 0 to n-1, with one small number for every two keys.

    Keys are dealt into buckets. The largest go first: each tries shifts until all its keys fall on free
    slots. Buckets of one key come last and name their slot directly.
    """

    def __init__(self, keys: np.ndarray):
        self.size, self.buckets = len(keys), max(1, len(keys) // 2)
        self.shift = np.zeros(self.buckets, np.int64)
        bucket = self._bucket(keys)
        order, counts = np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=self.buckets)
        starts, free = np.cumsum(counts) - counts, np.ones(self.size, bool)
        for b in np.argsort(-counts, kind="stable")[: int((counts > 0).sum())].tolist():
            own = keys[order[starts[b] : starts[b] + counts[b]]]
            if len(own) == 1:
                break
            tried = 0
            while True:
                slots = np.sort(self._slot(own, np.arange(tried, tried + 64)[:, None]), axis=1)
                fits = free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
                if fits.any():
                    break
                tried += 64
            self.shift[b] = tried + int(fits.argmax())
            free[slots[fits.argmax()]] = False
        alone = np.flatnonzero(counts == 1)
        self.shift[alone] = -1 - np.flatnonzero(free)[: len(alone)]

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(self.buckets)).astype(np.int64)

    def _slot(self, keys: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return (mixed(keys + (shift.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; a key outside the set gets some number too."""
        shift = self.shift[self._bucket(keys)]
        return np.where(shift < 0, -1 - shift, self._slot(keys, np.maximum(shift, 0)))


class BytePairs:
    """The vocabulary of a file with one base64 byte string and its rank a line."""

    def __init__(self, path: str):
        import regex

        with open(path, "rb") as lines:
            ranked = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in ranked}
        if any(bytes([b]) not in self.ranks for b in range(256)):
            raise ValueError(f"{path} lacks single bytes")
        self.by_id = pa.array(self._listed(), pa.large_binary())
        tokens = pa.array(list(self.ranks), pa.large_binary())
        keys = _hashes(tokens)
        self.hash = PerfectHash(keys)
        slots = np.empty(len(keys), np.int64)
        slots[self.hash.find(keys)] = np.arange(len(keys))
        self.tokens, self.token_ids = tokens.take(pa.array(slots)), np.array(list(self.ranks.values()), np.int32)[slots]
        self.split, self.gap, self.merged = regex.compile(PATTERN).findall, regex.compile(r"(?<=\S)\s"), {}

    def _listed(self) -> list[bytes]:
        listed = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            listed[rank] = token
        return listed

    def merge(self, piece: bytes) -> list[int]:
        """A piece's ids: neighbours join while they make a token, the lowest rank and then the leftmost first."""
        n, ranks = len(piece), self.ranks
        after, before = list(range(1, n + 2)), list(range(-1, n))
        joined = [ranks.get(piece[k : k + 2]) for k in range(n - 1)] + [None]
        heap = [(rank, k) for k, rank in enumerate(joined) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            if joined[at] != rank:
                continue
            gone = after[at]
            joined[gone], after[at] = None, after[gone]
            before[after[gone]] = at
            for k in (before[at], at):
                if k >= 0:
                    end = after[after[k]]
                    joined[k] = ranks.get(piece[k:end]) if end <= n else None
                    if joined[k] is not None:
                        heapq.heappush(heap, (joined[k], k))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at : after[at]]])
            at = after[at]
        return ids

    def _merged(self, piece: bytes) -> bytes:
        """The ids of ``merge`` as 32-bit integers, remembered."""
        ids = self.merged.get(piece)
        if ids is None:
            if len(self.merged) >= REMEMBERED:
                self.merged.clear()
            ids = self.merged[piece] = array("i", self.merge(piece)).tobytes()
        return ids

    def sections(self, text: str) -> Iterator[str]:
        """A text in runs of bounded length, cut where a piece ends in any case; a longer piece stays whole."""
        at = 0
        while len(text) - at > SECTION:
            cut = self.gap.search(text, at + SECTION)
            if cut is None:
                break
            yield text[at : cut.start()]
            at = cut.start()
        yield text[at:]

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces one after the other, and the number of ids of each piece."""
        coded = pa.array(pieces, pa.large_string()).dictionary_encode()
        different = coded.dictionary.cast(pa.large_binary())
        found = self.hash.find(_hashes(different))
        hit = pc.equal(self.tokens.take(pa.array(found)), different).to_numpy(zero_copy_only=False)
        sizes = np.ones(len(found), np.int64)
        merged = [self._merged(piece) for piece in different.filter(pa.array(~hit)).to_pylist()]
        sizes[~hit] = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        starts = np.cumsum(sizes) - sizes
        table = np.zeros(int(sizes.sum()), np.int32)
        table[starts[hit]] = self.token_ids[found[hit]]
        table[np.repeat(~hit, sizes)] = np.frombuffer(b"".join(merged), np.int32)
        codes = coded.indices.to_numpy()
        counts = sizes[codes]
        ends = np.cumsum(counts)
        return table[np.arange(int(counts.sum())) + np.repeat(starts[codes] - (ends - counts), counts)], counts

    def encode(self, texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
        """(number of the text, some of its ids) in order, for about ``SECTION`` characters at a time."""
        pieces, owners, size = [], [], 0
        for k, text in enumerate(texts):
            for section in self.sections(text):
                split = self.split(section)
                pieces += split
                owners.append((k, len(split)))
                size += len(section)
                if size >= SECTION:
                    yield from self._encoded(pieces, owners)
                    pieces, owners, size = [], [], 0
        yield from self._encoded(pieces, owners)

    def _encoded(self, pieces: list[str], owners: list[tuple[int, int]]) -> Iterator[tuple[int, np.ndarray]]:
        ids, counts = self.encode_pieces(pieces)
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = 0
        for k, n in owners:
            yield k, ids[ends[at] : ends[at + n]]
            at += n

    def decode(self, ids: pa.Array) -> bytes:
        """The bytes that ids stand for; an id outside the vocabulary is an error."""
        found = self.by_id.take(ids)
        _, offsets, data = found.buffers()
        ends = np.frombuffer(offsets, np.int64)[found.offset : found.offset + len(found) + 1]
        return data.slice(ends[0], ends[-1] - ends[0]).to_pybytes() if len(found) else b""


@cache
def vocabulary(path: str) -> BytePairs:
    """One vocabulary for each worker process."""
    return BytePairs(path)


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, ids) of every row, without special tokens; a null or empty text has no ids.

    ``ranks`` is a file that every executor can read at this path. Repeated rows and null doc_ids are
    kept; other columns are left aside.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks)

        def made(names: list, parts: list[list[np.ndarray]]) -> pa.RecordBatch:
            sizes = [sum(map(len, p)) for p in parts]
            flat = [x for p in parts for x in p]
            ids = pa.array(np.concatenate(flat) if flat else np.zeros(0, np.int32), pa.int32())
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.ListArray.from_arrays(ends, ids)], ["doc_id", "ids"])

        for batch in batches:
            names = batch.column(0).to_pylist()
            texts = (x.as_py() or "" for x in batch.column(1))
            done, parts, size = 0, [], 0
            for k, ids in words.encode(texts):
                while done + len(parts) <= k:
                    if size >= SECTION:
                        yield made(names[done : done + len(parts)], parts)
                        done, parts, size = done + len(parts), [], 0
                    parts.append([])
                parts[-1].append(ids)
                size += len(ids)
            if parts:
                yield made(names[done:], parts)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>")


def decoded(ids: Column, ranks: str) -> Column:
    """The bytes of an array of token ids; null stays null."""

    @F.arrow_udf("binary")
    def run(lists: pa.Array) -> pa.Array:
        words = vocabulary(ranks)
        return pa.array([None if x.values is None else words.decode(x.values) for x in lists], pa.binary())

    return run(ids)
