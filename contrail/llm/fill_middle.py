"""Fill-in-the-middle training texts: prefix, middle and suffix of a document in another order.

Cuts are places between code points, while texts are stored as UTF-8. A learned rank index leads from
one to the other: straight lines approximate the byte offsets of all code points within a fixed error,
and one stored byte for each code point holds what the line is off by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.batches import byte_slices

# A marker can't overlap another one, nor text beside it, as "<" only begins it.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Bytes that a line may be off by; with rounding, the rest still fits a signed byte.
ERROR = 126


class RankIndex:
    """Byte offsets of code points by their rank in some UTF-8 bytes; the end counts as one more."""

    def __init__(self, data: np.ndarray):
        offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        self.size, self.first, self.base, self.slope = len(offsets) - 1, [], [], []
        at = 0
        while at < len(offsets):
            end, slope = self._longest_line(offsets, at)
            self.first.append(at)
            self.base.append(offsets[at])
            self.slope.append(slope)
            at = end
        self.first, self.base, self.slope = np.array(self.first), np.array(self.base), np.array(self.slope)
        self.residuals = np.zeros(len(offsets), np.int8)
        for lo in range(0, len(offsets), 1 << 20):
            ranks = np.arange(lo, min(lo + (1 << 20), len(offsets)))
            self.residuals[ranks] = offsets[ranks] - self._predicted(ranks)

    @staticmethod
    def _longest_line(offsets: np.ndarray, at: int) -> tuple[int, float]:
        """One past the last rank that a line from ``at`` reaches within the error, and its slope."""
        low, high, done, step = 0.0, np.inf, at + 1, 256
        while done < len(offsets):
            part = offsets[done : done + step] - offsets[at]
            run = np.arange(done - at, done - at + len(part))
            lows = np.maximum.accumulate(np.maximum((part - ERROR) / run, low))
            highs = np.minimum.accumulate(np.minimum((part + ERROR) / run, high))
            fits = int(np.searchsorted(lows > highs, True))
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            done += fits
            if fits < len(part):
                break
            step = min(2 * step, 1 << 20)
        return done, (low + high) / 2 if high < np.inf else 0.0

    def _predicted(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.first, ranks, "right") - 1
        return self.base[line] + np.rint(self.slope[line] * (ranks - self.first[line])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The exact byte offset of each rank."""
        return self._predicted(ranks) + self.residuals[ranks]

    def ranks(self, offsets: np.ndarray) -> np.ndarray:
        """The rank of the code point that begins at each byte offset."""
        low, high = np.zeros(len(offsets), np.int64), np.full(len(offsets), self.size)
        while (low < high).any():
            middle = (low + high) // 2
            before = self.offsets(middle) < offsets
            low, high = np.where(before, middle + 1, low), np.where(before, high, middle)
        return low


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend only on the document's id (null: as if it were empty) and the seed."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest, ">u4", 4).tolist()


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every row.

    Two cuts, drawn by doc_id and seed, split a text of ``n`` code points. Form ``psm`` puts the middle
    last, ``spm`` also puts the suffix first, and ``plain`` leaves the text as it is: that share of
    texts, empty and null ones, and those that hold a marker themselves. Repeated rows give repeated
    results; all columns but doc_id and text are left aside.
    """
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    prefix_mark, suffix_mark, middle_mark = marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for lo, hi, data, ends in byte_slices(batch.column(1)):
                index = RankIndex(data)
                first = index.ranks(ends)
                n = np.diff(first)
                h = np.array([draws(i, seed) for i in ids[lo:hi]], np.int64)
                cuts = np.sort(h[:, :2] % (n[:, None] + 1), axis=1)
                at = index.offsets((first[:-1, None] + cuts).ravel()).reshape(-1, 2)
                rows = []
                for k, (a, b) in enumerate(at.tolist()):
                    start, end = ends[k], ends[k + 1]
                    text = data[start:end].tobytes()
                    if not text or h[k, 2] % 100 >= 100 - plain_percent or any(m in text for m in marks):
                        rows.append((ids[lo + k], n[k], "plain", None, None, text))
                        continue
                    prefix, middle, suffix = text[: a - start], text[a - start : b - start], text[b - start :]
                    suffix_first = h[k, 3] % 100 < suffix_first_percent
                    parts = (suffix_mark, suffix, prefix_mark, prefix) if suffix_first else (prefix_mark, prefix, suffix_mark, suffix)
                    form = "spm" if suffix_first else "psm"
                    rows.append((ids[lo + k], n[k], form, cuts[k, 0], cuts[k, 1] - cuts[k, 0], b"".join([*parts, middle_mark, middle])))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""

    def before(text: Column, mark: str) -> Column:
        return F.substring_index(text, mark, 1)

    def after(text: Column, mark: str) -> Column:
        return F.substring_index(text, mark, -1)

    middle, rest = after(output, MIDDLE), before(output, MIDDLE)
    psm = F.concat(after(before(rest, SUFFIX), PREFIX), middle, after(rest, SUFFIX))
    spm = F.concat(after(rest, PREFIX), middle, after(before(rest, PREFIX), SUFFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
