"""Document fingerprints by locally consistent parsing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.batches import byte_slices, mixed, powers

# Phrase names from this level on enter the fingerprint; phrases grow about threefold a level.
FIRST_LEVEL, LEVELS = 2, 9
BINS = 64
STEP = 0xD6E8FEB86659FD93


def tossed(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Small labels that differ between neighbours, from each name and the one before it.

    A label says where the lowest differing bit is and what it is here (deterministic coin tossing).
    """
    before = np.empty_like(names)
    before[1:] = names[:-1]
    before[first] = ~names[first]
    low = np.bitwise_count((names ^ before) - np.uint64(1) & ~(names ^ before)).astype(np.uint64)
    return low << np.uint64(1) | names >> low & np.uint64(1)


def next_level(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of the names, each with a name of its own, and the text that each belongs to.

    A run of one name counts as one symbol. A phrase starts where the label is larger than both its
    neighbours'. That depends on a few symbols around, so equal passages have equal phrases but for
    their ends, wherever they stand.
    """
    fresh = np.ones(len(names), bool)
    fresh[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(fresh)
    run = np.diff(np.append(at, len(names)))
    names, text = names[at], text[at]
    names = np.where(run > 1, mixed(names + run.astype(np.uint64) * np.uint64(STEP)), names)
    first = np.ones(len(names), bool)
    first[1:] = text[1:] != text[:-1]
    label = tossed(tossed(names, first), first).astype(np.int8)
    start = first.copy()
    start[1:-1] |= (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:]) & ~first[2:]
    at = np.flatnonzero(start)
    place = np.arange(len(names)) - np.repeat(at, np.diff(np.append(at, len(names))))
    return mixed(np.add.reduceat(names * powers(STEP, int(place.max()) + 1)[place], at)), text[at]


def signatures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of BINS 16-bit values for each text: the least phrase name of each bin over all levels."""
    n = len(offsets) - 1
    least = np.full(n * BINS, np.iinfo(np.uint64).max, np.uint64)
    names, text = mixed(data.astype(np.uint64) + np.uint64(1)), np.repeat(np.arange(n), np.diff(offsets))
    for level in range(LEVELS):
        if not len(names):
            break
        if level >= FIRST_LEVEL:
            np.minimum.at(least, text * BINS + (names % np.uint64(BINS)).astype(np.int64), mixed(names ^ np.uint64(level)))
        names, text = next_level(names, text)
    top = (least >> np.uint64(40)).astype(np.uint32) % np.uint32(65535)
    return np.where(least == np.iinfo(np.uint64).max, 65535, top).astype(np.uint16).reshape(n, BINS)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal values among the bins that either text fills; 1 for two empty fingerprints."""
    filled = ((a != 65535) | (b != 65535)).sum(axis=1)
    same = ((a == b) & (a != 65535)).sum(axis=1)
    return np.where(filled > 0, same / np.maximum(filled, 1), 1.0)


def written(rows: np.ndarray) -> list[str]:
    return [r.astype(">u2").tobytes().hex() for r in rows]


def of_texts(texts: list[str]) -> np.ndarray:
    found = [signatures(d, o) for _, _, d, o in byte_slices(pa.array(texts, pa.large_string()), 1 << 19)]
    return np.vstack(found) if found else np.zeros((0, BINS), np.uint16)


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by the start of the following text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they and the next one's are.

    The next document has the next higher doc_id; the first follows the last. Documents go to tasks
    by ranges of doc_id, with the first document of the next range added to each, so each text is
    shuffled once and no task needs a global order. Null text counts as empty; rows without a doc_id
    are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("doc_id is not null")
    ranges = min(rows.count() // 2, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = sorted(set(rows.approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.1 / ranges))) if ranges > 1 else []
    cuts = np.array(cuts, np.int64)

    @F.pandas_udf("long")
    def range_of(doc_id):
        import pandas as pd

        return pd.Series(np.searchsorted(cuts, doc_id.to_numpy(), "right"))

    firsts = sorted(r[1] for r in rows.select("doc_id").groupBy(range_of("doc_id").alias("r")).agg(F.min("doc_id")).collect())
    before = np.array(firsts, np.int64)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            own = np.searchsorted(before, ids, "right") - 1
            lead = np.flatnonzero(before[own] == ids)
            take = np.concatenate([np.arange(len(ids)), lead])
            part = np.concatenate([own, (own[lead] - 1) % len(before)])
            extra = np.arange(len(take)) >= len(ids)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(extra), *batch.take(pa.array(take)).columns], ["part", "extra", "doc_id", "text"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple = ()
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part, extra, ids, texts = (c.to_pylist() for c in batch.slice(lo, 256).columns)
                if held:
                    part, extra, ids, texts = ([h, *c] for h, c in zip(held, (part, extra, ids, texts), strict=True))
                held = part[-1], extra[-1], ids[-1], texts[-1]
                new = [edited(a, b) for a, b in zip(texts, texts[1:], strict=False)]
                prints, other = of_texts(texts), of_texts(new)
                keep = np.flatnonzero(~np.array(extra[:-1], bool))
                columns = [
                    [ids[k] for k in keep],
                    [len(texts[k]) for k in keep],
                    [hashlib.sha256(new[k].encode()).hexdigest() for k in keep],
                    written(prints[keep]),
                    written(other[keep]),
                    likeness(prints[keep], other[keep]),
                    likeness(prints[keep], prints[keep + 1]),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    spread_out = rows.mapInArrow(spread, "part long, extra boolean, doc_id long, text string")
    ordered = spread_out.repartition("part").sortWithinPartitions("part", "extra", "doc_id")
    return ordered.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
