"""Packing documents into token sequences of a fixed length, with as little room left as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.tokens import encoder
from contrail.sources.tables import shared_scratch

# Rows of one length that one task numbers.
CELL_ROWS = 1_000


def pieces(docs: DataFrame, tokenizer: str, length: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): documents as token pieces; only longer ones are cut."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode([text.as_py()])[0]
                for k in range(0, len(ids), length):
                    part = ids[k : k + length]
                    rows.append((doc, k // length, k, len(part), zlib.crc32(part.tobytes())))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return found.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def complement(free: np.ndarray, gap: int) -> list[int]:
    """One, two or three available lengths that sum to exactly ``gap``, larger ones first; else none."""
    if free[gap]:
        return [gap]

    def pair(total: int, free: np.ndarray) -> list[int]:
        a = np.arange(total - 1, (total - 1) // 2, -1)
        fits = np.flatnonzero((free[a] > 0) & (free[total - a] > (2 * a == total)))
        return [int(a[fits[0]]), total - int(a[fits[0]])] if len(fits) else []

    if found := pair(gap, free):
        return found
    for a in np.flatnonzero(free[: gap - 1])[::-1].tolist():
        if 3 * a < gap:
            break
        free[a] -= 1
        rest = pair(gap - a, free)
        free[a] += 1
        if rest:
            return [a, *rest]
    return []


def plan(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Patterns of lengths and how often to use each, from the number of pieces of each length.

    Each pattern starts with the largest length left. What fills its gap exactly goes in; without
    that, the largest length that fits does, and the rest of the gap is tried again. A pattern is
    used until one of its lengths runs short, so the plan's size depends on the number of lengths,
    not on the number of pieces.
    """
    free, room, found = counts.astype(np.int64).copy(), len(counts) - 1, []
    while (left := np.flatnonzero(free)).size:
        now, gap, pattern = free.copy(), room, {}
        take = [int(left[-1])]
        while take:
            for x in take:
                now[x] -= 1
                gap -= x
                pattern[x] = pattern.get(x, 0) + 1
            fit = np.flatnonzero(now[: gap + 1])
            take = (complement(now, gap) or [int(fit[-1])]) if gap and fit.size else []
        times = min(int(free[x]) // n for x, n in pattern.items())
        for x, n in pattern.items():
            free[x] -= times * n
        found.append((pattern, times))
    return found


def slots(found: list[tuple[dict[int, int], int]], room: int) -> dict[str, np.ndarray]:
    """The plan as ranges of ranks: which pieces of a length go to which sequences, and where."""
    used, rows, sequence = np.zeros(room + 1, np.int64), [], 0
    for pattern, times in found:
        offset = 0
        for x, n in pattern.items():
            rows.append((x, used[x], n, sequence, offset))
            used[x] += times * n
            offset += x * n
        sequence += times
    table = np.array(rows, np.int64).reshape(-1, 5)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    return dict(zip(("length", "rank", "copies", "sequence", "offset"), table.T, strict=True))


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str, length: int = 4096) -> DataFrame:
    """Where each piece of each document goes: pieces' columns, sequence_id and offset.

    Sequences hold at most ``length`` tokens, without gaps. A null or empty text is its end id
    alone. The driver sees only the number of pieces of each length (``length`` numbers at most).
    Within a length, pieces are numbered in parallel cells, so a length that many documents share
    doesn't gather in one task.
    """
    at = shared_scratch(spark, "packing")
    pieces(docs, tokenizer, length).write.parquet(f"{at}/pieces")
    found = spark.read.parquet(f"{at}/pieces")
    counts = np.zeros(length + 1, np.int64)
    for x, n in found.groupBy("length").count().collect():
        counts[x] = n
    where = slots(plan(counts), length)
    key = where["length"] << 40 | where["rank"]

    cells = F.element_at(F.lit([max(1, int(n) // CELL_ROWS) for n in counts[1:]]), F.col("length").cast("int"))
    found = found.withColumn("cell", F.pmod(F.xxhash64("doc_id", "piece"), cells))
    before = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    base = found.groupBy("length", "cell").count().select("length", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "cell").orderBy("doc_id", "piece", "ids_crc32")
    ranked = found.withColumn("rank", F.row_number().over(within) - 1).join(base, ["length", "cell"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(k).to_numpy(zero_copy_only=False) for k in (3, 5))
            slot = np.searchsorted(key, size << 40 | rank, "right") - 1
            nth, copies = rank - where["rank"][slot], where["copies"][slot]
            placed = [where["sequence"][slot] + nth // copies, where["offset"][slot] + nth % copies * size]
            yield pa.RecordBatch.from_arrays(batch.columns[:5] + [pa.array(x) for x in placed], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    ranked = ranked.select(*names[:5], (F.col("rank") + F.col("base")).cast("long").alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
