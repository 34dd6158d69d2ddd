"""Token ids of a corpus as compact binary segments: patched frame-of-reference blocks.

A segment is one binary value: the header (number of ids, number of documents), the documents'
lengths, the index of block starts, then the blocks. A block holds 256 ids less their minimum,
packed at the width that fits nine tenths of them; the higher bits of the others follow as a list
of exceptions (position, high bits). Segments are rows of a Parquet table, so that Spark's commit
protocol covers them and every storage that Spark reads can hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.tokens import encoder
from contrail.sources.tables import shared_scratch

BLOCK = 256
PERCENTILE = 0.9
SEGMENT_IDS = 1 << 19


def _widths(x: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(x.astype(np.float64) + 1)).astype(np.int64)


def pack_segment(ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """One segment from 32-bit ids and the number of ids of each of its documents."""
    n = -(-len(ids) // BLOCK)
    rows = np.full(n * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    rows[: len(ids)] = ids
    rows = rows.reshape(n, BLOCK)
    least = rows.min(axis=1)
    rows = rows - least[:, None]
    width = _widths(np.partition(rows, int(PERCENTILE * BLOCK) - 1, axis=1)[:, int(PERCENTILE * BLOCK) - 1]) if n else np.zeros(0, np.int64)
    high = rows >> width.astype(np.uint32)[:, None]
    block, position = np.nonzero(high)
    high, odd = high[block, position], np.bincount(block, minlength=n)
    sizes = 8 + width * BLOCK // 8 + 5 * odd
    starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    out = np.zeros(starts[-1], np.uint8)
    heads = np.zeros((n, 8), np.uint8)
    heads[:, :4] = least[:, None].view(np.uint8).reshape(n, 4)
    heads[:, 4] = width
    heads[:, 6:] = odd.astype(np.uint16)[:, None].view(np.uint8).reshape(n, 2)
    out[starts[:-1, None] + np.arange(8)] = heads
    for w in np.unique(width[width > 0]).tolist():
        of = np.flatnonzero(width == w)
        bits = (rows[of][:, :, None] >> np.arange(w, dtype=np.uint32) & np.uint32(1)).astype(np.uint8)
        out[starts[of, None] + 8 + np.arange(w * BLOCK // 8)] = np.packbits(bits.reshape(len(of), -1), axis=1, bitorder="little")
    nth = np.arange(len(block)) - np.repeat(np.cumsum(odd) - odd, odd)
    at = (starts[:-1] + 8 + width * BLOCK // 8)[block] + 5 * nth
    out[at] = position
    out[at[:, None] + np.arange(1, 5)] = high.astype(np.uint32)[:, None].view(np.uint8).reshape(-1, 4)
    head = np.array([len(ids), len(lengths)], np.int64).tobytes()
    return head + lengths.astype(np.int64).tobytes() + starts.tobytes() + out.tobytes()


def unpack_segment(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the documents' lengths of a segment."""
    total, docs = np.frombuffer(raw, np.int64, 2).tolist()
    n = -(-total // BLOCK)
    lengths = np.frombuffer(raw, np.int64, docs, 16)
    starts = np.frombuffer(raw, np.int64, n + 1, 16 + 8 * docs)
    data = np.frombuffer(raw, np.uint8, -1, 24 + 8 * (docs + n)) if starts[-1] else np.zeros(0, np.uint8)
    heads = data[starts[:-1, None] + np.arange(8)]
    least = heads[:, :4].copy().view(np.uint32)[:, 0]
    width, odd = heads[:, 4].astype(np.int64), heads[:, 6:].copy().view(np.uint16)[:, 0].astype(np.int64)
    rows = np.zeros((n, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        of = np.flatnonzero(width == w)
        bits = np.unpackbits(data[starts[of, None] + 8 + np.arange(w * BLOCK // 8)], axis=1, bitorder="little").reshape(len(of), BLOCK, w)
        padded = np.zeros((len(of), BLOCK, 32), np.uint8)
        padded[:, :, :w] = bits
        rows[of] = np.packbits(padded, axis=2, bitorder="little").view(np.uint32)[:, :, 0]
    block = np.repeat(np.arange(n), odd)
    at = (starts[:-1] + 8 + width * BLOCK // 8)[block] + 5 * (np.arange(len(block)) - np.repeat(np.cumsum(odd) - odd, odd))
    high = data[at[:, None] + np.arange(1, 5)].copy().view(np.uint32)[:, 0] if len(at) else np.zeros(0, np.uint32)
    rows[block, data[at]] |= high << width[block].astype(np.uint32)
    return (rows + least[:, None]).reshape(-1)[:total], lengths


def write_tokens(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write all documents' ids, each document ended by the end id, in ascending doc_id order.

    Documents are dealt to tasks by ranges of doc_id; each task writes segments of about half a
    million ids of whole documents: (part, segment, first_doc, ids, docs, doc_ids, data).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, segment = encoder(tokenizer).encode, 0
        names, ids, size = [], [], 0

        def flush() -> pa.RecordBatch:
            lengths = np.array([len(x) for x in ids], np.int64)
            values = [segment, names[0], int(lengths.sum()), np.array(names, np.int64).tobytes(), pack_segment(np.concatenate(ids), lengths)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], ["segment", "first_doc", "ids", "doc_ids", "data"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                names.append(doc)
                ids.append(encode([text.as_py()])[0])
                size += len(ids[-1])
                if size >= SEGMENT_IDS:
                    yield flush()
                    names, ids, size, segment = [], [], 0, segment + 1
        if names:
            yield flush()

    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    made = ordered.mapInArrow(run, "segment long, first_doc long, ids long, doc_ids binary, data binary")
    made.withColumn("part", F.spark_partition_id()).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from its written segments."""
    stored = spark.read.parquet(path)
    parts = stored.groupBy("part").agg(F.sum("ids").alias("ids"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    so_far = F.coalesce(F.sum("ids").over(earlier(Window.orderBy("part"))), F.lit(0))
    within = F.coalesce(F.sum("ids").over(earlier(Window.partitionBy("part").orderBy("segment"))), F.lit(0))
    base = stored.select("part", "segment", within.alias("within")).join(parts.select("part", so_far.alias("before")), "part")
    base = base.select("part", "segment", (F.col("within") + F.col("before")).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, segment, doc_ids, data in zip(*(batch.column(k) for k in range(4)), strict=True):
                ids, lengths = unpack_segment(data.as_py())
                ends = np.cumsum(lengths)
                starts = ends - lengths
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
                same = [np.full(len(ends), x.as_py(), np.int64) for x in (part, segment)]
                columns = [*same, np.frombuffer(doc_ids.as_py(), np.int64), starts, lengths, np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "segment", "doc_id", "at", "n_tokens", "ids_crc32"])

    rows = stored.select(F.col("part").cast("long"), "segment", "doc_ids", "data").mapInArrow(run, "part long, segment long, doc_id long, at long, n_tokens long, ids_crc32 long")
    return rows.join(base, ["part", "segment"]).select("doc_id", (F.col("at") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")


def token_table(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the corpus as token segments in the shared folder and read every document back."""
    path = shared_scratch(spark, "tokens")
    write_tokens(docs, tokenizer, path)
    return read_tokens(spark, path)
