"""Removal of byte passages that occur earlier in the corpus, by prefix-free parsing.

Rolling hashes pick triggers: the 32 bytes of least hash within each string of 100 bytes. All
neighbouring strings with the same trigger make a phrase, so phrases overlap, each string of 100
bytes lies within one phrase, and equal strings lie in phrases with equal triggers. The parse of the
corpus is a table of phrases. Text whose triggers occur once drops out of it; phrases that occur
again as a whole are repeats. What is left is the dictionary: different phrases that share a trigger.
Its suffixes are sorted in ranges of triggers, and neighbours that agree in 100 bytes are repeats
too. As no string crosses phrases, the parse needs no suffix array of its own: its phrases only say
where each string stands first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.batches import byte_slices, mixed, range_hashes
from contrail.sources.tables import shared_scratch

TRIGGER = 32
# Bytes of text, and phrases of the dictionary, that a task works on at a time.
SLICE, CHUNK = 1 << 18, 4096
# Filters of hashes have 2**FILTER_BITS bits, whatever the corpus' size. They only save rows: one that
# passes by chance is dropped later, so results don't depend on them.
FILTER_BITS = 26


def triggers(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of the texts: first string, number of strings, place of the trigger.

    Strings are the ``length`` bytes from each place on, within one text.
    """
    n, width = len(data) - TRIGGER + 1, length - TRIGGER + 1
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(n)
    order = range_hashes(data, at, at + TRIGGER) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    rows = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[:n] = order
    blocks = rows.reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    strings = len(data) - length + 1
    least = (np.minimum(down[:strings], up[width - 1 : width - 1 + strings]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    valid = np.zeros(len(data) + 1, np.int32)
    sizes = np.diff(offsets)
    has = sizes >= length
    np.add.at(valid, offsets[:-1][has], 1)
    np.add.at(valid, offsets[1:][has] - length + 1, -1)
    valid = np.cumsum(valid)[:strings] > 0
    new = valid.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
    first = np.flatnonzero(new)
    count = np.add.reduceat(valid.astype(np.int64), first) if len(first) else first
    return first, count, least[first]


def phrase_rows(rows: DataFrame, length: int) -> DataFrame:
    """(trigger, phrase, doc_id, start, strings): the parse of every document.

    Phrases known to repeat an earlier one of the same slice are joined to runs without a phrase.
    Their key is made of their place, so that a phrase found everywhere doesn't fill one partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for lo, _, data, offsets in byte_slices(batch.column(1), SLICE):
                first, count, at = triggers(data, offsets, length)
                trigger = range_hashes(data, at, at + TRIGGER)
                phrase = mixed(range_hashes(data, first, first + count + length - 1) + (at - first).astype(np.uint64))
                text = np.searchsorted(offsets, first, "right") - 1
                doc, start = ids[lo + text], first - offsets[text]
                order = np.lexsort((start, doc, phrase, trigger))
                a, b = order[1:], order[:-1]
                again = np.zeros(len(order), bool)
                again[a] = (phrase[a] == phrase[b]) & (trigger[a] == trigger[b]) & ((doc[a] != doc[b]) | (start[a] != start[b]))
                new = ~again
                new[1:] |= ~again[:-1] | (text[1:] != text[:-1])
                keep = np.flatnonzero(new)
                count = np.add.reduceat(count, keep) if len(keep) else count
                again, doc, start, trigger = again[keep], doc[keep], start[keep], trigger[keep]
                trigger = np.where(again, mixed(mixed(doc.view(np.uint64)) + start.view(np.uint64)), trigger)
                columns = [pa.array(trigger.view(np.int64)), pa.array(phrase[keep].view(np.int64), mask=again), pa.array(doc), pa.array(start), pa.array(count)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["trigger", "phrase", "doc_id", "start", "strings"]
    return rows.mapInArrow(run, ", ".join(f"{c} long" for c in names))


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A filter of fixed size that holds every value of the only column, 64-bit hashes."""
    slot = F.shiftrightunsigned(hashes.columns[0], 64 - FILTER_BITS)
    bit = F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))")
    found = hashes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(bit.alias("bits")).toPandas()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[found["word"].to_numpy(np.int64)] = found["bits"]
    return out.view(np.uint8)


def in_filter(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash is in the filter, or seems so by chance."""
    slot = hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def may_be_among(places: DataFrame) -> Column:
    """Whether a row's doc_id may be one of those in ``places``, so that other texts needn't be shuffled."""
    known = hash_filter(places.select(F.xxhash64("doc_id")))

    @F.pandas_udf("boolean")
    def listed(hashes: pd.Series) -> pd.Series:
        return pd.Series(in_filter(known, hashes.to_numpy()))

    return listed(F.xxhash64("doc_id"))


def phrase_bytes(rows: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """(trigger, doc_id, start, phrase): the bytes of the phrases listed for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, listed = batch.column(0).to_numpy(), batch.column(2)
            for lo, hi, data, offsets in byte_slices(batch.column(1), SLICE):
                part, raw = listed.slice(lo, hi - lo), data.tobytes()
                trigger, start, strings = (part.flatten().field(k).to_numpy() for k in range(3))
                text = np.repeat(np.arange(hi - lo), np.diff(part.offsets.to_numpy()))
                at = offsets[text] + start
                phrases = [raw[a:b] for a, b in zip(at.tolist(), (at + strings + length - 1).tolist(), strict=True)]
                columns = [pa.array(trigger), pa.array(ids[lo + text]), pa.array(start), pa.array(phrases, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["trigger", "doc_id", "start", "phrase"])

    return rows.where(may_be_among(places)).join(places, "doc_id").mapInArrow(run, "trigger long, doc_id long, start long, phrase binary")


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of each suffix by its first ``length`` bytes; suffixes that agree in them share a rank.

    Ranks by 8 bytes are doubled to 16, 32 and so on. Suffixes shorter than ``length`` have no valid rank.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    rank, depth = np.zeros(len(data), np.uint64), 8
    for k in range(8):
        rank = rank << np.uint64(8) | padded[k : k + len(data)]
    rank = np.unique(rank, return_inverse=True)[1]
    while depth < length:
        step = min(depth, length - depth)
        pair = rank << 32
        pair[: max(0, len(rank) - step)] |= rank[step:]
        rank, depth = np.unique(pair, return_inverse=True)[1], depth + step
    return rank


def repeats_of_chunk(trigger: np.ndarray, doc: np.ndarray, start: np.ndarray, phrases: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Strings of a sorted chunk of the dictionary: doc_id, start, number, whether they are repeats, place in the chunk's bytes.

    Returned are the runs of strings that repeat earlier ones, and one by one the first places of
    strings whose trigger may go on in other chunks.
    """
    _, offsets, data = phrases.buffers()
    ends = np.frombuffer(offsets, np.int32)[phrases.offset : phrases.offset + len(phrases) + 1].astype(np.int64)
    data, ends = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]
    count = np.diff(ends) - length + 1
    of = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    at = ends[of] + within
    rank, doc, start = suffix_ranks(data, length)[at], doc[of], start[of] + within
    order = np.lexsort((start, doc, rank))
    first = np.ones(len(order), bool)
    first[1:] = rank[order[1:]] != rank[order[:-1]]
    head = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    again = np.zeros(len(order), bool)
    again[order] = (doc[order] != doc[head]) | (start[order] != start[head])
    is_first = np.zeros(len(order), bool)
    is_first[order] = first
    keep = np.flatnonzero(again | (is_first & np.isin(trigger, trigger[[0, -1]])[of]))
    joins = again[keep[1:]] & again[keep[:-1]] & (at[keep[1:]] == at[keep[:-1]] + 1) & (of[keep[1:]] == of[keep[:-1]])
    new = np.flatnonzero(np.concatenate([np.ones(min(1, len(keep)), bool), ~joins]))
    number, keep = np.diff(np.append(new, len(keep))), keep[new]
    return doc[keep], start[keep], number, again[keep], at[keep], data


def dictionary_repeats(dictionary: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, strings, string): strings that repeat earlier ones of the dictionary.

    ``string`` is null for repeats; else it is the first place of a string within its chunk, whose
    trigger other chunks may share. Ranges split a trigger of many phrases between tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, CHUNK):
                part = batch.slice(lo, CHUNK)
                doc, start, number, again, at, data = repeats_of_chunk(*(part.column(k).to_numpy() for k in range(3)), part.column(3), length)
                raw = data.tobytes()
                strings = [None if known else raw[a : a + length] for known, a in zip(again.tolist(), at.tolist(), strict=True)]
                columns = [pa.array(doc), pa.array(start), pa.array(number), pa.array(strings, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "strings", "string"])

    ranges = dictionary.repartitionByRange("trigger", "doc_id", "start").sortWithinPartitions("trigger", "doc_id", "start")
    return ranges.mapInArrow(run, "doc_id long, start long, strings long, string binary")


def repeated_places(spark: SparkSession, rows: DataFrame, length: int, at: str) -> DataFrame:
    """(doc_id, start, strings): runs of strings that also start earlier in the corpus."""
    same = Window.partitionBy("trigger")
    parse = (
        phrase_rows(rows, length)
        .withColumn("before", F.lag(F.struct("phrase", "doc_id", "start")).over(same.orderBy("phrase", "doc_id", "start")))
        .withColumn("shared", F.min("phrase").over(same) < F.max("phrase").over(same))
    )
    seen = F.col("before.phrase").eqNullSafe(F.col("phrase"))
    again = F.col("phrase").isNull() | (seen & ((F.col("before.doc_id") != F.col("doc_id")) | (F.col("before.start") != F.col("start"))))
    # A null trigger marks repeats; the others belong to the dictionary.
    parse.where(again | (~seen & F.col("shared"))).select("doc_id", "start", "strings", F.when(~again, F.col("trigger")).alias("trigger")).write.parquet(f"{at}/parse")
    parse = spark.read.parquet(f"{at}/parse")

    listed = parse.where("trigger is not null").groupBy("doc_id").agg(F.collect_list(F.struct("trigger", "start", "strings")).alias("places"))
    listed.write.parquet(f"{at}/listed")
    phrase_bytes(rows, spark.read.parquet(f"{at}/listed"), length).write.parquet(f"{at}/dictionary")
    dictionary_repeats(spark.read.parquet(f"{at}/dictionary"), length).write.parquet(f"{at}/strings")
    strings = spark.read.parquet(f"{at}/strings")
    first = strings.where("string is not null").withColumn("string", F.unhex(F.sha2("string", 256)))
    earlier = F.lag(F.struct("doc_id", "start")).over(Window.partitionBy("string").orderBy("doc_id", "start"))
    later = first.withColumn("earlier", earlier).where("earlier.doc_id <> doc_id or earlier.start <> start")
    columns = ["doc_id", "start", "strings"]
    return parse.where("trigger is null").select(columns).union(strings.where("string is null").select(columns)).union(later.select(columns))


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans) of every document.

    A byte is removed if a string of ``length`` bytes that covers it also starts earlier: in a
    document with a smaller doc_id or earlier in the same one. Strings don't cross documents and are
    judged on the input. ``spans`` are the removed runs, in bytes. Null text counts as empty; rows
    without a doc_id are left out. Repeated rows count as one document, each with its result; different
    texts must have different doc_ids. ``length`` must be greater than that of a trigger.
    """
    at = shared_scratch(spark, "repeats")
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("doc_id is not null")
    found = repeated_places(spark, rows, length, at)
    found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("places")).write.parquet(f"{at}/places")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, text, places in zip(*batch.columns, strict=True):
                raw, spans = text.as_py().encode(), np.zeros((0, 2), np.int64)
                if places.is_valid:
                    flat = places.values
                    start, strings = (flat.field(k).to_numpy() for k in (0, 1))
                    change = np.zeros(len(raw) + 1, np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + strings + length - 1, -1)
                    covered = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0)
                    spans = np.stack([np.flatnonzero(covered == 1), np.flatnonzero(covered == -1)], axis=1)
                cuts = [0, *spans.ravel().tolist(), len(raw)]
                digest = hashlib.sha256(b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))).hexdigest()
                found.append((doc.as_py(), len(raw), int((spans[:, 1] - spans[:, 0]).sum()), len(spans), digest, spans.tolist()))
            columns = zip(*found, strict=True) if found else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64()))]
    places = spark.read.parquet(f"{at}/places")
    among = may_be_among(places)
    joined = rows.where(among).join(places, "doc_id", "left")
    alone = rows.where(~among).withColumn("places", F.lit(None).cast(places.schema["places"].dataType))
    return joined.union(alone).mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<long>>")
