"""Near duplicates by SimHash fingerprints, linked through vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import mixed
from contrail.llm.components import components
from contrail.sources.tables import shared_scratch

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
WHOLE = (1 << 64) - 1

# Distinct fingerprints that a shard has of its own, on average.
SHARD_ROWS = 16_384


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of a whole text over its word shingles, repeats included.

    Words are separated by ASCII white space; A-Z count as lower case. A text with fewer words
    than a shingle is one shingle; a text without words (or null) has fingerprint 0.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0, *(x + 1 for x in ends)]
    digest = xxhash.xxh64_intdigest
    last = ends[min(shingle, len(words)) - 1 :]
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, last, strict=False)), np.uint64, len(last))
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(by_byte[:, k], minlength=256) @ BITS_OF_BYTE for k in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, print): the fingerprint of every document as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, print long")


def blocks(distance: int) -> list[tuple[int, int]]:
    """Bit blocks and the distance to search each with, so that no pair within ``distance`` is missed.

    Of n blocks, one holds at most distance // n of the differing bits. Within one block the tree's
    triangle bounds prune far more branches than they would with the full distance over all bits.
    """
    n = max(1, (distance + 2) // 2)
    edges = [64 * k // n for k in range(n + 1)]
    return [(((1 << b) - 1) ^ ((1 << a) - 1), distance // n) for a, b in zip(edges, edges[1:], strict=False)]


def far(x: np.ndarray, point: int, mask: int) -> np.ndarray:
    """Hamming distance of each fingerprint to a vantage point within the masked bits."""
    return np.bitwise_count((x ^ np.uint64(point)) & np.uint64(mask)).astype(np.int64)


def leaves(prints: np.ndarray, block: int, mask: int, levels: int) -> np.ndarray:
    """The leaf of a block's upper tree that each fingerprint lives in."""
    leaf, split = np.zeros(len(prints), np.int64), mask.bit_count() // 2
    for level in range(levels):
        point = int(mixed(np.array([1 + level + 1000 * block], np.uint64))[0])
        leaf = leaf * 2 + (far(prints, point, mask) > split)
    return leaf


def shards(prints: np.ndarray, distance: int, levels: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the upper levels of the trees send each fingerprint: its row, shard and whether it lives there.

    A fingerprint lives in one leaf of each block's tree. Of the other leaves within its search
    distance by the triangle bound, it visits those where a neighbour can live. The search distance in
    a block is one bit at most, so these are the homes of the values one bit away: never more leaves
    than the block has bits, however many levels the tree has.
    """
    found = []
    for b, (mask, radius) in enumerate(blocks(distance)):
        home = leaves(prints, b, mask, levels)
        visits = [np.arange(len(prints)) << levels | home]
        for bit in range(64) if radius else ():
            if mask >> bit & 1:
                leaf = leaves(prints ^ np.uint64(1 << bit), b, mask, levels)
                row = np.flatnonzero(leaf != home)
                visits.append(row << levels | leaf[row])
        row, leaf = np.divmod(np.unique(np.concatenate(visits)), 1 << levels)
        found.append((row, leaf + (b << levels), leaf == home[row]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what the links a-b connect: each node to its component's least."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, least = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while True:
        low = np.minimum(least[a], least[b])
        new = least.copy()
        np.minimum.at(new, least[a], low)
        np.minimum.at(new, least[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == least).all():
            keep = least != np.arange(len(nodes))
            return nodes[keep], nodes[least[keep]]
        least = new


def near_pairs(points: np.ndarray, queries: np.ndarray, mask: int, radius: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices (point, query) of all pairs within ``distance``, found by descending a vantage-point tree."""
    todo = [(np.arange(len(points)), np.arange(len(queries)), mask, radius)]
    while todo:
        p, q, mask, radius = todo.pop()
        if not len(p) or not len(q):
            continue
        if len(p) > 192:
            point = int(points[p[len(p) // 2]])
            dp = far(points[p], point, mask)
            split = int(np.median(dp))
            split -= split == dp.max()
            if split >= dp.min():
                dq = far(queries[q], point, mask)
                todo += [(p[dp <= split], q[dq - radius <= split], mask, radius), (p[dp > split], q[dq + radius > split], mask, radius)]
                continue
            if mask != WHOLE:  # all alike within the block: go on with all bits
                todo.append((p, q, WHOLE, distance))
                continue
        for k in range(0, len(q), 4096):
            part = q[k : k + 4096]
            i, j = np.nonzero(np.bitwise_count(points[p][:, None] ^ queries[part][None, :]) <= distance)
            yield p[i], part[j]


def links(spark: SparkSession, classes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the ids of fingerprints at most ``distance`` bits apart.

    ``classes`` has distinct fingerprints ``print`` and their ids ``node``. Each shard returns the
    links that connect its fingerprints, one for each at most, and not all of its pairs.
    """
    levels = max(0, ceil(log2(max(1, classes.count()) / SHARD_ROWS)))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, shard, home = shards(batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64), distance, levels)
            rows = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(shard), pa.array(home)], ["node", "print", "shard", "home"])

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        mask, radius = blocks(distance)[int(key[0]) >> levels]
        prints, node, home = rows["print"].to_numpy().view(np.uint64), rows["node"].to_numpy(), rows["home"].to_numpy()
        own, got, size = node[home], [(np.zeros(0, np.int64),) * 2], 0
        for i, j in near_pairs(prints[home], prints, mask, radius, distance):
            a, b = own[i], node[j]
            got.append((a[a != b], b[a != b]))
            size += len(got[-1][0])
            if size > 1 << 20:
                got = [stars(*map(np.concatenate, zip(*got, strict=True)))]
                size = len(got[0][0])
        a, b = stars(*map(np.concatenate, zip(*got, strict=True)))
        return pd.DataFrame({"a": a, "b": b})

    spread_out = classes.select("node", "print").mapInArrow(spread, "node long, print long, shard long, home boolean")
    return spread_out.groupBy("shard").applyInPandas(link, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, print, component_id) of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; ``component_id`` is
    the smallest doc_id reachable over links, a document's own if it has none. Documents without
    words have fingerprint 0 and link like any other. Exact: no pair within the distance is missed.
    """
    at = shared_scratch(spark, "simhash")
    fingerprints(docs, shingle).write.parquet(f"{at}/prints")
    prints = spark.read.parquet(f"{at}/prints")
    prints.groupBy("print").agg(F.min("doc_id").alias("node")).write.parquet(f"{at}/classes")
    classes = spark.read.parquet(f"{at}/classes")
    joined = components(spark, links(spark, classes, distance))
    classes.join(joined, "node", "left").select("print", F.coalesce("component", "node").alias("component_id")).write.parquet(f"{at}/joined")
    return prints.join(spark.read.parquet(f"{at}/joined"), "print").select("doc_id", "print", "component_id")
