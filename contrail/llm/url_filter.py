"""URL filtering by rules and, where none fits, by two character models of URLs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.batches import byte_slices
from contrail.sources.tables import shared_scratch

# Longest context of the models, and about how many URLs are scored together.
ORDER, BLOCK = 5, 512
SMOOTHING = 2.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, parts, k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path-prefix``) that fits the host or a parent domain, and the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{prefix}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Keys of each character after its last 0 to ORDER characters: rows by order.

    Row k holds the key of (context of k characters, character), row ORDER + 1 + k that of the
    context alone. A context ends at its URL's start. Keys hold all their characters (no UTF-8 byte
    is above 0xF4), so different contexts never share one.
    """
    n, codes = len(data), data.astype(np.int64) + 1
    into, out, context = np.arange(n) - np.repeat(offsets[:-1], np.diff(offsets)), np.zeros((2 * ORDER + 2, n), np.int64), np.zeros(n, np.int64)
    for k in range(ORDER + 1):
        if k:
            earlier = np.zeros(n, np.int64)
            earlier[k:] = codes[: max(0, n - k)]
            context |= np.where(into >= k, earlier, 0) << 8 * k
        out[ORDER + 1 + k] = context | k << 8 * (ORDER + 1)
        out[k] = out[ORDER + 1 + k] | codes
    return out


def likelihood_ratio(known: np.ndarray, counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean log-likelihood per character as an accepted URL less that as a rejected one.

    ``counts`` has a row for accepted and one for rejected URLs, by the sorted keys ``known``. Each
    order is smoothed towards the next shorter one, so rare contexts count for little.
    """
    wanted, score = keys(data, offsets), np.zeros(len(data))
    at = np.minimum(np.searchsorted(known, wanted), max(0, len(known) - 1))
    there = known[at] == wanted if len(known) else np.zeros(wanted.shape, bool)
    for side, sign in zip(counts, (1, -1), strict=True):
        n, p = np.where(there, side[at], 0) if len(known) else np.zeros(wanted.shape), np.full(len(data), 1 / 256)
        for k in range(ORDER + 1):
            p = (n[k] + SMOOTHING * p) / (n[ORDER + 1 + k] + SMOOTHING)
        score += sign * np.log(p)
    sums = np.concatenate([[0.0], np.cumsum(score)])
    return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)


def context_counts(labelled: DataFrame) -> DataFrame:
    """(key, accepted, rejected): how often each key occurs in labelled URLs (``url``, ``accepted``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            accepted = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for lo, hi, data, offsets in byte_slices(batch.column(0), rows=1 << 14):
                good = np.tile(np.repeat(accepted[lo:hi], np.diff(offsets)), 2 * ORDER + 2)
                key, at = np.unique(keys(data, offsets).ravel(), return_inverse=True)
                sides = [np.bincount(at[good == side], minlength=len(key)).astype(np.int64) for side in (True, False)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (key, *sides)], ["key", "accepted", "rejected"])

    counted = labelled.mapInArrow(run, "key long, accepted long, rejected long")
    return counted.groupBy("key").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))


def with_ratio(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """The rows with ``ratio``, the length-normalised log-likelihood difference of column ``url``.

    URLs are dealt into blocks; each block's distinct keys are joined with the counts.
    """
    blocks = max(1, urls.count() // BLOCK)
    urls = urls.withColumn("_block", F.pmod(F.xxhash64("page_id", "url"), F.lit(blocks)))

    def wanted(block: pa.Table) -> pa.Table:
        found = [np.unique(keys(d, o)) for _, _, d, o in byte_slices(block["url"].combine_chunks())]
        key = np.unique(np.concatenate([np.zeros(0, np.int64), *found]))
        return pa.table({"_block": np.full(len(key), block["_block"][0].as_py(), np.int64), "key": key})

    def scored(block: pa.Table, found: pa.Table) -> pa.Table:
        known, sides = np.zeros(0, np.int64), np.zeros((2, 0))
        if found.num_rows:
            order = np.argsort(key := found["key"].to_numpy())
            known, sides = key[order], np.stack([found[c].to_numpy()[order] for c in ("accepted", "rejected")])
        ratio = [likelihood_ratio(known, sides, d, o) for _, _, d, o in byte_slices(block["url"].combine_chunks())] if block.num_rows else []
        return block.append_column("ratio", pa.array(np.concatenate([np.zeros(0), *ratio])))

    found = urls.select("_block", "url").groupBy("_block").applyInArrow(wanted, "_block long, key long").join(counts, "key")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema)
    return urls.groupBy("_block").cogroup(found.groupBy("_block")).applyInArrow(scored, f"{fields}, ratio double").drop("_block")


def calibrate(labelled: DataFrame) -> float:
    """The ratio below which a URL is blocked: the cut with the least mean error over both labels.

    A cut lies midway between the ratios on its two sides, as all cuts between them err alike.
    """
    bins = labelled.groupBy(F.greatest(F.lit(-200), F.least(F.lit(200), F.round(F.col("ratio") * 50).cast("int"))).alias("bin"))
    rows = np.array(sorted(map(tuple, bins.agg(F.sum(F.col("accepted").cast("int")), F.sum((~F.col("accepted")).cast("int"))).collect())), float).reshape(-1, 3)
    if not len(rows) or not rows[:, 1].sum() or not rows[:, 2].sum():
        return -np.inf
    lost = np.concatenate([[0], np.cumsum(rows[:, 1])]) / rows[:, 1].sum()
    passed = 1 - np.concatenate([[0], np.cumsum(rows[:, 2])]) / rows[:, 2].sum()
    at = rows[:, 0]
    cuts = np.concatenate([[at[0] - 0.5], (at[:-1] + at[1:]) / 2, [at[-1] + 0.5]])
    return float(cuts[(lost + passed).argmin()] / 50)


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """(page_id, host, path, rule, verdict, ratio) of every page.

    ``rules`` maps ``host/path-prefix`` to ``allow`` or ``block``. URLs that a rule decides are also
    what the two models learn from: nine tenths for counts, one tenth for the threshold (all of them if
    that tenth lacks a label). URLs without a rule get the models' verdict; with labels of one kind only, or none, they are allowed.
    A null URL, or one without ``://``, has an empty host and path and no rule.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", F.col("url").cast("string").alias("url")).select("page_id", "url", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    allowed = F.col("rule").isin([r for r, v in rules.items() if v == "allow"])
    pages = pages.withColumn("accepted", allowed)
    labelled, tenth = F.col("rule").isNotNull(), F.pmod(F.xxhash64("url"), F.lit(10)) == 0
    at = shared_scratch(pages.sparkSession, "urls")
    with_ratio(pages, context_counts(pages.where(labelled & ~tenth).select("url", "accepted"))).write.parquet(at)
    rated = pages.sparkSession.read.parquet(at)
    threshold = calibrate(rated.where(labelled & tenth))
    if threshold == -np.inf:  # the tenth lacks a label when there are few
        threshold = calibrate(rated.where(labelled))
    verdict = F.when(F.col("rule").isNull(), F.col("ratio") >= threshold).otherwise(F.col("accepted"))
    return rated.select("page_id", "host", "path", "rule", F.when(verdict, "allow").otherwise("block").alias("verdict"), "ratio")
