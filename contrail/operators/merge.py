"""Merges and change feeds expressed as joins, unions and windows (no table format needed)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.dedup import first_per_key


def upsert_by_key(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Every target row whose key is not in ``source``, plus every source row.

    A source row replaces all target rows of its key (NULL keys match nothing). With a key-unique
    source, merging the same source again changes nothing. Only the key columns of the source take
    part in the anti join, through a null-safe condition that adds no inferred filter to the
    source, so both uses of the source share one plan and one shuffle.
    """
    src_keys = source.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    on = reduce(lambda acc, k: acc & F.col(k).isNotNull() & F.col(k).eqNullSafe(F.col(f"_k_{k}")), keys, F.lit(True))
    kept = target.join(src_keys, on, "left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))


def latest_per_key(df: DataFrame, key: str = "icao24", ts: str = "time_position") -> DataFrame:
    """The whole row with the greatest ``ts`` for each ``key``.

    Rows tied on ``ts`` are ordered by the newest ``ingest_ts`` and then by every other column
    (ascending, NULLs first), so the choice never depends on partitioning.
    """
    rest = [c for c in df.columns if c not in (key, ts, "ingest_ts")]
    order = [F.col(ts).desc_nulls_last()]
    if "ingest_ts" in df.columns:
        order.append(F.col("ingest_ts").desc_nulls_last())
    order += [F.col(c).asc_nulls_first() for c in rest if _orderable(df, c)]
    return first_per_key(df, [key], order)


def _orderable(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() not in ("map",)


def upsert_latest(target: DataFrame, source: DataFrame, key: str = "icao24", ts: str = "time_position") -> DataFrame:
    """Per key, the row with the greatest ``ts`` among the target row and all source rows.

    The target row wins ties, so an older or equal source row never replaces it; repeating the
    merge changes nothing. The source is first reduced to its latest row per key (a partial
    top-1 before the shuffle), then unioned with the target and reduced again.
    """
    cols = target.columns
    src = latest_per_key(source.select(*cols), key, ts).withColumn("_prio", F.lit(1))
    tgt = target.withColumn("_prio", F.lit(0))
    both = tgt.unionByName(src)
    order = [F.col(ts).desc_nulls_last(), F.col("_prio").asc()]
    return first_per_key(both, [key], order).drop("_prio")


def rows_equal(left: str, right: str, columns: list[str]) -> Column:
    """Null-safe equality of two row aliases over ``columns`` (NaN equals NaN)."""
    return reduce(
        lambda acc, c: acc & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")),
        columns,
        F.lit(True),
    )


def change_feed_by_key(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Per key that changed: 'insert' (only after), 'update' (any column differs), 'delete'.

    Both sides must hold one row per key. Values come from the after row, or the before row for
    deletes. One full outer join on the key.
    """
    cols = before.columns
    others = [c for c in cols if c != key]
    j = before.alias("b").join(after.alias("a"), F.col(f"b.{key}") == F.col(f"a.{key}"), "full_outer")
    change = (
        F.when(F.col(f"b.{key}").isNull(), F.lit("insert"))
        .when(F.col(f"a.{key}").isNull(), F.lit("delete"))
        .when(~rows_equal("b", "a", others), F.lit("update"))
    )
    pick = [
        F.when(F.col(f"a.{key}").isNull(), F.col(f"b.{c}")).otherwise(F.col(f"a.{c}")).alias(c)
        for c in cols
    ]
    return j.select(change.alias("change_type"), *pick).filter(F.col("change_type").isNotNull())


def change_feed_multiset(before: DataFrame, after: DataFrame) -> DataFrame:
    """Row-level diff of two multisets of whole rows.

    Each row copy in ``after`` beyond its count in ``before`` is an 'insert', each copy in
    ``before`` beyond ``after`` a 'delete'. Grouping treats NULL as equal to NULL and NaN to NaN.
    One aggregation over the union (with map-side combine), then copies are re-expanded.
    """
    cols = before.columns
    tagged = before.withColumn("_d", F.lit(-1)).unionByName(after.select(*cols).withColumn("_d", F.lit(1)))
    diff = tagged.groupBy(*cols).agg(F.sum("_d").alias("_n")).filter(F.col("_n") != 0)
    return diff.select(
        F.when(F.col("_n") > 0, F.lit("insert")).otherwise(F.lit("delete")).alias("change_type"),
        *cols,
        F.explode(F.array_repeat(F.lit(0), F.abs(F.col("_n")).cast("int"))).alias("_copy"),
    ).drop("_copy")


def merge_change_feed(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Change feed of ``upsert_by_key(target, source, keys)`` against ``target``.

    Only keys present in the source change: their target rows are replaced by the source rows,
    so per whole row the change is (source copies - target copies). The target is first reduced
    to the rows of source keys with a semi-join (a broadcast of the source keys when they are few,
    as in an incremental merge, so untouched target rows never move), then one aggregation by
    whole row over the union gives the copy differences. The source's own shuffle is reused for
    its keys.
    """
    cols = target.columns
    src = source.select(*cols)
    src_keys = src.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    # A null-safe condition adds no inferred not-null filter to the source side, so both uses of
    # the source share one plan (and one shuffle). NULL keys never match in the merge itself, so
    # target rows with a NULL key are left out explicitly.
    on = reduce(lambda acc, k: acc & F.col(k).eqNullSafe(F.col(f"_k_{k}")), keys, F.lit(True))
    key_present = reduce(lambda acc, k: acc & F.col(k).isNotNull(), keys, F.lit(True))
    touched = target.join(src_keys, on, "left_semi").filter(key_present).select(*cols)
    tagged = touched.withColumn("_d", F.lit(-1)).unionByName(src.withColumn("_d", F.lit(1)))
    diff = tagged.groupBy(*cols).agg(F.sum("_d").alias("_n")).filter(F.col("_n") != 0)
    return diff.select(
        F.when(F.col("_n") > 0, F.lit("insert")).otherwise(F.lit("delete")).alias("change_type"),
        *cols,
        F.explode(F.array_repeat(F.lit(0), F.abs(F.col("_n")).cast("int"))).alias("_copy"),
    ).drop("_copy")
