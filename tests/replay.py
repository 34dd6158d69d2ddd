"""What the streaming jobs should return, computed in one batch plan for the tests.

Each ingest batch is taken as one micro-batch: its watermark is the newest event time of all earlier
ones minus the allowed lateness. One window over all batches finds it, which suits small tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.ordering import total_order
from contrail.functions.time import tumbling
from contrail.operators.conform import add_event_time, conform_silver
from contrail.operators.dedup import STATE_KEY, SURVIVOR_ORDER, first_per_key
from contrail.operators.geofence import AIRPORT_BOXES, tag_geofence
from contrail.operators.merge import upsert_by_key
from contrail.operators.quality import (
    BRONZE_DATASET,
    BRONZE_RULES,
    SILVER_DATASET,
    SILVER_RULES,
    expect_or_drop,
    passes_all,
    rule_count_columns,
    stack_rule_counts,
)
from contrail.schemas import BRONZE_COLUMNS, SILVER_COLUMNS

# Allowed lateness behind the newest event time, in seconds (ten minutes).
LATENESS_SECONDS = 600


def _minus_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(seconds * 1_000_000))


def running_watermarks(per_batch: DataFrame, batch: str, lateness: int = LATENESS_SECONDS) -> DataFrame:
    """Add ``watermark`` (newest ``_newest`` of all earlier micro-batches minus the lateness; NULL
    for the first) and ``final_watermark`` to a frame with one row per micro-batch."""
    earlier = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return per_batch.select(
        "*",
        _minus_seconds(F.max("_newest").over(earlier), lateness).alias("watermark"),
        _minus_seconds(F.max("_newest").over(everything), lateness).alias("final_watermark"),
    ).drop("_newest")


def micro_batch_watermarks(df: DataFrame, batch: str, event_ts: str, lateness: int = LATENESS_SECONDS) -> DataFrame:
    """One row per micro-batch: ``watermark`` in force while it runs (NULL for the first) and
    ``final_watermark``, the watermark after the last micro-batch."""
    return running_watermarks(df.groupBy(batch).agg(F.max(event_ts).alias("_newest")), batch, lateness)


def with_watermark(df: DataFrame, batch: str, event_ts: str, lateness: int = LATENESS_SECONDS) -> DataFrame:
    """Attach each row's micro-batch watermark (and the final one).

    The watermark table has one row per micro-batch, i.e. per feed poll: its size follows the
    time span of the input (1,440 polls a day), not the number of aircraft, so it is broadcast and
    the rows themselves are never shuffled for this join. Replay long histories period by period.
    """
    return df.join(F.broadcast(micro_batch_watermarks(df, batch, event_ts, lateness)), batch, "left")


def _validated(raw: DataFrame, micro_batch: str = "batch_id") -> DataFrame:
    extra = [micro_batch] if micro_batch not in BRONZE_COLUMNS else []
    return expect_or_drop(add_event_time(raw.select(*BRONZE_COLUMNS, *extra)), BRONZE_RULES)


def _is_late(ts: str = "time_position_ts") -> Column:
    return F.coalesce(F.col(ts) < F.col("watermark"), F.lit(False))


def _stream_survivors(raw: DataFrame, lateness: int, micro_batch: str = "batch_id") -> DataFrame:
    """On-time validated rows kept by the cross-batch dedup: per key, the row of the earliest
    micro-batch, ties inside a micro-batch broken by the survivor order."""
    rows = with_watermark(_validated(raw, micro_batch), micro_batch, "time_position_ts", lateness)
    on_time = rows.filter(~_is_late())
    order = list(dict.fromkeys([micro_batch, "batch_id"] + SURVIVOR_ORDER + ["sensors"]))
    return first_per_key(on_time, STATE_KEY, total_order(order))


def stream_silver(raw: DataFrame, lateness: int = LATENESS_SECONDS, micro_batch: str = "batch_id") -> DataFrame:
    """What the streaming silver job appends over the whole of ``raw``: late rows dropped,
    one row per key across micro-batches, typed, silver rules applied.

    ``micro_batch`` names the column that numbers the micro-batches in processing order (one
    ingest batch per micro-batch by default)."""
    return expect_or_drop(conform_silver(_stream_survivors(raw, lateness, micro_batch)), SILVER_RULES)


def stream_expectation_metrics(raw: DataFrame, lateness: int = LATENESS_SECONDS) -> DataFrame:
    """Per micro-batch, passed and failed counts of each bronze rule (all rows of the batch) and
    each silver rule (rows the stream kept), zeros included.

    One aggregation per ingest batch yields both the bronze counts and the newest validated event
    time. That summary (one row per poll) is materialised with a reliable checkpoint because it is
    used twice, so raw is scanned once for it and once for the rows."""
    base = add_event_time(raw.select(*BRONZE_COLUMNS))
    newest = F.max(F.when(passes_all(BRONZE_RULES), F.col("time_position_ts"))).alias("_newest")
    per_batch = running_watermarks(
        base.groupBy("batch_id").agg(*rule_count_columns(BRONZE_RULES), newest), "batch_id", lateness
    ).checkpoint(eager=True)
    rows = expect_or_drop(base, BRONZE_RULES).join(F.broadcast(per_batch.select("batch_id", "watermark")), "batch_id", "left")
    on_time = rows.filter(~_is_late())
    survivors = first_per_key(on_time, STATE_KEY, total_order(["batch_id"] + SURVIVOR_ORDER + ["sensors"]))
    typed = conform_silver(survivors, keep=["batch_id"])
    silver = typed.groupBy("batch_id").agg(*rule_count_columns(SILVER_RULES))
    silver = silver.select("batch_id", *[F.col(c).alias("s" + c) for c in silver.columns if c != "batch_id"])
    wide = per_batch.join(silver, "batch_id", "left").fillna(0)
    b = stack_rule_counts(wide, BRONZE_RULES, BRONZE_DATASET, ["batch_id"])
    s = stack_rule_counts(wide, SILVER_RULES, SILVER_DATASET, ["batch_id"], prefix="s")
    return b.unionByName(s).select(
        "batch_id", "dataset", "name", F.col("passed_records").cast("long"), F.col("failed_records").cast("long")
    )


def stream_upsert_silver(
    raw: DataFrame, target: DataFrame, lateness: int = LATENESS_SECONDS, micro_batch: str = "batch_id"
) -> DataFrame:
    """Final silver when every bronze micro-batch is validated, cleared of late rows, deduplicated
    within the micro-batch, typed, checked and merged into ``target`` by (icao24, time_position).

    A key produced by several micro-batches ends with the row of the last one.
    """
    rows = with_watermark(_validated(raw, micro_batch), micro_batch, "time_position_ts", lateness).filter(~_is_late())
    order = [c for c in ["batch_id"] + SURVIVOR_ORDER + ["sensors"] if c != micro_batch]
    per_batch = first_per_key(rows, STATE_KEY + [micro_batch], total_order(order))
    typed = conform_silver(per_batch, keep=[micro_batch]).withColumnRenamed(micro_batch, "_batch")
    passing = expect_or_drop(typed, SILVER_RULES)
    last = first_per_key(passing, STATE_KEY, [F.col("_batch").desc()]).drop("_batch")
    return upsert_by_key(target.select(*SILVER_COLUMNS), last, STATE_KEY)


def stream_window_aggregate(
    df: DataFrame,
    ts: str,
    window: str,
    keys: list[str],
    aggs: list[Column],
    batch: str = "ingest_ts",
    lateness: int = LATENESS_SECONDS,
) -> DataFrame:
    """Final output of an append-mode, watermarked tumbling aggregate.

    A row is dropped as late when its window ended before the watermark of its micro-batch; a
    window is emitted once the final watermark has passed its end.
    """
    rows = with_watermark(df.withColumn("_w", tumbling(ts, window)), batch, ts, lateness)
    on_time = rows.filter(F.col("watermark").isNull() | (F.col("_w.end") >= F.col("watermark")))
    out = on_time.groupBy(F.col("_w").alias("window"), *keys).agg(*aggs, F.max("final_watermark").alias("_fw"))
    return out.filter(F.col("window.end") <= F.col("_fw")).drop("_fw")


def stream_airport_congestion(silver: DataFrame, boxes=AIRPORT_BOXES, lateness: int = LATENESS_SECONDS) -> DataFrame:
    """Closed per-minute airport windows the streaming congestion job emits over ``silver``.

    Unlabelled rows are dropped before the watermark, so only in-box rows move it.
    """
    tagged = tag_geofence(silver.select("time_position", "latitude", "longitude", "baro_altitude", "velocity", "ingest_ts"), boxes)
    return stream_window_aggregate(
        tagged,
        "time_position",
        "1 minute",
        ["airport"],
        [
            F.count(F.lit(1)).alias("flight_count"),
            F.avg("baro_altitude").alias("avg_altitude"),
            F.max("velocity").alias("max_velocity"),
        ],
        lateness=lateness,
    ).select("window", "airport", "flight_count", "avg_altitude", "max_velocity")


def stream_flight_features(silver: DataFrame, lateness: int = LATENESS_SECONDS) -> DataFrame:
    """Closed five-minute feature windows the streaming feature job emits over ``silver``."""
    out = stream_window_aggregate(
        silver.select("icao24", "time_position", "velocity", "baro_altitude", "vertical_rate", "ingest_ts"),
        "time_position",
        "5 minutes",
        ["icao24"],
        [
            F.avg("velocity").alias("avg_velocity"),
            F.max("velocity").alias("max_velocity"),
            F.avg("baro_altitude").alias("avg_altitude"),
            F.max("baro_altitude").alias("max_altitude"),
            F.avg("vertical_rate").alias("avg_vertical_rate"),
            F.count(F.lit(1)).alias("position_count"),
        ],
        lateness=lateness,
    )
    return out.select(
        "icao24",
        F.col("window.start").alias("feature_ts"),
        "avg_velocity",
        "max_velocity",
        "avg_altitude",
        "max_altitude",
        "avg_vertical_rate",
        "position_count",
    )
