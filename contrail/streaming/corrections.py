"""Gold tables that follow corrections of silver positions.

A later report of a position replaces the earlier one. Each micro-batch first settles which reports now
stand, then recomputes only the minutes and anomalies that they touch. Results are taken from the
stored standing reports and never added up over time, so the tables always equal a full rebuild, and a
replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.ordering import total_order
from contrail.functions.time import floor_to, utc_date
from contrail.jobs.merges import EVENT_DATE, merge_by_date_at
from contrail.operators.dedup import STATE_KEY, first_per_key
from contrail.plans.gold import airport_congestion, anomaly_feed
from contrail.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from contrail.sources.tables import Catalog
from contrail.streaming.jobs import read_stream
from contrail.streaming.runner import start

STANDING_TABLE, CONGESTION_TABLE, ANOMALY_TABLE = "silver.standing_states", "gold.corrected_congestion", "gold.corrected_anomalies"

# Rows that no longer count stay in their table with this mark until a later report replaces them.
RETRACTED = "retracted"

# Among reports of one position the latest ingest stands, then the first in this order.
STANDING_ORDER = ["longitude", "latitude", "baro_altitude", "velocity"]
STANDING_ORDER += [c for c in SILVER_COLUMNS if c not in (*STATE_KEY, "ingest_ts", *STANDING_ORDER)]


def standing(reports: DataFrame) -> DataFrame:
    """The report that counts for each aircraft and position time."""
    return first_per_key(reports, STATE_KEY, [F.col("ingest_ts").desc(), *total_order(STANDING_ORDER)])


def current_rows(catalog: Catalog, name: str) -> DataFrame:
    """The rows of a corrected table that count."""
    return catalog.read(name).where(~F.col(RETRACTED)).drop(RETRACTED, EVENT_DATE)


def _stored_on(catalog: Catalog, name: str, dates: list) -> DataFrame:
    return catalog.read(name).where(F.col(EVENT_DATE).isin(dates))


def _replace(catalog: Catalog, name: str, rows: DataFrame, gone: DataFrame | None, keys: list[str], ts: str) -> None:
    """Merge ``rows`` by key and retract ``gone``."""
    rows = rows.withColumn(RETRACTED, F.lit(False))
    if gone is not None:
        rows = rows.unionByName(gone.withColumn(RETRACTED, F.lit(True)).select(rows.columns))
    merge_by_date_at(catalog.spark, catalog.location(name), rows, keys, ts)


def correct_gold(catalog: Catalog, reports: DataFrame) -> None:
    """Take new silver ``reports`` into the standing, congestion and anomaly tables."""
    reports = reports.select(*SILVER_COLUMNS).where(F.col("time_position").isNotNull())
    dates = [r[0] for r in reports.select(utc_date("time_position")).distinct().collect()]
    if not dates:
        return
    keys = reports.select(*STATE_KEY).distinct()
    known = reports
    if catalog.exists(STANDING_TABLE):
        known = reports.unionByName(_stored_on(catalog, STANDING_TABLE, dates).join(keys, STATE_KEY, "left_semi").select(*SILVER_COLUMNS))
    merge_by_date_at(catalog.spark, catalog.location(STANDING_TABLE), standing(known), STATE_KEY, "time_position")

    stored = _stored_on(catalog, STANDING_TABLE, dates)
    minute = floor_to("time_position", 60)
    minutes = reports.select(minute.alias("minute")).distinct()
    touched = stored.withColumn("minute", minute).join(minutes, "minute", "left_semi")
    congestion, gone = airport_congestion(touched), None
    if catalog.exists(CONGESTION_TABLE):
        before = _stored_on(catalog, CONGESTION_TABLE, dates).withColumn("minute", F.col("window.start")).join(minutes, "minute", "left_semi")
        gone = before.join(congestion.select("window", "airport"), ["window", "airport"], "left_anti")
    _replace(catalog, CONGESTION_TABLE, congestion, gone, ["window", "airport"], "window.start")

    anomalies, gone = anomaly_feed(stored.join(keys, STATE_KEY, "left_semi")), None
    if catalog.exists(ANOMALY_TABLE):
        before = _stored_on(catalog, ANOMALY_TABLE, dates).join(keys, STATE_KEY, "left_semi")
        gone = before.join(anomalies.select(*STATE_KEY), STATE_KEY, "left_anti")
    _replace(catalog, ANOMALY_TABLE, anomalies, gone, STATE_KEY, "time_position")


def stream_gold_corrections(spark: SparkSession, silver: str, catalog: Catalog, checkpoint: str, max_files_per_trigger=None) -> StreamingQuery:
    """Silver, also with repeated keys -> standing reports, congestion and anomalies, corrected with every
    micro-batch. How the stream is cut into micro-batches doesn't change the tables."""

    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            correct_gold(catalog, batch)
        finally:
            batch.unpersist()

    return start(read_stream(spark, silver, SILVER_SCHEMA, max_files_per_trigger), checkpoint, foreach_batch=write)
