"""Ready-made queries over a folder of tables.

Every function takes a Spark session and a folder that holds the tables as ``<name>.parquet``
(``raw_states``, ``snapshot_files``, ``clean_states``, ``current_flights``, ``event_log``,
``countries``, ``airport_zones``) and returns the result as a DataFrame. Queries whose product
is a stored table run the corresponding job against a catalog in a fresh folder under the
cluster's shared checkpoint directory (sources pointing at the given folder) and return what the
job wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.jobs import dq_publish, gold_refresh, ingest, measures, merges, ml_features, silver_build
from contrail.operators.dedup import STATE_KEY, dedup_exact as _dedup_exact
from contrail.operators.geofence import geo_enrich as _geo_enrich
from contrail.operators.merge import change_feed_by_key, merge_change_feed
from contrail.operators.quality import SILVER_RULES, QualityViolation, rule_failures_by_batch as _rule_failures_by_batch
from contrail.plans import checks, gold, governance, lateness, silver
from contrail.plans.approaches import close_approaches as _close_approaches
from contrail.plans.measures import hourly_measures, measure_totals
from contrail.plans.training import anomaly_training_rows as _anomaly_training_rows
from contrail.schemas import (
    ANOMALY_SCHEMA,
    BRONZE_COLUMNS,
    GEO_ENRICH_SCHEMA,
    INGESTED_SCHEMA,
    QUARANTINE_SCHEMA,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    VALIDATED_BRONZE_SCHEMA,
)
from contrail.sources.tables import Catalog, shared_scratch
from contrail.streaming import jobs
from contrail.streaming.runner import read_folder, run_to_end


# Catalog names of the stored tables and the files they are read from in a table folder.
TABLE_FILES: dict[str, str] = {
    "bronze.raw_states": "raw_states",
    "silver.clean_states": "clean_states",
    "gold.current_flights": "current_flights",
    "system.event_log": "event_log",
}

# Catalog name stamped on published quality rows by the ready-made queries.
DEFAULT_CATALOG_NAME = "contrail"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def run_catalog(spark: SparkSession, folder: str, sources: list[str]) -> Catalog:
    """A catalog in a fresh shared folder whose ``sources`` tables are read from ``folder``."""
    locs = {name: f"{folder.rstrip('/')}/{TABLE_FILES[name]}.parquet" for name in sources}
    return Catalog(spark, shared_scratch(spark, "catalog"), locs)


def _silver(spark, folder):
    return table(spark, folder, "clean_states")


def _raw(spark, folder):
    return table(spark, folder, "raw_states")


# --- silver products -------------------------------------------------------------------------


def current_flights_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite gold current flights with the latest silver row of every aircraft."""
    cat = run_catalog(spark, folder, ["silver.clean_states"])
    written = gold_refresh.refresh_current_flights(cat)
    if written is None:
        return spark.createDataFrame([], SILVER_SCHEMA)
    return cat.read(gold_refresh.CURRENT_TABLE).select(*SILVER_COLUMNS)


def last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per aircraft, newest position time and newest ingest time, independently."""
    return gold.last_seen(_silver(spark, folder))


def geofence_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows labelled with their airport box; unlabelled rows dropped."""
    return gold.geofence_positions(_silver(spark, folder))


def airport_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the per-minute airport congestion table."""
    cat = run_catalog(spark, folder, ["silver.clean_states"])
    if gold_refresh.refresh_airport_congestion(cat) is None:
        return spark.createDataFrame([], gold.airport_congestion(_silver(spark, folder)).schema)
    return cat.read(gold_refresh.CONGESTION_TABLE)


def congestion_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct aircraft and reports per airport box and minute."""
    return gold.congestion_aircraft(_silver(spark, folder))


def anomaly_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the gold anomaly feed."""
    cat = run_catalog(spark, folder, ["silver.clean_states"])
    if gold_refresh.refresh_anomaly_feed(cat) is None:
        return spark.createDataFrame([], ANOMALY_SCHEMA)
    return cat.read(gold_refresh.ANOMALY_TABLE)


def flight_features_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert five-minute features into the feature table and return the table."""
    cat = run_catalog(spark, folder, ["silver.clean_states"])
    ml_features.refresh_flight_features(cat)
    return cat.read(ml_features.FEATURE_TABLE).drop(merges.EVENT_DATE)


def geo_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Silver positions paired with every airport polygon containing them."""
    return _geo_enrich(_silver(spark, folder), table(spark, folder, "airport_zones"))


def zone_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport polygon and minute: reports, distinct aircraft, average altitude."""
    return gold.zone_congestion(_silver(spark, folder), table(spark, folder, "airport_zones"))


def hourly_flight_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Active flights, average altitude and reports per hour and origin country."""
    return gold.flight_measures(_silver(spark, folder), ["origin_country"])


def callsign_hourly_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Active flights, average altitude and reports per hour and callsign."""
    return gold.flight_measures(_silver(spark, folder), ["callsign"]).select(
        "hour", "callsign", "active_flights", "avg_altitude", "report_count"
    )


def active_flights_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct aircraft per hour and origin country."""
    return gold.active_flights_approx(_silver(spark, folder))


def upsert_current_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Merge silver into stored current flights; return the table."""
    cat = run_catalog(spark, folder, ["silver.clean_states"])
    cat.overwrite(table(spark, folder, "current_flights").select(*SILVER_COLUMNS), merges.CURRENT_TABLE)
    silver_df = cat.read(merges.SILVER_TABLE)
    merges.upsert_current_flights(cat, silver_df)
    return cat.read(merges.CURRENT_TABLE).select(*SILVER_COLUMNS)


def change_feed_current_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Changes to current flights made by merging the latest silver rows."""
    before = table(spark, folder, "current_flights").select(*SILVER_COLUMNS)
    after = gold.merge_current_flights(before, _silver(spark, folder))
    return change_feed_by_key(before, after, "icao24")


# --- bronze and silver builds ----------------------------------------------------------------


def bronze_states(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return validated bronze."""
    cat = run_catalog(spark, folder, ["bronze.raw_states"])
    silver_build.write_validated_bronze(cat, cat.read("bronze.raw_states"))
    return cat.read(silver_build.VALIDATED_TABLE)


def quarantine_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Write validated and quarantined bronze; return the quarantined rows."""
    cat = run_catalog(spark, folder, ["bronze.raw_states"])
    silver_build.write_validated_bronze(cat, cat.read("bronze.raw_states"), quarantine=True)
    return cat.read(silver_build.QUARANTINE_TABLE)


def expectation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Passed and failed counts of every bronze and silver rule, computed from the data."""
    return silver.expectation_metrics(_raw(spark, folder))


def rule_failures_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingest batch: rows and failures of each bronze rule."""
    return _rule_failures_by_batch(_raw(spark, folder))


def dedup_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows with exact copies collapsed."""
    return _dedup_exact(_raw(spark, folder).select(*BRONZE_COLUMNS))


def dedup_states(spark: SparkSession, folder: str) -> DataFrame:
    """One validated bronze row per (icao24, time_position)."""
    return silver.dedup_bronze(_raw(spark, folder))


def silver_clean_states(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return silver built from bronze."""
    cat = run_catalog(spark, folder, ["bronze.raw_states"])
    silver_build.build_silver(cat, cat.read("bronze.raw_states"))
    return cat.read(silver_build.SILVER_TABLE).select(*SILVER_COLUMNS)


def silver_fail_on_violation(spark: SparkSession, folder: str) -> DataFrame:
    """Run the fail-on-violation silver update; return the failing counts per rule.

    When a rule fails the update raises before writing anything, and the counts it carries are
    returned; otherwise silver is written and the (zero) counts are returned.
    """
    cat = run_catalog(spark, folder, ["bronze.raw_states"])
    try:
        silver_build.build_silver(cat, cat.read("bronze.raw_states"), fail_on_violation=True)
        failed = dict.fromkeys(SILVER_RULES, 0)
    except QualityViolation as violation:
        failed = violation.failed
    return spark.createDataFrame(list(failed.items()), "name string, failed_records bigint")


def raw_to_airport_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze to silver to per-minute airport congestion, in one batch plan."""
    return gold.airport_congestion(silver.silver_from_raw(_raw(spark, folder)))


def raw_to_current_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze to silver to the latest silver row per aircraft."""
    return gold.current_flights(silver.silver_from_raw(_raw(spark, folder)))


def raw_to_anomaly_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze to silver to the anomaly feed."""
    return gold.anomaly_feed(silver.silver_from_raw(_raw(spark, folder)))


def upsert_clean_states(spark: SparkSession, folder: str) -> DataFrame:
    """Merge silver built from bronze into stored silver."""
    cat = run_catalog(spark, folder, ["bronze.raw_states"])
    merges.write_silver_partitioned(cat, _silver(spark, folder))
    raw = cat.read("bronze.raw_states")
    merges.upsert_silver_from_bronze(cat, raw)
    return cat.read(merges.SILVER_TABLE).select(*SILVER_COLUMNS)


def change_feed_clean_states(spark: SparkSession, folder: str) -> DataFrame:
    """Row changes to stored silver made by merging silver built from bronze."""
    target = _silver(spark, folder).select(*SILVER_COLUMNS)
    source = silver.silver_from_raw(_raw(spark, folder))
    return merge_change_feed(target, source, STATE_KEY)


def check_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct origin country in bronze, its row count and whether it is a valid name."""
    return checks.check_country(_raw(spark, folder), table(spark, folder, "countries"))


# --- snapshots -------------------------------------------------------------------------------


def _files(spark, folder):
    return table(spark, folder, "snapshot_files")


def ingest_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed files into a bronze raw table and return what was appended."""
    cat = run_catalog(spark, folder, [])
    ingest.ingest_snapshot_files(cat, _files(spark, folder), dt.datetime.now(dt.timezone.utc))
    return cat.read(ingest.RAW_TABLE).select(*BRONZE_COLUMNS)


# --- quality and governance ------------------------------------------------------------------


def dq_publish_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish expectation events from the event log to the governance table; return them."""
    cat = run_catalog(spark, folder, ["system.event_log"])
    dq_publish.publish_quality(cat, DEFAULT_CATALOG_NAME, dt.datetime.now(dt.timezone.utc))
    return cat.read(dq_publish.RESULTS_TABLE)


def dq_layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish quality without an event log: the row counts of bronze, silver and gold current
    flights (-1 for a missing table) appended to the governance row-count table."""
    cat = run_catalog(spark, folder, governance.LAYER_TABLES)
    dq_publish.publish_quality(cat, DEFAULT_CATALOG_NAME, dt.datetime.now(dt.timezone.utc))
    return cat.read(dq_publish.ROW_COUNT_TABLE)


def dq_expectation_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Passed and failed totals per pipeline, dataset and rule over published expectations."""
    return governance.dq_expectation_totals(table(spark, folder, "event_log"))


def check_table_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Stored silver against its declared schema."""
    return checks.check_table_schema(spark, _silver(spark, folder), SILVER_SCHEMA)


def check_silver_key_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Silver keys held by more than one row."""
    return checks.duplicate_keys(_silver(spark, folder), ["icao24", "time_position"])


def check_one_row_per_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft with more than one current-flights row."""
    return checks.duplicate_keys(table(spark, folder, "current_flights"), ["icao24"])


def check_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Lag of silver and gold behind the newest source snapshot."""
    return checks.check_freshness(
        _raw(spark, folder),
        {"clean_states": _silver(spark, folder), "current_flights": table(spark, folder, "current_flights")},
    )


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Validated bronze rows the streaming silver job drops as late."""
    return lateness.late_rows(_raw(spark, folder))


def quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One quality report across bronze, silver, gold and the event log."""
    from contrail.plans.scorecard import quality_scorecard as scorecard

    return scorecard(
        spark, _raw(spark, folder), _silver(spark, folder), table(spark, folder, "current_flights"), table(spark, folder, "event_log")
    )


# --- streaming jobs run to completion over the stored tables ---------------------------------


def _stream_run(spark: SparkSession):
    root = shared_scratch(spark, "stream")
    return root, f"{root}/_checkpoints"


def stream_bronze_states(spark: SparkSession, folder: str) -> DataFrame:
    """Validated bronze appended by the streaming bronze job over the raw table."""
    root, ck = _stream_run(spark)
    run_to_end(jobs.stream_bronze(spark, f"{folder.rstrip('/')}/raw_states.parquet", f"{root}/bronze", f"{ck}/bronze"))
    return read_folder(spark, f"{root}/bronze", VALIDATED_BRONZE_SCHEMA)


def stream_silver_clean_states(spark: SparkSession, folder: str) -> DataFrame:
    """Silver appended by the streaming silver job over the raw table."""
    root, ck = _stream_run(spark)
    run_to_end(jobs.stream_silver(spark, f"{folder.rstrip('/')}/raw_states.parquet", f"{root}/silver", f"{ck}/silver"))
    return read_folder(spark, f"{root}/silver", SILVER_SCHEMA)


def silver_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of the streaming job when bronze lands in two parts: the job stops after the first
    (up to the middle ingest batch) and goes on from its checkpoint when the second is there."""
    root, ck = _stream_run(spark)
    raw = _raw(spark, folder)
    stop = raw.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    for part in (F.col("batch_id") <= F.lit(stop), F.col("batch_id") > F.lit(stop)):
        raw.where(part).write.mode("append").parquet(f"{root}/raw")
        run_to_end(jobs.stream_silver(spark, f"{root}/raw", f"{root}/silver", f"{ck}/silver"))
    return read_folder(spark, f"{root}/silver", SILVER_SCHEMA)


def stream_expectation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts per ingest batch, recorded by the streaming bronze and silver jobs as they write."""
    root, ck = _stream_run(spark)
    raw = f"{folder.rstrip('/')}/raw_states.parquet"
    run_to_end(jobs.stream_bronze(spark, raw, f"{root}/bronze", f"{ck}/bronze", metrics=f"{root}/metrics"))
    run_to_end(jobs.stream_silver(spark, raw, f"{root}/silver", f"{ck}/silver", metrics=f"{root}/metrics"))
    return jobs.read_stream_metrics(spark, f"{root}/metrics")


def stream_upsert_clean_states(spark: SparkSession, folder: str) -> DataFrame:
    """Stored silver after the streaming key merge has processed the raw table."""
    root, ck = _stream_run(spark)
    cat = Catalog(spark, root)
    merges.write_silver_partitioned(cat, _silver(spark, folder))
    stored = cat.location(merges.SILVER_TABLE)
    run_to_end(jobs.stream_upsert_silver(spark, f"{folder.rstrip('/')}/raw_states.parquet", stored, f"{ck}/upsert"))
    return cat.read(merges.SILVER_TABLE).select(*SILVER_COLUMNS)


def stream_airport_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Closed one-minute windows appended by the streaming congestion job over silver."""
    root, ck = _stream_run(spark)
    run_to_end(jobs.stream_airport_congestion(spark, f"{folder.rstrip('/')}/clean_states.parquet", f"{root}/congestion", f"{ck}/c"))
    return read_folder(spark, f"{root}/congestion", gold.airport_congestion(_silver(spark, folder)).schema)


def stream_flight_features(spark: SparkSession, folder: str) -> DataFrame:
    """Closed five-minute windows appended by the streaming feature job over silver."""
    root, ck = _stream_run(spark)
    run_to_end(jobs.stream_flight_features(spark, f"{folder.rstrip('/')}/clean_states.parquet", f"{root}/features", f"{ck}/f"))
    return read_folder(spark, f"{root}/features", gold.flight_features(_silver(spark, folder)).schema)


def stream_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per-aircraft newest times maintained by the streaming aggregate over silver."""
    root, ck = _stream_run(spark)
    run_to_end(jobs.stream_last_seen(spark, f"{folder.rstrip('/')}/clean_states.parquet", f"{root}/last_seen", f"{ck}/last_seen"))
    return read_folder(spark, f"{root}/last_seen", jobs.LAST_SEEN_SCHEMA)


def stream_anomaly_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalies appended by the streaming anomaly job over silver."""
    root, ck = _stream_run(spark)
    run_to_end(jobs.stream_anomaly_feed(spark, f"{folder.rstrip('/')}/clean_states.parquet", f"{root}/anomaly", f"{ck}/anomaly"))
    return read_folder(spark, f"{root}/anomaly", ANOMALY_SCHEMA)


def stream_geo_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """(position, zone) pairs appended by the streaming enrichment job over silver."""
    root, ck = _stream_run(spark)
    zones = table(spark, folder, "airport_zones")
    run_to_end(jobs.stream_geo_enrich(spark, f"{folder.rstrip('/')}/clean_states.parquet", zones, f"{root}/geo", f"{ck}/geo"))
    return read_folder(spark, f"{root}/geo", GEO_ENRICH_SCHEMA)


def stream_current_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Current flights after the streaming merge job has processed all of silver."""
    root, ck = _stream_run(spark)
    initial = table(spark, folder, "current_flights")
    run_to_end(
        jobs.stream_current_flights(spark, f"{folder.rstrip('/')}/clean_states.parquet", f"{root}/current", f"{ck}/current", initial=initial)
    )
    out = read_folder(spark, f"{root}/current", SILVER_SCHEMA)
    return out if not out.isEmpty() else initial.select(*SILVER_COLUMNS)


def stream_ingest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows appended by the streaming ingest job, once per state of every landed file;
    the job is run twice to show that the restart adds nothing."""
    root, ck = _stream_run(spark)
    source = f"{folder.rstrip('/')}/snapshot_files.parquet"
    run_to_end(jobs.stream_ingest(spark, source, f"{root}/bronze", f"{ck}/ingest"))
    run_to_end(jobs.stream_ingest(spark, source, f"{root}/bronze", f"{ck}/ingest"))
    return read_folder(spark, f"{root}/bronze", INGESTED_SCHEMA)


def stream_quarantine_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows written by the streaming bronze quarantine over the raw table (its
    passing rows go to validated bronze in the same micro-batch)."""
    root, ck = _stream_run(spark)
    run_to_end(
        jobs.stream_quarantine_bronze(
            spark, f"{folder.rstrip('/')}/raw_states.parquet", f"{root}/bronze", f"{root}/quarantine", f"{ck}/quarantine"
        )
    )
    return read_folder(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)


def stream_features_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table maintained by the streaming feature upsert over silver."""
    root, ck = _stream_run(spark)
    run_to_end(jobs.stream_features_upsert(spark, f"{folder.rstrip('/')}/clean_states.parquet", f"{root}/features", f"{ck}/features"))
    return read_folder(spark, f"{root}/features", gold.flight_features(_silver(spark, folder)).schema)


def medallion_update(spark: SparkSession, folder: str) -> DataFrame:
    """Two incremental updates of the whole chain over the raw table; the second finds nothing
    new. One row per (update, table) with the rows that update read."""
    from contrail.streaming.medallion import run_update

    root, _ = _stream_run(spark)
    raw = f"{folder.rstrip('/')}/raw_states.parquet"
    first = run_update(spark, raw, root, update=1)
    second = run_update(spark, raw, root, update=2)
    return spark.createDataFrame(first + second, "update int, table_name string, rows_read bigint")


def scheduled_workflow(spark: SparkSession, folder: str) -> DataFrame:
    """One run of the whole schedule over the landed files: per table its rows and the published
    failures of its rules."""
    from contrail.jobs.workflow import run_workflow, table_report

    cat = run_catalog(spark, folder, [])
    run_workflow(cat, _files(spark, folder), DEFAULT_CATALOG_NAME, dt.datetime.now(dt.timezone.utc), database_prefix="contrail_")
    return table_report(cat)


def close_approaches(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of airborne aircraft that came closer than standard separation, by minute."""
    return _close_approaches(_silver(spark, folder))


def stream_gold_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Airport congestion kept up to date by the streaming corrections job, in which a later report of a
    position replaces the earlier one."""
    from contrail.streaming import corrections

    root, ck = _stream_run(spark)
    cat = Catalog(spark, root)
    run_to_end(corrections.stream_gold_corrections(spark, f"{folder.rstrip('/')}/clean_states.parquet", cat, f"{ck}/corrections"))
    if not cat.exists(corrections.CONGESTION_TABLE):
        return gold.airport_congestion(_silver(spark, folder).limit(0))
    return corrections.current_rows(cat, corrections.CONGESTION_TABLE)


def flight_measures_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Store hourly measures, then total them by every subset of day, origin country and callsign."""
    cat = run_catalog(spark, folder, ["silver.clean_states"])
    measures.refresh_hourly_measures(cat)
    if not cat.exists(measures.MEASURE_TABLE):
        return measure_totals(hourly_measures(_silver(spark, folder))).limit(0)
    return measure_totals(cat.read(measures.MEASURE_TABLE))


def anomaly_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored positions with their newest earlier flight features, labelled as anomalies or not."""
    return _anomaly_training_rows(_silver(spark, folder))
