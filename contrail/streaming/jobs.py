"""The streaming medallion jobs.

Files are read in the order in which they land. A row is late when it lies more than ten minutes
behind the newest event time of all earlier ingest batches (``contrail.streaming.watermarks``), so
results are the same whether a micro-batch holds one ingest batch or a whole backlog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from contrail.functions.time import floor_to, tumbling, utc_date
from contrail.operators.conform import add_event_time, conform_silver
from contrail.functions.ordering import total_order
from contrail.operators.dedup import STATE_KEY, SURVIVOR_ORDER, first_per_key
from contrail.operators.geofence import AIRPORT_BOXES, tag_geofence, zones_containing
from contrail.operators.merge import upsert_by_key, upsert_latest
from contrail.operators.quality import (
    BRONZE_DATASET,
    BRONZE_RULES,
    SILVER_DATASET,
    SILVER_RULES,
    expect_or_drop,
    failed_rules,
    rule_count_columns,
    stack_rule_counts,
)
from contrail.jobs.merges import merge_by_aircraft_at, merge_by_date_at, upsert_current_flights
from contrail.jobs.ml_features import refresh_changed_features
from contrail.plans.gold import FEATURE_NAMES, anomaly_feed, feature_aggs
from contrail.plans.silver import bronze_states
from contrail.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA, SNAPSHOT_FILE_SCHEMA
from contrail.sources.snapshots import snapshots_to_bronze
from contrail.sources.tables import Catalog, is_folder
from contrail.streaming.runner import read_folder, start, write_epoch
from contrail.streaming.watermarks import not_before_watermark, with_watermark_of_batch

LATENESS = "10 minutes"

def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Incremental scan of the Parquet files appended under ``path`` (searched recursively),
    oldest first. A path naming one ``.parquet`` file streams just that file; a folder may have such
    a name too."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


# --- bronze ----------------------------------------------------------------------------------


def stream_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str, max_files_per_trigger=None) -> StreamingQuery:
    """Landed snapshot table -> bronze raw rows, exactly once per landed file.

    ``ingest_ts`` is the micro-batch clock and ``batch_id`` its whole epoch seconds; each row also
    keeps its ``file_name`` and ``state_index``. Rows are partitioned by the UTC ingest date. The
    file sink's log makes a restart skip files already committed.
    """
    files = read_stream(spark, landing, SNAPSHOT_FILE_SCHEMA, max_files_per_trigger)
    rows = snapshots_to_bronze(files, F.current_timestamp(), keep_lineage=True).withColumn("ingest_date", utc_date("ingest_ts"))
    return start(rows, checkpoint, path=target, partition_by=["ingest_date"])


def stream_ingest_json(spark: SparkSession, landing: str, target: str, checkpoint: str, max_files_per_trigger=None) -> StreamingQuery:
    """Landed ``*.json`` snapshot files -> bronze raw rows, exactly once per file.

    Each file is read whole (``wholetext``); its path and modification time stand for the file
    name and landing time.
    """
    reader = spark.readStream.option("wholetext", True).option("pathGlobFilter", "*.json")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(landing)
    files = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_ts"),
        F.col("value").alias("payload"),
    )
    rows = snapshots_to_bronze(files, F.current_timestamp(), keep_lineage=True).withColumn("ingest_date", utc_date("ingest_ts"))
    return start(rows, checkpoint, path=target, partition_by=["ingest_date"])


def stream_bronze(
    spark: SparkSession, raw: str, target: str, checkpoint: str, metrics: str | None = None, max_files_per_trigger=None
) -> StreamingQuery:
    """Raw bronze -> validated bronze, only new rows per micro-batch.

    With ``metrics``, the passed and failed counts of every bronze rule are counted per
    ``batch_id`` in the same ``foreachBatch`` call that writes the micro-batch (over the persisted
    micro-batch), so they stay exact when a catching-up micro-batch holds several ingest batches.
    """
    src = read_stream(spark, raw, BRONZE_SCHEMA, max_files_per_trigger)

    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist() if metrics else batch
        try:
            write_epoch(bronze_states(batch), target, epoch)
            if metrics:
                counts = batch.groupBy("batch_id").agg(*rule_count_columns(BRONZE_RULES))
                write_epoch(stack_rule_counts(counts, BRONZE_RULES, BRONZE_DATASET, ["batch_id"]), f"{metrics}/bronze", epoch)
        finally:
            batch.unpersist()

    return start(src, checkpoint, foreach_batch=write)


def stream_quarantine_bronze(
    spark: SparkSession, raw: str, target: str, quarantine: str, checkpoint: str, max_files_per_trigger=None
) -> StreamingQuery:
    """Raw bronze -> validated bronze plus a quarantine of failing rows, per micro-batch.

    Each micro-batch is labelled once with the rules each row breaks and kept for the two writes;
    passing rows go to ``target``, failing rows (with ``failed_rules``) to ``quarantine``. Both are
    written once to the micro-batch's own folder, so a replayed micro-batch changes nothing and
    passing plus quarantined rows always equal the input.
    """
    src = read_stream(spark, raw, BRONZE_SCHEMA, max_files_per_trigger)

    def write(batch: DataFrame, epoch: int) -> None:
        labelled = batch.withColumn("failed_rules", failed_rules(BRONZE_RULES)).persist()
        try:
            good = labelled.filter(F.size("failed_rules") == 0).drop("failed_rules")
            write_epoch(add_event_time(good), target, epoch)
            write_epoch(labelled.filter(F.size("failed_rules") > 0), quarantine, epoch)
        finally:
            labelled.unpersist()

    return start(src, checkpoint, foreach_batch=write)


# --- silver ----------------------------------------------------------------------------------

_ROW = "row"


def _on_time(spark: SparkSession, raw: str, checkpoint: str, max_files_per_trigger: int | None) -> DataFrame:
    """Raw rows that pass the bronze rules and are not late."""
    rows = expect_or_drop(add_event_time(read_stream(spark, raw, BRONZE_SCHEMA, max_files_per_trigger)), BRONZE_RULES)
    rows = with_watermark_of_batch(rows, "batch_id", "time_position_ts", checkpoint)
    return rows.where(not_before_watermark(F.col("time_position_ts"))).drop("watermark")


def _deduplicated_keys(validated: DataFrame, order: list[Column]) -> DataFrame:
    """Watermarked aggregation by (icao24, time_position): the survivor by ``order`` plus the
    first and latest micro-batch clocks that touched the key. State for a key is dropped once the
    watermark passes its event time."""
    # current_timestamp() is fixed per micro-batch, so it tells which micro-batch touched a key.
    keyed = validated.withWatermark("time_position_ts", LATENESS).withColumn("_clock", F.current_timestamp())
    row = F.struct(*[F.col(c) for c in BRONZE_COLUMNS])
    return keyed.groupBy("icao24", "time_position", "time_position_ts").agg(
        F.min_by(row, F.struct(*order)).alias(_ROW),
        F.min("_clock").alias("_first_seen"),
        F.max("_clock").alias("_touched"),
    )


def stream_silver(
    spark: SparkSession, raw: str, target: str, checkpoint: str, metrics: str | None = None, max_files_per_trigger=None
) -> StreamingQuery:
    """Raw bronze -> silver: bronze rules, watermarked dedup on (icao24, time_position) across
    micro-batches, typing and silver rules; late rows are dropped.

    The survivor of a key is the first row in survivor order of the earliest ingest batch that holds
    it; a key once kept is never kept again (even if its survivor failed a silver rule). With
    ``metrics``, silver rule counts over the kept rows are counted per ``batch_id`` in the call
    that writes them.
    """
    order = [F.col("batch_id")] + [F.col(c) for c in SURVIVOR_ORDER] + [F.col("sensors")]
    agg = _deduplicated_keys(_on_time(spark, raw, checkpoint, max_files_per_trigger), order)

    def write(batch: DataFrame, epoch: int) -> None:
        new = batch.filter(F.col("_first_seen") == F.col("_touched")).select(f"{_ROW}.*")
        typed = conform_silver(new, keep=["batch_id"])
        typed = typed.persist() if metrics else typed
        try:
            write_epoch(expect_or_drop(typed, SILVER_RULES).select(*SILVER_COLUMNS), target, epoch)
            if metrics:
                counts = typed.groupBy("batch_id").agg(*rule_count_columns(SILVER_RULES))
                write_epoch(stack_rule_counts(counts, SILVER_RULES, SILVER_DATASET, ["batch_id"]), f"{metrics}/silver", epoch)
        finally:
            typed.unpersist()

    return start(agg, checkpoint, foreach_batch=write, output_mode="update")


def stream_upsert_silver(
    spark: SparkSession, raw: str, silver_table: str, checkpoint: str, max_files_per_trigger=None
) -> StreamingQuery:
    """Raw bronze -> merge into a stored silver table by (icao24, time_position).

    Per ingest batch: bronze rules, late rows dropped, one row per key (survivor order), typing,
    silver rules; each remaining row replaces the stored rows of its key, those of later batches
    last. The silver table is partitioned by event date and each micro-batch rewrites only the dates
    it touches; merging the same micro-batch again changes nothing.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        kept = first_per_key(batch, ["batch_id", *STATE_KEY], total_order([*SURVIVOR_ORDER, "sensors"]))
        passing = expect_or_drop(conform_silver(kept, keep=["batch_id"]), SILVER_RULES)
        newest = first_per_key(passing, STATE_KEY, [F.col("batch_id").desc()]).select(*SILVER_COLUMNS)
        merge_by_date_at(spark, silver_table, newest, STATE_KEY, "time_position")

    return start(_on_time(spark, raw, checkpoint, max_files_per_trigger), checkpoint, foreach_batch=write)


# --- gold ------------------------------------------------------------------------------------


def stream_anomaly_feed(spark: SparkSession, silver: str, target: str, checkpoint: str, max_files_per_trigger=None) -> StreamingQuery:
    """Silver -> appended anomaly feed (stateless; each new report appended once)."""
    return start(anomaly_feed(read_stream(spark, silver, SILVER_SCHEMA, max_files_per_trigger)), checkpoint, path=target)


def stream_geo_enrich(
    spark: SparkSession, silver: str, zones: DataFrame, target: str, checkpoint: str, max_files_per_trigger=None
) -> StreamingQuery:
    """Silver -> appended (position, zone) pairs; a stream-static join against the zone grid."""
    pts = read_stream(spark, silver, SILVER_SCHEMA, max_files_per_trigger).select(
        "icao24", "time_position", "ingest_ts", "latitude", "longitude"
    )
    out = zones_containing(pts, zones).select("icao24", "time_position", "ingest_ts", "latitude", "longitude", "zone_code")
    return start(out, checkpoint, path=target)


def _in_open_windows(rows: DataFrame, seconds: int, checkpoint: str) -> DataFrame:
    """Silver rows whose window of ``seconds`` had not closed when their ingest batch came in, with
    the watermark that closes windows."""
    rows = with_watermark_of_batch(rows, "ingest_ts", "time_position", checkpoint)
    end = F.timestamp_micros(F.unix_micros(floor_to("time_position", seconds)) + F.lit(seconds * 1_000_000))
    return rows.where(not_before_watermark(end)).drop("watermark").withWatermark("time_position", LATENESS)


def stream_airport_congestion(
    spark: SparkSession, silver: str, target: str, checkpoint: str, boxes=AIRPORT_BOXES, max_files_per_trigger=None
) -> StreamingQuery:
    """Silver -> per-minute airport congestion, each window appended once when the watermark
    passes its end; window state is evicted behind the watermark."""
    src = read_stream(spark, silver, SILVER_SCHEMA, max_files_per_trigger)
    tagged = tag_geofence(src.select("time_position", "latitude", "longitude", "baro_altitude", "velocity", "ingest_ts"), boxes)
    out = (
        _in_open_windows(tagged, 60, checkpoint)
        .groupBy(tumbling("time_position", "1 minute").alias("window"), "airport")
        .agg(
            F.count(F.lit(1)).alias("flight_count"),
            F.avg("baro_altitude").alias("avg_altitude"),
            F.max("velocity").alias("max_velocity"),
        )
    )
    return start(out, checkpoint, path=target)


def stream_flight_features(spark: SparkSession, silver: str, target: str, checkpoint: str, max_files_per_trigger=None) -> StreamingQuery:
    """Silver -> five-minute per-aircraft features, each window appended once when closed."""
    return start(_features(spark, silver, checkpoint, max_files_per_trigger), checkpoint, path=target)


def _features(spark: SparkSession, silver: str, checkpoint: str, max_files_per_trigger: int | None) -> DataFrame:
    """Streaming five-minute features per aircraft, without late rows."""
    src = read_stream(spark, silver, SILVER_SCHEMA, max_files_per_trigger)
    windows = _in_open_windows(src, 300, checkpoint).groupBy("icao24", tumbling("time_position", "5 minutes").alias("w"))
    return windows.agg(*feature_aggs()).select("icao24", F.col("w.start").alias("feature_ts"), *FEATURE_NAMES)


def stream_features_upsert(spark: SparkSession, silver: str, table: str, checkpoint: str, max_files_per_trigger=None) -> StreamingQuery:
    """Silver -> five-minute per-aircraft features merged into the feature table every
    micro-batch (update mode): a window that later rows change is replaced by key
    ``(icao24, feature_ts)`` instead of waiting for the watermark to close it. Rows behind the
    watermark are dropped and window state is evicted once the watermark passes the window."""

    def write(batch: DataFrame, epoch: int) -> None:
        merge_by_date_at(spark, table, batch, ["icao24", "feature_ts"], "feature_ts")

    features = _features(spark, silver, checkpoint, max_files_per_trigger)
    return start(features, checkpoint, foreach_batch=write, output_mode="update")


def _merge_by_aircraft(spark: SparkSession, table: str, batch: DataFrame, merge, initial: DataFrame | None = None) -> None:
    batch = batch.persist()
    try:
        merge_by_aircraft_at(spark, table, batch, merge, initial)
    finally:
        batch.unpersist()


LAST_SEEN_SCHEMA = SILVER_SCHEMA.__class__([SILVER_SCHEMA["icao24"], SILVER_SCHEMA["time_position"], SILVER_SCHEMA["ingest_ts"]])


def stream_last_seen(spark: SparkSession, silver: str, table: str, checkpoint: str, max_files_per_trigger=None) -> StreamingQuery:
    """Silver -> per-aircraft newest position and ingest times, kept as aggregate state without a
    watermark (one state row per aircraft). Each micro-batch's updated aircraft replace their rows
    in ``table``; only the parts of it that hold them are rewritten."""
    src = read_stream(spark, silver, SILVER_SCHEMA, max_files_per_trigger)
    agg = src.groupBy("icao24").agg(F.max("time_position").alias("time_position"), F.max("ingest_ts").alias("ingest_ts"))

    def write(batch: DataFrame, epoch: int) -> None:
        _merge_by_aircraft(spark, table, batch, lambda stored, updates: upsert_by_key(stored, updates, ["icao24"]))

    return start(agg, checkpoint, foreach_batch=write, output_mode="update")


def stream_current_flights(
    spark: SparkSession, silver: str, table: str, checkpoint: str, initial: DataFrame | None = None, max_files_per_trigger=None
) -> StreamingQuery:
    """Silver -> merge each micro-batch into current flights: per aircraft the greatest
    ``time_position`` wins and the stored row stays on ties. ``initial`` seeds the table, of which only
    the parts that hold an updated aircraft are rewritten."""
    seed = None if initial is None else initial.select(*SILVER_COLUMNS)

    def write(batch: DataFrame, epoch: int) -> None:
        _merge_by_aircraft(spark, table, batch, upsert_latest, seed)

    return start(read_stream(spark, silver, SILVER_SCHEMA, max_files_per_trigger), checkpoint, foreach_batch=write)


def stream_refreshes(spark: SparkSession, catalog: Catalog, checkpoint: str, max_files_per_trigger=None) -> StreamingQuery:
    """Silver -> the catalog's current flights and flight features, both brought up to date by key with
    the rows of each micro-batch; a replayed micro-batch changes nothing."""

    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                upsert_current_flights(catalog, batch)
                refresh_changed_features(catalog, batch)
        finally:
            batch.unpersist()

    silver = read_stream(spark, catalog.location(SILVER_DATASET), SILVER_SCHEMA, max_files_per_trigger)
    return start(silver, checkpoint, foreach_batch=write)


METRIC_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("dataset", StringType()),
        StructField("name", StringType()),
        StructField("passed_records", LongType()),
        StructField("failed_records", LongType()),
    ]
)


def read_stream_metrics(spark: SparkSession, metrics: str) -> DataFrame:
    """Per ingest batch, rule and dataset: passed and failed counts recorded by the bronze and
    silver streams. A batch whose rows were all late or already kept records no silver counts;
    it gets zeros for every silver rule (rule names are generated per batch, no join fan-out)."""
    keys = ["batch_id", "dataset", "name"]

    def totals(layer: str) -> DataFrame:
        # an ingest batch may span several micro-batches, each with counts of its own
        found = read_folder(spark, f"{metrics}/{layer}", METRIC_SCHEMA).groupBy(*keys)
        return found.agg(*(F.sum(c).alias(c) for c in ("passed_records", "failed_records")))

    bronze, silver = totals("bronze"), totals("silver")
    batches = bronze.select("batch_id").distinct()
    grid = batches.select(
        "batch_id",
        F.lit(SILVER_DATASET).alias("dataset"),
        F.explode(F.array(*[F.lit(n) for n in SILVER_RULES])).alias("name"),
    )
    filled = grid.join(silver, keys, "left").select(
        *keys,
        F.coalesce("passed_records", F.lit(0).cast("long")).alias("passed_records"),
        F.coalesce("failed_records", F.lit(0).cast("long")).alias("failed_records"),
    )
    return bronze.unionByName(filled)
