"""Declared schemas of the aircraft-position tables.

The state-vector fields arrive as positional arrays, so the order of ``STATE_FIELDS`` is the
binding order of a feed payload and must not change.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 17 state-vector fields, in payload position order, with their raw (bronze) types.
STATE_FIELDS: list[tuple[str, object]] = [
    ("icao24", StringType()),
    ("callsign", StringType()),
    ("origin_country", StringType()),
    ("time_position", DoubleType()),
    ("last_contact", DoubleType()),
    ("longitude", DoubleType()),
    ("latitude", DoubleType()),
    ("baro_altitude", DoubleType()),
    ("on_ground", BooleanType()),
    ("velocity", DoubleType()),
    ("true_track", DoubleType()),
    ("vertical_rate", DoubleType()),
    ("sensors", ArrayType(DoubleType())),
    ("geo_altitude", DoubleType()),
    ("squawk", StringType()),
    ("spi", BooleanType()),
    ("position_source", LongType()),
]

STATE_COLUMNS: list[str] = [name for name, _ in STATE_FIELDS]

RAW_STATE_SCHEMA = StructType([StructField(n, t, True) for n, t in STATE_FIELDS])

# Metadata stamped on every bronze row by the ingest job.
BATCH_FIELDS = [
    StructField("ingest_ts", TimestampType(), False),
    StructField("source_time", LongType(), False),
    StructField("batch_id", LongType(), False),
]

BRONZE_SCHEMA = StructType(list(RAW_STATE_SCHEMA.fields) + BATCH_FIELDS)
BRONZE_COLUMNS: list[str] = BRONZE_SCHEMA.fieldNames()

# Silver keeps 16 state fields (no sensors) with both epochs typed as timestamps, plus ingest_ts.
SILVER_SCHEMA = StructType(
    [
        StructField("icao24", StringType(), False),
        StructField("callsign", StringType(), True),
        StructField("origin_country", StringType(), True),
        StructField("time_position", TimestampType(), False),
        StructField("last_contact", TimestampType(), True),
        StructField("longitude", DoubleType(), True),
        StructField("latitude", DoubleType(), True),
        StructField("baro_altitude", DoubleType(), True),
        StructField("on_ground", BooleanType(), True),
        StructField("velocity", DoubleType(), True),
        StructField("true_track", DoubleType(), True),
        StructField("vertical_rate", DoubleType(), True),
        StructField("geo_altitude", DoubleType(), True),
        StructField("squawk", StringType(), True),
        StructField("spi", BooleanType(), True),
        StructField("position_source", LongType(), True),
        StructField("ingest_ts", TimestampType(), False),
    ]
)
SILVER_COLUMNS: list[str] = SILVER_SCHEMA.fieldNames()

# Columns of the anomaly feed, in output order.
ANOMALY_COLUMNS: list[str] = [
    "icao24",
    "callsign",
    "origin_country",
    "time_position",
    "longitude",
    "latitude",
    "baro_altitude",
    "velocity",
    "vertical_rate",
    "ingest_ts",
]

EXPECTATION_TYPE = ArrayType(
    StructType(
        [
            StructField("name", StringType()),
            StructField("dataset", StringType()),
            StructField("passed_records", LongType()),
            StructField("failed_records", LongType()),
        ]
    )
)

EVENT_LOG_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("event_type", StringType()),
        StructField("timestamp", TimestampType()),
        StructField(
            "origin",
            StructType(
                [
                    StructField("update_id", StringType()),
                    StructField("pipeline_id", StringType()),
                    StructField("flow_name", StringType()),
                ]
            ),
        ),
        StructField("level", StringType()),
        StructField("message", StringType()),
        StructField("expectations", EXPECTATION_TYPE),
    ]
)

SNAPSHOT_FILE_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("landed_ts", TimestampType(), False),
        StructField("payload", StringType(), False),
    ]
)

# Validated bronze: raw bronze plus the event timestamp.
VALIDATED_BRONZE_SCHEMA = StructType(list(BRONZE_SCHEMA.fields) + [StructField("time_position_ts", TimestampType(), True)])

# Anomaly feed rows.
ANOMALY_SCHEMA = StructType([SILVER_SCHEMA[c] for c in ANOMALY_COLUMNS])

# Silver positions paired with a containing airport zone.
GEO_ENRICH_SCHEMA = StructType(
    [SILVER_SCHEMA[c] for c in ["icao24", "time_position", "ingest_ts", "latitude", "longitude"]]
    + [StructField("zone_code", StringType(), True)]
)

# Bronze rows from the streaming ingest, with the landed file and the state's position in it.
INGESTED_SCHEMA = StructType(
    list(BRONZE_SCHEMA.fields) + [StructField("file_name", StringType(), True), StructField("state_index", LongType(), True)]
)

# Quarantined bronze rows: raw bronze plus the names of the rules each row breaks.
QUARANTINE_SCHEMA = StructType(list(BRONZE_SCHEMA.fields) + [StructField("failed_rules", ArrayType(StringType()), True)])
