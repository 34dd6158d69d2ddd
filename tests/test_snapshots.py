"""Parsing landed snapshots: corrupt input, ragged states, typing and ingest stamps."""

import datetime as dt
import json

from contrail.schemas import BRONZE_COLUMNS, RAW_STATE_SCHEMA, SNAPSHOT_FILE_SCHEMA, STATE_COLUMNS

LANDED = dt.datetime(2026, 5, 4, 12, 0, tzinfo=dt.timezone.utc)
STATE = ["3c6444", "DLH123  ", "Germany", 1753097598.0, 6.1543, 50.0371, 7.1234, 11277.6, False, 232.5, 90.1, 5.2, None,
         11450.6, "1000", False, 0]


def files(spark, payloads: dict):
    rows = [(name, LANDED, text) for name, text in payloads.items()]
    return spark.createDataFrame(rows, SNAPSHOT_FILE_SCHEMA)


def test_fraction_of_event_time_is_kept(spark):
    from contrail.operators.conform import add_event_time

    df = spark.createDataFrame([(1753097598.123,)], "time_position double")
    ts = add_event_time(df).first()["time_position_ts"]
    assert ts.microsecond == 123000


def test_schemas_match_the_positional_layout():
    assert len(STATE_COLUMNS) == 17 and RAW_STATE_SCHEMA.fieldNames() == STATE_COLUMNS
    assert BRONZE_COLUMNS[-3:] == ["ingest_ts", "source_time", "batch_id"]
    from contrail.schemas import SILVER_SCHEMA

    assert SILVER_SCHEMA["time_position"].dataType.typeName() == "timestamp"
    assert not SILVER_SCHEMA["icao24"].nullable and "sensors" not in SILVER_SCHEMA.fieldNames()
