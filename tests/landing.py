"""Helpers that land small tables as one Parquet file per micro-batch, in order."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from contrail.schemas import BRONZE_SCHEMA, SILVER_SCHEMA

T0 = 1_800_000_000.0


def state(icao24, t, batch, **overrides) -> dict:
    """One made-up bronze row; ``batch`` is the ingest batch (epoch seconds)."""
    row = {
        "icao24": icao24,
        "callsign": "TST001  ",
        "origin_country": "Testland",
        "time_position": t,
        "last_contact": None if t is None else t + 1,
        "longitude": 10.0,
        "latitude": 20.0,
        "baro_altitude": 1000.0,
        "on_ground": False,
        "velocity": 200.0,
        "true_track": 90.0,
        "vertical_rate": 0.0,
        "sensors": None,
        "geo_altitude": 1050.0,
        "squawk": "0700",
        "spi": False,
        "position_source": 0,
        "ingest_ts": dt.datetime.fromtimestamp(batch, dt.timezone.utc),
        "source_time": int(batch) - 1,
        "batch_id": int(batch),
    }
    row.update(overrides)
    return row


def _arrow_schema(spark_schema) -> pa.Schema:
    m = {
        "string": pa.string(),
        "double": pa.float64(),
        "boolean": pa.bool_(),
        "bigint": pa.int64(),
        "timestamp": pa.timestamp("us", tz="UTC"),
        "array<double>": pa.list_(pa.float64()),
    }
    return pa.schema([(f.name, m[f.dataType.simpleString()]) for f in spark_schema.fields])


def land(folder: str, batches: list[list[dict]], schema=BRONZE_SCHEMA, start: int = 0) -> None:
    """Write each batch as its own file with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    arrow = _arrow_schema(schema)
    for i, rows in enumerate(batches, start=start):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=arrow), path)
        stamp = 1_700_000_000 + i * 10
        os.utime(path, (stamp, stamp))


def silver_row(icao24, t, ingest, **overrides) -> dict:
    """One made-up silver row at epoch ``t`` ingested at epoch ``ingest``."""
    base = state(icao24, t, ingest)
    row = {k: base[k] for k in SILVER_SCHEMA.fieldNames()}
    row["time_position"] = dt.datetime.fromtimestamp(t, dt.timezone.utc)
    row["last_contact"] = dt.datetime.fromtimestamp(t + 1, dt.timezone.utc)
    row.update(overrides)
    return row
