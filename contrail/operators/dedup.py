"""Duplicate removal.

``first_per_key`` keeps the first row of each key under a total order using
``row_number() = 1``. Spark plans that as a *WindowGroupLimit* on both sides of the shuffle, so
each map task already reduces every key to one candidate before anything moves: a hot key (for
example the shared ground-station address) costs one row per map task in the exchange, not all
of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.ordering import total_order

# Survivor order among bronze rows of one (icao24, time_position): source_time, last_contact,
# then the remaining silver columns in schema order, ascending with NULLs first.
SURVIVOR_ORDER: list[str] = [
    "source_time",
    "last_contact",
    "callsign",
    "origin_country",
    "longitude",
    "latitude",
    "baro_altitude",
    "on_ground",
    "velocity",
    "true_track",
    "vertical_rate",
    "geo_altitude",
    "squawk",
    "spi",
    "position_source",
    "ingest_ts",
]

STATE_KEY: list[str] = ["icao24", "time_position"]


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedup_states(bronze: DataFrame, extra_order: list[str] | None = None) -> DataFrame:
    """One validated bronze row per (icao24, time_position), chosen by ``SURVIVOR_ORDER``.

    ``batch_id`` and ``sensors`` break any remaining tie so the result never depends on
    partitioning. Idempotent.
    """
    order = list(extra_order or []) + SURVIVOR_ORDER + ["batch_id", "sensors"]
    order = [c for c in order if c in bronze.columns]
    return first_per_key(bronze, STATE_KEY, total_order(order))


def dedup_exact(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (NULL equals NULL, NaN equals NaN) to one.

    A hash aggregate with map-side combine: exact copies are merged before the shuffle.
    """
    return df.dropDuplicates()
