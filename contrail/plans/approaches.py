"""Close approaches: pairs of airborne aircraft below standard separation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.time import floor_to
from contrail.plans.flights import EARTH_KM, great_circle_km

# Two reports conflict when they are nearer than all of these (the time may be equal to it).
SECONDS, METRES, KM = 10, 300.0, 9.26

# Sides of the cells that reports are dealt to. Larger ones copy fewer reports into neighbouring
# cells, but compare more of them. The space on both sides of a border allows for rounding.
CELL_SECONDS, CELL_METRES, CELL_KM, MARGIN = 60, 900.0, 40.0, 1e-3


def airborne(silver: DataFrame) -> DataFrame:
    """Different positions in the air with a usable altitude and place, one row each."""
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & (F.abs("baro_altitude") < float("inf"))
    rows = silver.where(~F.col("on_ground") & valid)
    return rows.select("icao24", "time_position", F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).alias("at"), "baro_altitude").distinct()


def _dimensions() -> dict[str, tuple[Column, float, float]]:
    """Per dimension: the coordinate, how far a conflict reaches in it, and the side of a cell.

    Places are points in space around the earth's centre. Straight lines are shorter than the way over
    the surface, so near places are near in each coordinate, also at the poles and the 180th meridian.
    """
    lat, lon = F.radians("at.lat"), F.radians("at.lon")
    return {
        "cell_t": (F.unix_micros("time_position") / 1e6, SECONDS, CELL_SECONDS),
        "cell_h": (F.col("baro_altitude"), METRES, CELL_METRES),
        "cell_x": (EARTH_KM * F.cos(lat) * F.cos(lon), KM, CELL_KM),
        "cell_y": (EARTH_KM * F.cos(lat) * F.sin(lon), KM, CELL_KM),
        "cell_z": (EARTH_KM * F.sin(lat), KM, CELL_KM),
    }


def close_approaches(silver: DataFrame) -> DataFrame:
    """One row per pair of aircraft and UTC minute with a conflict, and their least distance in it.

    The minute is that of the earlier report. Every report lies in one cell of time, altitude and place;
    its possible partners are copied into all cells that they can reach, so each pair meets exactly
    once and busy cells stay small. Distances are tested inside the join.
    """
    rows, cells = airborne(silver), _dimensions()
    home = rows.select("*", *(F.floor(at / side).alias(name) for name, (at, _, side) in cells.items()))
    reached = rows.select(*(F.col(c).alias(f"{c}_b") for c in rows.columns), *cells_of(cells))
    for name in cells:
        reached = reached.withColumn(name, F.explode(name))
    near = (
        (F.col("icao24") < F.col("icao24_b"))
        & (F.abs(F.unix_micros("time_position") - F.unix_micros("time_position_b")) <= SECONDS * 1_000_000)
        & (F.abs(F.col("baro_altitude") - F.col("baro_altitude_b")) < METRES)
        & (great_circle_km(F.col("at"), F.col("at_b")) < KM)
    )
    same_cell = [home[name] == reached[name] for name in cells]
    met = home.join(reached, [*same_cell, near])
    minute = floor_to(F.least("time_position", "time_position_b"), 60).alias("minute")
    distance = F.min(great_circle_km(F.col("at"), F.col("at_b"))).alias("min_distance_km")
    return met.groupBy(F.col("icao24").alias("icao24_a"), F.col("icao24_b"), minute).agg(distance)


def cells_of(cells: dict[str, tuple[Column, float, float]]) -> list[Column]:
    """Per dimension the numbers of all cells that a conflict can reach into."""
    return [
        F.sequence(F.floor((at - reach - MARGIN) / side), F.floor((at + reach + MARGIN) / side)).alias(name)
        for name, (at, reach, side) in cells.items()
    ]
