"""Reporting measures stored by the hour, and totals by any dimensions taken from them.

Distinct aircraft can't be added up over hours, so each stored row keeps a sketch of its aircraft.
Sketches merge, and an aircraft seen in several rows counts once in their total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.time import floor_to, hour_of

# 2**12 registers: a relative standard error of 1.6 percent. Sketches of few aircraft are small and exact.
SKETCH_BITS = 12

DIMENSIONS = ["day", "origin_country", "callsign"]


def hourly_measures(silver: DataFrame) -> DataFrame:
    """Per UTC hour, origin country and callsign: a sketch of the aircraft, and sums that can be added."""
    return silver.groupBy(hour_of("time_position").alias("hour"), "origin_country", "callsign").agg(
        F.hll_sketch_agg("icao24", F.lit(SKETCH_BITS)).alias("aircraft"),
        F.sum("baro_altitude").alias("altitude_sum"),
        F.count("baro_altitude").alias("altitude_count"),
        F.count(F.lit(1)).alias("report_count"),
    )


def measure_totals(measures: DataFrame) -> DataFrame:
    """Totals for every subset of day, origin country and callsign, from ``hourly_measures`` alone.

    ``dims`` names the subset; columns outside it are NULL. Active flights are estimates, the rest is exact.
    """
    totals = measures.withColumn("day", floor_to("hour", 86400)).cube(*DIMENSIONS).agg(
        F.concat_ws(",", *(F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS)).alias("dims"),
        F.hll_sketch_estimate(F.hll_union_agg("aircraft")).alias("approx_active_flights"),
        (F.sum("altitude_sum") / F.nullif(F.sum("altitude_count"), F.lit(0))).alias("avg_altitude"),
        F.sum("report_count").alias("report_count"),
    )
    return totals.select("dims", *DIMENSIONS, "approx_active_flights", "avg_altitude", "report_count")
