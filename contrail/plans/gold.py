"""Gold products built from silver: latest state, congestion, anomalies, features, measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.time import hour_of, tumbling
from contrail.operators.geofence import AIRPORT_BOXES, geo_enrich, tag_geofence, zones_containing
from contrail.operators.merge import latest_per_key, upsert_latest
from contrail.schemas import ANOMALY_COLUMNS, SILVER_COLUMNS

# Anomaly thresholds: altitude in metres, velocity in m/s, vertical rate in m/s (both directions).
ANOMALY_THRESHOLDS = {"baro_altitude": 15000.0, "velocity": 400.0, "vertical_rate": 25.0}


def last_seen(silver: DataFrame) -> DataFrame:
    """Per aircraft, the newest position time and the newest ingest time, taken independently.

    A hash aggregate with map-side combine, so a hot address shuffles one row per map task.
    """
    return silver.groupBy("icao24").agg(
        F.max("time_position").alias("time_position"), F.max("ingest_ts").alias("ingest_ts")
    )


def current_flights(silver: DataFrame) -> DataFrame:
    """The whole latest silver row of each aircraft (17 columns)."""
    return latest_per_key(silver.select(*SILVER_COLUMNS), "icao24", "time_position")


def merge_current_flights(target: DataFrame, silver: DataFrame) -> DataFrame:
    """Merge the latest silver row per aircraft into the current-flights table; an older or
    equally old row never replaces a stored one."""
    return upsert_latest(target.select(*SILVER_COLUMNS), silver, "icao24", "time_position")


def geofence_positions(silver: DataFrame, boxes=AIRPORT_BOXES) -> DataFrame:
    """Silver rows labelled with the first airport box containing them; others dropped."""
    return tag_geofence(silver.select(*SILVER_COLUMNS), boxes)


def airport_congestion(silver: DataFrame, boxes=AIRPORT_BOXES, window: str = "1 minute") -> DataFrame:
    """Per airport box and tumbling minute: reports, average altitude, maximum velocity."""
    tagged = tag_geofence(silver.select("time_position", "latitude", "longitude", "baro_altitude", "velocity"), boxes)
    return tagged.groupBy(tumbling("time_position", window).alias("window"), "airport").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.avg("baro_altitude").alias("avg_altitude"),
        F.max("velocity").alias("max_velocity"),
    )


def congestion_aircraft(silver: DataFrame, boxes=AIRPORT_BOXES, window: str = "1 minute") -> DataFrame:
    """Per airport box and tumbling minute: distinct aircraft and reports."""
    tagged = tag_geofence(silver.select("icao24", "time_position", "latitude", "longitude"), boxes)
    return tagged.groupBy(tumbling("time_position", window).alias("window"), "airport").agg(
        F.count_distinct("icao24").alias("aircraft_count"),
        F.count(F.lit(1)).alias("report_count"),
    )


def is_anomaly(thresholds: dict[str, float] = ANOMALY_THRESHOLDS) -> Column:
    """Altitude, speed or climb rate strictly beyond its threshold; one true term is enough."""
    vr = thresholds["vertical_rate"]
    return (
        (F.col("baro_altitude") > thresholds["baro_altitude"])
        | (F.col("velocity") > thresholds["velocity"])
        | (F.col("vertical_rate") > vr)
        | (F.col("vertical_rate") < -vr)
    )


def anomaly_feed(silver: DataFrame, thresholds: dict[str, float] = ANOMALY_THRESHOLDS) -> DataFrame:
    """Silver reports beyond the thresholds (NaN velocity counts as above), 10 columns."""
    return silver.filter(is_anomaly(thresholds)).select(*ANOMALY_COLUMNS)


FEATURE_NAMES = ["avg_velocity", "max_velocity", "avg_altitude", "max_altitude", "avg_vertical_rate", "position_count"]


def feature_aggs() -> list[Column]:
    """The speed, altitude and climb features of a window, named as ``FEATURE_NAMES``; averages and
    maxima skip NULLs."""
    return [
        F.avg("velocity").alias("avg_velocity"),
        F.max("velocity").alias("max_velocity"),
        F.avg("baro_altitude").alias("avg_altitude"),
        F.max("baro_altitude").alias("max_altitude"),
        F.avg("vertical_rate").alias("avg_vertical_rate"),
        F.count(F.lit(1)).alias("position_count"),
    ]


def flight_features(silver: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Features per aircraft and tumbling five-minute window; ``feature_ts`` is the window start."""
    windows = silver.groupBy("icao24", tumbling("time_position", window).alias("w")).agg(*feature_aggs())
    return windows.select("icao24", F.col("w.start").alias("feature_ts"), *FEATURE_NAMES)


FEATURE_KEY = ["icao24", "feature_ts"]


def flight_measures(silver: DataFrame, by: list[str], grain: str = "hour") -> DataFrame:
    """Reporting measures per time bucket and ``by``: active flights (distinct aircraft), average
    barometric altitude and reports.

    Spark rewrites the distinct count into two aggregation levels, the first on
    (bucket, by, icao24), so a dominant group is still spread over many tasks.
    """
    bucket = hour_of("time_position") if grain == "hour" else F.date_trunc(grain, "time_position")
    # Hours come from epoch arithmetic, so they are UTC hours in any session time zone.
    return silver.groupBy(bucket.alias(grain), *by).agg(
        F.count_distinct("icao24").alias("active_flights"),
        F.avg("baro_altitude").alias("avg_altitude"),
        F.count(F.lit(1)).alias("report_count"),
    )


# Relative standard deviation of the HyperLogLog++ sketch used for approximate active flights.
APPROX_RSD = 0.02


def active_flights_approx(silver: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct aircraft per hour and origin country with a HyperLogLog++ sketch.

    Sketches merge map-side, so the shuffle carries one fixed-size sketch per group and map task
    no matter how many aircraft a group holds; ``report_count`` stays exact.
    """
    return silver.groupBy(hour_of("time_position").alias("hour"), "origin_country").agg(
        F.approx_count_distinct("icao24", rsd).cast("long").alias("approx_active_flights"),
        F.count(F.lit(1)).alias("report_count"),
    )


def zone_congestion(silver: DataFrame, zones: DataFrame, window: str = "1 minute") -> DataFrame:
    """Per airport proximity polygon and tumbling minute: reports, distinct aircraft, average
    altitude. A row counts for every zone containing it."""
    pts = silver.select("icao24", "time_position", "latitude", "longitude", "baro_altitude")
    z = zones_containing(pts, zones)
    return z.groupBy(tumbling("time_position", window).alias("window"), "zone_code").agg(
        F.count(F.lit(1)).alias("report_count"),
        F.count_distinct("icao24").alias("aircraft_count"),
        F.avg("baro_altitude").alias("avg_altitude"),
    )


__all__ = [
    "airport_congestion",
    "anomaly_feed",
    "active_flights_approx",
    "congestion_aircraft",
    "current_flights",
    "flight_features",
    "flight_measures",
    "geo_enrich",
    "geofence_positions",
    "last_seen",
    "merge_current_flights",
    "zone_congestion",
]
