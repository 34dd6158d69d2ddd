"""Training rows for anomaly models: positions with the features known before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.time import floor_to
from contrail.plans.gold import FEATURE_NAMES, flight_features, is_anomaly

WINDOW_SECONDS = 300


def features_before(features: DataFrame) -> DataFrame:
    """Per aircraft and feature window, the features of the newest earlier window (``known``), however old.

    Windows are ordered within each day, and days by their last window, so that no task sorts the
    whole history of an address that many transmitters share.
    """
    rows = features.select("icao24", "feature_ts", F.struct("feature_ts", *FEATURE_NAMES).alias("own"))
    rows = rows.withColumn("day", floor_to("feature_ts", 86400))
    days = rows.groupBy("icao24", "day").agg(F.max_by("own", "feature_ts").alias("newest"))
    days = days.select("icao24", "day", F.lag("newest").over(Window.partitionBy("icao24").orderBy("day")).alias("day_before"))
    earlier = F.lag("own").over(Window.partitionBy("icao24", "day").orderBy("feature_ts"))
    rows = rows.withColumn("earlier", earlier).join(days, ["icao24", "day"])
    return rows.select("icao24", F.col("feature_ts").alias("window_ts"), F.coalesce("earlier", "day_before").alias("known"))


def anomaly_training_rows(silver: DataFrame) -> DataFrame:
    """One row per aircraft and position time: whether any of its reports is an anomaly, and the features
    of the aircraft's newest five-minute window that had ended by then (NULL if none).

    A position's own window always holds a report, so the newest ended window is the one before it.
    """
    silver = silver.where("time_position is not null")
    labels = silver.groupBy("icao24", "time_position").agg(F.max(F.coalesce(is_anomaly(), F.lit(False))).alias("is_anomaly"))
    labels = labels.withColumn("window_ts", floor_to("time_position", WINDOW_SECONDS))
    joined = labels.join(features_before(flight_features(silver)), ["icao24", "window_ts"])
    return joined.select("icao24", "time_position", "is_anomaly", *(F.col(f"known.{c}").alias(c) for c in ["feature_ts", *FEATURE_NAMES]))
