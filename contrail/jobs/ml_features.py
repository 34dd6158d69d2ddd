"""Feature refresh: five-minute per-aircraft features from silver, upserted into the feature
table on (icao24, feature_ts) so that a rerun replaces rows instead of adding copies. The feature
table is partitioned by the date of ``feature_ts``; only the dates present are rewritten."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.time import floor_to
from contrail.jobs import base_parser, locations
from contrail.jobs.merges import merge_by_date
from contrail.plans.gold import FEATURE_KEY, flight_features
from contrail.session import get_session
from contrail.sources.tables import Catalog

SILVER_TABLE = "silver.clean_states"
FEATURE_TABLE = "ml_features.flight_features"


def refresh_flight_features(catalog: Catalog) -> int | None:
    """Upsert features computed from all of silver; None when silver is missing."""
    if not catalog.exists(SILVER_TABLE):
        return None
    features = flight_features(catalog.read(SILVER_TABLE))
    return merge_by_date(catalog, FEATURE_TABLE, features, FEATURE_KEY, "feature_ts")


def refresh_changed_features(catalog: Catalog, changed: DataFrame) -> int:
    """Upsert the features of the aircraft windows that ``changed`` silver rows fall in.

    They are computed from all stored rows of those windows; older silver is skipped by its time.
    """
    window = floor_to("time_position", 300)
    touched = changed.select("icao24", window.alias("feature_ts")).where("feature_ts is not null").distinct()
    oldest = touched.agg(F.min("feature_ts")).first()[0]
    if oldest is None:
        return 0
    silver = catalog.read(SILVER_TABLE).where(F.col("time_position") >= F.lit(oldest))
    rows = silver.withColumn("feature_ts", window).join(touched, FEATURE_KEY, "left_semi")
    return merge_by_date(catalog, FEATURE_TABLE, flight_features(rows), FEATURE_KEY, "feature_ts")


def main(argv: list[str] | None = None) -> int | None:
    args = base_parser(__doc__.splitlines()[0]).parse_args(argv)
    spark = get_session("contrail-ml-features")
    rows = refresh_flight_features(Catalog(spark, args.catalog, locations(args.table)))
    print(f"{FEATURE_TABLE}={rows}")
    return rows


if __name__ == "__main__":
    main(sys.argv[1:])
