"""Gold refresh: rebuild the current-flights table (and the other gold products) from silver.

If silver is missing or empty nothing is written and the old tables stay. The run reports the
rows written per table.
"""

from __future__ import annotations

import sys

from contrail.jobs import base_parser, locations
from contrail.plans.gold import airport_congestion, anomaly_feed, current_flights
from contrail.session import get_session
from contrail.sources.tables import Catalog

SILVER_TABLE = "silver.clean_states"
CURRENT_TABLE = "gold.current_flights"
CONGESTION_TABLE = "gold.airport_congestion"
ANOMALY_TABLE = "gold.anomaly_feed"


def refresh_current_flights(catalog: Catalog) -> int | None:
    """Overwrite gold current flights with the latest silver row per aircraft.

    Returns the rows written, or None when silver is missing or empty (old table kept).
    """
    if not catalog.exists(SILVER_TABLE):
        return None
    silver = catalog.read(SILVER_TABLE)
    if silver.isEmpty():
        return None
    return catalog.overwrite(current_flights(silver), CURRENT_TABLE)


def refresh_airport_congestion(catalog: Catalog) -> int | None:
    """Overwrite the gold congestion table from silver (None when silver is missing or empty)."""
    if not catalog.exists(SILVER_TABLE):
        return None
    silver = catalog.read(SILVER_TABLE)
    if silver.isEmpty():
        return None
    return catalog.overwrite(airport_congestion(silver), CONGESTION_TABLE)


def refresh_anomaly_feed(catalog: Catalog) -> int | None:
    """Overwrite the gold anomaly table from silver (None when silver is missing or empty)."""
    if not catalog.exists(SILVER_TABLE):
        return None
    silver = catalog.read(SILVER_TABLE)
    if silver.isEmpty():
        return None
    return catalog.overwrite(anomaly_feed(silver), ANOMALY_TABLE)


def main(argv: list[str] | None = None) -> dict[str, int | None]:
    parser = base_parser(__doc__.splitlines()[0])
    parser.add_argument("--all", action="store_true", help="also rebuild congestion and anomaly tables")
    args = parser.parse_args(argv)
    spark = get_session("contrail-gold-refresh")
    catalog = Catalog(spark, args.catalog, locations(args.table))
    report = {CURRENT_TABLE: refresh_current_flights(catalog)}
    if args.all:
        report[CONGESTION_TABLE] = refresh_airport_congestion(catalog)
        report[ANOMALY_TABLE] = refresh_anomaly_feed(catalog)
    print(" ".join(f"{k}={v}" for k, v in report.items()))
    return report


if __name__ == "__main__":
    main(sys.argv[1:])
