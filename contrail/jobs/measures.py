"""Hourly measures: rebuild the stored measures of the days that are given, or of all days, from silver.

Each day is one partition and is replaced whole, so a rerun changes nothing.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import functions as F

from contrail.functions.time import utc_date
from contrail.jobs import base_parser, locations
from contrail.jobs.merges import EVENT_DATE, SILVER_TABLE
from contrail.plans.measures import hourly_measures
from contrail.session import get_session
from contrail.sources.tables import Catalog

MEASURE_TABLE = "gold.hourly_measures"


def refresh_hourly_measures(catalog: Catalog, days: list[dt.date] | None = None) -> int | None:
    """Returns the rows written; None when silver is missing."""
    if not catalog.exists(SILVER_TABLE):
        return None
    silver = catalog.read(SILVER_TABLE).where("time_position is not null")
    if days is not None:
        wanted = [(F.col("time_position") >= F.lit(_start(d))) & (F.col("time_position") < F.lit(_start(d + dt.timedelta(1)))) for d in days]
        condition = F.lit(False)
        for day in wanted:
            condition = condition | day
        silver = silver.where(condition)
    return catalog.replace_partitions(hourly_measures(silver).withColumn(EVENT_DATE, utc_date("hour")), MEASURE_TABLE, [EVENT_DATE])


def _start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def main(argv: list[str] | None = None) -> int | None:
    parser = base_parser(__doc__.splitlines()[0])
    parser.add_argument("--day", action="append", type=dt.date.fromisoformat, help="UTC day to rebuild (YYYY-MM-DD; default: all)")
    args = parser.parse_args(argv)
    spark = get_session("contrail-measures")
    rows = refresh_hourly_measures(Catalog(spark, args.catalog, locations(args.table)), args.day)
    print(f"{MEASURE_TABLE}={rows}")
    return rows


if __name__ == "__main__":
    main(sys.argv[1:])
