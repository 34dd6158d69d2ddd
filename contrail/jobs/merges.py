"""Key merges into stored tables: silver by (icao24, time_position), current flights by aircraft.

Parquet cannot overwrite a table that the same plan is reading, and replacing a folder is not
atomic. Each merge therefore first writes its rows to a folder of its own next to the table, named
after the state of the table that it was made for. A merge that was cut off is finished at the start
of the next, unless the table has been written since; then its rows are out of date and stay unused.
A merge whose table changes under it fails with ``MergeConflict`` and can be run again.

Silver grows with the feed, so it is partitioned by event date and a merge rewrites only the
dates its source rows fall on (dynamic partition overwrite); everything else is left untouched.
Current flights holds one row per aircraft and is replaced whole.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.time import epoch_to_timestamp, utc_date
from contrail.jobs import base_parser, locations
from contrail.operators.dedup import STATE_KEY
from contrail.operators.merge import upsert_by_key
from contrail.operators.quality import BRONZE_RULES, expect_or_drop
from contrail.plans.gold import merge_current_flights
from contrail.plans.silver import silver_from_raw
from contrail.schemas import SILVER_COLUMNS
from contrail.session import get_session
from contrail.sources.tables import Catalog, is_complete, remove_own, subfolders, written_at

EVENT_DATE = "event_date"

RAW_TABLE = "bronze.raw_states"
SILVER_TABLE = "silver.clean_states"
CURRENT_TABLE = "gold.current_flights"


class MergeConflict(RuntimeError):
    """Another job has written the table while rows were being merged into it."""


def _staging(catalog: Catalog, name: str) -> str:
    parent, table = catalog.location(name).rstrip("/").rsplit("/", 1)
    return f"{parent}/_{table}_merging"


def table_state(catalog: Catalog, name: str) -> int:
    """Changes with every finished write to the table; 0 while it is missing or incomplete."""
    return written_at(catalog.spark, catalog.location(name)) or 0


def _expect_state(catalog: Catalog, name: str, state: int) -> None:
    if table_state(catalog, name) != state:
        raise MergeConflict(f"{name} was written during a merge; run the merge again")


def _put_in_place(catalog: Catalog, name: str, staged: str, partition_by: list[str] | None) -> int:
    rows = catalog.spark.read.parquet(staged)
    return catalog.replace_partitions(rows, name, partition_by) if partition_by else catalog.overwrite(rows, name)


def finish_merges(catalog: Catalog, name: str, partition_by: list[str] | None = None) -> None:
    """Put the rows of a cut-off merge in place if the table is as that merge found it, or was left
    incomplete. Rows staged for any other state are stale and ignored."""
    folder, state = _staging(catalog, name), table_state(catalog, name)
    runs = [(int(r.split("-")[0]), f"{folder}/{r}") for r in subfolders(catalog.spark, folder)]
    usable = [(s, path) for s, path in runs if state in (0, s) and is_complete(catalog.spark, path)]
    if usable:
        _put_in_place(catalog, name, max(usable)[1], partition_by)


def replace_with(catalog: Catalog, name: str, df: DataFrame, state: int, partition_by: list[str] | None = None) -> int:
    """Replace table ``name`` (or the partitions ``df`` holds rows for) even when ``df`` reads it.

    ``state`` is the table's state when the merge began to read it.
    """
    staged = f"{_staging(catalog, name)}/{state}-{uuid.uuid4().hex}"
    df.write.parquet(staged)
    _expect_state(catalog, name, state)
    written = _put_in_place(catalog, name, staged, partition_by)
    remove_own(catalog.spark, staged)
    return written


def _in_dates(dates: list) -> F.Column:
    cond = F.col(EVENT_DATE).isin([d for d in dates if d is not None])
    if None in dates:
        cond = cond | F.col(EVENT_DATE).isNull()
    return cond


def merge_by_date_at(spark, path: str, source: DataFrame, keys: list[str], ts: str) -> int:
    """Merge key-unique ``source`` rows into the Parquet table at ``path`` (partitioned by the
    date of ``ts``); returns the rows written.

    Most merged rows are new keys. Only the keys of the touched dates are read from the target
    (two columns, partition-pruned) to find the source rows that replace existing rows; the dates
    holding such rows are rewritten (dynamic partition overwrite of the merged rows), and the
    source rows of every other date are appended without touching what is stored. The source is
    materialised once; the touched and replaced dates are short lists (one entry per day). Rows
    without an event time have no key to merge by and are left out.
    """
    catalog = Catalog(spark, path, {"t.t": path})
    src = source.filter(F.col(ts).isNotNull()).withColumn(EVENT_DATE, utc_date(ts)).checkpoint(eager=True)
    dates = [r[0] for r in src.select(EVENT_DATE).distinct().collect()]
    if not dates:
        return 0
    finish_merges(catalog, "t.t", [EVENT_DATE])
    state = table_state(catalog, "t.t")
    if not catalog.exists("t.t"):
        return catalog.replace_partitions(src, "t.t", [EVENT_DATE])
    stored_keys = catalog.read("t.t").filter(_in_dates(dates)).select(*keys, EVENT_DATE)
    replacing = src.select(*keys, EVENT_DATE).join(stored_keys, keys + [EVENT_DATE], "left_semi")
    changed = [r[0] for r in replacing.select(EVENT_DATE).distinct().collect()]
    written = 0
    if changed:
        target = catalog.read("t.t").filter(_in_dates(changed)).select(*src.columns)
        merged = upsert_by_key(target, src.filter(_in_dates(changed)), keys)
        written += replace_with(catalog, "t.t", merged, state, [EVENT_DATE])
        state = table_state(catalog, "t.t")
    inserts = src.filter(~F.coalesce(_in_dates(changed), F.lit(False))) if changed else src
    _expect_state(catalog, "t.t", state)
    written += catalog.append(inserts, "t.t", partition_by=[EVENT_DATE])
    return written


def merge_by_date(catalog: Catalog, name: str, source: DataFrame, keys: list[str], ts: str) -> int:
    """``merge_by_date_at`` for catalog table ``name``."""
    return merge_by_date_at(catalog.spark, catalog.location(name), source, keys, ts)


# Column that a per-aircraft table is partitioned by, and the number of its parts.
PART, PARTS = "part", 32


def merge_by_aircraft_at(spark, path: str, updates: DataFrame, merge, initial: DataFrame | None = None, parts: int = PARTS) -> int:
    """Make ``merge(stored, updates)`` the contents of the per-aircraft table at ``path``; returns the
    rows written.

    The table is split by a hash of ``icao24``, and only the parts that hold an updated aircraft are read
    and rewritten. ``initial`` seeds a new table; its columns, or else those of ``updates``, are the
    table's. ``parts`` must stay the same for the life of a table.
    """
    catalog = Catalog(spark, path, {"t.t": path})
    part = F.pmod(F.xxhash64("icao24"), F.lit(parts)).cast("int")
    finish_merges(catalog, "t.t", [PART])
    if initial is not None and not table_state(catalog, "t.t"):
        catalog.replace_partitions(initial.withColumn(PART, part).repartition(PART), "t.t", [PART])
    state, columns = table_state(catalog, "t.t"), updates.columns
    touched = [r[0] for r in updates.select(part).distinct().collect()]
    if not touched:
        return 0
    stored = updates.limit(0)
    if catalog.exists("t.t"):
        stored = catalog.read("t.t").where(F.col(PART).isin(touched)).select(*columns)
    merged = merge(stored, updates).withColumn(PART, part).repartition(PART)
    return replace_with(catalog, "t.t", merged, state, [PART])


def upsert_silver(catalog: Catalog, source: DataFrame) -> int:
    """Merge key-unique silver rows into the silver table; replaying the same rows is a no-op."""
    return merge_by_date(catalog, SILVER_TABLE, source.select(*SILVER_COLUMNS), STATE_KEY, "time_position")


def write_silver_partitioned(catalog: Catalog, silver: DataFrame) -> int:
    """Replace the silver table with ``silver``, partitioned by event date."""
    df = silver.select(*SILVER_COLUMNS).withColumn(EVENT_DATE, utc_date("time_position"))
    return catalog.overwrite(df, SILVER_TABLE, partition_by=[EVENT_DATE])


def upsert_silver_from_bronze(catalog: Catalog, raw: DataFrame, since: str | None = None) -> int:
    """Build silver from ``raw`` bronze rows and merge it into the silver table.

    With ``since`` (an ISO date), only positions reported on or after that UTC date are merged. An
    earlier report of the same position still comes first, as in a full merge. It can't be older than
    the position itself, so bronze is read from the day before the oldest of these positions on; a
    table partitioned by ``ingest_date`` skips all earlier partitions.
    """
    if since:
        column = F.col("ingest_date") if "ingest_date" in raw.columns else utc_date("ingest_ts")
        recent = expect_or_drop(raw.filter(column >= F.lit(since).cast("date")), BRONZE_RULES)
        oldest = recent.agg(F.date_sub(F.min(utc_date(epoch_to_timestamp("time_position"))), 1)).first()[0]
        raw = raw.filter(column >= F.lit(oldest).cast("date")).join(recent.select(*STATE_KEY), STATE_KEY, "left_semi")
    return upsert_silver(catalog, silver_from_raw(raw))


def upsert_current_flights(catalog: Catalog, silver: DataFrame) -> int:
    """Merge the latest silver row per aircraft into current flights; never older over newer."""
    finish_merges(catalog, CURRENT_TABLE)
    state = table_state(catalog, CURRENT_TABLE)
    if not catalog.exists(CURRENT_TABLE):
        target = silver.sparkSession.createDataFrame([], silver.select(*SILVER_COLUMNS).schema)
    else:
        target = catalog.read(CURRENT_TABLE)
    return replace_with(catalog, CURRENT_TABLE, merge_current_flights(target, silver), state)


def main(argv: list[str] | None = None) -> dict[str, int]:
    parser = base_parser(__doc__.splitlines()[0])
    parser.add_argument("--silver", action="store_true", help="merge silver built from bronze into silver")
    parser.add_argument("--current-flights", action="store_true", help="merge silver into current flights")
    parser.add_argument("--since", help="merge only bronze ingested on or after this UTC date (YYYY-MM-DD)")
    args = parser.parse_args(argv)
    spark = get_session("contrail-merge")
    catalog = Catalog(spark, args.catalog, locations(args.table))
    report = {}
    if args.silver:
        report[SILVER_TABLE] = upsert_silver_from_bronze(catalog, catalog.read(RAW_TABLE), args.since)
    if args.current_flights:
        report[CURRENT_TABLE] = upsert_current_flights(catalog, catalog.read(SILVER_TABLE))
    print(" ".join(f"{k}={v}" for k, v in report.items()))
    return report


if __name__ == "__main__":
    main(sys.argv[1:])
