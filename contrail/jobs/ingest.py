"""Batch ingest: landed snapshot files -> flattened, typed, stamped rows appended to bronze.

Corrupt payloads are written to a rejected-snapshot report instead of failing the run; payloads
with no states produce no rows. Files already listed in the ingested-file manifest are skipped, so
rerunning over the same landing folder adds nothing; the manifest is appended after the bronze
rows, so a run that dies in between ingests those files again on the next run (at least once).
The streaming ingest is the exactly-once path. The run reports how many rows it appended.
"""

from __future__ import annotations

import datetime as dt
import sys
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.time import utc_date
from contrail.jobs import base_parser, locations, parse_instant
from contrail.session import get_session
from contrail.sources.snapshots import corrupt_snapshots, read_landed_json, read_snapshot_files, snapshots_to_bronze
from contrail.sources.tables import Catalog

RAW_TABLE = "bronze.raw_states"
# Bronze is partitioned by the UTC date of ingest, so jobs over recent ingests read only those.
INGEST_DATE = "ingest_date"
REJECTED_TABLE = "bronze.rejected_snapshots"
MANIFEST_TABLE = "bronze.ingested_files"


@dataclass
class IngestReport:
    rows_written: int
    corrupt_files: int
    files_read: int = 0


def ingest_snapshot_files(catalog: Catalog, files: DataFrame, clock: dt.datetime | None = None) -> IngestReport:
    """Append every state of every valid payload in ``files`` to the bronze raw table.

    ``clock`` is the run's instant (``ingest_ts``; ``batch_id`` is its whole epoch seconds); it
    defaults to the query's current time.
    """
    # One instant for the whole run, so bronze rows and the rejected-file report agree.
    instant = clock or dt.datetime.now(dt.timezone.utc)
    clock_col = F.lit(instant).cast("timestamp")
    if catalog.exists(MANIFEST_TABLE):
        files = files.join(catalog.read(MANIFEST_TABLE).select("file_name"), "file_name", "left_anti")
    # The new files of one run feed three writes; keep them for the run (recomputed from the
    # landing folder if an executor is lost).
    files = files.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        corrupt = catalog.append(corrupt_snapshots(files).withColumn("reported_ts", clock_col), REJECTED_TABLE)
        bronze = snapshots_to_bronze(files, clock_col).withColumn(INGEST_DATE, utc_date("ingest_ts"))
        rows = catalog.append(bronze, RAW_TABLE, partition_by=[INGEST_DATE])
        read = catalog.append(files.select("file_name", "landed_ts", clock_col.alias("ingest_ts")), MANIFEST_TABLE)
    finally:
        files.unpersist()
    return IngestReport(rows_written=rows, corrupt_files=corrupt, files_read=read)


def main(argv: list[str] | None = None) -> IngestReport:
    parser = base_parser(__doc__.splitlines()[0])
    parser.add_argument("--landing", required=True, help="folder of landed *.json snapshots, or a snapshot table")
    parser.add_argument("--format", choices=["json", "table"], default="json")
    parser.add_argument("--clock", help="ISO instant of the run (default: now)")
    args = parser.parse_args(argv)
    spark = get_session("contrail-ingest")
    catalog = Catalog(spark, args.catalog, locations(args.table))
    files = read_landed_json(spark, args.landing) if args.format == "json" else read_snapshot_files(spark, args.landing)
    report = ingest_snapshot_files(catalog, files, parse_instant(args.clock))
    print(f"rows_written={report.rows_written} corrupt_files={report.corrupt_files} files_read={report.files_read}")
    return report


if __name__ == "__main__":
    main(sys.argv[1:])
