"""The whole schedule in one run: from landed snapshot files to current flights, features and quality.

Each step reads what the one before has stored and takes only what is new: ingest appends the states of
new files to bronze, the medallion update carries them through validated bronze and silver to the
congestion and anomaly tables and logs its rule counts, new silver rows refresh current flights and
features, the logged counts are published, and all tables are registered with comments and properties.
A run that finds no new files leaves every table as it was; a run that stopped half way is made up for
by the next.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.jobs import base_parser, locations, parse_instant
from contrail.jobs.dq_publish import RESULTS_TABLE, publish_quality
from contrail.jobs.gold_refresh import CURRENT_TABLE
from contrail.jobs.ingest import RAW_TABLE, ingest_snapshot_files
from contrail.jobs.ml_features import FEATURE_TABLE
from contrail.operators.quality import BRONZE_DATASET, SILVER_DATASET
from contrail.session import STREAMING_CONF, get_session
from contrail.sources.described import register_tables
from contrail.sources.snapshots import read_landed_json
from contrail.sources.tables import Catalog
from contrail.streaming import jobs
from contrail.streaming.medallion import run_update
from contrail.streaming.runner import run_to_end

REPORTED_TABLES = [RAW_TABLE, BRONZE_DATASET, SILVER_DATASET, CURRENT_TABLE, FEATURE_TABLE]


def run_workflow(
    catalog: Catalog, files: DataFrame, catalog_name: str, clock: dt.datetime | None = None, update: int = 1, database_prefix: str = ""
) -> list[str]:
    """Run every step over the landed ``files``; returns the names of the registered tables.

    Nothing happens before the first state lands. ``clock`` stamps the new bronze rows and published results, ``update`` numbers the run in the event log.
    """
    spark = catalog.spark
    ingest_snapshot_files(catalog, files, clock)
    if not catalog.exists(RAW_TABLE):
        return []  # nothing has ever landed
    run_update(spark, catalog.location(RAW_TABLE), catalog.root, update)
    run_to_end(jobs.stream_refreshes(spark, catalog, f"{catalog.root}/_checkpoints/refreshes"))
    publish_quality(catalog, catalog_name, clock)
    return register_tables(catalog, database_prefix)


def table_report(catalog: Catalog) -> DataFrame:
    """Per table of the workflow: its rows, and the published failures of its rules (NULL if it has none)."""
    counts = [
        (catalog.read(t).agg(F.count("*").alias("row_count")) if catalog.exists(t) else catalog.spark.sql("select 0L as row_count")).withColumn(
            "table_name", F.lit(t)
        )
        for t in REPORTED_TABLES
    ]
    report = counts[0]
    for one in counts[1:]:
        report = report.unionByName(one)
    if not catalog.exists(RESULTS_TABLE):
        return report.select("table_name", "row_count", F.lit(None).cast("long").alias("failed_records"))
    rules = catalog.read(RESULTS_TABLE).select(F.inline("expectations"))
    failed = rules.groupBy(F.col("dataset").alias("table_name")).agg(F.sum("failed_records").alias("failed_records"))
    return report.join(failed, "table_name", "left").select("table_name", "row_count", "failed_records")


def main(argv: list[str] | None = None) -> list[str]:
    parser = base_parser(__doc__.splitlines()[0])
    parser.add_argument("--landing", required=True, help="folder of landed *.json snapshots")
    parser.add_argument("--catalog-name", help="catalog name stamped on published rows (default: --catalog)")
    parser.add_argument("--clock", help="ISO instant of the run (default: now)")
    parser.add_argument("--update", type=int, default=1, help="number of the run in the event log")
    parser.add_argument("--database-prefix", default="", help="put before each layer's name in Spark's catalog")
    args = parser.parse_args(argv)
    spark = get_session("contrail-workflow", STREAMING_CONF)
    catalog = Catalog(spark, args.catalog, locations(args.table))
    files = read_landed_json(spark, args.landing)
    names = run_workflow(catalog, files, args.catalog_name or args.catalog, parse_instant(args.clock), args.update, args.database_prefix)
    for row in table_report(catalog).collect():
        print(f"table={row.table_name} rows={row.row_count} failed={row.failed_records}")
    return names


if __name__ == "__main__":
    main(sys.argv[1:])
