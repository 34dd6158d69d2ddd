"""One incremental update of the whole medallion chain.

The stages run in dependency order, each as an available-now query with its own checkpoint, so
every stage reads only the rows its upstream appended since the last update:

raw bronze -> validated bronze -> silver -> {airport congestion, last seen, anomaly feed}

The three gold stages depend only on silver, so they run at the same time.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from contrail.jobs.dq_publish import EVENT_LOG_TABLE
from contrail.operators.quality import BRONZE_DATASET, SILVER_DATASET
from contrail.sources.tables import Catalog, make_folder
from contrail.streaming import jobs
from contrail.streaming.runner import read_folder, run_to_end

# Name of these updates in the event log.
PIPELINE = "medallion"


def run_update(
    spark: SparkSession, raw: str, root: str, update: int = 1, max_files_per_trigger: int | None = None
) -> list[tuple[int, str, int]]:
    """Run every stage once over what has landed; returns (update, table, rows read) per stage.

    Tables lie under ``root`` as in a ``Catalog``, so the batch jobs can read them. The rule counts of the update are added to the event log.
    """
    cat, ck, metrics = Catalog(spark, root), f"{root}/_checkpoints", f"{root}/_metrics"
    bronze, silver = cat.location(BRONZE_DATASET), cat.location(SILVER_DATASET)
    for table in (bronze, silver):  # a stage can start before its upstream has written anything
        make_folder(spark, table)

    def stage(job, source: str, table: str, **options):
        checkpoint = f"{ck}/{table}"
        return table, job(spark, source, cat.location(table), checkpoint, max_files_per_trigger=max_files_per_trigger, **options)

    report = []

    def finish(stages, flow: str | None = None) -> None:
        for table, query in stages:
            report.append((update, table, sum(run_to_end(query).values())))
            if flow:
                log_rule_counts(cat, f"{metrics}/{flow}", update, table)

    finish([stage(jobs.stream_bronze, raw, BRONZE_DATASET, metrics=metrics)], "bronze")
    finish([stage(jobs.stream_silver, bronze, SILVER_DATASET, metrics=metrics)], "silver")
    gold = {
        "gold.airport_congestion": jobs.stream_airport_congestion,
        "gold.last_seen": jobs.stream_last_seen,
        "gold.anomaly_feed": jobs.stream_anomaly_feed,
    }
    finish([stage(job, silver, table) for table, job in gold.items()])
    return report


def log_rule_counts(cat: Catalog, metrics: str, update: int, table: str) -> None:
    """Add one event with the passed and failed totals of each rule for every micro-batch that has
    none yet, also for those of an earlier update that stopped before it got here."""
    schema = StructType([*jobs.METRIC_SCHEMA.fields, StructField("epoch", LongType())])
    logged = None
    if cat.exists(EVENT_LOG_TABLE):
        own = cat.read(EVENT_LOG_TABLE).where((F.col("origin.pipeline_id") == PIPELINE) & (F.col("origin.flow_name") == table))
        logged = own.agg(F.max(F.substring_index("id", "/", -1).cast("long"))).first()[0]
    counts = read_folder(cat.spark, metrics, schema).where(F.col("epoch") > (-1 if logged is None else logged))
    totals = counts.groupBy("epoch", "name", "dataset").agg(
        F.sum("passed_records").alias("passed_records"), F.sum("failed_records").alias("failed_records")
    )
    entry = F.struct("name", "dataset", "passed_records", "failed_records")
    events = totals.groupBy("epoch").agg(F.sort_array(F.collect_list(entry)).alias("expectations"))
    origin = F.struct(F.lit(str(update)).alias("update_id"), F.lit(PIPELINE).alias("pipeline_id"), F.lit(table).alias("flow_name"))
    events = events.select(
        F.concat(F.lit(f"{table}/"), "epoch").alias("id"),
        F.lit("flow_progress").alias("event_type"),
        F.current_timestamp().alias("timestamp"),
        origin.alias("origin"),
        F.lit("INFO").alias("level"),
        F.lit(f"rule counts of {table}").alias("message"),
        "expectations",
    )
    if not events.isEmpty():
        cat.append(events, EVENT_LOG_TABLE)


def main(argv: list[str] | None = None) -> list[tuple[int, str, int]]:
    """Command line: ``python -m contrail.streaming.medallion --root WAREHOUSE --raw RAW_TABLE``.

    Runs one update (schedule it, for example every five minutes); checkpoints under
    ``WAREHOUSE/_checkpoints`` make each run pick up only what landed since the previous one.
    """
    from contrail.session import STREAMING_CONF, get_session

    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--root", required=True, help="folder holding the streamed tables and checkpoints")
    parser.add_argument("--raw", required=True, help="raw bronze table (folder of Parquet files)")
    parser.add_argument("--update", type=int, default=1, help="number reported with the rows read")
    parser.add_argument("--max-files", type=int, help="files per micro-batch, to split a large backlog")
    args = parser.parse_args(argv)
    spark = get_session("contrail-medallion", STREAMING_CONF)
    report = run_update(spark, args.raw, args.root.rstrip("/"), args.update, args.max_files)
    for update, table, rows in report:
        print(f"update={update} table={table} rows_read={rows}")
    return report


if __name__ == "__main__":
    main(sys.argv[1:])
