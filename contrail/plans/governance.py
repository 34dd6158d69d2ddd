"""Publishing data-quality results for dashboards and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

# Layer names of the row-count fallback, and the table each counts.
LAYER_TABLES: list[str] = ["bronze.raw_states", "silver.clean_states", "gold.current_flights"]


def _instant(as_of: dt.datetime | None):
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def dq_publish_events(event_log: DataFrame, catalog: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Completed flow events that carry expectation counts, stamped with the run instant and the
    catalog name. The filter and the nested ``origin`` fields are pushed into the scan."""
    kept = event_log.filter((F.col("event_type") == "flow_progress") & F.col("expectations").isNotNull())
    return kept.select(
        F.col("origin.update_id").alias("update_id"),
        F.col("origin.pipeline_id").alias("pipeline_id"),
        F.col("timestamp").alias("event_ts"),
        "expectations",
        _instant(as_of).alias("published_ts"),
        F.lit(catalog).alias("catalog"),
    )


def dq_expectation_totals(event_log: DataFrame) -> DataFrame:
    """Passed and failed totals per (pipeline, dataset, rule) over every published expectation."""
    kept = event_log.filter((F.col("event_type") == "flow_progress") & F.col("expectations").isNotNull())
    entries = kept.select(F.col("origin.pipeline_id").alias("pipeline_id"), F.explode("expectations").alias("e"))
    return entries.groupBy("pipeline_id", F.col("e.dataset").alias("dataset"), F.col("e.name").alias("name")).agg(
        F.sum("e.passed_records").cast("long").alias("passed_records"),
        F.sum("e.failed_records").cast("long").alias("failed_records"),
        F.count(F.lit(1)).alias("event_count"),
    )


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException as exc:
        condition = exc.getCondition() if hasattr(exc, "getCondition") else exc.getErrorClass()
        if condition == "PATH_NOT_FOUND":
            return None
        raise


def layer_row_counts(spark: SparkSession, locations: dict[str, str], as_of: dt.datetime | None = None) -> DataFrame:
    """``(layer, row_count, published_ts)`` for each named table; -1 when a table does not exist.

    Each existing table contributes a one-row aggregate (Parquet answers ``count`` from footers);
    the rows are combined with ``unionByName`` so all counts run as one job.
    """
    parts = []
    for layer, path in locations.items():
        df = _read_if_exists(spark, path)
        if df is None:
            part = spark.range(1).select(F.lit(layer).alias("layer"), F.lit(-1).cast("long").alias("row_count"))
        else:
            part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(layer).alias("layer"), "row_count")
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("layer", "row_count", _instant(as_of).alias("published_ts"))
