"""One data-quality report across all layers.

Every check contributes rows of the same shape, ``(section, check_name, subject, value, ok)``,
and the parts are combined with ``unionByName``; each part is itself an aggregate, so the report
is small however large the tables are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.checks import check_freshness, check_table_schema, duplicate_keys
from contrail.plans.gold import airport_congestion
from contrail.plans.governance import dq_expectation_totals
from contrail.plans.silver import expectation_metrics
from contrail.schemas import SILVER_SCHEMA

COLUMNS = ["section", "check_name", "subject", "value", "ok"]


def _rows(df: DataFrame, section: str, check, subject, value, ok) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        F.lit(check).alias("check_name") if isinstance(check, str) else check.alias("check_name"),
        F.lit(subject).alias("subject") if isinstance(subject, str) else subject.alias("subject"),
        value.cast("double").alias("value"),
        ok.alias("ok"),
    )


def _count_check(df: DataFrame, section: str, check: str, subject: str) -> DataFrame:
    n = df.agg(F.count(F.lit(1)).alias("n"))
    return _rows(n, section, check, subject, F.col("n"), F.col("n") == 0)


def quality_scorecard(
    spark: SparkSession, raw: DataFrame, silver: DataFrame, current: DataFrame, event_log: DataFrame
) -> DataFrame:
    """Rule failures computed from bronze, rule failures published in the event log, silver
    schema, silver key uniqueness, one current-flights row per aircraft, minute alignment of the
    congestion windows and freshness of silver and gold."""
    rules = expectation_metrics(raw)
    parts = [
        _rows(rules, "rules", F.col("name"), F.col("dataset"), F.col("failed_records"), F.col("failed_records") == 0),
    ]
    published = dq_expectation_totals(event_log)
    parts.append(
        _rows(
            published,
            "published_rules",
            F.col("name"),
            F.concat_ws("/", "pipeline_id", "dataset"),
            F.col("failed_records"),
            F.coalesce(F.col("failed_records") == 0, F.lit(True)),
        )
    )
    schema = check_table_schema(spark, silver, SILVER_SCHEMA)
    parts.append(_rows(schema, "schema", F.col("column_name"), "silver.clean_states", F.col("null_count"), F.col("ok")))
    parts.append(_count_check(duplicate_keys(silver, ["icao24", "time_position"]), "keys", "silver_key_unique", "silver.clean_states"))
    parts.append(_count_check(duplicate_keys(current, ["icao24"]), "keys", "one_row_per_aircraft", "gold.current_flights"))
    start = F.unix_micros("window.start")
    windows = airport_congestion(silver).filter(
        (start % 60_000_000 != 0) | (F.unix_micros("window.end") - start != 60_000_000)
    )
    parts.append(_count_check(windows, "windows", "minute_aligned", "gold.airport_congestion"))
    fresh = check_freshness(raw, {"silver.clean_states": silver, "gold.current_flights": current})
    parts.append(_rows(fresh, "freshness", "lag_seconds", F.col("table_name"), F.col("lag_seconds"), F.col("is_fresh")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*COLUMNS)
