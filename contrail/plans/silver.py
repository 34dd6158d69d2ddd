"""Bronze validation and the batch silver build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from contrail.operators.conform import add_event_time, conform_silver
from contrail.operators.dedup import dedup_states
from contrail.operators.quality import (
    BRONZE_DATASET,
    BRONZE_RULES,
    SILVER_DATASET,
    SILVER_RULES,
    expect_or_drop,
    quarantine,
    rule_counts,
)
from contrail.schemas import BRONZE_COLUMNS


def bronze_states(raw: DataFrame) -> DataFrame:
    """Validated bronze: the 20 raw columns plus ``time_position_ts``, rows failing a bronze rule
    dropped. The rule filter is pushed into the Parquet scan."""
    return expect_or_drop(add_event_time(raw.select(*BRONZE_COLUMNS)), BRONZE_RULES)


def quarantine_bronze(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(validated bronze rows, quarantined rows with ``failed_rules``)."""
    good, bad = quarantine(raw.select(*BRONZE_COLUMNS), BRONZE_RULES)
    return add_event_time(good), bad


def dedup_bronze(raw: DataFrame) -> DataFrame:
    """Rows passing the bronze rules, one per (icao24, time_position), 20 raw columns."""
    return dedup_states(expect_or_drop(raw.select(*BRONZE_COLUMNS), BRONZE_RULES))


def silver_from_deduped(deduped: DataFrame) -> DataFrame:
    """Type the survivors and drop rows failing a silver rule.

    Dedup comes first, so an invalid survivor hides a valid twin of the same key.
    """
    return expect_or_drop(conform_silver(deduped), SILVER_RULES)


def silver_from_raw(raw: DataFrame) -> DataFrame:
    """Batch silver: bronze rules, dedup on (icao24, time_position), typing, silver rules."""
    return silver_from_deduped(dedup_bronze(raw))


def silver_rule_counts(raw: DataFrame) -> DataFrame:
    """Passed and failed counts of the silver rules over the deduplicated bronze rows."""
    return rule_counts(conform_silver(dedup_bronze(raw)), SILVER_RULES, SILVER_DATASET)


def expectation_metrics(raw: DataFrame) -> DataFrame:
    """Counts of every bronze rule over all raw rows and every silver rule over the deduplicated
    validated rows, one row per (dataset, rule)."""
    bronze = rule_counts(raw, BRONZE_RULES, BRONZE_DATASET)
    return bronze.unionByName(silver_rule_counts(raw)).select(
        "dataset", "name", "passed_records", "failed_records"
    )


def silver_failures(raw: DataFrame) -> DataFrame:
    """Per silver rule, how many deduplicated rows break it (``name, failed_records``)."""
    return silver_rule_counts(raw).select("name", "failed_records")

