"""Named data-quality rules ("expectations") and what to do with rows that break them.

A rule is a name and a SQL predicate. A row passes a rule only when the predicate is TRUE; NULL
counts as a failure. Rules are evaluated as native expressions, so counting and filtering happen in
the same scan and the filter can be pushed towards the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, str]

# Bronze rules: name -> SQL predicate.
BRONZE_RULES: dict[str, str] = {
    "icao24_not_null": "icao24 IS NOT NULL",
    "time_position_positive": "time_position > 0",
    "origin_country_not_null": "origin_country IS NOT NULL",
}

# Silver rules: name -> SQL predicate.
SILVER_RULES: dict[str, str] = {
    "longitude_range": "longitude BETWEEN -180 AND 180",
    "latitude_range": "latitude BETWEEN -90 AND 90",
    "altitude_floor": "baro_altitude >= -1000 OR baro_altitude IS NULL",
    "velocity_nonneg": "velocity >= 0 OR velocity IS NULL",
}

# Dataset names under which rule counts are published.
BRONZE_DATASET = "bronze.dlt_bronze_states"
SILVER_DATASET = "silver.clean_states"


class QualityViolation(Exception):
    """Raised by a fail-on-violation update; ``failed`` maps rule name to failing row count."""

    def __init__(self, failed: dict[str, int]):
        self.failed = failed
        broken = ", ".join(f"{k}={v}" for k, v in failed.items() if v)
        super().__init__(f"quality rules failed: {broken}")


def passes(predicate: str) -> Column:
    """TRUE only when the rule holds; NULL becomes FALSE."""
    return F.coalesce(F.expr(predicate), F.lit(False))


def passes_all(rules: Rules) -> Column:
    cond = F.lit(True)
    for predicate in rules.values():
        cond = cond & passes(predicate)
    return cond


def expect_or_drop(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep the rows that pass every rule."""
    return df.filter(passes_all(rules))


def expect_or_fail(df: DataFrame, rules: Rules, dataset: str = "") -> DataFrame:
    """Pass rows through, failing the job as soon as a row breaks a rule.

    The check is a ``raise_error`` inside the filter condition, so it runs on executors while the
    data flows (no extra pass, works on streams) and Catalyst cannot prune it away: every row's
    condition must be evaluated to decide whether it is kept.
    """
    message = F.concat(
        F.lit(f"quality rule failed{' in ' + dataset if dataset else ''}: "),
        F.concat_ws(", ", failed_rules(rules)),
    )
    return df.filter(F.when(passes_all(rules), F.lit(True)).otherwise(F.raise_error(message)))


def failed_rules(rules: Rules) -> Column:
    """``array<string>`` of the names of the rules a row breaks, in rule order."""
    return F.array_compact(
        F.array(*[F.when(~passes(p), F.lit(name)) for name, p in rules.items()])
    )


def quarantine(df: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Split into (passing rows, failing rows with ``failed_rules``).

    Together the two outputs hold every input row exactly once.
    """
    good = df.filter(passes_all(rules))
    bad = df.filter(~passes_all(rules)).withColumn("failed_rules", failed_rules(rules))
    return good, bad


def rule_count_columns(rules: Rules, where: Column | None = None) -> list[Column]:
    """Aggregate columns ``p<i>``/``f<i>``: rows passing and failing rule ``i``.

    With ``where``, only rows where it is TRUE are counted.
    """
    cols = []
    for i, predicate in enumerate(rules.values()):
        ok = passes(predicate)
        scope = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
        cols.append(F.count_if(scope & ok).alias(f"p{i}"))
        cols.append(F.count_if(scope & ~ok).alias(f"f{i}"))
    return cols


def stack_rule_counts(wide: DataFrame, rules: Rules, dataset: str, by: list[str], prefix: str = "") -> DataFrame:
    """Turn ``p<i>``/``f<i>`` columns into one row per rule: (by..., dataset, name, passed, failed)."""
    names = list(rules)
    stack_args = ", ".join(f"'{n}', {prefix}p{i}, {prefix}f{i}" for i, n in enumerate(names))
    return wide.select(
        *by,
        F.lit(dataset).alias("dataset"),
        F.expr(f"stack({len(names)}, {stack_args}) AS (name, passed_records, failed_records)"),
    )


def rule_counts(df: DataFrame, rules: Rules, dataset: str, by: list[str] | None = None) -> DataFrame:
    """Passed and failed counts of each rule, one row per (``by``..., rule).

    One aggregation computes every count (map-side partial aggregation, then one small shuffle);
    the per-rule columns are then turned into rows with ``stack``.
    """
    by = by or []
    aggs = rule_count_columns(rules)
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return stack_rule_counts(wide, rules, dataset, by)


def rule_failures_by_batch(raw: DataFrame, rules: Rules = BRONZE_RULES) -> DataFrame:
    """Per ``batch_id``: rows, rows failing each bronze rule, rows passing all of them."""
    return raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(~passes(rules["icao24_not_null"])).alias("icao24_failed"),
        F.count_if(~passes(rules["time_position_positive"])).alias("time_position_failed"),
        F.count_if(~passes(rules["origin_country_not_null"])).alias("origin_country_failed"),
        F.count_if(passes_all(rules)).alias("passed_count"),
    )
