"""Table checks: schema, key uniqueness, freshness, lookup-list validation and a combined scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.operators.joins import bounded_broadcast
from contrail.schemas import SILVER_SCHEMA

# Upper bound on lookup lists (for example valid countries) that are broadcast to every task.
MAX_BROADCAST_REFERENCE_ROWS = 1_000_000

# A gold table may lag its newest source snapshot by at most this many seconds.
FRESHNESS_SLA_SECONDS = 900.0


def check_table_schema(spark: SparkSession, df: DataFrame, declared: StructType = SILVER_SCHEMA) -> DataFrame:
    """One row per declared column plus one per extra column: expected and actual type (lower
    case), NULLs present, and whether the column is as declared.

    All NULL counts come from a single aggregation over the table.
    """
    actual = {f.name: f.dataType.simpleString().lower() for f in df.schema.fields}
    present = [f.name for f in df.schema.fields]
    expected = {f.name: (f.dataType.simpleString().lower(), not f.nullable) for f in declared.fields}
    names = [f.name for f in declared.fields] + [n for n in present if n not in expected]
    meta = spark.createDataFrame(
        [
            (
                i,
                n,
                expected[n][0] if n in expected else None,
                actual.get(n),
                expected[n][1] if n in expected else False,
            )
            for i, n in enumerate(names)
        ],
        "pos int, column_name string, expected_type string, actual_type string, not_null boolean",
    )
    if present:
        counts = df.agg(*[F.count_if(F.col(f"`{n}`").isNull()).alias(f"c{i}") for i, n in enumerate(present)])
        stack_args = ", ".join(f"'{n}', c{i}" for i, n in enumerate(present))
        nulls = counts.select(F.expr(f"stack({len(present)}, {stack_args}) AS (column_name, null_count)"))
        meta = meta.join(F.broadcast(nulls), "column_name", "left")
    else:
        meta = meta.withColumn("null_count", F.lit(None).cast("long"))
    ok = (
        F.col("expected_type").isNotNull()
        & F.col("actual_type").isNotNull()
        & (F.col("expected_type") == F.col("actual_type"))
        & (~F.col("not_null") | (F.col("null_count") == 0))
    )
    return meta.orderBy("pos").select(
        "column_name", "expected_type", "actual_type", F.col("null_count").cast("long"), F.coalesce(ok, F.lit(False)).alias("ok")
    )


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by two or more rows, with ``row_count``; NULL is one value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)


def check_freshness(
    raw: DataFrame,
    tables: dict[str, DataFrame],
    ts: str = "time_position",
    sla_seconds: float = FRESHNESS_SLA_SECONDS,
) -> DataFrame:
    """Per table: newest event time, the newest source snapshot (``as_of``), the lag in seconds
    and whether it is within the SLA. Each input is reduced to one row before anything is combined.
    """
    src = raw.agg(F.max("source_time").alias("_m")).select(
        F.lit(None).cast("string").alias("table_name"), F.timestamp_seconds("_m").alias("ts")
    )
    parts = [src]
    for name, df in tables.items():
        parts.append(df.agg(F.max(ts).alias("ts")).select(F.lit(name).alias("table_name"), "ts"))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    # Three one-row aggregates: the window spans only those rows.
    as_of = F.max(F.when(F.col("table_name").isNull(), F.col("ts"))).over(Window.partitionBy(F.lit(0)))
    lag = (F.unix_micros("as_of") - F.unix_micros("newest_ts")).cast("double") / 1e6
    return (
        allp.withColumn("as_of", as_of)
        .filter(F.col("table_name").isNotNull())
        .withColumnRenamed("ts", "newest_ts")
        .withColumn("lag_seconds", lag)
        .withColumn("is_fresh", F.coalesce(F.col("lag_seconds") <= sla_seconds, F.lit(False)))
        .select("table_name", "newest_ts", "as_of", "lag_seconds", "is_fresh")
    )


def check_country(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Each distinct ``origin_country`` with its row count and whether it is a valid name.

    Values are compared exactly (case, spaces and Unicode form matter); NULL is not valid. Rows are
    first reduced to one per distinct value, then matched against the (size-checked, broadcast)
    country list.
    """
    counts = raw.groupBy("origin_country").agg(F.count(F.lit(1)).alias("row_count"))
    names = countries.select(F.col("country_name").alias("_name")).distinct().withColumn("_valid", F.lit(True))
    names = bounded_broadcast(names, MAX_BROADCAST_REFERENCE_ROWS)
    j = counts.join(names, counts["origin_country"] == names["_name"], "left")
    return j.select("origin_country", "row_count", F.coalesce("_valid", F.lit(False)).alias("is_valid"))
