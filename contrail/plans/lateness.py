"""Which rows are late, judged ingest batch by ingest batch.

While an ingest batch is processed the watermark is the newest event time of all earlier batches
minus the allowed lateness; rows behind it are late. Every stored row names its ingest batch, so
the watermark can be computed from the data and does not depend on how many batches a file or a
micro-batch holds. The streaming jobs (``contrail.streaming.watermarks``) and the report of late rows
share these steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.quality import BRONZE_RULES, expect_or_drop
from contrail.operators.conform import add_event_time
from contrail.schemas import BRONZE_COLUMNS

# Allowed lateness behind the newest event time, in seconds (ten minutes).
LATENESS_SECONDS = 600


def newest_per_batch(rows: DataFrame, batch: str, event_ts: str) -> DataFrame:
    """The newest event time of every ingest batch, as ``(batch, newest)``."""
    return rows.groupBy(F.col(batch).alias("batch")).agg(F.max(event_ts).alias("newest"))


def _day(per_batch: DataFrame) -> Column:
    seconds = F.unix_seconds("batch") if per_batch.schema["batch"].dataType.typeName() == "timestamp" else F.col("batch")
    return F.floor(seconds / 86400)


def watermarks(per_batch: DataFrame, lateness: int = LATENESS_SECONDS) -> DataFrame:
    """``(batch, watermark)`` for ``(batch, newest)`` rows; NULL while no earlier batch has a time.

    ``batch`` is a time (epoch seconds or a timestamp). The running maximum is taken within each day
    and joined with the maximum of all earlier days, so only one row per day is sorted in one task.
    """
    rows = per_batch.withColumn("_day", _day(per_batch))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("_day").agg(F.max("newest").alias("_newest_of_day"))
    days = days.select("_day", F.max("_newest_of_day").over(earlier_days).alias("_before"))
    same_day = Window.partitionBy("_day").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_earlier", F.max("newest").over(same_day)).join(days, "_day")
    newest = F.unix_micros(F.greatest("_earlier", "_before"))
    return rows.select("batch", F.timestamp_micros(newest - F.lit(lateness * 1_000_000)).alias("watermark"))


def late_rows(raw: DataFrame, lateness: int = LATENESS_SECONDS) -> DataFrame:
    """Validated bronze rows that the streaming silver job drops as late, with their watermark."""
    rows = expect_or_drop(add_event_time(raw.select(*BRONZE_COLUMNS)), BRONZE_RULES)
    limits = watermarks(newest_per_batch(rows, "batch_id", "time_position_ts"), lateness)
    late = rows.join(limits.withColumnRenamed("batch", "batch_id"), "batch_id").where("time_position_ts < watermark")
    return late.select("icao24", "time_position", "source_time", "batch_id", "watermark")
