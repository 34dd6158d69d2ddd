"""Exact watermarks for streaming jobs, whatever the size of their micro-batches.

Spark moves its watermark between micro-batches, so a micro-batch that catches up on several ingest
batches would keep rows that are late. A job therefore first notes the newest event time of each
newly landed ingest batch (a small stream of its own, next to the job's checkpoint) and then judges
every row by the watermark of its own ingest batch. Spark's watermark is never ahead of that one
when batches land in order; it is left to close windows and to release state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from contrail.plans.lateness import newest_per_batch, watermarks
from contrail.streaming.runner import read_folder, run_to_end, start, write_epoch


def with_watermark_of_batch(rows: DataFrame, batch: str, event_ts: str, checkpoint: str) -> DataFrame:
    """The streaming ``rows`` with the ``watermark`` (NULL for the first) of their ingest batch.

    Reads what has landed once to note new batches. A batch that lands between this pass and the
    job's own start fails the job rather than being judged wrongly; the next run knows the batch and
    goes on from the checkpoint.
    """
    spark, noted = rows.sparkSession, f"{checkpoint}/ingest_batches"

    def note(micro_batch: DataFrame, epoch: int) -> None:
        write_epoch(newest_per_batch(micro_batch, batch, event_ts), f"{noted}/newest", epoch)

    run_to_end(start(rows.select(batch, event_ts), f"{noted}/_checkpoint", foreach_batch=note))
    schema = StructType([StructField("batch", rows.schema[batch].dataType), StructField("newest", TimestampType())])
    newest = newest_per_batch(read_folder(spark, f"{noted}/newest", schema), "batch", "newest")
    # Stored once for all micro-batches of the run; Spark broadcasts it while the files are small.
    watermarks(newest).withColumnRenamed("batch", batch).write.mode("overwrite").parquet(f"{noted}/watermarks")
    limits = spark.read.parquet(f"{noted}/watermarks").withColumn("_noted", F.lit(True))
    unknown = F.raise_error(F.lit("an ingest batch landed while the job was starting; run the job again"))
    known = F.when(F.col("_noted"), F.col("watermark")).otherwise(unknown.cast("timestamp"))
    return rows.join(limits, batch, "left").withColumn("watermark", known).drop("_noted")


def not_before_watermark(event_ts: Column) -> Column:
    """TRUE for rows that are on time."""
    return F.col("watermark").isNull() | (event_ts >= F.col("watermark"))
