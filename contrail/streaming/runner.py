"""Running and sinking streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from contrail.sources.tables import is_complete


def start(
    df: DataFrame,
    checkpoint: str,
    *,
    path: str | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    available_now: bool = True,
    name: str | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Start a checkpointed query into a Parquet folder or a ``foreachBatch`` function.

    ``available_now`` processes everything that has landed and stops (a scheduled incremental
    update); otherwise the query keeps running.

    Every job has at most one stateful operator, so rows are judged late against the watermark of
    the current micro-batch (the newest event time of all earlier micro-batches minus the
    lateness). Spark's support for chains of stateful operators would test them against the
    previous micro-batch's watermark instead, so it is switched off for these queries.
    """
    df.sparkSession.conf.set("spark.sql.streaming.statefulOperator.allowMultiple", "false")
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.format("parquet").option("path", path).start()


def run_to_end(query: StreamingQuery) -> dict[int, int]:
    """Wait for an available-now query to finish and re-raise its failure, if any; returns the rows
    read by each micro-batch.

    Spark keeps only the latest progress reports, so they are gathered while the query runs.
    """
    read: dict[int, int] = {}
    running = True
    while running:
        running = not query.awaitTermination(1)
        read |= {int(p["batchId"]): int(p["numInputRows"]) for p in query.recentProgress}
    return read


def read_folder(spark: SparkSession, path: str, schema) -> DataFrame:
    """Batch read of a folder written by a streaming job (empty frame if nothing was written)."""
    try:
        # Per-micro-batch folders (epoch=<n>) would add a partition column; keep the schema's.
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_epoch(df: DataFrame, folder: str, epoch: int) -> None:
    """Write a micro-batch to its own folder, once.

    A replayed micro-batch leaves a complete folder alone: rewriting it would put the same rows into
    files with new names, which a stream over the folder would read again.
    """
    path = f"{folder}/epoch={epoch}"
    if not is_complete(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)
