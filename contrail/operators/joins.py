"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    Meant for dimension tables (zones, country lists). The count is a cheap action on the small
    side; above the bound the frame is returned unchanged and Spark plans a shuffle join, with
    adaptive execution still free to broadcast it at run time if it turns out small.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def computed_broadcast(df: DataFrame, limit: int, weight: str) -> DataFrame:
    """Compute a small side once and broadcast its rows, if their column ``weight`` adds up to at most ``limit``.

    Meant for sides that take longer to compute than to join. Rows are fetched part by part and only
    up to the limit; beyond it the frame is returned unchanged and Spark plans a shuffle join.
    """
    rows, total = [], 0
    for row in df.toLocalIterator():
        total += row[weight]
        if total > limit:
            return df
        rows.append(row)
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
