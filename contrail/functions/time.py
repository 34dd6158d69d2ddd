"""Time helpers: epoch seconds to timestamps and tumbling buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(c: str | Column) -> Column:
    """Epoch seconds (double, fraction kept to the microsecond) as a TIMESTAMP.

    NaN, infinities and values outside the timestamp range give NULL instead of failing the job.
    """
    return _col(c).try_cast("timestamp")


def tumbling(ts: str | Column, duration: str) -> Column:
    """Epoch-aligned, half-open tumbling window ``struct<start, end>`` of a timestamp.

    Uses Spark's ``window`` so that the same expression works for batch and for watermarked
    streaming aggregates.
    """
    return F.window(_col(ts), duration)


def floor_to(ts: str | Column, seconds: int) -> Column:
    """The timestamp rounded down to a multiple of ``seconds`` since the epoch (UTC-aligned
    whatever the session time zone)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(step)) * F.lit(step))


def hour_of(ts: str | Column) -> Column:
    """The UTC hour a timestamp falls in."""
    return floor_to(ts, 3600)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
