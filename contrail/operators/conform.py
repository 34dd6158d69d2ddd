"""Typing steps between bronze and silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.time import epoch_to_timestamp
from contrail.schemas import SILVER_SCHEMA


def add_event_time(df: DataFrame, source: str = "time_position", target: str = "time_position_ts") -> DataFrame:
    """Add the event timestamp read from epoch seconds."""
    return df.withColumn(target, epoch_to_timestamp(source))


def conform_silver(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Project the 17 silver columns with their silver types (plus the ``keep`` columns as is).

    Epoch doubles become timestamps; every other column is cast to its declared type (a no-op cast
    that Catalyst removes when the type already matches).
    """
    cols = []
    for field in SILVER_SCHEMA.fields:
        src = df.schema[field.name].dataType if field.name in df.columns else None
        if field.name in ("time_position", "last_contact") and src is not None and src.typeName() == "double":
            cols.append(epoch_to_timestamp(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols, *(keep or []))
