"""Sort keys for deterministic survivor choice."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_order(columns: list[str], descending: tuple[str, ...] = ()) -> list[Column]:
    """Ascending, NULLs-first sort keys over ``columns``; names in ``descending`` sort descending
    with NULLs last.

    Spark orders NaN above every number, which is the order the quality rules expect.
    """
    keys = []
    for name in columns:
        if name in descending:
            keys.append(F.col(name).desc_nulls_last())
        else:
            keys.append(F.col(name).asc_nulls_first())
    return keys
