"""Batch bronze validation and silver build.

Writes validated bronze (and, optionally, a quarantine table of failing rows) and the silver
table. In fail-on-violation mode the silver rule counts are computed first and the job raises
without writing when any rule fails.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame

from contrail.jobs import base_parser, locations
from contrail.jobs.merges import write_silver_partitioned
from contrail.operators.quality import QualityViolation
from contrail.plans.silver import bronze_states, quarantine_bronze, silver_failures, silver_from_raw
from contrail.session import get_session
from contrail.sources.tables import Catalog

RAW_TABLE = "bronze.raw_states"
VALIDATED_TABLE = "bronze.dlt_bronze_states"
QUARANTINE_TABLE = "bronze.quarantined_states"
SILVER_TABLE = "silver.clean_states"


def write_validated_bronze(catalog: Catalog, raw: DataFrame, quarantine: bool = False) -> dict[str, int]:
    """Write validated bronze; with ``quarantine`` also write failing rows with their rule names.

    Passing plus quarantined rows equal the input exactly.
    """
    if not quarantine:
        return {VALIDATED_TABLE: catalog.overwrite(bronze_states(raw), VALIDATED_TABLE)}
    good, bad = quarantine_bronze(raw)
    return {
        VALIDATED_TABLE: catalog.overwrite(good, VALIDATED_TABLE),
        QUARANTINE_TABLE: catalog.overwrite(bad, QUARANTINE_TABLE),
    }


def build_silver(catalog: Catalog, raw: DataFrame, fail_on_violation: bool = False) -> int:
    """Write the silver table from raw bronze (partitioned by event date, the layout merges
    expect); returns rows written.

    With ``fail_on_violation`` a row breaking a silver rule fails the update (``QualityViolation``
    carries the counts) and nothing is written.
    """
    if fail_on_violation:
        failed = {r["name"]: int(r["failed_records"]) for r in silver_failures(raw).collect()}
        if any(failed.values()):
            raise QualityViolation(failed)
    return write_silver_partitioned(catalog, silver_from_raw(raw))


def main(argv: list[str] | None = None) -> int:
    parser = base_parser(__doc__.splitlines()[0])
    parser.add_argument("--quarantine", action="store_true")
    parser.add_argument("--fail-on-violation", action="store_true")
    args = parser.parse_args(argv)
    spark = get_session("contrail-silver")
    catalog = Catalog(spark, args.catalog, locations(args.table))
    raw = catalog.read(RAW_TABLE)
    written = write_validated_bronze(catalog, raw, args.quarantine)
    rows = build_silver(catalog, raw, args.fail_on_violation)
    print(" ".join(f"{k}={v}" for k, v in {**written, SILVER_TABLE: rows}.items()))
    return rows


if __name__ == "__main__":
    main(sys.argv[1:])
