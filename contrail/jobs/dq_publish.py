"""Quality publishing: copy expectation results from the pipeline event log to the governance
table; when the event log cannot be read, append per-layer row counts to a separate table."""

from __future__ import annotations

import datetime as dt
import sys
from functools import reduce
from operator import and_

from pyspark.sql import functions as F

from contrail.jobs import base_parser, locations, parse_instant
from contrail.plans.governance import LAYER_TABLES, dq_publish_events, layer_row_counts
from contrail.session import get_session
from contrail.sources.tables import Catalog

EVENT_LOG_TABLE = "system.event_log"
RESULTS_TABLE = "governance.dq_results"
ROW_COUNT_TABLE = "governance.dq_layer_row_counts"

# What tells published events apart.
EVENT_KEY = ["catalog", "pipeline_id", "update_id", "event_ts", "expectations"]


def publish_quality(catalog: Catalog, catalog_name: str, as_of: dt.datetime | None = None) -> tuple[str, int]:
    """Append the expectation events that aren't published yet, or the row-count fallback. Returns
    (table, rows)."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    if catalog.exists(EVENT_LOG_TABLE):
        events = dq_publish_events(catalog.read(EVENT_LOG_TABLE), catalog_name, as_of)
        if catalog.exists(RESULTS_TABLE):
            known = catalog.read(RESULTS_TABLE).select(*(F.col(c).alias(f"_{c}") for c in EVENT_KEY))
            events = events.join(known, reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in EVENT_KEY)), "left_anti")
        return RESULTS_TABLE, catalog.append(events, RESULTS_TABLE)
    counts = layer_row_counts(catalog.spark, {t: catalog.location(t) for t in LAYER_TABLES}, as_of)
    return ROW_COUNT_TABLE, catalog.append(counts, ROW_COUNT_TABLE)


def main(argv: list[str] | None = None) -> tuple[str, int]:
    parser = base_parser(__doc__.splitlines()[0])
    parser.add_argument("--catalog-name", help="catalog name stamped on published rows (default: --catalog)")
    parser.add_argument("--as-of", help="ISO instant of the run (default: now)")
    args = parser.parse_args(argv)
    spark = get_session("contrail-dq-publish")
    catalog = Catalog(spark, args.catalog, locations(args.table))
    table, rows = publish_quality(catalog, args.catalog_name or args.catalog, parse_instant(args.as_of))
    print(f"{table}={rows}")
    return table, rows


if __name__ == "__main__":
    main(sys.argv[1:])
