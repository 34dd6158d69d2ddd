"""Standalone jobs. Each takes a catalog (the warehouse root folder) and reads and writes its
tables; each module also runs from the command line, for example::

    python -m contrail.jobs.gold_refresh --catalog s3://bucket/warehouse
"""

from __future__ import annotations

import argparse
import datetime as dt


def base_parser(description: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description=description)
    parser.add_argument("--catalog", required=True, help="warehouse root holding <layer>/<table> folders")
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="read or write table NAME (layer.table) at PATH instead of under the catalog",
    )
    return parser


def locations(pairs: list[str]) -> dict[str, str]:
    out = {}
    for pair in pairs:
        name, path = pair.split("=", 1)
        out[name] = path
    return out


def parse_instant(text: str | None) -> dt.datetime | None:
    if not text:
        return None
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
