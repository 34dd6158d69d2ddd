"""DuckDB SQL stating the expected result of queries, one ``<query>.sql`` file each.

The SQL reads the tables as views named after them (``raw_states``, ``clean_states``, ...). It is
used by the tests to check the Spark plans on small samples; it is not part of any job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
