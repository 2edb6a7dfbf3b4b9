"""Jobs: each composes operators over the raw tables of a data folder.

Many queries have a reference statement in DuckDB SQL next to this file
(``<query>.sql``), written from the query's definition rather than from
the Spark code, over views named after the raw tables.  The tests compare
each query with its statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
