"""Reference SQL (DuckDB dialect) for the queries plain SQL can state exactly.

Each ``sql/<query>.sql`` file computes what the query of that name returns,
directly from the tables (registered as views under their table names).
Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("fleetlake.plans").joinpath("sql")
    return {p.name[:-len(".sql")]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
