"""Reference SQL of the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes, in straightforward SQL over the raw tables
(registered as views under their own names), what the query of the same name
returns. The tests run these in DuckDB and compare the rows with Spark's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_reference_sql() -> dict[str, str]:
    """Query name to its reference SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL = load_reference_sql()
