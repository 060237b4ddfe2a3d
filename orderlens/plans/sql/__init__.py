"""Reference SQL, for DuckDB over views named like the feed tables.

Each ``<query>.sql`` file states what one job returns in plain SQL, on top of
the shared building blocks in ``silver_prelude.sql``. Tests run it next to the
Spark job over small tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PRELUDE = "silver_prelude"


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _PRELUDE)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for ``name``: the shared CTEs, then its query."""
    body = (_HERE / f"{name}.sql").read_text() if name != _PRELUDE else ""
    prelude = (_HERE / f"{_PRELUDE}.sql").read_text()
    return f"{prelude}\n{body}"
