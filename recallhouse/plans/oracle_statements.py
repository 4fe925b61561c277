"""Plain DuckDB SQL statements of what the jobs compute, used as independent test oracles.

Each statement reads views named after the input tables (``enforcement_raw``,
``state_population``). The shared cleaning steps live in ``sql/cleaned_recalls.sql``
and are prefixed to every statement as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "cleaned_recalls"


def names() -> list[str]:
    """Names of the jobs that have an oracle statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def statement(name: str) -> str:
    """The complete DuckDB statement for one job."""
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH\n{prelude}\n{body}"
