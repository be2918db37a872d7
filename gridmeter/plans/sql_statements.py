"""Independent DuckDB SQL stating what each query returns, used to check the Spark jobs.

Each ``sql/<query>.sql`` file starts with ``-- uses: <fragments>``; the named
fragments (``sql/_<fragment>.sql``) are common table expressions shared by
several statements.  The SQL runs over views named after the input tables.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def statement(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    first, _, body = text.partition("\n")
    uses = first.removeprefix("-- uses:").split() if first.startswith("-- uses:") else []
    if not first.startswith("-- uses:"):
        body = text
    ctes = [(SQL_DIR / f"_{u}.sql").read_text().strip() for u in uses]
    # A body may continue the shared WITH list with CTEs of its own ("__EXTRA__, name AS (...)").
    body = body.replace("__EXTRA__", "")
    return ("WITH " + ",\n".join(ctes) + "\n" if ctes else "") + body


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def statements() -> dict[str, str]:
    return {name: statement(name) for name in available()}
