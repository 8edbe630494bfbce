"""DuckDB SQL that states what a job returns, kept beside the jobs as .sql files.

Each file in ``gridtally/sql`` is named after the job it checks and runs over
the raw tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "sql"


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL text, for every job that has one."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
