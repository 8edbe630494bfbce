"""Dealing rows over tasks, so that tasks stay as small as they are when tables grow."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that one task groups or sorts. A few hundred bytes each fit its share of memory.
ROWS_PER_TASK = 250_000


def tasks_for(*tables: DataFrame) -> int:
    """Number of tasks for the rows of ``tables``. Counting a Parquet table only reads its footers."""
    rows = sum(table.count() for table in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def by_site_day(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Bring the rows of each site and day together, in ``tasks`` tasks if given.

    Groups of a site-day or less then need no further shuffle.
    """
    return rows.repartition(*([tasks] if tasks else []), "site_id", "date")
