"""Writers for stage tables.

Stage tables are Parquet, partitioned by month so later jobs prune whole
months. CSV copies write NULL as an empty field and keep microseconds.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


# Files that a task keeps open at once. With more partitions than this, it sorts the rest.
OPEN_FILES = 32


@contextmanager
def open_files(spark: SparkSession) -> Iterator[None]:
    """Let tasks write to a file per partition side by side, instead of sorting their rows first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                together: bool = False) -> None:
    """Write a Parquet table, replacing the previous one.

    With ``partition_by``, Spark first rebalances the rows on these columns: small
    partitions share a task, large ones are split, and the number of files follows
    the size of the data. Rows that are ``together`` already stay in their tasks.
    """
    if partition_by:
        rows = df if together else df.hint("rebalance", *partition_by)
        writer = rows.write.partitionBy(*partition_by)
    else:
        writer = df.write
    with open_files(df.sparkSession):
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def staged(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` and read them back, so that what uses them several times computes them once."""
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write a headed CSV copy, compressed with gzip; NULL becomes an empty field.

    As plain text, a copy takes many times the space of its table.
    """
    out = df.orderBy(*order_by) if order_by else df
    (out.write.mode("overwrite")
        .option("header", True)
        .option("compression", "gzip")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT + "XXX")
        .csv(path))
