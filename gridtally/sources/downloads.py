"""Loading a folder of downloaded Parquet files of which some may be damaged.

A file is judged by its content: it must be readable to its end and have every column
of the table in a fitting type. It is then taken whole, or set aside with a reason.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

UNREADABLE, WRONG_TYPE, MISSING_COLUMN = "unreadable", "wrong type", "missing column"
BATCH_ROWS = 100_000


def _kind(of: pa.DataType) -> str:
    """Types of one kind hold the same values; a number of any width fits a wider one."""
    for kind in ("integer", "floating", "timestamp", "date", "boolean"):
        if getattr(pa.types, f"is_{kind}")(of):
            return kind
    return "text" if pa.types.is_string(of) or pa.types.is_large_string(of) else str(of)


def _fits(found: pa.DataType, wanted: pa.DataType) -> bool:
    return _kind(found) == _kind(wanted) or (_kind(found), _kind(wanted)) in {("integer", "floating"), ("null", _kind(wanted))}


def read_file(content: bytes, schema: pa.Schema) -> pa.Table | str:
    """The file's rows with the columns of ``schema``, or the reason why it can't be taken."""
    try:
        table = pq.ParquetFile(pa.BufferReader(content)).read()
    except (pa.ArrowException, OSError):
        return UNREADABLE
    if set(schema.names) - set(table.column_names):
        return MISSING_COLUMN
    table = table.select(schema.names)
    if not all(_fits(found.type, wanted.type) for found, wanted in zip(table.schema, schema)):
        return WRONG_TYPE
    try:
        return table.cast(schema)
    except pa.ArrowException:  # a value too large for the column, for example
        return WRONG_TYPE


def load_downloads(spark: SparkSession, folder: str, schema: StructType, out: str) -> DataFrame:
    """Write the rows of all good files under ``folder`` to ``out``/rows, and return one row per file.

    Returns file, loaded, reason (NULL if loaded) and rows (0 for a bad file); also
    written to ``out``/files. NULLs and repeated rows are taken as they are, and columns
    beyond ``schema`` are left out. A file without rows is a good one; Spark passes over
    files of no bytes at all, so they aren't listed. Each file is read
    once, by one task that holds it in memory, so a download may have up to 2 GB.
    """
    wanted = to_arrow_schema(schema, timestamp_utc=True)
    status = [StructField("_file", StringType()), StructField("_reason", StringType())]
    names = ["_file", "_reason", *schema.names]

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = read_file(content.as_py(), wanted)
                # A row without values stands for the file itself.
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([found if isinstance(found, str) else ""]),
                     *[pa.nulls(1, field.type) for field in wanted]], names)
                if not isinstance(found, str):
                    for rows in found.to_batches(max_chunksize=BATCH_ROWS):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([path] * len(rows)), pa.nulls(len(rows), pa.string()), *rows.columns], names)

    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
             .load(folder).select("path", "content"))
    taken = files.mapInArrow(take, StructType([*status, *schema.fields]))
    taken.write.mode("overwrite").parquet(f"{out}/taken")
    taken = spark.read.parquet(f"{out}/taken")
    taken.where("_reason is null").select(*schema.names).write.mode("overwrite").parquet(f"{out}/rows")
    reason = F.nullif(F.max("_reason"), F.lit(""))
    (taken.groupBy(F.col("_file").alias("file")).agg(reason.alias("reason"), F.count_if(F.col("_reason").isNull()).alias("rows"))
     .select("file", F.col("reason").isNull().alias("loaded"), "reason", "rows").write.mode("overwrite").parquet(f"{out}/files"))
    return spark.read.parquet(f"{out}/files")
