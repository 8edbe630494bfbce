"""Readers for the raw feeds.

``read_table`` takes the folder that holds one Parquet file or folder per
table. Both a single file (``<dir>/<name>.parquet``) and a folder of part
files under the same name are accepted, so a production layout with many
downloads per table reads the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from gridtally.sources.schemas import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream with its declared schema.

    New download files dropped into the table's folder are picked up as they
    arrive; the stream's checkpoint records which files were processed.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A file stream needs a glob or a folder; this glob matches the table's
    # single file as well as a folder of part files of the same name.
    return reader.parquet(table_path(data_dir, name)[:-1] + "[t]")


def read_csv_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV files with the columns of ``schema``, all as text.

    Quotes inside a field are doubled, and a field may hold line breaks. Nothing
    is converted yet, so a caller can tell a bad value from an empty one.
    """
    text = StructType([StructField(f.name, StringType()) for f in schema])
    return spark.read.csv(path, schema=text, header=True, multiLine=True, escape='"')
