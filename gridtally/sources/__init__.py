"""Declared schemas, table readers and writers."""

from gridtally.sources.schemas import INPUT_SCHEMAS
from gridtally.sources.tables import (
    read_csv_text,
    read_table,
    stream_table,
)
from gridtally.sources.sinks import write_csv, write_table

__all__ = ["INPUT_SCHEMAS", "read_table", "read_csv_text", "stream_table",
           "write_table", "write_csv"]
