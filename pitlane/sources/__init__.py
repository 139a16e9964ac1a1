"""Declared schemas, typed readers and Parquet writers."""

from pitlane.sources.readers import (
    conform_to_schema,
    read_csv_header,
    read_csv_parts,
    read_json_lines,
    read_json_multiline,
    read_parquet,
    read_parquet_partitioned,
    read_raw,
)
from pitlane.sources.schemas import PRESENTATION_SCHEMAS, PROCESSED_SCHEMAS, RAW_SCHEMAS
from pitlane.sources.writers import write_parquet, write_parquet_partitioned, write_table

__all__ = [
    "PRESENTATION_SCHEMAS",
    "PROCESSED_SCHEMAS",
    "RAW_SCHEMAS",
    "conform_to_schema",
    "read_csv_header",
    "read_csv_parts",
    "read_json_lines",
    "read_json_multiline",
    "read_parquet",
    "read_parquet_partitioned",
    "read_raw",
    "write_parquet",
    "write_parquet_partitioned",
    "write_table",
]
