"""Typed readers for raw CSV, JSON and Parquet deliveries and for processed Parquet tables.

Every reader takes a declared schema, so no inference pass runs and column types do not
depend on the data. Readers keep Spark's PERMISSIVE parse mode: a value of the wrong type
becomes NULL and its row stays. Extra reader options pass straight through.

A path may be a single file, a directory or a glob; all matching files form one table, so
splitting a delivery into more parts changes no row. Multi-line JSON cannot be split inside
a file, so its parallelism comes from the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RAW_FORMATS = ("csv", "csv_parts", "json", "json_multiline", "parquet")


def read_csv_header(spark: SparkSession, path: str, schema: StructType, **options) -> DataFrame:
    """CSV with a header line: the header is skipped and columns bind by position."""
    return spark.read.schema(schema).options(header=True, **options).csv(path)


def read_csv_parts(spark: SparkSession, path_glob: str, schema: StructType, **options) -> DataFrame:
    """All headerless CSV parts matching a wildcard, as one table."""
    return spark.read.schema(schema).options(header=False, **options).csv(path_glob)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str, **options) -> DataFrame:
    """One JSON object per line; fields bind by name, case-sensitively.

    The schema may be a ``StructType`` or a DDL string. Nested objects map onto declared
    struct fields and ``DATE`` fields are parsed by the reader.
    """
    return spark.read.schema(schema).options(**options).json(path)


def read_json_multiline(spark: SparkSession, path: str, schema: StructType | str, **options) -> DataFrame:
    """Each file is one JSON document; a top-level array gives one row per element.

    The path may be a glob of parts. A file holding JSON lines instead of an array yields
    only its first record, so deliveries for this reader must be real JSON documents.
    """
    return spark.read.schema(schema).options(multiLine=True, **options).json(path)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind a self-describing table (Parquet) to a declared schema by field name.

    A field of the declared type passes unchanged; a field of another type is cast with
    ``try_cast``, so a value that does not fit becomes NULL instead of failing the run (the
    same outcome as the text readers' PERMISSIVE mode). A missing field is NULL.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet table. With a schema, fields are bound by name and cast where needed."""
    df = spark.read.parquet(path)
    return conform_to_schema(df, schema) if schema is not None else df


def read_parquet_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A partitioned Parquet table read with its declared schema, in declared column order.

    Partition discovery alone would move the partition column last and re-infer its type,
    and could not read an empty table at all; the declared schema avoids all three.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_raw(
    spark: SparkSession, path: str, fmt: str, schema: StructType, **options
) -> DataFrame:
    """Read one raw dataset in any supported delivery format with its declared schema."""
    if fmt == "csv":
        return read_csv_header(spark, path, schema, **options)
    if fmt == "csv_parts":
        return read_csv_parts(spark, path, schema, **options)
    if fmt == "json":
        return read_json_lines(spark, path, schema, **options)
    if fmt == "json_multiline":
        return read_json_multiline(spark, path, schema, **options)
    if fmt == "parquet":
        return read_parquet(spark, path, schema)
    raise ValueError(f"unknown raw format {fmt!r}; expected one of {RAW_FORMATS}")
