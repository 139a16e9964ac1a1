"""Stored tables that readers always see whole.

Every write lands in a layer of its own under ``rows``. Only when the layer is complete
does a one-row entry in the table's ``log`` make it part of the table, so a write that
stops half-way changes nothing, and rows read before a write can still be read after it.

A layer replaces either the whole table or the rows of the keys it names (some races, a
season) and leaves the files of all other rows alone. Reading is one scan over the layers
since the last whole one. One writer at a time may change a table. Replaced layers stay on
storage until they are cleared away by hand.
"""

from __future__ import annotations

import datetime as _dt
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from pitlane.sources.writers import write_new_partitions, write_table

LOG_SCHEMA = "layer string, keyed boolean, written_at timestamp, row_count bigint, partitioned_by string"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing = threading.Lock()


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List partition folders in a few tasks per core.

    Spark otherwise starts a task for each folder, up to 10,000, which takes far longer than
    looking into the folders. The session's own setting is back afterwards.
    """
    with _listing:  # tables are read from several threads, and the setting is the session's
        before = spark.conf.get(LISTING_TASKS)
        spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
        try:
            yield
        finally:
            spark.conf.set(LISTING_TASKS, before)


def live_layers(spark: SparkSession, root: str) -> list[Row]:
    """The layers that make up the table at ``root``, oldest first; none before its first write."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    entries = log.orderBy("layer").collect()
    whole = [n for n, entry in enumerate(entries) if not entry["keyed"]]
    return entries[whole[-1] :] if whole else entries


def _add_layer(df: DataFrame, root: str, partition_by: str | None, keys: DataFrame | None) -> None:
    spark = df.sparkSession
    layers = live_layers(spark, root)
    number = int(layers[-1]["layer"].split("-")[0]) + 1 if layers else 0
    layer = f"{number:09d}-{uuid.uuid4().hex[:8]}"
    rows = f"{root}/rows/layer={layer}"
    numbered = partition_by is not None and isinstance(df.schema[partition_by].dataType, IntegralType)
    count = write_new_partitions(df, rows, partition_by) if numbered else write_table(df, rows, partition_by)
    if keys is not None:
        keys.distinct().write.parquet(f"{root}/keys/layer={layer}")
    entry = [(layer, keys is not None, _dt.datetime.now(_dt.timezone.utc), count, partition_by if numbered else None)]
    spark.createDataFrame(entry, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/log")


def replace_table(df: DataFrame, root: str, partition_by: str | None = None) -> None:
    """Make ``df`` the whole table. It may be computed from the table's present rows."""
    _add_layer(df, root, partition_by, None)


def replace_keys(df: DataFrame, root: str, keys: DataFrame, partition_by: str | None = None) -> None:
    """Replace the rows of some keys by ``df``.

    ``keys`` has one column, named like the table's; every update of a table must use the
    same. Keys without a row in ``df`` lose theirs.
    """
    _add_layer(df, root, partition_by, keys)


def read_stored(spark: SparkSession, root: str, schema: StructType, few_partitions: bool = False) -> DataFrame:
    """The table at ``root`` in declared column order.

    ``few_partitions`` is for readers that want only a few partitions of a large table: the
    key is then a partition column to Spark, whose filters pick the folders.
    """
    layers = live_layers(spark, root)
    if not layers:
        raise FileNotFoundError(f"no table is stored at {root}")

    def read(part: str, fields: StructType, names: list[str]) -> DataFrame:
        paths = [f"{root}/{part}/layer={name}" for name in names]
        full = StructType([*fields.fields, StructField("layer", StringType())])
        with few_listing_tasks(spark):
            return spark.read.schema(full).option("basePath", f"{root}/{part}").parquet(*paths)

    def read_numbered(by: str, fields: StructType, names: list[str]) -> DataFrame:
        # Spark's search for partition columns takes the square of the number of folders, so
        # the number in a folder's name is taken from the path of each file instead.
        stored = StructType([field for field in fields if field.name != by])
        with few_listing_tasks(spark):
            files = spark.read.schema(stored).option("recursiveFileLookup", "true").parquet(*[f"{root}/rows/layer={n}" for n in names])
        path = F.col("_metadata.file_path")
        number = F.regexp_extract(path, f"/{by}=(-?[0-9]+)/[^/]+$", 1).try_cast(fields[by].dataType)
        return files.select("*", number.alias(by), F.regexp_extract(path, "/layer=([^/]+)/[^/]+/[^/]+$", 1).alias("layer"))

    def read_rows(fields: StructType, names: list[str]) -> DataFrame:
        by = {entry["partitioned_by"] for entry in layers}
        if few_partitions or len(by) > 1 or not by <= set(fields.fieldNames()):
            return read("rows", fields, names)
        return read_numbered(*by, fields, names)

    keyed = [entry["layer"] for entry in layers if entry["keyed"]]
    names = [entry["layer"] for entry in layers]
    if not keyed:
        return read_rows(schema, names).select(*schema.fieldNames())
    key = spark.read.parquet(f"{root}/keys/layer={keyed[-1]}").schema.fields[0]
    newest = read("keys", StructType([key]), keyed).groupBy(F.col(key.name).alias("_key")).agg(F.max("layer").alias("_newest"))
    fields = schema if key.name in schema.fieldNames() else StructType([*schema.fields, key])
    rows = read_rows(fields, names)
    current = rows.join(newest, rows[key.name].eqNullSafe(newest["_key"]), "left").where(F.col("layer") >= F.coalesce("_newest", "layer"))
    return current.select(*schema.fieldNames())


def count_stored(spark: SparkSession, root: str, table: DataFrame) -> int:
    """The number of rows of ``table``, just read from ``root``.

    A partitioned table is counted as it is written, which saves opening all its files again.
    """
    layers = live_layers(spark, root)
    known = layers[0]["row_count"] if len(layers) == 1 else None
    return table.count() if known is None else known


def same_rows(left: DataFrame, right: DataFrame, ignore: str) -> bool:
    """Whether two tables hold the same rows, repeats counted, apart from one column."""
    sides = left.drop(ignore).withColumn("_side", F.lit(1)).unionByName(right.drop(ignore).withColumn("_side", F.lit(-1)))
    columns = [c for c in sides.columns if c != "_side"]
    return sides.groupBy(*columns).agg(F.sum("_side").alias("_more")).where("_more != 0").isEmpty()
