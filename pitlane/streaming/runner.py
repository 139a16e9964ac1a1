"""Streaming sources and sinks shared by the live jobs.

Sources are file streams over a raw folder: every new file that matches the dataset's
pattern is a new delivery. Progress lives in a checkpoint folder, so a stopped query
resumes after the last committed micro-batch and never reads a file twice.

Keyed running results (an aggregation in update mode) go to an *update log*: each
micro-batch writes the rows it changed into its own ``batch=N`` folder, replacing that
folder if the batch is replayed after a failure, so every batch lands exactly once. The
current state of a key is its row from the highest batch, which a batch query reads back
with a grouped ``max_by`` (combined map-side, no sort of the whole log).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str,
    fmt: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """A file stream over ``folder``: files matching ``file_pattern`` are the deliveries."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "parquet":
        return reader.options(**options).parquet(folder)
    if fmt in ("csv", "csv_parts"):
        return reader.options(header=(fmt == "csv"), **options).csv(folder)
    if fmt == "json":
        return reader.options(**options).json(folder)
    if fmt == "json_multiline":
        return reader.options(multiLine=True, **options).json(folder)
    raise ValueError(f"unknown stream format {fmt!r}")


def run_update_log(stream: DataFrame, log_dir: str, checkpoint_dir: str, until_caught_up: bool = True):
    """Run a keyed streaming result in update mode into an update log.

    With ``until_caught_up`` the query processes everything available and stops
    (``availableNow``); otherwise it keeps running and the started query is returned.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id}")

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_update_log(spark: SparkSession, log_dir: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Current state of every key: its row from the latest batch that touched it."""
    log = spark.read.parquet(log_dir)
    values = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*columns)


def run_append(stream: DataFrame, table_dir: str, checkpoint_dir: str, fmt: str = "parquet", until_caught_up: bool = True):
    """Append a stream to a table with the file sink (exactly once through its commit log)."""
    writer = (
        stream.writeStream.outputMode("append")
        .format(fmt)
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
