"""Parquet sinks. Every write replaces the whole table, as a full refresh does.

Overwrite mode is pinned to ``static`` on the writer, so partitions absent from the new
rows disappear whatever the session says.

Before a partitioned write the rows are ranged by the partition key and then by a hash of
the row. Small keys share a task, and a key with many rows spreads over neighbouring tasks,
so there are about as many files as tasks and keys together, however keys are distributed.
A row goes the same way when a lost task is run again.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows in one output file.
ROWS_PER_FILE = 1_000_000

# On ``file:`` storage Hadoop keeps a checksum file beside every file and starts a program to set
# its permissions. A table of many small partitions does without; Parquet has checksums of its own.
# Other storage ignores these settings.
PLAIN_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with the rows of ``df``."""
    df.write.mode("overwrite").parquet(path)


def _spread(df: DataFrame, key: str) -> DataFrame:
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(partitions, F.col(key), F.xxhash64(*df.columns))


def write_parquet_partitioned(df: DataFrame, path: str, key: str) -> None:
    """Replace the table at ``path``, writing one directory per value of ``key``.

    A NULL key is written under Spark's default partition directory.
    """
    (
        _spread(df, key).write.mode("overwrite")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("partitionOverwriteMode", "static")
        .options(**PLAIN_LOCAL_FILES)
        .partitionBy(key)
        .parquet(path)
    )


def write_new_partitions(df: DataFrame, path: str, key: str) -> int | None:
    """Store ``df`` at ``path``, where nothing is yet, in the layout of ``write_parquet_partitioned``.

    ``key`` is a column of whole numbers. Returns the number of rows, or None if only reading them back would tell.

    On local storage Hadoop starts a program for each directory and each file to set its
    permissions, which takes far longer than writing a small partition. There the tasks
    write the files themselves, each task into a draft of its own. The drafts of finished
    tasks are then moved into place, so a task that fails or runs twice leaves no rows behind.
    """
    drafts = f"{path}/_drafts"  # readers pass over names with an underscore
    df.sparkSession.range(0).write.parquet(drafts)
    folder = os.path.abspath(re.sub("^file:(//)?", "", path))
    # Spark has made the directory; if it isn't on the local disk, the storage is another.
    if not os.path.isdir(f"{folder}/_drafts"):
        write_parquet_partitioned(df, path, key)
        return None

    metadata = {"org.apache.spark.version": df.sparkSession.version}  # tells Spark which calendar old dates are in
    rows_per_file = ROWS_PER_FILE

    def write_draft(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draft, rows, files = uuid.uuid4().hex, 0, 0
        current, writer, room = None, None, 0
        os.mkdir(f"{folder}/_drafts/{draft}")
        for batch in batches:
            runs = pc.run_end_encode(batch[key])
            data = pa.Table.from_batches([batch]).drop_columns([key]).replace_schema_metadata(metadata)
            start = 0
            for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                name = f"{key}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
                while start < end:
                    if writer is None or name != current or not room:
                        if writer:
                            writer.close()
                        os.makedirs(f"{folder}/_drafts/{draft}/{name}", exist_ok=True)
                        file = f"{folder}/_drafts/{draft}/{name}/part-{files:05d}-{draft}.snappy.parquet"
                        writer = pq.ParquetWriter(file, data.schema, compression="snappy", store_schema=False)
                        current, room, files = name, rows_per_file, files + 1
                    taken = min(end - start, room)
                    writer.write_table(data.slice(start, taken))
                    start, room = start + taken, room - taken
            rows += batch.num_rows
        if writer:
            writer.close()
        yield pa.RecordBatch.from_pydict({"draft": [draft], "row_count": [rows]})

    written = _spread(df, key).sortWithinPartitions(key).mapInArrow(write_draft, "draft string, row_count bigint").collect()
    for draft in written:
        for partition in os.scandir(f"{folder}/_drafts/{draft['draft']}"):
            place = f"{folder}/{partition.name}"
            if not os.path.exists(place):
                os.rename(partition.path, place)
                continue
            for file in os.scandir(partition.path):  # the key has rows in several tasks
                os.rename(file.path, f"{place}/{file.name}")
    return sum(draft["row_count"] for draft in written)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace a table, partitioned when a key is given."""
    if partition_by:
        write_parquet_partitioned(df, path, partition_by)
    else:
        write_parquet(df, path)
