"""Helpers the text operators share: column selection, Arrow mapping and frequent words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.session import ship_package

SLICE_BYTES = 1 << 20
OUTPUT_BYTES = 2 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text``, a NULL text read as empty; other columns cannot clash."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def map_rows(df: DataFrame, make: Callable[[], Callable], schema: str) -> DataFrame:
    """Apply a row function inside Arrow batches.

    ``make`` runs once per task and returns ``row_function(*values) -> iterable of output
    tuples``. Output is flushed every few megabytes, so long texts never pile up.
    """
    ship_package(df.sparkSession)
    arrow_schema = _arrow_schema(df.sparkSession, schema)
    names = arrow_schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        rows: list[tuple] = []
        held = 0

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [()] * len(names)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, arrow_schema.types)], names=names
            )

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                for values in zip(*(column.to_pylist() for column in part.columns)):
                    before = len(rows)
                    rows.extend(function(*values))
                    held += 64 * (len(rows) - before) + sum(len(v) for v in values if isinstance(v, str | bytes))
                    if held >= OUTPUT_BYTES:
                        yield flush()
                        rows, held = [], 0
        if rows:
            yield flush()

    return df.mapInArrow(run, schema)


def _arrow_schema(spark: SparkSession, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))


def slices(text: bytes, size: int = SLICE_BYTES) -> Iterator[bytes]:
    """A text cut at ASCII blanks into slices of about ``size`` bytes, nothing left out."""
    start = 0
    while len(text) - start > size:
        cut = max(text.find(b" ", start + size), text.find(b"\n", start + size))
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:] if start else text


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int = 1) -> Iterator[list[np.ndarray]]:
    """Columns of sorted batches as arrays, cut only where one of the first ``keys`` columns changes."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        for at in range(0, batch.num_rows, 8192):
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.slice(at, 8192).columns]
            held = columns if held is None else [np.concatenate(pair) for pair in zip(held, columns)]
            before = np.flatnonzero(np.any([c != c[-1] for c in held[:keys]], axis=0))
            if len(before):
                cut = before[-1] + 1
                yield [c[:cut] for c in held]
                held = [c[cut:] for c in held]
    if held is not None:
        yield held


def frequent_words(docs: DataFrame, split: Callable[[str], Iterable], top: int, longest: int = 32) -> list:
    """About the ``top`` most frequent words of all texts, most frequent first.

    Every task counts the words of its rows and passes on its ``top`` best; Spark adds these
    up by word. Words that few rows hold never leave their task. Counts of rare words may be
    short, which callers allow for: they use the list to save work, never to decide.
    """
    most = 8 * top

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                for text in batch.column(0).slice(start, 64).to_pylist():
                    counts.update(split(text))
                if len(counts) > most:
                    counts = Counter(dict(counts.most_common(most // 2)))
        best = [(word, n) for word, n in counts.most_common(top) if len(word) <= longest]
        columns = [pa.array([word for word, _ in best], pa.string()), pa.array([n for _, n in best], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["word", "n"])

    ship_package(docs.sparkSession)
    words = docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return [row["word"] for row in words.orderBy(F.desc("n"), "word").limit(top).collect()]
