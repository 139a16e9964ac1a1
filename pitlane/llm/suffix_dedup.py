"""Removes long byte strings that occur more than once, through a family of suffix indexes.

A suffix index over every byte of a corpus is many times its size, so only chosen suffixes
are indexed: in each string of ``length`` bytes, the one whose first bytes hash lowest. The
choice depends on the string alone, so both places of a repeat choose the same suffix.

The index grows batch by batch. A batch's suffixes are sorted by their first bytes and
passed along all existing levels in order, where neighbours that begin alike are found.
Levels of equal size merge before the next batch comes, so each suffix is rewritten a
logarithmic number of times.
Shared beginnings mark the places worth a close look, where every string of ``length`` bytes
around the suffix is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.common import id_and_text, map_rows, whole_groups
from pitlane.operators.graph import cut_lineage
from pitlane.session import new_run_dir, ship_package

LENGTH = 400
SEED = 32  # bytes by which a suffix is chosen and first matched
BATCHES = 4
SLICE = 1 << 20
HOT_RUNS = 10_000  # runs that begin alike, beyond which their strings are counted apart

BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2**64
MIX = np.uint64(0xBF58476D1CE4E5B9)
#: A run of neighbouring strings that choose the same suffix; positions count from the text's start.
RUN = np.dtype([("key", f"V{SEED}"), ("run", "<i8"), ("start", "<i4"), ("last", "<i4"), ("n", "<i4")])


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base % (1 << 64), np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class Rolling:
    """Hashes of any part of a text from running sums, computed modulo 2**64."""

    _up = _powers(BASE, 2)
    _down = _powers(pow(BASE, -1, 1 << 64), 2)

    def __init__(self, text: bytes):
        n = len(text) + 1
        if len(Rolling._up) < n:
            Rolling._up, Rolling._down = _powers(BASE, 2 * n), _powers(pow(BASE, -1, 1 << 64), 2 * n)
        values = BYTE_VALUES[np.frombuffer(text, np.uint8)] * Rolling._up[: n - 1]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])

    def every(self, size: int) -> np.ndarray:
        """Hash of each string of ``size`` bytes."""
        n = len(self._sums) - size
        return mixed((self._sums[size:] - self._sums[:n]) * Rolling._down[:n])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each ``text[start:end]``."""
        return mixed((self._sums[end] - self._sums[start]) * Rolling._down[start])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the well-mixed high bits over the whole value."""
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values, by doubling."""
    n, size = len(values) - width + 1, 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size : width - size + n])


def find_runs(text: bytes, length: int = LENGTH) -> np.ndarray:
    """The text's strings of ``length`` bytes, grouped by the suffix they choose.

    Neighbours with the same suffix form a run. ``key`` is the suffix's beginning,
    ``run`` hashes all bytes of the run; ``start`` and ``last`` are the first and last string.
    Runs that a text repeats come once, with their number in ``n``; besides, each of their
    places comes with ``n`` 0.
    """
    found = [np.zeros(0, RUN)]
    for origin in range(0, max(0, len(text) - length + 1), SLICE):
        part = text[origin : origin + SLICE + length - 1]
        rolling = Rolling(part)
        seeds = rolling.every(SEED)
        order = (seeds >> np.uint64(32) << np.uint64(32)) | np.arange(len(seeds), dtype=np.uint64)
        chosen = (lowest(order, length - SEED + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        start = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        last = np.append(start[1:], len(chosen)) - 1
        runs = np.zeros(len(start), RUN)
        beginnings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(part, np.uint8), SEED)[chosen[start]]
        runs["key"] = np.ascontiguousarray(beginnings).view(f"V{SEED}")[:, 0]
        runs["run"] = (rolling.between(start, last + length) + (chosen[start] - start).astype(np.uint64)).view(np.int64)
        runs["start"], runs["last"], runs["n"] = start + origin, last + origin, 1
        found.append(runs)
    runs = np.concatenate(found)
    _, first, number, counts = np.unique(runs["run"], return_index=True, return_inverse=True, return_counts=True)
    places = runs[counts[number] > 1]
    places["n"] = 0
    once = runs[first]
    once["n"] = counts
    return np.concatenate([once, places])


def in_order(suffixes: DataFrame) -> DataFrame:
    """Suffixes sorted by their beginnings; equal ones are neighbours in one task."""
    return suffixes.select("key").repartitionByRange("key").sortWithinPartitions("key")


def like_the_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of suffixes in order, those that begin like the one before."""
    keys = pa.array([], pa.binary())
    for batch in batches:
        keys = pa.concat_arrays([keys, batch.column(0)])
        same = pc.equal(keys.slice(1), keys.slice(0, max(0, len(keys) - 1)))
        yield pa.RecordBatch.from_arrays([keys.slice(1).filter(same)], names=["key"])
        keys = keys.slice(max(0, len(keys) - 1))


class SuffixLevels:
    """Suffix beginnings in levels of geometric sizes; merged levels are stored in order under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder, self._written = spark, folder, 0
        self._levels: list[tuple[int, DataFrame]] = []  # (batches held, suffixes)
        self._shared: list[DataFrame] = []

    def _store(self, suffixes: DataFrame) -> DataFrame:
        self._written += 1
        path = f"{self._folder}/level-{self._written}"
        in_order(suffixes).write.parquet(path)
        return self._spark.read.schema("key binary").parquet(path)

    def add(self, suffixes: DataFrame) -> None:
        """Index a batch of (key, n): merge equal levels, then pass it along all of them in order."""
        while len(self._levels) > 1 and self._levels[-1][0] == self._levels[-2][0]:
            (size, newer), (_, older) = self._levels.pop(), self._levels.pop()
            self._levels.append((2 * size, self._store(newer.unionByName(older))))
        counted = cut_lineage(suffixes.groupBy("key").agg(F.sum("n").alias("n")))
        self._shared.append(counted.where("n > 1").select("key"))
        fresh = together = counted.select("key")
        if self._levels:
            for _, level in self._levels:
                together = together.unionByName(level)
            self._shared.append(cut_lineage(in_order(together).mapInArrow(like_the_last, "key binary")))
        self._levels.append((1, fresh))

    def shared(self) -> DataFrame:
        """Every ``key`` met in two places so far."""
        found = self._shared[0]
        for more in self._shared[1:]:
            found = found.unionByName(more)
        return found.distinct()


def close_look(around: DataFrame, length: int) -> DataFrame:
    """Compare all strings of ``length`` bytes in runs that begin alike.

    ``around`` has ``key``, ``run``, the run's bytes as ``piece``, and whether the key is
    ``hot``. Returns ``key``, ``run`` and the covered parts of the piece, ``since`` and
    ``until``. Runs of a key meet in one task; those of a hot key are spread, and the hashes of
    their strings are counted instead.
    """
    names = ["key", "run", "since", "until", "string"]
    types = (pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int64())

    def strings(key: np.ndarray, run: np.ndarray, pieces: np.ndarray) -> pa.RecordBatch:
        hashes = [Rolling(piece).every(length).view(np.int64) for piece in pieces]
        sizes = [len(h) for h in hashes]
        since = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])
        columns = (np.repeat(key, sizes), np.repeat(run, sizes), since, since + np.int32(length), np.concatenate(hashes))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, key, run, hot, pieces in whole_groups(batches):
            hot = hot.astype(bool)
            spread = np.flatnonzero(hot)
            for at in range(0, len(spread), 512):
                part = spread[at : at + 512]
                yield strings(key[part], run[part], pieces[part])
            key, run, pieces = key[~hot], run[~hot], pieces[~hot]
            if not len(pieces):
                continue
            hashes = [Rolling(piece).every(length) for piece in pieces]
            sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
            _, number, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
            repeated = counts[number] > 1
            ends = np.cumsum(sizes)
            edge = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
            begins, stops = edge[::2], edge[1::2]
            owner = np.searchsorted(ends, begins, side="right")
            rows = []
            for begin, stop, piece in zip(begins.tolist(), stops.tolist(), owner.tolist()):
                while begin < stop:  # repeats can lead from one piece into the next
                    base, end = int(ends[piece] - sizes[piece]), min(stop, int(ends[piece]))
                    rows.append((key[piece], run[piece], begin - base, end - base - 1 + length))
                    begin, piece = end, piece + 1
            columns = [*(zip(*rows) if rows else [()] * 4), [None] * len(rows)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    group = F.when(F.col("hot"), F.col("run").cast("string").cast("binary")).otherwise(F.col("key")).alias("group")
    dealt = around.select(group, "key", "run", "hot", "piece").repartition("group").sortWithinPartitions("group")
    found = cut_lineage(dealt.mapInArrow(look, "key binary, run bigint, since int, until int, string bigint"))
    counted = found.where("string IS NOT NULL")
    repeated = counted.groupBy("key", "string").agg(F.count("*").alias("n")).where("n > 1")
    # Neighbouring strings form one span; a run has fewer strings than ``length``.
    span = F.col("since") - F.row_number().over(Window.partitionBy("key", "run").orderBy("since"))
    spans = counted.join(repeated, ["key", "string"], "left_semi").withColumn("span", span)
    joined = spans.groupBy("key", "run", "span").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("span")
    return found.where("string IS NULL").drop("string").unionByName(joined)


def squeezed(texts: DataFrame) -> DataFrame:
    """``text`` replaced by ``data``, its compressed bytes, and their number ``n_bytes``.

    Each text is sent to other machines whole, and takes a third less room there than Spark's own
    compression of shuffled rows leaves it.
    """

    def row(*values):
        data = values[-1].encode()
        return [(*values[:-1], len(data), pa.compress(data, codec="zstd", asbytes=True))]

    others = [c for c in texts.columns if c != "text"]
    kinds = "".join(f"`{c}` {texts.schema[c].dataType.simpleString()}, " for c in others)
    return map_rows(texts.select(*others, "text"), lambda: row, f"{kinds}n_bytes bigint, data binary")


def unsqueezed(data: bytes, n_bytes: int) -> bytes:
    return pa.decompress(data, decompressed_size=n_bytes, codec="zstd", asbytes=True)


def pieces_of(texts: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes of runs, ``piece``, with their ``key``, ``run`` and ``hot``.

    ``places`` says where they are: ``text_id``, ``start`` and ``last``. Each text is opened once
    for all its places.
    """
    once = squeezed(texts).groupBy("text_id").agg(F.first(F.struct("data", "n_bytes")).alias("text"))  # copies would send the same pieces
    by_text = places.groupBy("text_id").agg(F.collect_list(F.struct("key", "run", "hot", "start", "last")).alias("places"))

    def row(data, n_bytes, places):
        text = unsqueezed(data, n_bytes)
        return [(p["key"], p["run"], p["hot"], text[p["start"] : p["last"] + length]) for p in places]

    around = once.join(by_text, "text_id").select("text.data", "text.n_bytes", "places")
    return map_rows(around, lambda: row, "key binary, run bigint, hot boolean, piece binary")


def repeated_spans(texts: DataFrame, length: int = LENGTH, batches: int = BATCHES) -> DataFrame:
    """``text_id`` and ``spans``, the byte spans that repeat elsewhere, for texts that have any.

    ``texts`` has ``text_id`` (equal for equal texts) and ``text``. Spans can overlap.
    """
    spark = texts.sparkSession
    ship_package(spark)
    texts = texts.select("text_id", "text").where(F.octet_length("text") >= length)
    packed = map_rows(
        texts,
        lambda: lambda text_id, text: [(text_id, find_runs(text.encode(), length).tobytes())],
        "text_id binary, runs binary",
    )
    # Copies of a text have the same runs, so one set stands for all of them.
    packed = cut_lineage(packed.groupBy("text_id").agg(F.first("runs").alias("runs"), F.count("*").alias("copies")))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                ids, blobs, copies = (c.to_pylist() for c in batch.slice(at, 1024).columns)
                runs = np.frombuffer(b"".join(blobs), RUN)
                sizes = [len(b) // RUN.itemsize for b in blobs]
                owner = pa.array(np.repeat(np.arange(len(ids)), sizes))
                keys = pa.Array.from_buffers(pa.binary(SEED), len(runs), [None, pa.py_buffer(runs["key"].tobytes())])
                columns = [pa.array(ids, pa.binary()).take(owner), keys.cast(pa.binary()), *(pa.array(np.ascontiguousarray(runs[c])) for c in RUN.names[1:])]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.repeat(copies, sizes))], names=["text_id", *RUN.names, "copies"])

    runs = packed.mapInArrow(unpack, "text_id binary, key binary, run bigint, start int, last int, n int, copies bigint")
    index = SuffixLevels(spark, new_run_dir(spark, "suffix-levels"))
    suffixes = runs.where("n > 0").select("key", (F.col("n") * F.col("copies")).alias("n"))
    for batch in range(batches):
        index.add(suffixes.where(F.pmod(F.xxhash64("text_id"), F.lit(batches)) == batch))

    # Texts with copies go whole, and repeats within a text are known; the rest is looked up.
    worth = cut_lineage(runs.where("n > 0").join(index.shared(), "key"))
    place = F.min(F.struct("text_id", "start", "last")).alias("place")
    by_run = cut_lineage(worth.groupBy("key", "run").agg(F.sum(F.col("n") * F.col("copies")).alias("n"), place))
    several = by_run.groupBy("key").agg(F.count("*").alias("runs")).where("runs > 1")
    edges = by_run.join(several, "key").select("key", "run", "place.*", (F.col("runs") > HOT_RUNS).alias("hot"))
    looked = close_look(pieces_of(texts, edges, length), length)
    whole = by_run.where("n > 1").select("key", "run", F.lit(0).alias("since"), (F.col("place.last") - F.col("place.start") + length).alias("until"))
    covered = worth.where("copies = 1 and n = 1").join(looked.unionByName(whole), ["key", "run"])
    spans = (
        covered.select("text_id", (F.col("start") + F.col("since")).alias("since"), (F.col("start") + F.col("until")).alias("until"))
        .unionByName(runs.where("n = 0 or copies > 1").select("text_id", F.col("start").alias("since"), (F.col("last") + length).alias("until")))
    )
    return spans.groupBy("text_id").agg(F.collect_set(F.struct("since", "until")).alias("spans"))


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The text without the spans, the number of bytes removed and of the runs they formed."""
    kept, removed, joined, at = [], 0, 0, 0
    end = -1
    for since, until in sorted(spans):
        if since > end:
            joined += 1
            kept.append(text[at:since])
        removed += max(0, until - max(since, end))
        end = max(end, until)
        at = end
    return b"".join([*kept, text[at:]]), removed, joined


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes of strings that also start anywhere else.

    A byte goes if a string of ``length`` bytes that covers it starts at a second place, in
    the same document or another; all are judged on the input. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes that stay, ``kept``, which may
    begin or end within a character. A NULL text counts as empty; shorter texts stay whole.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("text_id", F.unhex(F.md5("text")))
    marked = squeezed(texts).join(repeated_spans(texts, length), "text_id", "left")

    def start():
        def row(doc_id, data, n_bytes, spans):
            kept, removed, joined = cut(unsqueezed(data, n_bytes), [(s["since"], s["until"]) for s in spans or ()])
            return [(doc_id, n_bytes, removed, joined, kept)]

        return row

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(marked.select("doc_id", "data", "n_bytes", "spans"), start, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
