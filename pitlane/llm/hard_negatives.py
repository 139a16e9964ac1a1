"""Hard negatives: for an anchor and each of its positives, the closest rows of other labels
that are similar, but clearly less so than the positive.

Rows are dealt to cells by their id, and every anchor visits every cell. Within a cell,
each vector is known by the means and deviations of its segments. The product of two
segments' means, plus or minus the product of their deviations, bounds the segments' inner
product, so most rows are ruled out on few numbers: first on few long segments, then on
shorter ones. Only the rest is scored exactly. Cells pass on their best few rows per
anchor, which Spark merges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.graph import cut_lineage
from pitlane.session import ship_package

SCALE = 256
ROWS_PER_CELL = 1 << 17
# Rows searched at a time; what they yield raises the bar for the next.
STRETCH = 1 << 13
SEGMENTS = (2, 8, 32)
# Inner products of whole numbers are exact in double precision up to here.
LARGEST_SCORE = 2.0**53


def whole_vectors(column: pa.Array) -> np.ndarray:
    """Vectors as rows of whole numbers, floor(256 * x); shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(lengths), int(lengths.max(initial=1))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that their products bound inner products."""
    parts = [p for p in np.array_split(vectors, segments, axis=1) if p.shape[1]]
    sizes = np.sqrt([p.shape[1] for p in parts])
    return np.column_stack([np.array([p.mean(axis=1) for p in parts]).T * sizes, np.array([p.std(axis=1) for p in parts]).T * sizes])


class Cell:
    """The rows of one cell, by label, ready to be searched for one anchor after another."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.lexsort((ids, labels))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.levels = [summary(self.vectors, n) for n in SEGMENTS] if len(ids) else []
        self.longest = float(np.sqrt((self.vectors**2).sum(axis=1).max(initial=0)))

    def stretches(self, label: int, same: bool) -> Iterator[tuple[int, int]]:
        """Rows with the label, or those without it, a stretch at a time."""
        first, last = np.searchsorted(self.labels, [label, label + 1])
        for start, end in [(first, last)] if same else [(0, first), (last, len(self.ids))]:
            for at in range(start, end, STRETCH):
                yield at, min(at + STRETCH, end)

    def scores(self, start: int, end: int, anchor: np.ndarray, levels: list, least: float, most: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of all rows of a stretch that score from ``least`` to ``most``."""
        left = np.arange(start, end)
        size = self.longest * float(np.sqrt(anchor @ anchor))
        if size * np.sqrt(len(anchor)) >= LARGEST_SCORE:
            raise ValueError("vectors are too long for exact scores")
        slack = 0.5 + 1e-9 * size  # covers rounding; scores are whole numbers
        for rows, own in zip(self.levels, levels):
            half = len(own) // 2
            middle, spread = rows[left, :half] @ own[:half], rows[left, half:] @ own[half:]
            left = left[(middle + spread + slack >= least) & (middle - spread - slack <= most)]
        scores = self.vectors[left] @ anchor
        within = (scores >= least) & (scores <= most)
        return self.ids[left[within]], scores[within].astype(np.int64)


def best(found: list[tuple[np.ndarray, np.ndarray]], most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` highest scores, ties by smaller id."""
    ids, scores = (np.concatenate(columns) for columns in zip(*found))
    order = np.lexsort((ids, -scores))[:most]
    return ids[order], scores[order]


NOTHING = (np.empty(0, np.int64), np.empty(0, np.int64))


def search_positives(cell: Cell, anchor_id: int, label: int, anchor: np.ndarray, levels: list, _, count: int) -> Iterator[tuple]:
    """The anchor's ``count`` best rows of its own label in the cell."""
    top = NOTHING
    for start, end in cell.stretches(label, same=True):
        ids, scores = cell.scores(start, end, anchor, levels, top[1][-1] if len(top[1]) == count else -np.inf, np.inf)
        other = ids != anchor_id
        top = best([top, (ids[other], scores[other])], count)
    for row, score in zip(*(c.tolist() for c in top)):
        yield anchor_id, row, score, None, None


def search_negatives(
    cell: Cell, anchor_id: int, label: int, anchor: np.ndarray, levels: list, positives: list, count: int, low: int, high: int
) -> Iterator[tuple]:
    """For each positive, the ``count`` best rows of other labels within its range of scores."""
    ranges = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in positives]
    tops = [NOTHING] * len(ranges)
    for start, end in cell.stretches(label, same=False):
        bars = [max(least, top[1][-1]) if len(top[1]) == count else least for (least, _), top in zip(ranges, tops)]
        ids, scores = cell.scores(start, end, anchor, levels, min(bars), max(most for _, most in ranges))
        for i, (least, most) in enumerate(ranges):
            within = (scores >= bars[i]) & (scores <= most)
            tops[i] = best([tops[i], (ids[within], scores[within])], count)
    for positive, top in zip(positives, tops):
        for row, score in zip(*(c.tolist() for c in top)):
            yield anchor_id, positive["id"], positive["score"], row, score


FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"


def visit_cells(rows: DataFrame, anchors: DataFrame, cells: int, search: Callable, *settings: int) -> DataFrame:
    """Run ``search`` for every anchor in every cell of rows; returns what it finds.

    A cell's rows reach its task first and stay there while the anchors pass by in batches.
    """
    every = F.explode(F.sequence(F.lit(0), F.lit(cells - 1)))
    visits = rows.select(F.pmod(F.xxhash64("id"), F.lit(cells)).cast("int").alias("cell"), F.lit(0).alias("part"), "id", "label", "vector", F.lit(None).cast("array<struct<id:bigint,score:bigint>>").alias("positives"))
    visits = visits.unionByName(anchors.select(every.alias("cell"), F.lit(1).alias("part"), "id", "label", "vector", "positives"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cell = [], None
        for batch in batches:
            is_anchor = batch.column("part").to_numpy() == 1
            held.append(batch.filter(pa.array(~is_anchor)))
            asking = batch.filter(pa.array(is_anchor))
            if not asking.num_rows:
                continue
            if cell is None:
                cell = _cell(held)
            found = []
            vectors = _fit(whole_vectors(asking.column("vector")), cell.vectors.shape[1])
            levels = [summary(vectors, n) for n in SEGMENTS]
            keys = (asking.column(name).to_pylist() for name in ("id", "label", "positives"))
            for i, (anchor_id, label, positives) in enumerate(zip(*keys)):
                found.extend(search(cell, anchor_id, label, vectors[i], [level[i] for level in levels], positives, *settings))
            columns = list(zip(*found)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[f.split()[0] for f in FOUND.split(", ")])

    return visits.repartitionById(cells, F.col("cell")).sortWithinPartitions("part", "id", "label", "vector").mapInArrow(run, FOUND)


def _fit(vectors: np.ndarray, width: int) -> np.ndarray:
    """Vectors cut or filled with zeros to a width; what a cell's vectors lack adds nothing to a score."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))


def _cell(batches: list[pa.RecordBatch]) -> Cell:
    ids = np.concatenate([b.column("id").to_numpy() for b in batches])
    labels = np.concatenate([b.column("label").to_numpy() for b in batches])
    parts = [whole_vectors(b.column("vector")) for b in batches]
    batches.clear()
    width = max(p.shape[1] for p in parts)
    first = np.r_[True, ids[1:] != ids[:-1]][: len(ids)]  # sorted, so that repeats of an id follow its first row
    return Cell(ids[first], labels[first], np.concatenate([_fit(p, width) for p in parts])[first])


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
) -> DataFrame:
    """Hard negatives of the rows that ``is_anchor`` chooses, one row per anchor, positive and rank.

    Components count as floor(256 * x) and scores are inner products of those. An anchor's
    positives are its ``positives`` best other rows of the same label. For each, the best
    ``negatives`` rows of other labels are returned that score from ``low`` to ``high``
    percent of the positive. Ties go to the smaller id.

    Rows with a NULL id, label, vector or component, or one that is not finite, take no part.
    Of rows that repeat an id, the one with the least label and vector counts. Vectors of
    unequal length are compared over the shorter one. An empty table gives no rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    names = {"id": rows[id_col].cast("bigint"), "label": rows[label_col].cast("bigint"), "vector": rows[vector_col]}
    unfit = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.select(*[c.alias(n) for n, c in names.items()], F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    usable = usable.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(~unfit)
    cells = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // ROWS_PER_CELL))

    first = F.min(F.struct("label", "vector")).alias("first")
    anchors = cut_lineage(usable.groupBy("id").agg(first, F.max("anchor").alias("anchor")).where("anchor").select("id", "first.*"))
    by_score = [F.desc("positive_score"), F.asc("positive_id")]
    nearest = (
        visit_cells(usable, anchors.withColumn("positives", F.lit(None).cast("array<struct<id:bigint,score:bigint>>")), cells, search_positives, positives)
        .withColumn("place", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*by_score)))
        .where(F.col("place") <= positives)
        .groupBy(F.col("anchor_id").alias("id"))
        .agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    )
    asking = cut_lineage(anchors.join(nearest, "id"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), F.asc("negative_id"))
    return (
        visit_cells(usable, asking, cells, search_negatives, negatives, low, high)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
