"""Title chances at mid-season, by playing out the races still to come many times.

Every future race repeats a past one, drawn at random for all drivers at once. A play-out is
therefore fully told by how often each past race is drawn, and those counts follow from the
season and the number of the play-out alone. Any task can draw them again, so a season's
drivers need not meet in one task: tasks report the best totals among the drivers they hold,
and Spark compares these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.session import ship_package

# Play-outs per season. A chance is off by 0.004 at most in two of three cases, by 0.02 practically never.
BLOCKS, PER_BLOCK = 32, 512
LEADERS = "race_year int, playout int, driver_id bigint, total double"


def draw_counts(year: int, block: int, run: int, left: int) -> np.ndarray:
    """How often each of ``run`` past races is drawn for ``left`` future ones, one row per play-out of the block."""
    return np.random.default_rng([year, block]).multinomial(left, np.full(run, 1 / run), size=PER_BLOCK)


def _leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by season and block, those drivers that lead a play-out, ties included."""
    current, counts, best = None, None, None
    leading: list[tuple[int, np.ndarray]] = []

    def report() -> pa.RecordBatch:
        rows = [(driver, n) for driver, totals in leading for n in np.flatnonzero(totals == best)]
        year, block = current
        drivers, playouts = ([r[k] for r in rows] for k in (0, 1))
        columns = [
            pa.array([year] * len(rows), pa.int32()),
            pa.array([block * PER_BLOCK + n for n in playouts], pa.int32()),
            pa.array(drivers, pa.int64()),
            pa.array(best[playouts], pa.float64()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["race_year", "playout", "driver_id", "total"])

    for batch in batches:
        for row in batch.to_pylist():
            if (row["race_year"], row["block"]) != current:
                if leading:
                    yield report()
                current, leading, best = (row["race_year"], row["block"]), [], np.full(PER_BLOCK, -np.inf)
                counts = draw_counts(*current, row["races_run"], row["races_left"])
            races = [r["race_number"] - 1 for r in row["scored"]]
            # Rounded, so that equal totals are equal whatever the order of their sums.
            totals = np.round(row["points_so_far"] + counts[:, races] @ np.array([r["points"] for r in row["scored"]], float), 6)
            if np.any(totals >= best):
                best = np.maximum(best, totals)
                leading.append((row["driver_id"], totals))
                if len(leading) > PER_BLOCK:  # those overtaken since can go
                    leading = [(driver, known) for driver, known in leading if np.any(known == best)]
    if leading:
        yield report()


def season_title_odds(entries: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and driver: races left at half-way, points so far and the chance of the title.

    The first half of a season's races with entries, by date text and race id, is run; an odd
    one counts as run. NULL points count 0. Of k drivers level at the top, each has 1/k of
    the title.
    """
    ship_package(entries.sparkSession)
    season = Window.partitionBy("race_year")
    calendar = (
        races.join(entries.select("race_id").distinct(), "race_id", "left_semi")
        .select(
            "race_id",
            F.row_number().over(season.orderBy("date", "race_id")).alias("race_number"),
            F.count(F.lit(1)).over(season).cast("int").alias("races"),
        )
        .withColumn("races_run", F.ceil(F.col("races") / 2).cast("int"))
        .where(F.col("race_number") <= F.col("races_run"))
    )
    drivers = (
        entries.select("race_id", "race_year", "driver_id", "points")
        .join(calendar, "race_id")
        .groupBy("race_year", "driver_id", "races", "races_run", "race_number")
        .agg(F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"))
        .groupBy("race_year", "driver_id", "races_run", (F.col("races") - F.col("races_run")).alias("races_left"))
        .agg(
            F.sum("points").alias("points_so_far"),
            F.collect_list(F.when(F.col("points") != 0, F.struct("race_number", "points"))).alias("scored"),
        )
    )
    # Who has not scored in a season cannot pass one who has. Where nobody has, all are level.
    order = ["race_year", "block"]
    blocks = drivers.where(F.size("scored") > 0).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
    leaders = blocks.repartitionByRange(*order, "driver_id").sortWithinPartitions(*order).mapInArrow(_leaders, LEADERS)
    playout = Window.partitionBy("race_year", "playout")  # a row per task and driver level at its top
    chances = (
        leaders.withColumn("best", F.max("total").over(playout))
        .where(F.col("total") == F.col("best"))
        .withColumn("level", F.count(F.lit(1)).over(playout))
        .groupBy("race_year", "driver_id")
        .agg((F.sum(1 / F.col("level")) / (BLOCKS * PER_BLOCK)).alias("title_chance"))
    )
    pointless = drivers.groupBy("race_year").agg((1 / F.count(F.lit(1))).alias("even"), F.max(F.size("scored")).alias("most"))
    even = pointless.where(F.col("most") == 0).select("race_year", "even")
    return (
        drivers.join(chances, ["race_year", "driver_id"], "left")
        .join(even, "race_year", "left")
        .select("race_year", "driver_id", "races_left", "points_so_far", F.coalesce("title_chance", "even", F.lit(0.0)).alias("title_chance"))
    )
