"""Live jobs over streamed lap times and pit stops.

Each function maps a raw stream (provider column names) to a streaming DataFrame; the
runner in ``pitlane.streaming.runner`` decides where results go. Aggregations keep one
small state per key (race, or race and car), so the state grows with the number of races,
not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from pitlane.functions import clock_seconds, seconds_to_clock
from pitlane.plans.ingest import standardise
from pitlane.session import ship_package

PLACEHOLDER_DRIVER = 1
# Pit stops are counted in windows of this many seconds of the time of day.
PIT_WINDOW_SECONDS = 900
# A lap row is too late when its lap is more than this many laps behind the race's lead.
LATENESS_LAPS = 5
# A lap counts as reached by the race once this many rows have reported it.
PROGRESS_CARS = 3


def fastest_lap_per_race(laps: DataFrame) -> DataFrame:
    """Per race: the least lap time so far and the number of rows seen."""
    return laps.groupBy(F.col("raceId").alias("race_id")).agg(
        F.min("milliseconds").alias("best_ms"), F.count(F.lit(1)).alias("rows_seen")
    )


def live_race_leaderboard(laps: DataFrame) -> DataFrame:
    """Per race and car: latest lap seen, the best position at that lap and rows seen.

    ``max`` over a (lap, -position) pair picks the greatest lap and, among its rows, the
    least position in one mergeable aggregate, whatever order rows arrive in.
    """
    cars = laps.where(~F.col("driverId").eqNullSafe(PLACEHOLDER_DRIVER))
    agg = cars.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.max(F.struct(F.col("lap").alias("lap"), (-F.col("position")).alias("neg_position"))).alias("latest"),
        F.count(F.lit(1)).alias("laps_seen"),
    )
    return agg.select(
        "race_id",
        "driver_id",
        F.col("latest.lap").alias("last_lap"),
        (-F.col("latest.neg_position")).alias("position"),
        "laps_seen",
    )


def pit_stops_by_window(stops: DataFrame, window_seconds: int = PIT_WINDOW_SECONDS) -> DataFrame:
    """Per race and time-of-day window: distinct stops and distinct cars.

    Rows whose time does not parse are left out; exact repeats are removed by streaming
    de-duplication before counting.
    """
    cols = stops.columns
    sec = clock_seconds("time")
    timed = stops.withColumn("_sec", sec).where(F.col("_sec").isNotNull()).dropDuplicates(cols)
    windowed = timed.withColumn("window_start", seconds_to_clock(F.col("_sec") - F.col("_sec") % window_seconds))
    return windowed.groupBy(F.col("raceId").alias("race_id"), "window_start").agg(
        F.count(F.lit(1)).alias("stops"), F.size(F.collect_set("driverId")).cast("bigint").alias("cars")
    )


LATENESS_OUTPUT = StructType(
    [
        StructField("race_id", LongType()),
        StructField("progress_lap", IntegerType()),
        StructField("accepted_rows", LongType()),
        StructField("dropped_rows", LongType()),
        StructField("best_ms", IntegerType()),
        StructField("mean_ms", DoubleType()),
    ]
)
LATENESS_STATE = StructType(
    [
        StructField("progress", LongType()),
        StructField("open_laps", ArrayType(LongType())),
        StructField("open_counts", ArrayType(LongType())),
        StructField("accepted", LongType()),
        StructField("dropped", LongType()),
        StructField("best_ms", LongType()),
        StructField("sum_ms", DoubleType()),
        StructField("timed", LongType()),
    ]
)
NO_PROGRESS = -(2**40)


def _lateness_step(limit: int, cars: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (race_id,) = key
        rows = pd.concat(list(batches), ignore_index=True)
        rows = rows.sort_values(["_mtime", "_path", "_row", "lap"], kind="stable", ignore_index=True)
        if state.exists:
            progress, open_laps, open_counts, accepted, dropped, best, sum_ms, timed = state.get
            prior = dict(zip(open_laps or [], open_counts or []))
        else:
            progress, prior, accepted, dropped, best, sum_ms, timed = NO_PROGRESS, {}, 0, 0, None, 0.0, 0
        lap = rows["lap"].fillna(NO_PROGRESS).astype("int64")
        # How many rows of the same lap have arrived up to and including this one.
        seen = lap.groupby(lap).cumcount().to_numpy() + 1 + lap.map(prior).fillna(0).astype("int64").to_numpy()
        completes = np.where(seen == cars, lap.to_numpy(), NO_PROGRESS)
        after = np.maximum.accumulate(np.maximum(completes, progress)) if len(lap) else np.array([], dtype="int64")
        before = np.concatenate([[progress], after[:-1]]) if len(lap) else after
        late = lap.to_numpy() < before - limit
        kept = rows[~late]
        ms = kept["milliseconds"].dropna().astype("int64")
        accepted += int(len(kept))
        dropped += int(late.sum())
        if len(ms):
            best = int(ms.min()) if best is None else min(int(best), int(ms.min()))
            sum_ms += float(ms.sum())
            timed += int(len(ms))
        progress = int(after[-1]) if len(after) else progress
        counts = pd.Series(prior, dtype="int64").add(lap.value_counts(), fill_value=0)
        counts = counts[counts.index > progress]
        state.update(
            (progress, [int(x) for x in counts.index], [int(x) for x in counts.values], accepted, dropped, best, sum_ms, timed)
        )
        yield pd.DataFrame(
            {
                "race_id": [race_id],
                "progress_lap": [progress if progress > NO_PROGRESS else None],
                "accepted_rows": [accepted],
                "dropped_rows": [dropped],
                "best_ms": [best],
                "mean_ms": [sum_ms / timed if timed else None],
            }
        )

    return step


def laps_with_lateness_limit(laps: DataFrame, limit: int = LATENESS_LAPS, cars: int = PROGRESS_CARS) -> DataFrame:
    """Per-race lap aggregates that drop rows arriving too late for the race's progress.

    A race's progress is the highest lap that at least ``cars`` rows have reported, so a
    stray early row cannot move it. A row is late when its lap is more than ``limit`` laps
    behind the progress its race had made before the row arrived. Arrival order is the
    order of delivery: file time, file name and row position in the file. Text formats
    have no row position; there a file's part counts as delivered at once, lap by lap. Each race keeps one small state record: its progress, the lap counts above it
    and the running aggregates.
    """
    ship_package(laps.sparkSession)
    known = laps.select("_metadata").schema["_metadata"].dataType.fieldNames()
    with_arrival = laps.select(
        "raceId",
        "lap",
        "milliseconds",
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.row_index" if "row_index" in known else "_metadata.file_block_start").alias("_row"),
    )
    return with_arrival.groupBy("raceId").applyInPandasWithState(
        _lateness_step(limit, cars),
        LATENESS_OUTPUT,
        LATENESS_STATE,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def lap_times_ingest(laps: DataFrame) -> DataFrame:
    """Raw lap rows → processed lap_times rows, stamped with their micro-batch's time."""
    return standardise("lap_times", laps)


# Final states of the keyed live jobs in DuckDB SQL over the raw tables.
FASTEST_LAP_PER_RACE_SQL = """
SELECT raceId AS race_id, min(milliseconds) AS best_ms, count(*) AS rows_seen FROM lap_times GROUP BY raceId
"""

LIVE_RACE_LEADERBOARD_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, max(lap) AS last_lap,
       arg_max(position, struct_pack(l := lap, p := -position)) AS position, count(*) AS laps_seen
FROM lap_times WHERE driverId IS DISTINCT FROM 1 GROUP BY raceId, driverId
"""

PIT_STOPS_BY_WINDOW_SQL = """
WITH stops AS (SELECT DISTINCT * FROM pit_stops),
timed AS (
    SELECT raceId, driverId,
           CASE WHEN regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND CAST(substr(time, 1, 2) AS INTEGER) < 24 AND CAST(substr(time, 4, 2) AS INTEGER) < 60
                 AND CAST(substr(time, 7, 2) AS INTEGER) < 60
                THEN CAST(substr(time, 1, 2) AS INTEGER) * 3600 + CAST(substr(time, 4, 2) AS INTEGER) * 60
                     + CAST(substr(time, 7, 2) AS INTEGER) END AS sec
    FROM stops
),
windowed AS (SELECT raceId, driverId, sec - sec % 900 AS w FROM timed WHERE sec IS NOT NULL)
SELECT raceId AS race_id, printf('%02d:%02d:%02d', w // 3600, (w % 3600) // 60, w % 60) AS window_start,
       count(*) AS stops, count(DISTINCT driverId) AS cars
FROM windowed GROUP BY raceId, w
"""
