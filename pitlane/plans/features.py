"""What was known of each entry before its race: the feature table that race models train on.

Only races of an earlier date count, so no feature can see the race it describes or another
one of the same day. Each feature is first totalled per race day, then summed over earlier
days, and looked up by day. A driver's window therefore holds race days, not entries, and
the look-ups of a driver with very many entries spread over those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.plans.entries import ENTRIES_SQL

RECENT = 5  # finishes that make up a driver's recent form


def _before(*keys: str, days: int | None = None):
    """The rows of earlier race days of the same keys, all or the latest few."""
    start = Window.unboundedPreceding if days is None else -days
    return Window.partitionBy(*keys).orderBy("race_date").rowsBetween(start, -1)


def entry_features_before_race(entries: DataFrame, qualifying: DataFrame, recent: int = RECENT) -> DataFrame:
    """One row per entry with its driver's and team's record before the race date.

    An entry without a race date has no earlier ones and is never an earlier one itself.
    Without anything to go by, counts and sums are 0 and the other features NULL.
    """
    dated = entries.where(F.col("race_date").isNotNull()).withColumn("points", F.coalesce("points", F.lit(0.0)))
    day = ["driver_id", "race_date"]

    latest_first = Window.partitionBy(*day).orderBy(F.desc("race_id"), F.desc("result_id"))
    last_of_day = (
        dated.select(*day, "race_id", "result_id", "position_order")
        .withColumn("_place", F.row_number().over(latest_first))
        .where(F.col("_place") <= recent)
        .groupBy(*day)
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("_place", "position_order"))), lambda r: r["position_order"]).alias("finishes"))
    )
    per_day = dated.groupBy(*day).agg(F.count(F.lit(1)).alias("starts"), F.sum("points").alias("points")).join(last_of_day, day)
    # The latest days come last in the window; every day holds at least one finish.
    latest = F.slice(F.flatten(F.reverse(F.collect_list("finishes").over(_before("driver_id", days=recent)))), 1, recent)
    drivers = per_day.select(
        *day,
        F.sum("starts").over(_before("driver_id")).alias("driver_starts"),
        F.sum("points").over(_before("driver_id")).alias("driver_points"),
        F.max("race_date").over(_before("driver_id")).alias("_last_date"),
        latest.alias("_latest"),
    ).select(
        *day,
        "driver_starts",
        "driver_points",
        (F.aggregate("_latest", F.lit(0).cast("bigint"), lambda total, place: total + place) / F.nullif(F.size("_latest"), F.lit(0))).alias("recent_finish"),
        F.date_diff("race_date", "_last_date").alias("days_since_last"),
    )
    at_circuit = ["driver_id", "race_circuit_id"]
    circuits = (
        dated.groupBy(*at_circuit, "race_date")
        .agg(F.min("position_order").alias("best"))
        .select(*at_circuit, "race_date", F.min("best").over(_before(*at_circuit)).alias("circuit_best"))
    )
    in_season = ["constructor_id", "race_year"]
    teams = (
        dated.groupBy(*in_season, "race_date")
        .agg(F.sum("points").alias("points"))
        .select(*in_season, "race_date", F.sum("points").over(_before(*in_season)).alias("team_points"))
    )
    slots = qualifying.groupBy("race_id", "driver_id").agg(F.min("position").alias("qualifying_position"))
    return (
        entries.select("result_id", "race_id", "driver_id", "constructor_id", "race_date", "race_circuit_id", "race_year")
        .join(drivers, day, "left")
        .join(circuits, [*at_circuit, "race_date"], "left")
        .join(teams, [*in_season, "race_date"], "left")
        .join(slots, ["race_id", "driver_id"], "left")
        .select(
            "result_id",
            "race_id",
            "driver_id",
            "constructor_id",
            F.coalesce("driver_starts", F.lit(0)).alias("driver_starts"),
            F.coalesce("driver_points", F.lit(0.0)).alias("driver_points"),
            "recent_finish",
            "circuit_best",
            "days_since_last",
            F.coalesce("team_points", F.lit(0.0)).alias("team_points"),
            "qualifying_position",
        )
    )


ENTRY_FEATURES_BEFORE_RACE_SQL = f"""{ENTRIES_SQL}
SELECT e.resultId AS result_id, e.raceId AS race_id, e.driverId AS driver_id, e.constructorId AS constructor_id,
       (SELECT count(*) FROM entries p WHERE p.driverId = e.driverId AND p.race_date < e.race_date) AS driver_starts,
       (SELECT coalesce(sum(points), 0) FROM entries p WHERE p.driverId = e.driverId AND p.race_date < e.race_date) AS driver_points,
       (SELECT list_avg(list(positionOrder ORDER BY race_date DESC, raceId DESC, resultId DESC)[1:5])
        FROM entries p WHERE p.driverId = e.driverId AND p.race_date < e.race_date) AS recent_finish,
       (SELECT min(positionOrder) FROM entries p
        WHERE p.driverId = e.driverId AND p.race_circuit_id = e.race_circuit_id AND p.race_date < e.race_date) AS circuit_best,
       (SELECT min(date_diff('day', p.race_date, e.race_date)) FROM entries p
        WHERE p.driverId = e.driverId AND p.race_date < e.race_date) AS days_since_last,
       (SELECT coalesce(sum(points), 0) FROM entries p
        WHERE p.constructorId = e.constructorId AND p.race_year = e.race_year AND p.race_date < e.race_date) AS team_points,
       (SELECT min(position) FROM qualifying q WHERE q.raceId = e.raceId AND q.driverId = e.driverId) AS qualifying_position
FROM entries e
"""
