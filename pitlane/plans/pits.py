"""Pit-stop analyses over processed pit_stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions import clock_seconds, digits_to_long
from pitlane.plans.laps import PLACEHOLDER_DRIVER, lap_positions

PIT_COLUMNS = ("race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds")
# Two stops count as simultaneous when their times of day are at most this many seconds apart.
SIMULTANEOUS_SECONDS = 10

# Reference SQL helpers: the second of day of an HH:mm:ss text, NULL when it does not parse.
_CLOCK_SQL = """CASE WHEN regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND CAST(substr(time, 1, 2) AS INTEGER) < 24 AND CAST(substr(time, 4, 2) AS INTEGER) < 60
          AND CAST(substr(time, 7, 2) AS INTEGER) < 60
     THEN CAST(substr(time, 1, 2) AS INTEGER) * 3600 + CAST(substr(time, 4, 2) AS INTEGER) * 60
          + CAST(substr(time, 7, 2) AS INTEGER) END"""


def distinct_stops(pit_stops: DataFrame) -> DataFrame:
    return pit_stops.select(*PIT_COLUMNS).dropDuplicates()


def pit_stop_summary_per_race(pit_stops: DataFrame) -> DataFrame:
    """Per race: stops, cars that stopped, mean and fastest stop duration in ms."""
    stops = distinct_stops(pit_stops).withColumn("duration_ms", digits_to_long("milliseconds"))
    return stops.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.countDistinct("driver_id").alias("cars"),
        F.avg("duration_ms").alias("mean_ms"),
        F.min("duration_ms").alias("fastest_ms"),
    )


PIT_STOP_SUMMARY_PER_RACE_SQL = """
WITH stops AS (
    SELECT DISTINCT * FROM pit_stops
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(trim(milliseconds), '[0-9]+') THEN TRY_CAST(trim(milliseconds) AS BIGINT) END AS ms
    FROM stops
)
SELECT raceId AS race_id, count(*) AS stops, count(DISTINCT driverId) AS cars,
       avg(ms) AS mean_ms, min(ms) AS fastest_ms
FROM timed GROUP BY raceId
"""


def simultaneous_pit_stops(pit_stops: DataFrame, within_seconds: int = SIMULTANEOUS_SECONDS) -> DataFrame:
    """Pairs of stops of different cars in one race at most ``within_seconds`` apart.

    A band join: stops are bucketed by time of day into buckets as wide as the band, and
    each stop meets only the stops of its own and the two neighbouring buckets, so the
    join never pairs every stop of a race with every other.
    """
    timed = distinct_stops(pit_stops).withColumn("sec", clock_seconds("time")).where(F.col("sec").isNotNull())
    width = max(int(within_seconds), 1)
    a = timed.select(
        "race_id",
        F.col("driver_id").alias("driver_a"),
        F.col("stop").alias("stop_a"),
        F.col("sec").alias("sec_a"),
        F.explode(F.array(*[(F.floor(F.col("sec") / width) + d).cast("bigint") for d in (-1, 0, 1)])).alias("bucket"),
    )
    b = timed.select(
        "race_id",
        F.col("driver_id").alias("driver_b"),
        F.col("stop").alias("stop_b"),
        F.col("sec").alias("sec_b"),
        F.floor(F.col("sec") / width).cast("bigint").alias("bucket"),
    )
    pairs = a.join(b, ["race_id", "bucket"]).where(
        (F.col("driver_a") < F.col("driver_b")) & (F.abs(F.col("sec_a") - F.col("sec_b")) <= within_seconds)
    )
    return pairs.select(
        "race_id",
        "driver_a",
        "stop_a",
        "driver_b",
        "stop_b",
        F.abs(F.col("sec_a") - F.col("sec_b")).cast("int").alias("seconds_apart"),
    )


SIMULTANEOUS_PIT_STOPS_SQL = f"""
WITH stops AS (SELECT DISTINCT * FROM pit_stops),
timed AS (SELECT raceId, driverId, stop, {_CLOCK_SQL} AS sec FROM stops)
SELECT a.raceId AS race_id, a.driverId AS driver_a, a.stop AS stop_a, b.driverId AS driver_b, b.stop AS stop_b,
       CAST(abs(a.sec - b.sec) AS INTEGER) AS seconds_apart
FROM timed a JOIN timed b ON a.raceId = b.raceId AND a.driverId < b.driverId AND abs(a.sec - b.sec) <= 10
WHERE a.sec IS NOT NULL AND b.sec IS NOT NULL
"""


def undercut_outcomes(pit_stops: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Every attempt to pass the car directly ahead by stopping before it.

    The attacker is one place behind the defender on the lap before its stop. The defender
    stops later, and the attacker not again until a lap after that. The attempt worked if
    the attacker is then ahead; that is NULL if the feed does not tell one of the places.
    Cars filed under the placeholder driver have no known place.

    Places are looked up by the lap of the feed, so its laps are dealt out once for all
    lookups of a car and once more to find the car ahead.
    """
    stops = pit_stops.select("race_id", "driver_id", "lap").distinct()
    laps = lap_times.where((F.col("driver_id") != PLACEHOLDER_DRIVER) & F.col("race_id").isNotNull() & F.col("lap").isNotNull())
    places = lap_positions(laps).where(F.col("position").isNotNull())

    def with_place(cars: DataFrame, who: str, lap, how: str) -> DataFrame:
        """``cars`` with the place that car ``who`` had at ``lap``."""
        asked = cars.withColumns({"driver_id": F.col(f"{who}_id"), "lap": lap})
        return asked.join(places, ["race_id", "driver_id", "lap"], how).withColumnRenamed("position", f"{who}_place").drop("driver_id", "lap")

    next_stop = F.lead("lap").over(Window.partitionBy("race_id", "driver_id").orderBy("lap"))
    attackers = stops.select("race_id", F.col("driver_id").alias("attacker_id"), F.col("lap").alias("attacker_lap"), next_stop.alias("again"))
    behind = with_place(attackers, "attacker", F.col("attacker_lap") - 1, "inner")
    ahead = places.withColumnRenamed("driver_id", "defender_id")
    answers = stops.select("race_id", F.col("driver_id").alias("defender_id"), F.col("lap").alias("defender_lap"))
    attempts = (
        behind.withColumns({"lap": F.col("attacker_lap") - 1, "position": F.col("attacker_place") - 1})
        .join(ahead, ["race_id", "lap", "position"])
        .join(answers, ["race_id", "defender_id"])
        .where("defender_lap >= attacker_lap")
        .groupBy("race_id", "attacker_id", "defender_id", "attacker_lap", "again")
        .agg(F.min("defender_lap").alias("defender_lap"))
        .where("defender_lap > attacker_lap and (again is null or again > defender_lap + 1)")
    )
    for who in ("attacker", "defender"):
        attempts = with_place(attempts, who, F.col("defender_lap") + 1, "left")
    return attempts.select(
        "race_id", "attacker_id", "defender_id", "attacker_lap", "defender_lap", (F.col("attacker_place") < F.col("defender_place")).alias("succeeded")
    )


UNDERCUT_OUTCOMES_SQL = """
WITH stops AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
places AS (
    SELECT raceId, driverId, lap, min(position) AS place FROM lap_times WHERE driverId <> 1
    GROUP BY raceId, driverId, lap HAVING min(position) = max(position)
),
attempts AS (
    SELECT a.raceId, a.driverId AS attacker, b.driverId AS defender, a.lap,
           (SELECT min(s.lap) FROM stops s WHERE s.raceId = a.raceId AND s.driverId = b.driverId AND s.lap >= a.lap) AS answer
    FROM stops a
    JOIN places p ON p.raceId = a.raceId AND p.driverId = a.driverId AND p.lap = a.lap - 1
    JOIN places b ON b.raceId = a.raceId AND b.lap = a.lap - 1 AND b.place = p.place - 1
)
SELECT t.raceId AS race_id, attacker AS attacker_id, defender AS defender_id, t.lap AS attacker_lap, answer AS defender_lap,
       p.place < q.place AS succeeded
FROM attempts t
LEFT JOIN places p ON p.raceId = t.raceId AND p.driverId = attacker AND p.lap = answer + 1
LEFT JOIN places q ON q.raceId = t.raceId AND q.driverId = defender AND q.lap = answer + 1
WHERE answer > t.lap AND NOT EXISTS (
    SELECT 1 FROM stops s WHERE s.raceId = t.raceId AND s.driverId = attacker AND s.lap > t.lap AND s.lap <= answer + 1
)
"""
