"""What happened on track, read from the lap feed: fights between two cars and phases when
the whole field was slowed.

Both look for unbroken runs of laps. Within a run, lap number minus row number is constant,
which names the run without comparing laps pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.plans.laps import GAP_TO_LEADER_PER_LAP_SQL, cumulative_times, distinct_laps

CLOSE_MS = 1000
BATTLE_LAPS = 3
SLOWED = 1.25  # times the usual pace


def close_battles(lap_times: DataFrame, within_ms: int = CLOSE_MS, least_laps: int = BATTLE_LAPS) -> DataFrame:
    """Runs of laps at whose ends the same two cars were at most ``within_ms`` apart.

    Each car meets only those that finish the lap within that time after it, so a lap costs the
    cars that run close together, not every pair of the field.
    """
    here = Window.partitionBy("race_id", "lap").orderBy("cumulative_ms").rangeBetween(0, within_ms)
    cars = cumulative_times(lap_times).where(F.col("cumulative_ms").isNotNull()).select(
        "race_id", "lap", "driver_id", "cumulative_ms", F.collect_list(F.struct("driver_id", "cumulative_ms")).over(here).alias("behind")
    )
    apart = F.col("other.cumulative_ms") - F.col("cumulative_ms")
    leads = F.col("driver_id") < F.col("other.driver_id")
    pair = ["race_id", "driver_a", "driver_b"]
    # Cars with equal times find each other; one of the two finds is kept.
    close = (
        cars.withColumn("other", F.explode("behind"))
        .where((F.col("driver_id") != F.col("other.driver_id")) & ((apart > 0) | leads))
        .select(
            "race_id",
            F.least("driver_id", "other.driver_id").alias("driver_a"),
            F.greatest("driver_id", "other.driver_id").alias("driver_b"),
            "lap",
            apart.alias("apart_ms"),
            F.when(apart > 0, leads).alias("a_leads"),
        )
    )
    run = F.col("lap") - F.row_number().over(Window.partitionBy(*pair).orderBy("lap"))
    earlier = Window.partitionBy(*pair, "run").orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    return (
        close.withColumn("run", run)
        .withColumn("led_before", F.last("a_leads", ignorenulls=True).over(earlier))
        .groupBy(*pair, "run")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            F.min("apart_ms").alias("closest_ms"),
            F.count_if(F.col("a_leads") != F.col("led_before")).alias("lead_changes"),
        )
        .where(F.col("last_lap") - F.col("first_lap") + 1 >= least_laps)
        .drop("run")
    )


CLOSE_BATTLES_SQL = f"""
WITH times AS (SELECT * FROM ({GAP_TO_LEADER_PER_LAP_SQL}) WHERE cumulative_ms IS NOT NULL),
close AS (
    SELECT a.race_id, a.driver_id AS driver_a, b.driver_id AS driver_b, a.lap, abs(a.cumulative_ms - b.cumulative_ms) AS apart,
           CASE WHEN a.cumulative_ms < b.cumulative_ms THEN a.driver_id WHEN a.cumulative_ms > b.cumulative_ms THEN b.driver_id END AS leader
    FROM times a JOIN times b ON a.race_id = b.race_id AND a.lap = b.lap AND a.driver_id < b.driver_id
    WHERE abs(a.cumulative_ms - b.cumulative_ms) <= 1000
),
battles AS (
    SELECT s.race_id, s.driver_a, s.driver_b, s.lap AS first_lap, min(e.lap) AS last_lap
    FROM close s JOIN close e ON (s.race_id, s.driver_a, s.driver_b) = (e.race_id, e.driver_a, e.driver_b) AND e.lap >= s.lap
    WHERE NOT EXISTS (SELECT 1 FROM close p WHERE (p.race_id, p.driver_a, p.driver_b, p.lap) = (s.race_id, s.driver_a, s.driver_b, s.lap - 1))
      AND NOT EXISTS (SELECT 1 FROM close n WHERE (n.race_id, n.driver_a, n.driver_b, n.lap) = (e.race_id, e.driver_a, e.driver_b, e.lap + 1))
    GROUP BY ALL HAVING min(e.lap) >= s.lap + 2
),
led AS (
    SELECT b.*, c.apart, c.leader, c.lap FROM battles b JOIN close c
    ON (b.race_id, b.driver_a, b.driver_b) = (c.race_id, c.driver_a, c.driver_b) AND c.lap BETWEEN b.first_lap AND b.last_lap
),
changes AS (
    SELECT race_id, driver_a, driver_b, first_lap, leader <> lag(leader) OVER (PARTITION BY race_id, driver_a, driver_b, first_lap ORDER BY lap) AS changed
    FROM led WHERE leader IS NOT NULL
)
SELECT race_id, driver_a, driver_b, first_lap, last_lap, min(apart) AS closest_ms,
       (SELECT count(*) FROM changes c WHERE c.changed AND (c.race_id, c.driver_a, c.driver_b, c.first_lap) = (l.race_id, l.driver_a, l.driver_b, l.first_lap)) AS lead_changes
FROM led l GROUP BY race_id, driver_a, driver_b, first_lap, last_lap
"""


def slowed_race_phases(lap_times: DataFrame, pit_stops: DataFrame, slowed: float = SLOWED) -> DataFrame:
    """Runs of laps on which the field's median lap took more than ``slowed`` times the race's usual one.

    The usual pace is the median over lap numbers, so a long slow phase weighs no more than
    its laps. ``cars_stopped`` counts the drivers with a pit stop during the phase.
    """
    laps = distinct_laps(lap_times).where(F.col("milliseconds").isNotNull())
    pace = laps.groupBy("race_id", "lap").agg(F.median("milliseconds").alias("pace"))
    usual = pace.groupBy("race_id").agg(F.median("pace").alias("usual"))
    slow = (
        pace.join(usual, "race_id")
        .where(F.col("pace") > slowed * F.col("usual"))
        .withColumn("run", F.col("lap") - F.row_number().over(Window.partitionBy("race_id").orderBy("lap")))
    )
    phases = slow.groupBy("race_id", "run").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), (F.avg("pace") / F.first("usual")).alias("slowdown")
    )
    stops = pit_stops.select("race_id", "lap", "driver_id").join(slow.select("race_id", "lap", "run"), ["race_id", "lap"])
    stopped = stops.groupBy("race_id", "run").agg(F.countDistinct("driver_id").alias("cars_stopped"))
    return phases.join(stopped, ["race_id", "run"], "left").select(
        "race_id", "first_lap", "last_lap", "slowdown", F.coalesce("cars_stopped", F.lit(0)).alias("cars_stopped")
    )


SLOWED_RACE_PHASES_SQL = """
WITH laps AS (SELECT DISTINCT * FROM lap_times WHERE driverId IS DISTINCT FROM 1 AND milliseconds IS NOT NULL),
pace AS (SELECT raceId, lap, median(milliseconds) AS pace FROM laps GROUP BY raceId, lap),
slow AS (
    SELECT raceId, lap, pace, usual FROM pace JOIN (SELECT raceId, median(pace) AS usual FROM pace GROUP BY raceId) USING (raceId)
    WHERE pace > 1.25 * usual
),
phases AS (
    SELECT s.raceId, s.lap AS first_lap, min(e.lap) AS last_lap
    FROM slow s JOIN slow e ON s.raceId = e.raceId AND e.lap >= s.lap
    WHERE NOT EXISTS (SELECT 1 FROM slow p WHERE p.raceId = s.raceId AND p.lap = s.lap - 1)
      AND NOT EXISTS (SELECT 1 FROM slow n WHERE n.raceId = e.raceId AND n.lap = e.lap + 1)
    GROUP BY s.raceId, s.lap
)
SELECT raceId AS race_id, first_lap, last_lap,
       (SELECT avg(pace) / min(usual) FROM slow s WHERE s.raceId = p.raceId AND s.lap BETWEEN p.first_lap AND p.last_lap) AS slowdown,
       (SELECT count(DISTINCT driverId) FROM pit_stops t WHERE t.raceId = p.raceId AND t.lap BETWEEN p.first_lap AND p.last_lap) AS cars_stopped
FROM phases p
"""
