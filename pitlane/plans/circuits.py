"""Circuit and calendar analyses: circuit summaries, the race count rollup, the season
calendar, lap records and lap-time quantiles per circuit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions import race_timestamp, text_to_date
from pitlane.operators.ranking import exact_percentiles

# Accuracy of the quantile sketch: the rank error is at most about n / accuracy.
QUANTILE_ACCURACY = 10_000
LAP_QUANTILES = (0.1, 0.5, 0.9)


def circuit_summary(circuits: DataFrame, races: DataFrame, results: DataFrame) -> DataFrame:
    """For every circuit on file: races held, first and last season, distinct winners.

    All inputs are processed tables. Winners are counted over all results rows.
    """
    held = races.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("races"), F.min("race_year").alias("first_year"), F.max("race_year").alias("last_year")
    )
    winners = (
        results.where(F.col("position") == 1)
        .select("race_id", "driver_id")
        .join(races.select("race_id", "circuit_id"), "race_id")
        .groupBy("circuit_id")
        .agg(F.countDistinct("driver_id").alias("distinct_winners"))
    )
    return (
        circuits.select("circuit_id", F.col("name").alias("circuit_name"))
        .join(held, "circuit_id", "left")
        .join(winners, "circuit_id", "left")
        .select(
            "circuit_id",
            "circuit_name",
            F.coalesce("races", F.lit(0)).cast("bigint").alias("races"),
            "first_year",
            "last_year",
            F.coalesce("distinct_winners", F.lit(0)).cast("bigint").alias("distinct_winners"),
        )
    )


CIRCUIT_SUMMARY_SQL = """
WITH held AS (
    SELECT circuitId, count(*) AS races, min(year) AS first_year, max(year) AS last_year FROM races GROUP BY circuitId
), winners AS (
    SELECT ra.circuitId, count(DISTINCT r.driverId) AS distinct_winners
    FROM results r JOIN races ra ON r.raceId = ra.raceId WHERE r.position = 1 GROUP BY ra.circuitId
)
SELECT c.circuitId AS circuit_id, c.name AS circuit_name, coalesce(h.races, 0) AS races, h.first_year, h.last_year,
       coalesce(w.distinct_winners, 0) AS distinct_winners
FROM circuits c LEFT JOIN held h ON c.circuitId = h.circuitId LEFT JOIN winners w ON c.circuitId = w.circuitId
"""


def races_by_country_rollup(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Race counts per circuit, per country and overall (a ROLLUP over country, circuit)."""
    joined = races.select("race_id", "race_year", "circuit_id").join(
        circuits.select("circuit_id", "country"), "circuit_id"
    )
    rolled = joined.rollup("country", "circuit_id").agg(
        F.grouping_id("country", "circuit_id").alias("gid"),
        F.count(F.lit(1)).alias("races"),
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
    )
    level = F.when(F.col("gid") == 0, "circuit").when(F.col("gid") == 1, "country").otherwise("all")
    return rolled.select(level.alias("level"), "country", "circuit_id", "races", "first_year", "last_year")


RACES_BY_COUNTRY_ROLLUP_SQL = """
SELECT CASE grouping(c.country, ra.circuitId) WHEN 0 THEN 'circuit' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       c.country, ra.circuitId AS circuit_id, count(*) AS races, min(ra.year) AS first_year, max(ra.year) AS last_year
FROM races ra JOIN circuits c ON ra.circuitId = c.circuitId
GROUP BY ROLLUP (c.country, ra.circuitId)
"""


def season_calendar(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Every race with its parsed date and start, circuit, country and number in the year.

    ``races`` and ``circuits`` are processed tables; ``race_timestamp`` is the one ingestion
    computed from the date and time text.
    """
    cal = races.select(
        "race_id",
        "race_year",
        F.col("name").alias("race_name"),
        text_to_date("date").alias("race_date"),
        race_timestamp("date", "time").alias("race_timestamp"),
        "circuit_id",
    ).join(
        circuits.select("circuit_id", F.col("name").alias("circuit_name"), "location", "country"), "circuit_id", "left"
    )
    w = Window.partitionBy("race_year").orderBy(F.col("race_date").asc_nulls_last(), F.col("race_id"))
    return cal.select(
        "race_id",
        "race_year",
        F.row_number().over(w).alias("race_number_in_year"),
        "race_name",
        "race_date",
        "race_timestamp",
        "circuit_name",
        "location",
        "country",
    )


SEASON_CALENDAR_SQL = """
SELECT ra.raceId AS race_id, ra.year AS race_year,
       CAST(row_number() OVER (PARTITION BY ra.year ORDER BY CAST(try_strptime(ra.date, '%Y-%m-%d') AS DATE) ASC NULLS LAST, ra.raceId) AS INTEGER) AS race_number_in_year,
       ra.name AS race_name, CAST(try_strptime(ra.date, '%Y-%m-%d') AS DATE) AS race_date,
       try_strptime(ra.date || ' ' || ra.time, '%Y-%m-%d %H:%M:%S') AS race_timestamp,
       c.name AS circuit_name, c.location, c.country
FROM races ra LEFT JOIN circuits c ON ra.circuitId = c.circuitId
"""


def circuit_lap_records(lap_times: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    """The fastest timed lap ever at each circuit on file, ties kept, with its season.

    The circuit minimum comes from an aggregation (combined map-side), then only laps equal
    to it are kept and de-duplicated.
    """
    laps = lap_times.select("race_id", "driver_id", "lap", "milliseconds").where(
        F.col("milliseconds").isNotNull() & (F.col("milliseconds") > 0)
    )
    on_file = races.select("race_id", "race_year", "circuit_id").join(circuits.select("circuit_id"), "circuit_id")
    placed = laps.join(on_file, "race_id")
    best = placed.groupBy("circuit_id").agg(F.min("milliseconds").alias("milliseconds"))
    return (
        placed.join(best, ["circuit_id", "milliseconds"])
        .select("circuit_id", "race_id", "race_year", "driver_id", "lap", "milliseconds")
        .dropDuplicates()
    )


CIRCUIT_LAP_RECORDS_SQL = """
WITH laps AS (
    SELECT DISTINCT ra.circuitId, l.raceId, ra.year, l.driverId, l.lap, l.milliseconds
    FROM lap_times l JOIN races ra ON l.raceId = ra.raceId JOIN circuits c ON ra.circuitId = c.circuitId
    WHERE l.milliseconds IS NOT NULL AND l.milliseconds > 0
)
SELECT circuitId AS circuit_id, raceId AS race_id, year AS race_year, driverId AS driver_id, lap, milliseconds
FROM laps WHERE milliseconds = (SELECT min(milliseconds) FROM laps l2 WHERE l2.circuitId = laps.circuitId)
"""


def approx_lap_time_quantiles_per_circuit(
    lap_times: DataFrame, races: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile lap times per circuit, with the exact count.

    ``percentile_approx`` keeps a mergeable quantile summary per circuit and task, so hot
    circuits cost no more shuffle than quiet ones.
    """
    laps = lap_times.select("race_id", "milliseconds").where(F.col("milliseconds").isNotNull())
    placed = laps.join(races.select("race_id", "circuit_id"), "race_id")
    q = placed.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("milliseconds", list(LAP_QUANTILES), accuracy).alias("qs"),
    )
    return q.select(
        "circuit_id",
        "n",
        F.col("qs")[0].alias("p10_ms"),
        F.col("qs")[1].alias("p50_ms"),
        F.col("qs")[2].alias("p90_ms"),
    )


def lap_time_percentiles_exact_per_race(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Exact 10th, 50th and 90th percentile lap times of every race, with those of its circuit."""
    timed = lap_times.where(F.col("milliseconds").isNotNull()).select("race_id", "milliseconds", F.lit(1).alias("n"))
    laps = timed.join(races.select("race_id", "circuit_id"), "race_id")

    def percentiles(key: str, prefix: str, few_keys: bool) -> DataFrame:
        found = exact_percentiles(laps, key, "milliseconds", (10, 50, 90), few_keys=few_keys)
        return found.select(key, F.col("rows").alias(f"{prefix}n"), *[F.col(p).alias(f"{prefix}{p}_ms") for p in ("p10", "p50", "p90")])

    of_races = percentiles("race_id", "", few_keys=False).join(races.select("race_id", "circuit_id"), "race_id")
    out = of_races.join(percentiles("circuit_id", "circuit_", few_keys=True), "circuit_id")
    names = ("n", "p10_ms", "p50_ms", "p90_ms")
    return out.select("race_id", "circuit_id", *names, *[f"circuit_{n}" for n in names])


LAP_TIME_PERCENTILES_EXACT_PER_RACE_SQL = """
WITH laps AS (
    SELECT raceId, circuitId, milliseconds AS ms FROM lap_times JOIN races USING (raceId) WHERE milliseconds IS NOT NULL
),
per_race AS (
    SELECT raceId, circuitId, count(*) AS n, list(ms ORDER BY ms) AS v FROM laps GROUP BY raceId, circuitId
),
per_circuit AS (SELECT circuitId, count(*) AS n, list(ms ORDER BY ms) AS v FROM laps GROUP BY circuitId)
SELECT raceId AS race_id, circuitId AS circuit_id,
       r.n, r.v[(10 * r.n + 99) // 100] AS p10_ms, r.v[(50 * r.n + 99) // 100] AS p50_ms, r.v[(90 * r.n + 99) // 100] AS p90_ms,
       c.n AS circuit_n, c.v[(10 * c.n + 99) // 100] AS circuit_p10_ms, c.v[(50 * c.n + 99) // 100] AS circuit_p50_ms,
       c.v[(90 * c.n + 99) // 100] AS circuit_p90_ms
FROM per_race r JOIN per_circuit c USING (circuitId)
"""
