"""Race entries: the results rows whose race is on file, each result once, with the race's
season, date, round and circuit. Most season and career analyses start here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions import full_name, text_to_date


def entries(results: DataFrame, races: DataFrame) -> DataFrame:
    """Processed results joined to processed races on race_id, one row per result_id.

    Rows sharing a result_id are copies, so any one of them stands for the result; the
    de-duplication aggregates map-side first, so a heavily repeated result costs one row
    per task in the shuffle. Adds ``race_year``, ``race_date`` (the date text as a DATE),
    ``race_round`` and ``race_circuit_id``.
    """
    res = results.dropDuplicates(["result_id"])
    rac = races.select(
        "race_id",
        "race_year",
        text_to_date("date").alias("race_date"),
        F.col("round").alias("race_round"),
        F.col("circuit_id").alias("race_circuit_id"),
    )
    return res.join(rac, "race_id")


def driver_names(raw_drivers: DataFrame) -> DataFrame:
    """One row per driver id with ``driver_name`` (forename, blank, surname) and details.

    Rows that share a driver id are copies, so one of them is kept.
    """
    return raw_drivers.dropDuplicates(["driverId"]).select(
        F.col("driverId").alias("driver_id"),
        full_name("name").alias("driver_name"),
        F.col("driverRef").alias("driver_ref"),
        F.col("dob"),
        F.col("nationality").alias("driver_nationality"),
    )


# Entries in DuckDB SQL over the raw tables, shared by the reference queries of the
# season and career analyses.
ENTRIES_SQL = """
WITH entries AS (
    SELECT r.*, ra.year AS race_year,
           CAST(try_strptime(ra.date, '%Y-%m-%d') AS DATE) AS race_date,
           ra.round AS race_round, ra.circuitId AS race_circuit_id
    FROM (SELECT DISTINCT * FROM results) r
    JOIN races ra ON r.raceId = ra.raceId
)
"""

# One name per driver id in DuckDB SQL.
DRIVER_NAMES_SQL = """
driver_names AS (
    SELECT DISTINCT driverId, name.forename || ' ' || name.surname AS driver_name, dob
    FROM drivers
)
"""
