"""The library's building blocks, each applied on its own to the raw racing tables.

Every function takes ``(spark, raw_dir)``, reads the raw deliveries of ``raw_dir`` with
their declared schemas (one Parquet file per dataset) and returns the result of exactly
one operation: a projection, rename, join, aggregate, rank, top-k, scalar function or
Parquet sink. They let a user see what each operation does on their own data before
composing it into a job, and each has DuckDB SQL below that states the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions import audit_timestamp, concat_with_space, full_name, race_timestamp, struct_field, value_when
from pitlane.operators.joins import join_inner_equi, join_snowflake_lookup, join_star
from pitlane.operators.ranking import conditional_count, group_sum, order_desc, rank_within
from pitlane.operators.shaping import (
    derive_column,
    drop_columns,
    filter_rows,
    rename_columns,
    select_columns,
    select_qualified_star,
    sort_desc,
)
from pitlane.plans.ingest import DATASETS, read_raw_dataset
from pitlane.session import new_run_dir
from pitlane.sources.readers import read_parquet, read_parquet_partitioned
from pitlane.sources.schemas import RAW_SCHEMAS
from pitlane.sources.writers import write_parquet, write_parquet_partitioned


def _raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return read_raw_dataset(spark, name, raw_dir, "parquet")


# ---------------------------------------------------------------- Parquet sources and sinks


def scan_parquet(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw results table with the schema stored in its Parquet footers."""
    return read_parquet(spark, f"{raw_dir.rstrip('/')}/results.parquet")


SCAN_PARQUET_SQL = "SELECT * FROM results"


def sink_parquet_overwrite(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replace a Parquet table with the raw results and return the table as stored."""
    path = f"{new_run_dir(spark, 'sink-overwrite')}/results"
    write_parquet(_raw(spark, raw_dir, "results"), path)
    return read_parquet(spark, path)


SINK_PARQUET_OVERWRITE_SQL = "SELECT * FROM results"


def sink_parquet_partitioned(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replace a table partitioned by season with the raw races; return it as stored.

    Read back with the declared schema, so the partition column keeps its type and place.
    """
    path = f"{new_run_dir(spark, 'sink-partitioned')}/races"
    write_parquet_partitioned(_raw(spark, raw_dir, "races"), path, "year")
    return read_parquet_partitioned(spark, path, RAW_SCHEMAS["races"])


SINK_PARQUET_PARTITIONED_SQL = "SELECT * FROM races"


# ---------------------------------------------------------------- projections and filters


def select_columns_block(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Four columns of the raw results, in the order asked; the scan reads only those."""
    return select_columns(_raw(spark, raw_dir, "results"), ["resultId", "raceId", "driverId", "points"])


SELECT_COLUMNS_SQL = "SELECT resultId, raceId, driverId, points FROM results"


def rename_columns_block(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw results with the provider's camelCase names changed to the standard ones."""
    return rename_columns(_raw(spark, raw_dir, "results"), DATASETS["results"].renames)


RENAME_COLUMNS_SQL = """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       number, grid, position, positionText AS position_text, positionOrder AS position_order, points, laps,
       time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, statusId
FROM results
"""


def drop_columns_block(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw constructors without their web address."""
    return drop_columns(_raw(spark, raw_dir, "constructors"), ["url"])


DROP_COLUMNS_SQL = "SELECT constructorId, constructorRef, name, nationality FROM constructors"


def derive_column_block(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw drivers with the name struct replaced in place by "forename surname"."""
    return derive_column(_raw(spark, raw_dir, "drivers"), "name", full_name("name"))


DERIVE_COLUMN_SQL = """
SELECT driverId, driverRef, number, code, name.forename || ' ' || name.surname AS name, dob, nationality, url
FROM drivers
"""


def select_qualified_star_block(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every column of each race plus its circuit's location; races at unknown circuits drop."""
    return select_qualified_star(_raw(spark, raw_dir, "races"), _raw(spark, raw_dir, "circuits"), "circuitId", ["location"])


SELECT_QUALIFIED_STAR_SQL = "SELECT ra.*, c.location FROM races ra JOIN circuits c ON ra.circuitId = c.circuitId"

# Wins from the first grid slot, written the way analysts type predicates: an integer
# equality with ``=``, a text equality with ``==`` and a double-quoted literal.
POLE_WIN_PREDICATE = 'grid = 1 and positionText == "1"'


def filter_sql_predicate(spark: SparkSession, raw_dir: str, predicate: str = POLE_WIN_PREDICATE) -> DataFrame:
    """Raw results matching SQL predicate text; Spark pushes it into the Parquet scan."""
    return filter_rows(_raw(spark, raw_dir, "results"), predicate)


FILTER_SQL_PREDICATE_SQL = "SELECT * FROM results WHERE grid = 1 AND positionText = '1'"


# ---------------------------------------------------------------- joins


def join_inner_equi_block(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each raw result with its race's season; results of unknown races drop."""
    results = _raw(spark, raw_dir, "results").select("raceId", "resultId", "driverId", "points")
    races = _raw(spark, raw_dir, "races").select("raceId", "year")
    return join_inner_equi(results, races, "raceId")


JOIN_INNER_EQUI_SQL = """
SELECT r.raceId, r.resultId, r.driverId, r.points, ra.year
FROM results r JOIN races ra ON r.raceId = ra.raceId
"""


def join_star_block(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each raw result with its season, driver reference and team name, fact leftmost.

    Repeated driver rows multiply results here, as an inner star join does.
    """
    results = _raw(spark, raw_dir, "results").select("resultId", "raceId", "driverId", "constructorId", "points")
    races = _raw(spark, raw_dir, "races").select("raceId", "year")
    drivers = _raw(spark, raw_dir, "drivers").select("driverId", "driverRef")
    teams = _raw(spark, raw_dir, "constructors").select("constructorId", F.col("name").alias("team"))
    return join_star(results, [(races, "raceId"), (drivers, "driverId"), (teams, "constructorId")])


JOIN_STAR_SQL = """
SELECT r.constructorId, r.driverId, r.raceId, r.resultId, r.points, ra.year, d.driverRef, c.name AS team
FROM results r
JOIN races ra ON r.raceId = ra.raceId
JOIN drivers d ON r.driverId = d.driverId
JOIN constructors c ON r.constructorId = c.constructorId
"""


def join_snowflake_lookup_block(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each race with its circuit's location looked up through ``circuitId``, key dropped."""
    return join_snowflake_lookup(_raw(spark, raw_dir, "races"), _raw(spark, raw_dir, "circuits"), "circuitId", ["location"])


JOIN_SNOWFLAKE_LOOKUP_SQL = """
SELECT ra.raceId, ra.year, ra.round, ra.name, ra.date, ra.time, c.location
FROM races ra JOIN circuits c ON ra.circuitId = c.circuitId
"""


# ---------------------------------------------------------------- aggregates, ranks and top-k


def agg_group_sum(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Points per team and driver over all raw results; combined map-side before the shuffle."""
    return group_sum(_raw(spark, raw_dir, "results"), ["constructorId", "driverId"], "points", "total_points")


AGG_GROUP_SUM_SQL = "SELECT constructorId, driverId, sum(points) AS total_points FROM results GROUP BY ALL"


def agg_conditional_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Wins (position 1) per team over all raw results; 0 for teams that never won."""
    return conditional_count(_raw(spark, raw_dir, "results"), ["constructorId"], F.col("position") == 1, "wins")


AGG_CONDITIONAL_COUNT_SQL = """
SELECT constructorId, count(CASE WHEN position = 1 THEN 1 END) AS wins FROM results GROUP BY constructorId
"""


def window_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rank of every team within each season by total points, then wins (1, 1, 3 on ties).

    The rank runs after the aggregation, over one row per team and season, so no window
    partition holds more rows than a season has teams.
    """
    results = _raw(spark, raw_dir, "results").select("raceId", "constructorId", "points", "position")
    races = _raw(spark, raw_dir, "races").select("raceId", "year")
    totals = join_inner_equi(results, races, "raceId").groupBy("year", "constructorId").agg(
        F.sum("points").alias("total_points"), F.count_if(F.col("position") == 1).alias("wins")
    )
    return rank_within(totals, ["year"], order_desc(["total_points", "wins"]))


WINDOW_RANK_SQL = """
WITH totals AS (
    SELECT ra.year, r.constructorId, sum(r.points) AS total_points, count(CASE WHEN r.position = 1 THEN 1 END) AS wins
    FROM results r JOIN races ra ON r.raceId = ra.raceId
    GROUP BY ra.year, r.constructorId
)
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY total_points DESC NULLS LAST, wins DESC NULLS LAST) AS INTEGER) AS rank
FROM totals
"""

TOP_K = 20


def sort_desc_top_k(spark: SparkSession, raw_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` raw results with the most points, NULLs last, ties settled by result id.

    Copies of a result share its id, so the rows kept are the same on every run.
    """
    return sort_desc(_raw(spark, raw_dir, "results"), ["points"], k=k, tie_break=["resultId"])


SORT_DESC_TOP_K_SQL = f"SELECT * FROM results ORDER BY points DESC NULLS LAST, resultId LIMIT {TOP_K}"


# ---------------------------------------------------------------- scalar functions


def fn_concat_literal(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Forename, a blank and surname of every raw driver row; NULL when either part is."""
    drivers = _raw(spark, raw_dir, "drivers")
    return drivers.select("driverId", concat_with_space("name.forename", "name.surname").alias("full_name"))


FN_CONCAT_LITERAL_SQL = "SELECT driverId, name.forename || ' ' || name.surname AS full_name FROM drivers"


def fn_struct_field(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The two fields of every raw driver's name struct."""
    drivers = _raw(spark, raw_dir, "drivers")
    return drivers.select("driverId", struct_field("name", "forename").alias("forename"), struct_field("name", "surname").alias("surname"))


FN_STRUCT_FIELD_SQL = "SELECT driverId, name.forename AS forename, name.surname AS surname FROM drivers"


def fn_parse_timestamp(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every race's start parsed from its date and time text; NULL where the time is unknown."""
    races = _raw(spark, raw_dir, "races")
    return races.select("raceId", "date", "time", race_timestamp("date", "time").alias("race_timestamp"))


FN_PARSE_TIMESTAMP_SQL = """
SELECT raceId, date, time, try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_timestamp FROM races
"""


def fn_audit_timestamp(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    """The raw circuits stamped with the run's start time (one value for every row)."""
    return _raw(spark, raw_dir, "circuits").withColumn("ingestion_date", audit_timestamp(as_of))


def fn_case_when(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each raw result's points where it won, NULL elsewhere."""
    results = _raw(spark, raw_dir, "results")
    return results.select("resultId", value_when(F.col("position") == 1, F.col("points")).alias("win_points"))


FN_CASE_WHEN_SQL = "SELECT resultId, CASE WHEN position = 1 THEN points END AS win_points FROM results"
