"""Qualifying analyses: session times parsed to milliseconds, gaps to pole and the
comparison of qualifying place with finishing place.

Session times are read as delivered text (``QUALIFYING_TEXT``), because the processed
qualifying table keeps the declared INT type for ``q2`` and ``q3``, which holds no times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pitlane.functions import lap_time_ms
from pitlane.plans.entries import ENTRIES_SQL
from pitlane.sources.schemas import QUALIFYING_RAW

# Raw qualifying with all three session times as text.
QUALIFYING_TEXT = StructType(
    [StructField(f.name, StringType(), f.nullable) if f.name in ("q2", "q3") else f for f in QUALIFYING_RAW.fields]
)

# Reference SQL: a session-time text (m:ss.SSS, blanks at the ends ignored) in ms, else NULL.
_SESSION_MS_SQL = """CASE WHEN regexp_full_match(trim({c}), '[0-9]+:[0-9]{{2}}\\.[0-9]{{3}}')
     THEN TRY_CAST(CAST(split_part(trim({c}), ':', 1) AS BIGINT) * 60000
          + CAST(substr(split_part(trim({c}), ':', 2), 1, 2) AS BIGINT) * 1000
          + CAST(substr(split_part(trim({c}), ':', 2), 4, 3) AS BIGINT) AS INTEGER) END"""


def qualifying_session_times(qualifying_text: DataFrame) -> DataFrame:
    """One row per qualify id: the three session times in ms and the best of them."""
    q = qualifying_text.dropDuplicates(["qualifyId"])
    timed = q.select(
        F.col("qualifyId").alias("qualify_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        lap_time_ms("q1").alias("q1_ms"),
        lap_time_ms("q2").alias("q2_ms"),
        lap_time_ms("q3").alias("q3_ms"),
    )
    return timed.withColumn("best_ms", F.least("q1_ms", "q2_ms", "q3_ms"))


QUALIFYING_SESSION_TIMES_SQL = f"""
WITH q AS (SELECT DISTINCT * FROM qualifying),
timed AS (
    SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
           {_SESSION_MS_SQL.format(c='q1')} AS q1_ms,
           {_SESSION_MS_SQL.format(c='q2')} AS q2_ms,
           {_SESSION_MS_SQL.format(c='q3')} AS q3_ms
    FROM q
)
SELECT *, least(q1_ms, q2_ms, q3_ms) AS best_ms FROM timed
"""


def qualifying_gap_to_pole(session_times: DataFrame) -> DataFrame:
    """Each qualifier's gap to the fastest best time of the same race, in ms and percent."""
    timed = session_times.where(F.col("best_ms").isNotNull())
    pole = timed.groupBy("race_id").agg(F.min("best_ms").alias("pole_ms"))
    return timed.join(pole, "race_id").select(
        "qualify_id",
        "race_id",
        "driver_id",
        "best_ms",
        (F.col("best_ms") - F.col("pole_ms")).alias("gap_ms"),
        F.try_divide((F.col("best_ms") - F.col("pole_ms")) * F.lit(100.0), F.col("pole_ms")).alias("gap_pct"),
    )


QUALIFYING_GAP_TO_POLE_SQL = QUALIFYING_SESSION_TIMES_SQL.replace(
    "SELECT *, least(q1_ms, q2_ms, q3_ms) AS best_ms FROM timed",
    """, best AS (SELECT *, least(q1_ms, q2_ms, q3_ms) AS best_ms FROM timed WHERE least(q1_ms, q2_ms, q3_ms) IS NOT NULL),
pole AS (SELECT race_id, min(best_ms) AS pole_ms FROM best GROUP BY race_id)
SELECT b.qualify_id, b.race_id, b.driver_id, b.best_ms, CAST(b.best_ms - p.pole_ms AS INTEGER) AS gap_ms,
       CASE WHEN p.pole_ms <> 0 THEN (b.best_ms - p.pole_ms) * 100.0 / p.pole_ms END AS gap_pct
FROM best b JOIN pole p ON b.race_id = p.race_id""",
)


def qualifying_vs_finish(entries: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Qualifying place against finishing place for entries with exactly one qualifying row."""
    q = (
        qualifying.dropDuplicates(["qualify_id"])
        .groupBy("race_id", "driver_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("qualifying_position"))
        .where(F.col("n") == 1)
        .drop("n")
    )
    return entries.join(q, ["race_id", "driver_id"]).select(
        "result_id",
        "race_id",
        "driver_id",
        "qualifying_position",
        "position",
        (F.col("qualifying_position") - F.col("position")).alias("change"),
    )


QUALIFYING_VS_FINISH_SQL = ENTRIES_SQL + """
, q AS (
    SELECT raceId, driverId, max(position) AS qualifying_position
    FROM (SELECT DISTINCT * FROM qualifying) GROUP BY raceId, driverId HAVING count(*) = 1
)
SELECT e.resultId AS result_id, e.raceId AS race_id, e.driverId AS driver_id, q.qualifying_position, e.position,
       q.qualifying_position - e.position AS change
FROM entries e JOIN q ON e.raceId = q.raceId AND e.driverId = q.driverId
"""
