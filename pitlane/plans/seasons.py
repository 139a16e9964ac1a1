"""Season and career analyses over race entries (see ``pitlane.plans.entries``).

All measures are algebraic aggregates (sums, conditional counts, min/max), so Spark
combines them map-side and shuffles one row per group and task. Ranks run after the
aggregation, over one row per competitor and season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.graph import cut_lineage
from pitlane.operators.ranking import rank_by_values, rank_within, top_ranked
from pitlane.plans.entries import DRIVER_NAMES_SQL, ENTRIES_SQL


def points_or_zero():
    """Points with NULL counted as 0."""
    return F.coalesce(F.col("points"), F.lit(0.0))


def is_win():
    return F.col("position") == 1


def is_podium():
    return F.col("position").between(1, 3)

# Points for places 1 to 10 on the modern scale; every other place scores nothing.
MODERN_POINTS_SCALE = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)


def driver_standings_by_id(entries: DataFrame) -> DataFrame:
    """Per season and driver id (over all teams): total points, wins and rank."""
    totals = entries.groupBy("race_year", "driver_id").agg(
        F.sum("points").alias("total_points"), F.count_if(is_win()).alias("wins")
    )
    return rank_by_values(totals, ["race_year"], ["total_points", "wins"])


DRIVER_STANDINGS_BY_ID_SQL = ENTRIES_SQL + """
, totals AS (
    SELECT race_year, driverId AS driver_id, sum(points) AS total_points,
           count(CASE WHEN position = 1 THEN 1 END) AS wins
    FROM entries GROUP BY race_year, driverId
)
SELECT race_year, driver_id, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM totals
"""


def driver_season_summary(entries: DataFrame) -> DataFrame:
    """Per season and driver id: races, wins, podiums, poles, fastest laps, retirements, points."""
    return entries.groupBy("race_year", "driver_id").agg(
        F.countDistinct("race_id").alias("races"),
        F.count_if(is_win()).alias("wins"),
        F.count_if(is_podium()).alias("podiums"),
        F.count_if(F.col("grid") == 1).alias("poles"),
        F.count_if(F.col("rank") == 1).alias("fastest_laps"),
        F.count_if(F.col("position").isNull()).alias("retirements"),
        F.sum(points_or_zero()).alias("points"),
    )


DRIVER_SEASON_SUMMARY_SQL = ENTRIES_SQL + """
SELECT race_year, driverId AS driver_id,
       count(DISTINCT raceId) AS races,
       count(CASE WHEN position = 1 THEN 1 END) AS wins,
       count(CASE WHEN position BETWEEN 1 AND 3 THEN 1 END) AS podiums,
       count(CASE WHEN grid = 1 THEN 1 END) AS poles,
       count(CASE WHEN rank = 1 THEN 1 END) AS fastest_laps,
       count(CASE WHEN position IS NULL THEN 1 END) AS retirements,
       CAST(sum(coalesce(points, 0)) AS DOUBLE) AS points
FROM entries GROUP BY race_year, driverId
"""


def constructor_season_summary(entries: DataFrame) -> DataFrame:
    """Per season and team id: entries, wins, podiums, one-two finishes and points.

    Aggregates per race first (so a one-two is a race where the team holds both first and
    second place), then per season.
    """
    per_race = entries.groupBy("race_year", "constructor_id", "race_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(is_win()).alias("wins"),
        F.count_if(is_podium()).alias("podiums"),
        (F.bool_or(is_win()) & F.bool_or(F.col("position") == 2)).alias("one_two"),
        F.sum(points_or_zero()).alias("points"),
    )
    return per_race.groupBy("race_year", "constructor_id").agg(
        F.sum("entries").alias("entries"),
        F.sum("wins").alias("wins"),
        F.sum("podiums").alias("podiums"),
        F.count_if("one_two").alias("one_twos"),
        F.sum("points").alias("points"),
    )


CONSTRUCTOR_SEASON_SUMMARY_SQL = ENTRIES_SQL + """
, per_race AS (
    SELECT race_year, constructorId, raceId, count(*) AS entries,
           count(CASE WHEN position = 1 THEN 1 END) AS wins,
           count(CASE WHEN position BETWEEN 1 AND 3 THEN 1 END) AS podiums,
           bool_or(position = 1) AND bool_or(position = 2) AS one_two,
           sum(coalesce(points, 0)) AS points
    FROM entries GROUP BY race_year, constructorId, raceId
)
SELECT race_year, constructorId AS constructor_id,
       CAST(sum(entries) AS BIGINT) AS entries, CAST(sum(wins) AS BIGINT) AS wins,
       CAST(sum(podiums) AS BIGINT) AS podiums,
       count(CASE WHEN one_two THEN 1 END) AS one_twos,
       CAST(sum(points) AS DOUBLE) AS points
FROM per_race GROUP BY race_year, constructorId
"""


def driver_career_totals(entries: DataFrame, drivers: DataFrame) -> DataFrame:
    """Career totals per driver id, with titles = seasons ranked first by id standings.

    ``drivers`` is ``driver_names`` output (one row per id); unknown ids get a NULL name.
    """
    career = entries.groupBy("driver_id").agg(
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
        F.countDistinct("race_id").alias("starts"),
        F.count_if(is_win()).alias("wins"),
        F.count_if(is_podium()).alias("podiums"),
        F.sum(points_or_zero()).alias("points"),
    )
    titles = (
        driver_standings_by_id(entries)
        .groupBy("driver_id")
        .agg(F.count_if(F.col("rank") == 1).alias("titles"))
    )
    return (
        career.join(titles, "driver_id", "left")
        .join(drivers.select("driver_id", "driver_name"), "driver_id", "left")
        .select(
            "driver_id",
            "driver_name",
            "first_year",
            "last_year",
            "starts",
            "wins",
            "podiums",
            "points",
            F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles"),
        )
    )


DRIVER_CAREER_TOTALS_SQL = ENTRIES_SQL + ", " + DRIVER_NAMES_SQL + """
, totals AS (
    SELECT race_year, driverId, sum(points) AS total_points,
           count(CASE WHEN position = 1 THEN 1 END) AS wins
    FROM entries GROUP BY race_year, driverId
), ranked AS (
    SELECT driverId, rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS rk
    FROM totals
), titles AS (
    SELECT driverId, count(CASE WHEN rk = 1 THEN 1 END) AS titles FROM ranked GROUP BY driverId
)
SELECT e.driverId AS driver_id, any_value(n.driver_name) AS driver_name,
       min(race_year) AS first_year, max(race_year) AS last_year,
       count(DISTINCT raceId) AS starts,
       count(CASE WHEN position = 1 THEN 1 END) AS wins,
       count(CASE WHEN position BETWEEN 1 AND 3 THEN 1 END) AS podiums,
       CAST(sum(coalesce(points, 0)) AS DOUBLE) AS points,
       CAST(coalesce(any_value(t.titles), 0) AS BIGINT) AS titles
FROM entries e
LEFT JOIN driver_names n ON e.driverId = n.driverId
LEFT JOIN titles t ON e.driverId = t.driverId
GROUP BY e.driverId
"""


def constructor_career_totals(entries: DataFrame, constructors: DataFrame) -> DataFrame:
    """Career totals per team id; ``constructors`` is the processed table (names)."""
    career = entries.groupBy("constructor_id").agg(
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
        F.countDistinct("race_id").alias("races"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(is_win()).alias("wins"),
        F.count_if(is_podium()).alias("podiums"),
        F.sum(points_or_zero()).alias("points"),
    )
    teams = constructors.select("constructor_id", F.col("name").alias("team")).dropDuplicates(["constructor_id"])
    return career.join(teams, "constructor_id", "left").select(
        "constructor_id", "team", "first_year", "last_year", "races", "entries", "wins", "podiums", "points"
    )


CONSTRUCTOR_CAREER_TOTALS_SQL = ENTRIES_SQL + """
SELECT e.constructorId AS constructor_id, any_value(c.name) AS team,
       min(race_year) AS first_year, max(race_year) AS last_year,
       count(DISTINCT raceId) AS races, count(*) AS entries,
       count(CASE WHEN position = 1 THEN 1 END) AS wins,
       count(CASE WHEN position BETWEEN 1 AND 3 THEN 1 END) AS podiums,
       CAST(sum(coalesce(points, 0)) AS DOUBLE) AS points
FROM entries e LEFT JOIN constructors c ON e.constructorId = c.constructorId
GROUP BY e.constructorId
"""


def points_percentile_in_season(standings_by_id: DataFrame) -> DataFrame:
    """Dense rank and percent rank of season points among the season's drivers."""
    totals = standings_by_id.select("race_year", "driver_id", "total_points")
    ranked = rank_by_values(totals, ["race_year"], ["total_points"], dense="dense_rank", percent="percent_rank")
    return ranked.drop("rank")


POINTS_PERCENTILE_IN_SEASON_SQL = ENTRIES_SQL + """
, totals AS (
    SELECT race_year, driverId AS driver_id, sum(points) AS total_points FROM entries GROUP BY race_year, driverId
)
SELECT race_year, driver_id, total_points,
       CAST(dense_rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST) AS INTEGER) AS dense_rank,
       CAST(percent_rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST) AS DOUBLE) AS percent_rank
FROM totals
"""


def rescored_season_points(entries: DataFrame, scale: tuple[int, ...] = MODERN_POINTS_SCALE) -> DataFrame:
    """Every season re-scored with one points scale, next to the awarded totals."""
    table = F.array(*[F.lit(float(p)) for p in scale])
    in_scale = F.col("position").between(1, len(scale))
    rescored = F.when(in_scale, F.element_at(table, F.col("position"))).otherwise(F.lit(0.0))
    totals = entries.groupBy("race_year", "driver_id").agg(
        F.sum(rescored).alias("rescored_points"), F.sum(points_or_zero()).alias("awarded_points")
    )
    return rank_by_values(totals, ["race_year"], ["rescored_points"], name="rescored_rank")


RESCORED_SEASON_POINTS_SQL = ENTRIES_SQL + """
, totals AS (
    SELECT race_year, driverId AS driver_id,
           CAST(sum(CASE position WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12
                      WHEN 5 THEN 10 WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4 WHEN 9 THEN 2
                      WHEN 10 THEN 1 ELSE 0 END) AS DOUBLE) AS rescored_points,
           CAST(sum(coalesce(points, 0)) AS DOUBLE) AS awarded_points
    FROM entries GROUP BY race_year, driverId
)
SELECT race_year, driver_id, rescored_points, awarded_points,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY rescored_points DESC) AS INTEGER) AS rescored_rank
FROM totals
"""


def season_points_matrix(entries: DataFrame, rounds: int = 24) -> DataFrame:
    """One row per season and driver id with points per round number spread over columns.

    A round column is NULL when the driver had no entry in a race of that round; rounds
    beyond the columns count only towards ``total_points``. One aggregation pass computes
    every column (a pivot over a fixed value list).
    """
    pts = points_or_zero()
    cols = [
        F.sum(F.when(F.col("race_round") == n, pts)).alias(f"round_{n:02d}") for n in range(1, rounds + 1)
    ]
    return entries.groupBy("race_year", "driver_id").agg(*cols, F.sum(pts).alias("total_points"))


SEASON_POINTS_MATRIX_SQL = ENTRIES_SQL + """
SELECT race_year, driverId AS driver_id,
""" + ",\n".join(
    f"       CAST(sum(CASE WHEN race_round = {n} THEN coalesce(points, 0) END) AS DOUBLE) AS round_{n:02d}"
    for n in range(1, 25)
) + """,
       CAST(sum(coalesce(points, 0)) AS DOUBLE) AS total_points
FROM entries GROUP BY race_year, driverId
"""


def _season_order(df: DataFrame) -> list:
    return [F.col("race_date").asc_nulls_last(), F.col("race_id").asc()]


def cumulative_points_by_round(entries: DataFrame) -> DataFrame:
    """Running season points of every driver after each race they entered.

    Points are first summed per race and driver, then a running sum per season and driver
    in season order (date, then race id) gives the total so far.
    """
    per_race = entries.groupBy("race_year", "race_id", "race_date", "driver_id").agg(
        F.sum(points_or_zero()).alias("points")
    )
    w = (
        Window.partitionBy("race_year", "driver_id")
        .orderBy(*_season_order(per_race))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_race.select(
        "race_year", "race_id", "race_date", "driver_id", "points", F.sum("points").over(w).alias("cumulative_points")
    )


CUMULATIVE_POINTS_BY_ROUND_SQL = ENTRIES_SQL + """
, per_race AS (
    SELECT race_year, raceId AS race_id, race_date, driverId AS driver_id,
           CAST(sum(coalesce(points, 0)) AS DOUBLE) AS points
    FROM entries GROUP BY race_year, raceId, race_date, driverId
)
SELECT race_year, race_id, race_date, driver_id, points,
       sum(points) OVER (PARTITION BY race_year, driver_id ORDER BY race_date ASC NULLS LAST, race_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM per_race
"""


def constructor_points_by_round(entries: DataFrame) -> DataFrame:
    """Running season points of every team after each race it entered.

    The team's entries are summed per race first (map-side combined), so the running sum
    per season and team runs over one row per race the team entered.
    """
    per_race = entries.groupBy("race_year", "race_id", "race_date", "constructor_id").agg(
        F.sum(points_or_zero()).alias("points")
    )
    w = (
        Window.partitionBy("race_year", "constructor_id")
        .orderBy(*_season_order(per_race))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_race.select(
        "race_year", "race_id", "race_date", "constructor_id", "points", F.sum("points").over(w).alias("cumulative_points")
    )


CONSTRUCTOR_POINTS_BY_ROUND_SQL = ENTRIES_SQL + """
, per_race AS (
    SELECT race_year, raceId AS race_id, race_date, constructorId AS constructor_id,
           CAST(sum(coalesce(points, 0)) AS DOUBLE) AS points
    FROM entries GROUP BY race_year, raceId, race_date, constructorId
)
SELECT race_year, race_id, race_date, constructor_id, points,
       sum(points) OVER (PARTITION BY race_year, constructor_id ORDER BY race_date ASC NULLS LAST, race_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM per_race
"""


def top_drivers_by_wins(entries: DataFrame, drivers: DataFrame, k: int = 10) -> DataFrame:
    """Drivers with at least one win ranked by career wins; ties at the cut are kept."""
    wins = entries.groupBy("driver_id").agg(F.count_if(is_win()).alias("wins")).where(F.col("wins") > 0)
    ranked = rank_within(wins, [], [F.col("wins").desc()])
    return top_ranked(ranked, "rank", k).join(drivers.select("driver_id", "driver_name"), "driver_id", "left").select(
        "rank", "driver_id", "driver_name", "wins"
    )


TOP_DRIVERS_BY_WINS_SQL = ENTRIES_SQL + ", " + DRIVER_NAMES_SQL + """
, wins AS (
    SELECT driverId, count(CASE WHEN position = 1 THEN 1 END) AS wins FROM entries GROUP BY driverId
), ranked AS (
    SELECT driverId, wins, rank() OVER (ORDER BY wins DESC) AS rk FROM wins WHERE wins > 0
)
SELECT CAST(rk AS INTEGER) AS rank, r.driverId AS driver_id, n.driver_name, r.wins
FROM ranked r LEFT JOIN driver_names n ON r.driverId = n.driverId
WHERE rk <= 10
"""


def youngest_race_winners(entries: DataFrame, drivers: DataFrame, k: int = 20) -> DataFrame:
    """Drivers on file ranked by age at their first win; ties at the cut are kept."""
    first_win = (
        entries.where(is_win() & F.col("race_date").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.min_by(F.struct("race_date", "race_id"), F.struct(F.col("race_date"), F.col("race_id"))).alias("first")
        )
        .select("driver_id", F.col("first.race_id").alias("race_id"), F.col("first.race_date").alias("race_date"))
    )
    aged = first_win.join(drivers.where(F.col("dob").isNotNull()), "driver_id").select(
        "driver_id",
        "driver_name",
        "race_id",
        "race_date",
        F.datediff("race_date", "dob").alias("age_days"),
    ).where(F.col("age_days").isNotNull())
    ranked = rank_within(aged, [], [F.col("age_days").asc()])
    return top_ranked(ranked, "rank", k).select("rank", "driver_id", "driver_name", "race_id", "race_date", "age_days")


YOUNGEST_RACE_WINNERS_SQL = ENTRIES_SQL + ", " + DRIVER_NAMES_SQL + """
, wins AS (
    SELECT driverId, raceId, race_date,
           row_number() OVER (PARTITION BY driverId ORDER BY race_date ASC NULLS LAST, raceId) AS rn
    FROM entries WHERE position = 1 AND race_date IS NOT NULL
), aged AS (
    SELECT w.driverId AS driver_id, n.driver_name, w.raceId AS race_id, w.race_date,
           CAST(date_diff('day', n.dob, w.race_date) AS INTEGER) AS age_days
    FROM wins w JOIN driver_names n ON w.driverId = n.driverId
    WHERE w.rn = 1 AND n.dob IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (ORDER BY age_days) AS rk FROM aged
)
SELECT CAST(rk AS INTEGER) AS rank, driver_id, driver_name, race_id, race_date, age_days
FROM ranked WHERE rk <= 20
"""


def win_streaks(entries: DataFrame) -> DataFrame:
    """Longest run of consecutive race wins of every driver who won (gaps and islands).

    Each driver's races are numbered in date order twice: over all races and over won
    races only. Within a run of wins the difference of the two numbers is constant, so it
    labels the run; the longest (earliest on ties) run is kept.
    """
    per_race = entries.groupBy("driver_id", "race_id", "race_date").agg(F.bool_or(is_win()).alias("won"))
    order = [F.col("race_date").asc_nulls_last(), F.col("race_id").asc()]
    numbered = per_race.withColumn("n_all", F.row_number().over(Window.partitionBy("driver_id").orderBy(*order)))
    won = numbered.where("won").withColumn(
        "n_won", F.row_number().over(Window.partitionBy("driver_id").orderBy(*order))
    )
    runs = won.groupBy("driver_id", (F.col("n_all") - F.col("n_won")).alias("run")).agg(
        F.count(F.lit(1)).alias("length"),
        F.min("n_all").alias("start"),
        F.min_by("race_id", "n_all").alias("first_race_id"),
        F.max_by("race_id", "n_all").alias("last_race_id"),
    )
    best = runs.groupBy("driver_id").agg(
        F.max_by(
            F.struct("length", "first_race_id", "last_race_id"),
            F.struct(F.col("length"), (-F.col("start")).alias("earliest")),
        ).alias("best")
    )
    return best.select(
        "driver_id",
        F.col("best.length").cast("int").alias("longest_streak"),
        F.col("best.first_race_id").alias("first_race_id"),
        F.col("best.last_race_id").alias("last_race_id"),
    )


WIN_STREAKS_SQL = ENTRIES_SQL + """
, per_race AS (
    SELECT driverId, raceId, race_date, bool_or(position = 1) AS won FROM entries GROUP BY driverId, raceId, race_date
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY race_date ASC NULLS LAST, raceId) AS n_all FROM per_race
), won AS (
    SELECT *, n_all - row_number() OVER (PARTITION BY driverId ORDER BY race_date ASC NULLS LAST, raceId) AS run
    FROM numbered WHERE won
), runs AS (
    SELECT driverId, run, count(*) AS length, min(n_all) AS start,
           arg_min(raceId, n_all) AS first_race_id, arg_max(raceId, n_all) AS last_race_id
    FROM won GROUP BY driverId, run
), best AS (
    SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY length DESC, start) AS rn FROM runs
)
SELECT driverId AS driver_id, CAST(length AS INTEGER) AS longest_streak, first_race_id, last_race_id
FROM best WHERE rn = 1
"""


def driver_team_spells(entries: DataFrame) -> DataFrame:
    """Each unbroken spell of a driver with one team (gaps and islands on the team id)."""
    order = [F.col("race_date").asc_nulls_last(), F.col("race_id").asc(), F.col("result_id").asc()]
    w = Window.partitionBy("driver_id").orderBy(*order)
    flagged = entries.select(
        "driver_id",
        "constructor_id",
        "race_id",
        "race_date",
        "result_id",
        F.when(F.lag("constructor_id").over(w).eqNullSafe(F.col("constructor_id")), 0).otherwise(1).alias("starts_spell"),
    )
    numbered = flagged.withColumn(
        "spell", F.sum("starts_spell").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    key = F.struct(F.col("race_date").isNull(), F.col("race_date"), F.col("race_id"), F.col("result_id"))
    return numbered.groupBy("driver_id", "spell", "constructor_id").agg(
        F.min_by("race_id", key).alias("first_race_id"),
        F.max_by("race_id", key).alias("last_race_id"),
        F.min_by("race_date", key).alias("first_date"),
        F.max_by("race_date", key).alias("last_date"),
        F.count(F.lit(1)).alias("entries"),
    ).select("driver_id", "constructor_id", "first_race_id", "last_race_id", "first_date", "last_date", "entries")


DRIVER_TEAM_SPELLS_SQL = ENTRIES_SQL + """
, ordered AS (
    SELECT driverId, constructorId, raceId, race_date, resultId,
           row_number() OVER (PARTITION BY driverId ORDER BY race_date ASC NULLS LAST, raceId, resultId) AS n,
           CASE WHEN lag(constructorId) OVER (PARTITION BY driverId ORDER BY race_date ASC NULLS LAST, raceId, resultId)
                     IS NOT DISTINCT FROM constructorId THEN 0 ELSE 1 END AS starts_spell
    FROM entries
), numbered AS (
    SELECT *, sum(starts_spell) OVER (PARTITION BY driverId ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell
    FROM ordered
)
SELECT driverId AS driver_id, constructorId AS constructor_id,
       arg_min(raceId, n) AS first_race_id, arg_max(raceId, n) AS last_race_id,
       arg_min(race_date, n) AS first_date, arg_max(race_date, n) AS last_date,
       count(*) AS entries
FROM numbered GROUP BY driverId, spell, constructorId
"""


def teammate_head_to_head(entries: DataFrame) -> DataFrame:
    """For every pair of team-mates in a season, races together and who finished ahead.

    Entries are reduced to one row per race, team and driver (best place) before the
    self-join on race and team, so the join pairs only the few cars of one team in one race.
    """
    cars = entries.groupBy("race_year", "race_id", "constructor_id", "driver_id").agg(
        F.min("position_order").alias("place")
    )
    a = cars.select("race_year", "race_id", "constructor_id", F.col("driver_id").alias("driver_a"), F.col("place").alias("pa"))
    b = cars.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"), F.col("place").alias("pb"))
    pairs = a.join(b, ["race_id", "constructor_id"]).where(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races_together"),
        F.count_if(F.col("pa") < F.col("pb")).alias("a_ahead"),
        F.count_if(F.col("pb") < F.col("pa")).alias("b_ahead"),
    )


TEAMMATE_HEAD_TO_HEAD_SQL = ENTRIES_SQL + """
, cars AS (
    SELECT race_year, raceId, constructorId, driverId, min(positionOrder) AS place
    FROM entries GROUP BY race_year, raceId, constructorId, driverId
)
SELECT a.race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       count(*) AS races_together,
       count(CASE WHEN a.place < b.place THEN 1 END) AS a_ahead,
       count(CASE WHEN b.place < a.place THEN 1 END) AS b_ahead
FROM cars a JOIN cars b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY a.race_year, a.constructorId, a.driverId, b.driverId
"""


def standings_after_each_race(cumulative: DataFrame) -> DataFrame:
    """Championship place of each driver after every race they entered.

    ``cumulative`` is ``cumulative_points_by_round`` output. A place is one more than the
    number of greater totals in force. Every change of a total takes the old value out and
    puts the new one in, and the values of a season form a binary tree: a change counts in
    one node per level, and all values above a total make up at most one node per level. So
    the answer is a sum of running counts per node, first over days and then within the
    day. No task holds a season.
    """
    day = F.coalesce("race_date", F.lit("9999-12-31").cast("date")).alias("day")
    by_value = Window.partitionBy("race_year").orderBy("cumulative_points")
    values = cumulative.select("race_year", "cumulative_points").distinct().withColumn("value", F.row_number().over(by_value) - 1)
    placed = cumulative.select("race_year", "race_id", day, "driver_id", "cumulative_points").join(values, ["race_year", "cumulative_points"])
    last_value = F.lag("value").over(Window.partitionBy("race_year", "driver_id").orderBy("day", "race_id"))
    placed = cut_lineage(placed.withColumn("old", last_value))
    depth = (placed.agg(F.max("value")).first()[0] or 0).bit_length() + 1

    level = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("level")
    race, node = ["race_year", "day", "race_id"], ["race_year", "level", "node"]
    gone = placed.where("old is not null").select(*race, F.col("old").alias("value"), F.lit(-1).alias("change"))
    changes = (
        placed.select(*race, "value", F.lit(1).alias("change")).unionByName(gone)
        .select(*race, "value", "change", level)
        .groupBy(*race, "level", F.expr("shiftright(value, level)").alias("node"))
        .agg(F.sum("change").alias("change"))
    )
    above = (
        placed.select(*race, "driver_id", "cumulative_points", "value", level)
        .where("shiftright(value, level) % 2 = 0")
        .select(*race, "level", (F.expr("shiftright(value, level)") + 1).alias("node"), F.lit(0).cast("long").alias("change"), "driver_id", "cumulative_points")
    )
    both = above.unionByName(changes, allowMissingColumns=True)
    earlier = Window.partitionBy(*node).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy(*node, "day").agg(F.sum("change").alias("_of_day")).withColumn("_before", F.coalesce(F.sum("_of_day").over(earlier), F.lit(0)))
    so_far = both.withColumn("_today", F.sum("change").over(Window.partitionBy(*node, "day").orderBy("race_id"))).where("driver_id is not null")
    greater = F.sum(F.col("_today") + F.col("_before"))
    return (
        so_far.join(days, [*node, "day"])
        .groupBy("race_year", "race_id", "driver_id", "cumulative_points")
        .agg((1 + greater).cast("int").alias("standing"))
    )


_STANDINGS_TAIL = """
), ordered AS (
    SELECT c.*, dense_rank() OVER (PARTITION BY race_year ORDER BY race_date ASC NULLS LAST, race_id) AS t FROM cum c
), totals_at AS (
    SELECT q.race_year, q.race_id, q.driver_id, q.cumulative_points, q.t,
           (SELECT count(*) FROM (
                SELECT o.driver_id, arg_max(o.cumulative_points, o.t) AS total
                FROM ordered o WHERE o.race_year = q.race_year AND o.t <= q.t GROUP BY o.driver_id
            ) s WHERE s.total > q.cumulative_points) AS ahead
    FROM ordered q
)
SELECT race_year, race_id, driver_id, cumulative_points, CAST(1 + ahead AS INTEGER) AS standing FROM totals_at
"""

STANDINGS_AFTER_EACH_RACE_SQL = (
    CUMULATIVE_POINTS_BY_ROUND_SQL.replace("\nSELECT race_year, race_id, race_date, driver_id, points,", "\n, cum AS (\nSELECT race_year, race_id, race_date, driver_id, points,", 1).rstrip()
    + _STANDINGS_TAIL
)


def title_clinch_race(entries: DataFrame) -> DataFrame:
    """The race after which each season's champion could no longer be caught.

    Champions are the rank-1 rows of ``driver_standings_by_id``. After race R (season
    order), a rival's total is at most the best total any other driver has reached by R
    (totals never fall), and the most they can still add is the sum, over the season's
    later races, of the most points any driver scored in that race with all their entries.
    The title is clinched at the first R where the champion's total exceeds that bound. A
    sole champion who is level on points, and ahead on wins, clinches at the last race;
    champions who share the title never do (NULL race). All steps are aggregations over
    per-race rows plus running windows over a season's races.
    """
    cum = cumulative_points_by_round(entries)
    races = (
        entries.groupBy("race_year", "race_id", "race_date", "driver_id")
        .agg(F.sum(points_or_zero()).alias("scored"))
        .groupBy("race_year", "race_id", "race_date")
        .agg(F.max("scored").alias("race_max"))
    )
    season = Window.partitionBy("race_year").orderBy(F.col("race_date").asc_nulls_last(), F.col("race_id"))
    races = races.select(
        "race_year",
        "race_id",
        "race_date",
        F.row_number().over(season).alias("t"),
        F.sum("race_max").over(season.rowsBetween(Window.unboundedPreceding, 0)).alias("dealt"),
    )
    whole = races.groupBy("race_year").agg(F.max("dealt").alias("season_max"), F.count(F.lit(1)).alias("season_races"))
    races = races.join(whole, "race_year").select(
        "race_year",
        "race_id",
        "race_date",
        "t",
        (F.col("season_max") - F.col("dealt")).alias("still_available"),
        (F.col("season_races") - F.col("t")).alias("races_remaining"),
    )
    champions = driver_standings_by_id(entries).where(F.col("rank") == 1).select(
        "race_year", F.col("driver_id").alias("champion_id"), F.col("total_points").alias("champion_points")
    )
    sole = champions.groupBy("race_year").agg((F.count(F.lit(1)) == 1).alias("sole"))
    per_race = cum.join(races.select("race_id", "t"), "race_id").join(champions, "race_year")
    best = per_race.groupBy("race_year", "champion_id", "t").agg(
        F.max(F.when(F.col("driver_id") != F.col("champion_id"), F.col("cumulative_points"))).alias("rival_best"),
        F.max(F.when(F.col("driver_id") == F.col("champion_id"), F.col("cumulative_points"))).alias("champ_total"),
    )
    running = Window.partitionBy("race_year", "champion_id").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    timeline = (
        races.join(champions, "race_year")
        .join(sole, "race_year")
        .join(best, ["race_year", "champion_id", "t"], "left")
        .select(
            "race_year",
            "champion_id",
            "champion_points",
            "race_id",
            "race_date",
            "t",
            "still_available",
            "races_remaining",
            "sole",
            F.coalesce(F.max("champ_total").over(running), F.lit(0.0)).alias("champ_so_far"),
            F.coalesce(F.max("rival_best").over(running), F.lit(0.0)).alias("rival_so_far"),
        )
    )
    ahead = F.col("champ_so_far") > F.col("rival_so_far") + F.col("still_available")
    clinched = timeline.where(ahead | (F.col("sole") & (F.col("races_remaining") == 0)))
    first = clinched.groupBy("race_year", "champion_id").agg(
        F.min_by(F.struct("race_id", "race_date", "t", "races_remaining", (F.col("champ_so_far") - F.col("rival_so_far")).alias("lead")), F.col("t")).alias("c")
    )
    return champions.join(first, ["race_year", "champion_id"], "left").select(
        "race_year",
        F.col("champion_id").alias("driver_id"),
        "champion_points",
        F.col("c.race_id").alias("clinch_race_id"),
        F.col("c.race_date").alias("clinch_race_date"),
        F.col("c.t").cast("int").alias("clinch_race_number"),
        F.col("c.races_remaining").alias("races_remaining"),
        F.col("c.lead").alias("lead_points"),
    )
