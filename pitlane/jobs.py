"""One function per job, each taking ``(spark, raw_dir)`` and returning a DataFrame.

``raw_dir`` is the raw zone. By default it holds each dataset as one Parquet file named
after it (``results.parquet`` ...); pass ``raw_format=None`` to read the provider's own
CSV and JSON layout instead. Jobs whose output is a stored table take the zone to store it
in (by default a fresh folder inside ``spark.checkpoint.dir``) and return it as read back
from storage; the other jobs return a lazy plan over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.plans import entries as entries_plan
from pitlane.plans import ingest as ingest_plan
from pitlane.plans import circuits as circuits_plan
from pitlane.plans import attribution, features, incidents, laps, models, odds, pits, presentation, quality, ratings, refresh, seasons, strength, weekend
from pitlane.plans import qualifying as qualifying_plan
from pitlane.plans import races as races_plan
from pitlane.session import new_run_dir, ship_package
from pitlane.streaming import jobs as stream_jobs
from pitlane.sources.readers import read_parquet, read_raw
from pitlane.sources.writers import write_parquet

RAW_FORMAT = "parquet"


def processed(spark: SparkSession, raw_dir: str, name: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Processed form of one raw dataset, computed in the plan."""
    return ingest_plan.processed_frame(spark, name, raw_dir, raw_format)


def raw(spark: SparkSession, raw_dir: str, name: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """One raw dataset bound to its declared schema."""
    return ingest_plan.read_raw_dataset(spark, name, raw_dir, raw_format)


def _write_presentation(spark: SparkSession, df: DataFrame, name: str, presentation_root: str | None) -> DataFrame:
    root = presentation_root or f"{new_run_dir(spark, name)}/presentation"
    presentation.write_presentation(df, name, root)
    return presentation.read_presentation(spark, name, root)


# ---------------------------------------------------------------- ingestion


def _ingest(spark: SparkSession, raw_dir: str, name: str, raw_format: str | None, processed_root: str | None) -> DataFrame:
    root = processed_root or f"{new_run_dir(spark, f'ingest-{name}')}/processed"
    return ingest_plan.ingest(spark, name, raw_dir, root, fmt=raw_format)


def ingest_circuits(
    spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT, processed_root: str | None = None
) -> DataFrame:
    """Raw circuits → processed circuits (standard names, audit time)."""
    return _ingest(spark, raw_dir, "circuits", raw_format, processed_root)


def ingest_races(
    spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT, processed_root: str | None = None
) -> DataFrame:
    """Raw races → processed races, partitioned by season, with a parsed start timestamp."""
    return _ingest(spark, raw_dir, "races", raw_format, processed_root)


def ingest_constructors(
    spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT, processed_root: str | None = None
) -> DataFrame:
    """Raw constructors → processed constructors."""
    return _ingest(spark, raw_dir, "constructors", raw_format, processed_root)


def ingest_drivers(
    spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT, processed_root: str | None = None
) -> DataFrame:
    """Raw drivers → processed drivers, the name struct flattened to one text."""
    return _ingest(spark, raw_dir, "drivers", raw_format, processed_root)


def ingest_results(
    spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT, processed_root: str | None = None
) -> DataFrame:
    """Raw results → processed results, partitioned by race."""
    return _ingest(spark, raw_dir, "results", raw_format, processed_root)


def ingest_pit_stops(
    spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT, processed_root: str | None = None
) -> DataFrame:
    """Raw pit stops → processed pit_stops; durations stay text."""
    return _ingest(spark, raw_dir, "pit_stops", raw_format, processed_root)


def ingest_lap_times(
    spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT, processed_root: str | None = None
) -> DataFrame:
    """All raw lap-time parts → processed lap_times."""
    return _ingest(spark, raw_dir, "lap_times", raw_format, processed_root)


def ingest_qualifying(
    spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT, processed_root: str | None = None
) -> DataFrame:
    """All raw qualifying parts → processed qualifying, with the declared INT q2 and q3."""
    return _ingest(spark, raw_dir, "qualifying", raw_format, processed_root)


# ---------------------------------------------------------------- presentation


def race_results_frame(
    spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT, with_race_id: bool = False
) -> DataFrame:
    """The race_results plan over the processed forms of the five inputs (not written)."""
    p = {n: processed(spark, raw_dir, n, raw_format) for n in ("results", "races", "drivers", "constructors", "circuits")}
    return presentation.build_race_results(
        p["results"], p["races"], p["drivers"], p["constructors"], p["circuits"], with_race_id=with_race_id
    )


def build_race_results(
    spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT, presentation_root: str | None = None
) -> DataFrame:
    """Build and store the wide race_results table; returns it as stored."""
    df = race_results_frame(spark, raw_dir, raw_format, with_race_id=True)
    return _write_presentation(spark, df, "race_results", presentation_root)


def race_results_keep_orphans(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Every result once with its race, driver, team and circuit attributes, NULL where missing."""
    p = {n: processed(spark, raw_dir, n, raw_format) for n in ("results", "races", "drivers", "constructors", "circuits")}
    return presentation.race_results_keep_orphans(
        p["results"], p["races"], p["drivers"], p["constructors"], p["circuits"]
    )


def race_leaderboard(
    spark: SparkSession,
    raw_dir: str,
    year: int | None = None,
    race_name: str | None = None,
    raw_format: str | None = RAW_FORMAT,
) -> DataFrame:
    """One race's race_results rows, highest points first.

    Without parameters the latest race on file (by date, then id) is shown.
    """
    if year is None or race_name is None:
        latest = (
            raw(spark, raw_dir, "races", raw_format)
            .where(F.col("year").isNotNull() & F.col("name").isNotNull())
            .orderBy(F.col("date").desc_nulls_last(), F.col("raceId").desc())
            .select("year", "name")
            .first()
        )
        if latest is None:
            year, race_name = 0, ""
        else:
            year, race_name = latest["year"], latest["name"]
    return presentation.race_leaderboard(race_results_frame(spark, raw_dir, raw_format), year, race_name)


def driver_standings(
    spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT, presentation_root: str | None = None
) -> DataFrame:
    """Store and return per-season driver standings."""
    df = presentation.driver_standings(race_results_frame(spark, raw_dir, raw_format))
    return _write_presentation(spark, df, "driver_standings", presentation_root)


def constructor_standings(
    spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT, presentation_root: str | None = None
) -> DataFrame:
    """Store and return per-season constructor standings."""
    df = presentation.constructor_standings(race_results_frame(spark, raw_dir, raw_format))
    return _write_presentation(spark, df, "constructor_standings", presentation_root)


def season_top3_drivers(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Top three rows of each season's driver standings, ties included."""
    return presentation.season_top3_drivers(presentation.driver_standings(race_results_frame(spark, raw_dir, raw_format)))


def season_champions(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Rank-1 driver and team rows of every season."""
    rr = race_results_frame(spark, raw_dir, raw_format)
    return presentation.season_champions(presentation.driver_standings(rr), presentation.constructor_standings(rr))


# ---------------------------------------------------------------- seasons and careers


def entries_frame(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Race entries: results whose race is on file, one row per result id."""
    return entries_plan.entries(processed(spark, raw_dir, "results", raw_format), processed(spark, raw_dir, "races", raw_format))


def _driver_names(spark: SparkSession, raw_dir: str, raw_format: str | None) -> DataFrame:
    return entries_plan.driver_names(raw(spark, raw_dir, "drivers", raw_format))


def driver_standings_by_id(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Per season: points, wins and rank of each driver id over all teams."""
    return seasons.driver_standings_by_id(entries_frame(spark, raw_dir, raw_format))


def driver_season_summary(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Per season and driver id: races, wins, podiums, poles, fastest laps, retirements, points."""
    return seasons.driver_season_summary(entries_frame(spark, raw_dir, raw_format))


def constructor_season_summary(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Per season and team id: entries, wins, podiums, one-twos and points."""
    return seasons.constructor_season_summary(entries_frame(spark, raw_dir, raw_format))


def driver_career_totals(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Career totals of every driver id, titles included."""
    return seasons.driver_career_totals(entries_frame(spark, raw_dir, raw_format), _driver_names(spark, raw_dir, raw_format))


def constructor_career_totals(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Career totals of every team id."""
    return seasons.constructor_career_totals(
        entries_frame(spark, raw_dir, raw_format), processed(spark, raw_dir, "constructors", raw_format)
    )


def points_percentile_in_season(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Dense rank and percent rank of each driver's season points."""
    return seasons.points_percentile_in_season(driver_standings_by_id(spark, raw_dir, raw_format))


def rescored_season_points(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Seasons re-scored with the modern points scale, next to the awarded totals."""
    return seasons.rescored_season_points(entries_frame(spark, raw_dir, raw_format))


def season_points_matrix(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Points per round number spread over columns, per driver and season."""
    return seasons.season_points_matrix(entries_frame(spark, raw_dir, raw_format))


def cumulative_points_by_round(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Running season points of every driver after each race."""
    return seasons.cumulative_points_by_round(entries_frame(spark, raw_dir, raw_format))


def constructor_points_by_round(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Running season points of every team after each race it entered."""
    return seasons.constructor_points_by_round(entries_frame(spark, raw_dir, raw_format))


def top_drivers_by_wins(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """The ten drivers with most career wins, ties at the cut included."""
    return seasons.top_drivers_by_wins(entries_frame(spark, raw_dir, raw_format), _driver_names(spark, raw_dir, raw_format))


def youngest_race_winners(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """The twenty youngest first-time winners, ties at the cut included."""
    return seasons.youngest_race_winners(entries_frame(spark, raw_dir, raw_format), _driver_names(spark, raw_dir, raw_format))


def win_streaks(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Longest run of consecutive wins of every winner."""
    return seasons.win_streaks(entries_frame(spark, raw_dir, raw_format))


def driver_team_spells(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Unbroken spells of drivers with one team."""
    return seasons.driver_team_spells(entries_frame(spark, raw_dir, raw_format))


def teammate_head_to_head(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Per season and team, how often each team-mate finished ahead of the other."""
    return seasons.teammate_head_to_head(entries_frame(spark, raw_dir, raw_format))


# ---------------------------------------------------------------- race-level results


def pole_to_win_conversion(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Per season, races won from pole."""
    return races_plan.pole_to_win_conversion(entries_frame(spark, raw_dir, raw_format))


def positions_gained(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Places gained from grid to finish per classified entry."""
    return races_plan.positions_gained(entries_frame(spark, raw_dir, raw_format))


def retirement_rate_by_constructor(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Share of each team's entries per season that were not classified."""
    return races_plan.retirement_rate_by_constructor(entries_frame(spark, raw_dir, raw_format))


def hat_tricks(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Pole, win and fastest lap in one race."""
    return races_plan.hat_tricks(entries_frame(spark, raw_dir, raw_format))


def grid_finish_correlation(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Per season, correlation of grid slot and finishing place."""
    return races_plan.grid_finish_correlation(entries_frame(spark, raw_dir, raw_format))


def winner_margin_per_race(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Race-time gap between winner and runner-up."""
    return races_plan.winner_margin_per_race(entries_frame(spark, raw_dir, raw_format))


def entries_missing_lap_data(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Per season, entries that ran laps but have no lap in the timing feed."""
    return races_plan.entries_missing_lap_data(
        entries_frame(spark, raw_dir, raw_format), processed(spark, raw_dir, "lap_times", raw_format)
    )


def pit_strategy_outcome(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Per season and number of stops, how entries fared."""
    return races_plan.pit_strategy_outcome(
        entries_frame(spark, raw_dir, raw_format), processed(spark, raw_dir, "pit_stops", raw_format)
    )


def driver_circuit_record(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Each driver's starts, wins and best finish per circuit."""
    return races_plan.driver_circuit_record(entries_frame(spark, raw_dir, raw_format))


def wins_nationality_cube(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Wins by driver and team nationality with subtotals and a grand total."""
    return races_plan.wins_nationality_cube(
        entries_frame(spark, raw_dir, raw_format),
        processed(spark, raw_dir, "drivers", raw_format),
        processed(spark, raw_dir, "constructors", raw_format),
    )


def approx_distinct_drivers_per_year(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Per season, an estimate of distinct drivers and the exact entry count."""
    return races_plan.approx_distinct_drivers_per_year(entries_frame(spark, raw_dir, raw_format))


# ---------------------------------------------------------------- circuits and calendar


def circuit_summary(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Races, seasons and distinct winners of every circuit."""
    return circuits_plan.circuit_summary(
        processed(spark, raw_dir, "circuits", raw_format),
        processed(spark, raw_dir, "races", raw_format),
        processed(spark, raw_dir, "results", raw_format),
    )


def races_by_country_rollup(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Race counts per circuit, per country and overall."""
    return circuits_plan.races_by_country_rollup(
        processed(spark, raw_dir, "races", raw_format), processed(spark, raw_dir, "circuits", raw_format)
    )


def season_calendar(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Every season's races with circuit, country and parsed start."""
    return circuits_plan.season_calendar(
        processed(spark, raw_dir, "races", raw_format), processed(spark, raw_dir, "circuits", raw_format)
    )


def circuit_lap_records(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Fastest lap ever timed at each circuit."""
    return circuits_plan.circuit_lap_records(
        processed(spark, raw_dir, "lap_times", raw_format),
        processed(spark, raw_dir, "races", raw_format),
        processed(spark, raw_dir, "circuits", raw_format),
    )


def approx_lap_time_quantiles_per_circuit(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile lap times per circuit."""
    return circuits_plan.approx_lap_time_quantiles_per_circuit(
        processed(spark, raw_dir, "lap_times", raw_format), processed(spark, raw_dir, "races", raw_format)
    )


# ---------------------------------------------------------------- lap feed and pit stops


def lap_time_percentiles_exact_per_race(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Exact lap-time percentiles of every race and of its circuit."""
    return circuits_plan.lap_time_percentiles_exact_per_race(
        processed(spark, raw_dir, "lap_times", raw_format), processed(spark, raw_dir, "races", raw_format)
    )


def fastest_lap_per_race(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Fastest timed lap of every race, ties included."""
    return laps.fastest_lap_per_race(processed(spark, raw_dir, "lap_times", raw_format))


def lap_time_stats_per_entry(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Lap count, best, mean, median and spread per car and race."""
    return laps.lap_time_stats_per_entry(processed(spark, raw_dir, "lap_times", raw_format))


def laps_led(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Laps each driver led in each race."""
    return laps.laps_led(processed(spark, raw_dir, "lap_times", raw_format))


def overtakes_per_race(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Lap-to-lap position gains per race."""
    return laps.overtakes_per_race(processed(spark, raw_dir, "lap_times", raw_format))


def gap_to_leader_per_lap(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Cumulative race time and gap to the leader at every lap."""
    return laps.gap_to_leader_per_lap(processed(spark, raw_dir, "lap_times", raw_format))


def lap_time_outliers(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Laps far from the same car's typical lap in that race."""
    return laps.lap_time_outliers(processed(spark, raw_dir, "lap_times", raw_format))


def attribute_unassigned_laps(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Every lap with the driver it most likely belongs to where the feed names none."""
    names = ("lap_times", "results", "pit_stops", "qualifying", "races")
    return attribution.attribute_unassigned_laps(*[processed(spark, raw_dir, n, raw_format) for n in names])


def constructor_pace_per_race(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Median lap time of each team in each race, ranked."""
    return laps.constructor_pace_per_race(
        processed(spark, raw_dir, "lap_times", raw_format), processed(spark, raw_dir, "results", raw_format)
    )


def stint_summary(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Stints between pit stops and their pace."""
    return laps.stint_summary(
        processed(spark, raw_dir, "lap_times", raw_format), processed(spark, raw_dir, "pit_stops", raw_format)
    )


def position_at_pit_stop(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Position on the pit lap and the lap after."""
    return laps.position_at_pit_stop(
        processed(spark, raw_dir, "pit_stops", raw_format), processed(spark, raw_dir, "lap_times", raw_format)
    )


def close_battles(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Fights on track: two cars within a second of each other for three laps or more."""
    return incidents.close_battles(processed(spark, raw_dir, "lap_times", raw_format))


def slowed_race_phases(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Phases when the whole field was slowed, and how many cars used them to stop."""
    return incidents.slowed_race_phases(
        processed(spark, raw_dir, "lap_times", raw_format), processed(spark, raw_dir, "pit_stops", raw_format)
    )


def pit_stop_summary_per_race(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Per race: stops, cars, mean and fastest stop."""
    return pits.pit_stop_summary_per_race(processed(spark, raw_dir, "pit_stops", raw_format))


def undercut_outcomes(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Attempts to pass the car ahead by stopping before it, and whether they worked."""
    return pits.undercut_outcomes(
        processed(spark, raw_dir, "pit_stops", raw_format), processed(spark, raw_dir, "lap_times", raw_format)
    )


def simultaneous_pit_stops(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Pairs of cars that pitted within ten seconds of each other."""
    return pits.simultaneous_pit_stops(processed(spark, raw_dir, "pit_stops", raw_format))


# ---------------------------------------------------------------- qualifying


def _qualifying_text(spark: SparkSession, raw_dir: str, raw_format: str | None) -> DataFrame:
    ds = ingest_plan.DATASETS["qualifying"]
    fmt = raw_format or ds.raw_format
    rel = "qualifying.parquet" if fmt == "parquet" and fmt != ds.raw_format else ds.raw_path
    return read_raw(spark, f"{raw_dir.rstrip('/')}/{rel}", fmt, qualifying_plan.QUALIFYING_TEXT)


def qualifying_session_times(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Session times in ms and each entry's best."""
    return qualifying_plan.qualifying_session_times(_qualifying_text(spark, raw_dir, raw_format))


def qualifying_gap_to_pole(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Each qualifier's gap to the race's pole time."""
    return qualifying_plan.qualifying_gap_to_pole(qualifying_session_times(spark, raw_dir, raw_format))


def qualifying_vs_finish(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Qualifying place against finishing place."""
    return qualifying_plan.qualifying_vs_finish(
        entries_frame(spark, raw_dir, raw_format), processed(spark, raw_dir, "qualifying", raw_format)
    )


# ---------------------------------------------------------------- data quality


def _raw_tables(spark: SparkSession, raw_dir: str, raw_format: str | None, names=quality.RAW_TABLES) -> dict:
    return {n: raw(spark, raw_dir, n, raw_format) for n in names}


def _delivered_tables(spark: SparkSession, raw_dir: str, raw_format: str | None) -> dict:
    """Raw tables exactly as delivered; qualifying keeps its session times as text."""
    tables = _raw_tables(spark, raw_dir, raw_format)
    tables["qualifying"] = _qualifying_text(spark, raw_dir, raw_format)
    return tables


def validate_raw_results(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Quarantine failing raw results with reasons; store quarantine and validated tables.

    The stored quarantine keeps every column, so rows can be repaired and loaded again.
    Returns the ids and reasons of its rows.
    """
    t = _raw_tables(spark, raw_dir, raw_format, ("results", "races", "drivers", "constructors"))
    quarantine, validated = quality.validate_raw_results(t["results"], t["races"], t["drivers"], t["constructors"])
    root = new_run_dir(spark, "validate-results")
    write_parquet(quarantine, f"{root}/quarantine/results")
    write_parquet(validated, f"{root}/validated/results")
    stored = read_parquet(spark, f"{root}/quarantine/results")
    ids = {"resultId": "result_id", "raceId": "race_id", "driverId": "driver_id", "constructorId": "constructor_id"}
    return stored.select(*[F.col(raw_id).alias(name) for raw_id, name in ids.items()], "reasons")


def referential_integrity_report(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Orphan rows and ids of every reference column."""
    return quality.referential_integrity_report(_raw_tables(spark, raw_dir, raw_format))


def repeated_rows_report(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Repeated rows and keys of every raw table."""
    return quality.repeated_rows_report(_delivered_tables(spark, raw_dir, raw_format))


def profile_raw_tables(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Missing, placeholder and distinct values and the range of every raw column."""
    return quality.profile_raw_tables(_delivered_tables(spark, raw_dir, raw_format))


def inactive_drivers(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Drivers on file without any result."""
    t = _raw_tables(spark, raw_dir, raw_format, ("drivers", "results"))
    return quality.inactive_drivers(t["drivers"], t["results"])


def namesake_drivers(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Driver ids sharing one normalised full name."""
    return quality.namesake_drivers(raw(spark, raw_dir, "drivers", raw_format))


# ---------------------------------------------------------------- streaming


def _stream_out(spark: SparkSession, label: str) -> str:
    return new_run_dir(spark, label)


def live_race_leaderboard(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Stream lap times; keep each car's latest lap and position per race."""
    return stream_jobs.live_race_leaderboard(
        spark, stream_jobs.source_for("lap_times", raw_dir, raw_format), _stream_out(spark, "live-leaderboard")
    )


def stream_fastest_lap_per_race(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Stream lap times; keep each race's fastest lap so far."""
    return stream_jobs.fastest_lap_per_race(
        spark, stream_jobs.source_for("lap_times", raw_dir, raw_format), _stream_out(spark, "stream-fastest-lap")
    )


def stream_pit_stops_by_window(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Stream pit stops; count stops and cars per race and fifteen-minute window."""
    return stream_jobs.pit_stops_by_window(
        spark, stream_jobs.source_for("pit_stops", raw_dir, raw_format), _stream_out(spark, "stream-pit-windows")
    )


def stream_laps_with_lateness_limit(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Stream lap times; per-race aggregates that drop rows too late for the race's progress."""
    return stream_jobs.laps_with_lateness_limit(
        spark, stream_jobs.source_for("lap_times", raw_dir, raw_format), _stream_out(spark, "stream-lateness")
    )


def stream_lap_times_ingest(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Stream lap times into processed lap_times, exactly once across restarts."""
    return stream_jobs.lap_times_ingest(
        spark, stream_jobs.source_for("lap_times", raw_dir, raw_format), _stream_out(spark, "stream-lap-ingest")
    )


# ---------------------------------------------------------------- ratings and networks


def driver_elo_ratings(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Elo ratings after replaying every race in date order."""
    return ratings.driver_elo_ratings(entries_frame(spark, raw_dir, raw_format))


def driver_pagerank(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """PageRank of drivers over the finished-ahead graph."""
    return ratings.driver_pagerank(entries_frame(spark, raw_dir, raw_format))


def teammate_network_components(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Connected components of the team-mate graph."""
    return ratings.teammate_network_components(entries_frame(spark, raw_dir, raw_format))


def driver_and_car_strength(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """How much of finishing ahead is owed to each driver and to each team's car of a season."""
    return strength.driver_and_car_strength(entries_frame(spark, raw_dir, raw_format))


def standings_after_each_race(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Championship place of every driver after each race they entered."""
    return seasons.standings_after_each_race(cumulative_points_by_round(spark, raw_dir, raw_format))


def title_clinch_race(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """The race after which each season's champion could no longer be caught."""
    return seasons.title_clinch_race(entries_frame(spark, raw_dir, raw_format))


def season_title_odds(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Each driver's chance of the title at half-season."""
    return odds.season_title_odds(entries_frame(spark, raw_dir, raw_format), processed(spark, raw_dir, "races", raw_format))


# ---------------------------------------------------------------- models


def entry_features_before_race(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """What was known of each entry's driver and team before the race."""
    return features.entry_features_before_race(
        entries_frame(spark, raw_dir, raw_format), processed(spark, raw_dir, "qualifying", raw_format)
    )


def points_finish_model(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Probability of a points finish for entries from 2015 on, trained on earlier seasons."""
    ship_package(spark)
    return models.points_finish_model(
        entries_frame(spark, raw_dir, raw_format), processed(spark, raw_dir, "qualifying", raw_format)
    )


def lap_time_forecast(spark: SparkSession, raw_dir: str, raw_format: str | None = RAW_FORMAT) -> DataFrame:
    """Forecast of every lap from lap 6 of races from 2020 on."""
    return models.lap_time_forecast(
        processed(spark, raw_dir, "lap_times", raw_format), processed(spark, raw_dir, "races", raw_format)
    )


# ---------------------------------------------------------------- refresh and upsert


def full_refresh_run(
    spark: SparkSession,
    raw_dir: str,
    raw_format: str | None = RAW_FORMAT,
    processed_root: str | None = None,
    presentation_root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild every processed and presentation table; returns the rows written per table.

    Zones that are not named get a fresh folder. Name them, and the run, to refresh tables
    in place and to resume a run that was stopped.
    """
    root = new_run_dir(spark, "full-refresh")
    return refresh.full_refresh(
        spark,
        raw_dir,
        processed_root or f"{root}/processed",
        presentation_root or f"{root}/presentation",
        raw_format=raw_format,
        run_id=run_id,
    )


def rebuild_presentation_zone(spark: SparkSession, processed_root: str, presentation_root: str) -> DataFrame:
    """Rebuild race_results and both standings from the processed tables stored at
    ``processed_root``; returns control totals per season."""
    return refresh.rebuild_presentation(spark, processed_root, presentation_root)


def race_weekend_update(
    spark: SparkSession, delivery_dir: str, processed_root: str, presentation_root: str, raw_format: str | None = RAW_FORMAT
) -> DataFrame:
    """Add the race weekend delivered in ``delivery_dir`` to the stored tables; returns how it
    moved the drivers' standings."""
    return weekend.add_race_weekend(spark, delivery_dir, processed_root, presentation_root, raw_format=raw_format)


def merge_results_upsert(
    spark: SparkSession, raw_dir: str, table_root: str, raw_format: str | None = RAW_FORMAT
) -> DataFrame:
    """Upsert the raw results delivery in ``raw_dir`` into the stored processed results
    table at ``table_root``; returns the table after the merge."""
    return refresh.merge_results_into(spark, table_root, raw(spark, raw_dir, "results", raw_format))
