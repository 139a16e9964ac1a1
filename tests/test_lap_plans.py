"""Laps are dealt out by race once; what is computed within races then stays where it is."""

import os
import re

from pitlane import jobs
from pitlane.plans import circuits

LAPS = "race_id long, driver_id long, lap int, position int, time string, milliseconds int"


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_gaps_move_the_laps_twice_at_most(spark, data_root):
    assert _shuffles(jobs.gap_to_leader_per_lap(spark, os.path.join(data_root, "sf0.001"))) <= 2


def test_battles_move_the_laps_twice_at_most(spark, data_root):
    assert _shuffles(jobs.close_battles(spark, os.path.join(data_root, "sf0.001"))) <= 2


def test_stints_count_laps_without_a_table_of_all_laps(spark, data_root):
    plan = jobs.stint_summary(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "distinct lap" not in plan


def test_undercuts_find_the_places_once(spark, data_root):
    df = jobs.undercut_outcomes(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    ran = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("partial_max(position") == 1


def test_forecasts_move_the_laps_twice_at_most(spark, data_root):
    assert _shuffles(jobs.lap_time_forecast(spark, os.path.join(data_root, "sf0.001"))) <= 2


def test_outliers_move_the_laps_twice_at_most(spark, data_root):
    assert _shuffles(jobs.lap_time_outliers(spark, os.path.join(data_root, "sf0.001"))) <= 2


def test_percentiles_hold_no_count_for_every_time_of_a_race(spark, data_root):
    df = jobs.lap_time_percentiles_exact_per_race(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"HashAggregate\(keys=\[race_id#\d+L, milliseconds#\d+\]", plan)


def test_percentiles_of_odd_laps(spark):
    races = spark.createDataFrame([(1, 10), (2, 10), (3, None), (4, 11)], "race_id long, circuit_id long")
    times = [(1, 100), (1, 100), (1, 300), (2, 5000), (2, None), (3, 7), (4, None), (9, 8), (None, 9)]  # race 9 is not on file
    rows = [(race, 1, 1, 1, "t", ms) for race, ms in times]
    found = circuits.lap_time_percentiles_exact_per_race(spark.createDataFrame(rows, LAPS), races)
    assert sorted(map(tuple, found.collect())) == [(1, 10, 3, 100, 100, 300, 4, 100, 100, 5000), (2, 10, 1, 5000, 5000, 5000, 4, 100, 100, 5000)]
    assert circuits.lap_time_percentiles_exact_per_race(spark.createDataFrame([], LAPS), races).isEmpty()


def test_statistics_move_lap_times_and_no_partial_results(spark, data_root):
    df = jobs.lap_time_stats_per_entry(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_stddev") < plan.index("Exchange hashpartitioning(race_id#")
    assert _shuffles(df) == 2  # the first collapses copies
