"""Column functions and generic operators on rows built here; every row is made up for
the test."""

import contextlib
import io

import pytest

from pitlane import jobs

from pitlane.functions import clock_seconds, concat_with_space, digits_to_long, lap_time_ms, race_timestamp, seconds_to_clock
from pitlane.operators.expand import expand_counts
from pitlane.operators.ranking import exact_percentiles, standings
from pitlane.operators.shaping import distinct_rows, sort_desc


def test_lap_time_ms(spark):
    texts = ["1:02.345", " 1:02.345 ", "12:00.001", "\\N", "", None, "1:2.345", "62.345", "1:02.34", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lap_time_ms("t")).collect()]
    assert got == [62345, 62345, 720001, None, None, None, None, None, None, None]


def test_clock_seconds_and_back(spark):
    texts = ["00:00:00", "13:46:06", "23:59:59", "24:00:00", "9:00:00", "12:60:00", None, "TBD"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(clock_seconds("t")).collect()]
    assert got == [0, 49566, 86399, None, None, None, None, None]
    back = spark.createDataFrame([(49566,)], "s int").select(seconds_to_clock("s")).collect()[0][0]
    assert back == "13:46:06"


def test_digits_to_long(spark):
    df = spark.createDataFrame([(t,) for t in ["23450", " 17 ", "1:02.3", "", None, "-5"]], "t string")
    assert [r[0] for r in df.select(digits_to_long("t")).collect()] == [23450, 17, None, None, None, None]


def test_concat_propagates_null(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None), (" a", "b ")], "x string, y string")
    assert [r[0] for r in df.select(concat_with_space("x", "y")).collect()] == ["a b", None, " a b "]


def test_race_timestamp_never_fails(spark):
    df = spark.createDataFrame([("2020-01-01", "10:00:00"), ("2020-01-01", "TBD"), (None, "10:00:00")], "d string, t string")
    got = [r[0] for r in df.select(race_timestamp("d", "t")).collect()]
    assert got[0] is not None and got[1] is None and got[2] is None


@pytest.mark.parametrize("chunk", [3, 100_000])
def test_expand_counts_restores_rows(spark, chunk):
    df = spark.createDataFrame([("a", 1), ("b", 7), ("c", 0), ("d", 3)], "k string, n long")
    got = sorted(r[0] for r in expand_counts(df, "n", chunk=chunk).collect())
    assert got == ["a"] + ["b"] * 7 + ["d"] * 3


def test_standings_ties_and_null_totals(spark):
    rows = [
        (2020, "A", 10.0, 1), (2020, "B", 10.0, 1), (2020, "C", 5.0, None), (2020, "D", None, None),
        (2020, "E", 5.0, 1), (2021, "A", 3.0, 2),
    ]
    df = spark.createDataFrame(rows, "race_year int, who string, points double, position int")
    got = {(r["race_year"], r["who"]): (r["total_points"], r["wins"], r["rank"]) for r in standings(df, ["race_year", "who"]).collect()}
    assert got == {
        (2020, "A"): (10.0, 1, 1), (2020, "B"): (10.0, 1, 1), (2020, "E"): (5.0, 1, 3),
        (2020, "C"): (5.0, 0, 4), (2020, "D"): (None, 0, 5), (2021, "A"): (3.0, 0, 1),
    }


@pytest.mark.parametrize("few_keys", [False, True])
def test_exact_percentiles_of_repeated_and_spread_values(spark, few_keys):
    values = {1: [5], 2: [-3000, 7, 7, 7, 2000, 2001, 90_000], 3: [*range(0, 30_000, 10)] * 2, 4: [8] * 500 + [9] * 500}
    rows = [(key, v, 1) for key, found in values.items() for v in found] + [(5, 40, 3), (5, 41, 7), (None, 1, 1)]
    values[5] = [40] * 3 + [41] * 7
    found = exact_percentiles(spark.createDataFrame(rows, "k long, v int, n long"), "k", "v", (10, 50, 90), few_keys=few_keys)
    rank = lambda sorted_values, p: sorted_values[(p * len(sorted_values) + 99) // 100 - 1]
    expected = [(k, len(v), *[rank(sorted(v), p) for p in (10, 50, 90)]) for k, v in values.items()]
    assert sorted(map(tuple, found.collect())) == expected


def test_sort_desc_top_k_and_distinct(spark):
    df = spark.createDataFrame([(1, 3.0), (2, None), (3, 5.0), (3, 5.0)], "id long, p double")
    assert [r["p"] for r in sort_desc(df, ["p"]).collect()] == [5.0, 5.0, 3.0, None]
    assert [r["id"] for r in sort_desc(distinct_rows(df), ["p"], k=1).collect()] == [3]
    assert distinct_rows(df, ["id"]).count() == 3


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_core_plans_stay_in_the_jvm_and_prune(spark, data_root):
    plan = _plan(jobs.driver_standings_by_id(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "CartesianProduct" not in plan
    # Only the columns the job needs are read from the results file.
    results_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "resultId" in line][0]
    assert "fastestLapSpeed" not in results_scan and "points" in results_scan


def test_leaderboard_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.race_leaderboard(spark, f"{data_root}/sf0.001", year=2020, race_name="X Grand Prix"))
    assert "PushedFilters" in plan and "EqualTo(year,2020)" in plan
