"""Streaming jobs: restarts resume without loss or recounting, and final states equal the
batch answers. Deliveries are slices of the smallest lap and pit tables, written as
separate files so that each becomes its own micro-batch.
"""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pitlane import jobs
from pitlane.streaming import jobs as stream_jobs
from pitlane.streaming import live
from support import assert_same_rows, duck


def _deliver(folder, table, name, parts, upto):
    """Write the first ``upto`` of ``parts`` slices of ``table`` as files, oldest first."""
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(upto):
        path = os.path.join(folder, f"{name}_part{i:02d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture()
def lap_table(data_root):
    return pq.read_table(os.path.join(data_root, "sf0.001", "lap_times.parquet"))


def _source(folder, name):
    return stream_jobs.StreamSource(name, folder, f"{name}_part*.parquet", "parquet", max_files_per_trigger=1)


def test_fastest_lap_resumes_without_recounting(spark, tmp_path, lap_table, data_root):
    deliveries, out = str(tmp_path / "in"), str(tmp_path / "out")
    _deliver(deliveries, lap_table, "lap_times", 3, 2)
    stream_jobs.fastest_lap_per_race(spark, _source(deliveries, "lap_times"), out)
    _deliver(deliveries, lap_table, "lap_times", 3, 3)
    final = stream_jobs.fastest_lap_per_race(spark, _source(deliveries, "lap_times"), out)
    # Rerunning with nothing new changes nothing.
    again = stream_jobs.fastest_lap_per_race(spark, _source(deliveries, "lap_times"), out)
    folder = os.path.join(data_root, "sf0.001")
    assert_same_rows(final, live.FASTEST_LAP_PER_RACE_SQL, folder)
    assert_same_rows(again, live.FASTEST_LAP_PER_RACE_SQL, folder)


def test_leaderboard_final_state(spark, tmp_path, lap_table, data_root):
    deliveries, out = str(tmp_path / "in"), str(tmp_path / "out")
    _deliver(deliveries, lap_table, "lap_times", 4, 4)
    final = stream_jobs.live_race_leaderboard(spark, _source(deliveries, "lap_times"), out)
    assert_same_rows(final, live.LIVE_RACE_LEADERBOARD_SQL, os.path.join(data_root, "sf0.001"))


def test_pit_windows_count_repeats_once(spark, tmp_path, data_root):
    folder = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(folder, "pit_stops.parquet"))
    deliveries, out = str(tmp_path / "in"), str(tmp_path / "out")
    _deliver(deliveries, table, "pit_stops", 3, 3)
    final = stream_jobs.pit_stops_by_window(spark, _source(deliveries, "pit_stops"), out)
    assert_same_rows(final, live.PIT_STOPS_BY_WINDOW_SQL, folder)


def test_lap_ingest_exactly_once_across_restarts(spark, tmp_path, lap_table):
    deliveries, out = str(tmp_path / "in"), str(tmp_path / "out")
    _deliver(deliveries, lap_table, "lap_times", 3, 1)
    first = stream_jobs.lap_times_ingest(spark, _source(deliveries, "lap_times"), out).count()
    _deliver(deliveries, lap_table, "lap_times", 3, 3)
    stream_jobs.lap_times_ingest(spark, _source(deliveries, "lap_times"), out)
    final = stream_jobs.lap_times_ingest(spark, _source(deliveries, "lap_times"), out)
    assert 0 < first < lap_table.num_rows
    assert final.count() == lap_table.num_rows
    got = sorted(tuple(r)[:6] for r in final.drop("ingestion_date").collect())
    want = sorted(tuple(r.values()) for r in lap_table.to_pylist())
    assert [tuple(x if x is not None else None for x in r) for r in got] == want


@pytest.fixture(params=[1, 3])
def folders(request, tmp_path):
    """A raw zone whose tables are folders of one or several files."""
    files = request.param
    laps = pa.table({
        "raceId": pa.array([7] * 6 + [8] * 3, pa.int64()), "driverId": pa.array([2, 3] * 4 + [2], pa.int64()),
        "lap": pa.array([1, 1, 2, 2, 3, 3, 1, 1, 2], pa.int32()), "position": pa.array([1, 2] * 4 + [1], pa.int32()),
        "time": ["1:30.000"] * 9, "milliseconds": pa.array([90_000 + n for n in range(9)], pa.int32()),
    })
    stops = pa.table({
        "raceId": pa.array([7, 7, 8], pa.int64()), "driverId": pa.array([2, 3, 2], pa.int64()), "stop": pa.array([1] * 3, pa.int32()),
        "lap": pa.array([2, 2, 1], pa.int32()), "time": ["14:01:00", "14:02:00", "15:20:00"], "duration": ["22.1"] * 3,
        "milliseconds": ["22100"] * 3,
    })
    _deliver(str(tmp_path / "lap_times.parquet"), laps, "lap_times", files, files)
    _deliver(str(tmp_path / "pit_stops.parquet"), stops, "pit_stops", files, files)
    return str(tmp_path)


def test_leaderboard_of_tables_stored_as_folders(spark, folders):
    assert sorted(map(tuple, jobs.live_race_leaderboard(spark, folders).collect())) == [
        (7, 2, 3, 1, 3), (7, 3, 3, 2, 3), (8, 2, 2, 1, 2), (8, 3, 1, 2, 1)
    ]
    assert jobs.stream_lap_times_ingest(spark, folders).count() == 9


def test_fastest_laps_of_tables_stored_as_folders(spark, folders):
    assert sorted(map(tuple, jobs.stream_fastest_lap_per_race(spark, folders).collect())) == [(7, 90_000, 6), (8, 90_006, 3)]


def test_lateness_limit_on_tables_stored_as_folders(spark, folders):
    races = jobs.stream_laps_with_lateness_limit(spark, folders).collect()
    assert sorted((r["race_id"], r["accepted_rows"], r["dropped_rows"]) for r in races) == [(7, 6, 0), (8, 3, 0)]


def test_pit_windows_of_tables_stored_as_folders(spark, folders):
    assert sorted(map(tuple, jobs.stream_pit_stops_by_window(spark, folders).collect())) == [(7, "14:00:00", 2, 2), (8, "15:15:00", 1, 1)]


def _lateness_by_hand(rows, limit, cars):
    """The lateness rule applied row by row in arrival order (a brute-force reference)."""
    state = {}
    for race, lap, ms in rows:
        s = state.setdefault(race, {"progress": None, "counts": {}, "acc": 0, "drop": 0, "best": None})
        if s["progress"] is not None and lap < s["progress"] - limit:
            s["drop"] += 1
        else:
            s["acc"] += 1
            if ms is not None:
                s["best"] = ms if s["best"] is None else min(s["best"], ms)
        s["counts"][lap] = s["counts"].get(lap, 0) + 1
        if s["counts"][lap] == cars and (s["progress"] is None or lap > s["progress"]):
            s["progress"] = lap
    return {r: (s["progress"], s["acc"], s["drop"], s["best"]) for r, s in state.items()}


def test_lateness_limit_matches_row_by_row_rule(spark, tmp_path, data_root):
    table = pq.read_table(os.path.join(data_root, "sf0.001", "lap_times.parquet"))
    deliveries, out = str(tmp_path / "in"), str(tmp_path / "out")
    _deliver(deliveries, table, "lap_times", 3, 3)
    got = {
        r["race_id"]: (r["progress_lap"], r["accepted_rows"], r["dropped_rows"], r["best_ms"])
        for r in stream_jobs.laps_with_lateness_limit(spark, _source(deliveries, "lap_times"), out).collect()
    }
    rows = [(r["raceId"], r["lap"], r["milliseconds"]) for r in table.to_pylist()]
    want = _lateness_by_hand(rows, live.LATENESS_LAPS, live.PROGRESS_CARS)
    assert got == want
    assert sum(v[2] for v in got.values()) > 0
    assert duck("SELECT count(*) FROM lap_times", os.path.join(data_root, "sf0.001"))[1][0][0] == sum(
        v[1] + v[2] for v in got.values()
    )
