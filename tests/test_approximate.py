"""Approximate aggregates stay within their stated error of the exact answer, which DuckDB
computes from the same raw tables."""

import bisect
import math
import os

import pytest

from pitlane import jobs
from support import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_drivers_within_five_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {r["race_year"]: (r["drivers"], r["entries"]) for r in jobs.approx_distinct_drivers_per_year(spark, folder).collect()}
    _, rows = duck(
        """
        SELECT ra.year, count(DISTINCT r.driverId), count(*)
        FROM (SELECT DISTINCT ON (resultId) * FROM results) r JOIN races ra ON r.raceId = ra.raceId
        GROUP BY ra.year
        """,
        folder,
    )
    assert set(got) == {y for y, _, _ in rows}
    for year, exact, entries in rows:
        estimate, counted = got[year]
        assert counted == entries
        assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lap_time_quantiles_within_one_percent_of_rank(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {r["circuit_id"]: r for r in jobs.approx_lap_time_quantiles_per_circuit(spark, folder).collect()}
    _, rows = duck(
        """
        SELECT ra.circuitId, list(l.milliseconds ORDER BY l.milliseconds)
        FROM lap_times l JOIN races ra ON l.raceId = ra.raceId
        WHERE l.milliseconds IS NOT NULL
        GROUP BY ra.circuitId
        """,
        folder,
    )
    assert set(got) == {c for c, _ in rows}
    for circuit, values in rows:
        row = got[circuit]
        n = len(values)
        assert row["n"] == n
        for q, col in ((0.1, "p10_ms"), (0.5, "p50_ms"), (0.9, "p90_ms")):
            target = math.ceil(q * n)
            lowest = bisect.bisect_left(values, row[col]) + 1
            highest = bisect.bisect_right(values, row[col])
            assert highest >= lowest, f"{col} {row[col]} is not a lap time of circuit {circuit}"
            assert lowest <= target + 0.01 * n and highest >= target - 0.01 * n
