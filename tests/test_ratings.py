"""Rating and network jobs against brute-force versions computed here in plain Python."""

import os

import numpy as np
import pytest

from pitlane import jobs
from support import duck

ENTRY_PLACES_SQL = """
WITH entries AS (
    SELECT r.*, CAST(try_strptime(ra.date, '%Y-%m-%d') AS DATE) AS race_date
    FROM (SELECT DISTINCT * FROM results) r JOIN races ra ON r.raceId = ra.raceId
)
SELECT raceId, race_date, driverId, min(positionOrder) AS place, list(DISTINCT constructorId) AS teams
FROM entries GROUP BY raceId, race_date, driverId
"""


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    _, rows = duck(ENTRY_PLACES_SQL, folder)
    return folder, rows


def _races(rows):
    races = {}
    for race, date, driver, place, _ in rows:
        races.setdefault((date is None, date, race), []).append((driver, place))
    return [races[k] for k in sorted(races)]


def test_elo_matches_sequential_replay(spark, case):
    folder, rows = case
    rating, count = {}, {}
    for field in _races(rows):
        n = len(field)
        for d, _ in field:
            count[d] = count.get(d, 0) + 1
        if n < 2:
            continue
        before = {d: rating.get(d, 1500.0) for d, _ in field}
        for a, pa in field:
            total = 0.0
            for b, pb in field:
                if a == b:
                    continue
                s = 1.0 if pa < pb else 0.5 if pa == pb else 0.0
                e = 1.0 / (1.0 + 10 ** ((before[b] - before[a]) / 400.0))
                total += s - e
            rating[a] = before[a] + 32.0 / (n - 1) * total
    got = {r["driver_id"]: (r["rating"], r["races"]) for r in jobs.driver_elo_ratings(spark, folder).collect()}
    assert set(got) == set(count)
    for d, (r, c) in got.items():
        assert c == count[d]
        assert r == pytest.approx(rating.get(d, 1500.0), abs=1e-6)


def test_pagerank_matches_dense_power_iteration(spark, case):
    folder, rows = case
    drivers = sorted({r[2] for r in rows})
    index = {d: i for i, d in enumerate(drivers)}
    n = len(drivers)
    w = np.zeros((n, n))
    for field in _races(rows):
        for a, pa in field:
            for b, pb in field:
                if pa > pb:
                    w[index[a], index[b]] += 1.0
    out = w.sum(axis=1)
    x = np.full(n, 1.0 / n)
    for _ in range(10_000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += x[i] * w[i] / out[i]
        new = 0.15 / n + 0.85 * (flow + x[out == 0].sum() / n)
        if np.abs(new - x).max() <= 1e-14:
            x = new
            break
        x = new
    got = {r["driver_id"]: r["score"] for r in jobs.driver_pagerank(spark, folder).collect()}
    assert set(got) == set(drivers)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for d in drivers:
        assert got[d] == pytest.approx(x[index[d]], abs=1e-11)


def test_components_match_union_find(spark, case):
    folder, rows = case
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent.setdefault(parent[a], parent[a])
            a = parent[a]
        return a

    by_team = {}
    for race, _, driver, _, teams in rows:
        find(driver)
        for t in teams:
            by_team.setdefault((race, t), []).append(driver)
    for members in by_team.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for d in parent:
        groups.setdefault(find(d), []).append(d)
    want = {d: (min(g), len(g)) for g in groups.values() for d in g}
    got = {r["driver_id"]: (r["component_id"], r["component_size"]) for r in jobs.teammate_network_components(spark, folder).collect()}
    assert got == want
