"""Driver and car effects against a direct solution of the same least-squares problem."""

import os
from collections import defaultdict

import numpy as np
import pytest

from pitlane import jobs
from support import duck


def direct(folder):
    _, rows = duck("SELECT DISTINCT r.resultId, r.raceId, r.driverId, r.constructorId, ra.year, r.positionOrder FROM results r JOIN races ra USING (raceId)", folder)
    races = defaultdict(list)
    for _, race, driver, team, year, place in rows:
        races[race].append((("driver", driver, None), ("car", team, year), place))
    lines = []
    for cars in races.values():
        for driver, car, place in cars if len(cars) > 1 else []:
            behind = sum((other > place) + (other == place) / 2 for *_, other in cars) - 0.5
            lines.append((driver, car, behind / (len(cars) - 1) - 0.5))
    column = {node: n for n, node in enumerate(sorted({x for line in lines for x in line[:2]}, key=str))}
    matrix, target = np.eye(len(column)), np.zeros(len(column))
    count = defaultdict(int)
    for driver, car, above in lines:
        ends = [column[driver], column[car]]
        matrix[np.ix_(ends, ends)] += 1
        target[ends] += above
        count[driver] += 1
        count[car] += 1
    solved = np.linalg.solve(matrix, target)
    return {node: (count[node], 0.5 + solved[n]) for node, n in column.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_strength_equals_the_direct_solution(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    expected = direct(folder)
    found = {(r["kind"], r["id"], r["race_year"]): (r["entries"], r["score"]) for r in jobs.driver_and_car_strength(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for node, (entries, score) in expected.items():
        assert found[node][0] == entries and abs(found[node][1] - score) < 1e-8, node
