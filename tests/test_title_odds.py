"""Title chances against every way in which small made-up seasons can end."""

from collections import defaultdict
from itertools import product

from pitlane import jobs
from pitlane.plans.odds import season_title_odds

# (season, race, date, {driver: points}); made-up results.
RACES = [
    (2001, 11, "2001-03-01", {1: 10.0, 2: 6.0, 3: None}),
    (2001, 12, "2001-03-01", {1: 0.0, 2: 10.0, 3: 6.5}),
    (2001, 10, "2001-04-01", {2: 1.0, 3: 10.0, 4: 0.0}),
    (2001, 13, "2001-05-01", {1: 99.0, 5: 99.0}),
    (2001, 14, "2001-06-01", {1: 99.0}),
    (2002, 20, "2002-03-01", {1: 5.0, 2: 5.0, 3: 1.0}),
    (2003, 30, "2003-03-01", {1: 0.0, 2: None}),
    (2003, 31, "2003-04-01", {1: 10.0}),
]


def exact_chances(season):
    races = [points for year, _, _, points in sorted(RACES, key=lambda r: (r[2], r[1])) if year == season]
    run = races[: (len(races) + 1) // 2]
    drivers, chances = {d for points in run for d in points}, defaultdict(float)
    endings = list(product(run, repeat=len(races) - len(run)))
    for ending in endings:
        totals = {d: sum(points.get(d) or 0 for points in [*run, *ending]) for d in drivers}
        level = [d for d in drivers if totals[d] == max(totals.values())]
        for d in level:
            chances[d] += 1 / len(level) / len(endings)
    return {(season, d): (len(races) - len(run), sum(points.get(d) or 0 for points in run), chances[d]) for d in drivers}


def test_chances_match_all_endings(spark):
    entries = [(year, race, driver, points) for year, race, _, scored in RACES for driver, points in scored.items()]
    found = season_title_odds(
        spark.createDataFrame(entries, "race_year int, race_id bigint, driver_id bigint, points double"),
        spark.createDataFrame([r[:3] for r in RACES] + [(2001, 15, "2001-01-01")], "race_year int, race_id bigint, date string"),
    ).collect()
    expected = exact_chances(2001) | exact_chances(2002) | exact_chances(2003)
    assert {(r["race_year"], r["driver_id"]) for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        left, points, chance = expected[r["race_year"], r["driver_id"]]
        assert (r["races_left"], r["points_so_far"]) == (left, points)
        assert abs(r["title_chance"] - chance) <= 0.02


def test_each_season_has_one_title(spark, data_root):
    totals = jobs.season_title_odds(spark, f"{data_root}/odd").groupBy("race_year").sum("title_chance").collect()
    assert totals and all(abs(r[1] - 1) < 1e-6 for r in totals)
