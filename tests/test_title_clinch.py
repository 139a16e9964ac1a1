"""The title clinch race against a season-by-season replay in plain Python."""

import os

import pytest
from pyspark.sql import functions as F

from pitlane import jobs
from pitlane.plans import seasons


def _replay(entries, champions):
    """First race after which the champion's total beats every rival's total plus the most
    any driver could still score in each remaining race; the last race for a sole champion
    who only leads on wins."""
    by_season = {}
    for e in entries:
        by_season.setdefault(e["race_year"], []).append(e)
    out = {}
    for (year, champion), _ in champions.items():
        rows = by_season[year]
        races = sorted({(r["race_date"] is None, r["race_date"], r["race_id"]) for r in rows})
        race_ids = [r[2] for r in races]
        scored = {}
        for r in rows:
            place = (r["race_id"], r["driver_id"])
            scored[place] = scored.get(place, 0.0) + (r["points"] or 0.0)
        race_max = {rid: max(v for (race, _), v in scored.items() if race == rid) for rid in race_ids}
        sole = sum(y == year for y, _ in champions) == 1
        totals = {}
        clinch = None
        for t, rid in enumerate(race_ids):
            for r in rows:
                if r["race_id"] == rid:
                    totals[r["driver_id"]] = totals.get(r["driver_id"], 0.0) + (r["points"] or 0.0)
            champ = totals.get(champion, 0.0)
            rival = max([v for d, v in totals.items() if d != champion], default=0.0)
            still = sum(race_max[x] for x in race_ids[t + 1 :])
            if champ > rival + still or sole and t == len(race_ids) - 1:
                clinch = (rid, len(race_ids) - t - 1, champ - rival)
                break
        out[(year, champion)] = clinch
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_title_clinch_matches_replay(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    entries = jobs.entries_frame(spark, folder)
    rows = entries.select("race_year", "race_id", "race_date", "driver_id", "points").collect()
    champions = {
        (r["race_year"], r["driver_id"]): r["total_points"]
        for r in seasons.driver_standings_by_id(entries).where(F.col("rank") == 1).collect()
    }
    got = {(r["race_year"], r["driver_id"]): r for r in jobs.title_clinch_race(spark, folder).collect()}
    assert set(got) == set(champions)
    want = _replay(rows, champions)
    for key, clinch in want.items():
        row = got[key]
        if clinch is None:
            assert row["clinch_race_id"] is None, key
        else:
            assert (row["clinch_race_id"], row["races_remaining"]) == clinch[:2], key
            assert abs(row["lead_points"] - clinch[2]) < 1e-9


def test_countback_and_two_entries_in_a_race(spark):
    """Made-up seasons: a title decided on wins, and a rival who can score twice in a race."""
    schema = "race_year int, race_id long, race_date string, driver_id long, points double, position int"
    rows = [(2000, 1, "2000-01-01", 7, 10.0, 1), (2000, 1, "2000-01-01", 8, 5.0, 2), (2000, 2, "2000-02-01", 8, 5.0, 2)]
    rows += [(2001, 3, "2001-01-01", 7, 14.0, 1), (2001, 4, "2001-02-01", 8, 10.0, 1), (2001, 4, "2001-02-01", 8, 3.0, 3)]
    rows += [(2001, 5, "2001-03-01", 7, 1.0, 1)]
    got = {r["race_year"]: r for r in seasons.title_clinch_race(spark.createDataFrame(rows, schema)).collect()}
    assert (got[2000]["driver_id"], got[2000]["clinch_race_id"], got[2000]["lead_points"]) == (7, 2, 0.0)
    assert (got[2001]["driver_id"], got[2001]["clinch_race_id"]) == (7, 5)
