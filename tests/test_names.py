"""Misspelt names find the driver that a comparison with the whole list finds."""

from pitlane.plans.names import match_names_to_drivers


def within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


# Made-up people, and a made-up sheet that misspells them.
DRIVERS = [
    (1, ("José", "Marín")), (2, ("Jose", "Marino")), (3, (" Ana ", "Oak")), (4, ("Ann", "Oak")), (5, (None, "Reed")),
    (6, ("Bo", "Li")), (7, ("Bo", "Li")), (8, ("Ida", "Lindqvist")),
]
SHEET = ["MARIN, JOSE", "MARRIN, JOSE", "MARIN, JOS", "OAK, ANA", "OAK, AN", "LI, BO", "LII, BO", "LINDQVIST, IDO", "LINDQVIST, I", "REED, ", "", None, "LI, BO"]


def test_matches_equal_a_full_comparison(spark):
    drivers = spark.createDataFrame(DRIVERS, "driverId bigint, name struct<forename: string, surname: string>")
    sheet = spark.createDataFrame(list(enumerate(SHEET)), "result_id bigint, sheet_name string")
    found = {r["result_id"]: r["driver_id"] for r in match_names_to_drivers(sheet, drivers).collect()}
    listed = {1: "MARIN, JOSE", 2: "MARINO, JOSE", 3: "OAK, ANA", 4: "OAK, ANN", 6: "LI, BO", 8: "LINDQVIST, IDA"}
    assert set(found) == set(range(len(SHEET)))
    for number, name in enumerate(SHEET):
        near = [d for d, other in listed.items() if name is not None and within_one_edit(name, other)]
        best = min(near, key=lambda d: (listed[d] != name, len(listed[d]) == len(name), d), default=None)
        assert found[number] == best, name


def test_an_empty_list_matches_nobody(spark):
    drivers = spark.createDataFrame([], "driverId bigint, name struct<forename: string, surname: string>")
    sheet = spark.createDataFrame([(1, "OAK, ANA")], "result_id bigint, sheet_name string")
    assert [tuple(r) for r in match_names_to_drivers(sheet, drivers).collect()] == [(1, "OAK, ANA", None)]
