"""How much of finishing ahead is owed to the driver, and how much to the car.

Each entry beats a share of its rivals. Driver and car effects explain those shares by
regularised least squares. The system has one unknown per driver and per car and season, so it
is solved where it lies, by conjugate gradients: each step is one join along the table of
who drove what, and one row of sums comes back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.graph import cut_lineage

TOLERANCE = 1e-9
NODE = ("kind", "id", "race_year")


def beaten_share(entries: DataFrame) -> DataFrame:
    """Each entry's share of its race's other entries that it beat, equal places counting half.

    Races with one entry are left out.
    """
    race = Window.partitionBy("race_id")
    ahead_of = F.count("*").over(race) - F.count("*").over(race.orderBy("position_order"))
    equal = F.count("*").over(Window.partitionBy("race_id", "position_order")) - 1
    shares = entries.withColumn("_others", F.count("*").over(race) - 1).withColumn("_beaten", ahead_of + equal / 2)
    return shares.where("_others > 0").withColumn("share", F.col("_beaten") / F.col("_others")).drop("_others", "_beaten")


def solve(nodes: DataFrame, links: DataFrame, max_steps: int = 1000) -> DataFrame:
    """Solve ``diagonal * x + sum of weight * x of linked nodes = target`` for all nodes.

    ``nodes`` has the node columns, ``diagonal`` and ``target``; ``links`` has ``weight`` and both
    ends, the far one prefixed ``to_``, in both directions. The smallest eigenvalue must be 1
    or more, so that the length of what is left over bounds the error of every ``x``. Nodes
    are scaled by their diagonal. Returns the nodes with ``x``.
    """

    def with_product(state: DataFrame) -> DataFrame:
        spread = links.join(state.select(*NODE, "step"), list(NODE)).groupBy(*[F.col(f"to_{c}").alias(c) for c in NODE])
        linked = spread.agg(F.sum(F.col("weight") * F.col("step")).alias("linked"))
        product = F.col("diagonal") * F.col("step") + F.coalesce("linked", F.lit(0.0))
        return cut_lineage(state.join(linked, list(NODE), "left").withColumn("product", product).drop("linked"))

    state = with_product(nodes.withColumns({"x": F.lit(0.0), "left": F.col("target"), "step": F.col("target") / F.col("diagonal")}))
    for _ in range(max_steps):
        sums = state.agg(
            F.sum(F.col("left") * F.col("left") / F.col("diagonal")).alias("now"),
            F.sum(F.col("left") * F.col("product") / F.col("diagonal")).alias("cross"),
            F.sum(F.col("product") * F.col("product") / F.col("diagonal")).alias("moved"),
            F.sum(F.col("step") * F.col("product")).alias("along"),
            F.sqrt(F.sum(F.col("left") * F.col("left"))).alias("error"),
        ).first()
        if (sums["error"] or 0.0) <= TOLERANCE:
            return state.select(*nodes.columns, "x")
        length = sums["now"] / sums["along"]
        turn = max(0.0, 1 - 2 * length * sums["cross"] / sums["now"] + length * length * sums["moved"] / sums["now"])
        moved = state.withColumns({"x": F.col("x") + length * F.col("step"), "left": F.col("left") - length * F.col("product")}).drop("product")
        state = with_product(moved.withColumn("step", F.col("left") / F.col("diagonal") + turn * F.col("step")))
    raise RuntimeError(f"the effects did not settle in {max_steps} steps")


def driver_and_car_strength(entries: DataFrame) -> DataFrame:
    """Score of every driver and of every car (a team in a season) around 0.5.

    Effects minimise the squared error of all entries' shares plus the squared effects.
    """
    shares = beaten_share(entries.select("race_id", "driver_id", "constructor_id", "race_year", "position_order"))
    drove = cut_lineage(
        shares.groupBy("driver_id", "constructor_id", "race_year").agg(F.count("*").alias("weight"), F.sum(F.col("share") - 0.5).alias("above"))
    )
    driver = {"kind": F.lit("driver"), "id": F.col("driver_id"), "race_year": F.lit(0)}
    car = {"kind": F.lit("car"), "id": F.col("constructor_id"), "race_year": F.col("race_year")}

    def columns(node: dict, prefix: str = "") -> list:
        return [value.alias(prefix + name) for name, value in node.items()]

    ends = drove.select(*columns(driver), "weight", "above").unionByName(drove.select(*columns(car), "weight", "above"))
    nodes = ends.groupBy(*NODE).agg(F.sum("weight").alias("entries"), F.sum("above").alias("target")).withColumn("diagonal", F.col("entries") + F.lit(1.0))
    links = drove.select(*columns(driver), *columns(car, "to_"), "weight").unionByName(drove.select(*columns(car), *columns(driver, "to_"), "weight"))
    solved = solve(nodes, cut_lineage(links))
    return solved.select("kind", "id", F.when(F.col("kind") == "car", F.col("race_year")).alias("race_year"), "entries", (F.col("x") + 0.5).alias("score"))
