"""Driver ratings and networks: Elo ratings replayed race by race, PageRank over the
finished-ahead graph and connected components of the team-mate graph.

None of these materialises all pairs of a race. PageRank's flow into a driver from the
drivers behind them is a suffix sum over the race's places, and components link every
car to its group's least id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.graph import connected_components, cut_lineage, star_links

ELO_START = 1500.0
ELO_K = 32.0
ELO_TOLERANCE = 1e-9
DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-12
# Rounds computed between convergence checks (and lineage cuts). Adaptive
# execution re-plans the rest of a query after every stage, so a long chain of rounds in
# one plan costs more than the extra checkpoints of short ones.
ROUNDS_PER_CHECK = 4
# Largest number of drivers whose score vector (16 bytes a driver) is broadcast.
PAGERANK_BROADCAST_MAX_DRIVERS = 1_000_000


def race_places(entries: DataFrame) -> DataFrame:
    """One row per race and driver with the driver's best (least) position_order."""
    return entries.groupBy("race_id", "race_date", "driver_id").agg(F.min("position_order").alias("place"))


def teammate_network_components(entries: DataFrame) -> DataFrame:
    """Connected components of drivers linked by sharing a team in a race."""
    cars = entries.select("race_id", "constructor_id", "driver_id").distinct()
    links = star_links(cars, ["race_id", "constructor_id"], "driver_id")
    nodes = entries.select(F.col("driver_id").alias("id")).distinct()
    labels = connected_components(nodes, links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("driver_id"), F.col("label").alias("component_id"), "component_size"
    )


def driver_pagerank(entries: DataFrame, tolerance: float = PAGERANK_TOLERANCE, max_rounds: int = 5000) -> DataFrame:
    """PageRank (damping 0.85) over edges from each driver to every driver who finished
    ahead of them in a race, weights adding over races.

    A driver's out-weight is the number of (race, driver-ahead) pairs, a windowed count per
    race. Each round, the flow into driver t from race r is the sum of score/out-weight of
    the drivers placed behind t in r: a suffix sum over the race's places, so no pair of
    drivers is ever materialised.

    Drivers without out-edges spread their score evenly, as teleporting does. With both
    spreads uniform, PageRank is the normalised solution of x = (1 - d)/N + d * H'x, where
    H leaves such drivers out (Ipsen and Selee, "PageRank computation, with special
    attention to dangling nodes", 2007). Rounds of that iteration need no global total, so
    each reads the previous scores once; the single total is taken at the end. Rounds run
    in checkpointed blocks until no normalised score moves by more than ``tolerance``: the
    scores are x over its total, so that is a move of x of at most ``tolerance`` times the
    total.
    """
    places = race_places(entries).select("race_id", "driver_id", "place").where(F.col("place").isNotNull())
    ahead = Window.partitionBy("race_id").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    out_weight = (
        places.withColumn("ahead", F.count(F.lit(1)).over(ahead))
        .groupBy("driver_id")
        .agg(F.sum("ahead").cast("double").alias("out_w"))
    )
    n = out_weight.count()
    if n == 0:
        return out_weight.select("driver_id", F.lit(0.0).alias("score"))
    # The score vector has one row per driver. When that is provably small it is broadcast
    # to the graph, which then stays partitioned and sorted by race across all rounds, so a
    # round shuffles only its per-driver totals; beyond the bound both sides shuffle.
    broadcast_scores = n <= PAGERANK_BROADCAST_MAX_DRIVERS
    graph = places.join(out_weight, "driver_id").select(
        "race_id", "driver_id", "place", F.when(F.col("out_w") > 0, 1.0 / F.col("out_w")).otherwise(0.0).alias("pass_on")
    )
    if broadcast_scores:
        graph = graph.repartition("race_id").sortWithinPartitions("race_id", "place")
    graph = cut_lineage(graph)
    behind = Window.partitionBy("race_id").orderBy("place").rangeBetween(1, Window.unboundedFollowing)

    def one_round(x: DataFrame) -> DataFrame:
        flows = graph.join(F.broadcast(x) if broadcast_scores else x, "driver_id").select(
            "driver_id", F.coalesce(F.sum(F.col("x") * F.col("pass_on")).over(behind), F.lit(0.0)).alias("flow")
        )
        return flows.groupBy("driver_id").agg(
            (F.lit((1 - DAMPING) / n) + F.lit(DAMPING) * F.sum("flow")).alias("x")
        )

    x = cut_lineage(out_weight.select("driver_id", F.lit(1.0 / n).alias("x")))
    rounds = 0
    while rounds < max_rounds:
        prev = x
        for _ in range(ROUNDS_PER_CHECK - 1):
            prev = one_round(prev)
        prev = cut_lineage(prev)
        block = cut_lineage(one_round(prev).join(prev.withColumnRenamed("x", "prev_x"), "driver_id"))
        rounds += ROUNDS_PER_CHECK
        x = block.select("driver_id", "x")
        moved, total = block.agg(F.max(F.abs(F.col("x") - F.col("prev_x"))), F.sum("x")).first()
        if moved is None or moved <= tolerance * total:
            return x.select("driver_id", (F.col("x") / F.lit(total)).alias("score"))
    raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")


def driver_elo_ratings(entries: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Elo ratings after replaying every race as pairwise contests in date order.

    A race's updates depend on its drivers' ratings before it, and those on earlier races.
    So all races are rated at once from assumed ratings, each driver's updates are summed in
    race order, and the sums are the next assumption. Since each update moves only later
    ratings, and by little, the rounds settle on the exact replay. A group holds one
    race or one driver's races, never the whole history.
    """
    places = race_places(entries)
    day = F.coalesce("race_date", F.lit("9999-12-31").cast("date")).alias("day")
    state = cut_lineage(places.select("race_id", day, "driver_id", "place", F.lit(ELO_START).alias("before")))

    def against(car: Column, cars: Column) -> Column:
        """What one car wins or loses against all others of its race."""

        def contest(other: Column) -> Column:
            result = F.when(car["place"] < other["place"], 1.0).when(car["place"] == other["place"], 0.5).otherwise(0.0)
            return F.when(car["driver_id"] == other["driver_id"], 0.0).otherwise(result - 1 / (1 + F.pow(F.lit(10.0), (other["before"] - car["before"]) / 400)))

        total = F.aggregate(cars, F.lit(0.0), lambda so_far, other: so_far + contest(other))
        return F.when(F.size(cars) > 1, ELO_K / (F.size(cars) - 1) * total).otherwise(0.0)

    earlier = Window.partitionBy("driver_id").orderBy("day", "race_id").rowsBetween(Window.unboundedPreceding, -1)

    def one_round(state: DataFrame) -> DataFrame:
        races = state.groupBy("race_id", "day").agg(F.collect_list(F.struct("driver_id", "place", "before")).alias("cars"))
        gains = races.select("race_id", "day", F.explode(F.transform("cars", lambda car: F.struct(car.alias("car"), against(car, F.col("cars")).alias("gain")))).alias("x"))
        rated = gains.select("race_id", "day", "x.car.*", "x.gain").withColumnRenamed("before", "assumed")
        return rated.withColumn("before", F.lit(ELO_START) + F.coalesce(F.sum("gain").over(earlier), F.lit(0.0)))

    for _ in range(0, max_rounds, ROUNDS_PER_CHECK):
        for _ in range(ROUNDS_PER_CHECK - 1):
            state = one_round(state)
        state = cut_lineage(one_round(state))
        if (state.agg(F.max(F.abs(F.col("before") - F.col("assumed")))).first()[0] or 0.0) <= ELO_TOLERANCE:
            return state.groupBy("driver_id").agg((F.lit(ELO_START) + F.sum("gain")).alias("rating"), F.count("*").alias("races"))
    raise RuntimeError(f"ratings did not settle in {max_rounds} rounds")
