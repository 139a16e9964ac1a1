"""Grouped totals, conditional counts and in-partition ranks.

Totals and counts are algebraic, so Spark aggregates partially on the map side and only
one row per group and task crosses the shuffle, however hot a key is. Ranking runs after
aggregation, over one row per competitor and season.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_desc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in cols]


def group_sum(df: DataFrame, keys: Sequence[str], measure: str, name: str) -> DataFrame:
    """Sum a measure per group; NULL keys form a group and an all-NULL measure sums to NULL."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(name))


def conditional_count(df: DataFrame, keys: Sequence[str], condition: Column, name: str) -> DataFrame:
    """Count the rows of each group for which ``condition`` holds; 0, never NULL, when none do."""
    return df.groupBy(*keys).agg(F.count_if(condition).alias(name))


def totals_and_wins(
    df: DataFrame,
    keys: Sequence[str],
    measure: str = "points",
    win: Column | None = None,
    total_name: str = "total_points",
    wins_name: str = "wins",
) -> DataFrame:
    """Sum a measure and count winning rows per group, in one aggregation.

    NULL keys form their own group; an all-NULL measure sums to NULL; the count is 0 when
    no row wins.
    """
    win = win if win is not None else (F.col("position") == 1)
    return df.groupBy(*keys).agg(
        F.sum(measure).alias(total_name),
        F.count_if(win).alias(wins_name),
    )


def rank_within(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rank", fn=F.rank
) -> DataFrame:
    """Rank rows inside each partition; ties share a rank and the next one skips (1, 1, 3)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, fn().over(w))


def rank_by_values(
    df: DataFrame, partition: Sequence[str], measures: Sequence[str], name: str = "rank", dense: str | None = None, percent: str | None = None
) -> DataFrame:
    """Rank rows inside each partition by ``measures``, highest first and NULL last.

    Many competitors share the same totals, so only the distinct totals are ranked, each
    with its number of rows, and every row looks its own up. No task holds a whole
    partition. Ties share a rank and the next one skips; ``dense`` and ``percent`` name
    further columns without skips and as a share from 0 to 1.
    """
    keys = [*partition, *measures]
    levels = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    ordered = Window.partitionBy(*partition).orderBy(*order_desc(measures))
    earlier = F.coalesce(F.sum("_rows").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("_rows").over(Window.partitionBy(*partition)) - 1
    columns = {
        name: (earlier + 1).cast("int"),
        dense: F.row_number().over(ordered),
        percent: F.when(others > 0, earlier / others).otherwise(F.lit(0.0)),
    }
    found = {column: value for column, value in columns.items() if column}
    levels = levels.select(*[F.col(k).alias(f"_level_{k}") for k in keys], *[v.alias(c) for c, v in found.items()])
    same = [F.col(k).eqNullSafe(F.col(f"_level_{k}")) for k in keys]
    return df.join(levels, same).select(*df.columns, *found)


def standings(
    df: DataFrame,
    keys: Sequence[str],
    season: str = "race_year",
    measure: str = "points",
    win: Column | None = None,
) -> DataFrame:
    """Per group: total points, wins and rank within the season (points, then wins)."""
    totals = totals_and_wins(df, keys, measure=measure, win=win)
    return rank_by_values(totals, [season], ["total_points", "wins"])


def top_ranked(df: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Rows ranked ``k`` or better, so ties at the cut are all kept."""
    return df.where(F.col(rank_col) <= k)


def exact_percentiles(
    counts: DataFrame, key: str, value: str, percents: Sequence[int], bucket: int = 1024, few_keys: bool = False
) -> DataFrame:
    """Exact percentiles of whole numbers per key, without sorting any key's rows.

    ``counts`` has ``key``, ``value`` and ``n``, a number of rows with that value; a value may
    come in several rows. Percentile p is the value at rank ceil(p * rows / 100). A coarse
    histogram tells which buckets of values hold the ranks, and only those buckets are looked
    at value by value. Returns the key, ``rows`` and one column ``p<percent>`` for each
    percentile.

    Set ``few_keys`` when the keys stay few however many rows there are, as circuits do. Every
    task then knows the buckets of all keys, and moves only the counts of values in them.
    """
    binned = counts.withColumn("_bucket", F.floor(F.col(value) / bucket))
    running = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    histogram = (
        binned.groupBy(key, "_bucket")
        .agg(F.sum("n").alias("_held"))
        .withColumns({"_before": F.coalesce(F.sum("_held").over(running), F.lit(0)), "rows": F.sum("_held").over(Window.partitionBy(key))})
    )
    ranks = {p: F.expr(f"({p} * rows + 99) div 100") for p in percents}
    holds_rank = reduce(or_, [rank.between(F.col("_before") + 1, F.col("_before") + F.col("_held")) for rank in ranks.values()])
    wanted = histogram.where(holds_rank).select(key, "_bucket", "_before", "rows")
    if few_keys:
        found = binned.join(F.broadcast(wanted), [key, "_bucket"]).groupBy(*wanted.columns, value).agg(F.sum("n").alias("n"))
    else:
        # A key has at most one bucket for each percentile, so a hash table of them is small
        # beside the rows, which then need no sorting for the join.
        found = binned.join(wanted.hint("shuffle_hash"), [key, "_bucket"])
    so_far = Window.partitionBy(key, "_bucket").orderBy(value)
    upto = found.withColumn("_upto", F.col("_before") + F.sum("n").over(so_far))
    return upto.groupBy(key, "rows").agg(*[F.min(F.when(F.col("_upto") >= rank, F.col(value))).alias(f"p{p}") for p, rank in ranks.items()])
