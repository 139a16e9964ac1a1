"""Graph operators on DataFrames: star links for groups, connected components and the
iteration helpers they share.

Iterative jobs cut their lineage with ``cut_lineage`` (a reliable ``checkpoint()`` into
the session's checkpoint folder, shared storage on a cluster), so a lost executor costs at
most one iteration and plans do not grow without bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return it as read from there.

    A reliable checkpoint runs one job to compute the rows and a second one to write them,
    which would compute them again; persisting first lets the second job read the first
    one's blocks. The blocks are released once the files are written, so only the
    checkpoint files, which survive the loss of an executor, back the result.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint()
    kept.unpersist()
    return out


def star_links(members: DataFrame, group: Sequence[str], node: str) -> DataFrame:
    """Link every node of a group to the group's least node, as (src, dst) pairs.

    For connectivity this is equivalent to linking every pair in the group, but it yields
    one link per member instead of a quadratic number.
    """
    hubs = members.groupBy(*group).agg(F.min(node).alias("_hub"))
    return (
        members.join(hubs, list(group))
        .where(F.col(node) != F.col("_hub"))
        .select(F.col(node).alias("src"), F.col("_hub").alias("dst"))
        .distinct()
    )


def connected_components(nodes: DataFrame, links: DataFrame, max_iterations: int = 200) -> DataFrame:
    """Label every node with the least node id reachable from it.

    ``nodes`` has column ``id``; ``links`` has ``src`` and ``dst`` (undirected). Each round
    takes the least label among a node's neighbours and then jumps to the label of that
    label (pointer jumping), so labels travel long paths in few rounds. The round's labels
    are checkpointed and the loop stops when no label changes.
    """
    both = links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    edges = cut_lineage(both.where(F.col("src") != F.col("dst")).distinct())
    labels = cut_lineage(nodes.select(F.col("id"), F.col("id").alias("label")).distinct())
    for _ in range(max_iterations):
        from_neighbours = (
            edges.join(labels.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("label").alias("nl"))
        )
        stepped = labels.join(from_neighbours, "id", "left").select(
            "id", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        jumped = (
            stepped.alias("a")
            .join(stepped.alias("b"), F.col("a.label") == F.col("b.id"), "left")
            .select(F.col("a.id").alias("id"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
        )
        compared = cut_lineage(jumped.join(labels.withColumnRenamed("label", "old"), "id"))
        changed = compared.where(F.col("label") != F.col("old")).limit(1).count()
        labels = compared.select("id", "label")
        if changed == 0:
            return labels
    raise RuntimeError(f"connected components did not settle in {max_iterations} rounds")
