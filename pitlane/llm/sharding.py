"""Sharding through fixed virtual slots.

Records hash into thousands of slots that never change. Bytes are added up per slot, and a
small versioned map says which shard holds each slot. Rebalancing edits the map: slots move
between shards, records never hash anew, and earlier versions stay readable.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitlane.llm.common import id_and_text

SLOTS = 4096
MAP_SCHEMA = "virtual_slot int, shard int, bytes bigint, records bigint"

SlotMap = dict[int, int]


def virtual_slot(id_column, slots: int = SLOTS):
    """The record's slot, from its id alone; records without an id share one."""
    return F.pmod(F.xxhash64(id_column), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, slots: int = SLOTS) -> dict[int, tuple[int, int]]:
    """Bytes and record count of each slot: at most ``slots`` rows reach the driver.

    ``records`` has ``virtual_slot`` and ``size``. Empty slots count as (0, 0).
    """
    rows = records.groupBy("virtual_slot").agg(F.sum("size").alias("b"), F.count("*").alias("n")).collect()
    loads = {slot: (0, 0) for slot in range(slots)}
    loads.update({r["virtual_slot"]: (r["b"], r["n"]) for r in rows})
    return loads


def balanced_map(loads: dict[int, tuple[int, int]], shards: int) -> SlotMap:
    """Deal slots to shards by size, the largest first, each to the lightest shard."""
    heap = [(0, 0, shard) for shard in range(shards)]
    placed: SlotMap = {}
    for slot in sorted(loads, key=lambda s: (-loads[s][0], s)):
        held, count, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (held + loads[slot][0], count + 1, shard))
    return placed


def rebalanced_map(placed: SlotMap, loads: dict[int, tuple[int, int]], shards: int) -> SlotMap:
    """Edit a map for new loads or another number of shards, moving as few bytes as it can.

    Slots of shards that are gone move first. Then the heaviest shard gives the lightest
    one the largest slot that narrows the gap between them, until none does.
    """
    edited = dict(placed)
    members: dict[int, set[int]] = {shard: set() for shard in range(shards)}
    held = dict.fromkeys(range(shards), 0)

    def put(slot: int, shard: int) -> None:
        edited[slot] = shard
        members[shard].add(slot)
        held[shard] += loads[slot][0]

    homeless = []
    for slot in sorted(loads):
        if placed.get(slot, shards) < shards:
            put(slot, placed[slot])
        else:
            homeless.append(slot)
    for slot in sorted(homeless, key=lambda s: (-loads[s][0], s)):
        put(slot, min(held, key=lambda s: (held[s], s)))
    while True:
        heavy, light = max(held, key=held.get), min(held, key=held.get)
        gap = held[heavy] - held[light]
        movable = [s for s in members[heavy] if 0 < loads[s][0] <= gap // 2]
        if not movable:
            return edited
        slot = max(movable, key=lambda s: (loads[s][0], s))
        members[heavy].discard(slot)
        held[heavy] -= loads[slot][0]
        put(slot, light)


def save_map(spark: SparkSession, placed: SlotMap, loads: dict[int, tuple[int, int]], folder: str, version: int) -> None:
    """Store one version of the map under ``folder``; an existing version is never replaced."""
    rows = [(slot, shard, *loads.get(slot, (0, 0))) for slot, shard in sorted(placed.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """One stored version of the slot-to-shard map."""
    return spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/version={version}")


def assign(docs: DataFrame, shards: int, map_folder: str, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Place every document in a shard, sizes near equal, and number the rows of each shard.

    Writes version 1 of the slot map to ``map_folder`` and returns ``doc_id``, ``size``
    (UTF-8 bytes plus one; NULL text: 1), ``text_crc32``, ``virtual_slot``, ``shard`` and
    ``position`` (0, 1, ... within the shard). Repeated rows keep a place each.
    """
    spark = docs.sparkSession
    records = id_and_text(docs, id_col, text_col).select(
        "doc_id",
        (F.octet_length("text") + F.lit(1)).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        virtual_slot("doc_id", slots).alias("virtual_slot"),
    )
    loads = slot_loads(records, slots)
    placed = balanced_map(loads, shards)
    save_map(spark, placed, loads, map_folder, version=1)

    before: list[tuple[int, int]] = []
    filled = dict.fromkeys(range(shards), 0)
    for slot, shard in sorted(placed.items()):
        before.append((slot, filled[shard]))
        filled[shard] += loads[slot][1]
    offsets = spark.createDataFrame(before, "virtual_slot int, offset bigint")
    # One row per slot, however many records there are.
    places = F.broadcast(load_map(spark, map_folder, 1).select("virtual_slot", "shard").join(offsets, "virtual_slot"))
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32"))
    return records.withColumn("_n", in_slot).join(places, "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("offset") + F.col("_n") - 1).alias("position")
    )
