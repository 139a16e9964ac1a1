"""Near duplicates by SimHash fingerprint, found through a generalised pigeonhole index.

A fingerprint's 64 bits are grouped into parts, bits that go together in the same part. Two
fingerprints within ``distance`` bits must agree, in at least one part, up to that part's
own threshold; thresholds add up to ``distance - parts + 1``, and dynamic programming deals
them (and the number of parts) to where they cost the fewest candidates. Fingerprints meet
through the values that a part can take within its threshold, and every candidate's full
distance is checked. Equal fingerprints are one node from the start, however many documents
share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.common import id_and_text, map_rows, slices, whole_groups
from pitlane.operators.graph import connected_components, cut_lineage
from pitlane.session import ship_package

BITS = 64
SHINGLE_WORDS = 3
DISTANCE = 3
PROBE_COST = 4.0  # comparisons that one more index row is worth

Part = tuple[tuple[int, ...], int]  # the part's bits and its threshold; -1 leaves the part out


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text: each bit as most of its shingles' hashes have it.

    Words end at ASCII blanks and A-Z count as a-z. Shingles are ``size`` words joined by
    one blank, repeats included; a shorter text is one shingle, a text without words gives 0.
    """
    ones, total = np.zeros(BITS, np.int64), 0
    hashed = xxhash.xxh64_intdigest
    carried: list[bytes] = []
    for part in slices(text.encode().lower()):
        words = carried + part.split()
        if len(words) >= size:
            line = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1]
            hashes = [hashed(line[a:b], 42) for a, b in zip(starts.tolist(), ends[size - 1 :].tolist())]
            for k in range(0, len(hashes), 1 << 16):
                some = np.array(hashes[k : k + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
                ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += len(hashes)
        carried = words[-(size - 1) :] if size > 1 else []
    if not total and carried:
        return hashed(b" ".join(carried), 42)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits in a signed long) of every document."""

    def start():
        def row(doc_id, text):
            value = fingerprint(text, size)
            return [(doc_id, value - (1 << BITS) if value >> 63 else value)]

        return row

    return map_rows(id_and_text(docs, id_col, text_col), start, f"doc_id {docs.schema[id_col].dataType.simpleString()}, fingerprint bigint")


def bit_statistics(nodes: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how often each two bits are set together, over all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            together += bits.T @ bits
            n += len(values)
        cells = np.append(together.ravel(), n)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(cells)), pa.int32()), pa.array(cells)], names=["cell", "n"])

    sums = nodes.select("fingerprint").mapInArrow(count, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(BITS * BITS + 1)
    for row in sums.collect():  # 4,097 numbers
        cells[row["cell"]] = row["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def group_bits(correlation: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Deal the bits to parts of equal size, each bit to the part it correlates with most."""
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = BITS // parts + (k < BITS % parts)
        group = [max(free, key=lambda b: (correlation[b, list(free)].sum(), -b))]
        free.discard(group[0])
        while len(group) < size:
            best = max(free, key=lambda b: (correlation[b, group].sum(), -b))
            group.append(best)
            free.discard(best)
        groups.append(tuple(sorted(group)))
    return groups


def plan_parts(n: int, together: np.ndarray, distance: int = DISTANCE) -> list[Part]:
    """Parts and thresholds with the least estimated work for ``n`` fingerprints.

    For every number of parts, dynamic programming spreads the thresholds: the cost of a
    threshold is the index rows it needs plus the candidate pairs it lets through, taking
    from the bits' own frequencies how likely two fingerprints agree on each.
    """
    share = together.diagonal() / max(1, n)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs((together / max(1, n) - np.outer(share, share)) / np.outer(spread, spread))
    differ = 2 * share * (1 - share)
    best: tuple[float, list[Part]] = (float("inf"), [])
    for parts in range(1, distance + 2):
        groups = group_bits(correlation, parts)
        table: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for bits in groups:
            apart = np.array([1.0])  # chances of 0, 1, ... differing bits within the part
            for b in bits:
                apart = np.convolve(apart, [1 - differ[b], differ[b]])[: distance + 1]
            grown: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in table.items():
                for t in range(-1, distance + 1):
                    rows = n * sum(comb(len(bits), k) for k in range(t + 1))
                    added = cost + PROBE_COST * (rows + n * (t >= 0)) + n * n / 2 * apart[: t + 1].sum()
                    if added < grown.get(used + t + 1, (float("inf"),))[0]:
                        grown[used + t + 1] = added, [*chosen, t]
            table = grown
        cost, thresholds = table[distance + 1]  # sum of (threshold + 1) above the distance: no pair slips through
        if cost < best[0]:
            best = cost, list(zip(groups, thresholds))
    return best[1]


def signed(value: int) -> int:
    """The 64 bits as Spark's signed long."""
    return value - (1 << BITS) if value >> 63 else value


def near_links(nodes: DataFrame, plan: list[Part], distance: int = DISTANCE) -> DataFrame:
    """Links that connect all fingerprints within ``distance`` of each other: ``src`` and ``dst``.

    ``nodes`` has distinct ``fingerprint``s. Rows that share a part's value are compared in
    the task that holds them. Of fingerprints that are all close, only links that keep them
    connected come out, never every pair.
    """
    keyed = []
    for number, (bits, threshold) in enumerate(plan):
        if threshold < 0:
            continue
        flips = [0]
        for _ in range(threshold):
            flips = sorted({f ^ (1 << b) for f in flips for b in bits} | set(flips))
        mask = signed(sum(1 << b for b in bits))
        value = F.col("fingerprint").bitwiseAND(F.lit(mask))
        own = nodes.select(F.lit(number).alias("part"), value.alias("value"), "fingerprint", F.lit(True).alias("own"))
        keyed.append(own)
        if threshold:
            around = F.explode(F.array(*[F.lit(signed(f)) for f in flips if f]))
            probes = nodes.select("fingerprint", value.alias("value"), around.alias("flip"))
            keyed.append(probes.select(F.lit(number).alias("part"), F.col("value").bitwiseXOR(F.col("flip")).alias("value"), "fingerprint", F.lit(False).alias("own")))
    rows = keyed[0]
    for more in keyed[1:]:
        rows = rows.unionByName(more)
    ship_package(nodes.sparkSession)
    dealt = rows.repartition("part", "value").sortWithinPartitions("part", "value")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, value, fingerprint, own in whole_groups(batches, 2):
            a, b = linked(part, value, fingerprint.view(np.uint64), own, distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["src", "dst"])

    return dealt.mapInArrow(links, "src bigint, dst bigint").distinct()


def linked(part: np.ndarray, value: np.ndarray, fingerprint: np.ndarray, own: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each group of equal (part, value), enough to connect what is close.

    Rows with ``own`` unset were sent by a neighbouring value. Small groups compare all at
    once; in a large one each fingerprint in turn takes in the close ones not yet reached.
    """
    start = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (value[1:] != value[:-1])]))
    size = np.diff(np.append(start, len(part)))
    sources, targets = [], []
    small = np.repeat(size <= 32, size)
    remaining = np.repeat(start + size, size) - np.arange(len(part)) - 1
    at = np.flatnonzero(small & (remaining > 0))
    for step in range(1, 32):
        at = at[remaining[at] >= step]
        if not len(at):
            break
        near = at[np.bitwise_count(fingerprint[at] ^ fingerprint[at + step]) <= distance]
        near = near[own[near] | own[near + step]]
        sources.append(fingerprint[near])
        targets.append(fingerprint[near + step])
    for s, n in zip(start[size > 32], size[size > 32]):
        waiting = np.unique(fingerprint[s : s + n])
        while len(waiting):
            reached, waiting = [waiting[0]], waiting[1:]
            while reached:
                x = reached.pop()
                close = np.bitwise_count(waiting ^ x) <= distance
                new = waiting[close]
                waiting = waiting[~close]
                reached.extend(new)
                sources.append(np.full(len(new), x))
                targets.append(new)
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *sources]), np.concatenate([empty, *targets])


def near_duplicate_groups(
    docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = DISTANCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable by near fingerprints.

    Fingerprints link at ``distance`` or fewer differing bits. Texts without words (NULL
    and empty ones too) have fingerprint 0 and link like any other. Ids order as their type
    does; rows that repeat an id keep one row each. A group without any id has a NULL one.
    """
    prints = cut_lineage(fingerprints(docs, size, id_col, text_col))
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    plan = plan_parts(*bit_statistics(nodes), distance)
    links = cut_lineage(near_links(nodes.select("fingerprint"), plan, distance))
    touched = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))).distinct()
    labels = connected_components(touched, links).select(F.col("id").alias("fingerprint"), "label")
    joined = nodes.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    least = joined.groupBy("label").agg(F.min("least").alias("component_id"))
    named = joined.join(least, "label").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = DISTANCE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, all columns kept.

    Documents without an id stay. An id that several rows share stays if it leads any group.
    """
    groups = near_duplicate_groups(docs, size, distance, id_col, text_col)
    leads = F.max((F.col("doc_id") == F.col("component_id")).cast("int")).alias("leads")
    others = groups.groupBy("doc_id").agg(leads).where("leads = 0").select(F.col("doc_id").alias("_follower"))
    return docs.join(others, docs[id_col] == others["_follower"], "left_anti")
