"""Benchmark decontamination: SimHash windows of each item's size, then exact similarity.

A document is read through windows as long as each benchmark item. Every window has a
SimHash fingerprint, and a multi-index over blocks of its bits yields all items within a
Hamming radius. What it yields is then compared exactly, by weighted word shingles. Only
windows that share a shingle with some item are formed, since others have similarity 0.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.common import map_rows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BITS = 64
BLOCK_BITS = 8
RADIUS = 23  # far above what windows of similarity 0.8 show
ITEMS_AT_ONCE = 20_000
STRETCH = 20_000  # words of a text whose windows are fingerprinted at a time, 64 running sums each
WORD = re.compile(r"\w+")
MASK = (1 << 22) - 1


def shingle_hashes(words: list[str], size: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit hash of every shingle; fewer words than ``size`` make one shingle, none make none."""
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))
    return combine(hashes, size)


def combine(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of runs of ``size`` words from the words' own hashes."""
    size = min(size, len(hashes))
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        out = (out ^ hashes[k : k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def shingle_weights(words: list[str], size: int = SHINGLE_WORDS) -> np.ndarray:
    """Letters of each shingle: long words say more than function words."""
    letters = np.fromiter(map(len, words), np.int64, len(words))
    size = min(size, len(words))
    total = np.concatenate([[0], np.cumsum(letters)])
    return total[size:] - total[:-size]


def simhash(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Running sums of the weighted bits (+1 or -1), for fingerprints of any window."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int64)
    return np.concatenate([np.zeros((1, BITS), np.int64), np.cumsum((2 * bits - 1) * weights[:, None], axis=0)])


def window_prints(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of the windows of ``length`` shingles at ``starts``."""
    ends = np.minimum(starts + length, len(sums) - 1)
    return np.packbits(sums[ends] > sums[starts], axis=1, bitorder="little").view("<u8").ravel()


class ItemIndex:
    """Benchmark items by shingle, and by fingerprint blocks among items of one length."""

    def __init__(self, items: list[tuple]):
        self.items = items
        self._by_shingle: dict[int, list[int]] = defaultdict(list)
        self._weighed: list[Counter] = []
        self._lengths: list[int] = []
        prints, sizes = np.zeros(len(items), np.uint64), set()
        for number, (_, text) in enumerate(items):
            words = WORD.findall(text.lower())
            hashes, weights = shingle_hashes(words), shingle_weights(words) if words else np.zeros(0, np.int64)
            self._weighed.append(weigh(hashes, weights))
            self._lengths.append(len(hashes))
            sizes |= {min(len(words), SHINGLE_WORDS)} - {0}
            for h in set(hashes.tolist()):
                self._by_shingle[h].append(number)
            if len(hashes):
                prints[number] = window_prints(simhash(hashes, weights), np.zeros(1, np.int64), len(hashes))[0]
        self._prints = prints
        # The usual shingle size, and that of whole items which are shorter.
        self._sizes = sorted(sizes)
        self._present = np.zeros(MASK + 1, bool)
        self._present[np.fromiter(self._by_shingle, np.uint64, len(self._by_shingle)) & np.uint64(MASK)] = True
        self._blocks: dict[int, list[dict[int, list[int]]]] = defaultdict(lambda: [defaultdict(list) for _ in range(BITS // BLOCK_BITS)])
        reach = RADIUS // (BITS // BLOCK_BITS)  # some block of any pair within the radius differs this little
        values = np.arange(1 << BLOCK_BITS, dtype=np.uint64)
        for number, length in enumerate(self._lengths):
            for b, table in enumerate(self._blocks[length] if length else []):
                block = prints[number] >> np.uint64(b * BLOCK_BITS) & np.uint64(0xFF)
                for v in values[np.bitwise_count(values ^ block) <= reach].tolist():
                    table[v].append(number)

    def matches(self, words: list[str], word_hashes: np.ndarray) -> list[tuple[object, float, int, int]]:
        """(item id, similarity, first word, word after the last) of the best window of each item found."""
        if not len(word_hashes):
            return []
        found: dict[int, tuple[float, int, int]] = {}
        for size in self._sizes:
            if len(word_hashes) < size:
                continue
            hashes = combine(word_hashes, size)
            hits = np.flatnonzero(self._present[hashes & np.uint64(MASK)])
            hits = [(p, numbers) for p in hits.tolist() if (numbers := self._by_shingle.get(int(hashes[p])))]
            weights = shingle_weights(words, size) if hits else None
            for _, stretch in groupby(hits, lambda hit: hit[0] // STRETCH):
                self._windows(len(words), hashes, weights, size, list(stretch), found)
        return [(self.items[n][0], *found[n]) for n in sorted(found)]

    def _windows(self, n_words: int, hashes: np.ndarray, weights: np.ndarray, size: int, hits: list, found: dict) -> None:
        """Compare every window that holds one of the hits."""
        low, high = hits[0][0], hits[-1][0]
        by_length: dict[int, set[int]] = defaultdict(set)
        for position, numbers in hits:
            for length in {self._lengths[n] for n in numbers}:
                by_length[length].update(range(max(0, position - length + 1), position + 1))
        origin = max(0, low - max(by_length) + 1)
        sums = simhash(hashes[origin : high + max(by_length) + 1], weights[origin : high + max(by_length) + 1])
        for length, starts in by_length.items():
            at = np.array(sorted(starts))
            for start, value in zip(at.tolist(), window_prints(sums, at - origin, length).tolist()):
                near = {n for b, table in enumerate(self._blocks[length]) for n in table.get(value >> (b * BLOCK_BITS) & 0xFF, ())}
                near = [n for n in near if (int(self._prints[n]) ^ value).bit_count() <= RADIUS]
                if near:
                    window = weigh(hashes[start : start + length], weights[start : start + length])
                    for n in near:
                        alike = similarity(self._weighed[n], window)
                        if alike >= SIMILARITY and alike > found.get(n, (0,))[0]:
                            found[n] = alike, start, min(start + length + size - 1, n_words)


def weigh(hashes: np.ndarray, weights: np.ndarray) -> Counter:
    """Total weight by shingle."""
    total: Counter = Counter()
    for h, w in zip(hashes.tolist(), weights.tolist()):
        total[h] += w
    return total


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared weight over joint weight."""
    shared = sum(min(w, b[h]) for h, w in a.items() if h in b)
    return shared / (sum(a.values()) + sum(b.values()) - shared) if shared else 0.0


class WordHashes(dict):
    """Hashes of the words met, in a bounded cache."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) >= 300_000:
            self.clear()
        if len(word) <= 64:
            self[word] = value
        return value


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Benchmark items inside documents: ``doc_id``, ``item_id``, ``similarity``, ``first_word``, ``end_word``.

    Words are compared in lower case without punctuation. Items are taken in blocks of
    ``ITEMS_AT_ONCE``, each broadcast on its own and held against all documents. An item of
    fewer than five words must occur whole; items and texts that are NULL or hold no word
    match nothing. Repeated rows give repeated results, repeated items count once per id.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")).where(F.col("text").isNotNull())
    items = benchmark.select(benchmark[item_col].alias("item_id"), benchmark[item_text_col].alias("text")).where(F.col("text").isNotNull()).distinct()
    kinds = (docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString())
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, first_word int, end_word int"
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    leaks = None
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast([tuple(r) for r in some.toLocalIterator()])

        def start(shared=shared):
            index, known = ItemIndex(shared.value), WordHashes()

            def row(doc_id, text):
                words = WORD.findall(text.lower())
                hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                return [(doc_id, *leak) for leak in index.matches(words, hashes)]

            return row

        found = map_rows(texts, start, schema)
        leaks = found if leaks is None else leaks.unionByName(found)
    return leaks


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **columns: str) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Rows are judged by their id, so every row of a leaking id goes; rows without an id stay.
    """
    leaking = find_leaks(docs, benchmark, id_col, text_col, **columns).select(F.col("doc_id").alias("_leaking")).distinct()
    return docs.join(leaking, docs[id_col] == leaking["_leaking"], "left_anti")
