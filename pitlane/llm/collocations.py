"""Collocations: phrases of two or three words that stand together more than chance would have it.

Two passes over the texts find them, whatever their number:

1. Every task hashes the phrases of its texts and summarises their counts. Summaries meet
   by range of hashes, where Misra-Gries merging keeps a fixed number of counters: when
   there are more, the same amount is taken off every counter and the empty ones go. The
   counters exceed the range's phrases divided by the least count asked for, so no phrase
   that is frequent enough can be lost. Survivors set bits of a filter of fixed size.
2. Phrases that pass the filter are counted exactly, by their text.

Phrases are then scored by their weakest cut, from exact counts of both sides.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.graph import cut_lineage
from pitlane.session import ship_package

BREAKS = b".,;:!?\n\x0b\x0c\r"
TOKEN = re.compile(rb"[^\x20\x09-\x0D.,;:!?]+|[.,;:!?\x0A-\x0D]+")
SEPARATOR = re.compile(rb"[\x20\x09-\x0D.,;:!?]")
WORD_SQL = r"[^\x20\x09-\x0D.,;:!?]+"
LONGEST = 3
# Words held at a time by a task; phrases of a run get exact keys of 3 x 21 bits.
RUN_WORDS = 1 << 20
SLICE_BYTES = 1 << 20
# Most counters of one merging task (16 bytes each), and the bits of the filter.
COUNTERS = 1 << 21
FILTER_BITS = 27
SALTS = 16
# Copies of the counts that phrases look up: a common word is part of many phrases.
COUNT_COPIES = 4


def word_runs(rows: Iterable[tuple[str, bytes]]) -> Iterator[tuple[str, list[bytes], int]]:
    """Words and breaks of the texts in runs of bounded length: (language, words, carried).

    A text longer than a run goes on in the next, which starts with the last words of the
    run before: the first ``carried`` of its words, already counted.
    """
    held: dict[str, list[bytes]] = {}
    carried: dict[str, int] = {}
    size = 0
    for lang, text in rows:
        start = 0
        while start < len(text):
            cut = SEPARATOR.search(text, start + SLICE_BYTES)
            end = cut.end() if cut else len(text)
            words = TOKEN.findall(text[start:end].lower())
            start = end
            size += len(words)
            held.setdefault(lang, []).extend(words)
            if size >= RUN_WORDS:
                rest = held[lang][1 - LONGEST :]
                yield from ((key, run, carried.get(key, 0)) for key, run in held.items())
                held, carried, size = {lang: rest}, {lang: len(rest)}, len(rest)
        if held.get(lang):
            held[lang].append(b".")
    yield from ((key, run, carried.get(key, 0)) for key, run in held.items())


def phrases_of_run(lang: str, words: list[bytes], carried: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For lengths of one to three words: (length, starts, exact keys within the run, hashes).

    Phrases do not cross breaks. Hashes are the same in every run and task.
    """
    vocabulary = {word: number for number, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words))
    seed = xxhash.xxh32_intdigest(lang)
    word_hashes = np.array([xxhash.xxh64_intdigest(word, seed) for word in vocabulary], np.uint64)[ids]
    is_word = np.array([word[0] not in BREAKS for word in vocabulary], bool)[ids]
    keys, hashes, whole = ids, word_hashes, is_word
    for length in range(1, LONGEST + 1):
        if length > 1:
            keys = keys[:-1] << 21 | ids[length - 1 :]
            hashes = (hashes[:-1] ^ hashes[:-1] >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + word_hashes[length - 1 :]
            whole = whole[:-1] & is_word[length - 1 :]
        starts = np.flatnonzero(whole)
        starts = starts[starts > carried - length]
        yield length, starts, keys[starts], hashes[starts]
        if len(keys) < 2:
            return


class Summary:
    """Misra-Gries counts of hashes: at most ``capacity`` counters, each short by ``error`` at most.

    ``error`` stays below ``at_least``: should the capacity prove too small for that, it grows.
    """

    def __init__(self, capacity: int, at_least: int) -> None:
        self.capacity, self.at_least, self.error = capacity, at_least, 0
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._waiting.append((keys, counts))
        self._size += len(keys)
        if self._size >= self.capacity:
            self.merge()

    def merge(self) -> None:
        parts = [(self.keys, self.counts), *self._waiting]
        self._waiting, self._size = [], 0
        keys, counts = (np.concatenate(columns) for columns in zip(*parts))
        if not len(keys):
            return
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        firsts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        self.keys, self.counts = keys[firsts], np.add.reduceat(counts, firsts)
        while len(self.keys) > self.capacity:
            least = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            if self.error + least >= self.at_least:
                self.capacity *= 2
                continue
            self.error += int(least)
            left = self.counts > least
            self.keys, self.counts = self.keys[left], self.counts[left] - least

    def candidates(self) -> np.ndarray:
        """Every hash added ``at_least`` times, and few others."""
        self.merge()
        return self.keys[self.counts + self.error >= self.at_least]


def candidate_filter(texts: DataFrame, n_words: int, at_least: int) -> np.ndarray:
    """Bits, by the first bits of a hash, of all phrases that occur ``at_least`` times."""
    spark = texts.sparkSession
    needed = 5 * LONGEST * n_words // (4 * at_least)
    ranges = max(needed // COUNTERS, int(spark.conf.get("spark.sql.shuffle.partitions")), 2)
    range_bits = min((ranges - 1).bit_length(), FILTER_BITS - 3)
    capacity = (needed >> range_bits) + 1024

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.arange(1, 1 << range_bits, dtype=np.uint64) << np.uint64(64 - range_bits)
        for run in word_runs(_rows(batches)):
            keys, counts = np.unique(np.concatenate([h for *_, h in phrases_of_run(*run)]), return_counts=True)
            cuts = np.searchsorted(keys, bounds)
            columns = (
                np.arange(1 << range_bits, dtype=np.int32),
                [part.tobytes() for part in np.split(keys, cuts)],
                [part.tobytes() for part in np.split(counts.astype(np.int32), cuts)],
            )
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["range", "keys", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, number = Summary(capacity, at_least), None
        for batch in batches:
            for number, keys, counts in zip(*(column.to_pylist() for column in batch.columns)):
                summary.add(np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.int32).astype(np.int64))
        if number is not None:
            bits = np.zeros(1 << FILTER_BITS - range_bits, bool)
            bits[(summary.candidates() >> np.uint64(64 - FILTER_BITS)).astype(np.int64) & len(bits) - 1] = True
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([np.packbits(bits).tobytes()])], names=["range", "bits"])

    summaries = texts.mapInArrow(summarise, "range int, keys binary, counts binary")
    merged = summaries.repartitionById(1 << range_bits, F.col("range")).mapInArrow(merge, "range int, bits binary")
    packed = np.zeros((1 << range_bits, 1 << FILTER_BITS - range_bits - 3), np.uint8)
    for row in merged.toLocalIterator():
        packed[row["range"]] = np.frombuffer(row["bits"], np.uint8)
    return packed.reshape(-1)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 64).columns))


def frequent_phrases(texts: DataFrame, n_words: int, at_least: int) -> DataFrame:
    """Exact counts of all phrases of one to three words that occur ``at_least`` times in a language.

    ``texts`` has ``lang`` and ``text`` (binary). Returns ``lang``, ``phrase``, ``length`` and ``n``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(candidate_filter(texts, n_words, at_least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for lang, words, carried in word_runs(_rows(batches)):
            for length, starts, keys, hashes in phrases_of_run(lang, words, carried):
                at = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                passed = bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 1
                _, firsts, counts = np.unique(keys[passed], return_index=True, return_counts=True)
                for some in range(0, len(firsts), 1 << 16):
                    chosen = starts[passed][firsts[some : some + (1 << 16)]].tolist()
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([lang] * len(chosen), pa.string()),
                            pa.array([b" ".join(words[s : s + length]) for s in chosen], pa.binary()),
                            pa.array([length] * len(chosen), pa.int32()),
                            pa.array(counts[some : some + (1 << 16)], pa.int64()),
                        ],
                        names=["lang", "phrase", "length", "n"],
                    )

    counted = texts.mapInArrow(count, "lang string, phrase binary, length int, n bigint")
    return (
        counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "length")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= at_least)
    )


def score_phrases(counts: DataFrame) -> DataFrame:
    """Every phrase of two or three words with its weakest cut: ``a``, ``l``, ``r`` and ``score``.

    The score of a cut is the phrase's count squared over the product of both sides' counts,
    in millionths, rounded down. Of equal cuts the first counts. Common words are part of
    many phrases, so their counts are looked up in salted copies.
    """
    words = F.split("phrase", " ")

    def side(first, length):
        return F.array_join(F.slice(words, first, length), " ")

    cuts = (
        counts.where("length > 1")
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
        .select("lang", "phrase", "length", F.col("n").alias("a"), "cut", side(F.lit(1), F.col("cut")).alias("left"), side(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("right"))
        .withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(COUNT_COPIES)).cast("int"))
    )
    parts = counts.where(F.col("length") < LONGEST).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(COUNT_COPIES - 1))))
    for name, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", "salt", F.col("phrase").alias(name), F.col("n").alias(count)), ["lang", "salt", name])
    cuts = cuts.withColumns({f"{c}_": F.col(c).cast("decimal(15,0)") for c in "alr"})
    scored = cuts.withColumn("score", F.expr("(a_ * a_ * 1000000) div (l_ * r_)"))
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    return scored.groupBy("lang", "phrase", "length", "a").agg(weakest).select("lang", "phrase", "length", "a", "weakest.l", "weakest.r", "weakest.score")


def mine_collocations(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", at_least: int = 10, covered_percent: int = 50, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A-Z are lower-cased; blanks and tabs part words; marks and line ends part the text, and
    phrases do not cross them. A phrase counts from ``at_least`` occurrences on, overlaps
    included, and gives way to a longer one that holds it and has ``covered_percent`` of its
    count. ``n`` counts the language's words. A NULL language is ``und``, a NULL text empty;
    repeated rows count each time, other columns are not read, and an empty table gives none.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(docs[lang_col], F.lit("und")).alias("lang"), docs[text_col].alias("text")).where("text != ''")
    totals = cut_lineage(texts.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(WORD_SQL))).cast("long").alias("n")))
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    counts = cut_lineage(frequent_phrases(texts.select("lang", F.col("text").cast("binary").alias("text")), n_words, at_least))

    words = F.split("phrase", " ")
    inner = F.array(F.array_join(F.slice(words, 1, 2), " "), F.array_join(F.slice(words, 2, 2), " "))
    longer = (
        counts.where(F.col("length") == LONGEST)
        .select("lang", F.explode(inner).alias("phrase"), "n")
        .groupBy("lang", "phrase")
        .agg(F.max("n").alias("longer"))
    )
    kept = score_phrases(counts).join(longer.withColumn("length", F.lit(2)), ["lang", "phrase", "length"], "left")
    kept = kept.where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salt = F.pmod(F.xxhash64("phrase"), F.lit(SALTS))
    best = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", salt).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
