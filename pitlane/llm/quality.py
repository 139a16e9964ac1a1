"""Quality classifier: logistic regression over hashed word n-grams.

Features are single words and word pairs, once as written and once by shape (letter case,
digits and marks, runs shortened, a word that repeats the one before it marked as such), so
junk is told apart in any language. They hash into a fixed number of weights. Training
follows the regularised leader (FTRL-proximal): weights that carry no signal stay exactly
zero. A score is one sparse dot product of weights and feature frequencies.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.common import id_and_text, map_rows, slices
from pitlane.session import ship_package

WEIGHT_BITS = 18
WEIGHTS = 1 << WEIGHT_BITS
FREQUENCY_SCALE = 8.0
TRAINING_DOCUMENTS = 4000
CACHED_WORDS = 300_000

LETTERS = re.compile(r"[^\W\d_]+")
DIGITS = re.compile(r"\d+")
MARKS = re.compile(r"([^\w])\1+")


def shape(word: str) -> str:
    """The word with letter runs as a, A or Aa, digit runs as 0 and repeated marks as one."""
    body, mark = (word, "") if word[-1].isalnum() else (word[:-1], word[-1])
    if body.isalpha():  # nearly every word, with no need for the patterns
        return ("a" if body.islower() else "A" if body.isupper() and len(body) > 1 else "Aa") + mark
    case = lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "Aa" if m[0][0].isupper() else "a"
    return MARKS.sub(r"\1", DIGITS.sub("0", LETTERS.sub(case, word)))[:16]


class WordHashes(dict):
    """64 bits per word: its own hash above, that of its shape below."""

    def __missing__(self, word: bytes) -> int:
        value = crc32(word) << 32 | crc32(shape(word.decode()).encode())
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = value
        return value


def ngrams(text: str, hashes: WordHashes) -> np.ndarray:
    """The weight number of every word and word pair of a whole text, repeats included."""
    found: list[np.ndarray] = []
    last = np.zeros(1, np.uint64)
    for part in slices(text.encode()):
        words = part.split()
        both = np.concatenate([last, np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))])
        last = both[-1:]
        own, looks = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
        looks[1:][own[1:] == own[:-1]] = 1  # a word that repeats the one before it
        single = np.stack([own, looks + np.uint64(1 << 40)])
        pairs = single[:, :-1] * np.uint64(31) + single[:, 1:] + np.uint64(1 << 41)
        mixed = np.concatenate([single[:, 1:], pairs], axis=1).ravel() * np.uint64(0x9E3779B97F4A7C15)
        found.append((mixed >> np.uint64(64 - WEIGHT_BITS)).astype(np.int32))
    return np.concatenate(found)


@dataclass
class Ftrl:
    """Follow-the-regularised-leader updates for logistic loss over sparse features."""

    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 1e-2
    l2: float = 1e-4

    def __post_init__(self):
        self._pull = np.zeros(WEIGHTS + 1)  # the last one is the bias
        self._squares = np.zeros(WEIGHTS + 1)

    def weights(self, index: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Weights in closed form from the gradients so far."""
        z, n = self._pull[index], self._squares[index]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, index: np.ndarray, values: np.ndarray, label: int) -> None:
        """One update from one labelled example."""
        w = self.weights(index)
        slope = (probability(float(w @ values)) - label) * values
        n = self._squares[index]
        grown = n + slope * slope
        self._pull[index] += slope - (np.sqrt(grown) - np.sqrt(n)) / self.rate * w
        self._squares[index] = grown


def probability(z: float) -> float:
    """The logistic function, safe at both ends."""
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def fit(examples: Iterable[tuple[np.ndarray, np.ndarray, int]], passes: int = 3) -> np.ndarray:
    """Weights, the bias last, fitted on (weight numbers, frequencies, label) examples."""
    model, examples = Ftrl(), list(examples)
    order = np.random.default_rng(7)
    for _ in range(passes):
        for k in order.permutation(len(examples)):
            index, frequency, label = examples[k]
            model.learn(np.append(index, WEIGHTS), np.append(FREQUENCY_SCALE * frequency, 1.0), label)
    return model.weights().astype(np.float32)


def score_text(text: str, weights: np.ndarray, hashes: WordHashes) -> float:
    """Probability of label 1: the dot product of weights and n-gram frequencies, squashed."""
    index = ngrams(text, hashes)
    mean = float(weights[index].mean(dtype=np.float64)) if len(index) else 0.0
    return float(probability(FREQUENCY_SCALE * mean + float(weights[-1])))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, usable: Column, most: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Up to ``most`` labelled documents, drawn by a hash of their ids: ``text`` and ``label``.

    ``usable`` is a condition on the column ``doc_id``. Rows without an id or a label are
    left out; an id labelled both ways takes the more frequent label, 1 on a tie.
    """
    drawn = (
        labels.select(labels["doc_id"], label.cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & usable)
        .groupBy("doc_id")
        .agg(F.when(F.avg("label") >= 0.5, 1).otherwise(0).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    # Bounded by ``most`` rows of two numbers.
    return id_and_text(docs, id_col, text_col).join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label")


def train(sample: DataFrame, most: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Fit weights on a sample with ``text`` and ``label``.

    Texts become n-gram counts on the executors; at most ``most`` rows of counts come here.
    An empty sample leaves every score at one half.
    """

    def start():
        hashes = WordHashes()

        def row(doc_id, text, label):
            index, counts = np.unique(ngrams(text, hashes), return_counts=True)
            return [(index.tolist(), counts.tolist(), label)]

        return row

    counted = map_rows(sample, start, "ngrams array<int>, counts array<int>, label int").limit(most).toPandas()
    # Copies of a document can come in any order, so a fixed order keeps runs alike.
    counted = counted.sort_values("ngrams", key=lambda column: column.map(lambda v: (len(v), int(np.sum(v)))))
    return fit(
        (np.asarray(index, np.int64), np.asarray(n) / max(1, np.sum(n)), int(label))
        for index, n, label in counted.itertuples(index=False)
    )


def score(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every whole text.

    A NULL or empty text gets the score of the bias alone. Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # one megabyte, whatever the corpus

    def start():
        hashes, weights = WordHashes(), shared.value
        return lambda doc_id, text: [(doc_id, score_text(text, weights, hashes))]

    return map_rows(id_and_text(docs, id_col, text_col), start, f"doc_id {docs.schema[id_col].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, weights: np.ndarray, least: float, text_col: str = "text") -> DataFrame:
    """The documents that score ``least`` or more, with all their columns, in one pass."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    at = docs.columns.index(text_col)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, weights = WordHashes(), shared.value
        for batch in batches:
            texts = batch.column(at)
            yield batch.filter(pa.array([score_text(text.as_py() or "", weights, hashes) >= least for text in texts], pa.bool_()))

    return docs.mapInArrow(good, docs.schema)
