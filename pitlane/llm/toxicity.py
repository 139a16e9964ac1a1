"""Toxicity: misspelling-proof lexicon matches, weighed by where they stand.

The lexicon is learned from labelled documents: whole words, and word beginnings that cover
a family of inflected words. Its terms form a trie. A Levenshtein automaton runs through
the trie and the text's word together, so one pass over a word finds every term within the
allowed edits; the states met are kept, which makes an ordinary word cost a few look-ups.
Each match is then judged by the words around it: between an opening and a closing quotation
mark, or after a word of reporting and a colon, it counts as quotation, otherwise as abuse. A small logistic model over exact,
misspelled and quoted matches gives the score.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.common import id_and_text, map_rows

TRAINING_DOCUMENTS = 8000
LEAST_DOCUMENTS = 5
LEAST_RATIO = 8.0
STEMS = range(3, 9)
CACHED_WORDS = 400_000
LEAST_FUZZY = 5  # letters from which one edit is allowed
LEAST_TWICE = 10  # letters from which two edits are allowed
CACHED_STATES = 20_000
MOST_NEAR = 0.001  # share of clean documents that may hold a near miss of a term that is searched misspelled
Term = tuple[str, bool, float]  # letters, whether they are a whole word, weight of evidence

WORD = re.compile(r"\w+")
# What is quoted: from an opening mark to the next closing one on the line, or what a word of
# reporting and a colon lead up to, as far as the sentence goes. Text is in lower case.
QUOTATION = re.compile(
    r"""(?<![\w"])"(?=\S)[^"\n]*(?<=\S)"(?!\w)|“[^“”\n]*”|„[^„“”\n]*[“”]|«[^«»\n]*»|»[^«»\n]*«|‹[^‹›\n]*›"""
    r"""|\b(?:said|says|wrote|writes|quoted?|quotes|called|calls):[^.!?\n]*"""
)


def learn_lexicon(sample: DataFrame) -> list[Term]:
    """Terms that mark label 1, weighed by the logarithm of how much oftener they occur there, from a sample with ``text`` and ``label``.

    Every word and word beginning is counted once per document and label. A term must occur
    in several documents of label 1, and much more often than in the others. Of a word and
    its beginnings, the one with the most evidence (documents times weight) stays. Whole words
    stay beside a stronger beginning too, because only whole words are found misspelled.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    stems = F.transform(
        words, lambda w: F.concat(F.array(F.concat(w, F.lit("$"))), *[F.when(F.length(w) >= n, F.array(F.substring(w, 1, n))).otherwise(F.array().cast("array<string>")) for n in STEMS])
    )
    size = sample.groupBy("label").count().collect()
    total = {r["label"]: r["count"] for r in size}
    if not total.get(1) or not total.get(0):
        return []
    in_toxic, in_clean = F.col("toxic") / total[1], (F.col("clean") + F.lit(0.5)) / total[0]
    found = (
        sample.select("label", F.explode(F.array_distinct(F.flatten(stems))).alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where((F.col("toxic") >= LEAST_DOCUMENTS) & (in_toxic / in_clean >= LEAST_RATIO) & (F.col("term") != "$"))
        .withColumn("weight", F.log(in_toxic / in_clean))
        .orderBy(F.desc("toxic"), F.length("term"), "term")
        .collect()  # the sample is bounded
    )
    chosen: dict[str, tuple[float, float]] = {}
    beside: list[Term] = []
    for row in found:  # a beginning comes before the words it begins
        term, evidence = row["term"], row["toxic"] * row["weight"]
        shorter = [c for c in chosen if term.startswith(c)]
        if any(evidence < chosen[c][0] for c in shorter):
            if term.endswith("$"):
                beside.append((term.removesuffix("$"), True, row["weight"]))
            continue
        for c in shorter:
            del chosen[c]
        chosen[term] = evidence, row["weight"]
    return [(t.removesuffix("$"), t.endswith("$"), weight) for t, (_, weight) in chosen.items()] + beside


def edits_allowed(letters: int) -> int:
    """Edits by which a whole word of so many letters may be misspelled."""
    return (letters >= LEAST_FUZZY) + (letters >= LEAST_TWICE)


class State:
    """Where the automaton can be after some letters, and what a word that ends there has matched."""

    __slots__ = ("places", "steps", "stem", "word", "fuzzy")

    def __init__(self, places: frozenset, ends: list[tuple[float, float, int]]):
        self.places, self.steps = places, {}
        here = [(edits, *ends[node]) for node, edits, owed in places if not owed]
        self.stem = max((stem for edits, stem, _, _ in here if not edits), default=0.0)
        self.word = max((word for edits, _, word, _ in here if not edits), default=0.0)
        self.fuzzy = max((word for edits, _, word, most in here if 0 < edits <= most), default=0.0)


class FuzzyTrie:
    """Finds the lexicon terms within a few edits of a word.

    An edit adds, drops or changes a letter or swaps two neighbours. A state is a set of (trie
    node, edits so far, letter owed by a swap): the Levenshtein automaton of all terms at once,
    limited to what the trie holds. States and their steps are computed when first met.
    """

    def __init__(self, terms: list[Term], as_spelled: frozenset[str] = frozenset()):
        """``as_spelled`` has the whole words that no misspelling may match."""
        self._children: list[dict[str, int]] = [{}]
        self._ends: list[tuple[float, float, int]] = [(0.0, 0.0, 0)]  # weight of the stem and of the word that end here, edits of the word
        self._edits: list[int] = [0]  # the most edits of any term below
        for term, whole, weight in terms:
            node, most = 0, edits_allowed(len(term)) if whole and term not in as_spelled else 0
            self._edits[0] = max(self._edits[0], most)
            for letter in term:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._ends.append((0.0, 0.0, 0))
                    self._edits.append(0)
                node = self._children[node][letter]
                self._edits[node] = max(self._edits[node], most)
            stem, word, edits = self._ends[node]
            self._ends[node] = (stem, weight, most) if whole else (weight, word, edits)
        self._words = {self._node(term): term for term, whole, _ in terms if whole}
        self._letters = {letter for children in self._children for letter in children}
        self._states: dict[frozenset, State] = {}
        self._start = self._state([(0, 0, "")])

    def _node(self, term: str) -> int:
        node = 0
        for letter in term:
            node = self._children[node][letter]
        return node

    def _state(self, places: list[tuple[int, int, str]]) -> State:
        """The state of these places and of those that skip letters of a term, each with its fewest edits."""
        fewest: dict[tuple[int, str], int] = {}
        while places:
            node, edits, owed = places.pop()
            if edits > self._edits[node] or fewest.get((node, owed), edits + 1) <= edits:
                continue
            fewest[node, owed] = edits
            if not owed and edits < self._edits[node]:
                places += [(child, edits + 1, "") for child in self._children[node].values()]
        found = frozenset((node, edits, owed) for (node, owed), edits in fewest.items())
        if found not in self._states:
            self._states[found] = State(found, self._ends)
        return self._states[found]

    def _step(self, state: State, letter: str) -> State:
        found = []
        for node, edits, owed in state.places:
            if owed:
                if letter == owed:
                    found.append((node, edits, ""))
                continue
            children = self._children[node]
            if letter in children:
                found.append((children[letter], edits, ""))
            if edits < self._edits[node]:
                found.append((node, edits + 1, ""))  # another letter in the word
                for other, child in children.items():
                    found.append((child, edits + 1, ""))  # one letter for another
                    if letter in self._children[child]:  # the next two letters swapped
                        found.append((self._children[child][letter], edits + 1, other))
        return self._state(found)

    def near_misses(self, word: str) -> set[str]:
        """Every term that the word may misspell."""
        state = self._start
        for letter in word:
            state = self._next(state, letter)
        return {self._words[node] for node, edits, owed in state.places if not owed and 0 < edits <= self._ends[node][2]}

    def _next(self, state: State, letter: str) -> State:
        known = letter if letter in self._letters else ""  # letters of no term all lead the same way
        if known not in state.steps:
            state.steps[known] = self._step(state, known)
        return state.steps[known]

    def match(self, word: str) -> tuple[float, float] | None:
        """Weights of the best term spelled right and of the best misspelled one; None without either.

        A word also matches a stem that begins it.
        """
        if len(self._states) > CACHED_STATES:
            self._states.clear()
            self._start = self._state([(0, 0, "")])
        state, exact = self._start, 0.0
        for letter in word:
            state = self._next(state, letter)
            if not state.places:
                break
            exact = max(exact, state.stem)
        exact = max(exact, state.word)
        return (exact, 0.0) if exact else (0.0, state.fuzzy) if state.fuzzy else None


@dataclass
class Matcher:
    """Adds up a text's matches as abuse spelled right, abuse misspelled, and quotation."""

    terms: list[Term]
    as_spelled: frozenset[str] = frozenset()
    _known: dict = field(default_factory=dict)

    def __post_init__(self):
        self._trie = FuzzyTrie(self.terms, self.as_spelled)

    def evidence(self, text: str) -> tuple[float, float, float, int]:
        """Weights of exact, misspelled and quoted matches in a whole text, and its number of words.

        A word counts once as abuse and once as quotation, however often the text repeats it.
        """
        lower = text.lower()
        known, words = self._known, WORD.findall(lower)
        distinct = set(words)
        if len(known) > CACHED_WORDS:
            known.clear()
        match = self._trie.match
        known.update((w, match(w)) for w in distinct.difference(known))
        uses: set[tuple[str, bool]] = set()
        if any(map(known.__getitem__, distinct)):
            quotations = [m.span() for m in QUOTATION.finditer(lower)]
            uses = {(m[0], is_within(quotations, m.start())) for m in WORD.finditer(lower) if known[m[0]]}
        exact, fuzzy = (sum(known[word][k] for word, quoted in uses if not quoted) for k in (0, 1))
        return float(exact), float(fuzzy), float(sum(sum(known[word]) for word, quoted in uses if quoted)), len(words)


def is_within(spans: list[tuple[int, int]], place: int) -> bool:
    """Whether one of the sorted, separate spans holds the place."""
    last = bisect_right(spans, (place, len(spans) and spans[-1][1])) - 1
    return last >= 0 and place < spans[last][1]


def inputs(exact: np.ndarray, fuzzy: np.ndarray, quoted: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What the logistic model sees per text: the evidence, how dense it is, and a one for the bias."""
    density = np.log1p(100 * (exact + fuzzy) / (words + 20))
    return np.stack([np.log1p(exact), np.log1p(fuzzy), np.log1p(quoted), density, np.ones(len(words))], axis=1)


def fit_weights(x: np.ndarray, y: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps, lightly held to priors.

    The priors say what matters where labels are silent: abuse counts fully, a misspelling
    somewhat less, a quotation little.
    """
    prior = np.array([2.0, 1.3, 0.1, 0.5, -3.0])
    w = prior.copy()

    def loss(w: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, x @ w) - y * (x @ w)) + np.sum((w - prior) ** 2) / 2

    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -35, 35)))
        slope = x.T @ (p - y) + (w - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:  # a full step can overshoot
            step /= 2
        w -= step
    return w


def ordinary_when_misspelled(sample: DataFrame, terms: list[Term]) -> frozenset[str]:
    """Whole words of the lexicon whose near misses are ordinary words of documents with label 0."""
    shared = sample.sparkSession.sparkContext.broadcast(terms)

    def start():
        trie, known = FuzzyTrie(shared.value), {}

        def row(text):
            found = set(WORD.findall(text.lower()))
            known.update((w, () if trie.match(w) is None else trie.near_misses(w)) for w in found.difference(known))
            return [(term,) for term in set().union(*(known[w] for w in found))]

        return row

    clean = sample.where("label = 0").select("text")
    near = map_rows(clean, start, "term string").groupBy("term").count().collect()  # a row for each term at most
    most = MOST_NEAR * clean.count()
    return frozenset(r["term"] for r in near if r["count"] > most)


def match(docs: DataFrame, terms: list[Term], keep: str = "", as_spelled: frozenset[str] = frozenset()) -> DataFrame:
    """``doc_id``, the weights of ``exact``, ``fuzzy`` and ``quoted`` matches, ``words``, and column ``keep``."""
    shared = docs.sparkSession.sparkContext.broadcast((terms, as_spelled))  # no more terms than the bounded sample has words

    def start():
        matcher = Matcher(*shared.value)
        return lambda doc_id, text, *kept: [(doc_id, *matcher.evidence(text), *kept)]

    columns = ["doc_id", "text", *([keep] if keep else [])]
    kinds = {c: docs.schema[c].dataType.simpleString() for c in columns}
    schema = f"doc_id {kinds['doc_id']}, exact double, fuzzy double, quoted double, words int"
    return map_rows(docs.select(*columns), start, schema + (f", {keep} {kinds[keep]}" if keep else ""))


@dataclass
class ToxicityModel:
    """A learned lexicon and the weights of its matches."""

    terms: list[Term]
    weights: np.ndarray
    as_spelled: frozenset[str] = frozenset()


def train(sample: DataFrame) -> ToxicityModel:
    """Learn lexicon and weights from a bounded sample with ``doc_id``, ``text`` and ``label``."""
    terms = learn_lexicon(sample)
    as_spelled = ordinary_when_misspelled(sample, terms)
    seen = match(sample, terms, "label", as_spelled).toPandas()  # five numbers for each row of the sample
    x = inputs(*(seen[c].to_numpy(float) for c in ("exact", "fuzzy", "quoted", "words")))
    return ToxicityModel(terms, fit_weights(x, seen["label"].to_numpy(float)), as_spelled)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: toxic likelier) and the matches of every whole text.

    A NULL or empty text has no match and scores as a clean one. Repeated rows score alike.
    """
    density = F.log1p(100 * (F.col("exact") + F.col("fuzzy")) / (F.col("words") + 20))
    terms = (F.log1p("exact"), F.log1p("fuzzy"), F.log1p("quoted"), density, F.lit(1.0))
    z = sum((F.lit(float(w)) * t for w, t in zip(model.weights, terms)), F.lit(0.0))
    found = match(id_and_text(docs, id_col, text_col), model.terms, as_spelled=model.as_spelled)
    return found.select("doc_id", (1 / (1 + F.exp(-z))).alias("score"), "exact", "fuzzy", "quoted")
