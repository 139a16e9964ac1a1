"""Byte-level BPE encoding and decoding through a word automaton.

The corpus's frequent words are compiled, with the token ids they encode to, into a minimal
acyclic automaton: words share their beginnings and their endings. Each edge carries how
many words come before it, so a word's walk adds up to its number, and the number finds its
ids. The file goes to every executor once and is memory-mapped, so all workers of a machine
share one copy. Words outside the lexicon are merged by rank, exactly as training defined.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import uuid
from array import array
from bisect import bisect_left
from functools import lru_cache

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from pitlane.llm.common import frequent_words, id_and_text, map_rows

LEXICON_WORDS = 65_536
CACHED_WORDS = 500_000
LONGEST_CACHED = 64

#: Letters of Latin-1 and before, closing marks, another word, or a run of white space. Letters
#: and words take the blank before them; white space leaves that blank to them.
WORD = re.compile(
    r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[,.;:!?]*(?![^ \t-\r]))|[,.;:!?]+(?![^ \t-\r])"
    r"| ?[^ \t-\r]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"
)
#: White space beyond ASCII's blanks joins with them in ways that WORD does not follow.
OTHER_SPACE = re.compile(
    "[" + "".join(map(chr, [*range(0x1C, 0x20), 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])) + "]"
)
#: Letters of Latin-1 and before, with at most one blank in front.
PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in printable}
    others = (b for b in range(256) if b not in letters)
    letters.update({b: chr(256 + n) for n, b in enumerate(others)})
    return [letters[b] for b in range(256)]


class Vocabulary:
    """Special strings, word splitting, merging and byte values of one byte-level BPE file."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self.letters = byte_letters()
        parts = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        of_letter = {letter: byte for byte, letter in enumerate(self.letters)}
        self.bytes_of = {i: bytes(of_letter[c] for c in t) for t, i in parts["model"]["vocab"].items()}
        self.bytes_of.update({i: t.encode() for t, i in self.special.items()})
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def encode(self, text: str) -> list[int]:
        """Ids of a text without special strings: split by the file's rule, then merged by rank."""
        if PLAIN_WORD.fullmatch(text):  # the rule leaves such a word whole
            return [t.id for t in self._merge("".join([self.letters[b] for b in text.encode()]))]
        return [t.id for word, _ in self._split(text) for t in self._merge(word)] if text else []


def compile_lexicon(words: dict[bytes, list[int]]) -> np.ndarray:
    """A minimal acyclic automaton over ``words`` with their ids, as one flat array.

    Layout: the lengths of the seven parts, then per state its first edge and whether a
    word ends there, per edge its byte, target state and words passed over, then per word
    where its ids begin, and the ids.
    """
    ordered = sorted(words)
    states: dict[tuple, int] = {}
    edges_of: list[tuple] = []
    below: list[int] = []

    def state(low: int, high: int, depth: int) -> int:
        """The state for ordered[low:high], which agree on their first ``depth`` bytes."""
        ends = low < high and len(ordered[low]) == depth
        edges, at, passed = [], low + ends, int(ends)
        while at < high:
            byte = ordered[at][depth]
            to = bisect_left(ordered, ordered[at][:depth] + bytes([byte + 1]), at, high) if byte < 255 else high
            target = state(at, to, depth + 1)
            edges.append((byte, target, passed))
            passed += to - at
            at = to
        key = (ends, tuple(edges))
        if key not in states:  # equal endings become one state
            states[key] = len(edges_of)
            edges_of.append(key)
            below.append(passed)
        return states[key]

    root = state(0, len(ordered), 0)
    first = np.cumsum([0, *(len(edges) for _, edges in edges_of)])
    flat = [e for _, edges in edges_of for e in edges]
    starts = np.cumsum([0, *(len(words[w]) for w in ordered)])
    parts = [
        first,
        [int(ends) for ends, _ in edges_of],
        [byte for byte, _, _ in flat],
        [target for _, target, _ in flat],
        [passed for _, _, passed in flat],
        starts,
        [i for w in ordered for i in words[w]],
    ]
    header = [root, *map(len, parts)]
    return np.concatenate([np.asarray(p, np.uint32) for p in (header, *parts)])


class Lexicon:
    """Reads a compiled lexicon in place."""

    def __init__(self, flat: np.ndarray):
        self._root = int(flat[0])
        bounds = 8 + np.cumsum([0, *flat[1:8].astype(np.int64)])
        views = [np.asarray(flat[a:b]).data for a, b in zip(bounds, bounds[1:])]
        self._first, self._ends, self._bytes, self._targets, self._passed, self._starts, self._ids = views

    def ids(self, word: bytes) -> bytes | None:
        """The word's token ids, four bytes each, or None if the lexicon lacks it."""
        first, labels, at, number = self._first, self._bytes, self._root, 0
        for byte in word:
            high = first[at + 1]
            edge = bisect_left(labels, byte, first[at], high)
            if edge == high or labels[edge] != byte:
                return None
            number += self._passed[edge]
            at = self._targets[edge]
        return self._ids[self._starts[number] : self._starts[number + 1]].tobytes() if self._ends[at] else None


class WordIds(dict):
    """Token ids by word: a bounded cache before the lexicon, which stands before merging.

    A word's ids are packed bytes, four for each id. The garbage collector skips those, and
    a text's ids are one join of them.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self._lexicon = vocabulary, lexicon
        self._pieces = np.full(max(vocabulary.bytes_of) + 1, b"", object)
        for i, piece in vocabulary.bytes_of.items():
            self._pieces[i] = piece

    def __missing__(self, word: str) -> bytes:
        ids = self._lexicon.ids(word.encode())
        if ids is None:
            ids = array("i", self.vocabulary.encode(word)).tobytes()
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _packed(self, text: str) -> bytes:
        special = self.vocabulary.special_pattern
        if special and (parts := special.split(text))[1:]:
            known = self.vocabulary.special
            return b"".join([array("i", [known[p]]).tobytes() if p in known else self._packed(p) for p in parts if p])
        if OTHER_SPACE.search(text):
            return array("i", self.vocabulary.encode(text)).tobytes()
        return b"".join(map(self.__getitem__, WORD.findall(text)))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        return np.frombuffer(self._packed(text), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that form no character read as U+FFFD."""
        return b"".join(self._pieces[ids].tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _word_ids(definition: str, lexicon_file: str) -> WordIds:
    flat = np.memmap(SparkFiles.get(lexicon_file), dtype=np.uint32, mode="r")
    return WordIds(Vocabulary(definition), Lexicon(flat))


def encode_and_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text and the text they decode to: ``doc_id``, ``ids``, ``decoded``.

    ``tokenizer_file`` defines a byte-level BPE (JSON) without a normalizer; it is read here
    and broadcast. No begin or end token is added; a special string inside a text becomes
    its own id. A NULL or empty text has no ids and decodes to "". Texts are never shuffled.
    """
    texts = id_and_text(docs, id_col, text_col)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    vocabulary = Vocabulary(definition)
    words = frequent_words(texts, WORD.findall, LEXICON_WORDS)
    flat = compile_lexicon({w.encode(): vocabulary.encode(w) for w in words if w not in vocabulary.special})
    sc = docs.sparkSession.sparkContext
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    flat.tofile(path)
    sc.addFile(path)  # each executor fetches it, also one that joins later
    shared = sc.broadcast(definition)

    def start():
        words = _word_ids(shared.value, name)

        def row(doc_id, text):
            ids = words.encode(text)
            return [(doc_id, ids, words.decode(ids))]

        return row

    return map_rows(texts, start, f"doc_id {docs.schema[id_col].dataType.simpleString()}, ids array<int>, decoded string")
