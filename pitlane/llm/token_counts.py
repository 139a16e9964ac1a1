"""Token totals of documents through word-length tables.

Tokenizers that drop white space encode each blank-separated word on its own, so a text's
token total is the sum of its words' totals. Two tiers answer nearly every word without
running the tokenizer: a compact table of the corpus's frequent words, broadcast once, and
a cache each worker fills with the words it met. Only unseen words are encoded. Texts are
never shuffled.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

from pyspark.sql import DataFrame

from pitlane.llm.common import frequent_words, id_and_text, map_rows, slices

FREQUENT_WORDS = 32_768
CACHE_BYTES = 64 << 20
WORD_OVERHEAD = 120  # bytes a cached word takes besides its letters


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordLengths:
    """Token totals by word: the frequent table, then a bounded cache, then the tokenizer."""

    def __init__(self, definition: str, words: str, lengths: array):
        self._tokenizer = _tokenizer(definition)
        self._frequent = dict(zip(words.encode().split(b"\n"), lengths)) if words else {}
        self._forget()

    def _forget(self) -> None:
        self._known, self._held = dict(self._frequent), 0

    def total(self, text: bytes) -> int:
        """Tokens of a whole text."""
        n = 0
        for part in slices(text):
            if self._held > CACHE_BYTES:
                self._forget()
            words = part.split()  # ASCII blanks only: every word ends at one
            unseen = list(set(words).difference(self._known))
            if unseen:
                encodings = self._tokenizer.encode_batch_fast([w.decode() for w in unseen], add_special_tokens=False)
                self._known.update(zip(unseen, map(len, encodings)))
                self._held += sum(map(len, unseen)) + WORD_OVERHEAD * len(unseen)
            n += sum(map(self._known.__getitem__, words))
        return n


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token total of every document: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_file`` is the definition (JSON) of a tokenizer that drops white space; it
    is read here and broadcast, so workers need no copy. No begin, end or other special
    token is added; special strings inside a text count as the tokenizer's default has it.
    A NULL or empty text has 0 bytes and 0 tokens; repeated rows give repeated results.
    """
    texts = id_and_text(docs, id_col, text_col)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    words = frequent_words(texts, lambda text: [w.decode() for w in text.encode().split()], FREQUENT_WORDS)
    encodings = _tokenizer(definition).encode_batch_fast(words, add_special_tokens=False)
    sc = docs.sparkSession.sparkContext
    # Bounded: the tokenizer's own file, and FREQUENT_WORDS words of at most 32 characters.
    shared = sc.broadcast((definition, "\n".join(words), array("I", map(len, encodings))))

    def start():
        lengths = WordLengths(*shared.value)

        def row(doc_id, text):
            data = text.encode()
            return [(doc_id, len(data), lengths.total(data))]

        return row

    return map_rows(texts, start, f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
