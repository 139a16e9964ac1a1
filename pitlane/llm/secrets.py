"""Secret scans: known shapes, and strings that nothing around them explains.

Known shapes (assignments to secret-like names, access keys, long hex runs) are reported as
they stand. Other long strings close after a sensitive word are judged by compression: a
zstandard compressor primed with the corpus's identifiers and the text around the string
measures how many bytes the string adds. Names add few; keys and tokens add nearly their
whole length, however often they are repeated.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.common import id_and_text, map_rows
from pitlane.session import ship_package

#: Known shapes and the least length of what they must hold, in the order of ties.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "novel")

#: Strings worth measuring, of any length, and the words that make a place sensitive.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])", re.DOTALL)
SENSITIVE = re.compile(r"pass|pwd|secret|token|key|auth|bearer|credential|private|signature|session|cookie", re.ASCII | re.IGNORECASE)
SENSITIVE_REACH = 48
SURROUNDINGS = 256
NOVELTY = 0.7
#: Names without digits, so that no key can enter the dictionary, however often it is copied. Of a
#: numbered name like ``user_name_2``, the words before the number count.
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9_])[A-Za-z_]{4,32}(?![A-Za-z0-9])")
DICTIONARY_WORDS = 4096
COUNTED_WORDS = 100_000  # distinct words a task holds before it passes their counts on


class Novelty:
    """Bytes that a string adds once identifiers and its surroundings are known."""

    def __init__(self, identifiers: bytes):
        primed = zstandard.ZstdCompressionDict(identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(identifiers) >= 8 else None
        self._size = lambda data: len(self._compressor.compress(data))
        # This strategy leaves letters that match nothing as they are. Were they packed into fewer
        # bits, long keys of few different letters would seem known.
        raw = zstandard.ZstdCompressionParameters.from_level(3, strategy=zstandard.STRATEGY_FAST, target_length=1, write_content_size=False)
        self._compressor = zstandard.ZstdCompressor(compression_params=raw, dict_data=primed)

    def ratio(self, text: str, start: int, end: int) -> float:
        """Added bytes per byte of ``text[start:end]``, about 0 for known strings and 1 for random ones.

        Other copies of the string are blanked out of its surroundings: a key that stands twice is still a key.
        """
        string, reach = text[start:end], SURROUNDINGS + end - start  # far enough to see copies whole that the edge would cut
        blank = " " * len(string)
        before = text[max(0, start - reach) : start].replace(string, blank)[-SURROUNDINGS:]
        after = text[end : end + reach].replace(string, blank)[:SURROUNDINGS]
        around, added = f"{before} {after}".encode(), string.encode()
        return (self._size(around + added) - self._size(around)) / len(added)


def find_secrets(text: str, novelty: Novelty) -> list[tuple[str, int, int, float | None]]:
    """Every secret as (kind, start, end, added bytes per byte), by start and then kind.

    Positions count code points, the end exclusive. Shapes match from the left without
    overlap within a kind. ``novel`` strings never overlap a known shape; only they carry
    the measured novelty.
    """
    found: list[tuple[str, int, int, float | None]] = []
    found += [("assign", *m.span(), None) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span(), None) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span(), None) for m in HEX.finditer(text)]
    known = list(found)
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if not MIXED.match(m[0]) or not SENSITIVE.search(text, max(0, start - SENSITIVE_REACH), start):
            continue
        if any(start < b and a < end for _, a, b, _ in known):
            continue
        added = novelty.ratio(text, start, end)
        if added >= NOVELTY:
            found.append(("novel", start, end, added))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def common_identifiers(texts: DataFrame, top: int = DICTIONARY_WORDS) -> list[str]:
    """The ``top`` most frequent identifiers of all texts, equally frequent ones by name.

    Counts are exact, so the list does not depend on how the rows are dealt to tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                for text in batch.column(0).slice(start, 64).to_pylist():
                    counts.update(IDENTIFIER.findall(text))
                if len(counts) >= COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    ship_package(texts.sparkSession)
    words = texts.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return [row["word"] for row in words.orderBy(F.desc("n"), "word").limit(top).collect()]


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every document: ``doc_id`` and ``secrets``, an array of (kind, start_at, end_at, novelty).

    Whole texts are searched; a NULL or empty text has none. Repeated rows give repeated results.
    """
    texts = id_and_text(docs, id_col, text_col)
    words = common_identifiers(texts)
    # The most frequent words stand last, where the compressor reaches them most cheaply.
    shared = docs.sparkSession.sparkContext.broadcast(" ".join(reversed(words)).encode())

    def start():
        novelty = Novelty(shared.value)

        def row(doc_id, text):
            keys = ("kind", "start_at", "end_at", "novelty")
            return [(doc_id, [dict(zip(keys, s)) for s in find_secrets(text, novelty)])]

        return row

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(texts, start, f"doc_id {kind}, secrets array<struct<kind: string, start_at: int, end_at: int, novelty: double>>")
