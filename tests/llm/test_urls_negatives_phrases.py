"""URL rules, hard negatives and collocations against plain versions, on small made-up tables."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from llm.texts import words

from pitlane.llm import collocations, hard_negatives, url_filter

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.Example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("a.net", "/es", "allow"),
    ("net", "/e", "block"),
    ("org", "", "block"),
    ("twice.org", "/x", "allow"),
    ("twice.org", "/x", "block"),
    ("bad.org", "no-slash", "allow"),
    (None, "/", "block"),
]
URLS = [
    "http://example.com/en/1", "https://WWW.EXAMPLE.com/en/?q=/en/", "http://m.example.com/EN/1", "http://myexample.com/en/1", "http://example.com/en",
    "http://a.net/es/1", "http://b.a.net/esx", "http://ba.net/es/1", "http://b.net/e", "http://x.org", "http://x.org?y", "http://twice.org/x#y", "http://bad.org/no-slash",
    "//no.scheme.com/en/", "", None, "://", "http://", "http:///en/", "http://user@example.com:80/en/", "http://ÄB.com/ä/ß", "x://a.com/b\nc://d.net/es/", "http://..com/", "http://example.com/en/" + "x/" * 5000,
]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = []
    for rule_host, rule_path, verdict in RULES:
        rule_host = (rule_host or "/").lower()
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(rule_path):
            fitting.append((len(rule_host + rule_path), len(rule_host), verdict == "block", rule_host + rule_path, verdict))
    return (host, path, *(max(fitting)[3:] if fitting else (None, "allow")))


def test_url_verdicts_match_a_search_of_all_rules(spark):
    rows = list(enumerate(URLS)) + [(None, URLS[0]), (3, URLS[3]), (3, URLS[3]), (3, None)]
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in rows], "page_id bigint, url string, verdict string, copies int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = Counter(map(tuple, url_filter.filter_urls(pages, rules).collect()))
    assert found == Counter((i, *plain_verdict(u)) for i, u in rows)
    assert url_filter.filter_urls(pages.where("false"), rules).collect() == []
    assert {r["verdict"] for r in url_filter.filter_urls(pages, rules.where("false"), otherwise="review").collect()} == {"review"}


def plain_negatives(rows, is_anchor):
    """Every pair scored. ``rows`` holds each id once."""
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in usable:
        if is_anchor(anchor):
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label) for i, v, other in usable if i != anchor)
            for positive, chosen, _ in [s for s in scored if s[2]][:5]:
                fitting = [s for s in scored if not s[2] and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
                out += [(anchor, chosen, rank, s[1], -positive, -s[0]) for rank, s in enumerate(fitting, 1)]
    return sorted(out)


def test_hard_negatives_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 24))
    rows = [(i, (centres[i % 4] * (i % 3) + draw.normal(size=24)).round(1).tolist(), i % 5) for i in range(400)]
    rows += [(1000 + i, rows[7][1], i % 2) for i in range(60)] + [(2000, [0.0] * 24, 1), (2010, [], 2), (2020, rows[0][1][:5], 0)]
    odd = [(2030, [math.nan] * 24, 1), (2040, [math.inf] + [0.0] * 23, 1), (2050, [None, 1.0], 1), (2060, None, 1), (2070, rows[1][1], None), (None, rows[1][1], 1)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:50]], "vec_id bigint, embedding array<float>, label int, cell string")
    found = hard_negatives.mine_hard_negatives(frame, frame["vec_id"] % 10 == 0)
    expected = plain_negatives(rows + odd, lambda i: i % 10 == 0)
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == expected
    assert hard_negatives.mine_hard_negatives(frame.where("false"), frame["vec_id"] % 10 == 0).collect() == []


def test_raising_the_bar_from_stretch_to_stretch_loses_nothing(monkeypatch):
    draw = np.random.default_rng(2)
    vectors, labels = np.floor(draw.normal(size=(700, 32)) * 90), draw.integers(0, 3, 700)
    vectors[300:340] = vectors[5]
    anchor, levels = vectors[5], [hard_negatives.summary(vectors[5:6], n)[0] for n in hard_negatives.SEGMENTS]
    found = []
    for stretch in (10_000, 7):
        monkeypatch.setattr(hard_negatives, "STRETCH", stretch)
        cell = hard_negatives.Cell(np.arange(700), labels, vectors)
        near = list(hard_negatives.search_positives(cell, 5, labels[5], anchor, levels, None, 9))
        ranges = [{"id": row[1], "score": row[2]} for row in near]
        found.append((near, list(hard_negatives.search_negatives(cell, 5, labels[5], anchor, levels, ranges, 4, 10, 90))))
    assert found[0] == found[1]
    assert len(found[0][1]) > 20


def test_segment_bounds_hold():
    draw = np.random.default_rng(1)
    vectors = np.floor(draw.normal(size=(200, 50)) * 100 + draw.normal(size=(200, 1)) * 50)
    exact = vectors @ vectors.T
    for segments in hard_negatives.SEGMENTS:
        level = hard_negatives.summary(vectors, segments)
        half = level.shape[1] // 2
        middle, spread = level[:, :half] @ level[:, :half].T, level[:, half:] @ level[:, half:].T
        assert (exact <= middle + spread + 1e-3).all() and (exact >= middle - spread - 1e-3).all()


def plain_phrases(rows, at_least=10, top=2000):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(found)
            for size in (1, 2, 3):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        scored = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= at_least:
                score, cut = min((1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                longer = [c for p, c in f.items() if len(phrase) == 2 and len(p) == 3 and phrase in (p[:2], p[1:]) and c >= at_least]
                if not any(100 * c >= 50 * a for c in longer):
                    scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:cut]], f[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def test_runs_count_every_phrase_once(monkeypatch):
    texts = [("en", b"one two one two, one two\tone. " * 30), ("fr", b"un deux  trois un deux trois"), ("en", b"end"), ("fr", b"x" * 300)]
    expected = Counter()
    for lang, text in texts:
        for piece in re.split(b"[.,]", text):
            found = piece.split()
            expected.update((lang, *found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1))
    for run_words, slice_bytes in ((1 << 20, 1 << 20), (1 << 20, 10), (5, 10), (2, 1)):
        monkeypatch.setattr(collocations, "RUN_WORDS", run_words)
        monkeypatch.setattr(collocations, "SLICE_BYTES", slice_bytes)
        runs = list(collocations.word_runs(texts))
        counted = Counter(
            (lang, *found[s : s + length]) for lang, found, carried in runs for length, starts, *_ in collocations.phrases_of_run(lang, found, carried) for s in starts
        )
        assert counted == expected


def test_collocations_match_a_plain_count(spark):
    pick = random.Random(4)
    common = ["of", "the", "New", "york", "City", "ha", "naïve", "漢字", "a\u00a0b", "😀", "x"]
    rows = [("".join(pick.choice(common) + pick.choice([" ", " ", " ", "\t", ", ", ".", "\n", "  ", ":"]) for _ in range(60)), pick.choice(["en", "fr", None])) for _ in range(120)]
    rows += [("ha " * 300, "en"), ("new york city " * 40 + words(1, 400), "en"), (None, "en"), ("", None), (" \t.", "de"), ("one two", "de"), ("once more. " * 12, ""), ("a" * 1000, "fr")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(3)
    found = sorted(map(tuple, collocations.mine_collocations(docs, top=40).collect()))
    assert found == plain_phrases(rows, top=40)
    assert len(found) > 80
    assert collocations.mine_collocations(docs.where("false")).collect() == []


def test_summaries_lose_no_frequent_hash():
    draw = np.random.default_rng(3)
    stream = np.r_[draw.integers(0, 50_000, 60_000), np.repeat(np.arange(90_000, 90_200), 10), np.full(5000, 7)].astype(np.uint64)
    draw.shuffle(stream)
    for capacity in (len(stream) // 10 + 1, 50):  # the second is too small, and has to grow
        summary = collocations.Summary(capacity, 10)
        for part in np.array_split(stream, 40):
            summary.add(*np.unique(part, return_counts=True))
        found = set(summary.candidates().tolist())
        assert {key for key, n in Counter(stream.tolist()).items() if n >= 10} <= found
        assert 0 < summary.error < 10
