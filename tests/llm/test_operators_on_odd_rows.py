"""Every text operator gives one defined result for odd rows and for an empty table."""

import os

import numpy as np
import pytest
from llm.texts import SCHEMA, odd_rows

from pitlane.llm import bpe, decontamination, exact_dedup, quality, secrets, sharding, simhash_dedup, suffix_dedup, token_counts, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WEIGHTS = np.zeros(quality.WEIGHTS + 1, np.float32)
MODEL = toxicity.ToxicityModel([("stupid", True, 5.0)], np.array([2.0, 1.0, 0.1, 0.5, -3.0]))

PER_DOCUMENT = {
    "secrets": lambda docs, tmp: secrets.scan(docs),
    "exact copies": lambda docs, tmp: exact_dedup.mark_copies(docs),
    "quality": lambda docs, tmp: quality.score(docs, WEIGHTS),
    "repeats": lambda docs, tmp: suffix_dedup.remove_repeats(docs),
    "shards": lambda docs, tmp: sharding.assign(docs, 3, f"{tmp}/map", slots=64),
    "near duplicates": lambda docs, tmp: simhash_dedup.near_duplicate_groups(docs),
    "token totals": lambda docs, tmp: token_counts.count_tokens(docs, f"{TOKENIZERS}/word_bpe_49k.json"),
    "toxicity": lambda docs, tmp: toxicity.score(docs, MODEL),
    "round trip": lambda docs, tmp: bpe.encode_and_decode(docs, f"{TOKENIZERS}/byte_bpe_50k.json"),
}


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_one_result_per_row(spark, tmp_path, name):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    rows = PER_DOCUMENT[name](docs, tmp_path / "full").collect()
    assert sorted((r["doc_id"] or 0) for r in rows) == sorted((r[0] or 0) for r in odd_rows())
    assert PER_DOCUMENT[name](docs.where("false"), tmp_path / "empty").collect() == []


@pytest.mark.parametrize("table", ["rows", "empty"])
def test_filters_keep_columns(spark, table):
    docs = spark.createDataFrame(odd_rows(), SCHEMA).where("true" if table == "rows" else "false")
    items = spark.createDataFrame([(1, None), (2, ""), (3, "word")], "item_id int, text string")
    kept = {
        "good": quality.keep_good(docs, WEIGHTS, 0.5),
        "copies": exact_dedup.drop_copies(docs),
        "near": simhash_dedup.drop_near_duplicates(docs),
        "leaks": decontamination.drop_leaks(docs, items),
    }
    expected = {"good": 9, "copies": 7, "near": 7, "leaks": 8}
    for name, frame in kept.items():
        assert frame.columns == docs.columns
        assert frame.count() == (expected[name] if table == "rows" else 0), name
