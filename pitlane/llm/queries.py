"""Each text operator applied to the ``documents`` table of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm import (
    bpe,
    collocations,
    decontamination,
    exact_dedup,
    hard_negatives,
    quality,
    secrets,
    sharding,
    simhash_dedup,
    suffix_dedup,
    token_counts,
    toxicity,
    url_filter,
)
from pitlane.llm.common import read_table
from pitlane.session import new_run_dir

SHARDS = 8
TOKEN_LIMIT = 2048
ACCEPTED = 0.7
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int):
    """The document's fold, from its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def _scored(scores: DataFrame, folds: int, held: int) -> DataFrame:
    return scores.select(
        "doc_id",
        F.coalesce(_fold(folds) == held, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of known shapes, and all spans as kind:start:end."""
    found = secrets.scan(read_table(spark, folder, "documents"))

    def spans(kept):
        listed = F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start_at"].cast("string"), s["end_at"].cast("string")))
        return F.array_join(listed, ",")

    def number(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(spans(base), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"), number("novel")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.mark_copies(read_table(spark, folder, "documents"))


def quality_weights(docs: DataFrame, folder: str):
    """Weights learned from ``docs`` and the labels of ``folder``, every fourth fold held out."""
    labels = read_table(docs.sparkSession, folder, "labels")
    sample = quality.labelled_sample(docs, labels, labels["quality"], _fold(4) != 2, quality.TRAINING_DOCUMENTS)
    return quality.train(sample)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs = read_table(spark, folder, "documents")
    return _scored(quality.score(docs, quality_weights(docs, folder)), 4, 2)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in eight shards of near equal bytes, numbered within each."""
    placed = sharding.assign(read_table(spark, folder, "documents"), SHARDS, new_run_dir(spark, "slot-map"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    grouped = simhash_dedup.near_duplicate_groups(read_table(spark, folder, "documents"))
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, one row for each such pair."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long byte strings that also occur elsewhere."""
    cut = suffix_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counted = token_counts.count_tokens(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    sample = quality.labelled_sample(docs, labels, labels["toxic"], _fold(3) != 1, toxicity.TRAINING_DOCUMENTS)
    return _scored(toxicity.score(docs, toxicity.train(sample)), 3, 1)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded: token total and digests of ids and text."""
    return encoded(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, and whether the URL rules let it through."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(read_table(spark, folder, "pages"), rules)


def hard_negative_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, after every seventh has moved to the next of ten labels."""
    rows = read_table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest two- and three-word phrases of every language."""
    return collocations.mine_collocations(read_table(spark, folder, "documents"))


def encoded(docs: DataFrame) -> DataFrame:
    """Token total of each document, with digests of its ids and of the text they decode to."""
    coded = bpe.encode_and_decode(docs, _tokenizer("byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
