"""From raw documents to token ids: five stages, each working on what the one before kept.

1. The quality classifier drops junk.
2. Of identical texts, one stays.
3. Of near duplicates, one stays.
4. Documents that hold a benchmark item go.
5. What remains is encoded into token ids, and decoded to prove that nothing was lost.

Every stage's result is written as Parquet to the shared folder and read back, so a lost
executor never sends the work back beyond the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.llm import decontamination, exact_dedup, quality, simhash_dedup
from pitlane.llm.common import read_table
from pitlane.llm.queries import ACCEPTED, encoded, quality_weights
from pitlane.session import new_run_dir


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier accepts."""
    return quality.keep_good(docs, quality_weights(docs, folder), ACCEPTED)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents free of benchmark items."""
    return decontamination.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token totals and digests of the remaining documents."""
    return encoded(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("exact dedup", drop_copies),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    root = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
