"""Exact de-duplication that no hot text can overload.

Copies meet in three steps, and each step compares whole texts: Spark combines the copies
within a task before anything moves; salted digest groups merge what the tasks pass on;
the salts' winners then combine into one winner per text. Even a text that fills a third
of the table costs one row per task. Documents then look up their text's winner by digest and
salt, so no text moves for that and the copies of a hot text stay spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.common import id_and_text

SALTS = 16


def _salt() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt")


def text_groups(texts: DataFrame) -> DataFrame:
    """One row per distinct text digest and salt that has rows: ``text_sha256``, ``salt``, ``keep_id`` and ``group_size``.

    ``texts`` has ``doc_id`` and ``text``; winner and size are those of the whole text. Two
    different texts under one digest would stop the job with an error rather than be taken
    for copies.
    """
    winner = (F.max("doc_id").alias("keep_id"), F.sum("n").alias("group_size"))
    salted = (
        texts.select("doc_id", "text", F.sha2("text", 256).alias("text_sha256"), F.lit(1).cast("long").alias("n"))
        .groupBy("text_sha256", _salt(), "text")
        .agg(*winner)
    )
    # The salts in use travel as the bits of a number, which keeps the aggregation in flat memory.
    by_text = (
        salted.select("text_sha256", "text", F.col("keep_id").alias("doc_id"), F.col("group_size").alias("n"), F.expr("shiftleft(1, salt)").alias("bit"))
        .groupBy("text_sha256", "text")
        .agg(*winner, F.bit_or("bit").alias("salts"))
    )
    used = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda salt: F.getbit("salts", salt) == 1)
    clash = F.raise_error(F.concat(F.lit("two texts share the digest "), F.col("text_sha256")))
    return (
        by_text.groupBy("text_sha256")
        .agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"), F.bit_or("salts").alias("salts"), F.count("*").alias("texts"))
        .select("text_sha256", F.explode(used).alias("salt"), "keep_id", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(clash.cast("long")).alias("group_size"))
    )


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its text's digest, the document that stays and the group's size.

    Texts are equal when identical; NULL counts as empty. The largest id of a group stays.
    A row with a NULL id stays only if its whole group lacks ids. Where rows repeat an id
    with the same text, each of them is marked as kept.
    """
    texts = id_and_text(docs, id_col, text_col)
    digests = texts.select("doc_id", _salt(), F.sha2("text", 256).alias("text_sha256"))
    return digests.join(text_groups(texts), ["text_sha256", "salt"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns.

    The winner's row travels with its group through the same salted steps, so nothing is
    joined back. Rows that repeat both id and text become one of them.
    """
    row = F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text_col])
    best = F.max_by("row", F.struct("doc_id", "blank")).alias("row")
    order = (F.max("doc_id").alias("doc_id"), F.max_by("blank", F.struct("doc_id", "blank")).alias("blank"))
    groups = docs.select(
        docs[id_col].alias("doc_id"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
        docs[text_col].isNull().alias("blank"),
        row.alias("row"),
    ).withColumns({"digest": F.sha2("text", 256), "salt": F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))})
    winners = groups.groupBy("digest", "salt", "text").agg(best, *order).groupBy("digest", "text").agg(best, *order)
    text = F.when(~F.col("blank"), F.col("text"))
    return winners.select(*[(text if c == text_col else F.col(f"row.c{i}")).alias(c) for i, c in enumerate(docs.columns)])
