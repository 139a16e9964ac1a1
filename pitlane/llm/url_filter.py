"""URL filtering against a list of rules, each a host and the beginning of a path.

Every URL is expanded into the expressions that a rule could state for it: its host and
the domains above it, each with the beginnings of its path. Expressions meet rules on a
short hash; the full digest then confirms the match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.operators.expand import expand_counts

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SALTS = 16
# Hexadecimal digits of the short hash.
PREFIX = 8


def host_of(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The text between the host and the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def filter_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains
    where the page's path starts with its own. Of fitting rules the longest (host and path
    together) wins, then the one with the longer host; of one rule listed twice, ``block``.
    Rules with a NULL, or whose path is neither empty nor starts with ``/``, fit nothing.

    Where no rule fits, ``rule`` is NULL and the verdict is ``otherwise``. A NULL url, or one
    without ``://``, has an empty host and path. Repeated pages and pages with a NULL id each
    get their row; other columns are not read.
    """
    listed = (
        rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict")
        .where("(path = '' or path like '/%') and not contains(host, '/') and verdict is not null")
        .groupBy("host", "path")
        .agg(F.max(F.struct((F.col("verdict") == "block").alias("blocks"), "verdict"))["verdict"].alias("verdict"))
    )
    # Lengths that rules have: no more values than the longest host has labels or the longest path has characters.
    shapes = listed.select(_labels(F.col("host")).alias("labels"), F.length("path").alias("length")).distinct().collect()
    shape = F.array(*[F.struct(F.lit(s["labels"]).alias("labels"), F.lit(s["length"]).alias("length")) for s in shapes])
    if not shapes:
        shape = F.array().cast("array<struct<labels:int,length:int>>")

    urls = (
        pages.select(pages[id_col].alias("page_id"), host_of(pages[url_col]).alias("host"), path_of(pages[url_col]).alias("path"))
        .groupBy("page_id", "host", "path")
        .agg(F.count("*").alias("copies"))
    )
    fits = F.filter(shape, lambda s: (s["labels"] <= _labels(F.col("host"))) & (s["length"] <= F.length("path")))
    suffix = F.expr("substring_index(host, '.', -shape.labels)")
    expressions = urls.withColumn("shape", F.explode_outer(fits)).withColumns(
        {
            "digest": _digest(suffix, F.expr("left(path, shape.length)")),
            "salt": F.pmod(F.xxhash64("page_id", "path"), F.lit(SALTS)).cast("int"),
        }
    )
    expressions = expressions.withColumn("prefix", F.substring("digest", 1, PREFIX))

    # A rule on a whole top-level domain meets a large share of all pages, so rules are copied per salt.
    index = listed.select(
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
        F.struct((F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"), F.concat("host", "path").alias("rule"), "verdict").alias("hit"),
    ).withColumn("prefix", F.substring("rule_digest", 1, PREFIX))
    decided = (
        expressions.join(index, ["prefix", "salt"], "left")
        .groupBy("page_id", "host", "path", "copies")
        .agg(F.max(F.when(F.col("digest") == F.col("rule_digest"), F.col("hit"))).alias("hit"))
    )
    verdicts = decided.select("page_id", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", F.lit(otherwise)).alias("verdict"), "copies")
    return expand_counts(verdicts, "copies")
