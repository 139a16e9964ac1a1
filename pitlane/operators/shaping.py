"""Projection, renaming, filtering, de-duplication and ordering helpers.

These are thin on purpose: each maps onto one DataFrame call, so Catalyst merges the
projections (``CollapseProject``) and pushes filters to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, cols: Iterable[str | Column]) -> DataFrame:
    """Keep the listed columns, in order."""
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename several columns in one projection."""
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns by name; unknown names are ignored."""
    return df.drop(*cols)


def derive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Append a computed column, or replace one of the same name in place."""
    return df.withColumns({name: expr})


def select_qualified_star(
    left: DataFrame, right: DataFrame, on: str, right_cols: Iterable[str], how: str = "inner"
) -> DataFrame:
    """Join and keep every left column plus the chosen right columns."""
    joined = left.alias("l").join(right.alias("r"), F.col(f"l.{on}") == F.col(f"r.{on}"), how)
    return joined.select("l.*", *[F.col(f"r.{c}") for c in right_cols])


def filter_rows(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Keep rows matching a Column or SQL predicate text."""
    return df.where(predicate)


def sort_desc(
    df: DataFrame, cols: Iterable[str], k: int | None = None, tie_break: Iterable[str] = ()
) -> DataFrame:
    """Order by the columns descending, NULLs last; optionally keep the first ``k`` rows.

    With ``k`` Spark plans a distributed top-k (``TakeOrderedAndProject``) instead of a
    full sort: each task keeps its own best ``k`` and only those meet in the last step.
    Order among ties is open unless ``tie_break`` columns (ascending) settle it, which a
    repeatable top-k needs.
    """
    order = [F.col(c).desc_nulls_last() for c in cols] + [F.col(c).asc_nulls_last() for c in tie_break]
    ordered = df.orderBy(*order)
    return ordered.limit(k) if k is not None else ordered


def distinct_rows(df: DataFrame, keys: Iterable[str] | None = None) -> DataFrame:
    """One row per key (or per whole row). Copies collapse map-side before the shuffle."""
    keys = list(keys) if keys is not None else None
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()
