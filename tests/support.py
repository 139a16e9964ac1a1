"""Test helpers: run reference SQL in DuckDB over the same Parquet tables and compare."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TABLES = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(sql: str, folder: str):
    """Run SQL in DuckDB with every Parquet table in ``folder`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return cols, rows


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, f"{v:.6e}")
    if isinstance(v, int):
        return (3, f"{float(v):.6e}") if abs(v) < 2**53 else (3, str(v))
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, dict):
        v = list(v.values())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    return (6, str(v))


def normalise_rows(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, folder: str, float_places: int = 6) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows, column names included."""
    cols, expected = duck(sql, folder)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    g, e = normalise_rows(got), normalise_rows(expected)
    if g != e:
        diff_g = [r for r in g if r not in set(e)][:5]
        diff_e = [r for r in e if r not in set(g)][:5]
        raise AssertionError(f"rows differ; only in Spark: {diff_g}; only in SQL: {diff_e}")
