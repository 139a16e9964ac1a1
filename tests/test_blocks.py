"""Each building block returns exactly the rows its DuckDB SQL states, on the smallest
scale and on the odd tables (nulls, repeats, repeated keys)."""

import os

import pytest
from pyspark.sql import functions as F

from pitlane import blocks
from support import assert_same_rows


def _pairs():
    out = []
    for attr in sorted(vars(blocks)):
        if attr.endswith("_SQL"):
            name = attr[: -len("_SQL")].lower()
            fn = getattr(blocks, f"{name}_block", None) or getattr(blocks, name)
            out.append((name, fn, getattr(blocks, attr)))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_block_matches_reference_sql(spark, data_root, scale, name, fn, sql):
    folder = os.path.join(data_root, scale)
    assert_same_rows(fn(spark, folder), sql, folder)


def test_audit_time_is_one_value_per_run(spark, data_root):
    df = blocks.fn_audit_timestamp(spark, os.path.join(data_root, "sf0.001"))
    assert df.agg(F.countDistinct("ingestion_date")).first()[0] == 1
    fixed = blocks.fn_audit_timestamp(spark, os.path.join(data_root, "sf0.001"), as_of="2024-03-01 12:00:00")
    assert {str(r[0]) for r in fixed.select("ingestion_date").distinct().collect()} == {"2024-03-01 12:00:00"}


def test_predicate_reaches_the_parquet_scan(spark, data_root):
    plan = blocks.filter_sql_predicate(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(grid,1)" in plan


def test_top_k_plans_a_distributed_top_k(spark, data_root):
    plan = blocks.sort_desc_top_k(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
