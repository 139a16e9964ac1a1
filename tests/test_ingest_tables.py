"""Every ingestion job stores exactly the raw rows under the standard names: compared with
DuckDB SQL built from the dataset declarations, all columns but the audit time, and with
one audit time per run."""

import os

import pytest
from pyspark.sql import functions as F

from pitlane import jobs
from pitlane.plans.ingest import DATASETS
from support import assert_same_rows

# Processed columns that are not a raw column under another name, as DuckDB SQL.
DERIVED_SQL = {
    ("races", "race_timestamp"): "try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S')",
    ("drivers", "name"): "name.forename || ' ' || name.surname",
    ("qualifying", "q2"): "TRY_CAST(q2 AS INTEGER)",
    ("qualifying", "q3"): "TRY_CAST(q3 AS INTEGER)",
}


def _sql(name: str) -> str:
    ds = DATASETS[name]
    raw_of = {new: old for old, new in ds.renames.items()}
    cols = []
    for col in ds.processed_schema.fieldNames():
        if col == "ingestion_date":
            continue
        expr = DERIVED_SQL.get((name, col), raw_of.get(col, col))
        cols.append(f"{expr} AS {col}")
    return f"SELECT {', '.join(cols)} FROM {name}"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(DATASETS))
def test_ingest_stores_the_raw_rows(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    stored = getattr(jobs, f"ingest_{name}")(spark, folder)
    assert stored.columns == DATASETS[name].processed_schema.fieldNames()
    assert stored.schema == DATASETS[name].processed_schema
    assert stored.agg(F.countDistinct("ingestion_date")).first()[0] <= 1
    assert_same_rows(stored.drop("ingestion_date"), _sql(name), folder)
