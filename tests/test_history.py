"""The version history restores every delivery it has taken in, and taking one in twice adds nothing."""

import uuid

import pytest
from pyspark.sql import functions as F

from pitlane import jobs
from pitlane.plans.history import results_at, results_version_history, take_in_delivery
from pitlane.plans.ingest import standardise
from pitlane.session import new_run_dir
from pitlane.sources.schemas import RAW_SCHEMAS


def delivery(spark, *rows):
    """Made-up results that have only an id and points."""
    given = spark.createDataFrame(list(rows), "resultId bigint, points double")
    return given.select(*[f.name if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS["results"]])


def versions(spark, root):
    found = [(r["result_id"], r["valid_from"], r["valid_to"], r["points"]) for r in results_version_history(spark, root).collect()]
    return sorted(found, key=lambda version: version[:2])


def test_versions_follow_changes_withdrawals_and_returns(spark):
    root = f"{new_run_dir(spark, 'test-history')}/{uuid.uuid4().hex}"
    deliveries = [
        delivery(spark, (1, 5.0), (2, None), (3, 1.0), (3, 1.0)),
        delivery(spark, (1, 5.0), (2, 4.0)),
        delivery(spark, (1, 6.0), (2, 4.0), (3, 1.0), (4, 0.0)),
    ]
    for number, rows in enumerate(deliveries, 1):
        take_in_delivery(spark, root, number, rows)
    expected = {(1, 1, 3, 5.0), (1, 3, None, 6.0), (2, 1, 2, None), (2, 2, None, 4.0), (3, 1, 2, 1.0), (3, 3, None, 1.0), (4, 3, None, 0.0)}
    found = versions(spark, root)
    assert len(found) == len(expected) and set(found) == expected
    take_in_delivery(spark, root, 3, deliveries[2])
    assert versions(spark, root) == found
    for number, rows in enumerate(deliveries, 1):
        restored = {(r["result_id"], r["points"]) for r in results_at(spark, root, number).collect()}
        assert restored == {(r["resultId"], r["points"]) for r in rows.collect()}
    with pytest.raises(ValueError, match="later deliveries"):
        take_in_delivery(spark, root, 2, deliveries[1])
    take_in_delivery(spark, root, 4, delivery(spark))
    assert results_at(spark, root, 4).isEmpty()


def test_a_real_table_is_restored_whole(spark, data_root):
    root = f"{new_run_dir(spark, 'test-history')}/{uuid.uuid4().hex}"
    raw = jobs.raw(spark, f"{data_root}/odd", "results")
    take_in_delivery(spark, root, 1, raw)
    restored, given = results_at(spark, root, 1), standardise("results", raw).drop("ingestion_date").distinct()
    assert restored.count() == given.count() and restored.exceptAll(given.select(*restored.columns)).isEmpty()
