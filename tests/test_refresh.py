"""The results upsert, the refresh run's arguments and the stored quarantine."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitlane import jobs
from pitlane.functions import lap_time_ms
from pitlane.plans import ingest
from pitlane.sources.readers import conform_to_schema
from pitlane.sources.stored import read_stored, replace_keys, replace_table
from pitlane.streaming import jobs as stream_jobs


def test_refresh_into_named_zones_resumes_and_stamps_utc(spark, data_root, tmp_path, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    zones = {"processed_root": str(tmp_path / "processed"), "presentation_root": str(tmp_path / "presentation"), "run_id": "nightly"}
    began = dt.datetime.now(dt.timezone.utc).timestamp()
    counts = {r["table_name"]: r["row_count"] for r in jobs.full_refresh_run(spark, folder, **zones).collect()}
    stamp = ingest.read_processed(spark, "circuits", zones["processed_root"]).select(F.unix_timestamp("ingestion_date")).first()[0]
    assert abs(stamp - began) < 300
    monkeypatch.setattr(ingest, "ingest", None)  # nothing is ingested again
    assert {r["table_name"]: r["row_count"] for r in jobs.full_refresh_run(spark, folder, **zones).collect()} == counts


def test_quarantine_stores_whole_rows(spark, data_root, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "new_run_dir", lambda spark, label: str(tmp_path))
    folder = os.path.join(data_root, "odd")
    returned = jobs.validate_raw_results(spark, folder)
    stored = spark.read.parquet(str(tmp_path / "quarantine" / "results")).drop("reasons")
    clean = spark.read.parquet(str(tmp_path / "validated" / "results"))
    raw = spark.read.parquet(f"{folder}/results.parquet").select(*stored.columns)
    assert returned.count() == stored.count() > 0
    together = stored.unionByName(clean)
    assert together.exceptAll(raw).isEmpty() and raw.exceptAll(together).isEmpty()


def test_a_very_long_minute_text_is_no_lap_time(spark):
    rows = spark.createDataFrame([("9" * 18 + ":00.000",), ("9" * 40 + ":00.000",), ("1:02.003",)], "t string")
    assert [r[0] for r in rows.select(lap_time_ms("t")).collect()] == [None, None, 62003]


def test_lateness_limit_reads_csv_parts(spark, data_root, tmp_path):
    laps = spark.read.parquet(os.path.join(data_root, "sf0.001", "lap_times.parquet"))
    parts = str(tmp_path / "lap_times")
    os.makedirs(parts)
    for n, rows in enumerate(laps.randomSplit([1.0, 1.0, 1.0], seed=5)):
        rows.toPandas().to_csv(f"{parts}/lap_times_split_{n}.csv", header=False, index=False)
    source = stream_jobs.source_for("lap_times", str(tmp_path), raw_format=None)
    found = stream_jobs.laps_with_lateness_limit(spark, source, str(tmp_path / "out"))
    seen = found.agg(F.sum(F.col("accepted_rows") + F.col("dropped_rows"))).first()[0]
    assert seen == laps.count()


def test_a_stored_table_takes_updates_by_key(spark, tmp_path):
    root, schema = str(tmp_path / "laps"), StructType.fromDDL("race long, v string")

    def rows(*values):
        return spark.createDataFrame(values, schema)

    def held():
        return sorted(map(tuple, read_stored(spark, root, schema).collect()), key=str)

    replace_table(rows((1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "d")), root)
    replace_keys(rows((1, "A")), root, rows((1, ""), (1, "")).select("race"))
    before = read_stored(spark, root, schema)
    replace_keys(rows((None, "D"), (3, "e")), root, rows((None, ""), (3, ""), (2, "")).select("race"))
    assert held() == [(1, "A"), (3, "e"), (None, "D")]
    assert sorted(r["v"] for r in before.collect()) == ["A", "c", "d", "d"]  # still readable as it was
    replace_keys(rows(), root, rows((1, "")).select("race"))
    assert held() == [(3, "e"), (None, "D")]
    replace_table(read_stored(spark, root, schema).where("race = 3"), root)
    assert held() == [(3, "e")]


def test_a_write_that_stops_leaves_the_old_table(spark, data_root, tmp_path):
    folder, zones = os.path.join(data_root, "sf0.001"), {"processed_root": str(tmp_path / "p"), "presentation_root": str(tmp_path / "s")}
    whole = jobs.full_refresh_run(spark, folder, **zones)
    counts = {r["table_name"]: r["row_count"] for r in whole.collect()}
    rows = ingest.read_processed(spark, "races", zones["processed_root"])
    failing = rows.withColumn("name", F.when(F.col("race_id") % 3 == 0, F.raise_error(F.lit("stopped"))).otherwise(F.col("name")))
    with pytest.raises(Exception, match="stopped"):
        ingest.write_processed(failing, "races", zones["processed_root"])
    assert ingest.read_processed(spark, "races", zones["processed_root"]).count() == counts["races"]
    assert {r["table_name"]: r["row_count"] for r in jobs.full_refresh_run(spark, folder, **zones).collect()} == counts
