"""Readers and writers on small files the tests write themselves, odd rows included.

Every record here is made up for the test.
"""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pitlane.plans.ingest import DATASETS, read_processed, standardise, write_processed
from pitlane.sources import readers, writers
from pitlane.sources.schemas import CONSTRUCTORS_RAW_DDL, LAP_TIMES_RAW, QUALIFYING_RAW, RACES_RAW


def test_csv_binds_by_position_and_keeps_bad_rows(spark, tmp_path):
    p = tmp_path / "races.csv"
    # Other header names and an extra trailing field; an empty key and a \N placeholder.
    p.write_text(
        "a,b,c,d,e,f,g\n"
        "1,2020,1,5,Some GP,2020-01-01,12:00:00,extra\n"
        ",2021,\\N,6,\\N,2021-01-01,\\N\n"
    )
    rows = readers.read_csv_header(spark, str(p), RACES_RAW).collect()
    assert rows[0]["raceId"] == 1 and rows[0]["time"] == "12:00:00"
    assert rows[1]["raceId"] is None and rows[1]["round"] is None and rows[1]["name"] == "\\N"


def test_csv_parts_glob_is_one_table(spark, tmp_path):
    d = tmp_path / "lap_times"
    d.mkdir()
    (d / "lap_times_split_1.csv").write_text("1,2,1,1,1:30.000,90000\n1,2,2,1,1:31.000,91000\n")
    (d / "lap_times_split_2.csv").write_text("1,3,1,2,\\N,\n")
    df = readers.read_csv_parts(spark, str(d / "lap_times_split*.csv"), LAP_TIMES_RAW)
    rows = sorted(df.collect(), key=lambda r: (r["driverId"], r["lap"]))
    assert len(rows) == 3
    assert rows[2]["time"] == "\\N" and rows[2]["milliseconds"] is None


def test_glob_matching_nothing_fails(spark, tmp_path):
    with pytest.raises(AnalysisException):
        readers.read_csv_parts(spark, str(tmp_path / "none*.csv"), LAP_TIMES_RAW).collect()


def test_json_lines_with_ddl_schema_and_broken_line(spark, tmp_path):
    p = tmp_path / "constructors.json"
    # A wrong-case key and one broken line.
    p.write_text(
        json.dumps({"constructorId": 1, "constructorRef": "a", "name": "A", "nationality": "X", "url": "u"}) + "\n"
        + json.dumps({"constructorid": 2, "constructorRef": "b", "name": "B"}) + "\n"
        + "{not json\n"
    )
    rows = readers.read_json_lines(spark, str(p), CONSTRUCTORS_RAW_DDL).collect()
    assert len(rows) == 3
    assert rows[0]["constructorId"] == 1
    assert rows[1]["constructorId"] is None and rows[1]["name"] == "B"
    assert all(v is None for v in rows[2])


def test_multiline_json_array_and_int_session_times(spark, tmp_path):
    d = tmp_path / "qualifying"
    d.mkdir()
    rec = {"qualifyId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "number": 5, "position": 1,
           "q1": "1:02.300", "q2": "1:01.900", "q3": 5}
    (d / "qualifying_split_1.json").write_text(json.dumps([rec, dict(rec, qualifyId=2)], indent=2))
    (d / "qualifying_split_2.json").write_text(json.dumps([dict(rec, qualifyId=3)], indent=2))
    df = readers.read_json_multiline(spark, str(d / "qualifying_split*.json"), QUALIFYING_RAW)
    rows = sorted(df.collect(), key=lambda r: r["qualifyId"])
    assert [r["qualifyId"] for r in rows] == [1, 2, 3]
    assert rows[0]["q1"] == "1:02.300" and rows[0]["q2"] is None and rows[0]["q3"] == 5


def test_parquet_conform_casts_and_fills(spark):
    df = spark.createDataFrame([(1, "7", "x")], "qualifyId long, q2 string, q1 string")
    out = readers.conform_to_schema(df, QUALIFYING_RAW)
    assert out.columns == QUALIFYING_RAW.fieldNames()
    row = out.collect()[0]
    assert row["q2"] == 7 and row["q1"] == "x" and row["raceId"] is None


def test_partitioned_overwrite_replaces_all_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    writers.write_parquet_partitioned(spark.createDataFrame([(1, 2020), (2, 2021)], "id long, y int"), path, "y")
    writers.write_parquet_partitioned(spark.createDataFrame([(3, 2022), (4, None)], "id long, y int"), path, "y")
    rows = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert rows == [(3, 2022), (4, None)] or sorted(rows, key=str) == sorted([(3, 2022), (4, None)], key=str)
    assert not any("y=2020" in f for f in spark.read.parquet(path).inputFiles())


def test_processed_read_back_keeps_order_and_types(spark, tmp_path):
    raw = spark.createDataFrame(
        [(10, 2020, 1, 3, "A GP", "2020-05-01", "10:00:00")], RACES_RAW
    )
    df = standardise("races", raw, as_of="2024-01-01 00:00:00")
    write_processed(df, "races", str(tmp_path))
    back = read_processed(spark, "races", str(tmp_path))
    assert back.schema == DATASETS["races"].processed_schema
    row = back.collect()[0]
    assert row["race_year"] == 2020 and row["race_timestamp"] is not None


def test_empty_partitioned_table_reads_with_declared_schema(spark, tmp_path):
    raw = spark.createDataFrame([], RACES_RAW)
    write_processed(standardise("races", raw), "races", str(tmp_path))
    back = read_processed(spark, "races", str(tmp_path))
    assert back.count() == 0 and back.columns == DATASETS["races"].processed_schema.fieldNames()


def test_unknown_format_is_rejected(spark):
    with pytest.raises(ValueError):
        readers.read_raw(spark, "x", "xml", RACES_RAW)


def test_audit_time_is_one_value_per_write(spark, tmp_path):
    raw = spark.range(2000).select(
        F.col("id").alias("raceId"), F.lit(1).alias("driverId"), F.lit(1).alias("lap"), F.lit(1).alias("position"),
        F.lit("1:00.000").alias("time"), F.lit(60000).alias("milliseconds"),
    )
    df = standardise("lap_times", readers.conform_to_schema(raw, LAP_TIMES_RAW))
    write_processed(df, "lap_times", str(tmp_path))
    back = read_processed(spark, "lap_times", str(tmp_path))
    assert back.select("ingestion_date").distinct().count() == 1


def test_partitioned_write_spreads_hot_keys_and_keeps_every_row(spark, tmp_path, monkeypatch):
    from collections import Counter

    from pitlane.sources import writers

    monkeypatch.setattr(writers, "ROWS_PER_FILE", 5)
    # Made-up rows: key 1 is 40 copies of one row, a NULL key is hot too, keys 2 and 3 are small.
    rows = [(1, "same")] * 40 + [(None, f"n{i}") for i in range(12)] + [(2, "a"), (2, "b"), (3, "c")]
    df = spark.createDataFrame(rows, "k long, v string")
    path = str(tmp_path / "hot")
    writers.write_parquet_partitioned(df, path, "k")
    back = spark.read.parquet(path).select("k", "v")
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)
    files = Counter(
        r[0] for r in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()
    )
    per_key = Counter(name.split("/k=")[1].split("/")[0] for name in files)
    assert per_key["1"] >= 2 and per_key["__HIVE_DEFAULT_PARTITION__"] >= 2


def test_partitioned_write_makes_no_more_files_than_tasks_and_keys(spark, tmp_path):
    from pitlane.sources import writers

    # Made-up rows: 25 keys of 800 rows each, delivered in mixed order.
    df = spark.range(20_000).selectExpr("id % 25 AS k", "id AS v").repartition(9)
    path = str(tmp_path / "many")
    writers.write_parquet_partitioned(df, path, "k")
    back = spark.read.parquet(path)
    assert back.count() == 20_000 and back.select("v").distinct().count() == 20_000
    files = back.select(F.input_file_name()).distinct().count()
    assert files <= 25 + int(spark.conf.get("spark.sql.shuffle.partitions"))
