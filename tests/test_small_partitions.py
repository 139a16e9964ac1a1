"""Tables with a folder for every race: storing and listing them takes little work per folder."""

import pytest

from pitlane.sources import writers
from pitlane.sources.stored import LISTING_TASKS, count_stored, read_stored, replace_keys, replace_table


def test_many_partitions_are_stored_plainly_and_listed_in_few_tasks(spark, tmp_path):
    rows = spark.range(300).selectExpr("id AS race_id", "id * 2 AS points")
    replace_table(rows, str(tmp_path / "results"), "race_id")
    assert len(list(tmp_path.rglob("race_id=*/*.parquet"))) == 300
    assert not list(tmp_path.rglob("race_id=*/.*.crc"))

    context, before = spark.sparkContext, spark.conf.get(LISTING_TASKS)
    context.setJobGroup("read-back", "read the table back")
    try:
        stored = read_stored(spark, str(tmp_path / "results"), rows.schema)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("read-back") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * context.defaultParallelism
    assert spark.conf.get(LISTING_TASKS) == before
    assert sorted(map(tuple, stored.collect())) == [(n, 2 * n) for n in range(300)]


def test_partitions_keep_every_value_and_are_counted_as_they_are_written(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(writers, "ROWS_PER_FILE", 40)
    rows = spark.sql(
        "SELECT id, CASE WHEN id < 200 THEN 7 WHEN id % 5 > 0 THEN id % 5 - 3 END AS race_id, timestamp'0001-02-03 04:05:06' AS at, "
        "date'1200-01-01' AS day, nullif(concat('ü', id % 3), 'ü1') AS text, array(id, NULL) AS ids, id / 3 AS points FROM range(300)"
    )
    root = str(tmp_path / "a table")
    replace_table(rows, root, "race_id")
    stored = read_stored(spark, root, rows.schema)
    assert stored.columns == rows.columns and stored.dtypes == rows.dtypes
    assert stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty()
    few = read_stored(spark, root, rows.schema, few_partitions=True)
    assert few.exceptAll(rows).isEmpty() and few.count() == 300
    assert len(list(tmp_path.rglob("race_id=7/*.parquet"))) >= 5
    assert count_stored(spark, root, stored.limit(0)) == 300  # known without looking at the rows

    replace_keys(rows.where("race_id = 1").limit(3), root, spark.sql("SELECT 1L AS race_id UNION ALL SELECT NULL"), "race_id")
    stored = read_stored(spark, root, rows.schema)
    assert stored.where("race_id = 1").count() == 3 and stored.where("race_id IS NULL").isEmpty()
    assert count_stored(spark, root, stored) == stored.count() == 200 + 60 + 3


def test_whole_tables_are_read_without_a_search_for_partition_columns(spark, tmp_path, capsys):
    rows = spark.range(20).selectExpr("id AS race_id", "id * 2 AS points")
    replace_table(rows, str(tmp_path), "race_id")
    read_stored(spark, str(tmp_path), rows.schema).where("race_id = 3").explain("formatted")
    assert "PartitionFilters" not in capsys.readouterr().out


def test_a_task_that_fails_leaves_no_rows(spark, tmp_path):
    failing = spark.range(100).selectExpr("id % 4 AS race_id", "IF(id = 99, raise_error('stop'), id) AS points")
    with pytest.raises(Exception, match="stop"):
        writers.write_new_partitions(failing, str(tmp_path / "rows"), "race_id")
    assert not list((tmp_path / "rows").glob("race_id=*"))
