"""Every version of each result over successive deliveries.

The history is stored as changes: for each delivery, the results that are new or different
from the delivery before, and the ids it withdrew. A delivery thus adds only what it
changed, and the files of earlier deliveries are never touched. Each delivery's changes
replace those stored under its number, so taking it in again leaves the history as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from pitlane.plans.ingest import standardise
from pitlane.sources.schemas import PROCESSED_SCHEMAS
from pitlane.sources.stored import live_layers, read_stored, replace_keys

RESULT_FIELDS = [f for f in PROCESSED_SCHEMAS["results"] if f.name != "ingestion_date"]
RESULT_COLUMNS = [f.name for f in RESULT_FIELDS]
CHANGES = StructType([StructField("delivery", IntegerType()), StructField("held", BooleanType()), *RESULT_FIELDS])


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, root, CHANGES) if live_layers(spark, root) else spark.createDataFrame([], CHANGES)


def results_at(spark: SparkSession, root: str, delivery: int) -> DataFrame:
    """The results table as the delivery of that number left it, restored from the history at ``root``."""
    past = _changes(spark, root).where(F.col("delivery") <= delivery)
    latest = past.groupBy("result_id").agg(F.max_by(F.struct("held", *RESULT_COLUMNS[1:]), "delivery").alias("last"))
    return latest.where("last.held").select("result_id", *[f"last.{c}" for c in RESULT_COLUMNS[1:]])


def take_in_delivery(spark: SparkSession, root: str, delivery: int, raw_results: DataFrame) -> None:
    """Add one complete delivery of raw results to the history at ``root``.

    Deliveries come in order of their numbers; only the latest may come again. Repeated rows
    of a result count once. Withdrawn ids keep their earlier versions.
    """
    if not _changes(spark, root).where(F.col("delivery") > delivery).isEmpty():
        raise ValueError(f"the history at {root} already holds later deliveries than {delivery}")
    now = standardise("results", raw_results).select(*RESULT_COLUMNS).dropDuplicates(["result_id"])
    before = results_at(spark, root, delivery - 1)
    same = reduce(lambda a, b: a & b, [F.col(f"n.{c}").eqNullSafe(F.col(f"b.{c}")) for c in RESULT_COLUMNS])
    held = F.col("n.result_id").isNotNull()
    changed = now.alias("n").join(before.alias("b"), F.col("n.result_id") == F.col("b.result_id"), "full").where(~same)
    rows = changed.select(
        F.lit(delivery).alias("delivery"),
        held.alias("held"),
        F.coalesce("n.result_id", "b.result_id").alias("result_id"),
        *[f"n.{c}" for c in RESULT_COLUMNS[1:]],
    )
    replace_keys(rows, root, spark.createDataFrame([(delivery,)], "delivery int"))


def results_version_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per version of a result: the delivery that brought it, the one that ended it (NULL
    if none did) and the values in between."""
    following = F.lead("delivery").over(Window.partitionBy("result_id").orderBy("delivery"))
    versions = _changes(spark, root).withColumn("valid_to", following).where("held")
    return versions.select("result_id", F.col("delivery").alias("valid_from"), "valid_to", *RESULT_COLUMNS[1:])
