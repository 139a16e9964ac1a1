"""Raw → processed ingestion: eight dataset declarations and one function that applies them.

The datasets differ only in delivery format, declared schema, renames, drops, derived
columns and partition key, so each is a ``Dataset`` value. ``standardise`` turns a raw
DataFrame into its processed form (a pure projection, no shuffle); ``ingest`` reads the
raw delivery, standardises it and replaces the processed table.

Text values pass through unchanged: no trimming, case change or Unicode normalisation.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from pitlane.functions import audit_timestamp, full_name, race_timestamp
from pitlane.sources.readers import read_raw
from pitlane.sources.schemas import PROCESSED_SCHEMAS, RAW_SCHEMAS
from pitlane.sources.stored import read_stored, replace_table


@dataclass(frozen=True)
class Dataset:
    """How one raw dataset becomes one processed table."""

    name: str
    raw_path: str
    raw_format: str
    renames: Mapping[str, str]
    drops: tuple[str, ...] = ()
    # Derived columns as (name, builder); a builder receives nothing and returns a Column
    # over the renamed columns. ``ingestion_date`` is always added before them.
    derived: tuple[tuple[str, Callable[[], Column]], ...] = ()
    partition_by: str | None = None
    reader_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def raw_schema(self):
        return RAW_SCHEMAS[self.name]

    @property
    def processed_schema(self):
        return PROCESSED_SCHEMAS[self.name]


DATASETS: dict[str, Dataset] = {
    d.name: d
    for d in [
        Dataset(
            name="circuits",
            raw_path="circuits.csv",
            raw_format="csv",
            renames={
                "circuitId": "circuit_id",
                "circuitRef": "circuit_ref",
                "lat": "latitude",
                "lng": "longitude",
                "alt": "altitude",
            },
            drops=("url",),
        ),
        Dataset(
            name="races",
            raw_path="races.csv",
            raw_format="csv",
            renames={"raceId": "race_id", "year": "race_year", "circuitId": "circuit_id"},
            derived=(("race_timestamp", lambda: race_timestamp("date", "time")),),
            partition_by="race_year",
        ),
        Dataset(
            name="constructors",
            raw_path="constructors.json",
            raw_format="json",
            renames={"constructorId": "constructor_id", "constructorRef": "constructor_ref"},
            drops=("url",),
        ),
        Dataset(
            name="drivers",
            raw_path="drivers.json",
            raw_format="json",
            renames={"driverId": "driver_id", "driverRef": "driver_ref"},
            drops=("url",),
            derived=(("name", lambda: full_name("name")),),
        ),
        Dataset(
            name="results",
            raw_path="results.json",
            raw_format="json",
            renames={
                "resultId": "result_id",
                "raceId": "race_id",
                "driverId": "driver_id",
                "constructorId": "constructor_id",
                "positionText": "position_text",
                "positionOrder": "position_order",
                "fastestLap": "fastest_lap",
                "fastestLapTime": "fastest_lap_time",
                "fastestLapSpeed": "fastest_lap_speed",
            },
            drops=("statusId",),
            partition_by="race_id",
        ),
        Dataset(
            name="pit_stops",
            raw_path="pit_stops.json",
            raw_format="json_multiline",
            renames={"raceId": "race_id", "driverId": "driver_id"},
        ),
        Dataset(
            name="lap_times",
            raw_path="lap_times/lap_times_split*.csv",
            raw_format="csv_parts",
            renames={"raceId": "race_id", "driverId": "driver_id"},
        ),
        Dataset(
            name="qualifying",
            raw_path="qualifying/qualifying_split*.json",
            raw_format="json_multiline",
            renames={
                "qualifyId": "qualify_id",
                "raceId": "race_id",
                "driverId": "driver_id",
                "constructorId": "constructor_id",
            },
        ),
    ]
}

INGEST_ORDER = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")


def standardise(name: str, raw: DataFrame, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """Raw rows (bound to the declared schema) → processed rows, in processed column order."""
    ds = DATASETS[name]
    df = raw.drop(*ds.drops).withColumnsRenamed(dict(ds.renames))
    df = df.withColumn("ingestion_date", audit_timestamp(as_of))
    if ds.derived:
        df = df.withColumns({col_name: build() for col_name, build in ds.derived})
    return df.select(*ds.processed_schema.fieldNames())


def read_raw_dataset(
    spark: SparkSession, name: str, raw_root: str, fmt: str | None = None, path: str | None = None
) -> DataFrame:
    """Read a raw delivery with its declared schema.

    ``fmt`` and ``path`` override the declared delivery format and relative path, e.g. for a
    raw zone that lands each dataset as one Parquet file (``fmt="parquet"``,
    ``path="results.parquet"``).
    """
    ds = DATASETS[name]
    fmt = fmt or ds.raw_format
    rel = path or (f"{name}.parquet" if fmt == "parquet" and fmt != ds.raw_format else ds.raw_path)
    return read_raw(spark, f"{raw_root.rstrip('/')}/{rel}", fmt, ds.raw_schema, **dict(ds.reader_options))


def processed_frame(
    spark: SparkSession, name: str, raw_root: str, fmt: str | None = None, as_of=None
) -> DataFrame:
    """The processed form of a raw dataset, computed in the plan without writing it."""
    return standardise(name, read_raw_dataset(spark, name, raw_root, fmt), as_of)


def write_processed(df: DataFrame, name: str, processed_root: str) -> None:
    """Replace one processed table; readers see the old one until the new one is complete."""
    replace_table(df, f"{processed_root.rstrip('/')}/{name}", DATASETS[name].partition_by)


def read_processed(spark: SparkSession, name: str, processed_root: str, few_partitions: bool = False) -> DataFrame:
    """Read a processed table back with its declared column order and types, whole or for a few partitions."""
    return read_stored(spark, f"{processed_root.rstrip('/')}/{name}", DATASETS[name].processed_schema, few_partitions)


def ingest(
    spark: SparkSession,
    name: str,
    raw_root: str,
    processed_root: str,
    fmt: str | None = None,
    as_of: _dt.datetime | str | None = None,
) -> DataFrame:
    """Run one ingestion job: read raw, standardise, replace the processed table.

    Returns the processed table as read back from storage.
    """
    df = processed_frame(spark, name, raw_root, fmt, as_of)
    write_processed(df, name, processed_root)
    return read_processed(spark, name, processed_root)
