"""Streaming jobs run to completion over a raw folder, with their state and results kept
under one output folder so that a rerun resumes where the last one stopped.

``source`` describes the delivery: the folder, the file pattern and the format. Each job
returns the current result as a batch DataFrame read back from its sink.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitlane.plans.ingest import DATASETS
from pitlane.sources.schemas import PROCESSED_SCHEMAS
from pitlane.streaming import live
from pitlane.streaming.runner import read_stream, read_update_log, run_append, run_update_log


@dataclass(frozen=True)
class StreamSource:
    """Where new deliveries of one raw dataset arrive."""

    name: str
    folder: str
    pattern: str
    fmt: str
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return read_stream(
            spark, self.folder, self.pattern, self.fmt, DATASETS[self.name].raw_schema, self.max_files_per_trigger
        )


def source_for(name: str, raw_dir: str, raw_format: str | None = "parquet", max_files_per_trigger: int | None = None) -> StreamSource:
    """The stream source of a raw dataset: ``<name>.parquet`` by default, one file or a folder
    that gains a file with each delivery, or the provider's declared layout (for example
    ``lap_times/lap_times_split*.csv``)."""
    raw_dir = raw_dir.rstrip("/")
    ds = DATASETS[name]
    if raw_format == "parquet" and ds.raw_format != "parquet":
        # A file stream takes a single file only by way of a wildcard, so the name is one.
        return StreamSource(name, f"{raw_dir}/{{{name}}}.parquet", "*", "parquet", max_files_per_trigger)
    folder, _, pattern = f"{raw_dir}/{ds.raw_path}".rpartition("/")
    return StreamSource(name, folder, pattern, raw_format or ds.raw_format, max_files_per_trigger)


def _keyed(spark, stream_df: DataFrame, out_dir: str, keys, columns) -> DataFrame:
    run_update_log(stream_df, f"{out_dir}/log", f"{out_dir}/checkpoint")
    return read_update_log(spark, f"{out_dir}/log", keys, columns)


def fastest_lap_per_race(spark: SparkSession, source: StreamSource, out_dir: str) -> DataFrame:
    return _keyed(
        spark, live.fastest_lap_per_race(source.read(spark)), out_dir, ["race_id"], ["race_id", "best_ms", "rows_seen"]
    )


def live_race_leaderboard(spark: SparkSession, source: StreamSource, out_dir: str) -> DataFrame:
    return _keyed(
        spark,
        live.live_race_leaderboard(source.read(spark)),
        out_dir,
        ["race_id", "driver_id"],
        ["race_id", "driver_id", "last_lap", "position", "laps_seen"],
    )


def pit_stops_by_window(spark: SparkSession, source: StreamSource, out_dir: str) -> DataFrame:
    return _keyed(
        spark,
        live.pit_stops_by_window(source.read(spark)),
        out_dir,
        ["race_id", "window_start"],
        ["race_id", "window_start", "stops", "cars"],
    )


def laps_with_lateness_limit(spark: SparkSession, source: StreamSource, out_dir: str, limit: int = live.LATENESS_LAPS) -> DataFrame:
    return _keyed(
        spark,
        live.laps_with_lateness_limit(source.read(spark), limit),
        out_dir,
        ["race_id"],
        [f.name for f in live.LATENESS_OUTPUT.fields],
    )


def lap_times_ingest(spark: SparkSession, source: StreamSource, out_dir: str) -> DataFrame:
    """Append streamed lap rows to processed lap_times; returns the table as committed."""
    table = f"{out_dir}/processed/lap_times"
    run_append(live.lap_times_ingest(source.read(spark)), table, f"{out_dir}/checkpoint")
    return spark.read.schema(PROCESSED_SCHEMAS["lap_times"]).parquet(table)


