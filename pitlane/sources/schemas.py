"""Declared schemas of the eight raw racing datasets and of the tables built from them.

Raw schemas are fixed, never inferred: inference costs a pass over the data and lets one
odd file change a column type. Ids are 64-bit because the timing provider's ids are not
dense and may exceed 2^31. Field names are the provider's camelCase names; JSON binds them
by name (case-sensitive) and CSV by position, so the order below is the CSV column order.

Two declared types are deliberate and kept: qualifying ``q2`` and ``q3`` are INT, so only
whole numbers survive and lap-time text becomes NULL, and pit-stop ``milliseconds`` is
text, so the delivered digits pass through unparsed.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG, INT, STR, DBL, DATE, TS = LongType(), IntegerType(), StringType(), DoubleType(), DateType(), TimestampType()
NAME_STRUCT = StructType([StructField("forename", STR), StructField("surname", STR)])

CIRCUITS_RAW = StructType(
    [
        StructField("circuitId", LONG, False),
        StructField("circuitRef", STR, True),
        StructField("name", STR, True),
        StructField("location", STR, True),
        StructField("country", STR, True),
        StructField("lat", DBL, True),
        StructField("lng", DBL, True),
        StructField("alt", DBL, True),
        StructField("url", STR, True),
    ]
)

RACES_RAW = StructType(
    [
        StructField("raceId", LONG, False),
        StructField("year", INT, True),
        StructField("round", INT, True),
        StructField("circuitId", LONG, True),
        StructField("name", STR, True),
        StructField("date", STR, True),
        StructField("time", STR, True),
    ]
)

CONSTRUCTORS_RAW_DDL = (
    "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
)
CONSTRUCTORS_RAW = StructType(
    [
        StructField("constructorId", LONG),
        StructField("constructorRef", STR),
        StructField("name", STR),
        StructField("nationality", STR),
        StructField("url", STR),
    ]
)

DRIVERS_RAW = StructType(
    [
        StructField("driverId", LONG, False),
        StructField("driverRef", STR, True),
        StructField("number", INT, True),
        StructField("code", STR, True),
        StructField("name", NAME_STRUCT, True),
        StructField("dob", DATE, True),
        StructField("nationality", STR, True),
        StructField("url", STR, True),
    ]
)

RESULTS_RAW = StructType(
    [
        StructField("resultId", LONG, False),
        StructField("raceId", LONG, False),
        StructField("driverId", LONG, False),
        StructField("constructorId", LONG, False),
        StructField("number", INT, True),
        StructField("grid", INT, False),
        StructField("position", INT, True),
        StructField("positionText", STR, False),
        StructField("positionOrder", INT, False),
        StructField("points", DBL, False),
        StructField("laps", INT, False),
        StructField("time", STR, True),
        StructField("milliseconds", INT, True),
        StructField("fastestLap", INT, True),
        StructField("rank", INT, True),
        StructField("fastestLapTime", STR, True),
        StructField("fastestLapSpeed", STR, True),
        StructField("statusId", INT, False),
    ]
)

PIT_STOPS_RAW = StructType(
    [
        StructField("raceId", LONG, False),
        StructField("driverId", LONG, False),
        StructField("stop", INT, False),
        StructField("lap", INT, False),
        StructField("time", STR, False),
        StructField("duration", STR, True),
        StructField("milliseconds", STR, True),
    ]
)

LAP_TIMES_RAW = StructType(
    [
        StructField("raceId", LONG, False),
        StructField("driverId", LONG, True),
        StructField("lap", INT, True),
        StructField("position", INT, True),
        StructField("time", STR, True),
        StructField("milliseconds", INT, True),
    ]
)

QUALIFYING_RAW = StructType(
    [
        StructField("qualifyId", LONG, False),
        StructField("raceId", LONG, True),
        StructField("driverId", LONG, True),
        StructField("constructorId", LONG, True),
        StructField("number", INT, True),
        StructField("position", INT, True),
        StructField("q1", STR, True),
        StructField("q2", INT, True),
        StructField("q3", INT, True),
    ]
)

RAW_SCHEMAS: dict[str, StructType] = {
    "circuits": CIRCUITS_RAW,
    "races": RACES_RAW,
    "constructors": CONSTRUCTORS_RAW,
    "drivers": DRIVERS_RAW,
    "results": RESULTS_RAW,
    "pit_stops": PIT_STOPS_RAW,
    "lap_times": LAP_TIMES_RAW,
    "qualifying": QUALIFYING_RAW,
}

# Processed tables, in the column order handed to the writer and restored on read-back.
PROCESSED_SCHEMAS: dict[str, StructType] = {
    "circuits": StructType(
    [
        StructField("circuit_id", LONG, True),
        StructField("circuit_ref", STR, True),
        StructField("name", STR, True),
        StructField("location", STR, True),
        StructField("country", STR, True),
        StructField("latitude", DBL, True),
        StructField("longitude", DBL, True),
        StructField("altitude", DBL, True),
        StructField("ingestion_date", TS, True),
    ]
),
    "races": StructType(
    [
        StructField("race_id", LONG, True),
        StructField("race_year", INT, True),
        StructField("round", INT, True),
        StructField("circuit_id", LONG, True),
        StructField("name", STR, True),
        StructField("date", STR, True),
        StructField("time", STR, True),
        StructField("ingestion_date", TS, True),
        StructField("race_timestamp", TS, True),
    ]
),
    "constructors": StructType(
    [
        StructField("constructor_id", LONG, True),
        StructField("constructor_ref", STR, True),
        StructField("name", STR, True),
        StructField("nationality", STR, True),
        StructField("ingestion_date", TS, True),
    ]
),
    "drivers": StructType(
    [
        StructField("driver_id", LONG, True),
        StructField("driver_ref", STR, True),
        StructField("number", INT, True),
        StructField("code", STR, True),
        StructField("name", STR, True),
        StructField("dob", DATE, True),
        StructField("nationality", STR, True),
        StructField("ingestion_date", TS, True),
    ]
),
    "results": StructType(
    [
        StructField("result_id", LONG, True),
        StructField("race_id", LONG, True),
        StructField("driver_id", LONG, True),
        StructField("constructor_id", LONG, True),
        StructField("number", INT, True),
        StructField("grid", INT, True),
        StructField("position", INT, True),
        StructField("position_text", STR, True),
        StructField("position_order", INT, True),
        StructField("points", DBL, True),
        StructField("laps", INT, True),
        StructField("time", STR, True),
        StructField("milliseconds", INT, True),
        StructField("fastest_lap", INT, True),
        StructField("rank", INT, True),
        StructField("fastest_lap_time", STR, True),
        StructField("fastest_lap_speed", STR, True),
        StructField("ingestion_date", TS, True),
    ]
),
    "pit_stops": StructType(
    [
        StructField("race_id", LONG, True),
        StructField("driver_id", LONG, True),
        StructField("stop", INT, True),
        StructField("lap", INT, True),
        StructField("time", STR, True),
        StructField("duration", STR, True),
        StructField("milliseconds", STR, True),
        StructField("ingestion_date", TS, True),
    ]
),
    "lap_times": StructType(
    [
        StructField("race_id", LONG, True),
        StructField("driver_id", LONG, True),
        StructField("lap", INT, True),
        StructField("position", INT, True),
        StructField("time", STR, True),
        StructField("milliseconds", INT, True),
        StructField("ingestion_date", TS, True),
    ]
),
    "qualifying": StructType(
    [
        StructField("qualify_id", LONG, True),
        StructField("race_id", LONG, True),
        StructField("driver_id", LONG, True),
        StructField("constructor_id", LONG, True),
        StructField("number", INT, True),
        StructField("position", INT, True),
        StructField("q1", STR, True),
        StructField("q2", INT, True),
        StructField("q3", INT, True),
        StructField("ingestion_date", TS, True),
    ]
),
}

# Presentation tables.
RACE_RESULTS = StructType(
    [
        StructField("drivers_name", STR, True),
        StructField("drivers_number", INT, True),
        StructField("drivers_nationality", STR, True),
        StructField("race_name", STR, True),
        StructField("race_year", INT, True),
        StructField("team", STR, True),
        StructField("grid", INT, True),
        StructField("fastest_lap", INT, True),
        StructField("race_time", STR, True),
        StructField("points", DBL, True),
        StructField("position", INT, True),
        StructField("created", TS, True),
        StructField("circuit_location", STR, True),
    ]
)
DRIVER_STANDINGS = StructType(
    [
        StructField("race_year", INT, True),
        StructField("drivers_name", STR, True),
        StructField("team", STR, True),
        StructField("drivers_nationality", STR, True),
        StructField("total_points", DBL, True),
        StructField("wins", LONG, True),
        StructField("rank", INT, True),
    ]
)
CONSTRUCTOR_STANDINGS = StructType(
    [
        StructField("race_year", INT, True),
        StructField("team", STR, True),
        StructField("total_points", DBL, True),
        StructField("wins", LONG, True),
        StructField("rank", INT, True),
    ]
)

PRESENTATION_SCHEMAS: dict[str, StructType] = {
    "race_results": RACE_RESULTS,
    "driver_standings": DRIVER_STANDINGS,
    "constructor_standings": CONSTRUCTOR_STANDINGS,
}
