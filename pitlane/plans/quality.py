"""Data-quality jobs over the raw deliveries: validation with quarantine, referential
integrity, column profiles, repeated rows, drivers without results and namesake drivers.

Raw tables are used as delivered (camelCase names). Counting jobs aggregate first and join
the small aggregates afterwards, so a hot key (such as placeholder driver 1 in the lap
feed) collapses map-side instead of flooding one join task.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from pitlane.operators.expand import expand_counts
from pitlane.session import ship_package
from pitlane.sources.schemas import RAW_SCHEMAS

# Texts with which a delivery fills in for a missing value.
PLACEHOLDERS = ("\\N", "")

# Failure reasons of a raw results row, in output (sorted) order.
REASONS = ("null_points", "repeat", "unknown_constructor", "unknown_driver", "unknown_race")

# Reference columns and the key column each must point at: (table, column, target, key).
REFERENCES = (
    ("races", "circuitId", "circuits", "circuitId"),
    ("results", "raceId", "races", "raceId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
)


def _known(ids: DataFrame, key: str, flag: str) -> DataFrame:
    return ids.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def validate_raw_results(
    results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split raw results into (quarantine, validated).

    Quarantine holds every row with at least one reason, with ``reasons`` sorted and
    without repeats; validated holds every other row. Of n identical rows, n - 1 carry the
    reason ``repeat``, so the two tables together hold every input row exactly once.
    Identical rows are counted once map-side and expanded back to rows afterwards.
    """
    cols = results.columns
    copies = results.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    checked = (
        copies.join(_known(races, "raceId", "_race_ok"), "raceId", "left")
        .join(_known(drivers, "driverId", "_driver_ok"), "driverId", "left")
        .join(_known(constructors, "constructorId", "_team_ok"), "constructorId", "left")
    )
    base = F.array_compact(
        F.array(
            F.when(F.col("points").isNull(), F.lit("null_points")),
            F.when(F.col("_team_ok").isNull(), F.lit("unknown_constructor")),
            F.when(F.col("_driver_ok").isNull(), F.lit("unknown_driver")),
            F.when(F.col("_race_ok").isNull(), F.lit("unknown_race")),
        )
    )
    flagged = checked.select(*cols, "_n", F.array_sort(base).alias("_base"))
    first_copy = flagged.select(*cols, F.col("_base").alias("reasons"))
    repeats = expand_counts(
        flagged.select(*cols, F.array_sort(F.array_union("_base", F.array(F.lit("repeat")))).alias("reasons"), (F.col("_n") - 1).alias("_n")),
        "_n",
    )
    failing = first_copy.where(F.size("reasons") > 0).unionByName(repeats)
    quarantine = failing.select(*cols, "reasons")
    validated = first_copy.where(F.size("reasons") == 0).select(*cols)
    return quarantine, validated


VALIDATE_RAW_RESULTS_SQL = """
WITH numbered AS (
    SELECT r.*, row_number() OVER (
        PARTITION BY resultId, raceId, driverId, constructorId, number, grid, position, positionText, positionOrder,
                     points, laps, time, milliseconds, fastestLap, rank, fastestLapTime, fastestLapSpeed, statusId) AS copy_no
    FROM results r
), flagged AS (
    SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
           list_sort(list_filter([
               CASE WHEN points IS NULL THEN 'null_points' END,
               CASE WHEN copy_no > 1 THEN 'repeat' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM constructors c WHERE c.constructorId = n.constructorId) THEN 'unknown_constructor' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = n.driverId) THEN 'unknown_driver' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM races ra WHERE ra.raceId = n.raceId) THEN 'unknown_race' END
           ], lambda x: x IS NOT NULL)) AS reasons
    FROM numbered n
)
SELECT * FROM flagged WHERE len(reasons) > 0
"""


def referential_integrity_report(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Per reference column: rows whose value is NULL or points at nothing, and such ids.

    ``tables`` maps raw table names to DataFrames. Each referring column is first counted
    per value (combined map-side), and only those value counts meet the target keys.
    """
    parts = []
    for table, column, target, key in references:
        values = tables[table].groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        keys = tables[target].select(F.col(key).alias("v")).where(F.col("v").isNotNull()).distinct()
        orphan = values.join(keys, "v", "left_anti")
        parts.append(
            orphan.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count("v").alias("orphan_ids"),
            ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "orphan_rows", "orphan_ids")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
       count(*) AS orphan_rows, count(DISTINCT x.{c}) AS orphan_ids
FROM {t} x WHERE x.{c} IS NULL OR NOT EXISTS (SELECT 1 FROM {tg} y WHERE y.{k} = x.{c})"""
    for t, c, tg, k in REFERENCES
)


def repeated_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: total, distinct and repeated rows; distinct and repeated first-column keys."""
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = copies.groupBy(F.col(first).alias("k")).agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        is_key = F.col("k").isNotNull()
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                F.count_if(is_key).alias("key_values"),
                F.count_if(is_key & (F.col("rows") > 1)).alias("repeated_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                "total_rows",
                "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
                "key_values",
                "repeated_keys",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RAW_TABLES = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")
_FIRST_COLUMN = {
    "circuits": "circuitId",
    "races": "raceId",
    "constructors": "constructorId",
    "drivers": "driverId",
    "results": "resultId",
    "pit_stops": "raceId",
    "lap_times": "raceId",
    "qualifying": "qualifyId",
}

REPEATED_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows,
       (SELECT count(DISTINCT {k}) FROM {t}) AS key_values,
       (SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) AS repeated_keys"""
    for t, k in _FIRST_COLUMN.items()
)


def profile_raw_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: missing, placeholder and padded values, how many differ, the most
    frequent one's rows, and the range.

    Every figure follows from the number of rows per distinct value, so the rows are counted
    per value once and all figures are drawn from those counts; a value that fills a column
    costs one row per task. Struct fields count as columns of their own. A column of an empty
    table still gives a row.
    """
    counts, columns = [], []
    for table, df in tables.items():
        values = []
        for name, kind in _leaves(df.schema):
            value = F.col(name)
            number = value.cast("double") if isinstance(kind, NumericType) else F.lit(None).cast("double")
            values.append(F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value"), number.alias("number")))
            columns.append((table, name, isinstance(kind, StringType), isinstance(kind, NumericType)))
        counts.append(df.select(F.lit(table).alias("table_name"), F.inline(F.array(*values))).groupBy("table_name", "column_name", "value", "number").agg(F.count(F.lit(1)).alias("n")))
    of_values = reduce(DataFrame.unionByName, counts)
    kinds = tables[next(iter(tables))].sparkSession.createDataFrame(columns, "table_name string, column_name string, is_text boolean, is_number boolean")

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    value, is_text = F.col("value"), F.col("is_text")
    placeholder = is_text & value.isin(*PLACEHOLDERS)
    shown = F.when(~F.col("is_number") & ~placeholder, value)
    return (
        F.broadcast(kinds)  # one row per column of the tables
        .join(of_values, ["table_name", "column_name"], "left")
        .groupBy("table_name", "column_name")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
            rows(value.isNull()).alias("nulls"),
            rows(placeholder).alias("placeholders"),
            rows(is_text & (value.startswith(" ") | value.endswith(" "))).alias("padded"),
            F.count("value").alias("distinct_values"),
            F.coalesce(F.max(F.when(value.isNotNull(), F.col("n"))), F.lit(0)).alias("top_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.min(shown).alias("min_text"),
            F.max(shown).alias("max_text"),
        )
    )


def _leaves(fields: StructType, prefix: str = "") -> list[tuple[str, DataType]]:
    """Dotted names and types of all columns, struct fields in place of their struct."""
    found = []
    for f in fields:
        inner = isinstance(f.dataType, StructType)
        found += _leaves(f.dataType, f"{prefix}{f.name}.") if inner else [(prefix + f.name, f.dataType)]
    return found


def _profile_sql(table: str, column: str, kind: DataType) -> str:
    text, number = isinstance(kind, StringType), isinstance(kind, NumericType)
    ends = "count(*) FILTER (v LIKE ' %' OR v LIKE '% ')" if text else "0"
    missing = "count(*) FILTER (v IN ('\\N', ''))" if text else "0"
    shown = "CASE WHEN v NOT IN ('\\N', '') THEN v END" if text else "CAST(v AS VARCHAR)"
    bounds = ("CAST(min(v) AS DOUBLE)", "CAST(max(v) AS DOUBLE)", "NULL", "NULL") if number else ("NULL", "NULL", f"min({shown})", f"max({shown})")
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows, count(*) - count(v) AS nulls,
       {missing} AS placeholders, {ends} AS padded, count(DISTINCT v) AS distinct_values,
       (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_count,
       {bounds[0]} AS min_number, {bounds[1]} AS max_number, {bounds[2]} AS min_text, {bounds[3]} AS max_text
FROM (SELECT {column} AS v FROM {table})"""


PROFILE_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    _profile_sql(table, column, StringType() if column in ("q1", "q2", "q3") else kind)  # session times are delivered as text
    for table in RAW_TABLES
    for column, kind in _leaves(RAW_SCHEMAS[table])
)


def inactive_drivers(drivers: DataFrame, results: DataFrame) -> DataFrame:
    """Drivers on file (one row per id) that appear in no results row."""
    ids = drivers.dropDuplicates(["driverId"]).select(
        F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref")
    )
    used = results.select(F.col("driverId").alias("driver_id")).where(F.col("driver_id").isNotNull()).distinct()
    return ids.join(used, "driver_id", "left_anti")


INACTIVE_DRIVERS_SQL = """
SELECT DISTINCT driverId AS driver_id, driverRef AS driver_ref FROM drivers d
WHERE NOT EXISTS (SELECT 1 FROM results r WHERE r.driverId = d.driverId)
"""


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode normal form NFC (composed accents), applied in Arrow batches."""
    return text.str.normalize("NFC")


def namesake_drivers(drivers: DataFrame) -> DataFrame:
    """Groups of different driver ids sharing one full name, ignoring case, blanks at the
    ends and Unicode form.
    """
    ship_package(drivers.sparkSession)
    named = drivers.where(F.col("name.forename").isNotNull() & F.col("name.surname").isNotNull()).select(
        F.col("driverId").alias("driver_id"),
        F.lower(
            F.concat(nfc(F.trim(F.col("name.forename"))), F.lit(" "), nfc(F.trim(F.col("name.surname"))))
        ).alias("name_key"),
    )
    ids = named.distinct()
    return (
        ids.groupBy("name_key")
        .agg(F.array_sort(F.collect_list("driver_id")).alias("driver_ids"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


NAMESAKE_DRIVERS_SQL = """
WITH keyed AS (
    SELECT DISTINCT driverId,
           lower(nfc_normalize(trim(name.forename)) || ' ' || nfc_normalize(trim(name.surname))) AS name_key
    FROM drivers WHERE name.forename IS NOT NULL AND name.surname IS NOT NULL
)
SELECT name_key, list_sort(list(driverId)) AS driver_ids, count(*) AS n
FROM keyed GROUP BY name_key HAVING count(*) >= 2
"""

__all__ = [
    "inactive_drivers",
    "namesake_drivers",
    "profile_raw_tables",
    "referential_integrity_report",
    "repeated_rows_report",
    "validate_raw_results",
]
