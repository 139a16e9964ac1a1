"""Column expressions shared by the jobs. All are built-in Spark functions, so they run
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of a race start: date text, one blank, time text.
RACE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
# Lap and session times: minutes, two second digits, three fraction digits (m:ss.SSS).
LAP_TIME_PATTERN = r"^([0-9]+):([0-9]{2})\.([0-9]{3})$"
# Time of day as HH:mm:ss.
CLOCK_PATTERN = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_with_space(first: str | Column, second: str | Column) -> Column:
    """``first + ' ' + second``; NULL when either part is NULL (unlike ``concat_ws``)."""
    return F.concat(_col(first), F.lit(" "), _col(second))


def struct_field(struct: str, field: str) -> Column:
    """A nested field by dotted path."""
    return F.col(f"{struct}.{field}")


def full_name(name_struct: str = "name") -> Column:
    """Forename, one blank, surname from a name struct; NULL if either part is NULL.

    Blanks inside the parts are kept and no Unicode normalisation happens.
    """
    return concat_with_space(struct_field(name_struct, "forename"), struct_field(name_struct, "surname"))


def parse_timestamp(text: str | Column, fmt: str) -> Column:
    """Text to a timestamp in the session time zone; NULL, never an error, on bad text."""
    return F.try_to_timestamp(_col(text), F.lit(fmt))


def race_timestamp(date: str | Column = "date", time: str | Column = "time") -> Column:
    """Start of a race from its date and time text (``yyyy-MM-dd HH:mm:ss``)."""
    return parse_timestamp(concat_with_space(date, time), RACE_TIMESTAMP_FORMAT)


def text_to_date(text: str | Column) -> Column:
    """``yyyy-MM-dd`` text to a DATE; NULL when it does not parse."""
    return F.try_to_date(_col(text), DATE_FORMAT)


def audit_timestamp(as_of: _dt.datetime | str | None = None) -> Column:
    """The run's start time.

    Without ``as_of`` this is ``current_timestamp()``, which Spark fixes once per query, so
    all rows written by one action share it. A fixed ``as_of`` makes reruns repeatable and
    lets several writes of one run share a single time.
    """
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")


def value_when(condition: Column, value: Column | object) -> Column:
    """``value`` where ``condition`` holds, NULL elsewhere."""
    return F.when(condition, value)


def lap_time_ms(text: str | Column) -> Column:
    """``m:ss.SSS`` text (blanks at the ends ignored) to milliseconds as INT.

    Placeholders such as ``\\N``, empty text, NULL or any other shape give NULL.
    """
    t = F.trim(_col(text))
    minutes = F.regexp_extract(t, LAP_TIME_PATTERN, 1).try_cast("bigint")
    seconds = F.regexp_extract(t, LAP_TIME_PATTERN, 2).try_cast("bigint")
    fraction = F.regexp_extract(t, LAP_TIME_PATTERN, 3).try_cast("bigint")
    total = F.try_add(F.try_multiply(minutes, F.lit(60000)), seconds * 1000 + fraction)
    return F.when(t.rlike(LAP_TIME_PATTERN), total.try_cast("int"))


def clock_seconds(text: str | Column) -> Column:
    """``HH:mm:ss`` time of day to its second of day (INT); NULL when it does not parse."""
    t = _col(text)
    h = F.regexp_extract(t, CLOCK_PATTERN, 1).try_cast("int")
    m = F.regexp_extract(t, CLOCK_PATTERN, 2).try_cast("int")
    s = F.regexp_extract(t, CLOCK_PATTERN, 3).try_cast("int")
    valid = t.rlike(CLOCK_PATTERN) & (h < 24) & (m < 60) & (s < 60)
    return F.when(valid, h * 3600 + m * 60 + s)


def seconds_to_clock(seconds: str | Column) -> Column:
    """Second of day (INT) to ``HH:mm:ss`` text."""
    s = _col(seconds)
    return F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"), s % 60)


def digits_to_long(text: str | Column) -> Column:
    """Text holding only digits (blanks at the ends ignored) as BIGINT, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))
