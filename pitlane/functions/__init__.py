"""Column expressions: names, timestamps, audit times and time-text parsing."""

from pitlane.functions.columns import (
    audit_timestamp,
    clock_seconds,
    concat_with_space,
    digits_to_long,
    full_name,
    lap_time_ms,
    parse_timestamp,
    race_timestamp,
    seconds_to_clock,
    struct_field,
    text_to_date,
    value_when,
)

__all__ = [
    "audit_timestamp",
    "clock_seconds",
    "concat_with_space",
    "digits_to_long",
    "full_name",
    "lap_time_ms",
    "parse_timestamp",
    "race_timestamp",
    "seconds_to_clock",
    "struct_field",
    "text_to_date",
    "value_when",
]
