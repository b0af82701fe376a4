"""Column expressions shared by the jobs (all built-in Spark functions)."""

from platterstat.functions.columns import (
    MIDNIGHT_SUFFIX,
    csv_field,
    day_before_t,
    day_of,
    decimal_text,
    double_text,
    hours_value,
    int_text,
    is_decimal_text,
    is_int_text,
    member0,
    none_text,
    valid_day_text,
)

__all__ = [
    "MIDNIGHT_SUFFIX", "csv_field", "day_before_t", "day_of", "decimal_text",
    "double_text", "hours_value", "int_text", "is_decimal_text", "is_int_text",
    "member0", "none_text", "valid_day_text",
]
