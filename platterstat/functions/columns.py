"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and is evaluated on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

# Whole, optionally signed base-10 integer text. `\z` anchors at the very end,
# so a trailing newline does not slip through.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# Plain decimal number text (optional sign, digits with an optional fraction,
# optional exponent). NaN, infinities and padded text do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DAY_FORMAT = "yyyy-MM-dd"
# Exactly four, two and two digits separated by dashes.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# The text the daily files and the query1 CSV use for a midnight reading time.
MIDNIGHT_SUFFIX = "T00:00:00.000000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def member0(c: Column | str, data_type: DataType | None = None) -> Column:
    """The value of a wrapped union column: its ``member0`` branch.

    A NULL struct, or a value held only in another branch, reads as NULL.
    Flat (already unwrapped) columns pass through unchanged.
    """
    if data_type is not None and not isinstance(data_type, StructType):
        return _col(c)
    return _col(c).getField("member0")


def _strict_day(text: Column) -> Column:
    """A yyyy-MM-dd text as a date; NULL unless it is exactly that layout of
    digits and a real calendar day.

    The layout check keeps the cast from accepting looser forms such as
    '2025-9-1'; the cast itself is Spark's fast date parser.
    """
    return F.when(text.rlike(DAY_PATTERN), text.try_cast("date"))


def day_of(c: Column | str) -> Column:
    """The reading day: the first ten characters parsed as yyyy-MM-dd, else NULL."""
    return _strict_day(F.substring(_col(c), 1, 10))


def day_before_t(c: Column | str) -> Column:
    """The day in the text before any 'T', parsed as yyyy-MM-dd, else NULL."""
    return _strict_day(F.substring_index(_col(c), "T", 1))


def valid_day_text(c: Column | str) -> Column:
    """True when the text before any 'T' is a valid yyyy-MM-dd day."""
    return day_before_t(c).isNotNull()


def hours_value(c: Column | str) -> Column:
    """Power-on hours with NaN treated as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_int_text(c: Column | str) -> Column:
    return _col(c).rlike(INT_PATTERN)


def is_decimal_text(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def int_text(c: Column | str, data_type: str = "bigint") -> Column:
    """Typed integer from text, only when the whole text is a base-10 integer.

    A plain cast would also accept padded text or truncate '1.0', so the
    pattern guards it; out-of-range values become NULL.
    """
    c = _col(c)
    return F.when(is_int_text(c), c.try_cast(data_type))


def decimal_text(c: Column | str) -> Column:
    """A double read from decimal text; NaN and unreadable text are NULL."""
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast("double"))


def none_text(c: Column | str) -> Column:
    """Text of a value with NULL printed as 'None', as hash fields spell it."""
    return F.coalesce(_col(c).cast("string"), F.lit("None"))


def double_text(c: Column | str) -> Column:
    """A double printed with at least one decimal, such as '522.0'.

    Whole values below 1e15 print in plain notation; others use Spark's
    shortest round-trip text.
    """
    c = _col(c)
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
    return F.when(whole, F.format_string("%.1f", c)).otherwise(c.cast("string"))


def csv_field(c: Column | str) -> Column:
    """A value as one CSV field: quoted when it holds a comma, quote or line
    break, with inner quotes doubled; NULL is an empty field."""
    c = _col(c).cast("string")
    needs_quotes = c.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(c), F.lit(""))
