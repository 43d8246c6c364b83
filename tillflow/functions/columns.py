"""Column -> Column building blocks.

Every function here is a built-in Spark expression, so it stays inside
whole-stage code generation and gives the same answer whether ANSI mode is on
or off: bad text becomes NULL through ``try_*`` forms and explicit guards,
never through an exception.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, StringType

# A plain integer: optional sign and digits, leading zeros allowed, no spaces.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
# An ISO calendar date as written by the tills.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Landing file base name: transactions_<yyyy-MM-dd>_<hour in 1 or 2 digits>.csv
FEED_FILE_NAME = r"^transactions_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{1,2})\.csv$"
# Base-name prefix of every landing file a load reads.
FEED_FILE_PREFIX = "transactions_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """An empty field is NULL; every other text is kept as is."""
    return F.nullif(_col(c), F.lit(""))


def is_plain_integer(c: Column | str) -> Column:
    """True when the text is a plain integer (sign and digits only)."""
    return _col(c).rlike(PLAIN_INTEGER)


def plain_int(c: Column | str) -> Column:
    """Text to INT when it is a plain integer in range, else NULL.

    ``' 8'``, ``'2.0'``, ``'8h'`` and ``'x'`` give NULL; ``'08'`` and ``'+8'`` give 8.
    A bare cast would trim the spaces, so the pattern guards it.
    """
    c = _col(c)
    return F.when(is_plain_integer(c), c.try_cast("int"))


def is_iso_date(c: Column | str) -> Column:
    """True when the text is a valid calendar date written yyyy-MM-dd."""
    c = _col(c)
    return c.rlike(ISO_DATE) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def iso_date(c: Column | str) -> Column:
    """Text to DATE when it is a valid yyyy-MM-dd date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def typed_field(c: Column | str, data_type: DataType) -> Column:
    """Type one text field the way a declared-schema read does."""
    if isinstance(data_type, IntegerType):
        return plain_int(c)
    if isinstance(data_type, DateType):
        return iso_date(c)
    if isinstance(data_type, StringType):
        return empty_to_null(c)
    raise TypeError(f"no text binding for {data_type!r}")


def base_name(path: Column | str) -> Column:
    """The text after the last '/' of a path or URI."""
    return F.substring_index(_col(path), "/", -1)


def split_element(c: Column | str, index: int) -> Column:
    """Piece ``index`` (0-based) of the text split on commas, NULL if missing."""
    return F.get(F.split(_col(c), ","), index)


def strip_parentheses(c: Column | str) -> Column:
    """Remove every '(' and ')'."""
    return F.regexp_replace(_col(c), r"[()]", "")


def float_or_null(c: Column | str) -> Column:
    """Parse a 32-bit float, allowing outer spaces; NULL when not a plain finite number."""
    number = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
    value = F.when(F.regexp_like(_col(c), F.lit(number)), _col(c)).try_cast("float")
    return F.when(F.abs(value) < float("inf"), value)


def parse_latlng(c: Column | str) -> Column:
    """``'(lat,lng)'`` text to a struct of two FLOATs, without range checks.

    The text is split on commas; piece 0 is the latitude and piece 1 the
    longitude, each with its parentheses removed. ``'(43.3)'`` has no
    longitude and ``'unknown'`` gives two NULLs.
    """
    c = _col(c)
    return F.struct(
        float_or_null(strip_parentheses(split_element(c, 0))).alias("lat"),
        float_or_null(strip_parentheses(split_element(c, 1))).alias("lng"),
    )


def whole_degrees(c: Column | str) -> Column:
    """A FLOAT coordinate as INT, truncated toward zero (48.85 -> 48); NULL beyond INT."""
    return _col(c).try_cast("int")


def file_date(path: Column | str) -> Column:
    """The date written in a landing file's base name, NULL when absent or invalid."""
    captured = F.regexp_extract(base_name(path), FEED_FILE_NAME, 1)
    return F.when(captured != "", F.try_to_date(captured, "yyyy-MM-dd"))


def file_hour(path: Column | str) -> Column:
    """The hour written after the date in a landing file's base name, else NULL."""
    captured = F.regexp_extract(base_name(path), FEED_FILE_NAME, 2)
    return F.when(captured != "", captured.try_cast("int"))


def format_clock(date: Column | str, hour: Column | str, minute: Column | str) -> Column:
    """``'yyyy-MM-dd HH:mm:00'`` text of a date, hour and minute.

    A NULL date is left out with its space; a NULL hour or minute prints as
    ``null``; numbers above 99 keep all their digits.
    """
    return F.concat_ws(
        " ",
        _col(date).cast("string"),
        F.format_string("%02d:%02d:00", _col(hour), _col(minute)),
    )


def event_timestamp(date: Column | str, hour: Column | str, minute: Column | str) -> Column:
    """Date at hour:minute:00 in the session time zone.

    NULL when a part is NULL, the hour is outside 0-23 or the minute outside
    0-59. Built from the numbers directly, with no text round trip.
    """
    d = _col(date)
    return F.try_make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d), _col(hour), _col(minute), F.lit(0)
    )


def clock_fault(date: Column | str, hour: Column | str, minute: Column | str) -> Column:
    """The first reason a dated row gets no event time, NULL when it gets one."""
    h, m = _col(hour), _col(minute)
    return (
        F.when(_col(date).isNull(), F.lit(None).cast("string"))
        .when(h.isNull(), "hour_missing")
        .when(m.isNull(), "minute_missing")
        .when((h < 0) | (h > 23), "hour_out_of_range")
        .when((m < 0) | (m > 59), "minute_out_of_range")
    )
