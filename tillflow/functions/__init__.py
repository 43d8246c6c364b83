"""Column -> Column functions used by the sources, operators and plans."""

from tillflow.functions.columns import (
    FEED_FILE_NAME,
    FEED_FILE_PREFIX,
    ISO_DATE,
    PLAIN_INTEGER,
    base_name,
    clock_fault,
    empty_to_null,
    event_timestamp,
    file_date,
    file_hour,
    float_or_null,
    format_clock,
    is_iso_date,
    is_plain_integer,
    iso_date,
    parse_latlng,
    plain_int,
    split_element,
    strip_parentheses,
    typed_field,
    whole_degrees,
)

__all__ = [
    "FEED_FILE_NAME",
    "FEED_FILE_PREFIX",
    "ISO_DATE",
    "PLAIN_INTEGER",
    "base_name",
    "clock_fault",
    "empty_to_null",
    "event_timestamp",
    "file_date",
    "file_hour",
    "float_or_null",
    "format_clock",
    "is_iso_date",
    "is_plain_integer",
    "iso_date",
    "parse_latlng",
    "plain_int",
    "split_element",
    "strip_parentheses",
    "typed_field",
    "whole_degrees",
]
