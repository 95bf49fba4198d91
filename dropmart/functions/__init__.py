"""Column expressions shared by the loaders: text tidying, strict parsing, drop dating."""

from dropmart.functions.parsing import (
    DATE_FIRST,
    DATE_LAST,
    blank_to_null,
    drop_date,
    in_calendar_range,
    parse_sale_date,
    parse_volume,
    strip_spaces,
    text_key,
)

__all__ = [
    "DATE_FIRST",
    "DATE_LAST",
    "blank_to_null",
    "drop_date",
    "in_calendar_range",
    "parse_sale_date",
    "parse_volume",
    "strip_spaces",
    "text_key",
]
