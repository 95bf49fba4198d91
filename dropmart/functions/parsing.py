"""Strict parsing of feed text into typed values.

Every feed column arrives as nullable text. These helpers turn it into typed columns with
built-in expressions only (they stay inside whole-stage code generation) and never raise on
bad input: ANSI mode is on, so casts use ``try_*`` forms and bad text becomes NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of the warehouse calendar: sale dates outside them get no calendar key.
DATE_FIRST = _dt.date(2006, 1, 1)
DATE_LAST = _dt.date(2100, 12, 31)

# Sale dates are written month/day/year with one or two digit month and day.
_MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Volumes: optional minus, digits, optionally a point and one to four decimals.
_VOLUME_PATTERN = r"^-?[0-9]+(\.[0-9]{1,4})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove spaces (U+0020 only) at both ends; tabs and other white space stay."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Strip spaces and turn an empty result into NULL."""
    t = strip_spaces(c)
    return F.when(t != "", t)


def text_key(c: Column | str) -> Column:
    """Natural-key text of a fact grain: stripped, with NULL and blank written as ''."""
    return F.coalesce(blank_to_null(c), F.lit(""))


def parse_sale_date(c: Column | str) -> Column:
    """Read ``M/d/yyyy`` text as a date; NULL unless it is a real calendar date.

    The parts are put in the order that a cast reads, which takes less time than a date format.
    """
    s = _col(c)
    month, day = F.substring_index(s, "/", 1), F.substring_index(F.substring_index(s, "/", 2), "/", -1)
    return F.when(s.rlike(_MDY_PATTERN), F.concat_ws("-", F.substring_index(s, "/", -1), month, day).try_cast("date"))


def in_calendar_range(d: Column) -> Column:
    """True when a date lies inside the warehouse calendar."""
    return d.between(F.lit(DATE_FIRST), F.lit(DATE_LAST))


def parse_volume(c: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """Read a volume as ``decimal(precision, scale)``; NULL unless the stripped text is plain decimal."""
    s = strip_spaces(c)
    return F.when(s.rlike(_VOLUME_PATTERN), s.try_cast(f"decimal({precision},{scale})"))


def drop_date(year: str = "drop_year", month: str = "drop_month", day: str = "drop_day") -> Column:
    """Date of a drop from its folder names read as integers, so '2023/9/4' equals '2023/09/04'.

    It is computed for every row of a feed, so it counts days from the first of the month, which takes
    half as long as writing and reading a text. Days that the month doesn't have end in the next one.
    """
    y, m, d = (F.col(x).try_cast("int") for x in (year, month, day))
    date = F.when(y.between(0, 9999) & m.between(1, 12) & d.between(1, 31), F.date_add(F.make_date(y, m, F.lit(1)), d - 1))
    return F.when(F.month(date) == m, date)
