"""Text-to-value parsing for report fields and workbook cells.

All functions build Spark ``Column`` expressions, so they run inside
whole-stage code generation and never throw on bad input: text that does not
parse becomes ``NULL`` (ANSI mode stays on; ``try_*`` functions are used).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a report line or field.
BLANKS = " \t\r"

# A plain decimal number with an optional exponent: " 12 ", "21.5", "215e-1".
# Hexadecimal, suffixed ("1f"), comma-decimal ("1,5") and named values
# ("NaN", "NA") are rejected on purpose.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# A station code: an optional sign followed by digits.
STATION_PATTERN = r"^[+-]?[0-9]+$"

# Day first: d/m/yy, dd-mm-yyyy, d.m.yyyy, "d m yyyy", or eight digits ddmmyyyy, each with its year-first form.
# Two-digit years 00-68 mean 2000-2068 and 69-99 mean 1969-1999.
_DAY_MONTH = r"^([0-9]{1,2})[/. -]([0-9]{1,2})[/. -]"
_DAY_FIRST = (
    (_DAY_MONTH + r"([0-9]{4})$", "$3-$2-$1"),
    (_DAY_MONTH + r"([0-5][0-9]|6[0-8])$", "20$3-$2-$1"),
    (_DAY_MONTH + r"(69|[7-9][0-9])$", "19$3-$2-$1"),
    (r"^([0-9]{2})([0-9]{2})([0-9]{4})$", "$3-$2-$1"),
)

# Year first: yyyy-m-d with the same separators, or eight digits yyyymmdd.
_YEAR_FIRST = r"^([0-9]{4})[/. -]([0-9]{1,2})[/. -]([0-9]{1,2})$"
_YEAR_FIRST_PACKED = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove spaces, tabs and carriage returns from both ends of a text."""
    return F.btrim(_col(c), F.lit(BLANKS))


def is_number(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number (see ``NUMBER_PATTERN``)."""
    return strip_blanks(c).rlike(NUMBER_PATTERN)


def parse_measure(c: Column | str) -> Column:
    """Report measure text to double; junk, empty text and NULL become NULL."""
    trimmed = strip_blanks(c)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def is_station_code(c: Column | str) -> Column:
    """True when the trimmed text is an optional sign followed by digits."""
    return strip_blanks(c).rlike(STATION_PATTERN)


def station_code(c: Column | str) -> Column:
    """Station code text to long, NULL when it is not a station code."""
    trimmed = strip_blanks(c)
    return F.when(trimmed.rlike(STATION_PATTERN), trimmed.try_cast("long"))


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Date from year, month and day numbers; impossible dates become NULL.

    ``make_date`` throws under ANSI mode, so the parts are formatted and read
    back with ``try_to_date`` instead.
    """
    text = F.format_string(
        "%04d-%02d-%02d",
        _col(year).try_cast("int"),
        _col(month).try_cast("int"),
        _col(day).try_cast("int"),
    )
    ok = _col(year).isNotNull() & _col(month).isNotNull() & _col(day).isNotNull()
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def parse_day_first(c: Column | str) -> Column:
    """Day-month-year text to date.

    Accepts '/', '-', '.' or a space between the parts, one- or two-digit day
    and month, two- or four-digit years, and eight packed digits ``ddmmyyyy``.
    Impossible dates (31/02/2011) and any other text become NULL.
    """
    c = _col(c)
    written = F
    for pattern, year_first in _DAY_FIRST:
        written = written.when(c.rlike(pattern), F.regexp_replace(c, pattern, year_first))
    return written.try_cast("date")


def parse_year_first(c: Column | str) -> Column:
    """Year-month-day text (or a date/timestamp cell) to date.

    Accepts a four-digit year followed by month and day separated by '-', '/',
    '.' or a space, or eight packed digits ``yyyymmdd``.  Impossible dates and
    other text become NULL.
    """
    c = _col(c)
    sep = c.rlike(_YEAR_FIRST)
    packed = c.rlike(_YEAR_FIRST_PACKED)
    parts = F.split(c, "[/. -]")
    year = F.when(sep, F.get(parts, 0)).when(packed, F.substring(c, 1, 4))
    month = F.when(sep, F.get(parts, 1)).when(packed, F.substring(c, 5, 2))
    day = F.when(sep, F.get(parts, 2)).when(packed, F.substring(c, 7, 2))
    return date_from_parts(year, month, day)


def truncate_to_date(c: Column | str) -> Column:
    """Calendar date of a workbook date-time; the time of day is dropped.

    Workbook cells carry no time zone, so they are read as ``timestamp_ntz``
    and the cast does not depend on the session time zone.
    """
    return _col(c).cast("date")
