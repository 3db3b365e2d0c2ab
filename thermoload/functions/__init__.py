"""Column-level functions: parsing of report text, calendar labels, arithmetic."""

from thermoload.functions.parsing import (
    NUMBER_PATTERN,
    STATION_PATTERN,
    date_from_parts,
    is_number,
    is_station_code,
    station_code,
    parse_day_first,
    parse_measure,
    parse_year_first,
    strip_blanks,
    truncate_to_date,
)
from thermoload.functions.calendar import (
    DEFAULT_SEASONS,
    is_weekday,
    label_season,
    year_between,
)
from thermoload.functions.arithmetic import nan_to_null, relative_deviation

__all__ = [
    "NUMBER_PATTERN",
    "STATION_PATTERN",
    "DEFAULT_SEASONS",
    "date_from_parts",
    "is_number",
    "is_station_code",
    "station_code",
    "is_weekday",
    "label_season",
    "nan_to_null",
    "parse_day_first",
    "parse_measure",
    "parse_year_first",
    "relative_deviation",
    "strip_blanks",
    "truncate_to_date",
    "year_between",
]
