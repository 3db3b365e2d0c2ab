"""Input tables of the jobs, read from one folder of Parquet tables.

Report tables hold raw file lines ``(file_name, line_no, line)``; the sheet
tables hold workbook sheets as a reader returns them.  Use
:func:`thermoload.sources.reports.scan_report_lines` and
:func:`thermoload.sources.workbook.read_workbook_sheet` to build the same
tables from report folders and ``.xlsx`` files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from thermoload.sources.reports import FEED_TABLES, tag_feed
from thermoload.storage import read_table

STATION_SHEET = "station_registry"
SUBSYSTEM_LOAD_SHEET = "subsystem_load"
STATE_LOAD_SHEET = "state_load"
NATIONAL_HOLIDAYS_SHEET = "national_holidays"
FIXED_HOLIDAYS_SHEET = "fixed_holidays"
REGIONAL_HOLIDAYS_SHEET = "regional_holidays"

# Tables that the stored snapshot and the stored effect table are computed from.
SNAPSHOT_INPUTS = (*FEED_TABLES.values(), STATION_SHEET, SUBSYSTEM_LOAD_SHEET)
EFFECT_INPUTS = (
    *SNAPSHOT_INPUTS, STATE_LOAD_SHEET, NATIONAL_HOLIDAYS_SHEET, FIXED_HOLIDAYS_SHEET, REGIONAL_HOLIDAYS_SHEET
)


def feed_lines(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Lines of one feed's report table, tagged with the feed name."""
    return tag_feed(read_table(spark, folder, FEED_TABLES[feed]), feed)


def all_feed_lines(spark: SparkSession, folder: str, feeds: Sequence[str] = tuple(FEED_TABLES)) -> DataFrame:
    """Lines of several feeds as one table with a ``feed`` column."""
    out = None
    for feed in feeds:
        df = feed_lines(spark, folder, feed)
        out = df if out is None else out.unionByName(df)
    return out


def sheet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A workbook sheet table."""
    return read_table(spark, folder, name)
