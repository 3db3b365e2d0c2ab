"""Report ingest audits: lines, headers, fields, readings and rejects.

Each job takes ``(spark, folder)``, where ``folder`` holds the three report
tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.functions.parsing import strip_blanks
from thermoload.operators.joins import maybe_broadcast
from thermoload.plans.inputs import all_feed_lines, feed_lines
from thermoload.sources import reports as R


def _text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_lines(all_feed_lines(spark, folder))


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank trimmed lines of every report file of the three feeds."""
    return _text_lines(spark, folder).select("feed", "file_name", "line_no", "text")


def report_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each report file's first header line and its column names."""
    headers = R.report_headers(_text_lines(spark, folder))
    return headers.select("feed", "file_name", "header_line_no", "tokens", "header_lines")


def _after_header(spark: SparkSession, folder: str, feeds=None) -> DataFrame:
    lines = all_feed_lines(spark, folder) if feeds is None else all_feed_lines(spark, folder, feeds)
    text = R.report_lines(lines)
    return R.lines_after_header(text, R.report_headers(text))


def report_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every line after a header split into named fields, one row per field."""
    return R.report_fields(_after_header(spark, folder))


def feed_readings(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Text rows of one feed: file_name, line_no, station and its columns."""
    text = R.report_lines(feed_lines(spark, folder, feed))
    cols = [*R.KEY_COLUMNS, *R.FEED_MEASURES[feed]]
    after = R.lines_after_header(text, R.report_headers(text), cols)
    return R.parse_report_rows(after, cols, keep_source=True).drop("feed")


def main_feed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Main-feed report files parsed into one text row per data line."""
    return feed_readings(spark, folder, R.MAIN_FEED)


def temperature_feed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Supplementary temperature report files parsed into text rows."""
    return feed_readings(spark, folder, R.TEMPERATURE_FEED)


def humidity_wind_feed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Supplementary humidity and wind report files parsed into text rows."""
    return feed_readings(spark, folder, R.HUMIDITY_WIND_FEED)


def rejected_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines after a header whose station field is not numeric (quarantine)."""
    return R.rejected_rows(_after_header(spark, folder))


def report_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: total, blank, header, kept data and rejected line counts.

    One pass over all lines joined to the (small, broadcast when checked)
    header table, then one grouped aggregation per file.
    """
    lines = all_feed_lines(spark, folder)
    text = R.report_lines(lines)
    headers = R.report_headers(text).select("feed", "file_name", "header_line_no", "header_lines")
    h = maybe_broadcast(
        headers.withColumnRenamed("feed", "h_feed").withColumnRenamed("file_name", "h_file"),
        R.HEADER_BROADCAST_ROWS,
    )
    trimmed = strip_blanks("line")
    blank = F.length(trimmed) == 0
    joined = lines.join(h, (lines["feed"] == h["h_feed"]) & (lines["file_name"] == h["h_file"]), "left")
    after = (~blank) & (F.col("line_no") > F.col("header_line_no"))
    station_ok = R.station_field_ok(F.split(trimmed, R.SEPARATOR, -1))
    per_file = joined.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count(F.when(blank, 1)).alias("blank_lines"),
        F.first("header_line_no", ignorenulls=True).alias("header_line_no"),
        F.coalesce(F.first("header_lines", ignorenulls=True), F.lit(0)).cast("long").alias("header_lines"),
        F.count(F.when(after & station_ok, 1)).alias("data_rows"),
        F.count(F.when(after & ~station_ok, 1)).alias("rejected_rows"),
    )
    return per_file.select(
        "feed", "file_name", "total_lines", "blank_lines", "header_line_no", "header_lines", "data_rows", "rejected_rows"
    )


def report_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized header names per feed: how many files declare each, and where."""
    headers = R.report_headers(_text_lines(spark, folder))
    names = headers.select("feed", "file_name", F.posexplode("names").alias("p0", "column_name"))
    return names.groupBy("feed", "column_name").agg(
        F.countDistinct("file_name").alias("files"),
        (F.min("p0") + 1).cast("int").alias("first_position"),
    )


# Plain SQL (DuckDB) stating the same results, run by the tests -----------------
# REPORT_CTE builds the shared steps: trimmed lines, headers
# and the lines after them, classified as data or rejected.

_TRIM = r"regexp_replace({}, '^[ \t\r]+|[ \t\r]+$', '', 'g')"


def sql_trim(expr: str) -> str:
    """SQL that trims spaces, tabs and carriage returns from both ends."""
    return _TRIM.format(expr)


def sql_field(name: str) -> str:
    """SQL for the text field a file's header names ``name`` (NULL when absent)."""
    return f"pieces[list_position(names, '{name}')]"


REPORT_CTE = f"""
raw AS (
  SELECT 'main' AS feed, file_name, line_no, line FROM daily_reports
  UNION ALL SELECT 'temperature', file_name, line_no, line FROM temperature_reports
  UNION ALL SELECT 'humidity_wind', file_name, line_no, line FROM humidity_wind_reports
),
lines AS (
  SELECT feed, file_name, line_no, line, {sql_trim('line')} AS text FROM raw
),
nonblank AS (SELECT feed, file_name, line_no, text FROM lines WHERE length(text) > 0),
hdr AS (
  SELECT feed, file_name, min(line_no) AS header_line_no, arg_min(text, line_no) AS header_text,
         count(*) AS header_lines
  FROM nonblank WHERE starts_with(text, 'Estacao;') GROUP BY feed, file_name
),
headers AS (
  SELECT feed, file_name, header_line_no, header_lines,
         list_slice(string_split(header_text, ';'), 1, len(string_split(header_text, ';')) - 1) AS tokens
  FROM hdr
),
named AS (
  SELECT *, list_transform(tokens, lambda x: replace(lower(x), ' ', '_')) AS names FROM headers
),
after AS (
  SELECT n.feed, n.file_name, n.line_no, n.text, string_split(n.text, ';') AS pieces, h.names
  FROM nonblank n JOIN named h
    ON n.feed = h.feed AND n.file_name = h.file_name AND n.line_no > h.header_line_no
),
classified AS (
  SELECT *, regexp_full_match({sql_trim('pieces[1]')}, '[+-]?[0-9]+') AS is_data FROM after
),
readings AS (
  SELECT feed, file_name, line_no, CAST({sql_trim('pieces[1]')} AS BIGINT) AS station,
         {sql_field('data')} AS data, {sql_field('hora')} AS hora,
         {sql_field('tempmaxima')} AS tempmaxima, {sql_field('tempminima')} AS tempminima,
         {sql_field('temp_comp_media')} AS temp_comp_media,
         {sql_field('umidade_relativa_media')} AS umidade_relativa_media,
         {sql_field('velocidade_do_vento_media')} AS velocidade_do_vento_media
  FROM classified WHERE is_data
)
"""

REPORT_LINES_SQL = f"WITH {REPORT_CTE} SELECT feed, file_name, line_no, text FROM nonblank"

REPORT_HEADERS_SQL = f"WITH {REPORT_CTE} SELECT feed, file_name, header_line_no, tokens, header_lines FROM headers"

REPORT_FIELDS_SQL = f"""WITH {REPORT_CTE},
ex AS (SELECT feed, file_name, line_no, pieces, names, generate_subscripts(names, 1) AS position FROM after)
SELECT feed, file_name, line_no, CAST(position AS INTEGER) AS position, names[position] AS column_name,
       pieces[position] AS value
FROM ex"""

MAIN_FEED_READINGS_SQL = f"""WITH {REPORT_CTE}
SELECT file_name, line_no, station, data, hora, tempmaxima, tempminima, temp_comp_media,
       umidade_relativa_media, velocidade_do_vento_media
FROM readings WHERE feed = 'main'"""

TEMPERATURE_FEED_READINGS_SQL = f"""WITH {REPORT_CTE}
SELECT file_name, line_no, station, data, hora, tempmaxima, tempminima, temp_comp_media
FROM readings WHERE feed = 'temperature'"""

HUMIDITY_WIND_FEED_READINGS_SQL = f"""WITH {REPORT_CTE}
SELECT file_name, line_no, station, data, hora, umidade_relativa_media, velocidade_do_vento_media
FROM readings WHERE feed = 'humidity_wind'"""

REJECTED_REPORT_LINES_SQL = f"""WITH {REPORT_CTE}
SELECT feed, file_name, line_no, text FROM classified WHERE NOT is_data"""

REPORT_FILE_SUMMARY_SQL = f"""WITH {REPORT_CTE},
files AS (
  SELECT feed, file_name, count(*) AS total_lines, count(*) FILTER (WHERE length(text) = 0) AS blank_lines
  FROM lines GROUP BY feed, file_name
),
kept AS (
  SELECT feed, file_name, count(*) FILTER (WHERE is_data) AS data_rows,
         count(*) FILTER (WHERE NOT is_data) AS rejected_rows
  FROM classified GROUP BY feed, file_name
)
SELECT f.feed, f.file_name, f.total_lines, f.blank_lines, h.header_line_no,
       CAST(coalesce(h.header_lines, 0) AS BIGINT) AS header_lines,
       CAST(coalesce(k.data_rows, 0) AS BIGINT) AS data_rows,
       CAST(coalesce(k.rejected_rows, 0) AS BIGINT) AS rejected_rows
FROM files f
LEFT JOIN headers h ON f.feed = h.feed AND f.file_name = h.file_name
LEFT JOIN kept k ON f.feed = k.feed AND f.file_name = k.file_name"""

REPORT_COLUMN_NAMES_SQL = f"""WITH {REPORT_CTE},
ex AS (SELECT feed, file_name, names[p] AS column_name, p FROM (
  SELECT feed, file_name, names, generate_subscripts(names, 1) AS p FROM named))
SELECT feed, column_name, count(DISTINCT file_name) AS files, CAST(min(p) AS INTEGER) AS first_position
FROM ex GROUP BY feed, column_name"""
