"""Ingest job: report feeds and station sheet to a station-day snapshot.

``build_daily_climate`` merges the two supplementary feeds, appends them to
the main feed and averages every measure per station and date text;
``build_climate_load`` adds station attributes and subsystem load.  The
ingest job writes the result as a year-partitioned snapshot that the model
job reads.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload import schemas
from thermoload.functions.parsing import truncate_to_date
from thermoload.operators import prepare as P
from thermoload.operators.daily import daily_climate_from_readings
from thermoload.operators.joins import release_cached
from thermoload.plans.inputs import SNAPSHOT_INPUTS, STATION_SHEET, SUBSYSTEM_LOAD_SHEET, all_feed_lines, sheet
from thermoload.plans.reports import REPORT_CTE, feed_readings, sql_trim
from thermoload.sources import reports as R
from thermoload.sources.store import VersionedTable, read_year_range, write_year_partitioned
from thermoload.storage import dataset_path, inputs_state

READING_KEYS = ["station", "data", "hora"]

# Municipalities of the five-city extract, as the station sheet spells them.
MAIN_CITIES = ("RIO DE JANEIRO", "SÃO PAULO", "CURITIBA", "PORTO ALEGRE", "MANAUS")


def readings(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Text readings of a feed without file provenance."""
    return feed_readings(spark, folder, feed).drop("file_name", "line_no")


def merge_supplementary(temperature: DataFrame, humidity_wind: DataFrame) -> DataFrame:
    """Full outer join of the two supplementary feeds on station, date and hour text."""
    t = temperature.select(*READING_KEYS, *R.TEMPERATURE_MEASURES)
    h = humidity_wind.select(*READING_KEYS, *R.HUMIDITY_WIND_MEASURES)
    return P.merge_feeds(t, h, READING_KEYS).select(*READING_KEYS, *R.ALL_MEASURES)


def stack_readings(main: DataFrame, supplementary: DataFrame) -> DataFrame:
    """Main-feed rows followed by merged supplementary rows, duplicates kept."""
    m = main.select(F.lit("main").alias("source"), *READING_KEYS, *R.ALL_MEASURES)
    s = supplementary.select(F.lit("supplementary").alias("source"), *READING_KEYS, *R.ALL_MEASURES)
    return P.stack_feeds(m, s)


def build_daily_climate(main: DataFrame, temperature: DataFrame, humidity_wind: DataFrame) -> DataFrame:
    """Three text feeds to the typed station-day table.

    Every reading of a station and date text is averaged: main-feed rows and
    the rows of the merged supplementary feeds, so a reading present in the
    main and a supplementary feed counts twice, and two spellings of one day
    stay two rows (the date is parsed after grouping, day first).  The
    merged feed's rows are never materialized: per-key sums and counts give
    the same means (see :mod:`thermoload.operators.daily`).
    """
    cols = ["station", *R.KEY_COLUMNS]
    tagged = P.stack_feeds(
        main.select(F.lit(R.MAIN_FEED).alias("feed"), *cols, *R.ALL_MEASURES),
        temperature.select(F.lit(R.TEMPERATURE_FEED).alias("feed"), *cols, *R.TEMPERATURE_MEASURES),
        humidity_wind.select(F.lit(R.HUMIDITY_WIND_FEED).alias("feed"), *cols, *R.HUMIDITY_WIND_MEASURES),
    )
    return daily_climate_from_readings(tagged).select(*schemas.DAILY_CLIMATE.fieldNames())


def subsystem_daily(load_sheet: DataFrame) -> DataFrame:
    """Subsystem load sheet typed: one load per subsystem and calendar day as written."""
    return load_sheet.select(
        "subsystem", truncate_to_date(F.col("obs_time")).alias("obs_date"), F.col("load_gwh").cast("double")
    )


def build_climate_load(climate: DataFrame, stations: DataFrame, subsystem_load: DataFrame) -> DataFrame:
    """Daily climate with station attributes and the subsystem's daily load."""
    with_stations = P.attach_stations(climate, stations)
    with_load = P.attach_subsystem_load(with_stations, subsystem_load)
    return with_load.select(*schemas.CLIMATE_LOAD.fieldNames())


# Jobs over an input folder -------------------------------------------------


def supplementary_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merged temperature and humidity-wind feeds, raw text kept."""
    return merge_supplementary(
        readings(spark, folder, R.TEMPERATURE_FEED), readings(spark, folder, R.HUMIDITY_WIND_FEED)
    )


def stacked_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Main feed plus merged supplementary feeds, one table of raw readings."""
    return stack_readings(readings(spark, folder, R.MAIN_FEED), supplementary_merge(spark, folder))


def daily_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Typed station-day climate from the three report feeds."""
    return build_daily_climate(
        readings(spark, folder, R.MAIN_FEED),
        readings(spark, folder, R.TEMPERATURE_FEED),
        readings(spark, folder, R.HUMIDITY_WIND_FEED),
    )


def subsystem_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """The subsystem load sheet with calendar dates."""
    return subsystem_daily(sheet(spark, folder, SUBSYSTEM_LOAD_SHEET))


def climate_load(spark: SparkSession, folder: str) -> DataFrame:
    """Station-day table (lazy, not stored): climate, stations and subsystem load."""
    return build_climate_load(
        daily_climate(spark, folder), sheet(spark, folder, STATION_SHEET), subsystem_daily_load(spark, folder)
    )


@dataclass(frozen=True)
class IngestTables:
    """Tables that the ingest job stores for one state of its input files."""

    snapshot: VersionedTable
    extract: VersionedTable
    headerless: VersionedTable


def ingest_tables(spark: SparkSession, folder: str) -> IngestTables:
    """Where the ingest job stores its tables for the input files as they are now."""
    root = dataset_path(spark, folder, f"ingest/{inputs_state(spark, folder, SNAPSHOT_INPUTS)}")
    names = ("climate_load_snapshot", "city_extract", "headerless_files")
    return IngestTables(*[VersionedTable(spark, f"{root}/{name}") for name in names])


def write_snapshot(table: VersionedTable, df: DataFrame) -> str:
    """Store the station-day table as a new version, partitioned by year."""
    return write_year_partitioned(table, df.select(*schemas.CLIMATE_LOAD.fieldNames()))


def read_snapshot(table: VersionedTable, first_year: int | None = None, last_year: int | None = None,
                  all_rows: bool = True) -> DataFrame:
    """Read the stored station-day table back with its types.

    With ``all_rows`` every row is returned, including rows whose date text
    did not parse; otherwise only non-NULL dates within the year range.
    """
    if all_rows and first_year is None and last_year is None:
        return table.read(schema=_with_year(schemas.CLIMATE_LOAD)).select(*schemas.CLIMATE_LOAD.fieldNames())
    return read_year_range(table, schemas.CLIMATE_LOAD, first_year, last_year)


def _with_year(schema):
    from pyspark.sql.types import IntegerType, StructField, StructType

    return StructType([*schema.fields, StructField("year", IntegerType(), True)])


def write_city_extract(df: DataFrame, table: VersionedTable, cities: Sequence[str] = MAIN_CITIES) -> str:
    """Store the rows of chosen municipalities as their own dataset."""
    return table.write(P.filter_members(df, "municipality", cities))


def run_ingest(spark: SparkSession, folder: str) -> IngestTables:
    """The whole ingest job: parse feeds, join sheets, store snapshot and extract.

    Files without a header line gave no rows; all of them are listed in a table of
    their own beside the snapshot.  Returns the stored tables.
    """
    tables = ingest_tables(spark, folder)
    skipped = R.files_without_header(all_feed_lines(spark, folder)).select("feed", "file_name")
    tables.headerless.write(skipped)
    write_snapshot(tables.snapshot, climate_load(spark, folder))
    write_city_extract(read_snapshot(tables.snapshot), tables.extract)
    release_cached()
    return tables


def ensure_ingest(spark: SparkSession, folder: str) -> IngestTables:
    """The stored tables of an input folder, running the ingest job unless it ran on the same files."""
    tables = ingest_tables(spark, folder)
    return tables if tables.extract.exists() else run_ingest(spark, folder)


def climate_load_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest job and return the stored station-day snapshot."""
    return read_snapshot(run_ingest(spark, folder).snapshot)


def city_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the five main cities, as stored by the ingest job."""
    return ensure_ingest(spark, folder).extract.read(schema=schemas.CLIMATE_LOAD)


def snapshot_year_slice(
    spark: SparkSession, folder: str, first_year: int | None = 2010, last_year: int | None = 2015
) -> DataFrame:
    """Stored snapshot rows of an inclusive year range, read by partition."""
    return read_snapshot(ensure_ingest(spark, folder).snapshot, first_year, last_year, all_rows=False)


def stored_snapshot(spark: SparkSession, folder: str, first_year: int | None = None) -> DataFrame:
    """The stored snapshot of a folder (written first if needed).

    With ``first_year`` only dated rows from that year on are read, and only
    their year folders are listed.
    """
    return read_snapshot(ensure_ingest(spark, folder).snapshot, first_year, None, all_rows=first_year is None)


# Plain SQL (DuckDB) stating the same results, run by the tests -----------------


_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_DAY_FIRST = r"([0-9]{1,2})[/. -]([0-9]{1,2})[/. -]([0-9]{4}|[0-9]{2})"


def sql_measure(expr: str) -> str:
    """SQL that reads a measure text as a double, NULL unless a plain number."""
    t = sql_trim(expr)
    return f"CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN CAST({t} AS DOUBLE) END"


def sql_mean(column: str) -> str:
    """SQL mean of a measure from its exact decimal sum (ten decimal places)."""
    v = f"CAST({sql_measure(column)} AS DECIMAL(27, 10))"
    return f"(CAST(sum({v}) AS DOUBLE) / count({v}))"


def sql_day_first(e: str) -> str:
    """SQL that reads day-first date text, NULL when impossible or not a date."""
    y = f"regexp_extract({e}, '^{_DAY_FIRST}$', 3)"
    year = (
        f"CASE WHEN length({y}) = 2 THEN (CASE WHEN CAST({y} AS INTEGER) <= 68 THEN 2000 ELSE 1900 END)"
        f" + CAST({y} AS INTEGER) ELSE CAST({y} AS INTEGER) END"
    )
    m = f"CAST(regexp_extract({e}, '^{_DAY_FIRST}$', 2) AS INTEGER)"
    d = f"CAST(regexp_extract({e}, '^{_DAY_FIRST}$', 1) AS INTEGER)"
    return (
        f"CASE WHEN regexp_full_match({e}, '{_DAY_FIRST}') "
        f"THEN try_cast(printf('%04d-%02d-%02d', {year}, {m}, {d}) AS DATE) "
        f"WHEN regexp_full_match({e}, '[0-9]{{8}}') THEN try_cast(printf('%04d-%02d-%02d', "
        f"CAST(substr({e}, 5, 4) AS INTEGER), CAST(substr({e}, 3, 2) AS INTEGER), "
        f"CAST(substr({e}, 1, 2) AS INTEGER)) AS DATE) END"
    )


_MEASURE_COLS = "tempmaxima, tempminima, temp_comp_media, umidade_relativa_media, velocidade_do_vento_media"

CLIMATE_CTE = f"""{REPORT_CTE},
merged AS (
  SELECT COALESCE(t.station, h.station) AS station, COALESCE(t.data, h.data) AS data,
         COALESCE(t.hora, h.hora) AS hora, t.tempmaxima, t.tempminima, t.temp_comp_media,
         h.umidade_relativa_media, h.velocidade_do_vento_media
  FROM (SELECT * FROM readings WHERE feed = 'temperature') t
  FULL OUTER JOIN (SELECT * FROM readings WHERE feed = 'humidity_wind') h
    ON t.station IS NOT DISTINCT FROM h.station AND t.data IS NOT DISTINCT FROM h.data
   AND t.hora IS NOT DISTINCT FROM h.hora
),
stacked AS (
  SELECT 'main' AS source, station, data, hora, {_MEASURE_COLS} FROM readings WHERE feed = 'main'
  UNION ALL
  SELECT 'supplementary' AS source, station, data, hora, {_MEASURE_COLS} FROM merged
),
climate AS (
  SELECT station, data AS date_text, {sql_day_first('data')} AS obs_date,
         {sql_mean('tempmaxima')} AS t_max, {sql_mean('tempminima')} AS t_min,
         {sql_mean('temp_comp_media')} AS t_mean, {sql_mean('umidade_relativa_media')} AS humidity,
         {sql_mean('velocidade_do_vento_media')} AS wind
  FROM stacked GROUP BY station, data
),
subsystem_daily AS (
  SELECT subsystem, CAST(obs_time AS DATE) AS obs_date, load_gwh FROM subsystem_load
),
snapshot AS (
  SELECT c.station, c.date_text, c.obs_date, c.t_max, c.t_min, c.t_mean, c.humidity, c.wind,
         r.municipality, r.state, r.subsystem, l.load_gwh
  FROM climate c
  LEFT JOIN station_registry r ON c.station = r.station
  LEFT JOIN subsystem_daily l
    ON c.obs_date IS NOT DISTINCT FROM l.obs_date AND r.subsystem IS NOT DISTINCT FROM l.subsystem
)"""

SUPPLEMENTARY_MERGE_SQL = f"WITH {CLIMATE_CTE} SELECT station, data, hora, {_MEASURE_COLS} FROM merged"

STACKED_READINGS_SQL = f"WITH {CLIMATE_CTE} SELECT * FROM stacked"

DAILY_CLIMATE_SQL = f"WITH {CLIMATE_CTE} SELECT * FROM climate"

SUBSYSTEM_DAILY_LOAD_SQL = f"WITH {CLIMATE_CTE} SELECT * FROM subsystem_daily"

CLIMATE_LOAD_SNAPSHOT_SQL = f"WITH {CLIMATE_CTE} SELECT * FROM snapshot"

CITY_EXTRACT_SQL = f"""WITH {CLIMATE_CTE} SELECT * FROM snapshot
WHERE municipality IN ('RIO DE JANEIRO', 'SÃO PAULO', 'CURITIBA', 'PORTO ALEGRE', 'MANAUS')"""

SNAPSHOT_YEAR_SLICE_SQL = f"""WITH {CLIMATE_CTE} SELECT * FROM snapshot
WHERE obs_date IS NOT NULL AND year(obs_date) BETWEEN 2010 AND 2015"""
