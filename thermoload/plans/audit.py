"""Audits across tables: load sheets that disagree, and report files the ingest cannot read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.functions.arithmetic import nan_to_null
from thermoload.plans.climate import CLIMATE_CTE, readings, subsystem_daily_load
from thermoload.plans.inputs import STATION_SHEET, all_feed_lines, sheet
from thermoload.plans.quality import STATE_DAILY_LOAD_CTE, state_daily_load
from thermoload.plans.reports import sql_trim
from thermoload.sources import reports as R
from thermoload.storage import dataset_path

# A day's mean MW times this is its energy in GWh.
GWH_PER_MW = 24 / 1000


def balance_loads(subsystem_load: DataFrame, state_load: DataFrame, stations: DataFrame) -> DataFrame:
    """Energy of each subsystem and day beside the sum over its states.

    The station sheet tells which states belong to a subsystem; a state may
    belong to several.  Repeated keys of the load sheets count with their mean.
    ``missing_states`` tells how many states the sum lacks.
    """
    days = subsystem_load.groupBy("subsystem", "obs_date").agg(F.avg(nan_to_null(F.col("load_gwh"))).alias("load_gwh"))
    members = stations.where("subsystem is not null and state is not null").select("subsystem", "state").distinct()
    sizes = members.groupBy("subsystem").agg(F.count("*").alias("states"))
    mean = F.avg(nan_to_null(F.col("state_mw"))).alias("mw")
    by_state = state_load.groupBy("state", "obs_date").agg(mean).where("mw is not null and obs_date is not null")
    sums = by_state.join(members, "state").groupBy("subsystem", "obs_date").agg(
        (F.sum("mw") * GWH_PER_MW).alias("state_gwh"), F.count("*").alias("found")
    )
    states = F.coalesce("states", F.lit(0).cast("long"))
    return days.join(sizes, "subsystem", "left").join(sums, ["subsystem", "obs_date"], "left").select(
        "subsystem", "obs_date", "load_gwh", "state_gwh", states.alias("states"),
        (states - F.coalesce("found", F.lit(0))).alias("missing_states"),
        F.try_divide("state_gwh", "load_gwh").alias("ratio"),
    )


def trace_skipped_files(lines: DataFrame, readings_found: DataFrame) -> DataFrame:
    """Files without a header and what is lost with them.

    ``lines`` holds the report lines of all feeds, ``readings_found`` the
    ``station`` and ``data`` of all readings that other files gave.  A
    station-day that another file reports too is not lost.
    """
    files = R.files_without_header(lines)
    keys = ["feed", "file_name"]
    pieces = F.split("text", R.SEPARATOR, -1)
    text = R.report_lines(lines).join(files, keys, "left_semi").select(*keys, pieces.alias("pieces"))
    is_data = F.coalesce(R.station_field_ok(F.col("pieces")), F.lit(False))
    counts = text.groupBy(*keys).agg(F.count("*").alias("lines"), F.count_if(is_data).alias("data_lines"))
    days = text.where(is_data).select(
        *keys, R.strip_blanks(F.get("pieces", 0)).try_cast("long").alias("station"), F.get("pieces", 1).alias("data")
    ).where("data is not null").distinct()
    lost = days.join(readings_found.distinct(), ["station", "data"], "left_anti").groupBy(*keys).agg(F.count("*").alias("lost_days"))
    none = F.lit(0).cast("long")
    return files.join(counts, keys, "left").join(lost, keys, "left").select(
        *keys, *[F.coalesce(c, none).alias(c) for c in ("lines", "data_lines", "lost_days")]
    )


def subsystem_state_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a subsystem's energy and its states' loads can be held against each other."""
    return balance_loads(subsystem_daily_load(spark, folder), state_daily_load(spark, folder), sheet(spark, folder, STATION_SHEET))


def headerless_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the list of report files that the ingest skips for want of a header."""
    found = None
    for feed in R.FEED_TABLES:
        keys = readings(spark, folder, feed).select("station", "data")
        found = keys if found is None else found.union(keys)
    path = dataset_path(spark, folder, f"headerless_files/{uuid.uuid4().hex}")
    trace_skipped_files(all_feed_lines(spark, folder), found).write.parquet(path)
    return spark.read.parquet(path)


SUBSYSTEM_STATE_BALANCE_SQL = f"""WITH {STATE_DAILY_LOAD_CTE},
days AS (
  SELECT subsystem, CAST(obs_time AS DATE) AS obs_date, avg(load_gwh) AS load_gwh FROM subsystem_load GROUP BY ALL
),
members AS (SELECT DISTINCT subsystem, state FROM station_registry WHERE subsystem IS NOT NULL AND state IS NOT NULL),
mw AS (SELECT state, obs_date, avg(state_mw) AS mw FROM state_daily GROUP BY ALL)
SELECT d.subsystem, d.obs_date, any_value(d.load_gwh) AS load_gwh, sum(mw) * 24 / 1000 AS state_gwh,
       count(m.state) AS states, count(m.state) - count(mw) AS missing_states,
       CASE WHEN any_value(d.load_gwh) <> 0 THEN sum(mw) * 24 / 1000 / any_value(d.load_gwh) END AS ratio
FROM days d LEFT JOIN members m ON d.subsystem = m.subsystem LEFT JOIN mw ON mw.state = m.state AND mw.obs_date = d.obs_date
GROUP BY d.subsystem, d.obs_date"""

HEADERLESS_REPORT_FILES_SQL = f"""WITH {CLIMATE_CTE},
skipped AS (
  SELECT DISTINCT feed, file_name FROM raw r
  WHERE NOT EXISTS (SELECT 1 FROM headers h WHERE h.feed = r.feed AND h.file_name = r.file_name)
),
split AS (
  SELECT s.feed, s.file_name, n.text, string_split(n.text, ';') AS pieces,
         coalesce(regexp_full_match({sql_trim("string_split(n.text, ';')[1]")}, '[+-]?[0-9]+'), FALSE) AS is_data
  FROM skipped s LEFT JOIN nonblank n ON n.feed = s.feed AND n.file_name = s.file_name
),
days AS (
  SELECT DISTINCT feed, file_name, CAST({sql_trim('pieces[1]')} AS BIGINT) AS station, pieces[2] AS date_text
  FROM split WHERE is_data AND len(pieces) > 1
),
lost AS (
  SELECT feed, file_name, count(*) AS lost_days FROM days d
  WHERE NOT EXISTS (SELECT 1 FROM climate c WHERE c.station = d.station AND c.date_text = d.date_text) GROUP BY ALL
)
SELECT feed, file_name, count(text) AS lines, count(*) FILTER (WHERE is_data) AS data_lines,
       coalesce(any_value(lost_days), 0) AS lost_days
FROM split LEFT JOIN lost USING (feed, file_name) GROUP BY feed, file_name"""
