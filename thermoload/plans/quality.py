"""Data-quality audits of the report feeds and the sheets.

These jobs find what would silently change the model's numbers: junk
measure texts, repeated or overlapping readings, late lines, conflicting
station listings and load keys given more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.functions.parsing import is_number, parse_day_first, strip_blanks
from thermoload.operators.scans import prior_max
from thermoload.plans.climate import CLIMATE_CTE, daily_climate, sql_day_first, subsystem_daily_load
from thermoload.plans.inputs import STATE_LOAD_SHEET, STATION_SHEET, sheet
from thermoload.plans.reports import feed_readings, sql_trim
from thermoload.sources import reports as R

FEEDS = (R.MAIN_FEED, R.TEMPERATURE_FEED, R.HUMIDITY_WIND_FEED)


def _tagged_readings(spark: SparkSession, folder: str) -> DataFrame:
    out = None
    for feed in FEEDS:
        df = feed_readings(spark, folder, feed).withColumn("feed", F.lit(feed))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def measure_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty measure texts that are not plain numbers, counted per feed and column."""
    out = None
    for feed in FEEDS:
        measures = list(R.FEED_MEASURES[feed])
        long = feed_readings(spark, folder, feed).unpivot(
            [], measures, "column_name", "raw_value"
        ).withColumn("feed", F.lit(feed))
        out = long if out is None else out.unionByName(long)
    bad = out.where(
        F.col("raw_value").isNotNull() & (F.length(strip_blanks("raw_value")) > 0) & ~is_number("raw_value")
    )
    return bad.groupBy("feed", "column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings (station, date text, hour text) given more than once within a feed.

    ``identical`` compares the smallest and greatest tuple of raw measure
    texts, which is a partial aggregate and needs no distinct count.
    """
    rows = _tagged_readings(spark, folder)
    measures = F.struct(*[F.col(m) for m in R.ALL_MEASURES])
    grouped = rows.groupBy("feed", "station", "data", "hora").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("file_name").alias("files"),
        (F.min(measures) == F.max(measures)).alias("identical"),
    )
    return grouped.where(F.col("rows") >= 2)


def _key_counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("station", "data", "hora").agg(F.count(F.lit(1)).alias(name))


def _null_safe_keys(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    keys = ["station", "data", "hora"]
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    if how == "full":
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], r[f"__r_{k}"]))
    return joined.drop(*[f"__r_{k}" for k in keys])


def feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Readings present in the main feed and in the merged supplementary feeds.

    The merged feed's row count per key is derived from the two feeds' key
    counts (a product when both have the key), so the join that would
    multiply repeated keys is never materialized.
    """
    main = _key_counts(feed_readings(spark, folder, R.MAIN_FEED), "main_rows")
    temp = _key_counts(feed_readings(spark, folder, R.TEMPERATURE_FEED), "temperature_rows")
    hw = _key_counts(feed_readings(spark, folder, R.HUMIDITY_WIND_FEED), "humidity_wind_rows")
    supp = _null_safe_keys(temp, hw, "full")
    t, h = F.coalesce("temperature_rows", F.lit(0)), F.coalesce("humidity_wind_rows", F.lit(0))
    supp = supp.select(
        "station", "data", "hora",
        F.when((t > 0) & (h > 0), t * h).otherwise(t + h).alias("supplementary_rows"),
        t.alias("temperature_rows"), h.alias("humidity_wind_rows"),
    )
    both = _null_safe_keys(main, supp, "inner")
    return both.select(
        "station", "data", "hora", "main_rows", "supplementary_rows", "temperature_rows", "humidity_wind_rows"
    )


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines that arrive after a later-dated line of the same file."""
    rows = _tagged_readings(spark, folder).select(
        "feed", "file_name", "line_no", "station", parse_day_first(F.col("data")).alias("obs_date")
    )
    with_prior = prior_max(rows, ["feed", "file_name"], "line_no", "obs_date", output="latest_before")
    late = with_prior.where(F.col("obs_date").isNotNull() & (F.col("latest_before") > F.col("obs_date")))
    return late.select(
        "feed", "file_name", "line_no", "station", "obs_date", "latest_before",
        F.datediff("latest_before", "obs_date").alias("days_late"),
    )


def registry_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stations listed more than once in the station sheet and how many versions they have."""
    reg = sheet(spark, folder, STATION_SHEET)
    grouped = reg.groupBy("station").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.struct("municipality", "state", "subsystem")).alias("versions"),
    )
    return grouped.where(F.col("rows") >= 2)


def unmatched_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations reporting climate that the station sheet does not list."""
    climate = daily_climate(spark, folder)
    reg = sheet(spark, folder, STATION_SHEET).select("station").distinct()
    missing = climate.join(reg, "station", "left_anti")
    return missing.groupBy("station").agg(
        F.count(F.lit(1)).alias("station_days"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Span, covered days and missing measures of every station's daily series."""
    climate = daily_climate(spark, folder).where(F.col("obs_date").isNotNull())
    g = climate.groupBy("station").agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.countDistinct("obs_date").alias("days"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("t_mean").isNull(), 1)).alias("missing_t_mean"),
        F.count(F.when(F.col("humidity").isNull(), 1)).alias("missing_humidity"),
        F.count(F.when(F.col("wind").isNull(), 1)).alias("missing_wind"),
    )
    span = (F.datediff("last_date", "first_date") + 1).cast("int")
    return g.select(
        "station", "first_date", "last_date", span.alias("span_days"), "days", "rows",
        (F.col("days") / span).alias("coverage"), "missing_t_mean", "missing_humidity", "missing_wind",
    )


def parse_state_load(load_sheet: DataFrame) -> DataFrame:
    """State load sheet typed: day-first date text parsed, loads copied."""
    return load_sheet.select(
        "state",
        F.col("obs_date").alias("date_text"),
        parse_day_first(F.col("obs_date")).alias("obs_date"),
        F.col("state_mw").cast("double"),
    )


def state_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """The state load sheet with its day-first dates parsed."""
    return parse_state_load(sheet(spark, folder, STATE_LOAD_SHEET))


def load_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Subsystem-day and state-day load keys given more than once."""
    sub = subsystem_daily_load(spark, folder).select(
        F.lit("subsystem").alias("sheet"), F.col("subsystem").alias("name"), "obs_date", F.col("load_gwh").alias("load")
    )
    st = state_daily_load(spark, folder).select(
        F.lit("state").alias("sheet"), F.col("state").alias("name"), "obs_date", F.col("state_mw").alias("load")
    )
    rows = sub.unionByName(st).where(F.col("obs_date").isNotNull())
    g = rows.groupBy("sheet", "name", "obs_date").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.countDistinct("load") + F.max(F.when(F.col("load").isNull(), 1).otherwise(0))).cast("long").alias("values"),
        F.min("load").alias("min_load"),
        F.max("load").alias("max_load"),
    )
    return g.where(F.col("rows") >= 2)


def state_load_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """State-load rows that cannot serve as observations, counted by problem."""
    df = state_daily_load(spark, folder)
    mw = F.col("state_mw")
    problem = (
        F.when(F.col("obs_date").isNull(), "bad_date")
        .when(mw.isNull() | F.isnan(mw), "missing")
        .when(mw == 0, "zero")
        .when(mw < 0, "negative")
    )
    return (
        df.select("state", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
        .groupBy("state", "problem")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# Plain SQL (DuckDB) stating the same results, run by the tests -----------------


_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

MEASURE_PARSE_FAILURES_SQL = f"""WITH {CLIMATE_CTE},
long AS (
  SELECT feed, column_name, raw_value FROM (
    SELECT feed, tempmaxima, tempminima, temp_comp_media, umidade_relativa_media, velocidade_do_vento_media
    FROM readings
  ) UNPIVOT (raw_value FOR column_name IN (tempmaxima, tempminima, temp_comp_media, umidade_relativa_media,
                                           velocidade_do_vento_media))
  WHERE (feed = 'main')
     OR (feed = 'temperature' AND column_name IN ('tempmaxima', 'tempminima', 'temp_comp_media'))
     OR (feed = 'humidity_wind' AND column_name IN ('umidade_relativa_media', 'velocidade_do_vento_media'))
)
SELECT feed, column_name, raw_value, count(*) AS rows FROM long
WHERE raw_value IS NOT NULL AND length({sql_trim('raw_value')}) > 0
  AND NOT regexp_full_match({sql_trim('raw_value')}, '{_NUMBER}')
GROUP BY feed, column_name, raw_value"""

DUPLICATE_READINGS_SQL = f"""WITH {CLIMATE_CTE}
SELECT feed, station, data, hora, count(*) AS rows, count(DISTINCT file_name) AS files,
       count(DISTINCT {{'a': tempmaxima, 'b': tempminima, 'c': temp_comp_media, 'd': umidade_relativa_media,
                       'e': velocidade_do_vento_media}}) = 1 AS identical
FROM readings GROUP BY feed, station, data, hora HAVING count(*) >= 2"""

FEED_OVERLAP_SQL = f"""WITH {CLIMATE_CTE},
m AS (SELECT station, data, hora, count(*) AS main_rows FROM readings WHERE feed = 'main' GROUP BY ALL),
s AS (SELECT station, data, hora, count(*) AS supplementary_rows FROM merged GROUP BY ALL),
t AS (SELECT station, data, hora, count(*) AS temperature_rows FROM readings WHERE feed = 'temperature' GROUP BY ALL),
h AS (SELECT station, data, hora, count(*) AS humidity_wind_rows FROM readings WHERE feed = 'humidity_wind' GROUP BY ALL)
SELECT m.station, m.data, m.hora, m.main_rows, s.supplementary_rows,
       coalesce(t.temperature_rows, 0) AS temperature_rows, coalesce(h.humidity_wind_rows, 0) AS humidity_wind_rows
FROM m JOIN s ON m.station IS NOT DISTINCT FROM s.station AND m.data IS NOT DISTINCT FROM s.data
              AND m.hora IS NOT DISTINCT FROM s.hora
LEFT JOIN t ON m.station IS NOT DISTINCT FROM t.station AND m.data IS NOT DISTINCT FROM t.data
           AND m.hora IS NOT DISTINCT FROM t.hora
LEFT JOIN h ON m.station IS NOT DISTINCT FROM h.station AND m.data IS NOT DISTINCT FROM h.data
           AND m.hora IS NOT DISTINCT FROM h.hora"""

LATE_READINGS_SQL = f"""WITH {CLIMATE_CTE},
dated AS (SELECT feed, file_name, line_no, station, {sql_day_first('data')} AS obs_date FROM readings),
w AS (SELECT *, max(obs_date) OVER (PARTITION BY feed, file_name ORDER BY line_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before FROM dated)
SELECT feed, file_name, line_no, station, obs_date, latest_before,
       CAST(latest_before - obs_date AS INTEGER) AS days_late
FROM w WHERE obs_date IS NOT NULL AND latest_before > obs_date"""

REGISTRY_CONFLICTS_SQL = """SELECT station, count(*) AS rows,
  count(DISTINCT {'m': municipality, 's': state, 'b': subsystem}) AS versions
FROM station_registry GROUP BY station HAVING count(*) >= 2"""

UNMATCHED_STATIONS_SQL = f"""WITH {CLIMATE_CTE}
SELECT station, count(*) AS station_days, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM climate WHERE station NOT IN (SELECT station FROM station_registry WHERE station IS NOT NULL)
GROUP BY station"""

STATION_COVERAGE_SQL = f"""WITH {CLIMATE_CTE},
g AS (
  SELECT station, min(obs_date) AS first_date, max(obs_date) AS last_date, count(DISTINCT obs_date) AS days,
         count(*) AS rows, count(*) FILTER (WHERE t_mean IS NULL) AS missing_t_mean,
         count(*) FILTER (WHERE humidity IS NULL) AS missing_humidity,
         count(*) FILTER (WHERE wind IS NULL) AS missing_wind
  FROM climate WHERE obs_date IS NOT NULL GROUP BY station
)
SELECT station, first_date, last_date, CAST(last_date - first_date + 1 AS INTEGER) AS span_days, days, rows,
       days / (last_date - first_date + 1) AS coverage, missing_t_mean, missing_humidity, missing_wind
FROM g"""

STATE_DAILY_LOAD_CTE = f"""state_daily AS (
  SELECT state, obs_date AS date_text, {sql_day_first('obs_date')} AS obs_date, state_mw FROM state_load
)"""

STATE_DAILY_LOAD_SQL = f"WITH {STATE_DAILY_LOAD_CTE} SELECT * FROM state_daily"

LOAD_KEY_CONFLICTS_SQL = f"""WITH {STATE_DAILY_LOAD_CTE},
rows_ AS (
  SELECT 'subsystem' AS sheet, subsystem AS name, CAST(obs_time AS DATE) AS obs_date, load_gwh AS load
  FROM subsystem_load
  UNION ALL SELECT 'state', state, obs_date, state_mw FROM state_daily
)
SELECT sheet, name, obs_date, count(*) AS rows,
       count(DISTINCT load) + max(CASE WHEN load IS NULL THEN 1 ELSE 0 END) AS values,
       min(load) AS min_load, max(load) AS max_load
FROM rows_ WHERE obs_date IS NOT NULL GROUP BY sheet, name, obs_date HAVING count(*) >= 2"""

STATE_LOAD_ANOMALIES_SQL = f"""WITH {STATE_DAILY_LOAD_CTE},
p AS (
  SELECT state, CASE WHEN obs_date IS NULL THEN 'bad_date'
                     WHEN state_mw IS NULL OR isnan(state_mw) THEN 'missing'
                     WHEN state_mw = 0 THEN 'zero' WHEN state_mw < 0 THEN 'negative' END AS problem
  FROM state_daily
)
SELECT state, problem, count(*) AS rows FROM p WHERE problem IS NOT NULL GROUP BY state, problem"""
