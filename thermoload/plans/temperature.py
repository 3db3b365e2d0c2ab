"""Whole temperature series: gaps filled from other stations, and spells of hot days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoload.plans.climate import CLIMATE_CTE, daily_climate, stored_snapshot
from thermoload.plans.inputs import STATION_SHEET, sheet
from thermoload.plans.model import MILD_BAND, effect_cte, stored_effect
from thermoload.storage import work_root

FIRST_DISPLAY_YEAR = 2010


def fill_temperature_series(climate: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per station and calendar day from its first to its last observed temperature.

    A gap takes the mean of the station's neighbours on that day plus the
    station's usual offset from them: the mean difference over all days that
    have both.  Neighbours are the other stations listed in a state the
    station is listed in.  ``source`` tells where a value comes from:
    ``observed``, ``neighbours`` or ``none``.

    Neighbours are never paired.  Stations with the same states form a group;
    daily sums per group are added up for the groups that share a state, and a
    station's own value is taken off again.
    """
    work_root(climate.sparkSession)
    daily = (
        climate.where(F.col("obs_date").isNotNull() & F.col("t_mean").isNotNull())
        .groupBy("station", "obs_date").agg(F.avg("t_mean").alias("value")).checkpoint()
    )
    listed = stations.where(F.col("state").isNotNull()).groupBy("station").agg(F.array_sort(F.collect_set("state")).alias("states"))
    sums = (
        daily.join(listed, "station").withColumnRenamed("states", "other")
        .groupBy("other", "obs_date").agg(F.sum("value").alias("sum"), F.count("*").alias("n"))
    )
    by_state = listed.select("states").distinct().select("states", F.explode("states").alias("state"))
    related = by_state.join(by_state.withColumnRenamed("states", "other"), "state").select("states", "other").distinct()
    near = related.join(sums, "other").groupBy("states", "obs_date").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n"))

    span = daily.groupBy("station").agg(F.min("obs_date").alias("first"), F.max("obs_date").alias("last"))
    days = span.select("station", F.explode(F.sequence("first", "last")).alias("obs_date"))
    rows = days.join(daily, ["station", "obs_date"], "left").join(listed, "station", "left")
    others = F.col("n") - F.col("value").isNotNull().cast("int")
    neighbours = F.when(others > 0, (F.col("sum") - F.coalesce("value", F.lit(0.0))) / others)
    rows = rows.join(near, ["states", "obs_date"], "left").withColumn("neighbours", neighbours)
    offset = F.avg(F.col("value") - F.col("neighbours")).over(Window.partitionBy("station"))
    estimate = F.col("neighbours") + offset
    return rows.withColumn("estimate", estimate).select(
        "station", "obs_date", F.coalesce("value", "estimate").alias("t_filled"),
        F.when(F.col("value").isNotNull(), "observed").when(F.col("estimate").isNotNull(), "neighbours")
        .otherwise("none").alias("source"),
    )


def hot_spell_days(climate: DataFrame, threshold: float = MILD_BAND[1]) -> DataFrame:
    """Hot station-days with their day of the spell: 1 on the first hot day, 2 on the next calendar day and so on.

    A station-day is hot from ``threshold`` on.  Days are distinct per
    station, so a station's window holds no more rows than the calendar has days.
    """
    mean = F.round(F.avg("t_mean"), 6)
    hot = climate.where(F.col("obs_date").isNotNull()).groupBy("station", "obs_date").agg(mean.alias("mean")).where(F.col("mean") >= threshold)
    # Along a spell, date and row number rise together, so their difference names the spell.
    number = F.row_number().over(Window.partitionBy("station").orderBy("obs_date"))
    spells = hot.withColumn("spell", F.date_sub("obs_date", number))
    first = F.min("obs_date").over(Window.partitionBy("station", "spell"))
    return spells.select("station", "obs_date", (F.date_diff("obs_date", first) + 1).alias("spell_day"))


def spell_response(effect: DataFrame, spells: DataFrame) -> DataFrame:
    """Mean state-load deviation and temperature per state and day of a hot spell."""
    days = effect.where(F.col("state_deviation").isNotNull()).join(spells, ["station", "obs_date"])
    return days.groupBy("state", "spell_day").agg(
        F.count("*").alias("rows"), F.avg("state_deviation").alias("mean_state_deviation"), F.avg("t_mean").alias("mean_t_mean")
    )


def filled_temperature_series(spark: SparkSession, folder: str) -> DataFrame:
    """Complete daily temperature series of every reporting station."""
    return fill_temperature_series(daily_climate(spark, folder), sheet(spark, folder, STATION_SHEET))


def hot_spell_load_response(spark: SparkSession, folder: str, first_year: int = FIRST_DISPLAY_YEAR) -> DataFrame:
    """Whether load keeps rising as heat persists: load deviation by day of a hot spell, per state."""
    effect = stored_effect(spark, folder, None, first_year)
    # The snapshot repeats a station's days where the sheets repeat its keys.
    climate = stored_snapshot(spark, folder).select("station", "date_text", "obs_date", "t_mean").distinct()
    return spell_response(effect, hot_spell_days(climate))


# Plain SQL (DuckDB) stating the same results, run by the tests -----------------

FILLED_TEMPERATURE_SERIES_SQL = f"""WITH {CLIMATE_CTE},
daily AS (
  SELECT station, obs_date, avg(t_mean) AS value FROM climate
  WHERE obs_date IS NOT NULL AND t_mean IS NOT NULL GROUP BY ALL
),
pairs AS (
  SELECT DISTINCT a.station, b.station AS other
  FROM station_registry a JOIN station_registry b ON a.state = b.state AND a.station <> b.station
),
near AS (
  SELECT p.station, d.obs_date, avg(d.value) AS neighbours FROM pairs p JOIN daily d ON d.station = p.other GROUP BY ALL
),
offsets AS (
  SELECT station, avg(value - neighbours) AS shift FROM daily JOIN near USING (station, obs_date) GROUP BY station
),
days AS (
  SELECT station, CAST(unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY)) AS DATE) AS obs_date
  FROM daily GROUP BY station
)
SELECT station, obs_date, coalesce(value, neighbours + shift) AS t_filled,
       CASE WHEN value IS NOT NULL THEN 'observed' WHEN neighbours + shift IS NOT NULL THEN 'neighbours' ELSE 'none' END AS source
FROM days LEFT JOIN daily USING (station, obs_date) LEFT JOIN near USING (station, obs_date) LEFT JOIN offsets USING (station)"""

HOT_SPELL_LOAD_RESPONSE_SQL = f"""WITH {effect_cte(None)},
hot AS (
  SELECT station, obs_date FROM climate WHERE obs_date IS NOT NULL GROUP BY ALL HAVING round(avg(t_mean), 6) >= 25
),
runs AS (
  SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station ORDER BY obs_date) AS INTEGER) AS run FROM hot
),
spells AS (
  SELECT station, obs_date, CAST(row_number() OVER (PARTITION BY station, run ORDER BY obs_date) AS INTEGER) AS spell_day
  FROM runs
)
SELECT state, spell_day, count(*) AS rows, avg(state_deviation) AS mean_state_deviation, avg(t_mean) AS mean_t_mean
FROM effect JOIN spells USING (station, obs_date)
WHERE year(obs_date) >= 2010 AND state_deviation IS NOT NULL GROUP BY ALL"""
