"""Find stations whose thermometers disagree with their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoload.plans.climate import CLIMATE_CTE, daily_climate
from thermoload.plans.inputs import STATION_SHEET, sheet


def temperature_bias(climate: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean difference of a station's daily temperature from the median of its municipality's others.

    One row per municipality, station and year, over the days on which another
    station of the municipality has a value; positive for a station that
    reads warm.  A station listed under several municipalities is compared in
    each of them; repeated listings count once.
    """
    daily = (
        climate.where(F.col("obs_date").isNotNull() & F.col("t_mean").isNotNull())
        .groupBy("station", "obs_date").agg(F.avg("t_mean").alias("value"))
    )
    listed = stations.where(F.col("municipality").isNotNull()).select("station", "municipality").distinct()
    day = Window.partitionBy("municipality", "obs_date")
    ranked = daily.join(listed, "station").withColumns({
        "n": F.count(F.lit(1)).over(day),
        "rank": F.row_number().over(day.orderBy("value", "station")),
    })
    # Without the station itself, every value above it moves down one rank,
    # so the median of the others lies among the three middle values.
    half = F.floor(F.col("n") / 2)
    middle = ranked.withColumns({
        f"middle_{i}": F.max(F.when(F.col("rank") == half + i, F.col("value"))).over(day) for i in range(3)
    }).where("n > 1")
    odd = F.col("n") % 2 == 1
    lower = F.when(F.col("rank") <= half, F.col("middle_1")).otherwise(F.col("middle_0"))
    upper = F.when(F.col("rank") <= half + 1, F.col("middle_2")).otherwise(F.col("middle_1"))
    median = F.when(odd, (lower + upper) / 2).otherwise(lower)
    return middle.groupBy("municipality", "station", F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.col("value") - median).alias("bias")
    )


def station_temperature_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature bias of every station against its municipality's others, per year."""
    return temperature_bias(daily_climate(spark, folder), sheet(spark, folder, STATION_SHEET))


STATION_TEMPERATURE_BIAS_SQL = f"""WITH {CLIMATE_CTE},
daily AS (
  SELECT station, obs_date, avg(t_mean) AS value FROM climate
  WHERE obs_date IS NOT NULL AND t_mean IS NOT NULL GROUP BY ALL
),
listed AS (
  SELECT DISTINCT municipality, station, obs_date, value FROM station_registry JOIN daily USING (station)
  WHERE municipality IS NOT NULL
),
differences AS (
  SELECT a.municipality, a.station, a.obs_date, a.value - median(b.value) AS difference
  FROM listed a JOIN listed b
    ON a.municipality = b.municipality AND a.obs_date = b.obs_date AND a.station <> b.station
  GROUP BY a.municipality, a.station, a.obs_date, a.value
)
SELECT municipality, station, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS days, avg(difference) AS bias
FROM differences GROUP BY ALL"""
