"""Views over the model and the snapshot: chart tables and summaries.

The chart tables (load against baseline, deviation against temperature and
against smoothed temperature, the temperature trace) read the stored
temperature-effect table; display years are applied after the means, as a
filter on the table's year partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoload.functions.calendar import label_season
from thermoload.operators.prepare import list_municipalities
from thermoload.operators.ranking import top_k_per_group
from thermoload.operators.smoothing import month_chunk
from thermoload.plans.climate import daily_climate, stored_snapshot
from thermoload.plans.model import DEFAULT_MUNICIPALITY, MILD_BAND, effect_cte, stored_effect, working_days
from thermoload.plans.quality import state_daily_load

FIRST_DISPLAY_YEAR = 2010
TRACE_YEAR = 2016
# Midpoint of the temperature colour scale of the load chart, in °C.
TEMPERATURE_MIDPOINT = 23.0
# Relative accuracy parameter of the approximate percentiles (rank error <= n / accuracy).
PERCENTILE_ACCURACY = 10_000
# log2 of the number of HLL sketch buckets (relative error about 0.8%).
HLL_LG_K = 14


def _non_negative(c: str) -> F.Column:
    return F.when(~(F.col(c) < 0), F.col(c))


# Chart tables --------------------------------------------------------------


def load_vs_baseline(spark: SparkSession, folder: str, municipality: str | None = DEFAULT_MUNICIPALITY,
                     first_year: int = FIRST_DISPLAY_YEAR) -> DataFrame:
    """State load, its baseline and temperature per station-day from ``first_year``."""
    eff = stored_effect(spark, folder, municipality, first_year=first_year)
    return eff.select(
        "station", "municipality", "date_text", "obs_date",
        _non_negative("state_mw").alias("state_mw"), _non_negative("state_baseline").alias("state_baseline"),
        "t_mean", (F.col("t_mean") - F.lit(TEMPERATURE_MIDPOINT)).alias("temp_offset"),
    )


def deviation_points(eff: DataFrame, x: str) -> DataFrame:
    """Points (x, state_deviation) with season labels, both non-NULL."""
    pts = eff.where(F.col(x).isNotNull() & F.col("state_deviation").isNotNull())
    return pts.select(
        "station", "obs_date", F.col(x).alias("x"), F.col("state_deviation").alias("y"),
        label_season("obs_date").alias("season"),
    )


def deviation_vs_temperature(spark: SparkSession, folder: str, municipality: str | None = DEFAULT_MUNICIPALITY,
                             first_year: int = FIRST_DISPLAY_YEAR) -> DataFrame:
    """Points of state-load deviation against daily mean temperature."""
    return deviation_points(stored_effect(spark, folder, municipality, first_year=first_year), "t_mean")


def deviation_vs_persistence(spark: SparkSession, folder: str, municipality: str | None = DEFAULT_MUNICIPALITY,
                             first_year: int = FIRST_DISPLAY_YEAR) -> DataFrame:
    """Points of state-load deviation against smoothed temperature."""
    return deviation_points(stored_effect(spark, folder, municipality, first_year=first_year), "t_ewma")


def temperature_trace(spark: SparkSession, folder: str, municipality: str | None = DEFAULT_MUNICIPALITY,
                      year: int = TRACE_YEAR) -> DataFrame:
    """Raw and smoothed daily temperature for one year, per station."""
    eff = stored_effect(spark, folder, municipality, first_year=year, last_year=year)
    return eff.select("station", "obs_date", "t_mean", "t_ewma")


def municipality_list(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted municipalities that have modelled working days."""
    return list_municipalities(working_days(spark, folder, None))


# Summaries of the model -----------------------------------------------------


def seasonal_deviation_summary(spark: SparkSession, folder: str, first_year: int = FIRST_DISPLAY_YEAR) -> DataFrame:
    """Mean state-load deviation and temperature per municipality, year and season."""
    eff = stored_effect(spark, folder, None, first_year=first_year)
    return eff.groupBy(
        "municipality", F.year("obs_date").alias("year"), label_season("obs_date").alias("season")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("state_deviation").alias("mean_state_deviation"),
        F.avg("t_mean").alias("mean_t_mean"),
    )


def temperature_band_deviation(spark: SparkSession, folder: str, first_year: int = FIRST_DISPLAY_YEAR) -> DataFrame:
    """Mean deviations per municipality and one-degree temperature band."""
    eff = stored_effect(spark, folder, None, first_year=first_year).where(F.col("t_mean").isNotNull())
    return eff.groupBy("municipality", F.floor("t_mean").cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("deviation").alias("mean_deviation"),
        F.avg("state_deviation").alias("mean_state_deviation"),
    )


def temperature_load_correlation(spark: SparkSession, folder: str, first_year: int = FIRST_DISPLAY_YEAR) -> DataFrame:
    """Pearson correlation of temperature and state-load deviation per municipality and year."""
    eff = stored_effect(spark, folder, None, first_year=first_year)
    pts = eff.where(F.col("t_mean").isNotNull() & F.col("state_deviation").isNotNull())
    g = pts.groupBy("municipality", F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("t_mean", "state_deviation").alias("r"),
        F.var_pop("t_mean").alias("vx"),
        F.var_pop("state_deviation").alias("vy"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return g.select("municipality", "year", "n", F.when(ok, F.col("r")).alias("correlation"))


def cooling_heating_slopes(spark: SparkSession, folder: str, first_year: int = FIRST_DISPLAY_YEAR) -> DataFrame:
    """Sensitivity of state load to heat and to cold, per municipality and year.

    Least-squares slopes of state-load deviation on daily mean temperature
    over hot working days (t_mean >= 25) and over cold ones (t_mean <= 20),
    the two sides of the mild band.  A slope is NULL with fewer than two
    points or no spread in temperature.  Slopes come from grouped moments, so
    no group is gathered.
    """
    eff = stored_effect(spark, folder, None, first_year=first_year)
    pts = eff.where(F.col("t_mean").isNotNull() & F.col("state_deviation").isNotNull())
    hot = F.col("t_mean") >= MILD_BAND[1]
    cold = F.col("t_mean") <= MILD_BAND[0]

    def side(cond, name):
        x, y = F.when(cond, F.col("t_mean")), F.when(cond, F.col("state_deviation"))
        return [
            F.count(x).alias(f"{name}_n"),
            F.regr_slope(y, x).alias(f"{name}_slope"),
            F.var_pop(x).alias(f"{name}_vx"),
        ]

    g = pts.groupBy("municipality", F.year("obs_date").alias("year")).agg(*side(hot, "hot"), *side(cold, "cold"))

    def slope(name: str) -> F.Column:
        ok = (F.col(f"{name}_n") >= 2) & (F.col(f"{name}_vx") > 0)
        return F.when(ok, F.col(f"{name}_slope")).alias(f"{name}_slope")

    return g.select("municipality", "year", "hot_n", slope("hot"), "cold_n", slope("cold"))


def effect_yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and year: rows, mild rows and mean deviations and temperature."""
    eff = stored_effect(spark, folder, None)
    return eff.groupBy("station", F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("mild_load").alias("mild_rows"),
        F.avg("deviation").alias("mean_deviation"),
        F.avg("state_deviation").alias("mean_state_deviation"),
        F.avg("t_mean").alias("mean_t_mean"),
    )


def hot_day_excess_load(spark: SparkSession, folder: str) -> DataFrame:
    """State load above the mild-weather baseline on hot working days, per state and year."""
    eff = stored_effect(spark, folder, None).where(F.col("t_mean") >= MILD_BAND[1])
    return eff.groupBy("state", F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("hot_rows"),
        F.sum(F.col("state_mw") - F.col("state_baseline")).alias("excess_mw"),
        F.avg("state_deviation").alias("mean_state_deviation"),
    )


def approx_deviation_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of state-load deviation per state."""
    eff = stored_effect(spark, folder, None).where(F.col("state_deviation").isNotNull())
    g = eff.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("state_deviation", [0.05, 0.5, 0.95], PERCENTILE_ACCURACY).alias("p"),
    )
    return g.select("state", "n", F.col("p")[0].alias("p05"), F.col("p")[1].alias("p50"), F.col("p")[2].alias("p95"))


# Summaries of the snapshot --------------------------------------------------


def _dated_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return stored_snapshot(spark, folder).where(F.col("obs_date").isNotNull())


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of daily mean temperature per municipality."""
    snap = stored_snapshot(spark, folder).where(F.col("t_mean").isNotNull())
    qs = [i / 10 for i in range(1, 10)]
    g = snap.groupBy("municipality").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("t_mean", qs, PERCENTILE_ACCURACY).alias("v")
    )
    ex = g.select("municipality", "n", F.posexplode("v").alias("i", "value"))
    return ex.select("municipality", ((F.col("i") + 1) / F.lit(10.0)).alias("q"), "n", "value")


def approx_station_days_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct station-days and stations per state and year (HLL sketches).

    Sketches merge across tasks, so no distinct set is gathered anywhere;
    small counts are exact because the sketch keeps a list of hashes until
    it fills.
    """
    snap = _dated_snapshot(spark, folder)
    pair = F.concat_ws("|", F.col("station").cast("string"), F.col("obs_date").cast("string"))
    g = snap.groupBy("state", F.year("obs_date").alias("year")).agg(
        F.hll_sketch_agg(pair, HLL_LG_K).alias("sd"),
        F.hll_sketch_agg(F.col("station"), HLL_LG_K).alias("st"),
    )
    return g.select(
        "state", "year",
        F.hll_sketch_estimate("sd").cast("long").alias("station_days"),
        F.hll_sketch_estimate("st").cast("long").alias("stations"),
    )


def mild_day_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and year: mild, hot, cold and temperature-less station-days."""
    snap = _dated_snapshot(spark, folder)
    t = F.col("t_mean")
    return snap.groupBy("station", F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when((t > MILD_BAND[0]) & (t < MILD_BAND[1]), 1)).alias("mild_days"),
        F.count(F.when(t >= MILD_BAND[1], 1)).alias("hot_days"),
        F.count(F.when(t <= MILD_BAND[0], 1)).alias("cold_days"),
        F.count(F.when(t.isNull(), 1)).alias("no_temp_days"),
    )


def monthly_climate_normals(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily measures per state, municipality and calendar month over all years."""
    snap = _dated_snapshot(spark, folder)
    return snap.groupBy("state", "municipality", F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("station_days"),
        F.countDistinct("station").alias("stations"),
        *[F.avg(m).alias(m) for m in ("t_max", "t_min", "t_mean", "humidity", "wind")],
    )


def extreme_temperature_days(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Top ``k`` hottest station-days by daily maximum per state and year."""
    snap = _dated_snapshot(spark, folder).where(F.col("t_max").isNotNull())
    tuples = snap.select("state", "station", "obs_date", "date_text", "t_max").distinct()
    tuples = tuples.withColumn("year", F.year("obs_date"))
    order = [F.col("t_max").desc(), F.col("station").asc(), F.col("obs_date").asc(), F.col("date_text").asc()]
    top = top_k_per_group(tuples, ["state", "year"], order, k)
    return top.select("state", "year", "rank", "station", "obs_date", "date_text", "t_max")


def state_daily_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and day: stations, mean station temperature and the state's load."""
    snap = _dated_snapshot(spark, folder).where(F.col("t_mean").isNotNull())
    temp = snap.groupBy("state", "obs_date").agg(
        F.countDistinct("station").alias("stations"), F.avg("t_mean").alias("t_mean")
    )
    load = state_daily_load(spark, folder).where(F.col("obs_date").isNotNull()).groupBy("state", "obs_date").agg(
        F.avg("state_mw").alias("state_mw"), F.count(F.lit(1)).alias("load_rows")
    )
    load = load.withColumnRenamed("state", "l_state").withColumnRenamed("obs_date", "l_date")
    joined = temp.join(
        load, temp["state"].eqNullSafe(load["l_state"]) & (temp["obs_date"] == load["l_date"]), "left"
    )
    return joined.select(
        "state", "obs_date", "stations", "t_mean", "state_mw", F.coalesce("load_rows", F.lit(0)).alias("load_rows")
    )


def station_series_gaps(spark: SparkSession, folder: str, min_days: int = 7) -> DataFrame:
    """Runs of at least ``min_days`` missing calendar days inside each station's series.

    A gap lies either between consecutive dates of one calendar month or
    between the last date of a month with data and the first date of the
    next such month; the two cases are found separately, so no station is
    sorted as a whole.
    """
    dates = daily_climate(spark, folder).where(F.col("obs_date").isNotNull()).select("station", "obs_date").distinct()
    dates = dates.withColumn("chunk", month_chunk("obs_date"))
    w_in = Window.partitionBy("station", "chunk").orderBy("obs_date")
    inner = dates.select("station", F.col("obs_date").alias("before"), F.lead("obs_date").over(w_in).alias("after"))
    ends = dates.groupBy("station", "chunk").agg(F.min("obs_date").alias("first"), F.max("obs_date").alias("last"))
    w_ch = Window.partitionBy("station").orderBy("chunk")
    across = ends.select("station", F.col("last").alias("before"), F.lead("first").over(w_ch).alias("after"))
    pairs = inner.unionByName(across).where(F.col("after").isNotNull())
    gaps = pairs.select(
        "station", F.date_add("before", 1).alias("gap_start"), F.date_sub("after", 1).alias("gap_end"),
        (F.datediff("after", "before") - 1).cast("int").alias("gap_days"),
    )
    return gaps.where(F.col("gap_days") >= min_days)


# Plain SQL (DuckDB) stating the same results, run by the tests -----------------


_SEASON = (
    "CASE WHEN month(obs_date) IN (1, 2, 3) THEN 'Verão' WHEN month(obs_date) IN (6, 8, 9) THEN 'Inverno' "
    "ELSE 'Outono/Primavera' END"
)

LOAD_VS_BASELINE_SQL = f"""WITH {effect_cte()}
SELECT station, municipality, date_text, obs_date,
       CASE WHEN state_mw < 0 THEN NULL ELSE state_mw END AS state_mw,
       CASE WHEN state_baseline < 0 THEN NULL ELSE state_baseline END AS state_baseline,
       t_mean, t_mean - 23 AS temp_offset
FROM effect WHERE year(obs_date) >= 2010"""

DEVIATION_VS_TEMPERATURE_SQL = f"""WITH {effect_cte()}
SELECT station, obs_date, t_mean AS x, state_deviation AS y, {_SEASON} AS season
FROM effect WHERE year(obs_date) >= 2010 AND t_mean IS NOT NULL AND state_deviation IS NOT NULL"""

DEVIATION_VS_PERSISTENCE_SQL = f"""WITH {effect_cte()}
SELECT station, obs_date, t_ewma AS x, state_deviation AS y, {_SEASON} AS season
FROM effect WHERE year(obs_date) >= 2010 AND t_ewma IS NOT NULL AND state_deviation IS NOT NULL"""

TEMPERATURE_TRACE_SQL = f"""WITH {effect_cte()}
SELECT station, obs_date, t_mean, t_ewma FROM effect WHERE year(obs_date) = 2016"""

MUNICIPALITY_LIST_SQL = f"""WITH {effect_cte(None)},
names AS (SELECT DISTINCT municipality FROM working WHERE municipality IS NOT NULL)
SELECT row_number() OVER (ORDER BY municipality) AS position, municipality FROM names"""

SEASONAL_DEVIATION_SUMMARY_SQL = f"""WITH {effect_cte(None)}
SELECT municipality, CAST(year(obs_date) AS INTEGER) AS year, {_SEASON} AS season, count(*) AS rows,
       avg(state_deviation) AS mean_state_deviation, avg(t_mean) AS mean_t_mean
FROM effect WHERE year(obs_date) >= 2010 GROUP BY ALL"""

TEMPERATURE_BAND_DEVIATION_SQL = f"""WITH {effect_cte(None)}
SELECT municipality, CAST(floor(t_mean) AS INTEGER) AS band, count(*) AS rows,
       avg(deviation) AS mean_deviation, avg(state_deviation) AS mean_state_deviation
FROM effect WHERE year(obs_date) >= 2010 AND t_mean IS NOT NULL GROUP BY ALL"""

TEMPERATURE_LOAD_CORRELATION_SQL = f"""WITH {effect_cte(None)}
SELECT municipality, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(t_mean) > 0 AND var_pop(state_deviation) > 0
            THEN corr(t_mean, state_deviation) END AS correlation
FROM effect WHERE year(obs_date) >= 2010 AND t_mean IS NOT NULL AND state_deviation IS NOT NULL
GROUP BY ALL"""

COOLING_HEATING_SLOPES_SQL = f"""WITH {effect_cte(None)},
p AS (SELECT * FROM effect WHERE year(obs_date) >= 2010 AND t_mean IS NOT NULL AND state_deviation IS NOT NULL)
SELECT municipality, CAST(year(obs_date) AS INTEGER) AS year,
       count(*) FILTER (WHERE t_mean >= 25) AS hot_n,
       CASE WHEN count(*) FILTER (WHERE t_mean >= 25) >= 2 AND var_pop(t_mean) FILTER (WHERE t_mean >= 25) > 0
            THEN regr_slope(state_deviation, t_mean) FILTER (WHERE t_mean >= 25) END AS hot_slope,
       count(*) FILTER (WHERE t_mean <= 20) AS cold_n,
       CASE WHEN count(*) FILTER (WHERE t_mean <= 20) >= 2 AND var_pop(t_mean) FILTER (WHERE t_mean <= 20) > 0
            THEN regr_slope(state_deviation, t_mean) FILTER (WHERE t_mean <= 20) END AS cold_slope
FROM p GROUP BY ALL"""

EFFECT_YEARLY_SUMMARY_SQL = f"""WITH {effect_cte(None)}
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS rows, count(mild_load) AS mild_rows,
       avg(deviation) AS mean_deviation, avg(state_deviation) AS mean_state_deviation, avg(t_mean) AS mean_t_mean
FROM effect GROUP BY ALL"""

HOT_DAY_EXCESS_LOAD_SQL = f"""WITH {effect_cte(None)}
SELECT state, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS hot_rows,
       sum(state_mw - state_baseline) AS excess_mw, avg(state_deviation) AS mean_state_deviation
FROM effect WHERE t_mean >= 25 GROUP BY ALL"""

_DATED = "snapshot WHERE obs_date IS NOT NULL"

MILD_DAY_SHARE_SQL = f"""WITH {effect_cte(None)}
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS days,
       count(*) FILTER (WHERE t_mean > 20 AND t_mean < 25) AS mild_days,
       count(*) FILTER (WHERE t_mean >= 25) AS hot_days, count(*) FILTER (WHERE t_mean <= 20) AS cold_days,
       count(*) FILTER (WHERE t_mean IS NULL) AS no_temp_days
FROM {_DATED} GROUP BY ALL"""

MONTHLY_CLIMATE_NORMALS_SQL = f"""WITH {effect_cte(None)}
SELECT state, municipality, CAST(month(obs_date) AS INTEGER) AS month, count(*) AS station_days,
       count(DISTINCT station) AS stations, avg(t_max) AS t_max, avg(t_min) AS t_min, avg(t_mean) AS t_mean,
       avg(humidity) AS humidity, avg(wind) AS wind
FROM {_DATED} GROUP BY ALL"""

EXTREME_TEMPERATURE_DAYS_SQL = f"""WITH {effect_cte(None)},
t AS (SELECT DISTINCT state, station, obs_date, date_text, t_max FROM {_DATED} AND t_max IS NOT NULL),
r AS (SELECT *, CAST(year(obs_date) AS INTEGER) AS year,
             row_number() OVER (PARTITION BY state, year(obs_date)
                                ORDER BY t_max DESC, station, obs_date, date_text) AS rank FROM t)
SELECT state, year, CAST(rank AS INTEGER) AS rank, station, obs_date, date_text, t_max FROM r WHERE rank <= 3"""

STATE_DAILY_TEMPERATURE_SQL = f"""WITH {effect_cte(None)},
temp AS (SELECT state, obs_date, count(DISTINCT station) AS stations, avg(t_mean) AS t_mean
         FROM {_DATED} AND t_mean IS NOT NULL GROUP BY ALL),
load AS (SELECT state, obs_date, avg(state_mw) AS state_mw, count(*) AS load_rows
         FROM state_daily WHERE obs_date IS NOT NULL GROUP BY ALL)
SELECT t.state, t.obs_date, t.stations, t.t_mean, l.state_mw, coalesce(l.load_rows, 0) AS load_rows
FROM temp t LEFT JOIN load l ON t.state IS NOT DISTINCT FROM l.state AND t.obs_date = l.obs_date"""

STATION_SERIES_GAPS_SQL = f"""WITH {effect_cte(None)},
d AS (SELECT DISTINCT station, obs_date FROM climate WHERE obs_date IS NOT NULL),
n AS (SELECT station, obs_date, lead(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS nxt FROM d)
SELECT station, obs_date + 1 AS gap_start, nxt - 1 AS gap_end, CAST(nxt - obs_date - 1 AS INTEGER) AS gap_days
FROM n WHERE nxt IS NOT NULL AND nxt - obs_date - 1 >= 7"""
