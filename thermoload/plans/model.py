"""Model job: working-day series, mild-weather baselines and deviations.

The job reads the stored station-day snapshot, keeps working days of the
modelled years, attaches state load and computes, per station along its
working days:

* ``baseline``: exponentially weighted mean (decay 0.995 per row) of
  subsystem load over mild days (20 < t_mean < 25) with a non-zero load;
* ``state_baseline``: the same for state load.  By default a row counts only
  when it also counts for ``baseline`` (the subsystem gate), and a zero state
  load counts; ``weights="own"`` gates by the state load itself instead;
* ``t_ewma``: short-memory smoothed temperature (decay 0.40 per row);
* relative deviations of load from the baselines.

Decay counts rows of the series, so weekends, holidays and missing dates do
not age the means.  The series are computed by
:func:`thermoload.operators.smoothing.series_means`, which never sorts a
whole station in one task and never forms overflowing weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload import schemas
from thermoload.functions.arithmetic import nan_to_null, relative_deviation
from thermoload.operators import workdays as WD
from thermoload.operators.joins import release_cached
from thermoload.operators.prepare import attach_state_load
from thermoload.operators.smoothing import MeanSpec, cumulative_weighted_mean, month_chunk, series_means
from thermoload.plans.climate import CLIMATE_CTE, stored_snapshot, subsystem_daily_load
from thermoload.plans.inputs import (
    EFFECT_INPUTS,
    FIXED_HOLIDAYS_SHEET,
    NATIONAL_HOLIDAYS_SHEET,
    REGIONAL_HOLIDAYS_SHEET,
    sheet,
)
from thermoload.plans.quality import STATE_DAILY_LOAD_CTE, state_daily_load
from thermoload.sources.store import VersionedTable, read_year_range, write_year_partitioned
from thermoload.storage import dataset_path, inputs_state

DEFAULT_MUNICIPALITY = "RIO DE JANEIRO"
MILD_BAND = (20.0, 25.0)
LOAD_DECAY = 0.995
TEMP_DECAY = 0.40
SERIES_KEYS = ["station"]
SERIES_ORDER = ["obs_date", "date_text"]


def is_mild(t_mean: Column, band: tuple[float, float] = MILD_BAND) -> Column:
    """Strictly inside the mild band; a missing temperature is not mild."""
    return F.coalesce((t_mean > band[0]) & (t_mean < band[1]), F.lit(False))


def _present(c: Column) -> Column:
    return nan_to_null(c).isNotNull()


def _present_nonzero(c: Column) -> Column:
    return F.coalesce(_present(c) & (c != 0), F.lit(False))


# Calendar -----------------------------------------------------------------


def _holiday_sheets(spark: SparkSession, folder: str):
    return (
        sheet(spark, folder, NATIONAL_HOLIDAYS_SHEET),
        sheet(spark, folder, FIXED_HOLIDAYS_SHEET),
        sheet(spark, folder, REGIONAL_HOLIDAYS_SHEET),
    )


def state_list(spark: SparkSession, folder: str) -> DataFrame:
    """States the calendar is spread over: the snapshot's states plus 'RO'."""
    return WD.distinct_states(stored_snapshot(spark, folder))


def recurring_holidays(spark: SparkSession, folder: str, first_year: int = WD.FIRST_RULE_YEAR,
                       last_year: int = WD.LAST_RULE_YEAR) -> DataFrame:
    """Month-day holiday rules, national and regional, as dates for every year."""
    _, fixed, regional = _holiday_sheets(spark, folder)
    nat = WD.expand_recurring_dates(fixed, first_year, last_year).select(
        F.lit("national").alias("source"), F.lit(None).cast("string").alias("state"), "obs_date"
    )
    reg = WD.expand_recurring_dates(regional, first_year, last_year, keep=["state"]).select(
        F.lit("regional").alias("source"), "state", "obs_date"
    )
    return nat.unionByName(reg)


def national_holidays_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every national holiday date repeated for every state of the state list."""
    national, fixed, _ = _holiday_sheets(spark, folder)
    return WD.spread_to_states(WD.national_dates(national, fixed), state_list(spark, folder)).distinct()


def holiday_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Full holiday calendar by state."""
    national, fixed, regional = _holiday_sheets(spark, folder)
    return WD.build_holiday_calendar(national, fixed, regional, state_list(spark, folder))


def select_working_days(snapshot: DataFrame, national: DataFrame, fixed: DataFrame, regional: DataFrame,
                        municipality: str | None = DEFAULT_MUNICIPALITY,
                        first_year: int = WD.FIRST_MODEL_YEAR) -> DataFrame:
    """Station-days a baseline is fitted on: modelled years, weekdays, not holidays."""
    days = WD.modelled_weekdays(snapshot, first_year, municipality)
    return WD.exclude_holiday_rules(days, WD.national_dates(national, fixed), WD.regional_dates(regional))


def working_days(spark: SparkSession, folder: str, municipality: str | None = DEFAULT_MUNICIPALITY) -> DataFrame:
    """Working station-days of one municipality (None: all)."""
    national, fixed, regional = _holiday_sheets(spark, folder)
    snapshot = stored_snapshot(spark, folder, first_year=WD.FIRST_MODEL_YEAR)
    return select_working_days(snapshot, national, fixed, regional, municipality)


def holiday_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Modelled weekday rows that the calendar removes, counted per state and date."""
    days = WD.modelled_weekdays(stored_snapshot(spark, folder, WD.FIRST_MODEL_YEAR), WD.FIRST_MODEL_YEAR, None)
    cal = holiday_calendar(spark, folder)
    from thermoload.operators.joins import lookup_join

    hit = lookup_join(days, cal, ["state", "obs_date"], "left_semi", max_broadcast_rows=WD.HOLIDAY_BROADCAST_ROWS)
    return hit.groupBy("state", "obs_date").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("station").alias("stations")
    )


# Baselines ----------------------------------------------------------------


def effect_specs(weights: str = "subsystem", band=MILD_BAND, load_decay: float = LOAD_DECAY,
                 temp_decay: float = TEMP_DECAY, own: bool = False) -> list[MeanSpec]:
    """The weighted means of the model; ``own`` adds ``own_state_baseline``."""
    mild = is_mild(F.col("t_mean"), band)
    load, state_mw, t = F.col("load_gwh"), F.col("state_mw"), F.col("t_mean")
    m_load = mild & _present_nonzero(load)
    m_own = mild & _present_nonzero(state_mw)
    m_state = m_own if weights == "own" else (m_load & _present(state_mw))
    specs = [
        MeanSpec("baseline", load, m_load, load_decay),
        MeanSpec("state_baseline", state_mw, m_state, load_decay),
        MeanSpec("t_ewma", t, _present(t), temp_decay),
    ]
    if own:
        specs.append(MeanSpec("own_state_baseline", state_mw, m_own, load_decay))
    return specs


def add_mild_load_baseline(df: DataFrame, load: str = "load_gwh", temp: str = "t_mean",
                           decay: float = LOAD_DECAY, band=MILD_BAND, keys=SERIES_KEYS,
                           order=SERIES_ORDER) -> DataFrame:
    """Add ``baseline``: load expected on a mild day, along each station's rows."""
    m = is_mild(F.col(temp), band) & _present_nonzero(F.col(load))
    spec = MeanSpec("baseline", F.col(load), m, decay)
    return series_means(df, keys, order, month_chunk(order[0]), [spec], position=None)


def add_state_load_baseline(df: DataFrame, decay: float = LOAD_DECAY, weights: str = "subsystem",
                            band=MILD_BAND, keys=SERIES_KEYS, order=SERIES_ORDER) -> DataFrame:
    """Add ``state_baseline``; by default gated by the subsystem load (see module docs)."""
    spec = [s for s in effect_specs(weights, band, decay) if s.name == "state_baseline"]
    return series_means(df, keys, order, month_chunk(order[0]), spec, position=None)


def add_temperature_persistence(df: DataFrame, temp: str = "t_mean", decay: float = TEMP_DECAY,
                                keys=SERIES_KEYS, order=SERIES_ORDER) -> DataFrame:
    """Add ``t_ewma``: short-memory smoothed temperature along each station's rows."""
    spec = MeanSpec("t_ewma", F.col(temp), _present(F.col(temp)), decay)
    return series_means(df, keys, order, month_chunk(order[0]), [spec], position=None)


def compute_temperature_effect(working: DataFrame, state_load: DataFrame, weights: str = "subsystem",
                               band=MILD_BAND, load_decay: float = LOAD_DECAY, temp_decay: float = TEMP_DECAY,
                               own: bool = False) -> DataFrame:
    """Baselines, deviations and smoothed temperature per working day.

    ``working`` is the output of :func:`select_working_days`; ``state_load``
    the typed state load sheet.  Repeated state-day keys multiply rows.
    """
    joined = attach_state_load(working, state_load.where(F.col("obs_date").isNotNull()))
    specs = effect_specs(weights, band, load_decay, temp_decay, own)
    out = series_means(joined, SERIES_KEYS, SERIES_ORDER, month_chunk("obs_date"), specs, position="pos")
    mild = is_mild(F.col("t_mean"), band)
    out = out.withColumns({
        "mild_load": F.when(mild & _present_nonzero(F.col("load_gwh")), F.col("load_gwh")),
        "mild_state_load": F.when(mild & _present_nonzero(F.col("state_mw")), F.col("state_mw")),
        "deviation": relative_deviation("load_gwh", "baseline"),
        "state_deviation": relative_deviation("state_mw", "state_baseline"),
    })
    if own:
        out = out.withColumn("own_state_deviation", relative_deviation("state_mw", "own_state_baseline"))
    return out


def temperature_effect_frame(spark: SparkSession, folder: str, municipality: str | None = DEFAULT_MUNICIPALITY,
                             weights: str = "subsystem", own: bool = False) -> DataFrame:
    """The model job's result as a lazy DataFrame (all working-day columns kept)."""
    return compute_temperature_effect(
        working_days(spark, folder, municipality), state_daily_load(spark, folder), weights=weights, own=own
    )


def effect_table(spark: SparkSession, folder: str, municipality: str | None) -> VersionedTable:
    """Where the model job stores its table for the input files as they are now."""
    label = "all" if municipality is None else "m-" + municipality.encode("utf-8").hex()
    state = inputs_state(spark, folder, EFFECT_INPUTS)
    return VersionedTable(spark, dataset_path(spark, folder, f"temperature_effect/{state}/{label}"))


def run_model(spark: SparkSession, folder: str, municipality: str | None = DEFAULT_MUNICIPALITY) -> VersionedTable:
    """Compute the temperature-effect table and store it, partitioned by year."""
    table = effect_table(spark, folder, municipality)
    df = temperature_effect_frame(spark, folder, municipality).select(*schemas.TEMPERATURE_EFFECT.fieldNames())
    write_year_partitioned(table, df)
    release_cached()
    return table


def stored_effect(spark: SparkSession, folder: str, municipality: str | None = DEFAULT_MUNICIPALITY,
                  first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """The stored temperature-effect table (computed first if needed), by year range."""
    table = effect_table(spark, folder, municipality)
    if not table.exists():
        table = run_model(spark, folder, municipality)
    return read_year_range(table, schemas.TEMPERATURE_EFFECT, first_year, last_year)


def temperature_effect(spark: SparkSession, folder: str, municipality: str | None = DEFAULT_MUNICIPALITY) -> DataFrame:
    """Flagship job: run the model, store its table and return it."""
    return read_year_range(run_model(spark, folder, municipality), schemas.TEMPERATURE_EFFECT)


def mild_load_baseline(spark: SparkSession, folder: str, municipality: str | None = DEFAULT_MUNICIPALITY,
                       decay: float = LOAD_DECAY, band=MILD_BAND) -> DataFrame:
    """Subsystem load baseline on mild working days and the deviation from it."""
    working = working_days(spark, folder, municipality)
    mild = is_mild(F.col("t_mean"), band)
    m = mild & _present_nonzero(F.col("load_gwh"))
    spec = MeanSpec("baseline", F.col("load_gwh"), m, decay)
    out = series_means(working, SERIES_KEYS, SERIES_ORDER, month_chunk("obs_date"), [spec], position=None)
    return out.select(
        "station", "date_text", "obs_date", "t_mean", "load_gwh",
        F.when(m, F.col("load_gwh")).alias("mild_load"), "baseline",
        relative_deviation("load_gwh", "baseline").alias("deviation"),
    )


def state_load_baseline(spark: SparkSession, folder: str, municipality: str | None = DEFAULT_MUNICIPALITY) -> DataFrame:
    """State load baseline with the subsystem-gated weights and with the state's own."""
    out = temperature_effect_frame(spark, folder, municipality, own=True)
    return out.select(
        "station", "state", "date_text", "obs_date", "t_mean", "state_mw", "state_baseline", "state_deviation",
        "own_state_baseline", "own_state_deviation",
    )


def temperature_persistence(spark: SparkSession, folder: str, municipality: str | None = DEFAULT_MUNICIPALITY,
                            decay: float = TEMP_DECAY) -> DataFrame:
    """Short-memory smoothed temperature along each station's working days."""
    working = working_days(spark, folder, municipality)
    t = F.col("t_mean")
    spec = MeanSpec("t_ewma", t, _present(t), decay)
    out = series_means(working, SERIES_KEYS, SERIES_ORDER, month_chunk("obs_date"), [spec], position=None)
    return out.select("station", "date_text", "obs_date", "t_mean", "t_ewma")


def series_positions(spark: SparkSession, folder: str, municipality: str | None = DEFAULT_MUNICIPALITY) -> DataFrame:
    """Position of each working-day row in its station series and its log-weights."""
    import math

    working = working_days(spark, folder, municipality)
    out = series_means(working, SERIES_KEYS, SERIES_ORDER, month_chunk("obs_date"), [], position="pos")
    return out.select(
        "station", "date_text", "obs_date", "pos",
        (F.col("pos") * F.lit(math.log(1 / LOAD_DECAY))).alias("log_weight_load"),
        (F.col("pos") * F.lit(math.log(1 / TEMP_DECAY))).alias("log_weight_temp"),
    )


def running_mean_temperature(spark: SparkSession, folder: str,
                             municipality: str | None = DEFAULT_MUNICIPALITY) -> DataFrame:
    """Running unweighted mean of daily mean temperature along each station's working days."""
    working = working_days(spark, folder, municipality)
    t = F.col("t_mean")
    spec = MeanSpec("running_mean", t, _present(t), 1.0, weight_sum="__count")
    out = series_means(working, SERIES_KEYS, SERIES_ORDER, month_chunk("obs_date"), [spec], position=None)
    return out.select(
        "station", "date_text", "obs_date", "t_mean", "running_mean",
        F.col("__count").cast("long").alias("running_count"),
    )


def load_weighted_running_temperature(spark: SparkSession, folder: str, municipality: str | None = None) -> DataFrame:
    """Running mean temperature along each station's working days, each day weighing by its subsystem load.

    It shows the temperature that consumption met: days of high load count more.
    """
    working = working_days(spark, folder, municipality)
    out = cumulative_weighted_mean(
        working, "t_mean", "load_gwh", SERIES_KEYS, SERIES_ORDER, month_chunk("obs_date"), weight_sum="weight_sum"
    )
    return out.select("station", "date_text", "obs_date", "t_mean", "load_gwh", "weighted_mean", "weight_sum")


def subsystem_load_ewma(spark: SparkSession, folder: str) -> DataFrame:
    """Exponentially weighted mean of each subsystem's daily load for two decays."""
    load = subsystem_daily_load(spark, folder)
    x = F.col("load_gwh")
    m = _present_nonzero(x)
    specs = [MeanSpec("ewma_995", x, m, 0.995), MeanSpec("ewma_040", x, m, 0.40)]
    out = series_means(load, ["subsystem"], ["obs_date"], month_chunk("obs_date"), specs, position="pos")
    return out.select("subsystem", "obs_date", "load_gwh", "pos", "ewma_995", "ewma_040")


# Plain SQL (DuckDB) stating the same results, run by the tests -----------------
# The weighted means are written as the plain definition: a self-join of each
# station's rows on earlier positions with weight d^(pos_r - pos_j).


_YEAR_FIRST = r"([0-9]{4})[/. -]([0-9]{1,2})[/. -]([0-9]{1,2})"


def sql_year_first(e: str) -> str:
    """SQL that reads year-first date text, NULL when impossible or not a date."""

    def part(i: int) -> str:
        return f"CAST(regexp_extract({e}, '^{_YEAR_FIRST}$', {i}) AS INTEGER)"

    return (
        f"CASE WHEN regexp_full_match({e}, '{_YEAR_FIRST}') "
        f"THEN try_cast(printf('%04d-%02d-%02d', {part(1)}, {part(2)}, {part(3)}) AS DATE) "
        f"WHEN regexp_full_match({e}, '[0-9]{{8}}') THEN try_cast(printf('%04d-%02d-%02d', "
        f"CAST(substr({e}, 1, 4) AS INTEGER), CAST(substr({e}, 5, 2) AS INTEGER), "
        f"CAST(substr({e}, 7, 2) AS INTEGER)) AS DATE) END"
    )


CALENDAR_CTE = f"""{CLIMATE_CTE},
{STATE_DAILY_LOAD_CTE},
years AS (SELECT range AS y FROM range(2000, 2101)),
recurring AS (
  SELECT 'national' AS source, CAST(NULL AS VARCHAR) AS state,
         try_cast(printf('%04d-%02d-%02d', y, month, day) AS DATE) AS obs_date
  FROM fixed_holidays, years
  UNION ALL
  SELECT 'regional', state, try_cast(printf('%04d-%02d-%02d', y, month, day) AS DATE)
  FROM regional_holidays, years
),
national AS (
  SELECT {sql_year_first('obs_date')} AS obs_date FROM national_holidays
  UNION SELECT obs_date FROM recurring WHERE source = 'national'
),
states AS (SELECT DISTINCT state FROM snapshot UNION SELECT 'RO'),
nat_by_state AS (
  SELECT DISTINCT s.state, n.obs_date FROM national n, states s WHERE n.obs_date IS NOT NULL
),
calendar AS (
  SELECT state, obs_date FROM nat_by_state
  UNION SELECT state, obs_date FROM recurring WHERE source = 'regional' AND obs_date IS NOT NULL
),
weekdays AS (
  SELECT * FROM snapshot WHERE obs_date IS NOT NULL AND year(obs_date) > 2005 AND isodow(obs_date) < 6
),
working_all AS (
  SELECT * FROM weekdays w WHERE NOT EXISTS (
    SELECT 1 FROM calendar c WHERE c.obs_date = w.obs_date AND c.state IS NOT DISTINCT FROM w.state)
)"""


def effect_cte(municipality: str | None = DEFAULT_MUNICIPALITY) -> str:
    """CTE chain ending in ``effect`` (and ``effect_own``) for one municipality or all."""
    cond = "TRUE" if municipality is None else "municipality = '" + municipality.replace("'", "''") + "'"
    return f"""{CALENDAR_CTE},
working AS (SELECT * FROM working_all WHERE {cond}),
joined AS (
  SELECT w.*, sl.state_mw FROM working w
  LEFT JOIN state_daily sl ON w.state IS NOT DISTINCT FROM sl.state AND w.obs_date = sl.obs_date
),
flagged AS (
  SELECT *, row_number() OVER () AS rid,
         dense_rank() OVER (PARTITION BY station ORDER BY obs_date, date_text) AS pos,
         coalesce(t_mean > 20 AND t_mean < 25, FALSE) AS mild,
         coalesce(t_mean > 20 AND t_mean < 25, FALSE) AND load_gwh IS NOT NULL AND NOT isnan(load_gwh)
           AND load_gwh <> 0 AS m_load,
         coalesce(t_mean > 20 AND t_mean < 25, FALSE) AND state_mw IS NOT NULL AND NOT isnan(state_mw)
           AND state_mw <> 0 AS m_own,
         t_mean IS NOT NULL AS m_temp
  FROM joined
),
flags AS (SELECT *, m_load AND state_mw IS NOT NULL AND NOT isnan(state_mw) AS m_state FROM flagged),
means AS (
  SELECT a.rid,
    sum(CASE WHEN b.m_load THEN b.load_gwh * pow(0.995, a.pos - b.pos) END)
      / sum(CASE WHEN b.m_load THEN pow(0.995, a.pos - b.pos) END) AS baseline,
    sum(CASE WHEN b.m_state THEN b.state_mw * pow(0.995, a.pos - b.pos) END)
      / sum(CASE WHEN b.m_state THEN pow(0.995, a.pos - b.pos) END) AS state_baseline,
    sum(CASE WHEN b.m_own THEN b.state_mw * pow(0.995, a.pos - b.pos) END)
      / sum(CASE WHEN b.m_own THEN pow(0.995, a.pos - b.pos) END) AS own_state_baseline,
    sum(CASE WHEN b.m_temp THEN b.t_mean * pow(0.4, a.pos - b.pos) END)
      / sum(CASE WHEN b.m_temp THEN pow(0.4, a.pos - b.pos) END) AS t_ewma,
    0 AS unused
  FROM flags a JOIN flags b ON a.station = b.station AND b.pos <= a.pos
  GROUP BY a.rid
),
effect_full AS (
  SELECT f.*, m.baseline, m.state_baseline, m.own_state_baseline, m.t_ewma,
         CASE WHEN f.m_load THEN f.load_gwh END AS mild_load,
         CASE WHEN f.m_own THEN f.state_mw END AS mild_state_load,
         CASE WHEN m.baseline <> 0 THEN (f.load_gwh - m.baseline) / m.baseline END AS deviation,
         CASE WHEN m.state_baseline <> 0 THEN (f.state_mw - m.state_baseline) / m.state_baseline END
           AS state_deviation,
         CASE WHEN m.own_state_baseline <> 0 THEN (f.state_mw - m.own_state_baseline) / m.own_state_baseline END
           AS own_state_deviation
  FROM flags f JOIN means m ON f.rid = m.rid
),
effect AS (
  SELECT station, state, municipality, date_text, obs_date, load_gwh, state_mw, t_max, t_min, t_mean, mild_load,
         mild_state_load, baseline, state_baseline, t_ewma, deviation, state_deviation
  FROM effect_full
),
wflags AS (
  SELECT *, row_number() OVER () AS rid,
         dense_rank() OVER (PARTITION BY station ORDER BY obs_date, date_text) AS pos,
         coalesce(t_mean > 20 AND t_mean < 25, FALSE) AND load_gwh IS NOT NULL AND NOT isnan(load_gwh)
           AND load_gwh <> 0 AS m_load,
         t_mean IS NOT NULL AS m_temp
  FROM working
),
wmeans AS (
  SELECT a.rid,
    sum(CASE WHEN b.m_load THEN b.load_gwh * pow(0.995, a.pos - b.pos) END)
      / sum(CASE WHEN b.m_load THEN pow(0.995, a.pos - b.pos) END) AS baseline,
    sum(CASE WHEN b.m_temp THEN b.t_mean * pow(0.4, a.pos - b.pos) END)
      / sum(CASE WHEN b.m_temp THEN pow(0.4, a.pos - b.pos) END) AS t_ewma,
    sum(CASE WHEN b.m_temp THEN b.t_mean END) / sum(CASE WHEN b.m_temp THEN 1 END) AS running_mean,
    CAST(count(*) FILTER (WHERE b.m_temp) AS BIGINT) AS running_count
  FROM wflags a JOIN wflags b ON a.station = b.station AND b.pos <= a.pos
  GROUP BY a.rid
),
working_means AS (
  SELECT f.*, m.baseline, m.t_ewma, m.running_mean, m.running_count,
         CASE WHEN f.m_load THEN f.load_gwh END AS mild_load,
         CASE WHEN m.baseline <> 0 THEN (f.load_gwh - m.baseline) / m.baseline END AS deviation
  FROM wflags f JOIN wmeans m ON f.rid = m.rid
)"""


STATE_LIST_SQL = f"WITH {CALENDAR_CTE} SELECT state FROM states"

RECURRING_HOLIDAYS_SQL = f"WITH {CALENDAR_CTE} SELECT * FROM recurring WHERE obs_date IS NOT NULL"

NATIONAL_HOLIDAYS_BY_STATE_SQL = f"WITH {CALENDAR_CTE} SELECT state, obs_date FROM nat_by_state"

HOLIDAY_CALENDAR_SQL = f"WITH {CALENDAR_CTE} SELECT state, obs_date FROM calendar"

WORKING_DAYS_SQL = f"WITH {CALENDAR_CTE} SELECT * FROM working_all WHERE municipality = 'RIO DE JANEIRO'"

HOLIDAY_EXCLUSIONS_SQL = f"""WITH {CALENDAR_CTE}
SELECT state, obs_date, count(*) AS rows, count(DISTINCT station) AS stations
FROM weekdays w WHERE EXISTS (
  SELECT 1 FROM calendar c WHERE c.obs_date = w.obs_date AND c.state IS NOT DISTINCT FROM w.state)
GROUP BY state, obs_date"""

TEMPERATURE_EFFECT_SQL = f"WITH {effect_cte()} SELECT * FROM effect"

ALL_MUNICIPALITIES_EFFECT_SQL = f"WITH {effect_cte(None)} SELECT * FROM effect"

MILD_LOAD_BASELINE_SQL = f"""WITH {effect_cte()}
SELECT station, date_text, obs_date, t_mean, load_gwh, mild_load, baseline, deviation FROM working_means"""

STATE_LOAD_BASELINE_SQL = f"""WITH {effect_cte()}
SELECT station, state, date_text, obs_date, t_mean, state_mw, state_baseline, state_deviation,
       own_state_baseline, own_state_deviation
FROM effect_full"""

TEMPERATURE_PERSISTENCE_SQL = f"""WITH {effect_cte()}
SELECT station, date_text, obs_date, t_mean, t_ewma FROM working_means"""

SERIES_POSITIONS_SQL = f"""WITH {effect_cte()}
SELECT station, date_text, obs_date, CAST(pos AS BIGINT) AS pos, pos * ln(1 / 0.995) AS log_weight_load,
       pos * ln(1 / 0.4) AS log_weight_temp
FROM working_means"""

RUNNING_MEAN_TEMPERATURE_SQL = f"""WITH {effect_cte()}
SELECT station, date_text, obs_date, t_mean, running_mean, running_count FROM working_means"""

LOAD_WEIGHTED_RUNNING_TEMPERATURE_SQL = f"""WITH {effect_cte(None)},
numbered AS (
  SELECT *, row_number() OVER () AS rid, dense_rank() OVER (PARTITION BY station ORDER BY obs_date, date_text) AS pos,
         CASE WHEN t_mean IS NOT NULL AND load_gwh > 0 THEN load_gwh END AS weight
  FROM working
),
sums AS (
  SELECT a.rid, sum(b.weight * b.t_mean) / sum(b.weight) AS weighted_mean, coalesce(sum(b.weight), 0) AS weight_sum
  FROM numbered a JOIN numbered b ON a.station = b.station AND b.pos <= a.pos GROUP BY a.rid
)
SELECT station, date_text, obs_date, t_mean, load_gwh, weighted_mean, weight_sum FROM numbered JOIN sums USING (rid)"""

SUBSYSTEM_LOAD_EWMA_SQL = """WITH s AS (
  SELECT subsystem, CAST(obs_time AS DATE) AS obs_date, load_gwh, row_number() OVER () AS rid,
         dense_rank() OVER (PARTITION BY subsystem ORDER BY CAST(obs_time AS DATE)) AS pos,
         load_gwh IS NOT NULL AND NOT isnan(load_gwh) AND load_gwh <> 0 AS m
  FROM subsystem_load
),
means AS (
  SELECT a.rid,
    sum(CASE WHEN b.m THEN b.load_gwh * pow(0.995, a.pos - b.pos) END)
      / sum(CASE WHEN b.m THEN pow(0.995, a.pos - b.pos) END) AS ewma_995,
    sum(CASE WHEN b.m THEN b.load_gwh * pow(0.4, a.pos - b.pos) END)
      / sum(CASE WHEN b.m THEN pow(0.4, a.pos - b.pos) END) AS ewma_040
  FROM s a JOIN s b ON a.subsystem = b.subsystem AND b.pos <= a.pos GROUP BY a.rid
)
SELECT s.subsystem, s.obs_date, s.load_gwh, CAST(s.pos AS BIGINT) AS pos, m.ewma_995, m.ewma_040
FROM s JOIN means m ON s.rid = m.rid"""
