"""Holiday calendar and working-day selection.

The calendar spreads national holiday dates over every state and adds each
state's own recurring holidays.  Holiday tables are small dimensions (rules
times years), so they are broadcast after a checked row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoload.functions.calendar import is_weekday, year_between
from thermoload.functions.parsing import date_from_parts, parse_year_first
from thermoload.operators.joins import lookup_join, maybe_broadcast

# Years over which month-day holiday rules are expanded.
FIRST_RULE_YEAR = 2000
LAST_RULE_YEAR = 2100
# First modelled year: the model keeps years after 2005.
FIRST_MODEL_YEAR = 2006
# States added to the calendar by hand besides those in the data.
EXTRA_STATES = ("RO",)

HOLIDAY_BROADCAST_ROWS = 1_000_000


def expand_recurring_dates(
    rules: DataFrame,
    first_year: int = FIRST_RULE_YEAR,
    last_year: int = LAST_RULE_YEAR,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cross month/day rules with every year of a range into real dates.

    Impossible dates (29 February outside leap years, 31 April) give no row;
    repeated rules give repeated rows.  Columns ``keep`` are carried along.
    """
    years = rules.select(*keep, "month", "day", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    dated = years.select(*keep, date_from_parts(F.col("year"), F.col("month"), F.col("day")).alias("obs_date"))
    return dated.where(F.col("obs_date").isNotNull())


def dated_holidays(national: DataFrame, column: str = "obs_date") -> DataFrame:
    """Movable national holidays, read year first; unreadable dates dropped."""
    col = F.col(column)
    parsed = col.cast("date") if dict(national.dtypes)[column] in ("date", "timestamp", "timestamp_ntz") else parse_year_first(col)
    return national.select(parsed.alias("obs_date")).where(F.col("obs_date").isNotNull())


def national_dates(national: DataFrame, fixed: DataFrame, first_year: int = FIRST_RULE_YEAR,
                   last_year: int = LAST_RULE_YEAR) -> DataFrame:
    """Distinct national holiday dates: dated ones plus fixed month-day rules."""
    recurring = expand_recurring_dates(fixed, first_year, last_year)
    return dated_holidays(national).unionByName(recurring).distinct()


def regional_dates(regional: DataFrame, first_year: int = FIRST_RULE_YEAR, last_year: int = LAST_RULE_YEAR) -> DataFrame:
    """Distinct (state, date) pairs of the state holiday rules."""
    return expand_recurring_dates(regional, first_year, last_year, keep=["state"]).distinct()


def distinct_states(df: DataFrame, extra: Sequence[str] = EXTRA_STATES, column: str = "state") -> DataFrame:
    """States present in the data (a missing state included) plus listed extras."""
    present = df.select(F.col(column).alias("state")).distinct()
    if not extra:
        return present
    spark = df.sparkSession
    extras = spark.createDataFrame([(s,) for s in extra], "state string")
    return present.unionByName(extras).distinct()


def spread_to_states(dates: DataFrame, states: DataFrame) -> DataFrame:
    """Every national date paired with every state (NULL state included).

    Both sides are small dimensions; the state list travels to the dates as
    one array from a scalar subquery, so no row of the large tables is paired.
    """
    state_array = states.select(F.collect_set(F.struct(F.col("state").alias("s"))).alias("states")).scalar()
    return dates.select(F.explode(state_array).alias("st"), "obs_date").select(
        F.col("st.s").alias("state"), "obs_date"
    )


def build_holiday_calendar(national: DataFrame, fixed: DataFrame, regional: DataFrame, states: DataFrame,
                           first_year: int = FIRST_RULE_YEAR, last_year: int = LAST_RULE_YEAR) -> DataFrame:
    """Distinct (state, date) holidays: national dates for every state plus state rules."""
    spread = spread_to_states(national_dates(national, fixed, first_year, last_year), states)
    own = regional_dates(regional, first_year, last_year).select("state", "obs_date")
    return spread.unionByName(own).where(F.col("obs_date").isNotNull()).distinct()


def exclude_holidays(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Remove rows whose date is a holiday in the row's state (NULL state matches NULL)."""
    return lookup_join(df, calendar.select("state", "obs_date"), ["state", "obs_date"], "left_anti",
                       max_broadcast_rows=HOLIDAY_BROADCAST_ROWS)


def exclude_holiday_rules(df: DataFrame, national: DataFrame, regional: DataFrame) -> DataFrame:
    """Remove national holidays (any state) and the row state's own holidays.

    Equivalent to :func:`exclude_holidays` with the full calendar for rows
    whose state is among the calendar's states, which holds for every row of
    the data the calendar's state list is taken from; it needs no pass over
    the data to list its states.
    """
    nat = maybe_broadcast(national.select(F.col("obs_date").alias("__nat_date")).distinct(), HOLIDAY_BROADCAST_ROWS)
    out = df.join(nat, df["obs_date"] == nat["__nat_date"], "left_anti")
    return lookup_join(out, regional.select("state", "obs_date"), ["state", "obs_date"], "left_anti",
                       max_broadcast_rows=HOLIDAY_BROADCAST_ROWS)


def modelled_weekdays(df: DataFrame, first_year: int = FIRST_MODEL_YEAR, municipality: str | None = None,
                      date: str = "obs_date") -> DataFrame:
    """Rows in the modelled years, of one municipality (None: all), Monday to Friday."""
    cond: Column = year_between(date, first_year, None) & is_weekday(date)
    if municipality is not None:
        cond = cond & (F.col("municipality") == F.lit(municipality))
    return df.where(cond)
