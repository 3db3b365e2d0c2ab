"""Column conformance, feed merging, daily aggregation and lookups.

These operators take and return DataFrames and never trigger a job, except
the bounded row counts that decide whether a lookup side is broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoload.functions.arithmetic import nan_to_null
from thermoload.functions.parsing import parse_measure, station_code
from thermoload.operators.joins import lookup_join

# Report column names (normalized) and the names used throughout the library.
MEASURE_NAMES = {
    "tempmaxima": "t_max",
    "tempminima": "t_min",
    "temp_comp_media": "t_mean",
    "umidade_relativa_media": "humidity",
    "velocidade_do_vento_media": "wind",
}

# Bound on lookup tables (stations, daily loads) broadcast to every task.
LOOKUP_BROADCAST_ROWS = 5_000_000


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name and replace each space with '_'."""
    return df.toDF(*[c.lower().replace(" ", "_") for c in df.columns])


def conform_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep only the mapped columns, renamed from source to target names."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_invalid_keys(df: DataFrame, key: str) -> DataFrame:
    """Make a station-code column numeric and drop rows where that fails."""
    return df.withColumn(key, station_code(F.col(key))).where(F.col(key).isNotNull())


def filter_members(df: DataFrame, column: str, values: Sequence[str] | None) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values``; None keeps every row.

    Comparison is exact: case, accents and trailing spaces matter.
    """
    if values is None:
        return df
    return df.where(F.col(column).isin(list(values)))


def filter_years(df: DataFrame, date: str = "obs_date", first: int | None = None,
                 last: int | None = None) -> DataFrame:
    """Keep rows whose date lies in an inclusive year range (a prunable date range)."""
    from thermoload.functions.calendar import year_between

    return df.where(year_between(date, first, last))


def filter_weekdays(df: DataFrame, date: str = "obs_date") -> DataFrame:
    """Keep Monday to Friday."""
    from thermoload.functions.calendar import is_weekday

    return df.where(is_weekday(date))


def mask_to_band(value: Column, by: Column, low: float = 20.0, high: float = 25.0) -> Column:
    """``value`` when ``low < by < high`` (both ends excluded), else NULL."""
    return F.when((by > low) & (by < high), value)


def normalize_missing(c: Column, zero_is_missing: bool = False) -> Column:
    """NaN, and optionally zero, become NULL: "no observation"."""
    c = nan_to_null(c)
    return F.when(c != 0, c) if zero_is_missing else c


def merge_feeds(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys`` where NULL matches NULL; keys appear once.

    Every matching pair gives a row, so repeated keys multiply; an unmatched
    row keeps NULL for the other side's columns.  Runs as a sort-merge join.
    """
    lk = {k: f"__left_{k}" for k in keys}
    rk = {k: f"__right_{k}" for k in keys}
    lrest = [c for c in left.columns if c not in keys]
    rrest = [c for c in right.columns if c not in keys]
    l = left.select(*[F.col(k).alias(lk[k]) for k in keys], *lrest)
    r = right.select(*[F.col(k).alias(rk[k]) for k in keys], *rrest)
    cond = None
    for k in keys:
        c = l[lk[k]].eqNullSafe(r[rk[k]])
        cond = c if cond is None else cond & c
    joined = l.join(r, cond, "full")
    return joined.select(
        *[F.coalesce(l[lk[k]], r[rk[k]]).alias(k) for k in keys], *[l[c] for c in lrest], *[r[c] for c in rrest]
    )


def stack_feeds(*dfs: DataFrame) -> DataFrame:
    """Union by column name; columns a table lacks become NULL; duplicates stay."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def daily_means(
    readings: DataFrame,
    keys: Sequence[str] = ("station", "data"),
    measures: Mapping[str, str] = MEASURE_NAMES,
) -> DataFrame:
    """Collapse text readings to the mean of each parsed measure per key.

    Measure texts are parsed as plain numbers (junk becomes NULL) and each
    mean ignores NULLs, so it is NULL only when a key has no value at all.
    Aggregation is partial on the map side, so hot keys do not gather their
    readings in one task.
    """
    return readings.groupBy(*keys).agg(
        *[F.avg(parse_measure(F.col(src))).alias(dst) for src, dst in measures.items()]
    )


def attach_stations(climate: DataFrame, stations: DataFrame) -> DataFrame:
    """Left join of station attributes; repeated station rows multiply rows."""
    attrs = stations.select("station", "municipality", "state", "subsystem")
    return lookup_join(climate, attrs, ["station"], "left", max_broadcast_rows=LOOKUP_BROADCAST_ROWS)


def attach_subsystem_load(df: DataFrame, load: DataFrame) -> DataFrame:
    """Left join of daily subsystem load on (obs_date, subsystem), NULL matching NULL."""
    daily = load.select("obs_date", "subsystem", "load_gwh")
    return lookup_join(df, daily, ["obs_date", "subsystem"], "left", max_broadcast_rows=LOOKUP_BROADCAST_ROWS)


def attach_state_load(df: DataFrame, load: DataFrame) -> DataFrame:
    """Left join of daily state load on (state, obs_date), NULL matching NULL."""
    daily = load.select("state", "obs_date", "state_mw")
    return lookup_join(df, daily, ["state", "obs_date"], "left", max_broadcast_rows=LOOKUP_BROADCAST_ROWS)


def order_series(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Sort rows by keys and order columns, missing values last (output only)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in [*keys, *order]])


def list_municipalities(df: DataFrame, column: str = "municipality") -> DataFrame:
    """Sorted distinct non-missing municipalities, numbered from 1.

    Strings sort by their UTF-8 bytes, which Spark's binary collation gives.
    Positions come from the chunked ranking of
    :func:`thermoload.operators.smoothing.series_means`, chunked by the first
    two characters, so no single task sorts the whole list.
    """
    from thermoload.operators.smoothing import series_means

    names = (
        df.select(F.col(column).alias("municipality"))
        .where(F.col("municipality").isNotNull())
        .distinct()
        .withColumn("__all", F.lit(0))
    )
    ranked = series_means(names, ["__all"], ["municipality"], F.substring("municipality", 1, 2), [], position="position")
    return ranked.select("position", "municipality")
