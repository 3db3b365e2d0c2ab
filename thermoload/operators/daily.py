"""Daily means over report readings from sums and counts.

The station-day climate averages every reading of a station and date text:
main-feed readings, and the rows of the full outer join of the two
supplementary feeds on (station, date, hour).  The join repeats each
temperature reading once per matching humidity-wind row and the reverse, so
a key's contribution to the sums is its feed sums times the other feed's row
count (or one).  Working from per-key sums and counts means no join of raw
rows is needed, a key repeated many times never multiplies rows, every step
is a partial (map-side) aggregation, and sums can be added batch by batch.

Sums are exact decimals (ten decimal places), so a mean is the correctly
rounded quotient of the exact sum and does not depend on the order in which
tasks add up readings; a day whose readings average exactly 25.0 is never
25.000000000000004.  Readings that such a decimal cannot hold exactly (very
large ones, or with more places) are summed as doubles beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoload import schemas
from thermoload.functions.parsing import parse_day_first, parse_measure
from thermoload.sources import reports as R

_MEASURE = dict(zip(R.ALL_MEASURES, schemas.MEASURES))

# Exact sums: a reading as a decimal, and a stored sum.
VALUE_DECIMAL = T.DecimalType(27, 10)
SUM_DECIMAL = T.DecimalType(38, 10)
# Larger readings are summed as doubles, so that sums of a hundred million readings fit the decimal.
MAX_DECIMAL = 1e9


def _sum_count_fields(measures) -> list[T.StructField]:
    out = []
    for m in measures:
        out += [T.StructField(f"s_{m}", SUM_DECIMAL), T.StructField(f"x_{m}", T.DoubleType()), T.StructField(f"c_{m}", T.LongType())]
    return out


MAIN_SCHEMA = T.StructType([
    T.StructField("station", T.LongType()), T.StructField("data", T.StringType()), *_sum_count_fields(R.ALL_MEASURES)
])
SUPP_SCHEMA = T.StructType([
    T.StructField("station", T.LongType()), T.StructField("data", T.StringType()),
    T.StructField("hora", T.StringType()), T.StructField("r_t", T.LongType()),
    *_sum_count_fields(R.TEMPERATURE_MEASURES), T.StructField("r_h", T.LongType()),
    *_sum_count_fields(R.HUMIDITY_WIND_MEASURES),
])


def _parsed(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Keys, feed and every measure parsed once: an exact decimal, or a double in ``x_`` where none fits."""
    present = [m for m in R.ALL_MEASURES if m in readings.columns]
    values = readings.select(*keys, "feed", *[parse_measure(F.col(m)).alias(m) for m in present])
    columns = []
    for m in present:
        decimal = F.when(F.abs(m) < MAX_DECIMAL, F.col(m).try_cast(VALUE_DECIMAL))
        exact = F.coalesce(decimal.cast("double") == F.col(m), F.lit(False))
        columns += [F.when(exact, decimal).alias(m), F.when(~exact, F.col(m)).alias(f"x_{m}")]
    return values.select(*keys, "feed", *columns)


def _sums(measures, cond=None):
    out = []
    for m in measures:
        v, x = (F.col(c) if cond is None else F.when(cond, F.col(c)) for c in (m, f"x_{m}"))
        out += [F.sum(v).cast(SUM_DECIMAL).alias(f"s_{m}"), F.sum(x).alias(f"x_{m}"), (F.count(v) + F.count(x)).alias(f"c_{m}")]
    return out


def main_delta(readings: DataFrame) -> DataFrame:
    """Sums and counts of main-feed measures per (station, date text)."""
    main = _parsed(readings.where(F.col("feed") == R.MAIN_FEED), ["station", "data"])
    return main.groupBy("station", "data").agg(*_sums(R.ALL_MEASURES))


def supplementary_delta(readings: DataFrame) -> DataFrame:
    """Row counts, sums and counts of each supplementary feed per reading key."""
    supp = readings.where(F.col("feed").isin(R.TEMPERATURE_FEED, R.HUMIDITY_WIND_FEED))
    supp = _parsed(supp, ["station", "data", "hora"])
    is_t = F.col("feed") == R.TEMPERATURE_FEED
    is_h = F.col("feed") == R.HUMIDITY_WIND_FEED
    return supp.groupBy("station", "data", "hora").agg(
        F.count(F.when(is_t, 1)).alias("r_t"), *_sums(R.TEMPERATURE_MEASURES, is_t),
        F.count(F.when(is_h, 1)).alias("r_h"), *_sums(R.HUMIDITY_WIND_MEASURES, is_h),
    )


def merge_state(old: DataFrame, delta: DataFrame, keys: list[str], schema: T.StructType) -> DataFrame:
    """Add a delta to stored sums and counts, key by key."""
    both = old.select(*schema.fieldNames()).unionByName(delta.select(*schema.fieldNames()))
    values = [f for f in schema.fields if f.name not in keys]
    return both.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in values])


def climate_from_state(main: DataFrame, supp: DataFrame) -> DataFrame:
    """Daily climate (means over all readings) from sums and counts."""
    f_t = F.when(F.col("r_h") > 0, F.col("r_h")).otherwise(F.lit(1))
    f_h = F.when(F.col("r_t") > 0, F.col("r_t")).otherwise(F.lit(1))
    cols = []
    for m in R.ALL_MEASURES:
        f = f_t if m in R.TEMPERATURE_MEASURES else f_h
        scaled = (F.col(f"s_{m}").cast(VALUE_DECIMAL) * f.cast("decimal(10,0)")).cast(SUM_DECIMAL)
        cols += [scaled.alias(f"s_{m}"), (F.col(f"x_{m}") * f).alias(f"x_{m}"), (F.col(f"c_{m}") * f).alias(f"c_{m}")]
    supp_c = supp.select("station", "data", *cols)
    both = main.select(*MAIN_SCHEMA.fieldNames()).unionByName(supp_c)
    agg = both.groupBy("station", "data").agg(
        *[F.sum(f"s_{m}").cast(SUM_DECIMAL).alias(f"s_{m}") for m in R.ALL_MEASURES],
        *[F.sum(f"{part}_{m}").alias(f"{part}_{m}") for part in "xc" for m in R.ALL_MEASURES],
        F.count(F.lit(1)).alias("readings"),
    )
    # Tied to the group's count, a condition on the date is checked once per station-day; on the date text
    # alone, Spark would move it below the grouping and parse the date of every report line several times.
    obs_date = F.when(F.col("readings") > 0, parse_day_first(F.col("data")))
    zero = F.lit(0.0)
    total = {m: F.coalesce(F.col(f"s_{m}").cast("double"), zero) + F.coalesce(f"x_{m}", zero) for m in R.ALL_MEASURES}
    mean = {m: total[m] / F.col(f"c_{m}") for m in R.ALL_MEASURES}
    return agg.select(
        "station", F.col("data").alias("date_text"), obs_date.alias("obs_date"),
        *[F.when(F.col(f"c_{m}") > 0, mean[m]).alias(_MEASURE[m]) for m in R.ALL_MEASURES],
    )


def main_rows(readings: DataFrame) -> DataFrame:
    """Main-feed readings as one-row sums and counts, ready to be summed."""
    main = _parsed(readings.where(F.col("feed") == R.MAIN_FEED), ["station", "data"])
    cols = []
    for m in R.ALL_MEASURES:
        some = F.coalesce(m, f"x_{m}").isNotNull()
        cols += [F.col(m).cast(SUM_DECIMAL).alias(f"s_{m}"), F.col(f"x_{m}"), some.cast("long").alias(f"c_{m}")]
    return main.select("station", "data", *cols)


def daily_climate_from_readings(readings: DataFrame) -> DataFrame:
    """Typed station-day climate from text readings of all three feeds (with ``feed``).

    Main-feed rows go straight into the one (partial) aggregation by station
    and date text; only the supplementary feeds are first summed per reading
    key to apply the join's multiplicities.
    """
    return climate_from_state(main_rows(readings), supplementary_delta(readings))
