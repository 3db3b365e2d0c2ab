"""Schemas of the tables the jobs produce and store."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


MEASURES = ("t_max", "t_min", "t_mean", "humidity", "wind")

# Station-day climate: one row per station and raw date text.
DAILY_CLIMATE = _schema(
    ("station", LongType()),
    ("date_text", StringType()),
    ("obs_date", DateType()),
    *[(m, DoubleType()) for m in MEASURES],
)

# Station-day climate with station attributes and subsystem load.
CLIMATE_LOAD = _schema(
    *[(f.name, f.dataType) for f in DAILY_CLIMATE.fields],
    ("municipality", StringType()),
    ("state", StringType()),
    ("subsystem", StringType()),
    ("load_gwh", DoubleType()),
)

# Working-day series with baselines, deviations and smoothed temperature.
TEMPERATURE_EFFECT = _schema(
    ("station", LongType()),
    ("state", StringType()),
    ("municipality", StringType()),
    ("date_text", StringType()),
    ("obs_date", DateType()),
    ("load_gwh", DoubleType()),
    ("state_mw", DoubleType()),
    ("t_max", DoubleType()),
    ("t_min", DoubleType()),
    ("t_mean", DoubleType()),
    ("mild_load", DoubleType()),
    ("mild_state_load", DoubleType()),
    ("baseline", DoubleType()),
    ("state_baseline", DoubleType()),
    ("t_ewma", DoubleType()),
    ("deviation", DoubleType()),
    ("state_deviation", DoubleType()),
)

REPORT_LINES = _schema(("file_name", StringType()), ("line_no", IntegerType()), ("line", StringType()))
