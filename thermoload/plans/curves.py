"""Temperature-response curves of state-load deviation.

The points are the chart tables of :mod:`thermoload.plans.views`; the
curves are computed by :mod:`thermoload.operators.curves`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoload.operators import curves as C
from thermoload.plans.model import DEFAULT_MUNICIPALITY
from thermoload.plans.views import deviation_vs_persistence, deviation_vs_temperature

_BAND_COLUMNS = ["k", "x", "fit", "se", "lower", "upper", "method", "n"]


def loess_curve(spark: SparkSession, folder: str, municipality: str | None = DEFAULT_MUNICIPALITY) -> DataFrame:
    """LOESS of state-load deviation on temperature, one pooled group, 80 grid points."""
    return C.loess_curve(deviation_vs_temperature(spark, folder, municipality), [])


def spline_curve(spark: SparkSession, folder: str, municipality: str | None = DEFAULT_MUNICIPALITY) -> DataFrame:
    """Penalized regression spline of state-load deviation on temperature."""
    return C.spline_curve(deviation_vs_temperature(spark, folder, municipality), [])


def temperature_response_curve(spark: SparkSession, folder: str,
                               municipality: str | None = DEFAULT_MUNICIPALITY) -> DataFrame:
    """Deviation-versus-temperature curve with standard error and 95% band."""
    return C.response_curve(deviation_vs_temperature(spark, folder, municipality), []).select(*_BAND_COLUMNS, "edf")


def persistence_response_curve(spark: SparkSession, folder: str,
                               municipality: str | None = DEFAULT_MUNICIPALITY) -> DataFrame:
    """Deviation-versus-smoothed-temperature curve with standard error and 95% band."""
    return C.response_curve(deviation_vs_persistence(spark, folder, municipality), []).select(*_BAND_COLUMNS, "edf")


def seasonal_response_curves(spark: SparkSession, folder: str,
                             municipality: str | None = DEFAULT_MUNICIPALITY) -> DataFrame:
    """One deviation-versus-temperature curve per season."""
    pts = deviation_vs_temperature(spark, folder, municipality)
    return C.response_curve(pts, ["season"]).select("season", *_BAND_COLUMNS)


def station_response_curves(spark: SparkSession, folder: str) -> DataFrame:
    """One deviation-versus-temperature curve per station, all municipalities."""
    pts = deviation_vs_temperature(spark, folder, None)
    return C.response_curve(pts, ["station"]).select("station", *_BAND_COLUMNS)
