"""Small steps that callers combine into their own jobs."""

import datetime as dt

from pyspark.sql import functions as F

from thermoload.operators import prepare as P
from thermoload.operators.daily import daily_climate_from_readings


def test_names_keys_and_order(spark):
    df = spark.createDataFrame([(" 12", 2.0), ("</pre>", 1.0), ("7", None), ("12", 1.0)], "`Cod Estacao` string, `Temp Max` double")
    named = P.normalize_column_names(df)
    assert named.columns == ["cod_estacao", "temp_max"]
    rows = P.drop_invalid_keys(P.conform_columns(named, {"cod_estacao": "station", "temp_max": "t_max"}), "station")
    assert [tuple(r) for r in P.order_series(rows, ["station"], ["t_max"]).collect()] == [(7, None), (12, 1.0), (12, 2.0)]
    late = spark.createDataFrame([(1, None), (None, 1.0), (1, 2.0)], "k int, v double")
    assert [tuple(r) for r in P.order_series(late, ["k"], ["v"]).collect()] == [(1, 2.0), (1, None), (None, 1.0)]


def test_filters_and_masks(spark):
    days = [dt.date(2009, 12, 31), dt.date(2010, 1, 2), dt.date(2010, 1, 4), None]
    df = spark.createDataFrame([(d, v) for d, v in zip(days, [20.0, 22.0, float("nan"), 0.0])], "obs_date date, v double")
    assert P.filter_years(df, first=2010, last=2010).count() == 2
    assert [r.obs_date for r in P.filter_weekdays(df).collect()] == [days[0], days[2]]
    masked = df.select(P.mask_to_band(F.col("v"), F.col("v")).alias("m"), P.normalize_missing(F.col("v"), True).alias("n")).collect()
    assert [r.m for r in masked] == [None, 22.0, None, None]
    assert [r.n for r in masked] == [20.0, 22.0, None, None]


def test_dates_are_read_once_per_station_day(spark):
    """A condition on the date is checked after the readings are grouped, not on every reading."""
    columns = "feed string, station long, data string, hora string, tempmaxima string, tempminima string, temp_comp_media string, "
    columns += "umidade_relativa_media string, velocidade_do_vento_media string"
    rows = [("main", 1, day, "0000", "20", "10", "15", "50", "1") for day in ("01/02/2011", "01/02/2011", "31/02/2011")]
    dated = daily_climate_from_readings(spark.createDataFrame(rows, columns)).where("obs_date is not null")
    assert [(r.station, r.obs_date) for r in dated.collect()] == [(1, dt.date(2011, 2, 1))]
    below_grouping = dated._jdf.queryExecution().optimizedPlan().toString().split("Aggregate", 1)[1]
    assert "[/. -]" not in below_grouping
