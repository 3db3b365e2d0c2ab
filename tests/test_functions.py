"""Column functions: numbers, dates, seasons, weekdays, deviations."""

import datetime as dt

from pyspark.sql import functions as F

from thermoload.functions import (
    is_weekday,
    label_season,
    parse_day_first,
    parse_measure,
    parse_year_first,
    relative_deviation,
)
from thermoload.functions.parsing import date_from_parts


def _col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_measure(spark):
    values = [" 12 ", "1e2", "", "NA", "NaN", "1,5", "1f", "0x1A", "215e-1", "-3.5", "12..5", None]
    assert _col(spark, values, parse_measure) == [12.0, 100.0, None, None, None, None, None, None, 21.5, -3.5,
                                                  None, None]


def test_parse_day_first(spark):
    values = ["01/02/2016", "1-2-2016", "31/02/2016", "05.03.12", "5 3 2012", "05032012", "01/01/69", "#N/D", None,
              "2016-02-01"]
    assert _col(spark, values, parse_day_first) == [
        dt.date(2016, 2, 1), dt.date(2016, 2, 1), None, dt.date(2012, 3, 5), dt.date(2012, 3, 5),
        dt.date(2012, 3, 5), dt.date(1969, 1, 1), None, None, None,
    ]


def test_parse_year_first(spark):
    values = ["2016-02-09", "2014/03/04", "2019-3-5", "2013-02-30", "20160209", None, "09/02/2016"]
    assert _col(spark, values, parse_year_first) == [
        dt.date(2016, 2, 9), dt.date(2014, 3, 4), dt.date(2019, 3, 5), None, dt.date(2016, 2, 9), None, None,
    ]


def test_date_from_parts_rejects_impossible_dates(spark):
    df = spark.createDataFrame([(2015, 2, 29), (2016, 2, 29), (2011, 4, 31)], "y int, m int, d int")
    got = [r[0] for r in df.select(date_from_parts("y", "m", "d")).collect()]
    assert got == [None, dt.date(2016, 2, 29), None]


def test_seasons_put_july_in_the_rest_group(spark):
    dates = [dt.date(2016, m, 15) for m in range(1, 13)]
    got = _col(spark, dates, label_season, "date")
    assert got == ["Verão"] * 3 + ["Outono/Primavera"] * 2 + ["Inverno", "Outono/Primavera", "Inverno", "Inverno"] \
        + ["Outono/Primavera"] * 3


def test_weekdays(spark):
    dates = [dt.date(2016, 1, d) for d in range(4, 11)]  # Monday to Sunday
    assert _col(spark, dates, is_weekday, "date") == [True] * 5 + [False] * 2


def test_relative_deviation_is_null_for_zero_or_missing_baseline(spark):
    df = spark.createDataFrame([(110.0, 100.0), (1.0, 0.0), (None, 1.0), (1.0, None)], "a double, b double")
    got = [r[0] for r in df.select(relative_deviation("a", "b")).collect()]
    assert got[0] == 0.1 or abs(got[0] - 0.1) < 1e-12
    assert got[1:] == [None, None, None]


def test_day_first_text_is_put_year_first_once(spark):
    """Reading a date needs no formatter and no repeated splitting of the text."""
    df = spark.createDataFrame([("1/2/68",), ("1.2.69",), ("1 2-1999",), ("01022011\n",), ("2011-02-01",)], "c string")
    days = df.select(parse_day_first("c").alias("d"))
    plan = days._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "split(" not in plan and "format_string" not in plan
    assert [str(r.d) for r in days.collect()] == ["2068-02-01", "1969-02-01", "1999-02-01", "2011-02-01", "None"]
