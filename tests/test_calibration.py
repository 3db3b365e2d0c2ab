"""Temperature bias of stations against their neighbours."""

import datetime as dt

import pytest

from compare import assert_same_rows, duckdb_rows
from thermoload.plans import calibration as C


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = duckdb_rows(folder, C.STATION_TEMPERATURE_BIAS_SQL)
    assert_same_rows(C.station_temperature_bias(spark, folder), expected, rel=1e-8)


def test_bias_against_the_median_of_the_others(spark):
    first, second = dt.date(2016, 1, 4), dt.date(2016, 1, 5)
    climate = spark.createDataFrame(
        [(1, first, 20.0), (2, first, 22.0), (3, first, 30.0), (4, first, 23.0),
         (1, second, 21.0), (1, second, 23.0), (2, second, 25.0), (3, second, None), (5, first, 9.0), (1, None, 99.0)],
        "station long, obs_date date, t_mean double",
    )
    stations = spark.createDataFrame(
        [(1, "A"), (1, "A"), (2, "A"), (3, "A"), (4, "A"), (5, "B"), (4, None)], "station long, municipality string"
    )
    got = {r["station"]: (r["municipality"], r["year"], r["days"], r["bias"])
           for r in C.temperature_bias(climate, stations).collect()}
    # First day: medians of the others are 23, 23, 22 and 22; second day: 22 against 25.
    assert got == {1: ("A", 2016, 2, -3.0), 2: ("A", 2016, 2, 1.0), 3: ("A", 2016, 1, 8.0), 4: ("A", 2016, 1, 1.0)}
