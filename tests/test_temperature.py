"""Filled series, hot spells, load-weighted means, forecasts, normal load and audits."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows
from thermoload.operators.smoothing import cumulative_weighted_mean, month_chunk
from thermoload.plans import  sensitivity, temperature


def _day(n):
    return dt.date(2016, 1, 30) + dt.timedelta(n)


def test_gaps_take_the_neighbours_and_the_usual_offset(spark):
    climate = spark.createDataFrame(
        [(1, _day(0), 20.0), (1, _day(3), 24.0), (2, _day(0), 22.0), (2, _day(1), 23.0), (2, _day(3), 26.0),
         (3, _day(1), 27.0), (3, _day(3), 30.0), (9, _day(0), 5.0), (9, _day(2), 7.0), (1, None, 1.0)],
        "station long, obs_date date, t_mean double",
    )
    # Station 3 is listed in both states and so is a neighbour of 1 and of 2, which also are each other's.
    stations = spark.createDataFrame([(1, "A"), (1, "A"), (2, "A"), (3, "A"), (3, "B"), (4, "B")], "station long, state string")
    rows = {(r.station, r.obs_date): (r.t_filled, r.source) for r in temperature.fill_temperature_series(climate, stations).collect()}
    assert len(rows) == 4 + 4 + 3 + 3
    # Station 1 lies 2 and 4 below its neighbours (22; 26 and 30), so 3 below on average.
    assert rows[1, _day(1)] == (25.0 - 3.0, "neighbours")
    assert rows[1, _day(2)] == rows[9, _day(1)] == (None, "none")
    assert rows[3, _day(3)] == (30.0, "observed")


def test_spells_run_over_months_and_break_at_gaps(spark):
    temps = [26.0, 25.0, 30.0, 24.9, 25.0, None, 27.0]
    climate = spark.createDataFrame([(1, _day(i), t) for i, t in enumerate(temps)], "station long, obs_date date, t_mean double")
    got = {r.obs_date: r.spell_day for r in temperature.hot_spell_days(climate).collect()}
    assert got == {_day(0): 1, _day(1): 2, _day(2): 3, _day(4): 1, _day(6): 1}


def test_weighted_mean_follows_its_definition(spark):
    rows = [(i % 3, _day(i // 3), [None, 1.0 * i][i % 7 != 0], [-1.0, 0.0, None, 5.0, i + 0.5][i % 5]) for i in range(600)]
    df = spark.createDataFrame(rows, "k int, d date, x double, w double")
    out = cumulative_weighted_mean(df, "x", "w", ["k"], ["d"], month_chunk("d"), weight_sum="total").collect()
    assert len(out) == 600
    for r in out[::37]:
        past = [(x, w) for k, d, x, w in rows if k == r.k and d <= r.d and x is not None and w is not None and w > 0]
        total = sum(w for _, w in past)
        assert math.isclose(r.total, total, rel_tol=1e-12)
        assert r.weighted_mean == (pytest.approx(sum(x * w for x, w in past) / total) if past else None)


def test_choices_of_baseline_share_one_pass(spark):
    """The working days are kept once for all choices, and every day is compared with its usual deviation."""
    days = [(1, "A", _day(n).isoformat(), _day(n), 20.5 + n, 100.0 + n) for n in range(4)]
    working = spark.createDataFrame(days, "station long, state string, date_text string, obs_date date, t_mean double, load_gwh double")
    state_load = spark.createDataFrame([("A", _day(n), 10.0 + n) for n in range(4)], "state string, obs_date date, state_mw double")
    found = sensitivity.deviations_by_choice(working, state_load)
    assert "Union" not in found._jdf.queryExecution().optimizedPlan().toString()
    rows = found.collect()
    assert len(rows) == 4 * 9
    assert all(r.deviation == r.usual for r in rows if (r.decay, r.mild_low) == (0.995, 20.0))
    # Only the days of 21.5, 22.5 and 23.5 degrees count between 21 and 24, so the first day has no baseline there.
    assert [r.deviation for r in rows if r.obs_date == _day(0) and r.mild_low == 21.0] == [None] * 3
