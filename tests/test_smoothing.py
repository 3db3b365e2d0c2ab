"""Weighted means along series: brute force, pandas ewm, long gaps, ties, partitioning."""

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from thermoload.operators.smoothing import MeanSpec, month_chunk, series_means


def _brute(pos, x, d):
    out = []
    valid = ~np.isnan(x)
    for r in range(len(pos)):
        sel = (pos <= pos[r]) & valid
        if not sel.any():
            out.append(np.nan)
            continue
        w = d ** (pos[r] - pos[sel]).astype(float)
        out.append((w * x[sel]).sum() / w.sum())
    return np.array(out)


def _run(spark, rows, decays=(0.4, 0.995, 1.0), partitions=None):
    df = spark.createDataFrame(rows, "k long, d date, t string, x double")
    if partitions:
        df = df.repartition(partitions)
    specs = [MeanSpec(f"m{i}", F.col("x"), F.col("x").isNotNull(), d) for i, d in enumerate(decays)]
    return series_means(df, ["k"], ["d", "t"], month_chunk("d"), specs).toPandas()


def test_long_series_with_gap_matches_pandas_and_brute_force(spark):
    rng = np.random.default_rng(7)
    n = 6000
    x = rng.uniform(15, 35, n)
    x[rng.random(n) < 0.3] = np.nan
    x[:3] = np.nan
    x[2000:3500] = np.nan
    days = np.sort(rng.choice(np.arange(30000), n, replace=False))
    rows = [(1, dt.date(1950, 1, 1) + dt.timedelta(days=int(d)), "a", None if np.isnan(v) else float(v))
            for d, v in zip(days, x)]
    out = _run(spark, rows).sort_values("d").reset_index(drop=True)
    assert (out["pos"].to_numpy() == np.arange(1, n + 1)).all()
    for i, d in enumerate((0.4, 0.995, 1.0)):
        got = out[f"m{i}"].to_numpy(dtype=float)
        ref = pd.Series(x).ewm(alpha=1 - d, adjust=True, ignore_na=False).mean().to_numpy() if d < 1 else \
            _brute(np.arange(1, n + 1), x, 1.0)
        assert np.isfinite(got[3:]).all() and np.isnan(got[:3]).all()
        np.testing.assert_allclose(got[3:], ref[3:], rtol=1e-12)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400), st.sampled_from(["a", "b"]),
                          st.one_of(st.none(), st.floats(-50, 50, allow_nan=False))), min_size=1, max_size=60),
       st.integers(1, 5))
def test_ties_and_partitioning_do_not_matter(spark, data, partitions):
    rows = [(k % 2, dt.date(2000, 1, 1) + dt.timedelta(days=day), t, v) for k, (day, t, v) in enumerate(data)]
    out = _run(spark, rows, partitions=partitions)
    for k, g in out.groupby("k"):
        keys = list(zip(g["d"], g["t"]))
        order = sorted(set(keys))
        pos = np.array([order.index(kk) + 1 for kk in keys])
        assert (g["pos"].to_numpy() == pos).all()
        x = g["x"].to_numpy(dtype=float)
        for i, d in enumerate((0.4, 0.995, 1.0)):
            ref = _brute(pos, x, d)
            got = g[f"m{i}"].to_numpy(dtype=float)
            assert (np.isnan(ref) == np.isnan(got)).all()
            ok = ~np.isnan(ref)
            np.testing.assert_allclose(got[ok], ref[ok], rtol=1e-10, atol=1e-12)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(0, 40, allow_nan=False)), min_size=2, max_size=80),
       st.integers(1, 79))
def test_later_rows_never_change_earlier_ones(spark, values, cut):
    cut = min(cut, len(values) - 1)
    rows = [(1, dt.date(2001, 1, 1) + dt.timedelta(days=3 * i), "a", v) for i, v in enumerate(values)]
    full = _run(spark, rows).sort_values("d").reset_index(drop=True)
    head = _run(spark, rows[:cut]).sort_values("d").reset_index(drop=True)
    for c in ("pos", "m0", "m1", "m2"):
        np.testing.assert_allclose(full[c].to_numpy(dtype=float)[:cut], head[c].to_numpy(dtype=float), rtol=1e-12)


def test_only_running_sums_are_kept_on_disk(spark):
    df = spark.createDataFrame([(1, dt.date(2016, 1, 1), 2.0), (1, dt.date(2016, 1, 2), 4.0)], "k int, d date, x double")
    spec = MeanSpec("m", F.col("x"), F.col("x").isNotNull(), 0.5)
    means = series_means(df, ["k"], ["d"], month_chunk("d"), [spec])
    kept = means._jdf.queryExecution().analyzed().toString()
    assert "LogicalRDD" in kept and "__wx0" not in kept
    assert [round(r.m, 9) for r in means.orderBy("d").collect()] == [2.0, round(5 / 1.5, 9)]
