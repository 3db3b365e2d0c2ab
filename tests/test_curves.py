"""Response curves: exact reproduction, recovery of a planted curve, NumPy parity."""

import math

import numpy as np

from thermoload.functions.stats import t_quantile
from thermoload.operators import curves as C


def _points(spark, x, y, group=None):
    rows = [(float(a), float(b)) if group is None else (group, float(a), float(b)) for a, b in zip(x, y)]
    schema = "x double, y double" if group is None else "g string, x double, y double"
    return spark.createDataFrame(rows, schema)


def test_t_quantile_known_values():
    assert math.isclose(t_quantile(0.975, 10), 2.228138852, rel_tol=1e-8)
    assert math.isclose(t_quantile(0.975, 1), 12.70620474, rel_tol=1e-8)
    assert math.isclose(t_quantile(0.975, 1e6), 1.959966, rel_tol=1e-5)


def test_loess_reproduces_a_quadratic_exactly(spark):
    x = np.linspace(10, 35, 400)
    y = 0.002 * (x - 22) ** 2
    out = C.loess_curve(_points(spark, x, y), []).orderBy("k").toPandas()
    assert len(out) == 80 and (out["n"] == 400).all()
    np.testing.assert_allclose(out["fit"], 0.002 * (out["x"] - 22) ** 2, atol=1e-10)


def test_spark_loess_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(12, 34, 300)
    y = 0.002 * (x - 22) ** 2 + rng.normal(0, 0.01, 300)
    x[:20] = np.round(x[:20])  # ties in x
    out = C.loess_curve(_points(spark, x, y), []).orderBy("k").toPandas()
    L, ok = C.loess_smoother(x, out["x"].to_numpy())
    np.testing.assert_allclose(out["fit"].to_numpy()[ok], (L @ y)[ok], rtol=1e-8, atol=1e-12)


def test_response_curve_switches_method_and_recovers(spark):
    rng = np.random.default_rng(5)
    frames = []
    for g, n in (("small", 999), ("large", 1000)):
        x = rng.uniform(12, 34, n)
        y = 0.002 * (x - 22) ** 2 + rng.normal(0, 0.005, n)
        frames.append(_points(spark, x, y, g))
    pts = frames[0].unionByName(frames[1])
    out = C.response_curve(pts, ["g"]).toPandas()
    methods = out.groupby("g")["method"].unique()
    assert list(methods["small"]) == ["loess"] and list(methods["large"]) == ["spline"]
    for _, r in out.iterrows():
        truth = 0.002 * (r["x"] - 22) ** 2
        assert abs(r["fit"] - truth) < 0.01
        assert r["lower"] <= r["fit"] <= r["upper"]
        assert r["se"] > 0


def test_spline_needs_ten_distinct_values(spark):
    x = np.repeat(np.arange(9.0), 20)
    out = C.spline_curve(_points(spark, x, x * 0.1), []).toPandas()
    assert len(out) == 80 and out["fit"].isna().all()


def test_loess_null_for_tiny_groups(spark):
    out = C.loess_curve(_points(spark, [1.0, 2.0], [1.0, 2.0]), []).toPandas()
    assert out["fit"].isna().all() and (out["n"] == 2).all()


def test_bracketed_bandwidth_matches_exact_ranking(spark, monkeypatch):
    rng = np.random.default_rng(11)
    x = np.round(rng.uniform(12, 34, 1500), 1)  # many ties
    y = 0.002 * (x - 22) ** 2 + rng.normal(0, 0.01, 1500)
    exact = C.loess_curve(_points(spark, x, y), []).orderBy("k").toPandas()
    monkeypatch.setattr(C, "EXACT_RANK_LIMIT", 100)
    bracketed = C.loess_curve(_points(spark, x, y), []).orderBy("k").toPandas()
    np.testing.assert_allclose(bracketed["fit"], exact["fit"], rtol=1e-12)


def test_spline_penalty_is_the_integrated_squared_second_derivative():
    rng = np.random.default_rng(0)
    knots = np.sort(rng.uniform(10, 30, 10))
    Fp, S = C._spline_matrices(knots)
    beta = rng.normal(size=10)
    xs = np.linspace(knots[0], knots[-1], 200001)
    f = C.spline_basis(xs, knots, Fp) @ beta
    h = xs[1] - xs[0]
    f2 = np.gradient(np.gradient(f, h), h)
    assert math.isclose(beta @ S @ beta, np.trapezoid(f2[5:-5] ** 2, xs[5:-5]), rel_tol=1e-5)
    np.testing.assert_allclose(C.spline_basis(knots, knots, Fp) @ beta, beta, atol=1e-12)


def test_smoothing_reaches_the_straight_line_and_matches_a_dense_search():
    rng = np.random.default_rng(8)
    x = np.sort(rng.uniform(10, 35, 400))
    knots = np.quantile(x, np.linspace(0, 1, C.KNOTS))
    Fp, S = C._spline_matrices(knots)
    X = C.spline_basis(x, knots, Fp)

    def gcv(y, lam):
        M = np.linalg.inv(X.T @ X + lam * S)
        edf = np.trace(M @ X.T @ X)
        return len(y) * ((y - X @ (M @ X.T @ y)) ** 2).sum() / (len(y) - edf) ** 2

    lines = 0
    for curve in [0, 0, 0, 0, 0, 0, 1, 1]:
        y = 0.3 * x + curve * np.sin(x / 3) + rng.normal(size=400)
        _, beta, edf, rss = C._gcv_fit(X.T @ X, X.T @ y, y @ y, 400, S)
        reached = 400 * rss / (400 - edf) ** 2
        assert reached <= min(gcv(y, 10.0**t) for t in np.arange(-4, 7, 0.1)) * (1 + 1e-6)
        np.testing.assert_allclose(((y - X @ beta) ** 2).sum(), rss, rtol=1e-9)
        if edf == 2:
            lines += 1
            np.testing.assert_allclose(X @ beta, np.polyval(np.polyfit(x, y, 1), x), atol=1e-8)
    assert lines
