"""Smoothed response curves evaluated on an even 80-point grid, per group.

* :func:`loess_curve`: local quadratic regression (tricube weights over the
  nearest ``floor(span * n)`` points).  Runs as Spark joins and grouped sums:
  points are paired with their group's grid (a small table), the bandwidth is
  the q-th smallest distance per grid point, and the weighted moments are
  partial aggregates, solved in closed form per grid point.
* :func:`spline_curve`: penalized natural cubic regression spline with ten
  knots at quantiles of the distinct x values, smoothness chosen by
  generalized cross-validation.  The data enter only through the sufficient
  statistics X'X, X'y and y'y, accumulated per partition and summed per
  group; the small solve runs per group in pandas.
* :func:`response_curve`: the curve with standard error and 95% band,
  LOESS for groups under 1,000 points (each such group is solved in one task
  with NumPy, which bounds its size) and the spline from 1,000 points on.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoload.functions.stats import t_quantile
from thermoload.operators.joins import maybe_broadcast
from thermoload.operators.smoothing import series_means
from thermoload.session import ship_package

GRID_POINTS = 80
SPAN = 0.75
KNOTS = 10
LOESS_LIMIT = 1000
LEVEL = 0.95
GRID_BROADCAST_ROWS = 5_000_000


def _finite(c: str) -> F.Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) < float("inf"))


def _clean(points: DataFrame, keys: Sequence[str], x: str, y: str) -> tuple[DataFrame, list[str]]:
    """Finite points as (keys, x, y); an empty key list becomes one constant group."""
    keys = list(keys)
    pts = points.where(_finite(x) & _finite(y)).select(
        *keys, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    if not keys:
        pts = pts.withColumn("__group", F.lit(0))
        keys = ["__group"]
    return pts, keys


def curve_grid(points: DataFrame, keys: Sequence[str], points_n: int = GRID_POINTS) -> DataFrame:
    """Per group: n, min and max x, and the grid rows k = 1..80 with their x."""
    stats = points.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("x_min"), F.max("x").alias("x_max")
    )
    k = F.explode(F.sequence(F.lit(1), F.lit(points_n))).alias("k")
    grid = stats.select(*keys, "n", "x_min", "x_max", k)
    gx = F.col("x_min") + (F.col("k") - 1) * (F.col("x_max") - F.col("x_min")) / F.lit(points_n - 1)
    return grid.withColumn("g", gx).withColumn("k", F.col("k").cast("int"))


def _solve_quadratic_intercept(m: dict[str, F.Column]) -> tuple[F.Column, F.Column]:
    """Intercept of a weighted quadratic fit from moments, by Cramer's rule.

    ``m`` holds s0..s4 (sum w u^p) and t0..t2 (sum w y u^p).  Returns the
    intercept and a flag for a numerically singular system.
    """
    s0, s1, s2, s3, s4 = (m[f"s{i}"] for i in range(5))
    t0, t1, t2 = m["t0"], m["t1"], m["t2"]
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    num = t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)
    scale = s0 * s2 * s4
    singular = (scale <= 0) | (F.abs(det) <= F.lit(1e-10) * F.abs(scale))
    return F.when(~singular, num / det), singular


# Groups up to this size rank distances exactly in one window per grid point;
# larger ones first bracket the wanted rank with approximate quantiles.
EXACT_RANK_LIMIT = 100_000
_RANK_ACCURACY = 1_000_000


def _exact_bandwidth(pairs: DataFrame, keys: list[str], span: float) -> DataFrame:
    q = F.floor(F.lit(span) * F.col("n"))
    w_rank = Window.partitionBy(*keys, "k").orderBy("d")
    ranked = pairs.withColumn("__r", F.row_number().over(w_rank))
    return ranked.where(F.col("__r") == q).select(*keys, "k", F.col("d").alias("h"))


def bandwidths(pairs: DataFrame, keys: list[str], span: float = SPAN) -> DataFrame:
    """The q-th smallest distance d per (group, k), q = floor(span * n), exactly.

    Small groups rank their distances in a window.  Large groups bracket the
    rank with two approximate quantiles (rank error at most n / 1e6), count
    the distances below the bracket, and rank only the few inside it, so no
    task sorts a whole large group.  Cells whose bracket misses the rank fall
    back to the exact window.
    """
    small = pairs.where(F.col("n") <= EXACT_RANK_LIMIT)
    large = pairs.where(F.col("n") > EXACT_RANK_LIMIT)
    exact = _exact_bandwidth(small, keys, span)
    slack = 2.0 / _RANK_ACCURACY + 1.0 / EXACT_RANK_LIMIT
    bracket = large.groupBy(*keys, "k").agg(
        F.first("n").alias("n"),
        F.percentile_approx("d", [max(0.0, span - slack), min(1.0, span + slack)], _RANK_ACCURACY).alias("b"),
    ).select(*keys, "k", "n", F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi"))
    bracket = maybe_broadcast(bracket, GRID_BROADCAST_ROWS)
    tagged = large.drop("n").join(bracket, [*keys, "k"], "inner")
    counts = tagged.groupBy(*keys, "k").agg(
        F.first("n").alias("n"),
        F.count(F.when(F.col("d") < F.col("lo"), 1)).alias("below"),
        F.count(F.when(F.col("d") <= F.col("hi"), 1)).alias("upto"),
    )
    q = F.floor(F.lit(span) * F.col("n"))
    counts = counts.withColumn("need", q - F.col("below")).withColumn(
        "ok", (F.col("need") >= 1) & (q <= F.col("upto"))
    )
    counts = maybe_broadcast(counts, GRID_BROADCAST_ROWS)
    inside = tagged.where((F.col("d") >= F.col("lo")) & (F.col("d") <= F.col("hi"))).join(
        counts.where("ok").select(*keys, "k", "need"), [*keys, "k"], "inner"
    )
    w_rank = Window.partitionBy(*keys, "k").orderBy("d")
    picked = inside.withColumn("__r", F.row_number().over(w_rank)).where(F.col("__r") == F.col("need"))
    refined = picked.select(*keys, "k", F.col("d").alias("h"))
    missed = large.join(counts.where(~F.col("ok")).select(*keys, "k"), [*keys, "k"], "left_semi")
    return exact.unionByName(refined).unionByName(_exact_bandwidth(missed, keys, span))


def loess_curve(points: DataFrame, keys: Sequence[str], x: str = "x", y: str = "y", span: float = SPAN,
                points_n: int = GRID_POINTS) -> DataFrame:
    """LOESS fit on the grid: one row per (group, k) with x, fit and n.

    The bandwidth h at a grid point is the q-th smallest |x - g| with
    q = floor(span * n); the fit is NULL when h = 0, when the weighted
    system is singular or when n < 3.
    """
    pts, keys = _clean(points, keys, x, y)
    grid = curve_grid(pts, keys, points_n)
    g = maybe_broadcast(grid.select(*keys, "k", "g", "n"), GRID_BROADCAST_ROWS)
    pairs = pts.join(g, keys, "inner").withColumn("d", F.abs(F.col("x") - F.col("g")))
    h = bandwidths(pairs, keys, span)
    weighted = pairs.join(h, [*keys, "k"], "left")
    ratio = F.col("d") / F.col("h")
    w = F.when((F.col("h") > 0) & (F.col("d") < F.col("h")), F.pow(1 - F.pow(ratio, 3), 3)).otherwise(0.0)
    u = F.col("x") - F.col("g")
    weighted = weighted.withColumn("w", w).withColumn("u", u)
    mom = weighted.groupBy(*keys, "k").agg(
        *[F.sum(F.col("w") * F.pow(F.col("u"), i)).alias(f"s{i}") for i in range(5)],
        *[F.sum(F.col("w") * F.col("y") * F.pow(F.col("u"), i)).alias(f"t{i}") for i in range(3)],
        F.first("h", ignorenulls=True).alias("h"),
    )
    fit, _ = _solve_quadratic_intercept({c: F.col(c) for c in [f"s{i}" for i in range(5)] + ["t0", "t1", "t2"]})
    mom = mom.withColumn("fit", F.when((F.col("h") > 0), fit))
    out = grid.join(mom.select(*keys, "k", "fit"), [*keys, "k"], "left")
    out = out.select(*keys, "k", F.col("g").alias("x"),
                     F.when(F.col("n") >= 3, F.col("fit")).alias("fit"), F.col("n").cast("long").alias("n"))
    return out.drop("__group")


# Spline basis -------------------------------------------------------------


def _spline_matrices(knots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Second-derivative map F+ (k x k) and penalty S (k x k) of a natural cubic spline.

    With knot spacings h_j, the interior second derivatives solve B f'' = D b
    for tridiagonal B and second-difference D; the penalty is D' B^-1 D.
    """
    k = len(knots)
    h = np.diff(knots)
    D = np.zeros((k - 2, k))
    B = np.zeros((k - 2, k - 2))
    for i in range(k - 2):
        D[i, i] = 1.0 / h[i]
        D[i, i + 1] = -1.0 / h[i] - 1.0 / h[i + 1]
        D[i, i + 2] = 1.0 / h[i + 1]
        B[i, i] = (h[i] + h[i + 1]) / 3.0
        if i + 1 < k - 2:
            B[i, i + 1] = B[i + 1, i] = h[i + 1] / 6.0
    Binv_D = np.linalg.solve(B, D)
    Fp = np.vstack([np.zeros(k), Binv_D, np.zeros(k)])
    S = D.T @ Binv_D
    return Fp, S


def spline_basis(xv: np.ndarray, knots: np.ndarray, Fp: np.ndarray) -> np.ndarray:
    """Rows of the cubic regression spline basis (values at knots as coefficients)."""
    k = len(knots)
    j = np.clip(np.searchsorted(knots, xv, side="right") - 1, 0, k - 2)
    x0, x1 = knots[j], knots[j + 1]
    h = x1 - x0
    am, ap = (x1 - xv) / h, (xv - x0) / h
    cm = ((x1 - xv) ** 3 / h - h * (x1 - xv)) / 6.0
    cp = ((xv - x0) ** 3 / h - h * (xv - x0)) / 6.0
    X = cm[:, None] * Fp[j] + cp[:, None] * Fp[j + 1]
    rows = np.arange(len(xv))
    X[rows, j] += am
    X[rows, j + 1] += ap
    return X


def _interpolated_positions(m: int, knots: int = KNOTS) -> list[float]:
    return [1 + (j - 1) * (m - 1) / (knots - 1) for j in range(1, knots + 1)]


def spline_knots(points: DataFrame, keys: Sequence[str], knots: int = KNOTS) -> DataFrame:
    """Knots per group at positions 1 + (j-1)(m-1)/9 of the sorted distinct x values.

    Distinct values are ranked in chunks of one degree of x, so a large group
    is not sorted in one task; only the values at the needed ranks are kept.
    """
    keys = list(keys)
    distinct = points.select(*keys, "x").distinct()
    ranked = series_means(distinct, keys, ["x"], F.floor("x"), [], position="pos")
    m = distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("m"))
    need = m.select(*keys, "m", F.explode(F.sequence(F.lit(1), F.lit(knots))).alias("j"))
    p = F.lit(1.0) + (F.col("j") - 1) * (F.col("m") - 1) / F.lit(float(knots - 1))
    need = need.select(*keys, "m", "j", F.floor(p).alias("lo"), F.ceil(p).alias("hi"), (p - F.floor(p)).alias("fr"))
    wanted = need.select(*keys, F.explode(F.array("lo", "hi")).alias("pos")).distinct()
    vals = ranked.join(maybe_broadcast(wanted, GRID_BROADCAST_ROWS), [*keys, "pos"], "inner").select(*keys, "pos", "x")
    lo = vals.withColumnRenamed("pos", "lo").withColumnRenamed("x", "x_lo")
    hi = vals.withColumnRenamed("pos", "hi").withColumnRenamed("x", "x_hi")
    knot = need.join(lo, [*keys, "lo"], "left").join(hi, [*keys, "hi"], "left")
    knot = knot.select(*keys, "m", "j", (F.col("x_lo") + F.col("fr") * (F.col("x_hi") - F.col("x_lo"))).alias("knot"))
    return knot.groupBy(*keys).agg(
        F.first("m").alias("m"),
        F.transform(F.array_sort(F.collect_list(F.struct("j", "knot"))), lambda s: s["knot"]).alias("knots"),
    )


STATS_SCHEMA = "keyjson string, stats array<double>"


def _suff_stats_fn(keys: list[str]):
    import json

    def run(batches):
        acc: dict[str, np.ndarray] = {}
        cache: dict[str, tuple] = {}
        for pdf in batches:
            for kj, part in pdf.groupby("__key", sort=False):
                if kj not in cache:
                    kn = np.asarray(part["knots"].iloc[0], dtype=float)
                    if len(kn) < KNOTS or np.any(np.diff(kn) <= 0):
                        cache[kj] = None
                    else:
                        cache[kj] = (kn, _spline_matrices(kn)[0])
                if cache[kj] is None:
                    continue
                kn, Fp = cache[kj]
                X = spline_basis(part["x"].to_numpy(float), kn, Fp)
                yv = part["y"].to_numpy(float)
                s = np.concatenate([(X.T @ X).ravel(), X.T @ yv, [yv @ yv, len(yv)]])
                acc[kj] = acc.get(kj, 0) + s
        if acc:
            yield pd.DataFrame({"keyjson": list(acc), "stats": [v.tolist() for v in acc.values()]})

    return run


def spline_statistics(points: DataFrame, knots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: X'X, X'y, y'y and n of the spline basis, summed over all partitions."""
    keys = list(keys)
    ship_package(points.sparkSession)
    key_json = F.to_json(F.struct(*[F.col(k) for k in keys]))
    kn = maybe_broadcast(knots.select(*keys, "knots"), GRID_BROADCAST_ROWS)
    rows = points.join(kn, keys, "inner").select(key_json.alias("__key"), "x", "y", "knots")
    partial = rows.mapInPandas(_suff_stats_fn(keys), STATS_SCHEMA)
    size = KNOTS * KNOTS + KNOTS + 2
    summed = partial.select("keyjson", F.posexplode("stats").alias("i", "v")).groupBy("keyjson", "i").agg(
        F.sum("v").alias("v")
    )
    packed = summed.groupBy("keyjson").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "v"))), lambda s: s["v"]).alias("stats")
    )
    return packed.where(F.size("stats") == size)


def _gcv_fit(XtX, Xty, yty, n, S):
    """Smoothing parameter minimizing GCV; returns (M^-1, beta, edf, rss).

    In the basis that makes both X'X and the penalty diagonal, a smoothing parameter
    only shrinks each direction by a factor.  The two directions without
    penalty are the straight lines, so an infinite parameter is a candidate like any other.
    """
    try:
        root = np.linalg.inv(np.linalg.cholesky(XtX))
    except np.linalg.LinAlgError:
        root = np.linalg.inv(np.linalg.cholesky(XtX + 1e-12 * np.trace(XtX) * np.eye(len(XtX))))
    penalty, turn = np.linalg.eigh(root @ S @ root.T)
    penalty[:2] = 0.0
    basis = root.T @ turn
    z = basis.T @ Xty

    def shrink(t):
        return 1 / (1 + 10.0**t * penalty / penalty[-1])

    def evaluate(d):
        edf = float(d.sum())
        rss = max(float(yty - (z * z * d * (2 - d)).sum()), 0.0)
        return (n * rss / (n - edf) ** 2 if n > edf else math.inf), edf, rss

    steps = np.arange(-12, 12.01, 0.25)
    best = min(steps, key=lambda t: evaluate(shrink(t))[0])
    lo, hi = best - 0.25, best + 0.25
    phi = (math.sqrt(5) - 1) / 2
    for _ in range(40):
        a, b = hi - phi * (hi - lo), lo + phi * (hi - lo)
        if evaluate(shrink(a))[0] < evaluate(shrink(b))[0]:
            hi = b
        else:
            lo = a
    line = (penalty == 0).astype(float)
    d = min([line, shrink(best), shrink((lo + hi) / 2), np.ones(len(z))], key=lambda d: evaluate(d)[0])
    gcv, edf, rss = evaluate(d)
    if gcv == math.inf:
        return None
    return (basis * d) @ basis.T, basis @ (d * z), edf, rss


CURVE_FIELDS = [
    ("k", T.IntegerType()), ("x", T.DoubleType()), ("fit", T.DoubleType()), ("se", T.DoubleType()),
    ("lower", T.DoubleType()), ("upper", T.DoubleType()), ("method", T.StringType()), ("n", T.LongType()),
    ("edf", T.DoubleType()),
]


def _curve_schema(points: DataFrame, keys: Sequence[str]) -> T.StructType:
    fields = [points.schema[k] for k in keys]
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in fields]
                        + [T.StructField(n, t, True) for n, t in CURVE_FIELDS])


def _grid(xmin: float, xmax: float, points_n: int = GRID_POINTS) -> np.ndarray:
    return xmin + np.arange(points_n) * (xmax - xmin) / (points_n - 1)


def _t_value(df, level=LEVEL) -> float:
    return t_quantile(0.5 + level / 2, df) if df > 0 else float("nan")


def _band(fit, se, t):
    return fit - t * se, fit + t * se


def _empty_curve(keyvals, grid, n, method):
    rows = []
    for k, g in enumerate(grid, start=1):
        rows.append((*keyvals, k, float(g), None, None, None, None, method, n, None))
    return rows


def spline_rows(keyvals, stats, knots, xmin, xmax, n, m, points_n=GRID_POINTS):
    """Grid rows of the spline curve with standard error and band, from the statistics."""
    grid = _grid(xmin, xmax, points_n)
    if knots is None or m is None or m < KNOTS or stats is None:
        return _empty_curve(keyvals, grid, n, "spline")
    kn = np.asarray(knots, float)
    Fp, S = _spline_matrices(kn)
    st = np.asarray(stats, float)
    XtX = st[: KNOTS * KNOTS].reshape(KNOTS, KNOTS)
    Xty = st[KNOTS * KNOTS: KNOTS * KNOTS + KNOTS]
    yty = st[KNOTS * KNOTS + KNOTS]
    res = _gcv_fit(XtX, Xty, yty, n, S)
    if res is None:
        return _empty_curve(keyvals, grid, n, "spline")
    Minv, beta, edf, rss = res
    Bg = spline_basis(grid, kn, Fp)
    fit = Bg @ beta
    V = Minv @ XtX @ Minv
    sigma = math.sqrt(rss / (n - edf)) if n - edf > 0 else float("nan")
    se = sigma * np.sqrt(np.maximum(np.einsum("ij,jk,ik->i", Bg, V, Bg), 0.0))
    lo, hi = _band(fit, se, _t_value(n - edf))
    return [(*keyvals, k + 1, float(grid[k]), float(fit[k]), _f(se[k]), _f(lo[k]), _f(hi[k]), "spline", n, edf)
            for k in range(len(grid))]


def _f(v):
    v = float(v)
    return v if math.isfinite(v) else None


def loess_smoother(x: np.ndarray, at: np.ndarray, span: float = SPAN,
                   block: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """LOESS weight rows l(g) for each evaluation point (fit = l @ y) and a validity mask.

    Evaluation points are processed in blocks with batched 3x3 solves.
    """
    n = len(x)
    q = int(math.floor(span * n))
    L = np.full((len(at), n), np.nan)
    ok = np.zeros(len(at), dtype=bool)
    if n < 3 or q < 1:
        return L, ok
    for start in range(0, len(at), block):
        g = at[start:start + block]
        u = x[None, :] - g[:, None]
        d = np.abs(u)
        h = np.partition(d, q - 1, axis=1)[:, q - 1]
        with np.errstate(divide="ignore", invalid="ignore"):
            r = d / h[:, None]
        w = np.where((h[:, None] > 0) & (d < h[:, None]), (1 - r**3) ** 3, 0.0)
        s = [np.sum(w * u**p, axis=1) for p in range(5)]
        A = np.stack([np.stack([s[0], s[1], s[2]], -1), np.stack([s[1], s[2], s[3]], -1),
                      np.stack([s[2], s[3], s[4]], -1)], -2)
        scale = s[0] * s[2] * s[4]
        det = np.linalg.det(A)
        good = (h > 0) & (scale > 0) & (np.abs(det) > 1e-10 * np.abs(scale))
        if not good.any():
            continue
        Ainv = np.linalg.inv(np.where(good[:, None, None], A, np.eye(3)))
        c = Ainv[:, 0, :]
        rows = (c[:, 0:1] + c[:, 1:2] * u + c[:, 2:3] * u * u) * w
        idx = np.arange(start, start + len(g))[good]
        L[idx] = rows[good]
        ok[idx] = True
    return L, ok


def loess_rows(keyvals, x, y, points_n=GRID_POINTS, span=SPAN):
    """Grid rows of the LOESS curve with standard error and band (one group, in memory)."""
    n = len(x)
    grid = _grid(float(x.min()), float(x.max()), points_n)
    Lg, okg = loess_smoother(x, grid, span)
    Lp, okp = loess_smoother(x, x, span)
    edf = float(np.trace(Lp)) if okp.all() else None
    sigma = None
    if edf is not None and n - edf > 0:
        resid = y - Lp @ y
        sigma = math.sqrt(float(resid @ resid) / (n - edf))
    t = _t_value(n - edf) if sigma is not None else float("nan")
    rows = []
    for k in range(points_n):
        if not okg[k]:
            rows.append((*keyvals, k + 1, float(grid[k]), None, None, None, None, "loess", n, None))
            continue
        fit = float(Lg[k] @ y)
        if sigma is None:
            rows.append((*keyvals, k + 1, float(grid[k]), fit, None, None, None, "loess", n, edf))
            continue
        se = sigma * math.sqrt(float(Lg[k] @ Lg[k]))
        lo, hi = _band(fit, se, t)
        rows.append((*keyvals, k + 1, float(grid[k]), fit, _f(se), _f(lo), _f(hi), "loess", n, edf))
    return rows


def response_curve(points: DataFrame, keys: Sequence[str], x: str = "x", y: str = "y",
                   loess_limit: int = LOESS_LIMIT) -> DataFrame:
    """Curve with standard error and 95% band per group, LOESS below ``loess_limit`` points.

    Groups under the limit are gathered (at most ``loess_limit - 1`` points
    each) and solved in one task each; larger groups only contribute
    sufficient statistics to the spline.
    """
    pts, keys = _clean(points, keys, x, y)
    ship_package(points.sparkSession)
    stats = pts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("x_min"), F.max("x").alias("x_max"))
    schema = _curve_schema(pts, keys)
    small_keys = stats.where(F.col("n") < loess_limit).select(*keys)
    large = stats.where(F.col("n") >= loess_limit)

    def loess_group(pdf: pd.DataFrame) -> pd.DataFrame:
        keyvals = tuple(pdf[k].iloc[0] for k in keys)
        rows = loess_rows(keyvals, pdf["x"].to_numpy(float), pdf["y"].to_numpy(float))
        return pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    small_pts = pts.join(maybe_broadcast(small_keys, GRID_BROADCAST_ROWS), keys, "left_semi")
    # The work per group is CPU-bound and the data small, so spread the groups
    # over all task slots instead of letting adaptive execution merge them.
    slots = max(1, 2 * points.sparkSession.sparkContext.defaultParallelism)
    small = small_pts.repartition(slots, *keys).groupBy(*keys).applyInPandas(loess_group, schema)

    large_pts = pts.join(maybe_broadcast(large.select(*keys), GRID_BROADCAST_ROWS), keys, "left_semi")
    knots = spline_knots(large_pts, keys)
    suff = spline_statistics(large_pts, knots, keys)
    key_json = F.to_json(F.struct(*[F.col(k) for k in keys]))
    per_group = large.withColumn("keyjson", key_json).join(knots, keys, "left").join(suff, "keyjson", "left")

    def spline_group(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            keyvals = tuple(r[k] for k in keys)
            knots_v = r["knots"] if isinstance(r["knots"], (list, np.ndarray)) else None
            stats_v = r["stats"] if isinstance(r["stats"], (list, np.ndarray)) else None
            m = None if pd.isna(r["m"]) else int(r["m"])
            out += spline_rows(keyvals, stats_v, knots_v, float(r["x_min"]), float(r["x_max"]), int(r["n"]), m)
        return pd.DataFrame(out, columns=[f.name for f in schema.fields])

    spline = per_group.select(*keys, "n", "x_min", "x_max", "m", "knots", "stats").mapInPandas(
        lambda it: (spline_group(p) for p in it), schema
    )
    return small.unionByName(spline).drop("__group")


def spline_curve(points: DataFrame, keys: Sequence[str], x: str = "x", y: str = "y") -> DataFrame:
    """Penalized regression spline on the grid for every group: k, x, fit, n, edf."""
    return response_curve(points, keys, x, y, loess_limit=0).select(*keys, "k", "x", "fit", "n", "edf")
