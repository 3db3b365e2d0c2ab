"""Approximate summaries: rank and error bounds against exact counts."""

import numpy as np

from compare import duckdb_rows
from thermoload.plans import model as M
from thermoload.plans import views as V


def _rank_ok(values, v, q):
    values = np.sort(np.asarray(values, dtype=float))
    n = len(values)
    ranks = np.nonzero(np.isclose(values, v, rtol=1e-9, atol=1e-12))[0] + 1
    return len(ranks) > 0 and np.any(np.abs(ranks - q * n) <= 0.01 * n + 1)


def test_temperature_quantiles_within_rank_bounds(spark, sf_dir):
    got = V.approx_temperature_quantiles(spark, sf_dir).toPandas()
    pts = duckdb_rows(sf_dir, f"WITH {M.CALENDAR_CTE} SELECT municipality, t_mean FROM snapshot WHERE t_mean IS NOT NULL")
    assert len(got) == 9 * pts["municipality"].nunique(dropna=False)
    for (muni,), g in got.groupby(["municipality"], dropna=False):
        vals = pts[pts["municipality"].isna()] if muni is None or muni != muni else pts[pts["municipality"] == muni]
        vals = vals["t_mean"].to_numpy()
        for _, r in g.iterrows():
            assert r["n"] == len(vals)
            assert _rank_ok(vals, r["value"], r["q"]), (muni, r["q"])


def test_deviation_percentiles_within_rank_bounds(spark, sf_dir):
    got = V.approx_deviation_percentiles(spark, sf_dir).toPandas()
    pts = duckdb_rows(sf_dir, f"WITH {M.effect_cte(None)} SELECT state, state_deviation FROM effect "
                              "WHERE state_deviation IS NOT NULL")
    for _, r in got.iterrows():
        sel = pts["state"].isna() if r["state"] is None else pts["state"] == r["state"]
        vals = pts[sel]["state_deviation"].to_numpy()
        assert r["n"] == len(vals)
        for col, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert _rank_ok(vals, r[col], q), (r["state"], col)


def test_station_days_within_five_percent(spark, sf_dir):
    got = V.approx_station_days_by_state(spark, sf_dir).toPandas()
    exact = duckdb_rows(sf_dir, f"""WITH {M.CALENDAR_CTE}
        SELECT state, CAST(year(obs_date) AS INTEGER) AS year, count(DISTINCT (station, obs_date)) AS sd,
               count(DISTINCT station) AS st
        FROM snapshot WHERE obs_date IS NOT NULL GROUP BY ALL""")
    merged = got.merge(exact, on=["state", "year"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    for _, r in merged.iterrows():
        for est, ex in (("station_days", "sd"), ("stations", "st")):
            if r[ex] < 100:
                assert r[est] == r[ex], (r["state"], r["year"], est)
            else:
                assert abs(r[est] - r[ex]) <= 0.05 * r[ex]
