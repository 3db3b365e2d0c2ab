"""Chart tables and summaries against plain SQL run by DuckDB."""

import pytest

from compare import assert_same_rows, duckdb_rows
from thermoload.plans import views as V

CASES = [
    (V.load_vs_baseline, V.LOAD_VS_BASELINE_SQL),
    (V.deviation_vs_temperature, V.DEVIATION_VS_TEMPERATURE_SQL),
    (V.deviation_vs_persistence, V.DEVIATION_VS_PERSISTENCE_SQL),
    (V.temperature_trace, V.TEMPERATURE_TRACE_SQL),
    (V.municipality_list, V.MUNICIPALITY_LIST_SQL),
    (V.seasonal_deviation_summary, V.SEASONAL_DEVIATION_SUMMARY_SQL),
    (V.temperature_band_deviation, V.TEMPERATURE_BAND_DEVIATION_SQL),
    (V.temperature_load_correlation, V.TEMPERATURE_LOAD_CORRELATION_SQL),
    (V.effect_yearly_summary, V.EFFECT_YEARLY_SUMMARY_SQL),
    (V.cooling_heating_slopes, V.COOLING_HEATING_SLOPES_SQL),
    (V.hot_day_excess_load, V.HOT_DAY_EXCESS_LOAD_SQL),
    (V.mild_day_share, V.MILD_DAY_SHARE_SQL),
    (V.monthly_climate_normals, V.MONTHLY_CLIMATE_NORMALS_SQL),
    (V.extreme_temperature_days, V.EXTREME_TEMPERATURE_DAYS_SQL),
    (V.state_daily_temperature, V.STATE_DAILY_TEMPERATURE_SQL),
    (V.station_series_gaps, V.STATION_SERIES_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql), rel=1e-8)
