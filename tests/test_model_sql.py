"""Calendar and model jobs against plain SQL run by DuckDB."""

import pytest

from compare import assert_same_rows, duckdb_rows
from thermoload.plans import model as M

CASES = [
    (M.state_list, M.STATE_LIST_SQL),
    (M.recurring_holidays, M.RECURRING_HOLIDAYS_SQL),
    (M.national_holidays_by_state, M.NATIONAL_HOLIDAYS_BY_STATE_SQL),
    (M.holiday_calendar, M.HOLIDAY_CALENDAR_SQL),
    (M.working_days, M.WORKING_DAYS_SQL),
    (M.holiday_exclusions, M.HOLIDAY_EXCLUSIONS_SQL),
    (M.temperature_effect, M.TEMPERATURE_EFFECT_SQL),
    (M.mild_load_baseline, M.MILD_LOAD_BASELINE_SQL),
    (M.state_load_baseline, M.STATE_LOAD_BASELINE_SQL),
    (M.temperature_persistence, M.TEMPERATURE_PERSISTENCE_SQL),
    (M.series_positions, M.SERIES_POSITIONS_SQL),
    (M.running_mean_temperature, M.RUNNING_MEAN_TEMPERATURE_SQL),
    (M.subsystem_load_ewma, M.SUBSYSTEM_LOAD_EWMA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql), rel=1e-8)
