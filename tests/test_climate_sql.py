"""Climate and data-quality jobs against plain SQL run by DuckDB."""

import pytest

from compare import assert_same_rows, duckdb_rows
from thermoload.plans import climate as C
from thermoload.plans import quality as Q

CASES = [
    (C.supplementary_merge, C.SUPPLEMENTARY_MERGE_SQL),
    (C.stacked_readings, C.STACKED_READINGS_SQL),
    (C.daily_climate, C.DAILY_CLIMATE_SQL),
    (C.subsystem_daily_load, C.SUBSYSTEM_DAILY_LOAD_SQL),
    (C.climate_load_snapshot, C.CLIMATE_LOAD_SNAPSHOT_SQL),
    (C.city_extract, C.CITY_EXTRACT_SQL),
    (C.snapshot_year_slice, C.SNAPSHOT_YEAR_SLICE_SQL),
    (Q.measure_parse_failures, Q.MEASURE_PARSE_FAILURES_SQL),
    (Q.duplicate_readings, Q.DUPLICATE_READINGS_SQL),
    (Q.feed_overlap, Q.FEED_OVERLAP_SQL),
    (Q.late_readings, Q.LATE_READINGS_SQL),
    (Q.registry_conflicts, Q.REGISTRY_CONFLICTS_SQL),
    (Q.unmatched_stations, Q.UNMATCHED_STATIONS_SQL),
    (Q.station_coverage, Q.STATION_COVERAGE_SQL),
    (Q.state_daily_load, Q.STATE_DAILY_LOAD_SQL),
    (Q.load_key_conflicts, Q.LOAD_KEY_CONFLICTS_SQL),
    (Q.state_load_anomalies, Q.STATE_LOAD_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql))
