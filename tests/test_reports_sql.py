"""Report ingest jobs against plain SQL run by DuckDB on the sf0.01 and odd tables."""

import pytest

from compare import assert_same_rows, duckdb_rows
from thermoload.plans import reports as R

CASES = [
    (R.report_lines, R.REPORT_LINES_SQL),
    (R.report_headers, R.REPORT_HEADERS_SQL),
    (R.report_fields, R.REPORT_FIELDS_SQL),
    (R.main_feed_readings, R.MAIN_FEED_READINGS_SQL),
    (R.temperature_feed_readings, R.TEMPERATURE_FEED_READINGS_SQL),
    (R.humidity_wind_feed_readings, R.HUMIDITY_WIND_FEED_READINGS_SQL),
    (R.rejected_report_lines, R.REJECTED_REPORT_LINES_SQL),
    (R.report_file_summary, R.REPORT_FILE_SUMMARY_SQL),
    (R.report_column_names, R.REPORT_COLUMN_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql))
