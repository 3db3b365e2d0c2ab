"""Physical plans: no Python in the hot paths, no global windows, filters reach the scans."""

import re


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_climate_runs_without_python(spark, sf_dir):
    from thermoload.plans.climate import daily_climate

    plan = _plan(daily_climate(spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SortMergeJoin" not in plan  # no join of raw readings


def test_model_windows_are_partitioned_and_filters_are_pushed(spark, sf_dir):
    from thermoload.plans.model import temperature_effect_frame, working_days

    plan = _plan(temperature_effect_frame(spark, sf_dir))
    assert "EvalPython" not in plan
    windows = re.findall(r"Window \[.*?\], (\[[^\]]*\])", plan)
    assert windows and all(w != "[]" for w in windows)
    scan = _plan(working_days(spark, sf_dir))
    assert "PartitionFilters: [isnotnull(year" in scan and "(year" in scan  # year folders pruned
    assert "PushedFilters: [IsNotNull(municipality)" in scan


def test_curve_points_read_only_needed_columns(spark, sf_dir):
    from thermoload.plans.views import deviation_vs_temperature

    plan = _plan(deviation_vs_temperature(spark, sf_dir))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "load_gwh" not in schema and "t_max" not in schema
