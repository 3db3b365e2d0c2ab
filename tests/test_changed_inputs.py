"""Stored tables follow their input files."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from thermoload.plans import climate, model, views
from thermoload.plans.inputs import EFFECT_INPUTS


def test_results_follow_changed_stations_and_reports(spark, tiny_dir):
    folder = tempfile.mkdtemp(prefix="inputs-")
    for name in EFFECT_INPUTS:
        shutil.copyfile(f"{tiny_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    extract = climate.city_extract(spark, folder).count()
    points = views.deviation_vs_temperature(spark, folder).count()
    assert extract > 0 and points > 0
    assert model.state_list(spark, folder).count() > 1

    stations = pq.read_table(f"{folder}/station_registry.parquet")
    at = stations.schema.get_field_index("state")
    stations = stations.set_column(at, "state", pa.array(["ZZ"] * len(stations)))
    reports = pq.read_table(f"{folder}/daily_reports.parquet")
    reports = reports.filter(pc.invert(pc.match_substring(reports["line"], "/2014;")))
    for name, table in (("station_registry", stations), ("daily_reports", reports)):
        pq.write_table(table, f"{folder}/new.tmp")
        os.replace(f"{folder}/new.tmp", f"{folder}/{name}.parquet")

    # The calendar's list always has RO besides the stations' states.
    assert {r["state"] for r in model.state_list(spark, folder).collect() if r["state"]} == {"RO", "ZZ"}
    changed = climate.city_extract(spark, folder)
    assert {r["state"] for r in changed.select("state").distinct().collect()} == {"ZZ"}
    assert changed.count() < extract
    assert views.deviation_vs_temperature(spark, folder).count() < points
