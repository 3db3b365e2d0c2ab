"""The analysis from report folders and workbooks."""

import datetime as dt
import os

import pytest
from pyspark.sql.types import StructType
from thermoload.sources.reports import lines_after_header, parse_files, parse_report_rows, report_headers, report_lines


def test_lines_do_not_carry_their_whole_file(spark):
    # A long file made up for the test; with its text in every row it would need gigabytes.
    lines = "".join(f"{i};01/01/2000;0000;\n" for i in range(20_000))
    texts = [("a", f"Estacao;Data;Hora;\n{lines}"), ("b", lines), ("c", "Estacao;Data;"), ("d", None)]
    files = spark.createDataFrame([("main", *t) for t in texts], "feed string, file_name string, text string").checkpoint()
    rows = parse_files(files, ["data", "hora"])
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Generate":
        plan = plan.children().apply(0)
    carried = [plan.output().apply(i).name() for i in range(plan.output().size())]
    assert carried == ["feed", "file_name", "__at_data", "__at_hora", "headed", "line"]
    assert rows.where("station is not null").groupBy("file_name", "data").count().collect() == [("a", "01/01/2000", 20_000)]
    assert sorted(r.file_name for r in rows.where("station is null").collect()) == ["b", "d"]


def test_columns_are_looked_up_once_per_header(spark):
    # Report lines made up for the test; the files order their columns differently.
    texts = {"a": ["Estacao;Data;Hora;", "1;d1;h1;", "2;d2"], "b": ["Estacao;Hora;", "3;h3;"]}
    rows = [(name, i, line) for name, lines in texts.items() for i, line in enumerate(lines)]
    text = report_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    read = parse_report_rows(lines_after_header(text, report_headers(text), ["data", "hora"]), ["data", "hora"], keep_source=False)
    assert sorted(tuple(r) for r in read.collect()) == [(1, "d1", "h1"), (2, "d2", None), (3, None, "h3")]
    per_line = read._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert "array_position" not in per_line
