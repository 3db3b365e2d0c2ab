"""File sources: report folders, snapshots and the city extract."""

import os
import tempfile

from pyspark.sql import functions as F

from thermoload import schemas
from thermoload.plans import climate as C
from thermoload.sources import reports as R
from thermoload.sources.store import VersionedTable


def test_scan_report_lines_reads_latin1_crlf_and_accented_names(spark):
    folder = tempfile.mkdtemp(prefix="reports-")
    # Report files made up for the test.
    text = "<pre>\r\nEsta\xe7\xe3o : EXEMPLO (1001)\r\n\r\nEstacao;Data;Hora;TempMaxima;\r\n1001;04/01/2016;0000;30;\r\n"
    with open(os.path.join(folder, "Estação - 1001 (2).txt"), "wb") as fh:
        fh.write(text.encode("latin-1"))
    with open(os.path.join(folder, "Estação - 1002.txt"), "wb") as fh:
        fh.write(b"Estacao;Data;Hora;TempMaxima;\n1002;05/01/2016;1200;31;")
    lines = R.scan_report_lines(spark, folder)
    rows = sorted((r["file_name"], r["line_no"], r["line"]) for r in lines.collect())
    assert rows[0] == ("Estação - 1001 (2).txt", 1, "<pre>\r")
    assert rows[1][2] == "Estação : EXEMPLO (1001)\r"
    assert len(rows) == 7
    readings = R.read_station_reports(lines, ["data", "tempmaxima"], keep_source=True)
    got = sorted((r["station"], r["data"], r["tempmaxima"]) for r in readings.collect())
    assert got == [(1001, "04/01/2016", "30"), (1002, "05/01/2016", "31")]


def test_snapshot_round_trip_keeps_rows_and_types(spark):
    rows = [(1, "04/01/2016", None, 1.0, None, 2.0, None, None, "RIO DE JANEIRO", "RJ", "SE/CO", 5.0),
            (2, "x", None, None, None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, schemas.CLIMATE_LOAD).withColumn(
        "obs_date", F.when(F.col("station") == 1, F.to_date(F.lit("2016-01-04")))
    ).select(*schemas.CLIMATE_LOAD.fieldNames())
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="snap-") + "/snapshot")
    C.write_snapshot(table, df)
    C.write_snapshot(table, df.limit(1))  # a newer version replaces the older one
    back = C.read_snapshot(table)
    assert back.schema == schemas.CLIMATE_LOAD or back.dtypes == df.dtypes
    assert back.count() == 1 and len(table.versions()) == 2
    assert C.read_snapshot(table, 2016, 2016, all_rows=False).count() == 1
    assert C.read_snapshot(table, 2017, None, all_rows=False).count() == 0


def test_city_extract_is_exact_about_names(spark):
    rows = [(i, "d", None, None, None, None, None, None, m, "RJ", "SE/CO", None)
            for i, m in enumerate(["RIO DE JANEIRO", "Rio de Janeiro", "RIO DE JANEIRO ", "SÃO PAULO", "MANAUS"])]
    df = spark.createDataFrame(rows, schemas.CLIMATE_LOAD)
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="extract-") + "/extract")
    C.write_city_extract(df, table)
    assert sorted(r["station"] for r in table.read().collect()) == [0, 3, 4]


def test_whole_file_parse_matches_line_table_parse(spark):
    folder = tempfile.mkdtemp(prefix="reports-")
    # Report files made up for the test: preamble, repeated header, footer, CRLF endings.
    files = {
        "a.txt": "<pre>\r\nEstacao;Data;Hora;TempMaxima;\r\n1;01/01/2016;0000;30;\r\nEstacao;Data;Hora;x;\r\n"
                 " 2;02/01/2016;1200;31\r\n</pre>\r\n",
        "b.txt": "estacao;data;hora;tempmaxima;\n1;01/01/2016;0000;30;\n",
        "c.txt": "Estacao;Data;Hora;TempMinima;TempMaxima\n3;03/01/2016;0000;10;20;99\n\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="latin-1", newline="") as fh:
            fh.write(text)
    cols = ["data", "hora", "tempmaxima", "tempminima"]
    one_pass = R.parse_report_files(R.file_texts(spark, folder), cols)
    via_lines = R.read_station_reports(R.scan_report_lines(spark, folder), cols, keep_source=True)
    def key(df):
        return sorted(tuple(r) for r in df.select("file_name", "line_no", "station", *cols).collect())

    assert key(one_pass) == key(via_lines)
    assert len(key(one_pass)) == 3
