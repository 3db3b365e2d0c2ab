"""Small hand-built inputs with expected results worked out by hand."""

import datetime as dt

import pytest

from thermoload import schemas
from thermoload.operators import workdays as WD
from thermoload.plans.climate import build_daily_climate
from thermoload.plans.model import compute_temperature_effect, select_working_days
from thermoload.sources import reports as R

# Report files made up for the test: a preamble, junk, a short row and a footer.
MAIN = [
    "<pre>", "Estação : EXEMPLO (1001)", "",
    "Estacao;Data;Hora;TempMaxima;TempMinima;Temp Comp Media;Umidade Relativa Media;Velocidade do Vento Media;",
    "1001;04/01/2016;0000;30;;24;80;2;", "1001;04/01/2016;1200;;20;;;;", "1001;05/01/2016;0000;32;;26;70;abc;",
    "1001;05/01/2016;1200;34;22", "</pre>",
]
TEMPS = ["<pre>", "Estacao;Data;Hora;TempMaxima;TempMinima;Temp Comp Media;", "1001;04/01/2016;0000;32;;22;",
         "1002;04/01/2016;0000;28;18;23;"]
HUMID = ["<pre>", "Estacao;Data;Hora;Umidade Relativa Media;Velocidade do Vento Media;",
         "1001;04/01/2016;0000;60;4;", "1003;04/01/2016;0000;90;1;"]

EXPECTED = {
    (1001, "04/01/2016"): (31.0, 20.0, 23.0, 70.0, 3.0),
    (1001, "05/01/2016"): (33.0, 22.0, 26.0, 70.0, None),
    (1002, "04/01/2016"): (28.0, 18.0, 23.0, None, None),
    (1003, "04/01/2016"): (None, None, None, 90.0, 1.0),
}


def _lines(spark, name, lines, ending=""):
    rows = [(name, i + 1, text + ending) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.REPORT_LINES)


def _climate(spark, main, temps, humid):
    cols = [*R.KEY_COLUMNS, *R.ALL_MEASURES]

    def read(df):
        return R.read_station_reports(df, cols)

    return {(r["station"], r["date_text"]): (r["t_max"], r["t_min"], r["t_mean"], r["humidity"], r["wind"])
            for r in build_daily_climate(read(main), read(temps), read(humid)).collect()}


def test_three_feeds_to_daily_climate(spark):
    got = _climate(spark, _lines(spark, "diario/Estação - 1001 (2).txt", MAIN),
                   _lines(spark, "t.txt", TEMPS), _lines(spark, "h.txt", HUMID))
    assert got == EXPECTED


def test_crlf_endings_and_reordered_columns(spark):
    reordered = MAIN[:3] + [
        "Estacao;Data;Hora;Velocidade do Vento Media;Umidade Relativa Media;Temp Comp Media;TempMinima;TempMaxima;",
        "1001;04/01/2016;0000;2;80;24;;30;", "1001;04/01/2016;1200;;;;20;;", "1001;05/01/2016;0000;abc;70;26;;32;",
        "1001;05/01/2016;1200;;;;22;34;", "Estacao;Data;Hora;repeated header", "</pre>",
    ]
    got = _climate(spark, _lines(spark, "m.txt", reordered, "\r"), _lines(spark, "t.txt", TEMPS, "\r"),
                   _lines(spark, "h.txt", HUMID))
    assert got == EXPECTED


def test_header_without_trailing_separator_loses_its_last_column(spark):
    lines = ["Estacao;Data;Hora;TempMaxima;Velocidade do Vento Media", "7;01/01/2016;0000;30;5"]
    rows = R.read_station_reports(_lines(spark, "x.txt", lines), ["tempmaxima", "velocidade_do_vento_media"])
    r = rows.collect()[0]
    assert r["tempmaxima"] == "30" and r["velocidade_do_vento_media"] is None


def test_file_without_header_gives_no_rows(spark):
    lines = ["estacao;data;hora;tempmaxima;", "7;01/01/2016;0000;30;"]
    df = _lines(spark, "lower.txt", lines)
    assert R.read_station_reports(df, ["tempmaxima"]).count() == 0
    assert [r["file_name"] for r in R.files_without_header(df).collect()] == ["lower.txt"]


def _calendar_inputs(spark):
    national = spark.createDataFrame([("2016-02-09",)], "obs_date string")
    fixed = spark.createDataFrame([(1, 1), (2, 29)], "month int, day int")
    regional = spark.createDataFrame([("RJ", 1, 20)], "state string, month int, day int")
    return national, fixed, regional


def test_holiday_calendar_has_fourteen_rows(spark):
    national, fixed, regional = _calendar_inputs(spark)
    states = spark.createDataFrame([("RJ",), ("SP",)], "state string")
    cal = WD.build_holiday_calendar(national, fixed, regional, WD.distinct_states(states), 2015, 2016)
    rows = sorted((r["state"], r["obs_date"].isoformat()) for r in cal.collect())
    national_dates = ["2015-01-01", "2016-01-01", "2016-02-09", "2016-02-29"]
    expected = sorted([(s, d) for s in ("RJ", "SP", "RO") for d in national_dates]
                      + [("RJ", "2015-01-20"), ("RJ", "2016-01-20")])
    assert rows == expected


# Golden series: one RJ station; exact values from fractions.
SERIES = [
    # date, t_mean, load_gwh, state_mw, baseline, deviation, state_baseline, state_deviation, own, t_ewma
    ("2016-01-04", 28, 120, 60, None, None, None, None, None, 28.000000),
    ("2016-01-05", 22, 100, 50, 100.0, 0.0, 50.0, 0.0, 50.0, 23.714286),
    ("2016-01-06", 25, 130, 65, 100.0, 0.3, 50.0, 0.3, 50.0, 24.538462),
    ("2016-01-07", None, 110, 55, 100.0, 0.1, 50.0, 0.1, 50.0, 24.538462),
    ("2016-01-08", 24, 104, 54, 102.015037, 0.019458, 52.015037, 0.038161, 52.015037, 24.107554),
    ("2016-01-11", 23, None, 70, 102.015037, None, 52.015037, 0.345765, 58.060099, 23.369106),
    ("2016-01-12", 21, 102, 0, 102.009966, -0.000098, 34.473643, -1.0, 58.060099, 21.888356),
    ("2016-01-13", 20, 98, None, 102.009966, -0.039310, 34.473643, None, 58.060099, 20.736901),
]
# Rows on a national holiday, a Saturday and an RJ holiday: they must change nothing.
EXCLUDED = [("2016-01-01", 22, 500, 500), ("2016-01-09", 22, 500, 500), ("2016-01-20", 22, 500, 500)]


def _series_inputs(spark, extra):
    rows = []
    for d, t, load, mw, *_ in SERIES + [(*e, None, None, None, None, None, None) for e in extra]:
        date = dt.date.fromisoformat(d)
        rows.append((1, date.strftime("%d/%m/%Y"), date, None, None, None if t is None else float(t), None, None,
                     "RIO DE JANEIRO", "RJ", "SE/CO", None if load is None else float(load)))
    snap = spark.createDataFrame(rows, schemas.CLIMATE_LOAD)
    load_rows = [("RJ", dt.date.fromisoformat(d).strftime("%d/%m/%Y"), dt.date.fromisoformat(d),
                  None if mw is None else float(mw)) for d, _, _, mw, *_ in SERIES + [(*e, 0, 0) for e in extra]]
    state = spark.createDataFrame(load_rows, "state string, date_text string, obs_date date, state_mw double")
    return snap, state


@pytest.mark.parametrize("extra", [[], EXCLUDED])
def test_golden_series(spark, extra):
    national, fixed, regional = _calendar_inputs(spark)
    snap, state = _series_inputs(spark, extra)
    working = select_working_days(snap, national, fixed, regional)
    sub = compute_temperature_effect(working, state).orderBy("obs_date").collect()
    own = compute_temperature_effect(working, state, weights="own").orderBy("obs_date").collect()
    assert [r["obs_date"].isoformat() for r in sub] == [s[0] for s in SERIES]
    for r, o, s in zip(sub, own, SERIES):
        got = (r["baseline"], r["deviation"], r["state_baseline"], r["state_deviation"], o["state_baseline"],
               r["t_ewma"])
        for g, e in zip(got, s[4:]):
            assert (g is None and e is None) or abs(g - e) < 5e-6, (s[0], got, s[4:])


def test_null_state_gets_national_holidays_but_not_regional_ones(spark):
    national, fixed, regional = _calendar_inputs(spark)
    states = spark.createDataFrame([("RJ",), (None,)], "state string")
    cal = WD.build_holiday_calendar(national, fixed, regional, WD.distinct_states(states, extra=()), 2016, 2016)
    got = sorted(((r["state"] or ""), r["obs_date"].isoformat()) for r in cal.collect())
    nat = ["2016-01-01", "2016-02-09", "2016-02-29"]
    assert got == sorted([("", d) for d in nat] + [("RJ", d) for d in nat] + [("RJ", "2016-01-20")])


def test_blank_and_empty_files_give_no_rows(spark):
    rows = [("blank.txt", 1, "   "), ("blank.txt", 2, "\r"), ("blank.txt", 3, "")]
    df = spark.createDataFrame(rows, schemas.REPORT_LINES)
    assert R.read_station_reports(df, ["data"]).count() == 0
    assert R.report_lines(df).count() == 0


def test_readings_beyond_the_exact_decimal_keep_their_value(spark):
    header = MAIN[3]
    # Values made up for the test: far too large, and with too many places.
    main = [header, "1001;04/01/2016;0000;1e20;1e-12;24;80;2;", "1001;04/01/2016;0100;2e20;;26;80;2;"]
    got = _climate(spark, _lines(spark, "m.txt", main), _lines(spark, "t.txt", TEMPS[:2]), _lines(spark, "h.txt", HUMID[:2]))
    assert got == {(1001, "04/01/2016"): (1.5e20, 1e-12, 25.0, 80.0, 2.0)}
