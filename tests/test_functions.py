"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loadwatch.functions.paths import feature_file_meter, is_feature_file, path_date
from loadwatch.functions.records import (
    cell_text,
    decode_prediction_line,
    request_error,
    request_parts,
    text_number,
    whole_number,
)
from loadwatch.functions.times import calendar_columns, iso_bound_date, parse_iso_instant, parse_reading_time
from loadwatch.functions.values import text_to_double, text_to_int


def test_reading_time_is_strict(spark):
    rows = [
        ("2015-01-01 00:00:00", dt.datetime(2015, 1, 1)),
        ("2015-01-01T03:00:00", dt.datetime(2015, 1, 1, 3)),
        ("2015-02-30 00:00:00", None),
        ("2015-1-01 00:00:00", None),
        ("2015-01-01 24:00:00", None),
        ("2015-01-01 00:00:00\n", None),
        (" 2015-01-01 00:00:00", None),
        ("#VALUE!", None),
        ("00/00/0000 00:00", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "s string, want timestamp_ntz")
    got = df.select(parse_reading_time(F.col("s")).alias("t"), "want").collect()
    assert [r.t for r in got] == [r.want for r in got]


def test_calendar_features_match_known_dates(spark):
    # Monday = 0, ISO week, calendar year.
    cases = {
        dt.datetime(2016, 1, 1): (4, 1, 53, 2016),
        dt.datetime(2012, 1, 1): (6, 1, 52, 2012),
        dt.datetime(2012, 2, 29): (2, 60, 9, 2012),
        dt.datetime(2012, 12, 31): (0, 366, 1, 2012),
        dt.datetime(2014, 12, 31): (2, 365, 1, 2014),
    }
    df = spark.createDataFrame([(k,) for k in cases], "ts timestamp_ntz").withColumns(calendar_columns(F.col("ts")))
    for r in df.collect():
        assert (r.dayofweek, r.dayofyear, r.weekofyear, r.year) == cases[r.ts]
        assert r.hour == 0 and r.dayofmonth == r.ts.day


def test_iso_bounds_apply_offsets(spark):
    rows = [
        ("2016-01-02T00:30:00+01:00", dt.date(2016, 1, 1)),
        ("2016-01-02T09:45:12.345678Z", dt.date(2016, 1, 2)),
        ("2016-01-02T09:45:12Z", dt.date(2016, 1, 2)),
        ("2016-01-02 09:45:12Z", None),
        ("2016-01-02T09:45:12.1234567Z", None),
        ("garbage", None),
    ]
    df = spark.createDataFrame(rows, "s string, want date")
    got = df.select(F.to_date(parse_iso_instant(F.col("s"))).alias("d"), "want").collect()
    assert [r.d for r in got] == [r.want for r in got]
    assert iso_bound_date("2016-01-02T00:30:00+01:00") == "2016-01-01"


def test_path_dates_ignore_the_root(spark):
    rows = [
        ("root/2024/01/02/energy_features_m1.csv", dt.date(2024, 1, 2)),
        ("root/2024/01/02/x/energy_features_m1.csv", None),
        ("/a+b/2024/01/02/energy_features_m1.csv", dt.date(2024, 1, 2)),
        ("2024/01/02/energy_features_m1.csv", dt.date(2024, 1, 2)),
        ("root/2024/02/30/energy_features_m1.csv", None),
        ("root/2024/1/2/energy_features_m1.csv", None),
    ]
    df = spark.createDataFrame(rows, "p string, want date")
    got = df.select(path_date(F.col("p")).alias("d"), "want").collect()
    assert [r.d for r in got] == [r.want for r in got]


def test_feature_file_names(spark):
    df = spark.createDataFrame(
        [("f/2016/01/02/energy_features_m12.csv",), ("f/2016/01/02/energy_features_m12_retry.csv",),
         ("f/2016/01/02/tmp_features_m12.csv",), ("f/2016/01/02/energy_features_x.csv",)],
        "p string",
    )
    got = df.select(is_feature_file(F.col("p")).alias("ok"), feature_file_meter(F.col("p")).alias("m")).collect()
    assert [(r.ok, r.m) for r in got] == [(True, 12), (True, 12), (False, None), (True, None)]


def test_text_numbers(spark):
    df = spark.createDataFrame([(" 1.5 ",), ("",), ("NaN",), ("n/a",), ("Infinity",), ("3",), (None,)], "s string")
    got = df.select(text_to_double(F.col("s")).alias("d"), text_to_int(F.col("s")).alias("i")).collect()
    assert [r.d for r in got] == [1.5, None, None, None, None, 3.0, None]
    assert [r.i for r in got][-2:] == [3, None]


def test_prediction_lines_never_fail(spark):
    rows = [
        ("['a.csv', 1.25]", "a.csv", 1.25),
        ('["a.csv", "4640.5"]', "a.csv", 4640.5),
        ('[ "a.csv" ,  4.5e+03 ]', "a.csv", 4500.0),
        ('["a"]', "a", None),
        ('["a","x"]', "a", None),
        ('["a","NaN"]', "a", None),
        ("a,3", None, None),
        ("", None, None),
    ]
    df = spark.createDataFrame(rows, "v string, f string, p double")
    inputfile, prediction = decode_prediction_line(F.col("v"))
    got = df.select(inputfile.alias("gf"), prediction.alias("gp"), "f", "p").collect()
    assert [(r.gf, r.gp) for r in got] == [(r.f, r.p) for r in got]


FEATURES_JSON = '["precip","temp","hour","dayofmonth","dayofweek","dayofyear","weekofyear","year"]'


def _body(columns=FEATURES_JSON, index='["2016-01-01 00:00:00"]', data="[[0.1, 30.5, 0, 1, 4, 1, 53, 2016]]"):
    inner = []
    if columns is not None:
        inner.append(f'"columns": {columns}')
    if index is not None:
        inner.append(f'"index": {index}')
    if data is not None:
        inner.append(f'"data": {data}')
    return '{"input_data": {' + ", ".join(inner) + "}}"


def test_request_errors_in_order(spark):
    # Request bodies made up for the test, one per kind of fault.
    cases = [
        (_body(), None),
        ('{"input_data": {"columns": [', "bad_json"),
        ("[1, 2]", "bad_json"),
        ('{"inputs": {}}', "missing_input_data"),
        ('{"input_data": 5}', "missing_input_data"),
        (_body(data=None, columns=None), "missing_data"),
        (_body(index=None), "missing_index"),
        (_body(columns=None), "missing_columns"),
        (_body(columns='["precip","precip","hour","dayofmonth","dayofweek","dayofyear","weekofyear","year"]'),
         "duplicate_columns"),
        (_body(columns='["PRECIP","temp","hour","dayofmonth","dayofweek","dayofyear","weekofyear","year"]'),
         "missing_feature"),
        (_body(data="[[0.1, 30.5, 0]]"), "ragged_row"),
        (_body(index='["a", "b"]'), "index_length"),
        (_body(index="[]", data="[]"), None),
        (_body(data='[[null, "31.5", 0, 1, 4, 1, 53, 2016]]'), None),
    ]
    df = spark.createDataFrame(cases, "body string, want string")
    got = df.select(request_error(request_parts(F.col("body"))).alias("e"), "want").collect()
    assert [r.e for r in got] == [r.want for r in got]


def test_cells_bind_by_name(spark):
    body = (
        '{"input_data": {"columns": ["temp","precip","hour","dayofmonth","dayofweek","dayofyear","weekofyear","year"],'
        ' "index": ["x"], "data": [["31.5", null, 3, 1.5, 4, 1, 53, 2016]]}}'
    )
    parts = request_parts(F.lit(body))
    row = F.try_variant_get(F.get(parts["data"], 0), "$", "array<variant>")
    names = ("precip", "temp", "hour", "dayofmonth", "year")
    numbers = {f: text_number(cell_text(row, parts["columns"], f)) for f in names}
    bound = {f: (x if f in ("precip", "temp") else whole_number(x)) for f, x in numbers.items()}
    got = spark.range(1).select(*[v.alias(k) for k, v in bound.items()]).first()
    assert got.temp == 31.5 and got.precip is None and got.hour == 3
    assert got.dayofmonth is None and got.year == 2016
