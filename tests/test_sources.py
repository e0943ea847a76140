"""Typed loading, JSON Lines parsing and file round trips."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.dates import leading_date
from revlens.plans import catalog
from revlens.sources import json_lines, schemas, tables
from revlens.sources.schemas import BUSINESS_SCHEMA, TIP_SCHEMA


def test_leading_date_rules(spark):
    texts = ["2016-03-09 12:34:56", "2016-03-09", "2016-03-09T10:00", "2016-13-40 10:00:00", "n/a", "", None,
             "2016-02-30", " 2016-03-09", "2016-03-09x", "2016-03-09 n/a"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(leading_date("t").alias("d")).collect()]
    d = dt.date(2016, 3, 9)
    assert got == [d, d, d, None, None, None, None, None, None, None, None]


def test_loaders_keep_every_row_and_declared_types(spark, sf001):
    for name, schema in schemas.DECLARED.items():
        df = tables.load(spark, sf001, name)
        assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]
        assert df.count() == tables.read_table(spark, sf001, name).count()


def _python_parse(line: str):
    """Brute-force reading of one business line with Python's json module."""
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _expected_value(obj, field):
    if field.name not in obj or obj[field.name] is None:
        return None
    v = obj[field.name]
    if field.dataType == schemas.I:
        return v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None
    if field.dataType == schemas.F:
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if isinstance(v, str):
        return v
    return "json", v


def test_declared_scan_matches_python_json(spark, data_root):
    for folder in ("sf0.01", "odd"):
        feed = tables.read_table(spark, f"{data_root}/{folder}", "business_feed")
        parsed = {r.line_no: r for r in json_lines.parse_lines(feed, BUSINESS_SCHEMA).collect()}
        lines = {r.line_no: r.line for r in feed.collect()}
        for line_no, line in lines.items():
            if not line.strip():
                assert line_no not in parsed
                continue
            row, obj = parsed[line_no], _python_parse(line)
            for f in BUSINESS_SCHEMA.fields:
                got = row[f.name]
                want = None if obj is None else _expected_value(obj, f)
                if isinstance(want, tuple):
                    assert json.loads(got) == want[1]
                elif isinstance(want, float):
                    assert got is not None and (math.isclose(got, want, rel_tol=1e-6) or
                                                (math.isnan(got) and math.isnan(want)))
                else:
                    assert got == want, (line_no, f.name, got, want)


def test_malformed_lines_are_exactly_the_non_objects(spark, data_root):
    for folder in ("sf0.01", "odd"):
        feed = tables.read_table(spark, f"{data_root}/{folder}", "business_feed")
        bad = {r.line_no for r in json_lines.malformed_lines(feed).collect()}
        want = {r.line_no for r in feed.collect() if r.line.strip() and _python_parse(r.line) is None}
        assert bad == want


def test_trailing_content_makes_a_line_malformed(spark):
    rows = [(1, '{"business_id": "a"}'), (2, '{"business_id": "a"} x'), (3, '{"business_id": "a"} {"b": 1}'),
            (4, '  {"business_id": "b", "stars": "NaN", "latitude": 1}  '), (5, '[{"business_id": "a"}]'), (6, '   '),
            (7, '{"business_id": "a"')]
    feed = spark.createDataFrame(rows, "line_no bigint, line string")
    parsed, bad = json_lines.split_feed(feed, BUSINESS_SCHEMA)
    assert sorted(r.line_no for r in bad.collect()) == [2, 3, 5, 7]
    rows = {r.line_no: r for r in parsed.collect()}
    assert {k: r.business_id for k, r in rows.items()} == {1: "a", 2: None, 3: None, 4: "b", 5: None, 7: None}
    assert rows[4].stars is None and rows[4].latitude == 1.0


def test_json_lines_reader_declared_and_inferred(spark, scratch):
    path = os.path.join(scratch, "in.json")
    with open(path, "w") as fh:
        fh.write('{"business_id": "a", "review_count": 4.0, "stars": 3}\n{"business_id": "b"}\nnot json\n')
    declared = json_lines.read_json_lines(spark, path, BUSINESS_SCHEMA).collect()
    assert [(r.business_id, r.review_count, r.stars) for r in declared] == [("a", None, 3.0), ("b", None, None),
                                                                         (None, None, None)]
    for empty in (None, T.StructType([])):
        inferred = json_lines.read_json_lines(spark, path, empty)
        assert {"business_id", "review_count", "stars"} <= set(inferred.columns)


def test_csv_round_trip_trims_text_only(spark, sf001):
    df = catalog.csv_sink_roundtrip(spark, sf001)
    src = catalog._clean(spark, sf001, "businesses")
    assert df.count() == src.count()
    strip = {f.name: F.regexp_replace(F.col(f.name), r"^[ \t]+|[ \t]+$", "") for f in BUSINESS_SCHEMA.fields
             if f.dataType == schemas.S}
    expected = src.withColumns(strip)
    assert df.exceptAll(expected).count() == 0 and expected.exceptAll(df).count() == 0
