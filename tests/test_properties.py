"""Property checks of the text and date expressions against plain-Python definitions."""

from __future__ import annotations

import datetime as dt
import json
import re

import regex

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revlens.functions.dates import leading_date, local_datetime
from revlens.functions.text import is_json_object, list_items, word_set

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _python_leading_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


def _python_local_datetime(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


date_texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789- T:n/a", max_size=22),
    st.builds(lambda y, m, d, rest: f"{y:04d}-{m:02d}-{d:02d}{rest}",
              st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["", " 12:34:56", "T08:00", " x", "x", " 1:02", "T10:00:00Z"])),
)


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=30))
def test_leading_date_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(leading_date("t").alias("d")).collect()]
    assert got == [_python_leading_date(t) for t in texts]


@SETTINGS
@given(st.lists(st.one_of(date_texts, st.builds(lambda d, h, m, s: f"{d} {h:02d}:{m:02d}:{s:02d}",
                                                st.sampled_from(["2016-03-09", "2016-02-30", "2021-13-01"]),
                                                st.integers(0, 25), st.integers(0, 61), st.integers(0, 61))),
                min_size=1, max_size=30))
def test_local_datetime_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(local_datetime("t").alias("d")).collect()]
    assert got == [_python_local_datetime(t) for t in texts]


json_values = st.recursive(st.one_of(st.none(), st.booleans(), st.integers(-10, 10), st.text(max_size=5)),
                           lambda kids: st.one_of(st.lists(kids, max_size=3),
                                                  st.dictionaries(st.text(max_size=3), kids, max_size=3)),
                           max_leaves=6)
json_lines = st.one_of(
    st.dictionaries(st.text(max_size=4), json_values, max_size=4).map(json.dumps),
    st.builds(lambda v, cut: json.dumps(v)[:cut], json_values, st.integers(0, 30)),
    st.builds(lambda v, junk: json.dumps(v) + junk, st.dictionaries(st.text(max_size=3), json_values, max_size=2),
              st.sampled_from(["", " ", " x", "}", " {}", ","])),
    st.text(max_size=10),
)


def _python_is_object(line):
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


@SETTINGS
@given(st.lists(json_lines, min_size=1, max_size=30))
def test_json_object_check_matches_python(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.ok for r in df.select(is_json_object("line").alias("ok")).collect()]
    assert got == [_python_is_object(x) for x in lines]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab, \tNone", max_size=20)), min_size=1, max_size=20))
def test_list_items_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.items for r in df.select(list_items("t", absent=("None",)).alias("items")).collect()]
    want = []
    for t in texts:
        if t is None:
            want.append(None)
            continue
        seen = []
        for item in (x.strip() for x in t.split(",")):
            if item and item != "None" and item not in seen:
                seen.append(item)
        want.append(seen)
    assert got == want


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("abcXYZ éÉüßÅ日本 0123 ,.!?-_'\t\n😀")), max_size=40),
                min_size=1, max_size=20))
def test_word_set_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.w for r in df.select(word_set("t").alias("w")).collect()]
    want = [sorted({w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", t)}) for t in texts]
    assert got == want
