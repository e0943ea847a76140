"""Operators on small hand-built tables, including the awkward cases (ties, nulls, NaN,
repeated ids, same-date peers, unknown keys)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators import activity, places, quality
from revlens.sources.schemas import BUSINESS_SCHEMA, REVIEW_SCHEMA, TIP_SCHEMA
from tests.compare import assert_same_rows

D1, D2, D3 = dt.date(2016, 3, 9), dt.date(2016, 3, 10), dt.date(2016, 3, 11)


def _business(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(BUSINESS_SCHEMA.names)
        base.update(r)
        full.append(tuple(base[n] for n in BUSINESS_SCHEMA.names))
    return spark.createDataFrame(full, BUSINESS_SCHEMA)


def _reviews(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(REVIEW_SCHEMA.names)
        base.update(r)
        full.append(tuple(base[n] for n in REVIEW_SCHEMA.names))
    return spark.createDataFrame(full, REVIEW_SCHEMA)


def test_daily_stats_are_one_global_series(spark):
    rows = [dict(review_id="a", business_id="b1", stars=2.0, date=D1, useful=1),
            dict(review_id="b", business_id="b2", stars=4.0, date=D1, useful=None)]
    out = activity.daily_review_stats(_reviews(spark, rows)).collect()
    assert [(r.date, r.stars_avg, r.usefulness_sum, r.review_id_count) for r in out] == [(D1, 3.0, 1, 2)]


def test_tip_dedup_compares_text_before_dropping_it(spark):
    tips = spark.createDataFrame([("same", D1, 1, "b", "u"), ("same", D1, 1, "b", "u"),
                                  ("other", D1, 1, "b", "u")], TIP_SCHEMA)
    assert quality.drop_exact_duplicates(tips, ["date", "compliment_count", "business_id", "user_id"]).count() == 2


def test_select_integer_columns_keeps_only_int(spark):
    df = spark.createDataFrame([(1, 2, 3.0)], "a int, b bigint, c float")
    assert quality.select_columns_of_type(df).columns == ["a"]


def test_null_profile_quotes_dotted_names_and_ignores_nan(spark):
    df = spark.createDataFrame([(None, float("nan")), (1.0, float("nan"))],
                               T.StructType([T.StructField("a.b", T.DoubleType()), T.StructField("c", T.DoubleType())]))
    out = quality.null_profile({"t": df}).collect()
    assert [(r.table_name, r.column_name, r.null_count) for r in out] == [("t", "a.b", 1)]


def test_fingerprint_dedup_matches_plain_distinct(spark):
    rows = [("a", None, 1), (None, "a", 1), ("a", None, 1), ("a", "", 1), ("", "a", 1)]
    df = spark.createDataFrame(rows, "x string, y string, z int")
    via_fp = quality.drop_exact_duplicates(df, ["z"]).count()
    assert via_fp == df.distinct().count() == 4


def test_duplicate_ids_counts_versions_and_copies(spark):
    rows = [dict(review_id="r1", stars=1.0), dict(review_id="r1", stars=1.0), dict(review_id="r1", stars=2.0),
            dict(review_id="r2", stars=1.0), dict(review_id="r2", stars=1.0), dict(review_id=None, stars=1.0),
            dict(review_id=None, stars=2.0)]
    out = quality.duplicate_ids(_reviews(spark, rows)).collect()
    assert [(r.review_id, r.versions, r.copies) for r in out] == [("r1", 2, 3)]


def test_checkin_events_keep_every_valid_item(spark):
    raw = spark.createDataFrame([("b", "2016-03-09 10:00:00, 2016-03-09 10:00:00,bad, 2016-13-40 10:00:00"),
                                 ("c", ""), ("d", None)], "business_id string, date string")
    out = activity.checkin_events(raw).collect()
    assert [(r.business_id, r.checkin_time) for r in out] == [("b", dt.datetime(2016, 3, 9, 10))] * 2


def test_same_rows_helper_detects_difference():
    try:
        assert_same_rows([(1,)], [(2,)], "x")
    except AssertionError:
        return
    raise AssertionError("difference not detected")


def test_opening_hours_run_past_midnight(spark):
    """Made-up check-ins around hours from Sunday 22:00 to Monday 02:00."""
    hours = spark.createDataFrame([("a", "Sunday", 1320, 240), ("b", "Monday", 0, 1440), ("c", "Feiertag", 0, 1440)],
                                  "business_id string, day string, opens int, open_minutes int")
    times = ["2024-01-07 21:59:59", "2024-01-07 22:00:00", "2024-01-08 01:59:59", "2024-01-08 02:00:00", "2024-01-08 02:00:00"]
    events = (spark.createDataFrame([("a", t) for t in times] + [("c", times[0])], "business_id string, t string")
              .select("business_id", F.col("t").cast("timestamp_ntz").alias("checkin_time")))
    got = {tuple(r) for r in activity.opening_hours_check(hours, events).collect()}
    assert got == {("a", 5, 3, 0.6), ("b", 0, 0, None)}


def test_one_spelling_per_city_and_state(spark):
    """Made-up spellings: the most frequent one wins in each state, and a second run changes nothing."""
    rows = [("1", "San Jose", "CA"), ("2", " San\t Jose\n", "ca "), ("3", "SAN JOSE", "CA"), ("4", "SAN JOSE", "NV"),
            ("5", "san jose", None), ("6", "San jose", None), ("7", None, "CA"), ("8", " ", "CA"), ("8", "", "CA")]
    once = places.one_spelling_per_city(spark.createDataFrame(rows, "business_id string, city string, state string"))
    want = [("1", "San Jose", "CA"), ("2", "San Jose", "CA"), ("3", "San Jose", "CA"), ("4", "SAN JOSE", "NV"),
            ("5", "San jose", None), ("6", "San jose", None), ("7", None, "CA"), ("8", "", "CA"), ("8", "", "CA")]
    assert_same_rows([tuple(r) for r in once.collect()], want, "spellings")
    assert_same_rows([tuple(r) for r in places.one_spelling_per_city(once).collect()], want, "spellings")
