"""Published versions, the review store and deliveries merged into the directory."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from revlens.plans import catalog, stores
from revlens.sources import schemas, tables
from revlens.sources.versions import current_version, publish
from tests.compare import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_a_version_counts_only_once_it_is_complete(spark, scratch):
    assert current_version(spark, scratch) == (0, None)
    first = publish(spark, scratch, lambda path: spark.range(3).write.parquet(path))

    def stops(path):
        spark.range(9).write.parquet(path)
        raise RuntimeError("stopped part-way")

    with pytest.raises(RuntimeError):
        publish(spark, scratch, stops)
    number, path = current_version(spark, scratch)
    assert number == 1 and path.endswith(first.rsplit("/", 1)[1]) and spark.read.parquet(path).count() == 3
    publish(spark, scratch, lambda path: spark.range(5).write.parquet(path))
    assert spark.read.parquet(current_version(spark, scratch)[1]).count() == 5


def test_rebuilding_the_store_replaces_it(spark, sf0001, scratch):
    stores.build_review_store(spark, sf0001, scratch)
    once = rows(stores.stored_counts(spark, scratch))
    stores.build_review_store(spark, sf0001, scratch)
    assert_same_rows(rows(stores.stored_counts(spark, scratch)), once, "counts")
    for name, load in (("reviews", catalog.dedup_exact), ("checkins", catalog.checkin_events)):
        stored = stores.read_stored(spark, scratch, name)
        expected = load(spark, sf0001)
        assert_same_rows(rows(stored.select(*expected.columns)), rows(expected), name)
        assert stored.where("year = 2015").count() == expected.where(F.year(stores.STORED[name]) == 2015).count()


def test_a_store_without_a_version_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        stores.read_stored(spark, scratch, "reviews")


def business(**values):
    return tuple(values.get(name) for name in schemas.BUSINESS_SCHEMA.names)


def test_delivery_by_hand(spark, scratch):
    # Made-up directory and delivery; two lines are broken on purpose.
    stored = spark.createDataFrame([business(business_id="a", name="old a"), business(business_id="a", name="other a"),
                                    business(business_id="b", name="b"), business(business_id="b", name="b"),
                                    business(business_id="c", name="one"), business(business_id="c", name="two")], schemas.BUSINESS_SCHEMA)
    lines = [json.dumps({"business_id": "a", "name": "late"}), json.dumps({"business_id": "a", "name": "early"}), '{"business_id": "b"',
             json.dumps({"name": "nobody"}), "  ", json.dumps({"business_id": "d", "stars": 4.5, "hours": {"Monday": "8:0-9:0"}})]
    feed = spark.createDataFrame([(9, lines[0]), *enumerate(lines[1:])], "line_no long, line string")
    merged = stores.apply_delivery(spark, feed, scratch, stored)
    got = {(r["business_id"], r["name"], r["stars"], r["hours"]) for r in merged.collect()}
    assert merged.count() == 5
    assert got == {("a", "late", None, None), ("b", "b", None, None), ("c", "one", None, None), ("c", "two", None, None),
                   ("d", None, 4.5, '{"Monday":"8:0-9:0"}')}
    _, path = current_version(spark, scratch)
    assert {r.line_no for r in spark.read.parquet(f"{path}/quarantine").collect()} == {1, 2}
    again = stores.apply_delivery(spark, feed, scratch)
    assert_same_rows(rows(again), rows(merged), "the same delivery again")


def test_delivery_keeps_all_other_businesses(spark, sf001):
    merged = catalog.business_delivery_merge(spark, sf001)
    feed = catalog.json_scan_declared(spark, sf001).where("business_id is not null")
    stored = tables.load(spark, sf001, "businesses").distinct()
    delivered = {r[0] for r in feed.select("business_id").collect()}
    latest = {}
    for r in feed.orderBy("line_no").collect():
        latest[r["business_id"]] = tuple(r)[1:]
    expected = [*latest.values(), *[tuple(r) for r in stored.collect() if r["business_id"] not in delivered]]
    assert_same_rows(rows(merged), expected, "directory")
