"""Tables stored as folders, strict JSON objects, change-log snapshots and review bursts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revlens.functions.text import is_json_object, word_set
from revlens.operators.activity import business_review_bursts
from revlens.operators.integrity import orphan_reviews
from revlens.streaming import catalog as streams
from revlens.streaming import compaction
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name, table", [("review_dedup_stream", "reviews"), ("checkin_daily_counts_stream", "checkins"),
                                         ("business_feed_stream", "business_feed")])
def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch, name, table):
    rows = pq.read_table(f"{sf0001}/{table}.parquet")
    folder = os.path.join(scratch, f"{table}.parquet")
    os.makedirs(folder)
    step = -(-rows.num_rows // 3)
    for i in range(3):
        pq.write_table(rows.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    query = getattr(streams, name)
    whole = [tuple(r) for r in query(spark, sf0001).collect()]
    assert whole
    assert_same_rows([tuple(r) for r in query(spark, scratch).collect()], whole, name)


def test_missing_stream_table_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        streams.review_dedup_stream(spark, scratch)


def test_only_single_complete_objects_are_json_objects(spark):
    good = ['{"a":1,"a":2}', '{"a":1}', ' {"a":{"b":[1,"]"]}} ', "{}"]
    bad = ['{"a":1}]', '{"a":1}] x', '{"a":1},5] x', "{'a':1}", '{"a":NaN}', '{a:1}', '{"a":01}', '{"a":1,}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":', "[1]", "1", "", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r.ok for r in df.select(is_json_object("t").alias("ok")).collect()] == [True] * len(good) + [False] * len(bad)


def test_words_are_cut_before_they_are_lower_cased(spark):
    df = spark.createDataFrame([("İstanbul Bar",)], "t string")
    assert df.select(word_set("t")).first()[0] == ["bar", "i̇stanbul"]


def test_folding_in_steps_equals_folding_the_whole_log(spark, data_root, scratch):
    log = spark.read.parquet(f"{data_root}/sf0.01/stream_changes.parquet")
    compaction.fold_changes(spark, log, f"{scratch}/once")
    middle = log.agg(F.percentile("change_no", 0.5)).first()[0]
    compaction.fold_changes(spark, log.where(F.col("change_no") <= middle), f"{scratch}/steps")
    first = compaction.read_snapshot(spark, f"{scratch}/steps").count()
    os.makedirs(f"{scratch}/steps/snapshot-1")  # a run that stopped part-way
    assert compaction.read_snapshot(spark, f"{scratch}/steps").count() == first
    compaction.fold_changes(spark, log.where(F.col("change_no") > middle), f"{scratch}/steps")
    once, steps = (compaction.read_snapshot(spark, f"{scratch}/{x}") for x in ("once", "steps"))
    assert_same_rows([tuple(r) for r in steps.collect()], [tuple(r) for r in once.collect()], "snapshots")


def test_bursts_by_hand(spark):
    day = lambda n: dt.date(2020, 1, n)
    rows = [("a", day(1), 5.0), ("a", day(2), 1.0), ("a", day(7), None), ("a", day(8), 2.0), ("a", day(20), 4.0),
            ("b", day(3), None), ("c", None, 1.0), (None, day(1), 1.0), ("d", day(1), 1.0), ("d", day(9), 3.0)]
    got = {r[0]: tuple(r)[1:] for r in business_review_bursts(
        spark.createDataFrame(rows, "business_id string, date date, stars float")).collect()}
    assert got == {"a": (day(1), 3, 3.0, 2, 3.0), "b": (day(3), 1, None, 0, None), "d": (day(1), 1, 1.0, 1, 3.0)}


def test_a_hot_business_is_split_over_tasks(spark, scratch):
    keep = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
                                           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")}
    try:
        for key, value in zip(keep, ("-1", "64k", "64k")):
            spark.conf.set(key, value)
        facts = spark.range(200_000, numPartitions=8).select(
            F.concat(F.lit("r"), "id").alias("review_id"), F.lit("u").alias("user_id"), F.current_date().alias("date"),
            F.when(F.col("id") % 10 < 6, F.lit("hot")).otherwise(F.concat(F.lit("b"), F.col("id") % 5000)).alias("business_id"))
        directory = spark.range(1, 5000).select(F.concat(F.lit("b"), "id").alias("business_id")).union(
            spark.createDataFrame([("other",)], "business_id string"))
        found = orphan_reviews(facts, directory, spark.createDataFrame([("u",)], "user_id string"))
        found.write.parquet(f"{scratch}/orphans")
        sizes = [r["count"] for r in spark.read.parquet(f"{scratch}/orphans").where("business_id = 'hot'")
                 .groupBy(F.input_file_name()).count().collect()]
        assert sum(sizes) == 120_000 and max(sizes) < 60_000
    finally:
        for key, value in keep.items():
            spark.conf.set(key, value)
