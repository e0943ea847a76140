"""Streaming jobs: staged arrivals, a stop part-way and a restart give the batch result."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revlens.plans import catalog
from revlens.streaming import catalog as streams
from revlens.streaming import jobs
from tests.compare import assert_same_rows


def _stage(data_dir: str, table: str, target: str, parts: int) -> list[str]:
    """Split a raw table into ``parts`` files in row order; returns their paths."""
    t = pq.read_table(f"{data_dir}/{table}.parquet")
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"{table}-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        paths.append(path)
    return paths


JOBS = [
    ("reviews", jobs.start_daily_review_stats, jobs.read_daily_review_stats, None),
    ("reviews", jobs.start_user_business_review_totals, jobs.read_user_business_review_totals,
     catalog.user_business_review_totals),
    ("reviews", jobs.start_review_dedup, jobs.read_review_store, catalog.dedup_exact),
    ("tips", jobs.start_user_business_tip_totals, jobs.read_user_business_tip_totals,
     catalog.user_business_tip_totals),
    ("checkins", jobs.start_checkin_daily_counts, jobs.read_checkin_daily_counts, catalog.checkin_daily_counts),
    ("checkins", jobs.start_checkin_sessions, jobs.read_checkin_sessions, streams.checkin_sessions_stream),
    ("business_feed", jobs.start_business_feed, jobs.read_business_feed, catalog.json_scan_declared),
]


@pytest.mark.parametrize("table,start,read,batch", JOBS, ids=[j[1].__name__ for j in JOBS])
def test_stream_resumes_and_equals_batch(spark, data_root, scratch, table, start, read, batch):
    data_dir = f"{data_root}/odd"
    staged = os.path.join(scratch, "staged")
    source = os.path.join(scratch, "source")
    os.makedirs(staged)
    os.makedirs(source)
    files = _stage(data_dir, table, staged, 4)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for f in files[:2]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    start(spark, source, out, ckpt, max_files_per_trigger=1).awaitTermination()
    for f in files[2:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    start(spark, source, out, ckpt, max_files_per_trigger=1).awaitTermination()
    # A further restart with no new input changes nothing.
    start(spark, source, out, ckpt).awaitTermination()
    got = read(spark, out)
    if batch is None:
        loaded = catalog._clean(spark, data_dir, "reviews")
        want = loaded.groupBy("date").agg(F.count(F.lit(1)).alias("review_rows"), F.avg("stars").alias("stars_avg"),
                                          F.sum("useful").cast("bigint").alias("usefulness_sum"))
    else:
        want = batch(spark, data_dir)
    assert got.columns == want.columns
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], start.__name__)


def test_feed_stream_quarantines_malformed_lines(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    jobs.start_business_feed(spark, data_dir, out, ckpt, glob="business_feed.parquet").awaitTermination()
    bad = jobs.read_business_feed(spark, out, "quarantine")
    want = catalog.feed_malformed_lines(spark, data_dir)
    assert_same_rows([tuple(r) for r in bad.collect()], [tuple(r) for r in want.collect()], "quarantine")


def test_late_checkins_join_sessions(spark, scratch):
    """Made-up check-ins out of order: one lengthens a session, one joins two, one opens another."""
    source, out, ckpt = (os.path.join(scratch, name) for name in ("in", "out", "ckpt"))
    os.makedirs(source)

    def deliver(name, *rows):
        table = pa.table({"business_id": [r[0] for r in rows], "date": [r[1] for r in rows]})
        pq.write_table(table, os.path.join(source, f"{name}.parquet"))
        jobs.start_checkin_sessions(spark, source, out, ckpt).awaitTermination()
        return {(r.business_id, str(r.session_start), str(r.session_end), r.checkins) for r in jobs.read_checkin_sessions(spark, out).collect()}

    first = deliver("1", ("a", "2020-01-01 20:00:00, 2020-01-02 07:00:00"), ("b", "2020-01-01 08:00:00"))
    b = ("b", "2020-01-01 08:00:00", "2020-01-01 08:00:00", 1)
    assert first == {("a", "2020-01-01 20:00:00", "2020-01-01 20:00:00", 1), ("a", "2020-01-02 07:00:00", "2020-01-02 07:00:00", 1), b}
    assert deliver("2", ("a", "2020-01-02 01:30:00")) == {("a", "2020-01-01 20:00:00", "2020-01-02 07:00:00", 3), b}
    joined = {("a", "2020-01-01 14:00:00", "2020-01-02 07:00:00", 4), b}
    assert deliver("3", ("a", "2020-01-01 14:00:00"), ("b", "2020-01-01 08:00:00")) == joined
    assert deliver("4", ("a", "2020-01-01 07:59:59")) == joined | {("a", "2020-01-01 07:59:59", "2020-01-01 07:59:59", 1)}
