"""Named streaming queries over a folder of raw tables.

Each function streams one raw table of ``data_dir`` (``<name>.parquet``, a file or a folder
of part files) through its job
until all available input is processed (an ``availableNow`` trigger), then returns the
job's output table. Output and checkpoint live in a new folder under the shared
checkpoint folder, so each call is one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.session import fresh_folder
from revlens.streaming import jobs


def _source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str | None]:
    """The folder to stream for a raw table, and a filter for the names of its files.

    A table stored as a folder of part files is streamed as it is; of a single file, its
    parent folder is streamed with a filter for that file.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{table}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        raise FileNotFoundError(f"no table to stream at {path}")
    return (str(path), None) if files.getFileStatus(path).isDirectory() else (data_dir, f"{table}.parquet")


def _run(spark: SparkSession, data_dir: str, table: str, start, read, purpose: str) -> DataFrame:
    base = fresh_folder(spark, purpose)
    source, glob = _source(spark, data_dir, table)
    query = start(spark, source, f"{base}/table", f"{base}/checkpoint", glob=glob)
    query.awaitTermination()
    return read(spark, f"{base}/table")


def review_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming exact deduplication of reviews into a clean store."""
    return _run(spark, data_dir, "reviews", jobs.start_review_dedup, jobs.read_review_store,
                "review-store")


def daily_review_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming daily review volume, mean rating and usefulness votes."""
    return _run(spark, data_dir, "reviews", jobs.start_daily_review_stats,
                jobs.read_daily_review_stats, "daily-review-stats")


def user_business_review_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming per reviewer and business review totals."""
    return _run(spark, data_dir, "reviews", jobs.start_user_business_review_totals,
                jobs.read_user_business_review_totals, "user-business-reviews")


def user_business_tip_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming per author and business tip totals."""
    return _run(spark, data_dir, "tips", jobs.start_user_business_tip_totals,
                jobs.read_user_business_tip_totals, "user-business-tips")


def checkin_daily_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming check-ins per business and day."""
    return _run(spark, data_dir, "checkins", jobs.start_checkin_daily_counts,
                jobs.read_checkin_daily_counts, "checkin-daily")


def checkin_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming check-in sessions of each business, not cut at midnight."""
    return _run(spark, data_dir, "checkins", jobs.start_checkin_sessions,
                jobs.read_checkin_sessions, "checkin-sessions")


def business_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming parse of raw business lines; returns the parsed rows."""
    return _run(spark, data_dir, "business_feed", jobs.start_business_feed,
                jobs.read_business_feed, "business-feed")
