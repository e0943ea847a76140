"""Structured Streaming jobs over arriving review-data files.

Sources are folders of arriving Parquet files in the raw table layout. Each job loads
rows under the declared schema, drops exact re-deliveries with streaming
deduplication keyed by a 128-bit row fingerprint (state holds 16 bytes per distinct row,
not the row), and writes through a checkpoint, so a stopped job resumes from its last
committed input without losing or double counting rows. No watermark is set: late rows
count for their own date, as the totals must equal a batch computation over all input.

Each ``start_*`` function returns the running ``StreamingQuery``; each ``read_*``
function returns the output table as it currently stands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revlens.functions.rows import fingerprint_parts
from revlens.operators.activity import checkin_events, checkin_pieces, numbered_sessions
from revlens.sources import json_lines, schemas, tables
from revlens.streaming import upsert


def file_stream(spark: SparkSession, path: str, schema: T.StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving under ``path`` (optionally matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def drop_redeliveries(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Streaming exact deduplication: a row equal to an earlier row is dropped."""
    h1, h2 = fingerprint_parts(list(columns or df.columns))
    return (df.withColumn("_fp1", h1).withColumn("_fp2", h2)
            .dropDuplicates(["_fp1", "_fp2"]).drop("_fp1", "_fp2"))


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _start_upsert(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.outputMode("update").foreachBatch(upsert.batch_writer(table))
    return _start(writer, checkpoint, trigger)


# ---------------------------------------------------------------- reviews

def start_review_dedup(spark: SparkSession, source: str, table: str, checkpoint: str,
                       glob: str | None = None, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the first occurrence of every loaded review row to a Parquet store."""
    raw = file_stream(spark, source, schemas.RAW_REVIEW_SCHEMA, glob, max_files_per_trigger)
    clean = drop_redeliveries(tables.load_reviews(raw))
    return _start(clean.writeStream.format("parquet").outputMode("append").option("path", table),
                  checkpoint, trigger)


def read_review_store(spark: SparkSession, table: str) -> DataFrame:
    """The deduplicated review store (only committed files are read)."""
    if not upsert.path_exists(spark, table):
        return spark.createDataFrame([], schemas.REVIEW_SCHEMA)
    return spark.read.schema(schemas.REVIEW_SCHEMA).parquet(table)


DAILY_REVIEW_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("review_rows", T.LongType()),
    T.StructField("stars_avg", T.DoubleType()), T.StructField("usefulness_sum", T.LongType())])


def start_daily_review_stats(spark: SparkSession, source: str, table: str, checkpoint: str,
                             glob: str | None = None, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep one current row per review date: rows, mean rating, usefulness votes."""
    raw = file_stream(spark, source, schemas.RAW_REVIEW_SCHEMA, glob, max_files_per_trigger)
    clean = drop_redeliveries(tables.load_reviews(raw))
    agg = clean.groupBy("date").agg(F.count(F.lit(1)).alias("review_rows"),
                                    F.avg("stars").alias("stars_avg"),
                                    F.sum("useful").cast("bigint").alias("usefulness_sum"))
    return _start_upsert(agg, table, checkpoint, trigger)


def read_daily_review_stats(spark: SparkSession, table: str) -> DataFrame:
    """Current (date, review_rows, stars_avg, usefulness_sum) rows of the daily table."""
    return upsert.read_current(spark, table, ["date"], DAILY_REVIEW_SCHEMA)


USER_BUSINESS_REVIEW_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("business_id", T.StringType()),
    T.StructField("review_rows", T.LongType()), T.StructField("avg_stars", T.DoubleType()),
    T.StructField("first_date", T.DateType()), T.StructField("last_date", T.DateType())])


def start_user_business_review_totals(spark: SparkSession, source: str, table: str, checkpoint: str,
                                      glob: str | None = None, trigger: dict | None = None,
                                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep one current row per (user_id, business_id): reviews, mean rating, first/last date."""
    raw = file_stream(spark, source, schemas.RAW_REVIEW_SCHEMA, glob, max_files_per_trigger)
    loaded = tables.load_reviews(raw).where(F.col("stars").isNotNull() & F.col("review_id").isNotNull())
    agg = (drop_redeliveries(loaded).groupBy("user_id", "business_id")
           .agg(F.count(F.lit(1)).alias("review_rows"), F.avg("stars").alias("avg_stars"),
                F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    return _start_upsert(agg, table, checkpoint, trigger)


def read_user_business_review_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current per (user_id, business_id) review totals."""
    return upsert.read_current(spark, table, ["user_id", "business_id"], USER_BUSINESS_REVIEW_SCHEMA)


# ---------------------------------------------------------------- tips

USER_BUSINESS_TIP_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("business_id", T.StringType()),
    T.StructField("tips", T.LongType()), T.StructField("compliments", T.LongType()),
    T.StructField("first_date", T.DateType()), T.StructField("last_date", T.DateType())])


def start_user_business_tip_totals(spark: SparkSession, source: str, table: str, checkpoint: str,
                                   glob: str | None = None, trigger: dict | None = None,
                                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep one current row per (user_id, business_id): tips, compliments, first/last date."""
    raw = file_stream(spark, source, schemas.RAW_TIP_SCHEMA, glob, max_files_per_trigger)
    agg = (drop_redeliveries(tables.load_tips(raw)).groupBy("user_id", "business_id")
           .agg(F.count(F.lit(1)).alias("tips"),
                F.sum("compliment_count").cast("bigint").alias("compliments"),
                F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    return _start_upsert(agg, table, checkpoint, trigger)


def read_user_business_tip_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current per (user_id, business_id) tip totals."""
    return upsert.read_current(spark, table, ["user_id", "business_id"], USER_BUSINESS_TIP_SCHEMA)


# ---------------------------------------------------------------- check-ins

CHECKIN_DAILY_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("checkins", T.LongType())])


def start_checkin_daily_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                               glob: str | None = None, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep one current row per (business_id, day) of check-ins from arriving lists."""
    raw = file_stream(spark, source, schemas.RAW_CHECKIN_SCHEMA, glob, max_files_per_trigger)
    events = checkin_events(drop_redeliveries(raw))
    agg = (events.groupBy("business_id", F.to_date("checkin_time").alias("date"))
           .agg(F.count(F.lit(1)).alias("checkins")))
    return _start_upsert(agg, table, checkpoint, trigger)


def read_checkin_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current per (business_id, date) check-in counts."""
    return upsert.read_current(spark, table, ["business_id", "date"], CHECKIN_DAILY_SCHEMA)


CHECKIN_SESSION_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()), T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()), T.StructField("checkins", T.LongType())])
SESSION_PAUSE_SECONDS = 6 * 3600


def start_checkin_sessions(spark: SparkSession, source: str, table: str, checkpoint: str,
                           glob: str | None = None, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None,
                           pause_seconds: int = SESSION_PAUSE_SECONDS) -> StreamingQuery:
    """Keep one current row per check-in session: a business's run of check-ins without a longer pause.

    No check-in is too late: each batch is merged with the sessions that its businesses had
    before it, so a late one opens a session, lengthens one or joins two. The log of changes
    then gets the changed sessions, and a row without check-ins for each start that no longer
    begins one. A batch that is run again reads the table as it was before that batch. Every
    batch reads the whole log, which has a few rows a day for each business, not one a check-in.
    """
    raw = file_stream(spark, source, schemas.RAW_CHECKIN_SCHEMA, glob, max_files_per_trigger)
    write = upsert.batch_writer(table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = checkin_pieces(batch, pause_seconds).withColumn("is_new", F.lit(True)).persist()
        touched = new.select(F.col("business_id").alias("_touched")).distinct()
        old = (read_checkin_sessions(batch.sparkSession, table, before=batch_id)
               .join(touched, F.col("business_id").eqNullSafe(F.col("_touched")), "left_semi").withColumn("is_new", F.lit(False)))
        sessions = (numbered_sessions(new.unionByName(old), pause_seconds).groupBy("business_id", "session_no")
                    .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                         F.sum("checkins").alias("checkins"), F.bool_or("is_new").alias("changed"),
                         F.collect_set(F.when(~F.col("is_new"), F.col("session_start"))).alias("starts"))
                    .where("changed"))
        gone = (sessions.select("business_id", F.explode(F.array_except("starts", F.array("session_start"))).alias("session_start"))
                .select("*", F.lit(None).cast("timestamp_ntz").alias("session_end"), F.lit(0).cast("long").alias("checkins")))
        write(sessions.select(*CHECKIN_SESSION_SCHEMA.names).unionByName(gone), batch_id)
        new.unpersist()

    return _start(checkin_events(drop_redeliveries(raw)).writeStream.foreachBatch(merge), checkpoint, trigger)


def read_checkin_sessions(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """Current (business_id, session_start, session_end, checkins) of all sessions."""
    return upsert.read_current(spark, table, ["business_id", "session_start"], CHECKIN_SESSION_SCHEMA, before).where("checkins > 0")


# ---------------------------------------------------------------- raw business feed

FEED_PARSED_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()),
                                   *schemas.BUSINESS_SCHEMA.fields])


def start_business_feed(spark: SparkSession, source: str, table: str, checkpoint: str,
                        glob: str | None = None, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parse arriving raw business lines: typed rows to ``<table>/parsed``, malformed lines
    to ``<table>/quarantine``. Each batch replaces its own folders, so replays are idempotent.
    """
    raw = file_stream(spark, source, schemas.RAW_FEED_SCHEMA, glob, max_files_per_trigger)
    base = table.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed, bad = json_lines.split_feed(batch, schemas.BUSINESS_SCHEMA)
        parsed.write.mode("overwrite").parquet(f"{base}/parsed/{upsert.BATCH_COL}={batch_id}")
        bad.select("line_no", "line").write.mode("overwrite").parquet(
            f"{base}/quarantine/{upsert.BATCH_COL}={batch_id}")

    return _start(raw.writeStream.foreachBatch(write), checkpoint, trigger)


def read_business_feed(spark: SparkSession, table: str, part: str = "parsed") -> DataFrame:
    """Parsed rows (``part="parsed"``) or quarantined lines (``part="quarantine"``)."""
    schema = FEED_PARSED_SCHEMA if part == "parsed" else schemas.RAW_FEED_SCHEMA
    path = f"{table.rstrip('/')}/{part}"
    if not upsert.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
