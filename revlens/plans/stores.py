"""Stored tables that later jobs read instead of raw deliveries: a review store and a merged directory.

Both are published as whole versions (``revlens.sources.versions``): a rerun replaces what
readers see and never adds to it, and a run that stops part-way leaves the last version in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.activity import checkin_events
from revlens.operators.quality import drop_exact_duplicates
from revlens.sources import json_lines, schemas, tables
from revlens.sources.versions import current_version, publish

# Tables of the review store, and the column that gives a row's year.
STORED = {"businesses": None, "reviewers": None, "reviews": "date", "tips": "date", "checkins": "checkin_time"}


def build_review_store(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Write the five tables of a raw folder, typed and without exact duplicates, as a new version.

    Reviews, tips and check-ins are kept by calendar year. Their rows are dealt to files by
    time, so a busy year is written by many tasks and a quiet one fills few files.
    """
    def write(path: str) -> None:
        for name, dated in STORED.items():
            if name == "checkins":  # equal check-ins of one list are separate visits
                rows = checkin_events(tables.read_table(spark, data_dir, name).select("business_id", "date").distinct())
            else:
                rows = drop_exact_duplicates(tables.load(spark, data_dir, name))
            if dated is None:
                rows.write.parquet(f"{path}/{name}")
            else:
                rows = rows.withColumn("year", F.year(dated))
                rows.repartitionByRange("year", dated, "business_id").write.partitionBy("year").parquet(f"{path}/{name}")

    return publish(spark, folder, write)


def read_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the current version of a review store; dated tables have a ``year`` column."""
    _, path = current_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"{folder} has no complete version")
    return spark.read.parquet(f"{path}/{name}")


def stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(table_name, year, row_count) of what a review store holds; undated rows have no year."""
    counts = None
    for name, dated in STORED.items():
        rows = read_stored(spark, folder, name)
        year = F.lit(None) if dated is None else F.col("year")
        found = rows.groupBy(year.cast("int").alias("year")).agg(F.count("*").alias("row_count"))
        found = found.select(F.lit(name).alias("table_name"), "year", "row_count")
        counts = found if counts is None else counts.union(found)
    return counts


def merge_delivery(stored: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(directory, rejected lines) after a raw delivery of businesses.

    ``feed`` has (line_no, line). Of an id delivered several times the highest line counts, and
    it replaces every stored row of that id. Rejected are lines that are not one JSON object or
    name no business. The same delivery merged again gives the same directory.
    """
    parsed = json_lines.parse_lines(feed, schemas.BUSINESS_SCHEMA)
    columns = schemas.BUSINESS_SCHEMA.names
    delivered = (parsed.where(F.col("business_id").isNotNull()).groupBy(F.col("business_id").alias("id"))
                 .agg(F.max_by(F.struct(*columns), "line_no").alias("row")).select("row.*"))
    kept = drop_exact_duplicates(stored.select(*columns)).join(delivered.select("business_id"), "business_id", "left_anti")
    unnamed = parsed.where(F.col("business_id").isNull()).select("line_no")
    return kept.select(*columns).unionByName(delivered), feed.join(unnamed, "line_no", "left_semi").select("line_no", "line")


def apply_delivery(spark: SparkSession, feed: DataFrame, folder: str, first: DataFrame | None = None) -> DataFrame:
    """Merge a delivery into the directory stored under ``folder`` and return the new directory.

    ``first`` is the directory to start from where none is stored yet. The merged table and the
    rejected lines are published together, as ``directory`` and ``quarantine`` of one version.
    """
    _, path = current_version(spark, folder)
    if path is None and first is None:
        raise FileNotFoundError(f"{folder} has no complete version to merge into")
    stored = first if path is None else spark.read.parquet(f"{path}/directory")
    directory, rejected = merge_delivery(stored, feed)

    def write(path: str) -> None:
        directory.write.parquet(f"{path}/directory")
        rejected.write.parquet(f"{path}/quarantine")

    return spark.read.schema(schemas.BUSINESS_SCHEMA).parquet(f"{publish(spark, folder, write)}/directory")
