"""Snapshots of upsert tables, folded from their change logs.

A snapshot is one set of files with the latest change of every key. Each run publishes the next
version (``revlens.sources.versions``) from the last one and the new changes. A run that
stops part-way changes nothing for readers, and the next run starts again from the same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.versions import current_version, publish

KEYS = ("table_name", "user_id", "business_id", "date")


def latest_changes(changes: DataFrame, keys=KEYS, order: str = "change_no") -> DataFrame:
    """For each key (null is a value) the row with the highest ``order``; copies give one row."""
    values = [c for c in changes.columns if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_row"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in changes.columns])


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The latest complete snapshot."""
    _, path = current_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"{folder} has no complete snapshot")
    return spark.read.parquet(path)


def fold_changes(spark: SparkSession, changes: DataFrame, folder: str) -> None:
    """Write the next snapshot: the last complete one, if any, with ``changes`` applied."""
    if current_version(spark, folder)[1]:
        changes = read_snapshot(spark, folder).unionByName(changes)
    columns = [*KEYS, *[c for c in changes.columns if c not in KEYS]]
    publish(spark, folder, latest_changes(changes).select(*columns).write.parquet)
