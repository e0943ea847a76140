"""An upsert table for streaming aggregates, kept as a log of per-batch changes.

A stateful aggregation in update mode emits, for every micro-batch, the keys whose value
changed together with their new value. Each batch's changes are written to their own
folder, ``<table>/batch_id=<n>``, replacing that folder if the batch is replayed after a
failure, so replays never duplicate rows. Reading the table resolves each key to the row
of its latest batch: one current row per key. Only changed keys are written per batch,
so the cost of a batch follows its input, not the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop-compatible store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def batch_writer(table_path: str):
    """A ``foreachBatch`` function writing each batch's changed rows to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{BATCH_COL}={batch_id}")
    return write


def read_current(spark: SparkSession, table_path: str, keys: Sequence[str],
                 schema: T.StructType, before: int | None = None) -> DataFrame:
    """The current table: for each key (null is a value), the row of its latest batch.

    With ``before``, the table as it was when that batch began.
    """
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])) \
        .parquet(table_path)
    if before is not None:
        log = log.where(F.col(BATCH_COL) < before)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COL).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]).select(*schema.names)
