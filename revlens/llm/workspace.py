"""Intermediate tables in the shared checkpoint folder.

A multi-step operator writes each intermediate table once as Parquet and reads it back:
later steps start from the written files, so the plan stays small, nothing is computed
twice and a lost executor never sends the job back to its start. Tables that no later
step reads can be dropped at once to keep the disk small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import fresh_folder


class Workspace:
    """A new folder for one run of one operator, and the tables it has written there."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = fresh_folder(spark, purpose)
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the table ``name`` and return the DataFrame that reads it."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this workspace wrote and no result reads any more."""
        for name in names:
            if name in self._made:
                self._made.remove(name)
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def join_bounded(left: DataFrame, lookup: DataFrame, on, how: str, entries=None, most: int = 1 << 20) -> DataFrame:
    """Join with a lookup table that was already written, broadcasting it only when small.

    ``lookup`` has narrow rows and is cheap to read (a written table). It is broadcast if its
    rows, plus the ``entries`` of their arrays (a Column), are ``most`` together at most;
    a larger lookup is joined through a shuffle, which gives the same rows.
    """
    size = F.lit(1) if entries is None else entries + 1
    if (lookup.agg(F.sum(size)).first()[0] or 0) <= most:
        lookup = lookup.hint("broadcast")
    return left.join(lookup, on, how)
