"""Typed sources: raw review-data tables under their declared schemas.

A raw table is one Parquet table ``<name>.parquet`` or, for JSON deliveries, a JSON Lines
file or folder ``<name>.json`` read under the raw layout (nested ``attributes`` and
``hours`` objects are kept as JSON text). Loading applies the declared schema column by column:
numbers are cast without ever failing (a bad value becomes null), date text becomes the
date of its leading ``yyyy-MM-dd``, and nothing is trimmed, merged or removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.dates import leading_date
from revlens.sources import schemas


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """The raw table ``name`` of a data folder: ``<name>.parquet``, else ``<name>.json``.

    ``fmt`` ("parquet" or "json") skips the lookup. JSON Lines are read permissively under
    the raw layout of the table, so a malformed line becomes a row of nulls.
    """
    base = f"{data_dir.rstrip('/')}/{name}"
    if fmt is None:
        fmt = "parquet" if _exists(spark, f"{base}.parquet") or not _exists(spark, f"{base}.json") else "json"
    if fmt == "json":
        if name not in schemas.RAW:
            raise ValueError(f"{name} is read from Parquet only; its rows are already raw lines")
        return spark.read.schema(schemas.RAW[name]).option("mode", "PERMISSIVE").json(f"{base}.json")
    return spark.read.parquet(f"{base}.parquet")


def _typed(df: DataFrame, field: T.StructField, source: str | None = None) -> Column:
    name = source or field.name
    c = F.col(f"`{name}`")
    if isinstance(field.dataType, T.DateType):
        src_type = df.schema[name].dataType
        if isinstance(src_type, T.DateType):
            value = c
        elif isinstance(src_type, (T.TimestampType, T.TimestampNTZType)):
            value = F.to_date(c)
        else:
            value = leading_date(c.cast("string"))
    elif df.schema[name].dataType == field.dataType:
        value = c
    else:
        value = c.try_cast(field.dataType)
    return value.alias(field.name)


def conform(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order, declared types, one row per input row.

    ``renames`` maps a declared name to the raw column that carries it when they differ.
    Missing columns become typed nulls, so narrower deliveries still load.
    """
    renames = renames or {}
    cols = []
    for field in schema.fields:
        source = renames.get(field.name, field.name)
        if source in df.columns:
            cols.append(_typed(df, field, source))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_businesses(raw: DataFrame) -> DataFrame:
    """Businesses under the declared 14-column schema."""
    return conform(raw, schemas.BUSINESS_SCHEMA)


def load_reviewers(raw: DataFrame) -> DataFrame:
    """Members under the declared 22-column schema; ``member_since`` becomes a date."""
    return conform(raw, schemas.REVIEWER_SCHEMA)


def load_reviews(raw: DataFrame) -> DataFrame:
    """Reviews under the declared 9-column schema; ``date`` becomes a date."""
    return conform(raw, schemas.REVIEW_SCHEMA)


def load_tips(raw: DataFrame) -> DataFrame:
    """Tips under the declared 5-column schema; tips differing only in time of day become equal."""
    return conform(raw, schemas.TIP_SCHEMA)


def load_checkins(raw: DataFrame) -> DataFrame:
    """Check-ins under the declared 2-column schema.

    The declared schema holds one date per row, so a check-in list becomes the date of
    its first listed item (the text before the first comma); later items are ignored.
    ``revlens.operators.activity.checkin_events`` keeps every item instead.
    """
    date_type = raw.schema["date"].dataType
    if isinstance(date_type, T.StringType):
        first = F.split(F.col("date"), ",", 2).getItem(0)
        return raw.select(F.col("business_id").cast("string"), leading_date(first).alias("date"))
    return conform(raw, schemas.CHECKIN_SCHEMA)


LOADERS = {
    "businesses": load_businesses,
    "reviewers": load_reviewers,
    "reviews": load_reviews,
    "tips": load_tips,
    "checkins": load_checkins,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` and load it under its declared schema."""
    return LOADERS[name](read_table(spark, data_dir, name))
