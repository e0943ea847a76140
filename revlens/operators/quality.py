"""Cleaning and profiling: exact duplicate removal, null profiles, projection by type.

Duplicate removal compares whole rows (null equals null, NaN equals NaN) and never
merges rows by key: two versions of one id both survive. When the caller keeps only
some columns afterwards, the other columns travel through the shuffle as a 128-bit
fingerprint instead of their values, so dropping review text does not cost shuffling it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.rows import fingerprint, fingerprint_parts


def drop_exact_duplicates(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct whole row of ``df``, projected onto ``keep`` (default: all).

    Rows that differ only in a column outside ``keep`` stay separate rows, so the result
    may hold equal rows; that is the count a whole-row deduplication implies.
    """
    if keep is None or list(keep) == list(df.columns):
        return df.distinct()
    keep = list(keep)
    rest = [c for c in df.columns if c not in keep]
    if not rest:
        return df.select(*keep).distinct()
    h1, h2 = fingerprint_parts(rest)
    return (df.select(*[F.col(f"`{c}`") for c in keep], h1.alias("_fp1"), h2.alias("_fp2"))
            .distinct().drop("_fp1", "_fp2"))


def dedup_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rows_in, rows_out): row counts before and after exact duplicate removal.

    Each table is scanned once: rows are grouped by their fingerprint (map-side combined),
    and the groups give both counts.
    """
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(fingerprint(df.columns).alias("_fp")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(groups.agg(F.lit(name).alias("table_name"),
                                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_in"),
                                F.count(F.lit(1)).alias("rows_out")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, null_count) for every column holding at least one null.

    One aggregate per table counts the nulls of all its columns in a single scan; NaN and
    empty text are values. Names containing dots are quoted, so they resolve as written.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}")
                          for i, c in enumerate(df.columns)])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
                          for i, c in enumerate(df.columns)])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.inline(pairs)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("null_count") > 0)


def select_columns_of_type(df: DataFrame, dtype: T.DataType = T.IntegerType()) -> DataFrame:
    """Projection of ``df`` onto its columns of exactly ``dtype``, in schema order."""
    return df.select(*[F.col(f"`{f.name}`") for f in df.schema.fields if f.dataType == dtype])


def duplicate_ids(df: DataFrame, key: str = "review_id") -> DataFrame:
    """Ids delivered in more than one version: (key, versions, copies).

    ``versions`` counts distinct whole rows of the id and ``copies`` all its rows, exact
    re-deliveries included. Ids whose rows are all identical, and null ids, are absent.
    """
    rest = [c for c in df.columns if c != key]
    h1, h2 = fingerprint_parts(rest)
    per_version = (df.where(F.col(key).isNotNull())
                   .groupBy(F.col(key), h1.alias("_fp1"), h2.alias("_fp2"))
                   .agg(F.count(F.lit(1)).alias("n")))
    return (per_version.groupBy(key)
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").cast("bigint").alias("copies"))
            .where(F.col("versions") >= 2))
