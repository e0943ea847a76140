"""JSON Lines sources: files on storage, or lines already held in a table column.

Parsing is permissive: a bad record never fails a job. A line that is not exactly one
complete JSON object yields a row of nulls (and is listed by ``malformed_lines`` for
quarantine); a value of the wrong kind nulls only its own column; unknown keys are
ignored; a nested object in a text column is kept as JSON text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.text import is_json_object


def read_json_lines(spark: SparkSession, path: str | list[str],
                    schema: T.StructType | None = None, mode: str = "PERMISSIVE") -> DataFrame:
    """Read JSON Lines files under a declared schema, or infer one when none is given.

    An empty schema counts as no schema. Without a schema Spark reads the files once more
    and infers column types (integers become bigint, reals double, columns sorted by name).
    """
    reader = spark.read.option("mode", mode)
    if schema is not None and len(schema.fields) > 0:
        reader = reader.schema(schema)
    return reader.json(path)


def _blank(line: Column) -> Column:
    return line.isNull() | ~line.rlike(r"\S")


def parse_lines(lines: DataFrame, schema: T.StructType, line_col: str = "line",
                keep: Sequence[str] = ("line_no",)) -> DataFrame:
    """Parse one JSON record per line under ``schema``; blank lines give no row.

    Returns the ``keep`` columns followed by the schema's columns. A line that is not
    exactly one JSON object gives all schema columns null.
    """
    line = F.col(line_col)
    # Non-numeric number words are not numbers here: a quoted "NaN" in a float column is a
    # string of the wrong kind and nulls that column.
    parsed = F.when(is_json_object(line),
                    F.from_json(line, schema, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}))
    return (lines.where(~_blank(line))
            .select(*[F.col(k) for k in keep], parsed.alias("_rec"))
            .select(*[F.col(k) for k in keep],
                    *[F.col("_rec").getField(f.name).alias(f.name) for f in schema.fields]))


def malformed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines holding a non-space character that are not exactly one JSON object."""
    line = F.col(line_col)
    return lines.where(~_blank(line) & ~is_json_object(line))


def split_feed(lines: DataFrame, schema: T.StructType, line_col: str = "line",
               keep: Sequence[str] = ("line_no",)) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantined raw lines) of one delivery, from a single classification."""
    return parse_lines(lines, schema, line_col, keep), malformed_lines(lines, line_col)


def write_split_feed(lines: DataFrame, schema: T.StructType, parsed_path: str, quarantine_path: str,
                     line_col: str = "line", keep: Sequence[str] = ("line_no",)) -> None:
    """Write a delivery's parsed rows and its quarantined raw lines to separate Parquet folders.

    The lines are classified once (cached while both outputs are written); each folder is
    replaced if it exists.
    """
    lines = lines.persist()
    try:
        parsed, bad = split_feed(lines, schema, line_col, keep)
        parsed.write.mode("overwrite").parquet(parsed_path)
        bad.select(*keep, line_col).write.mode("overwrite").parquet(quarantine_path)
    finally:
        lines.unpersist()
