"""From raw documents to a training mix, in five stages.

Each stage is a function of (spark, docs, data_dir) that returns the documents it keeps,
with all their columns; the last one adds ``copy`` in place of any such column. ``run`` writes every stage's
result to the shared checkpoint folder and starts the next one from the written table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.decontamination import benchmark_overlaps
from revlens.llm.language_id import UNKNOWN, identify_languages
from revlens.llm.line_dedup import drop_repeated_lines
from revlens.llm.mixing import mix_sources, word_count
from revlens.llm.near_duplicates import near_duplicate_groups
from revlens.llm.workspace import Workspace

MIN_LANGUAGE_SCORE = 0.3  # below it, the network sees no language at all
MIX_WEIGHTS = (1, 2, 3)

_READ = ("doc_id", "text", "lang", "source", "n_chars")


def _carry_others(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``stage`` see columns that it does not read as one, so that none clashes with its own."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in _READ]
        if not others:
            return stage(spark, docs, data_dir)
        read = [c for c in docs.columns if c in _READ]
        kept = stage(spark, docs.select(*read, F.struct(*[F.col(f"`{c}`") for c in others]).alias("others")), data_dir)
        added = [c for c in kept.columns if c not in (*read, "others")]
        back = [F.col(c) if c in read else F.col(f"others.`{c}`") for c in docs.columns if c not in added]
        return kept.select(*back, *added)
    return run_stage


@_carry_others
def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without readable text in any of the labelled languages."""
    found = identify_languages(docs, F.lit(True), docs.columns)
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return found.where(known).select(*docs.columns)


@_carry_others
def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing else are dropped."""
    found = drop_repeated_lines(docs)
    changed = F.size("removed_lines") > 0
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return found.where(~changed | F.col("text").rlike("[^\\s]")).select(*docs.columns)


@_carry_others
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of every group of near copies."""
    copies = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


@_carry_others
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = benchmark_overlaps(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


@_carry_others
def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the target weights of the sources ask, a row per copy.

    Rows that repeat a doc_id, or have none, are taken one by one. Those of equal id, source
    and size can stand for each other, so they are numbered on both sides of the join.
    """
    def row_key(doc_id: Column, source: Column, size: Column, order: Column) -> Column:
        return F.struct(doc_id, source, size, F.row_number().over(Window.partitionBy(doc_id, source, size).orderBy(order)))

    taken = mix_sources(docs, MIX_WEIGHTS)
    taken = taken.select(row_key(*(F.col(c) for c in ("doc_id", "source", "size")), F.desc("copies")).alias("row_key"), "copies")
    text = F.col("text").cast("string")
    keyed = docs.withColumn("row_key", row_key(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(text), F.xxhash64(text)))
    return (keyed.join(taken.where("copies > 0"), "row_key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*docs.columns, "copy"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", cut_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmarks", drop_benchmark_leaks),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the documents in ``data_dir``."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, data_dir), name)
    return docs
