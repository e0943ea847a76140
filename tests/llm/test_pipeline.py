"""The corpus pipeline over whole small tables, with columns named like those that stages make."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

import corpus_pipeline

CLASHES = ("copy", "score", "lang_pred", "row_key", "removed_lines", "others", "size", "component_id", "a.b")


def test_every_stage_takes_effect_and_keeps_other_columns(spark, sf0001, scratch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    copied = docs.orderBy("doc_id").where("length(text) > 500").limit(3)
    docs = docs.union(copied.withColumn("doc_id", F.col("doc_id") + 1_000_000)).union(copied.limit(1).selectExpr("-1L", "'12 34'", "lang", "source", "5L"))
    docs = docs.select("*", *[F.concat(F.lit(f"{c} "), F.col("doc_id")).alias(c) for c in CLASHES])
    docs.write.parquet(f"{scratch}/documents.parquet")
    shutil.copy(f"{sf0001}/benchmark.parquet", f"{scratch}/benchmark.parquet")
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns[5:] == [*CLASHES]
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= kept
        if name == "language":
            assert -1 not in left and len(left) > 0.9 * len(kept)
        kept = left
        assert docs.where(" or ".join(f"`{c}` <> concat('{c} ', doc_id)" for c in CLASHES)).count() == 0
    assert not {r.doc_id for r in copied.collect()} & {d - 1_000_000 for d in kept}
    mixed = corpus_pipeline.mix_to_weights(spark, docs, scratch)
    assert mixed.columns == [c for c in docs.columns if c != "copy"] + ["copy"] and dict(mixed.dtypes)["copy"] == "int"
    assert {r.doc_id for r in mixed.select("doc_id").collect()} <= kept


def test_no_near_copy_stays(spark):
    # Made-up pairs that differ in their last ten words only: 80 of 100 five-word shingles in common.
    rows = [(2 * i + k, " ".join(f"{'c' if w < 84 else 'ab'[k]}{i}-{w}" for w in range(94))) for i in range(3000) for k in (0, 1)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == list(range(0, 6000, 2))
