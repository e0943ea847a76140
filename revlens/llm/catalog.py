"""Named training-data queries over a folder of tables.

Every function takes ``(spark, data_dir)`` and applies one operator of this package to a
whole table: ``documents`` (doc_id, text, lang, source), ``pages``, ``embeddings``,
``conversations`` or ``benchmark``, each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.decontamination import benchmark_overlaps
from revlens.llm.filter_audit import audit_filters
from revlens.llm.language_id import identify_languages
from revlens.llm.line_dedup import drop_repeated_lines
from revlens.llm.mixing import mix_sources
from revlens.llm.near_duplicates import near_duplicate_groups
from revlens.llm.ngram_scoring import score_documents
from revlens.llm.personal_data import personal_data
from revlens.llm.secret_scan import RULES, scan_secrets
from revlens.llm.vector_search import scaled_vectors, top_matches
from revlens.llm.warc_archive import read_archive, write_archive
from revlens.llm.whitening import whiten
from revlens.session import fresh_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(modulus: int):
    """A document's fold: the checksum of its id modulo ``modulus``, alike in every run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4)


def document_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document under a model learned from nine tenths of them."""
    return score_documents(_table(spark, data_dir, "documents"), _fold(10) != 0)


MIX_WEIGHTS = (1, 2, 3)


def document_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with weights 1, 2, 3 in turn takes."""
    mix = mix_sources(_table(spark, data_dir, "documents"), MIX_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                      "source", "copies")


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has as well."""
    found = drop_repeated_lines(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "text", "removed_lines")


def document_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain, substituted words tolerated."""
    return benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and offsets of personal data in every document."""
    found = personal_data(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the labels is held out from learning."""
    found = identify_languages(_table(spark, data_dir, "documents"), _fold(4) != 2)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to a content-addressed archive and read back from it."""
    pages = _table(spark, data_dir, "pages")
    folder = fresh_folder(spark, "page-archive")
    write_archive(pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"),
                               F.col("html").cast("binary").alias("payload")), folder)
    return read_archive(spark, folder).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding by integer inner product."""
    return top_matches(scaled_vectors(_table(spark, data_dir, "embeddings")), F.col("vec_id") % 50 == 0)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and offsets of secrets in every document.

    ``base_sha256`` covers the secrets found by the first three rules, which need no checksum.
    """
    found = scan_secrets(_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(number: int):
        return F.size(F.filter("secrets", lambda s: s["rule"] == number)).cast("long").alias(f"n_{RULES[number].kind}")

    base = F.filter("secrets", lambda s: s["rule"] < 3)
    return found.select("doc_id", *map(count, range(3)), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


# What document_filter_audit returns, in DuckDB's dialect.
FILTER_AUDIT_SQL = Path(__file__).with_name("document_filter_audit.sql").read_text()


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order."""
    return audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the sixteen strongest components, at unit variance."""
    return whiten(_table(spark, data_dir, "embeddings"))
