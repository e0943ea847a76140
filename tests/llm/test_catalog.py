"""Every query of the training-data catalog runs over whole tables and has the columns it promises."""

from __future__ import annotations

import pytest

from revlens.llm import catalog

COLUMNS = {
    "document_near_duplicates": "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    "document_language_model_scores": "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    "document_source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, source string, copies int",
    "document_line_dedup": "doc_id bigint, text string, removed_lines array<int>",
    "document_personal_data": "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "document_secrets": "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    "page_archive": "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_one_row_per_input_row_and_declared_columns(spark, sf0001, name):
    df = getattr(catalog, name)(spark, sf0001)
    assert ", ".join(f"{c} {t}" for c, t in df.dtypes) == COLUMNS[name]
    table, key = ("pages", "page_id") if name == "page_archive" else ("documents", "doc_id")
    ids = {r[0] for r in spark.read.parquet(f"{sf0001}/{table}.parquet").select(key).collect()}
    got = [r[0] for r in df.select(key).collect()]
    assert len(got) == len(ids) and set(got) == ids


def test_results_of_searches_have_their_declared_columns(spark, sf0001):
    overlaps = catalog.document_benchmark_overlaps(spark, sf0001)
    assert overlaps.columns[:2] == ["doc_id", "item_id"] and overlaps.count() > 0
    matches = catalog.embedding_top_matches(spark, sf0001)
    assert dict(matches.dtypes) | {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "bigint"} == dict(matches.dtypes)
    white = catalog.embedding_whitening(spark, sf0001)
    assert [t for _, t in white.dtypes] == ["bigint", "int", "bigint", "bigint", "double", "double", "double"] and white.count() > 0
