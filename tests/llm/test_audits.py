"""Secret scans, the filter audit and whitening against plain versions of the same definitions."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction
from itertools import permutations

import duckdb
import numpy as np
import pytest

from revlens.llm import catalog
from revlens.llm.filter_audit import audit_filters
from revlens.llm.secret_scan import RULES, base58_check, platform_checksum, scan_secrets
from revlens.llm.whitening import covariance, polarised_squares, whiten
from tests.compare import assert_same_rows

PLAIN = {
    "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
               r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)}


def test_secrets_match_the_plain_patterns(spark):
    # Made-up pieces that often join to something like a secret; none is a real credential.
    pieces = ["secret", "Token", "toKen", "toKen", "api_key", "apikey", "PASSWD", "=", ":", " ", '"', "'", "AKIA", "akia", "ABCDEFGH12345678", "AB9",
              "deadbeef", "0123456789abcdef", "F", "g", "é😀", "İ", "abc.d", "\n", "=="]
    rng = random.Random(3)
    texts = ["".join(rng.choices(pieces, k=rng.choice([3, 12, 60]))) for _ in range(1500)] + [None, "", "f" * 300_000, "token " * 50_000]
    got = scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(got) == len(texts)
    kinds = [*PLAIN]
    for r in got:
        expected = sorted((m.start(), kinds.index(kind), m.end()) for kind, (pattern, valid) in PLAIN.items()
                          for m in re.finditer(pattern, texts[r.doc_id] or "") if valid(m))
        assert [(s.start, s.rule, s.end) for s in r.secrets if s.rule < 3] == expected
        assert all(s.value == texts[r.doc_id][s.start:s.end] and s.kind == RULES[s.rule].kind for s in r.secrets)


def test_only_right_checksums_are_reported(spark):
    # Made up for this test: tokens and keys built here, whose checksums are right or wrong by one character.
    body = "0aB" * 10
    token = f"ghp_{body}{platform_checksum(body)}"
    payload = bytes.fromhex("0488ade4") + bytes(range(74))
    number, key = int.from_bytes(payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4], "big"), ""
    while number:
        number, digit = divmod(number, 58)
        key = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"[digit] + key
    assert key.startswith("xprv") and base58_check(key)
    texts = [f"see {token}.", f"see {token[:-1]}{'a' if token[-1] != 'a' else 'b'}", f"see {token}x", f"({key})", f"({key[:-1]}{'2' if key[-1] != '2' else '3'})"]
    got = {r.doc_id: [s.kind for s in r.secrets] for r in scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {0: ["platform"], 1: [], 2: [], 3: ["wallet"], 4: []}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filter_audit_matches_reference_sql(spark, data_root, folder):
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_root}/{folder}/{table}.parquet')")
    rows = con.execute(catalog.FILTER_AUDIT_SQL)
    df = catalog.document_filter_audit(spark, f"{data_root}/{folder}")
    assert df.columns == [c[0] for c in rows.description]
    assert_same_rows([tuple(r) for r in df.collect()], rows.fetchall(), folder)


def test_filter_audit_by_hand(spark):
    # Made up: ids may be missing or repeated, and labels repeated.
    plenty = " ".join(f"w{i}" for i in range(200))
    rows = [(1, plenty, "x"), (2, plenty, "x"), (2, plenty, "x"), (None, plenty, None), (3, "", "x"), (4, None, "x"), (5, "$ " * 200, "y")]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, lang string, n int, hash int")
    labels = spark.createDataFrame([(2, 0, 1), (2, 1, None), (5, 1, 1)], "doc_id long, quality int, toxic int")
    found = audit_filters(docs, labels).collect()
    assert len(found) == 3 * 120 * 5 and {r.filter_order for r in found} == {*map("".join, permutations("ABCDE"))}
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found}
    assert got["x", "EABCD", 1] == (2, 3, 0, 2, 2, 2, 3 * 120 - 60)
    assert got["x", "EABCD", 2] == (1, 1, 1, 1, 0, 0, 120 + 60)
    assert got["", "EABCD", 5] == (1, 0, 0, 0, 0, 0, 0)
    assert got["y", "DBCAE", 2] == (0, 0, 1, 0, 0, 0, 60)
    assert audit_filters(docs.limit(0), labels).count() == 0 and audit_filters(docs, labels.limit(0)).count() == len(found)


def test_squares_give_the_covariance():
    rng = np.random.default_rng(2)
    x = rng.integers(-50, 50, (400, 7))
    x[:, 3] = x[:, 1] * 2
    assert covariance(polarised_squares(x), [Fraction(int(s), 400) for s in x.sum(axis=0)], 400) == pytest.approx(np.cov(x.T, bias=True))
    assert polarised_squares(x * (1 << 31)) == [s << 62 for s in polarised_squares(x)]


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))).tolist()
    rows = [*enumerate(vectors), (900, vectors[0]), (900, vectors[1]), (None, vectors[2]), (901, None), (902, []), (903, [1.0]),
            (904, [None] + [1.0] * 19), (905, [float("nan")] * 20), (906, [float("inf")] * 20)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, n int")
    got = whiten(df).toPandas()
    assert len(got) == 303 * 16
    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    centred, n = 300 * x - x.sum(axis=0), 300
    assert set(got["n"]) == {n} and got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-9
    for k in range(1, 17):
        part = got[(got["component"] == k) & (got["vec_id"] < 300)].sort_values("vec_id")
        plain = centred / n @ axes[:, -k] / np.sqrt(values[-k])
        assert min(np.abs(part["whitened"] - plain).max(), np.abs(part["whitened"] + plain).max()) < 1e-6
        assert part["explained"].iloc[0] == pytest.approx(values[-k] / values.sum())
        assert part["deviation"].tolist() == (centred ** 2).sum(axis=1).tolist()


def test_whitening_of_few_or_equal_vectors(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])] * 3):
        assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0
    got = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0]), (3, [1.0, 3.0])], "vec_id long, embedding array<float>")).collect()
    assert [(r.vec_id, r.component, abs(round(r.whitened, 9)), r.deviation) for r in got] == [(i, 1, 1.0, 4096) for i in (1, 2, 3)]
