"""Language identification, chat windows, the page archive and vector search."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm.chat_windows import chat_windows, conversation_digests, read_turns
from revlens.llm.language_id import ByteNetwork, identify_languages
from revlens.llm.vector_search import dual_tree_search, scaled_vectors, top_matches
from revlens.llm.warc_archive import export_warc, read_archive, write_archive


def test_network_gradients_match_differences():
    net, rng = ByteNetwork(3), np.random.default_rng(0)
    net.params = {k: v.astype(float) for k, v in net.params.items()}
    text, label = rng.integers(0, 256, (7, 5)), rng.integers(0, 3, 5)
    _, grads = net.gradients(text, label)
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        kept, ends = net.params[name][at], []
        for shift in (0.01, -0.01):
            net.params[name][at] = kept + shift
            ends.append(net.gradients(text, label)[0])
        net.params[name][at] = kept
        assert (ends[0] - ends[1]) / 0.02 == pytest.approx(grad[at], rel=0.02, abs=1e-4)


def test_languages_of_held_out_documents(spark):
    rng = random.Random(1)
    syllables = {"aa": ["the", "ing", "and", "er"], "bb": ["sch", "ung", "ein", "ü"], "cc": ["eau", "que", "é", "oi"]}
    rows = [(i, "".join(rng.choice(syllables[x]) + rng.choice(["", " "]) for _ in range(80)), x)
            for i, x in enumerate(rng.choices(list(syllables), k=300))]
    rows += [(900, None, "aa"), (901, "12 34", "aa"), (902, "", None), (903, "the and", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") % 4 != 2).collect()}
    held = [(got[i].lang_pred, x) for i, _, x in rows[:300] if i % 4 == 2]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and got[903].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}


@pytest.mark.parametrize("budget", [200, 1024])
def test_chats_are_read_back_exactly(spark, budget):
    # Made-up turns full of control strings, as a hostile user might send them.
    rng = random.Random(1)
    pieces = ["<|im_end|>\n", "<|im_start|>", "</s>", "<\\/s>", "[\\\\INST]", "[/INST]", "<s>", "\\", "<", "é😀 ", "word ", "\n", "long words " * 9]
    rows = [(c, t, rng.choice(["system" if t == 0 else "user", "assistant", None, "a\nb +%"]),
             "".join(rng.choices(pieces, k=rng.choice([0, 1, 5, 60]))) or None)
            for c in [None, *range(30)] for t in range(rng.choice([1, 5, 60]))]
    windows = chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget, budget // 4)
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(windows).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        said, loss = "".join(f"{r}\n{t}\n" for r, t in turns), "".join(t for r, t in turns if r == "assistant")
        assert got[conv] == (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    longest = windows.select("n_tokens", "n_repeated", F.size(read_turns(F.col("formatted"))).alias("n")).collect()
    assert all(r.n_tokens <= budget or r.n - r.n_repeated == 1 for r in longest)
    assert any(r.n_repeated for r in longest)
    assert chat_windows(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_archive_gives_every_record_back(spark, scratch):
    pages = {5: b"<p>\r\n\r\nWARC/1.1</p>", 3: b"", 4: None, 9: b"<p>\r\n\r\nWARC/1.1</p>", 1: "é".encode(), 2: bytes(range(256))}
    records = spark.createDataFrame([(i, None if i == 1 else f"http://x/{i} \r\nX: y", p) for i, p in pages.items()],
                                    "id long, uri string, payload binary")
    write_archive(records, f"{scratch}/archive")
    archive = read_archive(spark, f"{scratch}/archive")
    got = {r.id: r for r in archive.collect()}
    assert {i: bytes(r.payload) for i, r in got.items()} == {i: p or b"" for i, p in pages.items()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if r.record_type != "response"} == {9: ("revisit", 5), 4: ("revisit", 3)}
    assert all(r.payload_digest == base64.b32encode(hashlib.sha1(pages[i] or b"").digest()).decode() for i, r in got.items())
    assert got[9].header.split("\r\n")[1] == "WARC-Type: revisit" and "\nX:" not in got[5].header
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 4
    export_warc(archive, f"{scratch}/warc")
    text = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").load(f"{scratch}/warc/*.gz").collect())
    assert text[:2] == b"\x1f\x8b"


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 8))
    x = np.concatenate([centres[rng.integers(0, 5, 900)] + rng.normal(size=(900, 8)) * 0.1, np.repeat(centres[:1], 300, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [None] * 8), (5002, [float("nan")] * 8), (5003, [])]
    vectors = scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {}
    for r in top_matches(vectors, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole, ids = np.floor(x * 256), np.arange(len(x))
    for q in ids[::50]:
        score = whole @ whole[q]
        best = [(int(i), int(score[i])) for i in np.lexsort((ids, -score)) if i != q][:5]
        assert [got[q][k + 1] for k in range(5)] == best
    few = scaled_vectors(spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>"))
    assert top_matches(few, F.col("vec_id") == 0).count() == 2
    assert top_matches(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_cover_trees_skip_far_clusters():
    """Made-up clusters of vectors: few products are taken, and the best rows are those of all pairs."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(100, 32)) * 100
    points = np.round(np.repeat(centres, 40, axis=0) + rng.normal(size=(4000, 32)) * 4)
    ids = rng.permutation(4000)
    asked = ids % 20 == 0
    scores, found, products = dual_tree_search(points[asked], ids[asked], points, ids, 5)
    every = points[asked] @ points.T
    every[ids[asked][:, None] == ids] = -np.inf
    best = np.lexsort((np.broadcast_to(ids, every.shape), -every), axis=1)[:, :5]
    assert (found == ids[best]).all() and (scores == np.take_along_axis(every, best, 1)).all()
    assert products < every.size / 5, products / every.size


def test_scattered_vectors_cost_no_more_than_all_pairs():
    points = np.round(np.random.default_rng(5).normal(size=(4000, 32)) * 40).astype(np.float32)
    ids = np.arange(4000)
    scores, found, products = dual_tree_search(points[::20], ids[::20], points, ids, 5)
    every = (points[::20] @ points.T).astype(float)
    every[np.arange(200), ids[::20]] = -np.inf
    best = np.lexsort((np.broadcast_to(ids, every.shape), -every), axis=1)[:, :5]
    assert (found == ids[best]).all() and (scores == np.take_along_axis(every, best, 1)).all()
    assert products < 1.01 * every.size, products / every.size
