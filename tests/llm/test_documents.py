"""Document operators against plain versions of the same definitions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import MIX_WEIGHTS, mix_to_weights
from revlens.llm import line_dedup, near_duplicates, ngram_scoring
from revlens.llm.decontamination import benchmark_overlaps, best_stretch
from revlens.llm.line_dedup import common_blocks, drop_repeated_lines
from revlens.llm.mixing import mix_sources
from revlens.llm.near_duplicates import near_duplicate_groups
from revlens.llm.ngram_scoring import score_documents
from revlens.llm.personal_data import personal_data
from tests.llm.conftest import prose, words


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicate_groups_match_all_pairs(odd_documents, size):
    docs, rows = odd_documents
    sets = {}
    for doc, text, *_ in rows:
        w = words(text)
        sets[doc] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    parent = {d: d for d in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]):
                parent[max(find(a), find(b))] = min(find(a), find(b))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs, size).collect()}
    assert got == {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


def test_single_links_join_large_groups(spark):
    # Made-up word sets: any two of a side are alike, but only one pair links the sides.
    rows = []
    for g in range(6):
        both, left, right = ([f"{side}{g}-{i}" for i in range(n)] for side, n in (("c", 78), ("a", 11), ("b", 11)))
        rows += [(g, both + left + right[:3]), (g, both + right + left[:3])]
        rows += [(g, both + side + [f"u{g}-{k}", f"v{g}-{k}"]) for k, side in enumerate([left, right] * 150)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, (_, w) in enumerate(rows)], "doc_id long, text string")
    assert near_duplicate_groups(docs, 1, exhaustive=True).where("kept").count() == 6


def test_every_pair_at_the_threshold_is_linked(spark):
    # Made-up pairs with 80 words in common and 10 of their own on either side: similarity 0.8.
    rows = [(2 * i + k, " ".join(f"{'c' if w < 80 else 'ab'[k]}{i}-{w}" for w in range(90))) for i in range(3000) for k in (0, 1)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 1)
    assert found.where("component_id = doc_id - doc_id % 2").count() == 6000


def test_a_common_shingle_is_compared_in_cells(spark, monkeypatch):
    """Made-up near copies of one text: cells of a few documents find the same groups."""
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{w}" if rng.random() > i % 5 / 25 else f"x{i}-{w}" for w in range(60))) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = sorted(near_duplicate_groups(docs, 1).collect())
    monkeypatch.setattr(near_duplicates, "CELL", 7)
    assert sorted(near_duplicate_groups(docs, 1).collect()) == whole


def test_memory_of_text_steps_does_not_grow_with_the_batch():
    text = "\n".join(" ".join(f"w{k * 97 % 1009}" for k in range(i, i + 20)) for i in range(0, 400, 20))

    def peak(step, rows):
        ids, texts = pa.array(range(rows)), pa.array([f"{i} {text}" for i in range(rows)])
        batch = pa.RecordBatch.from_arrays([ids, texts, texts, texts], list("abcd"))
        tracemalloc.start()
        found = sum(out.num_rows for out in step(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return found / rows, most

    no_common = np.empty((2, 0), np.uint64)
    for step in (near_duplicates.signature_batches(5, 80, no_common), near_duplicates.verified_batches(5, 80), line_dedup._runs(5)):
        peak(step, 10)  # fills what is kept for later batches
        (found, few), (found_too, many) = peak(step, 1500), peak(step, 6000)
        assert found == found_too > 0 and many < 1.5 * few


def test_repeated_lines_leave_later_documents(odd_documents):
    docs, rows = odd_documents
    passage = "these lines are in several made up documents\nand they come together"
    more = [(2000, f"first\n{passage}\nlast"), (2001, f"{passage}\nunlike the others"), (2002, passage), (2003, "first")]
    extra = docs.limit(1).select("lang", "source", "size", "key", "id", "h").crossJoin(
        docs.sparkSession.createDataFrame(more, "doc_id long, text string"))
    got = {r.doc_id: r for r in drop_repeated_lines(docs.unionByName(extra)).collect()}
    assert got[2000].text == more[0][1] and got[2000].removed_lines == []
    assert got[2001].text == "unlike the others" and got[2001].removed_lines == [0, 1]
    assert got[2002].text == "" and got[2003].text == "first"
    seen = set()
    for doc, text, *_ in sorted(rows):
        left = [line for line in (text or "").split("\n") if len(words(line)) < 5 or line not in seen]
        seen |= set((text or "").split("\n"))
        if text is None:
            assert got[doc].text is None
        else:  # short lines may go with their neighbours, long repeated ones always do
            assert [x for x in got[doc].text.split("\n") if len(words(x)) >= 5] == [x for x in left if len(words(x)) >= 5]


def test_alignment_keeps_common_blocks_together():
    # Anchors are (later line, earlier line): a block of three, one moved to the front, one repeated.
    anchors = [(0, 7), (1, 2), (2, 3), (3, 4), (5, 9), (6, 2), (7, 3)]
    assert sorted(common_blocks(anchors)) == [[0], [1, 2, 3], [4], [5, 6]]
    assert common_blocks([]) == []
    began = time.perf_counter()
    assert len(common_blocks([(i, 40_000 - i) for i in range(40_000)])) == 40_000
    assert time.perf_counter() - began < 5


def test_every_line_of_a_passage_that_an_earlier_document_has_goes(spark):
    rng = random.Random(9)
    lines = ["one", "two words", "three little words", "a line of five words", "another line with six words", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.choice([1, 3, 8, 30]))) for _ in range(60)]
    texts = ["a b c", "d e f", "x\na b c\nd e f", "a b c\nd e f\ny"] + [t.replace(" ", f" {i % 12}", i % 3) for i, t in enumerate(texts)]
    got = {r.doc_id: r.removed_lines for r in drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[2] == [] and got[3] == [0, 1]
    seen: set[tuple[str, ...]] = set()
    for doc, text in enumerate(texts):
        kept = [(i, line) for i, line in enumerate(text.split("\n")) if line]
        passages = [(a, b) for a in range(len(kept)) for b in range(a + 1, len(kept) + 1) if sum(len(words(x)) for _, x in kept[a:b]) >= 5]
        gone = {i for a, b in passages if tuple(x for _, x in kept[a:b]) in seen for i, _ in kept[a:b]}
        assert got[doc] == sorted(gone)
        seen |= {tuple(x for _, x in kept[a:b]) for a, b in passages}


def test_benchmark_items_are_found_despite_substitutions(odd_documents):
    docs, _ = odd_documents
    spark, rng = docs.sparkSession, random.Random(8)
    items = [(i, prose(rng, 40, 9000).replace("\n", " ")) for i in range(6)] + [(6, None), (7, "too short"), (8, "")]
    changed = items[1][1].split()
    changed[5] = changed[17] = changed[30] = "other"
    texts = [(5000, f"{prose(rng, 50)} {items[0][1].upper()} {prose(rng, 9)}"), (5001, f"{prose(rng, 5)} {' '.join(changed)}"),
             (5002, " ".join(items[2][1].split()[:10])), (5003, items[3][1])]
    more = docs.limit(1).select("lang", "source", "size", "key", "id", "h").crossJoin(spark.createDataFrame(texts, "doc_id long, text string"))
    found = benchmark_overlaps(docs.unionByName(more), spark.createDataFrame(items * 2, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.at_word, r.n_words, r.n_matched) for r in found} == {
        (5000, 0, 50, 40, 40), (5001, 1, 5, 40, 37), (5003, 3, 0, 40, 40)}


@pytest.mark.parametrize("size", [6, 16])
def test_short_benchmark_items_are_found_wherever_a_word_differs(spark, size):
    rng = random.Random(3)
    items = [(i, prose(rng, size, 9000).replace("\n", " ")) for i in range(size)]
    texts = [(i, f"{prose(rng, 30)} {' '.join('other' if k == i else w for k, w in enumerate(text.split()))} {prose(rng, 30)}")
             for i, text in items]
    found = benchmark_overlaps(spark.createDataFrame(texts, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.n_matched) for r in found} == {(i, i, size - 1) for i in range(size)}


def test_best_stretch_equals_all_stretches():
    rng = np.random.default_rng(1)
    for _ in range(300):
        same = rng.random(rng.integers(1, 30)) < rng.choice([0.6, 0.8, 0.95])
        fits = [(-int(same[a:b].sum()), b - a, a) for a in range(len(same)) for b in range(a + 8, len(same) + 1)
                if 5 * same[a:b].sum() >= 4 * (b - a)]
        assert best_stretch(same, 8, 0.2) == ((min(fits)[2], min(fits)[2] + min(fits)[1]) if fits else None)


def test_mix_meets_targets_and_is_repeatable(spark, odd_documents):
    rng = random.Random(2)
    rows = [(i, "w " * rng.choice([1, 5, 30, 200]), rng.choice("aaaaabbc")) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs, (1, 2, 3)).toPandas().set_index("doc_id").sort_index()
    per = mix.assign(taken=mix["size"] * mix["copies"]).groupby("source").agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert per["target"].sum() == pytest.approx(per["size"].sum())
    assert (per["target"] <= 3 * per["size"] + 1e-6).all() and mix["copies"].between(0, 3).all()
    assert ((per["taken"] - per["target"]).abs() <= 100).all()
    assert mix.equals(mix_sources(docs.repartition(5), (1, 2, 3)).toPandas().set_index("doc_id").sort_index()[list(mix.columns)])
    odd = {r.doc_id: r for r in mix_sources(odd_documents[0], (1, 2, 3)).collect()}
    assert {d: r["size"] for d, r in odd.items()} == {d: len(words(t)) for d, t, *_ in odd_documents[1]}


def test_mix_takes_rows_without_an_id_of_their_own(spark):
    rows = [(None, "one two", "a")] * 3 + [(7, "one two", "a")] * 2 + [(7, "three", "a"), (8, "four", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = mix_sources(docs, MIX_WEIGHTS).groupBy("doc_id", "source").agg(F.sum("copies")).where("`sum(copies)` > 0").collect()
    got = mix_to_weights(spark, docs, "").groupBy("doc_id", "source").count().collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in copies} and None in {r.doc_id for r in got}


def test_base_score_is_exact_and_the_model_beats_it(odd_documents):
    docs, rows = odd_documents
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    got = {r.doc_id: r for r in score_documents(docs, ~held).collect()}
    texts = {d: [*words(t), "\n"] for d, t, *_ in rows}
    counts = Counter(w for d, t in texts.items() if zlib.crc32(str(d).encode()) % 10 for w in t)
    n, v = sum(counts.values()), len(counts)
    for doc, tokens in texts.items():
        r = got[doc]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens))
        assert r.score <= 0
    unseen = [r for r in got.values() if r.held_out]
    assert unseen and sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_model_score_equals_a_plain_calculation(odd_documents, monkeypatch):
    docs, rows = odd_documents
    texts = {d: ["<start>", *words(t), "\n"] for d, t, *_ in rows}
    seen = [t for d, t in texts.items() if d % 7]
    alone, firsts = Counter(w for t in seen for w in t[1:]), Counter(w for t in seen for w in t[:-1])
    pairs = Counter(p for t in seen for p in zip(t, t[1:]))
    total = sum(alone.values()) + 0.1 * (len(alone) + 1)
    share = {w: (c + 0.1) / total for w, c in alone.items()}

    def likelihood(k):
        return (sum(c * math.log(c - 1 + k * share[w]) for (_, w), c in pairs.items())
                - sum(c * math.log(c - 1 + k) for c in firsts.values()))

    k = next(float(k) for k in ngram_scoring.STRENGTHS if likelihood(k * 1.001) <= likelihood(k / 1.001))
    monkeypatch.setattr(ngram_scoring, "FILTER_SIZE", 1 << 11)
    monkeypatch.setattr(ngram_scoring, "PART_TOKENS", 1 << 14)  # several parts
    for r in score_documents(docs, F.col("doc_id") % 7 != 0).collect():
        t = texts[r.doc_id]
        plain = sum(math.log10(((1 << pairs[v, w].bit_length() >> 1) + k * share.get(w, 0.1 / total)) / (firsts[v] + k)) for v, w in zip(t, t[1:]))
        assert r.score == pytest.approx(plain, rel=1e-5)


def test_scores_do_not_depend_on_what_is_broadcast(odd_documents, monkeypatch):
    docs, _ = odd_documents
    whole = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") % 7 != 0).collect()}
    monkeypatch.setattr(ngram_scoring, "FILTER_SIZE", 1 << 11)
    small = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") % 7 != 0).collect()}
    assert whole.keys() == small.keys()
    for doc, r in whole.items():
        assert tuple(small[doc]) == pytest.approx(tuple(r), rel=1e-3)


def test_scores_do_not_depend_on_the_order_of_documents(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 20)) for i in range(300)] + [(i, "one and the same old phrase " * 5) for i in range(300, 600)]
    scores = [{r.doc_id: r.score for r in score_documents(
        spark.createDataFrame(x, "doc_id long, text string").coalesce(1), F.lit(True)).collect()} for x in (rows, rows[::-1])]
    assert scores[0] == pytest.approx(scores[1])


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _accepted(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_base_entities_match_the_plain_patterns(spark):
    # Made-up pieces that often join to identifiers; no real person's data.
    rng, pieces = random.Random(4), ["1", "2", "4111 1111-1111 1111", " ", "-", ".", "@", "a", "é😀", "+1 (", "b.c", "256", "10.0.0.1", "%", "x@y.z"]
    texts = ["".join(rng.choices(pieces, k=rng.choice([5, 40, 200]))) for _ in range(300)] + [None, "", "a@b.c_d@e.f", "a" * 200_000]
    got = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in got:
        found = sorted((m.start(), i, kind, m.end()) for i, kind in enumerate(PLAIN) if r.doc_id < 303
                       for m in re.finditer(PLAIN[kind], texts[r.doc_id] or "") if _accepted(kind, m.group()))
        assert r.base_spans == ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in found)


def test_context_reveals_identifiers_of_unknown_form(spark):
    # Made up: addresses after "please contact", and one number that follows the same words.
    texts = [f"please contact user{i}@mail.example now" for i in range(30)] + ["you may please contact 12345678 now", "order 12345679 now"]
    got = {r.doc_id: r for r in personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[30].spans == "id:23:31" and got[30].found == ["12345678"] and got[30].base_spans == ""
    assert got[31].spans == "" and got[0].spans == got[0].base_spans == "email:15:33"


def test_empty_tables_give_empty_results(no_documents, spark):
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicate_groups(no_documents), drop_repeated_lines(no_documents), benchmark_overlaps(no_documents, items),
                   mix_sources(no_documents, (1, 2)), score_documents(no_documents, F.lit(True)), personal_data(no_documents)):
        assert result.count() == 0


def test_null_ids_and_repeated_rows_do_not_stop_a_job(odd_documents):
    docs, rows = odd_documents
    docs = docs.union(docs.limit(20)).union(docs.limit(5).withColumn("doc_id", F.lit(None).cast("long")))
    n = len(rows) + 25
    assert near_duplicate_groups(docs).count() == drop_repeated_lines(docs).count() == mix_sources(docs, (1, 2)).count() == n
    assert personal_data(docs).count() == n and score_documents(docs, F.lit(True)).count() == len(rows) + 1
