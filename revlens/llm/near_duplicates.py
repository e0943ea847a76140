"""Near-duplicate documents by MinHash with tensored banding and full verification.

Two documents are linked when the Jaccard similarity of their word-shingle sets reaches a
threshold; linked documents form groups.

* Documents with equal shingle sets form one class, and only one of each class is
  searched, so exact copies cost nothing however many there are.
* Tensored banding: two small collections of ``side`` half keys are computed per document
  (each half key joins ``rows`` minhashes). Every pair of one half key from either
  collection is a table key, which gives ``side * side`` tables of ``2 * rows`` minhashes
  each for only ``2 * side * rows`` computed minhashes.
* Table rows are range-partitioned by (key, sketch order). A key that many documents share
  is thereby spread over partitions, and each document meets the document next to it:
  candidates grow with the rows, never with their square.
* Every document is verified against its likeliest neighbour on the full shingle sets, which
  joins most groups.
* What the tables missed is found exactly. Put all shingles in one order, the most common ones
  last: two documents that reach the threshold share one of the first shingles of their sets,
  about a fifth of each. Documents of different groups that share such a shingle are compared
  where it is dealt, by the parity of their sets: each shingle flips one of 1024 bits, so the
  bits in which two documents differ are never more than the shingles in which they do. Long
  documents flip most bits; for them the number of first shingles that they share is the
  bound. Only pairs that both bounds leave open are verified. A shingle with very many holders
  is dealt in cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.words import blocks, distinct, mix, shingles, text_parts, word_hashes
from revlens.llm.workspace import Workspace, join_bounded
from revlens.operators.graph import connected_components

SIDE, ROWS = 9, 3
HASHES = 2 * SIDE * ROWS
# A sketch keeps three bits of every minhash; bit p of all of them is the long s<p>.
SKETCH = ("s0", "s1", "s2")
MIN_AGREE = 33  # of 54 minhashes; similarity 0.8 agrees in 44.6 on average, with deviation 2.8
PARITY = 16  # longs per document
CELL = 1 << 14  # documents with one shingle that are compared in one place
FEW = 16  # pairs of the same two groups that are verified before their likest ones had a chance to join them
COMMON, SAMPLED = 1 << 15, 64  # shingles known as common, from one in so many documents


def _multipliers(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) << np.uint64(7)) | np.uint64(1)


def _first_shingles(part: np.ndarray, first: np.ndarray, common: np.ndarray, threshold_percent: int) -> np.ndarray:
    """Which entries of ``part``, in which order, any document that reaches the threshold shares one of.

    ``part`` has the sorted sets of several documents, ``common`` the most common shingles and, as
    its second row, their places in the order of all shingles.
    """
    n = np.diff(first)
    owner = np.repeat(np.arange(len(n)), n)
    order = np.arange(len(part))
    if common.shape[1]:
        at = np.minimum(np.searchsorted(common[0], part), common.shape[1] - 1)
        late = np.where(common[0][at] == part, common[1][at], np.uint64(0))
        if late.any():
            order = np.lexsort((late, owner))
    needed = -(-n * threshold_percent // 100)
    return order[np.arange(len(part)) - first[owner] <= (n - needed)[owner]]


def signature_batches(size: int, threshold_percent: int, common: np.ndarray):
    """A mapInArrow function: (doc_id, text) to (doc_id, n, c1, c2, halves, s0, s1, s2, parity, rare)."""
    factors = _multipliers(HASHES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 1):
            sets, first = distinct(*shingles(*word_hashes(batch.column(1)), size))
            n = np.diff(first)
            sums = np.zeros((2, len(n)), np.uint64)
            low = np.zeros((len(factors), len(n)), np.uint64)
            parity = np.zeros((len(n), PARITY), np.uint64)
            rare = [np.empty(0, np.uint64)]
            for a, b in blocks(first):
                part = sets[first[a]:first[b]]
                if not len(part):
                    continue
                full = np.flatnonzero(n[a:b]) + a
                at = first[full] - first[a]
                for k, add in enumerate((np.uint64(1), np.uint64(0x51ED27))):
                    sums[k, full] = np.add.reduceat(mix(part + add), at)
                for k, factor in enumerate(factors):
                    low[k, full] = np.minimum.reduceat(part * factor, at)
                bit = mix(part)
                np.bitwise_xor.at(parity, (np.repeat(np.arange(a, b), n[a:b]), (bit >> np.uint64(6)) % np.uint64(PARITY)),
                                  np.uint64(1) << (bit & np.uint64(63)))
                rare.append(part[_first_shingles(part, first[a:b + 1] - first[a], common, threshold_percent)])
            halves = np.zeros((len(n), 2 * SIDE), np.uint64)
            for k in range(2 * SIDE):
                for row in low[k * ROWS:(k + 1) * ROWS]:
                    halves[:, k] = mix(halves[:, k] + row + np.uint64(k))
            sketch = np.zeros((len(SKETCH), len(n)), np.uint64)
            for p, bits in enumerate(sketch):
                for k, row in enumerate(low):
                    bits |= ((row >> np.uint64(20 + p)) & np.uint64(1)) << np.uint64(k)
            ends = np.cumsum(np.where(n > 0, n + (-n * threshold_percent // 100) + 1, 0))

            def lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
                return pa.ListArray.from_arrays(first.astype(np.int32), pa.array(values.reshape(-1).view(np.int64)))

            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), *(pa.array(s.view(np.int64)) for s in sums),
                 lists(halves, np.arange(0, halves.size + 1, 2 * SIDE)), *(pa.array(s.view(np.int64)) for s in sketch),
                 lists(parity, np.arange(0, parity.size + 1, PARITY)), lists(np.concatenate(rare), np.concatenate([[0], ends]))],
                ["doc_id", "n", "c1", "c2", "halves", *SKETCH, "parity", "rare"])
    return run


def _agreement(sketch: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many of the three-bit values the sketches of rows ``a`` and ``b`` agree."""
    differ = np.zeros(len(a), np.int64)
    for bits in sketch:
        differ |= bits[a] ^ bits[b]
    return HASHES - np.bitwise_count(differ.view(np.uint64)).astype(np.int64)


def neighbour_batches(near: int, heads: int, threshold_percent: int):
    """A mapInArrow function over rows (key, id, n, grp, s0, s1, s2) sorted by key within partitions.

    Pairs each row
    with the ``near`` rows before it and the first ``heads`` rows of its run of equal keys, if
    both lie in different groups and their sizes and sketches allow the threshold. The last
    rows and the heads are carried from one batch to the next.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = [batch.column(i).to_numpy() for i in range(batch.num_columns)]
            carried = 0
            if kept is not None:
                carried = len(kept[0])
                rows = [np.concatenate([k, r]) for k, r in zip(kept, rows)]
            key, ident, n, group, *sketch = rows
            begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            run_start = np.repeat(begins, np.diff(np.concatenate([begins, [len(key)]])))
            here = np.arange(len(key))
            out = []
            for other in [here - d for d in range(1, near + 1)] + [run_start + h for h in range(heads)]:
                ok = (other >= run_start) & (other < here) & (here >= carried)
                a, b = here[ok], other[ok]
                ok = ((group[a] != group[b])
                      & (100 * np.minimum(n[a], n[b]) >= threshold_percent * np.maximum(n[a], n[b])))
                a, b = a[ok], b[ok]
                agree = _agreement(sketch, a, b)
                ok = agree >= MIN_AGREE
                a, b, agree = ident[a[ok]], ident[b[ok]], agree[ok]
                out.append((np.minimum(a, b), np.maximum(a, b), agree))
            a, b, agree = (np.concatenate(x) for x in zip(*out))
            _, once = np.unique(np.stack([a, b]), axis=1, return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(x[once]) for x in (a, b, agree)], ["a", "b", "agree"])
            last = run_start[-1] if len(key) else 0
            keep = np.unique(np.concatenate([np.arange(last, min(last + heads, len(key))),
                                             np.arange(max(last, len(key) - near), len(key))]))
            kept = [r[keep] for r in rows]
    return run


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """The most common shingles in a part of ``docs`` (doc_id, text), sorted, above their places by frequency.

    They only decide the order in which shingles are looked at, never which documents are compared.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 0):
            sets, _ = distinct(*shingles(*word_hashes(batch.column(0)), size))
            yield pa.RecordBatch.from_arrays([pa.array(sets.view(np.int64))], ["shingle"])

    part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text")
    found = (part.mapInArrow(run, "shingle long").groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 2")
             .orderBy(F.desc("holders"), "shingle").limit(COMMON).collect())
    values = np.array([r.shingle for r in found], np.int64).view(np.uint64)
    by_value = np.argsort(values)
    return np.stack([values[by_value], (len(values) - by_value).astype(np.uint64)])


def open_pair_batches(threshold_percent: int, most: int):
    """A mapInArrow function over rows (shingle, cell, id, grp, n, parity) sorted by shingle and cell.

    Returns (a, b, shared, least, cut) of all pairs with equal shingle and cell, but different
    groups, that can reach the threshold as far as sizes and parities tell: in how many of these
    shingles they met here, and in how many they must meet altogether. Of two groups with more than
    ``most`` such pairs, only the likest ones are returned, marked as ``cut``.
    """
    def compared(shingle, cell, ident, group, n, parity):
        new = np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (cell[1:] != cell[:-1])])
        begins = np.flatnonzero(new)
        run_start = np.repeat(begins, np.diff(np.concatenate([begins, [len(new)]])))
        here, step, out = np.arange(len(new)), 0, []
        while True:
            step += 1
            here = here[here - step >= run_start[here]]
            if not len(here):
                break
            a = here[group[here] != group[here - step]]
            b = a - step
            size = n[a] + n[b]
            ok = 100 * np.minimum(n[a], n[b]) >= threshold_percent * np.maximum(n[a], n[b])
            a, b, size = a[ok], b[ok], size[ok]
            differ = np.bitwise_count(parity[a] ^ parity[b]).sum(axis=1, dtype=np.int64)
            ok = (100 + threshold_percent) * (size - differ) >= 2 * threshold_percent * size
            if ok.any():
                out.append(np.stack([a[ok], b[ok], 1000 * differ[ok] // size[ok]]))
        a, b, differ = np.concatenate(out, axis=1) if out else np.empty((3, 0), np.int64)
        _, once, shared = np.unique(np.stack([np.minimum(ident[a], ident[b]), np.maximum(ident[a], ident[b])]), axis=1,
                                    return_index=True, return_counts=True)
        a, b, differ = a[once], b[once], differ[once]
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        order = np.lexsort((differ, high, low))
        a, b, shared, low, high = (x[order] for x in (a, b, shared, low, high))
        begins = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (high[1:] != high[:-1])])[:len(a)])
        pairs = np.diff(np.concatenate([begins, [len(a)]]))
        keep = np.arange(len(a)) - np.repeat(begins, pairs) < most
        a, b, shared, cut = a[keep], b[keep], shared[keep], np.repeat(pairs > most, pairs)[keep]
        # Of the shingles after the first ones, two documents share at most all that the larger has.
        common = -(-threshold_percent * (n[a] + n[b]) // (100 + threshold_percent))
        least = common + 1 + -threshold_percent * np.maximum(n[a], n[b]) // 100
        a, b = ident[a], ident[b]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (np.minimum(a, b), np.maximum(a, b), shared, least, cut)],
                                          ["a", "b", "shared", "least", "cut"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [batch.column(i).to_numpy() for i in range(5)]
            rows.append(batch.column(5).flatten().to_numpy().view(np.uint64).reshape(-1, PARITY))
            if kept is not None:
                rows = [np.concatenate([k, r]) for k, r in zip(kept, rows)]
            last = int(np.flatnonzero((rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1]))[0])
            if last:  # the last run may go on in the next batch
                yield compared(*(r[:last] for r in rows))
            kept = [r[last:] for r in rows]
        if kept is not None:
            yield compared(*kept)
    return run


def crossing_pairs(rows: DataFrame, threshold_percent: int, most: int) -> DataFrame:
    """(a, b, cut): pairs of documents in different groups that may reach the threshold (see ``open_pair_batches``).

    ``rows`` is a written table (shingle, id, grp, n, parity) of the first shingles of documents.
    """
    between = (rows.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("grp").alias("low"), F.max("grp").alias("high"))
               .where("low < high").select("shingle", F.ceil(F.col("holders") / CELL).alias("parts")))
    part, other = F.pmod(F.xxhash64("id"), F.col("parts")), F.col("other")
    dealt = (rows.join(between, "shingle").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("shingle", (F.least(part, other) * F.col("parts") + F.greatest(part, other)).alias("cell"),
                     "id", "grp", "n", "parity"))
    pairs = (dealt.repartition("shingle", "cell").sortWithinPartitions("shingle", "cell")
             .mapInArrow(open_pair_batches(threshold_percent, most), "a long, b long, shared long, least long, cut boolean"))
    return (pairs.groupBy("a", "b", "least").agg(F.sum("shared").alias("shared"), F.max("cut").alias("cut"))
            .where("cut or shared >= least").select("a", "b", "cut"))


def verified_batches(size: int, threshold_percent: int):
    """A mapInArrow function: (a, b, text_a, text_b) to the pairs that reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 2, 3):
            left, lf = distinct(*shingles(*word_hashes(batch.column(2)), size))
            right, rf = distinct(*shingles(*word_hashes(batch.column(3)), size))
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                x, y = left[lf[i]:lf[i + 1]], right[rf[i]:rf[i + 1]]
                both = np.concatenate([x, y])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep[i] = common > 0 and 100 * common >= threshold_percent * (len(both) - common)
            yield batch.select([0, 1]).filter(pa.array(keep))
    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, threshold_percent: int = 80, exhaustive: bool = True) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that a document reaches over links, itself
    included; ``kept`` marks that document. A null or wordless text has no shingles and no
    links. A text with fewer words than a shingle counts as one shingle. Rows that repeat a
    doc_id count as copies of one document; a null doc_id stays alone. Other columns of
    ``docs`` are not read, and an empty table gives an empty result. Without
    ``exhaustive``, only documents that are neighbours in a table are compared, which may leave a
    group in several parts.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = work.save(docs.mapInArrow(
        signature_batches(shingle_words, threshold_percent, common_shingles(docs, shingle_words)),
        "doc_id long, n long, c1 long, c2 long, halves array<long>, s0 long, s1 long, s2 long, parity array<long>, rare array<long>"),
        "signatures")
    classes = work.save(
        signed.where("n > 0 and doc_id is not null").groupBy("n", "c1", "c2")
        .agg(F.min("doc_id").alias("id"), F.any_value("halves").alias("halves"), F.any_value("parity").alias("parity"),
             *(F.any_value(s).alias(s) for s in SKETCH)), "classes")

    def tables(rows: DataFrame, *order, step: int = 1) -> DataFrame:
        """One row per document and table (every ``step``-th one), sorted by table key within range partitions."""
        halves = [F.element_at("halves", (F.col("t") % SIDE + 1).cast("int")),
                  F.element_at("halves", (F.floor(F.col("t") / SIDE) + SIDE + 1).cast("int"))]
        spread = (rows.withColumn("t", F.explode(F.sequence(F.lit(0), F.lit(SIDE * SIDE - 1), F.lit(step))))
                  .select(F.xxhash64("t", *halves).alias("key"), "id", "n", "grp", *SKETCH,
                          *(o.alias(f"o{i}") for i, o in enumerate(order))))
        by = ["key", *(f"o{i}" for i in range(len(order))), "id"]
        return (spread.repartitionByRange(*by).sortWithinPartitions(*by)
                .select("key", "id", "n", "grp", *SKETCH))

    def texts_of(ids: DataFrame) -> DataFrame:
        return join_bounded(docs.withColumnRenamed("doc_id", "id"), ids, "id", "left_semi").dropDuplicates(["id"])

    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()

    def verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        joined = (pairs.select("a", "b").join(texts.select(F.col("id").alias("a"), F.col("text").alias("ta")), "a")
                  .join(texts.select(F.col("id").alias("b"), F.col("text").alias("tb")), "b")
                  .select("a", "b", "ta", "tb"))
        return joined.mapInArrow(verified_batches(shingle_words, threshold_percent), "a long, b long")

    spun = F.expr("shiftleft(s0, cast(t * 2 % 64 as int)) | shiftrightunsigned(s0, cast((64 - t * 2 % 64) % 64 as int))")

    def merge(pairs: DataFrame) -> DataFrame:
        """(id, component) of the ends of ``pairs``."""
        both = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
        return connected_components(ends(pairs), both.union(both.select("dst", "src")).distinct())

    def joined(group: DataFrame, found: DataFrame) -> DataFrame:
        """(id, component) after the links ``found``, which join whole groups: one link between two is enough."""
        between = (found.join(group.select(F.col("id").alias("a"), F.col("grp").alias("ga")), "a")
                   .join(group.select(F.col("id").alias("b"), F.col("grp").alias("gb")), "b")
                   .select(F.col("ga").alias("a"), F.col("gb").alias("b")).distinct())
        return (group.join(merge(between).withColumnRenamed("id", "grp"), "grp", "left")
                .select("id", F.coalesce("component", "grp").alias("component")))

    pair_type = "a long, b long, agree long"
    # A few tables first, in which each document meets only the first one with its key. That
    # makes stars of large groups, so that all tables together then meet few pairs within them.
    stars = (tables(classes.withColumn("grp", F.col("id")), step=SIDE + 1)
             .mapInArrow(neighbour_batches(0, 1, threshold_percent), pair_type))
    stars = work.save(stars.groupBy("b").agg(F.max(F.struct("agree", -F.col("a"))).alias("m")).select((-F.col("m.col2")).alias("a"), "b"), "stars")
    star_ids = work.save(ends(stars), "star-ids")
    links = work.save(verify(stars, work.save(texts_of(star_ids), "star-texts")), "star-links")
    groups = work.save(merge(links), "star-groups")
    work.drop("star-texts")
    grouped = classes.join(groups, "id", "left").withColumn("grp", F.coalesce("component", "id"))
    near = work.save(tables(grouped, spun).mapInArrow(neighbour_batches(1, 0, threshold_percent), pair_type)
                     .groupBy("a", "b").agg(F.max("agree").alias("agree")), "near")
    # Each document's likeliest partner; most groups are whole after that.
    best = work.save(near.groupBy("b").agg(F.max(F.struct("agree", "a")).alias("m")).select(F.col("m.a").alias("a"), "b"), "best")
    found = work.save(verify(best, texts_of(work.save(ends(best), "best-ids"))), "links")
    groups = classes.join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("grp"))
    groups = work.save(joined(groups, found), "groups")
    if exhaustive:
        # A shingle that several sets have; c1 stands for a set, as copies have it too.
        sets = Window.partitionBy("shingle")
        shared = (signed.where("n > 0 and doc_id is not null").select(F.explode("rare").alias("shingle"), "c1")
                  .withColumns({"low": F.min("c1").over(sets), "high": F.max("c1").over(sets)})
                  .where("low < high").select("shingle", "c1").distinct())
        shared = work.save(shared, "shared")
        for turn, most in enumerate((FEW, 1 << 62)):
            placed = classes.join(groups, "id").select("c1", "id", "n", "parity", F.col("component").alias("grp"))
            rows = work.save(shared.join(placed, "c1").drop("c1"), f"rows-{turn}")
            pairs = work.save(crossing_pairs(rows, threshold_percent, most), f"pairs-{turn}")
            found = work.save(verify(pairs, texts_of(work.save(ends(pairs), f"ids-{turn}"))), f"links-{turn}")
            work.drop(f"rows-{turn}")
            if not found.isEmpty():
                groups = work.save(joined(groups.withColumnRenamed("component", "grp"), found), f"groups-{turn}")
            if pairs.where("cut").isEmpty():  # else some pairs of large groups are still to be compared
                break
    classes = work.save(classes.join(groups, "id", "left")
                        .select("n", "c1", "c2", F.coalesce("component", "id").alias("component_id")), "members")
    work.drop("near", "shared")
    found = signed.select("doc_id", "n", "c1", "c2").join(classes, ["n", "c1", "c2"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
