"""Benchmark passages in training documents, found with spaced seeds.

A spaced seed hashes the words at the marked positions of a window and ignores the others,
so two texts that differ in an ignored word still meet. The seeds of all benchmark items
fill a bit table that is broadcast (its size has a fixed limit); documents with a seed in
the table are kept aside, and their seeds are joined with the benchmark's. Every joined
pair is aligned at the offset of its hit, and the stretch around it that agrees best is
measured, which tolerates substituted words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.mixing import word_count
from revlens.llm.words import blocks, mix, word_hashes
from revlens.llm.workspace import Workspace

# Marked (1) and ignored (0) positions of the windows, six marked words each. Wherever a fifth
# of 13 or more words differs, one window still agrees; shorter items need the short masks.
MASKS = ("110110011", "101001110001", "1100101000011", "111111")
SHORT_MASKS = ("1111", "11101", "11011", "10111")
MIN_ITEM, SHORT_ITEM = 6, 13  # words
MIN_TABLE_BITS, MAX_TABLE_BITS = 1 << 16, 1 << 27  # 8 KB to 16 MB
SHIFTS = (0, 12, 24, 36)  # four overlapping slices of a seed are its places in the table


def seeds(hashes: np.ndarray, first: np.ndarray, masks=MASKS) -> tuple[np.ndarray, np.ndarray]:
    """(positions, seeds) of every mask at every word where its window fits into the text."""
    end = np.repeat(first[1:], np.diff(first))
    positions, found = [], []
    for mask in masks:
        at = np.flatnonzero(np.arange(len(hashes)) + len(mask) <= end)
        value = np.full(len(at), int(mask, 2), np.uint64)
        for k, mark in enumerate(mask):
            if mark == "1":
                value = (value + hashes[at + k]) * np.uint64(0xD6E8FEB86659FD93)
        positions.append(at)
        found.append(mix(value))
    return np.concatenate(positions), np.concatenate(found)


def _seed_lists(masks, table=None):
    """mapInArrow: (id, text) to (id, words, positions, seeds); with a bit table, only its hits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table.value if table else None
        for batch in batches:
            all_words, all_first = word_hashes(batch.column(1))
            for begin, end in blocks(all_first):  # a block's seeds take many times the memory of its words
                first = all_first[begin:end + 1] - all_first[begin]
                words = all_words[all_first[begin]:all_first[end]]
                at, value = seeds(words, first, masks)
                for shift in SHIFTS if bits is not None else ():
                    place = (value >> np.uint64(shift)) & np.uint64(len(bits) * 64 - 1)
                    hit = (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1
                    at, value = at[hit], value[hit]
                order = np.argsort(at, kind="stable")
                at, value = at[order], value[order]
                text = np.searchsorted(first, at, "right") - 1
                offsets = np.searchsorted(at, first)
                lists = [pa.ListArray.from_arrays(pa.array(o.astype(np.int32)), pa.array(x)) for o, x in
                         ((first, words.view(np.int64)), (offsets, (at - first[text]).astype(np.int32)),
                          (offsets, value.view(np.int64)))]
                out = pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), *lists],
                                                 ["id", "words", "positions", "seeds"])
                yield out if bits is None else out.filter(pa.array(np.diff(offsets) > 0))
    return run


def best_stretch(same: np.ndarray, least: int, tolerance: float) -> tuple[int, int] | None:
    """The (start, end) of ``least`` words or more that agree but for a share of ``tolerance``.

    Of all such stretches it has the most agreeing words, then the fewest words, then the
    first place. None if there is no such stretch.
    """
    agreeing = np.concatenate([[0], np.cumsum(same)])
    surplus = agreeing - (1 - tolerance) * np.arange(len(agreeing))
    ends = np.arange(least, len(agreeing))
    # The earliest start whose surplus an end still reaches gives the longest stretch up to it.
    starts = np.searchsorted(-np.minimum.accumulate(surplus), -(surplus[ends] + 1e-9))
    fits = starts <= ends - least
    starts, ends = starts[fits], ends[fits]
    if not len(ends):
        return None
    # Differing words at the start are left out, as far as the length allows.
    starts = np.minimum(np.searchsorted(agreeing, agreeing[starts], "right") - 1, ends - least)
    best = np.lexsort((starts, ends - starts, agreeing[starts] - agreeing[ends]))[0]
    return int(starts[best]), int(ends[best])


def _verify(tolerance: float, min_words: int):
    """mapInArrow over (doc_id, item_id, shift, document words, item words)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k in range(batch.num_rows):
                doc, item, shift = (batch.column(i)[k].as_py() for i in range(3))
                x, y = (batch.column(i)[k].values.to_numpy() for i in (3, 4))
                a, b = max(0, -shift), min(len(y), len(x) - shift)
                same = x[a + shift:b + shift] == y[a:b]
                least = min(len(y), max(min_words, -(-len(y) // 2)))
                if stretch := best_stretch(same, least, tolerance):
                    start, end = stretch
                    rows.append((doc, item, a + start + shift, end - start, int(same[start:end].sum())))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(5)],
                                             ["doc_id", "item_id", "at_word", "n_words", "n_matched"])
    return run


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, tolerance: float = 0.2) -> DataFrame:
    """(doc_id, item_id, at_word, n_words, n_matched): the benchmark items that documents contain.

    A document contains an item if a stretch of its words, from ``at_word`` on, agrees with
    the item word by word, but for at most ``tolerance`` of substituted words, and covers
    half of the item and ``min_words`` words (or a shorter item whole). Of several
    places the best is returned. Items with fewer than six words are too short to tell
    and never match; null and empty texts match nothing, and rows without an id are ignored.
    Repeated rows of either table give one result. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "decontamination")
    kind = "id long, words array<long>, positions array<int>, seeds array<long>"
    items = (benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
             .distinct().withColumn("n", word_count(F.col("text"))))
    short = F.col("n") < SHORT_ITEM
    items = work.save(items.where(~short).drop("n").mapInArrow(_seed_lists(MASKS), kind).union(
        items.where(short & (F.col("n") >= MIN_ITEM)).drop("n").mapInArrow(_seed_lists(SHORT_MASKS), kind)), "items")
    masks = MASKS if items.where(F.size("words") < SHORT_ITEM).isEmpty() else MASKS + SHORT_MASKS
    item_seeds = items.select(F.col("id").alias("item_id"), F.explode(F.arrays_zip("positions", "seeds")).alias("s"))
    item_seeds = work.save(item_seeds.select("item_id", F.col("s.positions").alias("item_at"), F.col("s.seeds").alias("seed")), "item-seeds")
    count = item_seeds.count()
    size = min(MAX_TABLE_BITS, max(MIN_TABLE_BITS, 1 << (64 * count).bit_length()))
    places = F.array(*[F.shiftrightunsigned("seed", shift).bitwiseAND(F.lit(size - 1)) for shift in SHIFTS])
    filled = (item_seeds.select(F.explode(places).alias("place"))
              .select(F.shiftrightunsigned("place", 6).alias("word"), F.expr("shiftleft(1L, cast(place & 63 as int))").alias("bit"))
              .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(size // 64, np.uint64)
    table[filled["word"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    suspects = work.save(docs.where("doc_id is not null and text is not null")
                         .select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                         .mapInArrow(_seed_lists(masks, spark.sparkContext.broadcast(table)), kind), "suspects")
    hits = suspects.select(F.col("id").alias("doc_id"), F.explode(F.arrays_zip("positions", "seeds")).alias("s"))
    places = (hits.select("doc_id", F.col("s.positions").alias("at"), F.col("s.seeds").alias("seed"))
              .join(item_seeds, "seed").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    places = work.save(places, "places")
    found = (places.join(suspects.select(F.col("id").alias("doc_id"), F.col("words").alias("x")), "doc_id")
             .join(items.select(F.col("id").alias("item_id"), F.col("words").alias("y")), "item_id")
             .select("doc_id", "item_id", "shift", "x", "y")
             .mapInArrow(_verify(tolerance, min_words), "doc_id long, item_id long, at_word long, n_words long, n_matched long"))
    best = F.max(F.struct("n_matched", -F.col("n_words"), -F.col("at_word"))).alias("m")
    return (found.groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", (-F.col("m.col3")).alias("at_word"), (-F.col("m.col2")).alias("n_words"),
                    F.col("m.n_matched").alias("n_matched")))
