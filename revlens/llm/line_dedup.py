"""Removal of passages that an earlier document already has, by pairwise line alignment.

A passage is found through runs of lines: from every line, the shortest run onwards and the
shortest run back that hold enough words. A single long line is a run by itself; short lines
count together with their neighbours. Each run that several documents have pairs every later one
with the first, so a run in n documents gives n - 1 rows, however common it is.

The shared runs of a pair anchor its alignment. As in patience diff, anchors are dealt in the order
of the later document onto piles that rise in the earlier one; neighbours on a pile form a
common block, and common blocks are deleted from the later document (the one with the larger
id). Passages that changed their order end up on piles of their own. The first document to have
a passage always keeps it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.words import line_hashes, run_hashes, text_parts
from revlens.llm.workspace import Workspace, join_bounded


def line_runs(hashes: np.ndarray, words: np.ndarray, first: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(run, begin, end): the shortest runs from and to every line with ``min_words`` words or more.

    Lines are numbered over all texts; those of text i are ``first[i]`` to ``first[i + 1]``.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    line = np.arange(len(hashes))
    ends = np.searchsorted(total, total[line] + min_words)
    starts = np.searchsorted(total, total[line + 1] - min_words, "right") - 1
    onwards, back = ends <= first[text + 1], starts >= first[text]
    spans = np.unique(np.stack([np.concatenate([line[onwards], starts[back]]), np.concatenate([ends[onwards], line[back] + 1])]), axis=1)
    return run_hashes(hashes, *spans), *spans


def _runs(min_words: int):
    """mapInArrow over (doc_id, text) to one row per run: its hash, first line among the non-empty ones, and line numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 1):
            hashes, words, first, number = line_hashes(batch.column(1))
            runs, begin, end = line_runs(hashes, words, first, min_words)
            text = np.searchsorted(first, begin, "right") - 1
            offsets = np.concatenate([[0], np.cumsum(end - begin)])
            lines = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - begin, end - begin)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), pa.array(runs.view(np.int64)), pa.array((begin - first[text]).astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(number[lines].astype(np.int32)))],
                ["doc_id", "run", "line", "numbers"])
    return run


def common_blocks(anchors: list[tuple[int, int]]) -> list[list[int]]:
    """The anchors (later line, earlier line), given by later line, as blocks of their indexes.

    An anchor goes onto the pile whose top is the nearest one before it in the earlier text,
    so anchors that follow each other in both texts stay together.
    """
    tops: list[tuple[int, int]] = []  # (earlier line, index of the anchor), rising
    blocks: list[list[int]] = []
    block_of: list[int] = []
    for n, (later, earlier) in enumerate(anchors):
        at = bisect_left(tops, (earlier, -1))
        joined = False
        if at:
            top, m = tops.pop(at - 1)
            joined = earlier - top == later - anchors[m][0]
        insort(tops, (earlier, n))
        if joined:
            block_of.append(block_of[m])
            blocks[block_of[n]].append(n)
        else:
            block_of.append(len(blocks))
            blocks.append([n])
    return blocks


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, anchors) to the line numbers of each common block."""
    for batch in batches:
        ids, gone = [], []
        for doc, anchors in zip(batch.column(0).to_pylist(), batch.column(1)):
            anchors = sorted((a["line"], a["earlier"], a["numbers"]) for a in anchors.as_py())
            for block in common_blocks([a[:2] for a in anchors]):
                ids.append(doc)
                gone.append(sorted({number for n in block for number in anchors[n][2]}))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(gone, pa.list_(pa.int32()))], ["doc_id", "lines"])


def drop_repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``removed_lines`` (int array).

    A passage is one or more whole lines with at least ``min_words`` words together that a
    document with a smaller doc_id has as well. ``removed_lines`` numbers the deleted lines
    from 0, empty where nothing was deleted; such a text is returned as it was. A null text
    stays null. Rows without doc_id are left as they are; rows that repeat a doc_id lose the
    same lines. All other columns pass through.
    """
    work = Workspace(docs.sparkSession, "line-dedup")
    named = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    runs = work.save(named.mapInArrow(_runs(min_words), "doc_id long, run long, line int, numbers array<int>"), "runs")
    shared = (runs.groupBy("run").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.max("doc_id").alias("last"))
              .where("first.doc_id < last").select("run", F.col("first.doc_id").alias("first"), F.col("first.line").alias("earlier")))
    pairs = (runs.join(work.save(shared, "shared"), "run").where("first < doc_id").groupBy("doc_id", "first")
             .agg(F.collect_set(F.struct("line", "earlier", "numbers")).alias("anchors")))
    deleted = work.save(pairs.select("doc_id", "anchors").mapInArrow(_align, "doc_id long, lines array<int>").groupBy("doc_id")
                        .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("lines")))).alias("removed_lines")), "deleted")
    work.drop("runs", "shared")
    cut = F.array_join(F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("removed_lines", i)), "\n")
    return (join_bounded(docs.drop("removed_lines"), deleted, "doc_id", "left", F.size("removed_lines"))
            .withColumn("text", F.when(F.col("removed_lines").isNotNull(), cut).otherwise(F.col("text")))
            .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
            .select(*[F.col(f"`{c}`") for c in docs.columns if c != "removed_lines"], "removed_lines"))
