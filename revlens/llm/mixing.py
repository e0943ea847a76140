"""Mixing sources to target weights with pivotal dependent rounding.

Each document should be taken target / size-of-its-source times on average. The whole part
of that is certain; the fraction is rounded so that a source's total stays on its target:
documents are paired, and probability mass (weighted by size) moves at random from one to
the other until one of them is certain to be taken or not. The one left over meets the next. Groups of documents are rounded independently, and their leftovers are rounded
again, group by group, in a reduction tree that ends with one leftover per source.

All random choices come from hashes of document ids, so a repeated run takes the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.workspace import Workspace, join_bounded

GROUP = 256  # leftovers and documents rounded together
MAX_COPIES = 3


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sizes: DataFrame, weights: Sequence[float], max_copies: float = MAX_COPIES) -> DataFrame:
    """``sizes`` (source, source_size, one row per source) with a ``target`` column.

    Sources take the weights in turn, ordered by code point with null last, and share the
    total size by weight. A target stops at ``max_copies`` times its source's size; what it
    leaves goes to the others by weight. Capped sources are those with the least capacity
    per weight, so one pass in that order finds them all. The table has one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    rows = (sizes.withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * F.lit(float(max_copies))))
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(
        F.sum("cap").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    share = left / F.sum("weight").over(before.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("share", share).withColumn("capped", F.col("share") * F.col("weight") >= F.col("cap"))
    level = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), "share"))).over(Window.partitionBy())
    return (rows.withColumn("level", level["share"])
            .select(*sizes.columns,
                    F.when(F.col("capped"), F.col("cap")).otherwise(F.col("level") * F.col("weight")).alias("target")))


def round_group(size: np.ndarray, chance: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, int]:
    """Pivotal rounding of one group, largest first: (chances, index of the one left open, or -1).

    Each document is paired with all smaller open ones together, which share the mass it
    gains or gives, if they can take that much; it is then certain. Otherwise it is paired
    with the next one alone, and one of the two becomes certain. Either way every chance
    keeps its expected value and the expected size of the group stays exactly the same, so
    large documents are settled while smaller ones can still make up for them.
    """
    chance = chance.copy()
    order = np.argsort(-size, kind="stable")
    size, chance = size[order], chance[order]
    held = -1
    for i in range(len(size)):
        if not 0 < chance[i] < 1:
            continue
        if held < 0:
            room = size[i + 1:] * np.minimum(chance[i + 1:], 1 - chance[i + 1:])
            total = room.sum()
            if total >= max(chance[i], 1 - chance[i]) * size[i]:
                taken = draws[i] < chance[i]
                mass = (float(taken) - chance[i]) * size[i]
                chance[i + 1:] -= mass * room / total / size[i + 1:]
                chance[i] = float(taken)
                continue
            held = i
            continue
        a, b, p, q = size[held], size[i], chance[held], chance[i]
        up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)  # mass to and from the held one
        if draws[i] * (up + down) < down:
            chance[held], chance[i] = p + up / a, q - up / b
        else:
            chance[held], chance[i] = p - down / a, q + down / b
        for k in (held, i):
            if min(chance[k], 1 - chance[k]) * size[k] < 1e-6:
                chance[k] = round(chance[k])
        left = [k for k in (held, i) if 0 < chance[k] < 1]
        held = left[0] if left else -1
    result = np.empty_like(chance)
    result[order] = chance
    return result, int(order[held]) if held >= 0 else -1


def _round(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["draw", "doc_id"], ignore_index=True)
    chance, held = round_group(group["size"].to_numpy(float), group["chance"].to_numpy(),
                               (group["draw"].to_numpy().view(np.uint64) >> np.uint64(11)) * 2.0 ** -53)
    return group.assign(chance=chance, open=np.arange(len(group)) == held).drop(columns="draw")


def mix_sources(docs: DataFrame, weights: Sequence[float], seed: int = 0, max_copies: int = MAX_COPIES) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of ``docs``.

    ``docs`` has doc_id, text and source; size is the number of words. ``copies`` says how
    often the mix takes the document, ``max_copies`` times at most. The words taken from a
    source differ from its target by at most half of one document. A null source is a
    source of its own. Null, empty and wordless texts have size 0 and are not taken. Rows
    that repeat a doc_id are rounded as separate documents of that id.
    """
    work = Workspace(docs.sparkSession, "mixing")
    sized = work.save(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                                  word_count(F.col("text").cast("string")).alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = work.save(target_sizes(totals, weights, max_copies), "targets")
    lookup = targets.withColumnRenamed("source", "of")
    same_source = F.col("source").eqNullSafe(F.col("of"))
    rate = F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies)))
    rate = F.when(F.col("size") > 0, rate).otherwise(F.lit(0.0))
    groups = F.ceil(F.col("n") / F.lit(GROUP))
    rows = (join_bounded(sized, lookup, same_source, "inner").withColumn("rate", rate)
            .select("doc_id", "source", "size", F.floor("rate").alias("whole"), (F.col("rate") - F.floor("rate")).alias("chance"),
                    F.pmod(F.xxhash64("doc_id", F.lit(seed)), groups).alias("grp")))
    largest = targets.agg(F.max("n")).first()[0] or 0
    settled, level, left = [], 0, -(-largest // GROUP)
    while True:
        drawn = rows.withColumn("draw", F.xxhash64("doc_id", F.lit(seed), F.lit(level + 1)))
        rounded = work.save(drawn.groupBy("source", "grp").applyInPandas(
            _round, "doc_id long, source string, size long, whole long, chance double, grp long, open boolean"), f"level-{level}")
        settled.append(rounded.where("not open"))
        rows = rounded.where("open").drop("open").withColumn("grp", F.floor(F.col("grp") / F.lit(GROUP)))
        if left <= 1:
            break
        level, left = level + 1, -(-left // GROUP)
    result = rows.withColumn("chance", F.round("chance")).withColumn("open", F.lit(False))
    for part in settled:
        result = result.unionByName(part)
    return (join_bounded(result, lookup, same_source, "inner")
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("whole") + F.col("chance").cast("long")).cast("int").alias("copies")))
