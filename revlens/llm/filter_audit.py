"""How text filters interact: what each removes, alone and after others, in every order.

A document fails a filter or passes it whatever the order, so each document is reduced to
the set of filters that it fails, kept as bits. Counts of these sets per part of the
corpus are a small table, from which every order of the filters follows.

The last filter removes copies: a document fails it if an existing document with a smaller
id has the same text. Copies are found by a left semi join of the table with itself on the
text's hash, the exact text and a smaller id. Only documents whose hash occurs again take
part, and one document stands for all copies of a text, so a text with any number of
copies gives one partner each.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.workspace import Workspace

FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")
WORD_GAP = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails.

    A: under 200 words; B: under half of the words are distinct; C: over 3% of the characters are
    capital letters A-Z; D: a character of ``#$%&*|`` occurs.
    """
    words = F.array_remove(F.split(text, WORD_GAP), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    failed = (F.size(words) < 200, 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
              100 * capitals > 3 * F.length(text), text.rlike("[#$%&*|]"))
    bits = F.lit(0)
    for i, condition in enumerate(failed):
        bits = bits + F.when(condition, 1 << i).otherwise(0)
    return bits


def copies(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """The rows of ``texts`` (doc_id, part, hash, text) whose text a row with a smaller doc_id has too.

    ``hashes`` is a written table of the hashes that several ids share; it decides which texts
    are compared at all.
    """
    candidates = texts.join(hashes, "hash", "left_semi")
    first = candidates.groupBy(F.col("hash").alias("same_hash"), F.col("text").alias("same_text")).agg(F.min("doc_id").alias("first"))
    return candidates.join(first, (F.col("hash") == F.col("same_hash")) & (F.col("text") == F.col("same_text"))
                           & (F.col("first") < F.col("doc_id")), "left_semi")


def failure_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, bits, n, good, toxic): documents per part and set of failed filters, and the labelled ones among them."""
    work = Workspace(docs.sparkSession, "filter-audit")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                        F.xxhash64(text).alias("hash"), text.alias("text"))
    marked = work.save(texts.select("doc_id", "part", "hash", text_failures(F.col("text")).alias("bits"), F.lit(1).alias("n")), "marked")
    hashes = work.save(marked.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                       .where("low < high").select("hash"), "hashes")
    repeated = copies(texts, hashes).select("doc_id", "part", "hash", F.lit(_COPY).alias("bits"), F.lit(0).alias("n"))
    failed = marked.union(repeated).groupBy("doc_id", "part", "hash").agg(F.bit_or("bits").alias("bits"), F.sum("n").alias("n"))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return (failed.join(known, "doc_id", "left").groupBy("part", "bits")
            .agg(F.sum("n").alias("n"), *[F.coalesce(F.sum(F.col("n") * F.col(x)), F.lit(0)).alias(x) for x in ("good", "toxic")]))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for every part, order of the five filters and step.

    ``docs`` has doc_id, text and lang, which names the part (null: empty); ``labels`` has
    doc_id, quality and toxic. Columns: part, filter_order, step (from 1), and the part's
    documents that are kept after the step, removed by it, redundant (they fail its filter but
    were removed earlier), unique_fails (they fail its filter only), good_lost and toxic_lost
    (removed, with quality or toxic 1), and shapley, what its filter removes summed over all orders.

    A null text counts as empty. A null doc_id is never a copy and has no labels. Repeated
    rows count one by one and are no copies of each other; of repeated labels the highest
    counts. An empty table of documents gives an empty result.
    """
    sets = failure_sets(docs, labels).groupBy("part").agg(F.collect_list(F.struct("bits", "n", "good", "toxic")).alias("sets"))
    orders = F.split(F.lit(",".join(map("".join, permutations(FILTERS)))), ",")
    steps = (sets.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))))

    def bits(letters: Column) -> Column:
        return sum((F.when(F.instr(letters, x) > 0, 1 << i).otherwise(0) for i, x in enumerate(FILTERS)), F.lit(0))

    def total(condition, amount=lambda s: s["n"]) -> Column:
        return F.aggregate("sets", F.lit(0).cast("long"), lambda sum_, s: sum_ + F.when(condition(s["bits"]), amount(s)).otherwise(0))

    own, before = F.col("own"), F.col("before")
    fails = lambda b: b.bitwiseAND(own) != 0
    earlier = lambda b: b.bitwiseAND(before) != 0
    removed = lambda b: fails(b) & ~earlier(b)
    # Of the orders, an equal share has each failed filter first among them.
    share = lambda s: s["n"] * (factorial(len(FILTERS)) / F.greatest(F.bit_count(s["bits"]), F.lit(1))).cast("long")
    steps = (steps.withColumn("own", bits(F.expr("substring(filter_order, step, 1)")))
             .withColumn("before", bits(F.expr("substring(filter_order, 1, step - 1)"))))
    return steps.select(
        "part", "filter_order", "step",
        total(lambda b: ~fails(b) & ~earlier(b)).alias("kept"), total(removed).alias("removed"),
        total(lambda b: fails(b) & earlier(b)).alias("redundant"), total(lambda b: b == own).alias("unique_fails"),
        total(removed, lambda s: s["good"]).alias("good_lost"), total(removed, lambda s: s["toxic"]).alias("toxic_lost"),
        total(fails, share).alias("shapley"))
