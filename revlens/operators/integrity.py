"""Referential and consistency checks between facts and the directories.

Directory keys are reduced to distinct ids before they meet the facts, and fact
measures are aggregated per id before they meet the directory, so every join pairs a
fact-sized side with a one-row-per-id side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import materialize


def _present(ids: DataFrame, key: str, flag: str) -> DataFrame:
    # Written out first: joined straight from the aggregation, a side keeps its partitioning,
    # and a hot key on the other side could not be split over several tasks.
    return materialize(ids.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True)))


def orphans(facts: DataFrame, businesses: DataFrame, reviewers: DataFrame, columns: list[str]) -> DataFrame:
    """Fact rows whose business_id or user_id is null or absent from its directory.

    Returns ``columns`` plus missing_business and missing_user; rows with both present
    are left out.
    """
    flagged = (facts.join(_present(businesses, "business_id", "_b"), "business_id", "left")
               .join(_present(reviewers, "user_id", "_u"), "user_id", "left"))
    return (flagged.select(*columns,
                           F.col("_b").isNull().alias("missing_business"),
                           F.col("_u").isNull().alias("missing_user"))
            .where(F.col("missing_business") | F.col("missing_user")))


def orphan_reviews(reviews: DataFrame, businesses: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Reviews referring to a missing business or reviewer, with flags telling which."""
    return orphans(reviews, businesses, reviewers, ["review_id", "user_id", "business_id", "date"])


def orphan_tips(tips: DataFrame, businesses: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Tips referring to a missing business or author, with flags telling which."""
    return orphans(tips, businesses, reviewers, ["text", "date", "business_id", "user_id"])


def business_review_recount(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Stored counters against distinct review ids present: one row per (business_id, review_count)."""
    stored = businesses.select("business_id", "review_count").distinct()
    counted = (reviews.where(F.col("review_id").isNotNull() & F.col("business_id").isNotNull())
               .groupBy("business_id").agg(F.count_distinct("review_id").alias("counted_reviews")))
    out = stored.join(counted, stored["business_id"].eqNullSafe(counted["business_id"]), "left")
    n = F.coalesce(counted["counted_reviews"], F.lit(0)).cast("bigint")
    return out.select(stored["business_id"], stored["review_count"], n.alias("counted_reviews"),
                      (n - stored["review_count"].cast("bigint")).alias("gap"))


def _rating_drift(directory: DataFrame, key: str, stored: str, reviews: DataFrame) -> DataFrame:
    pairs = directory.select(key, stored).distinct()
    measured = (reviews.where(F.col("stars").isNotNull() & F.col(key).isNotNull())
                .groupBy(key).agg(F.count(F.lit(1)).alias("review_rows"),
                                  F.avg("stars").alias("review_avg_stars")))
    out = pairs.join(measured, pairs[key].eqNullSafe(measured[key]), "left")
    avg = measured["review_avg_stars"]
    return out.select(pairs[key], pairs[stored],
                      F.coalesce(measured["review_rows"], F.lit(0)).cast("bigint").alias("review_rows"),
                      avg.alias("review_avg_stars"),
                      (avg - pairs[stored].cast("double")).alias("drift"))


def business_rating_drift(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per (business_id, stored stars): review rows with a rating, their mean, and the drift."""
    return _rating_drift(businesses, "business_id", "stars", reviews)


def reviewer_rating_drift(reviewers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per (user_id, stored average_stars): review rows with a rating, their mean, and the drift."""
    return _rating_drift(reviewers, "user_id", "average_stars", reviews)


def copied_texts(reviews: DataFrame, min_ids: int = 2) -> DataFrame:
    """Texts posted under at least ``min_ids`` distinct review ids: (text, review_ids, businesses).

    Texts are compared exactly. Counting runs on a 256-bit digest of the text, so long
    texts are not shuffled for the counts; only the (few) copied texts are attached back.
    """
    keyed = (reviews.where(F.col("text").isNotNull() & F.col("text").rlike(r"\S"))
             .select(F.sha2(F.col("text"), 256).alias("_h"), "text", "review_id", "business_id"))
    counts = (keyed.groupBy("_h")
              .agg(F.count_distinct("review_id").alias("review_ids"),
                   F.count_distinct("business_id").alias("businesses"))
              .where(F.col("review_ids") >= min_ids))
    counts = materialize(counts)  # so that one very common text can be split over tasks
    texts = keyed.select("_h", "text").join(counts.select("_h"), "_h", "left_semi").dropDuplicates(["_h"])
    return texts.join(counts, "_h").select("text", "review_ids", "businesses")
