"""Words that set the reviews of a business apart from those of others."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import NON_WORD
from revlens.session import materialize

REVIEWS_PER_TASK = 50_000  # nearly every review adds new words to what its task counts


def spread_reviews(reviews: DataFrame) -> DataFrame:
    """``reviews`` dealt over so many tasks that the words each one counts stay few, however large the table.

    A task gets whole small businesses or a part of a large one, so it adds up most uses of a word. Equal
    rows come to the same task: exact duplicates can be dropped there without dealing the texts again.
    """
    tasks = max(int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-reviews.count() // REVIEWS_PER_TASK))
    return reviews.repartitionByRange(tasks, "business_id", "text")


def business_keywords(reviews: DataFrame, k: int = 10) -> DataFrame:
    """(business_id, rank, word, uses, score): the ``k`` highest-scoring words of each business.

    A word scores its uses in all texts of the business times ln(N / n), with n of N businesses
    using it; words that all use are left out. Ties go to the word that sorts first. Uses are
    added up before the shuffle, so a business with many reviews sends each word once per task; large
    tables should be dealt by ``spread_reviews``.
    """
    words = F.split(F.lower(F.regexp_replace("text", NON_WORD, " ")), " ")
    uses = (reviews.where(F.col("business_id").isNotNull()).select("business_id", F.explode(words).alias("word"))
            .where("word <> ''").groupBy("business_id", "word").agg(F.count("*").alias("uses")))
    uses = materialize(uses)
    businesses = uses.select("business_id").distinct().count()
    rarity = (uses.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") < businesses)
              .select("word", (F.lit(log(businesses or 1)) - F.log("n")).alias("rarity")))
    scored = uses.join(rarity, "word").withColumn("score", F.col("uses") * F.col("rarity"))
    best = Window.partitionBy("business_id").orderBy(F.desc(F.round("score", 6)), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("business_id", "rank", "word", "uses", "score"))
