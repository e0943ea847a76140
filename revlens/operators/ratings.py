"""A model of who would rate what how: rating habits plus matrix factorisation.

A rating is expected to be the mean of all, plus how generous the reviewer is, plus how well the
business is liked, plus what their factors have in common. Habits are means shrunk towards zero,
so few ratings move them little; the factors are learned from what habits leave unexplained.
How far each of the three is to be trusted shows on pairs set aside while they are learned, so
where ratings are mostly chance, predictions stay close to the mean.
The model is stored as tables, from which any pair can be rated, also one without a review.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import ensure_checkpoint_dir, materialize

SHRINK = 5.0  # a habit counts as if so many ratings without any deviation came with it
PARTS = ("business_part", "user_part", "common_part")
LEAST_TRUST = 0.02  # predictions always depend on both sides a little
_SLOTS = 2_147_483_647


def rated_pairs(reviews: DataFrame) -> DataFrame:
    """(user_id, business_id, stars, held_out): mean rating per pair; a fifth of the pairs is held out."""
    rated = F.col("user_id").isNotNull() & F.col("business_id").isNotNull() & F.col("stars").isNotNull() & ~F.isnan("stars")
    pairs = reviews.where(rated).groupBy("user_id", "business_id").agg(F.avg("stars").alias("stars"))
    return pairs.withColumn("held_out", F.pmod(F.xxhash64("user_id", "business_id"), F.lit(5)) == 0)


def _slots(pairs: DataFrame) -> DataFrame:
    """Whole-number ids for the factors; two members that share one by chance share factors, not habits."""
    return pairs.withColumns({f"{x}_slot": F.pmod(F.xxhash64(f"{x}_id"), F.lit(_SLOTS)).cast("int") for x in ("user", "business")})


def train_rating_model(pairs: DataFrame, folder: str, rank: int = 8, penalty: float = 0.3) -> None:
    """Learn from the pairs that are not held out and store the model, and its errors, under ``folder``.

    Tables: ``mean``, ``business`` and ``user`` (habits), ``factors``, ``trust`` and ``quality``
    (held_out_pairs, error, constant_error): root mean square errors of the model and of
    always answering the mean.
    """
    spark = pairs.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = materialize(pairs)
    learned = pairs.where("not held_out")
    learned.agg(F.avg("stars").alias("mean"), F.min("stars").alias("lowest"), F.max("stars").alias("highest")).write.parquet(f"{folder}/mean")
    mean = spark.read.parquet(f"{folder}/mean").first()["mean"]
    if mean is None:
        raise ValueError("there are no ratings to learn from")

    tuning = F.pmod(F.xxhash64("business_id", "user_id"), F.lit(5)) == 0
    fitted = learned.where(~tuning)

    def habit(rows: DataFrame, key: str, rest) -> DataFrame:
        rows.groupBy(key).agg((F.sum(rest) / (F.count("*") + SHRINK)).alias("habit")).write.parquet(f"{folder}/{key.removesuffix('_id')}")
        return spark.read.parquet(f"{folder}/{key.removesuffix('_id')}").withColumnRenamed("habit", f"{key}_habit")

    liked = fitted.join(habit(fitted, "business_id", F.col("stars") - mean), "business_id")
    left = liked.withColumn("left", F.col("stars") - mean - F.col("business_id_habit"))
    left = left.join(habit(left, "user_id", F.col("left")), "user_id").withColumn("left", F.col("left") - F.col("user_id_habit"))
    als = ALS(rank=rank, regParam=penalty, maxIter=8, userCol="user_slot", itemCol="business_slot", ratingCol="left", seed=1)
    als.fit(_slots(left)).write().save(f"{folder}/factors")
    _trust(_parts(spark, folder, learned.where(tuning)), mean).write.parquet(f"{folder}/trust")
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("stars") - guess, 2)))
    predict_ratings(spark, folder, pairs.where("held_out")).agg(
        F.count("*").alias("held_out_pairs"), error(F.col("predicted")).alias("error"), error(F.lit(mean)).alias("constant_error")
    ).write.parquet(f"{folder}/quality")


def _parts(spark: SparkSession, folder: str, pairs: DataFrame) -> DataFrame:
    """``pairs`` with what each part of the model adds to the mean; 0 for the unknown."""
    rows = pairs
    for key in ("business", "user"):
        rows = rows.join(spark.read.parquet(f"{folder}/{key}").withColumnRenamed("habit", f"{key}_habit"), f"{key}_id", "left")
    rows = ALSModel.load(f"{folder}/factors").transform(_slots(rows))
    parts = (F.col("business_habit"), F.col("user_habit"), F.nanvl("prediction", F.lit(0.0)))
    return rows.select(*pairs.columns, *[F.coalesce(part, F.lit(0.0)).cast("double").alias(name) for part, name in zip(parts, PARTS)])


def _trust(rows: DataFrame, mean: float) -> DataFrame:
    """(part, trust): the weights, up to 1, with which the parts come closest to the ratings of ``rows``."""
    columns = [*map(F.col, PARTS), F.col("stars") - mean]
    sums = rows.agg(*[F.coalesce(F.sum(a * b), F.lit(0.0)) for a in columns[:-1] for b in columns]).first()
    sums = np.array(sums, float).reshape(len(PARTS), -1)
    weights = np.linalg.lstsq(sums[:, :-1] + np.eye(len(PARTS)), sums[:, -1], rcond=None)[0]
    return rows.sparkSession.createDataFrame([(p, float(w)) for p, w in zip(PARTS, np.clip(weights, LEAST_TRUST, 1))], "part string, trust double")


def predict_ratings(spark: SparkSession, folder: str, pairs: DataFrame) -> DataFrame:
    """``pairs`` (user_id, business_id, any others) with ``predicted``, from the model stored under ``folder``.

    An unknown reviewer or business has no habits and no factors of its own. Predictions
    stay within the ratings learned from.
    """
    known = spark.read.parquet(f"{folder}/mean").first()
    trust = {r["part"]: r["trust"] for r in spark.read.parquet(f"{folder}/trust").collect()}
    guess = sum((F.col(part) * trust[part] for part in PARTS), F.lit(known["mean"]))
    bounded = F.greatest(F.lit(known["lowest"]), F.least(F.lit(known["highest"]), guess))
    return _parts(spark, folder, pairs).select(*pairs.columns, bounded.alias("predicted"))
