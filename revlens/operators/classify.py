"""A text classifier for the rating-derived review label, trained with Spark ML.

The label is ``bad`` when stars is below 3, else ``good``. Features are hashed counts of
lower-cased words; the model is a multinomial naive Bayes with class weights that balance
the rarer bad label. Training is a single distributed aggregation of term counts per
class, and scoring is a per-row dot product, so both scale with the data in one pass.
Everything runs as Spark ML stages inside the JVM.

A fifth of distinct review ids, chosen by a hash of the id, is held out from training;
held-out accuracy and bad-label recall are reported for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import materialize

HOLDOUT_BUCKETS = 5
NUM_FEATURES = 1 << 18


@dataclass
class LabelModelResult:
    """Predictions for every input row and the held-out quality of the model."""
    predictions: DataFrame  # review_id, label, predicted, held_out
    metrics: DataFrame      # held_out_rows, accuracy, bad_recall


def rating_labels(reviews: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows with stars and text, labelled ``bad`` below ``threshold`` else ``good``."""
    return (reviews.where(F.col("stars").isNotNull() & F.col("text").isNotNull())
            .select("review_id", "text",
                    F.when(F.col("stars") < F.lit(float(threshold)), "bad").otherwise("good").alias("label")))


def holdout_flag(id_col: str = "review_id", buckets: int = HOLDOUT_BUCKETS) -> F.Column:
    """True for the fifth of ids (by hash) kept out of training; null ids always train."""
    return F.coalesce(F.pmod(F.xxhash64(F.col(id_col)), F.lit(buckets)) == 0, F.lit(False))


def label_quality(predictions: DataFrame) -> DataFrame:
    """(held_out_rows, accuracy, bad_recall) of the rows held out from training."""
    bad, found = F.col("label") == "bad", F.col("label") == F.col("predicted")
    return predictions.where("held_out").agg(
        F.count(F.lit(1)).alias("held_out_rows"), F.avg(found.cast("double")).alias("accuracy"),
        F.avg(F.when(bad, found.cast("double"))).alias("bad_recall"))


def _pipeline(smoothing: float) -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\p{L}\p{Nd}']+",
                            gaps=False, toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES)
    nb = NaiveBayes(featuresCol="features", labelCol="y", weightCol="w",
                    modelType="multinomial", smoothing=smoothing)
    return Pipeline(stages=[tokens, tf, nb])


def train_label_model(reviews: DataFrame, threshold: float = 3.0, smoothing: float = 1.0) -> LabelModelResult:
    """Train on four fifths of review ids and predict a label for every labelled row."""
    # Written once: counting, learning and scoring each read the texts.
    data = materialize(rating_labels(reviews, threshold)
                       .withColumn("held_out", holdout_flag())
                       .withColumn("y", (F.col("label") == "bad").cast("double")))
    train = data.where(~F.col("held_out"))
    counts = train.groupBy("y").count().collect()
    by_class = {row["y"]: row["count"] for row in counts}
    total = sum(by_class.values()) or 1
    weights = {y: total / (2.0 * c) for y, c in by_class.items() if c}
    w = F.lit(1.0)
    for y, wt in weights.items():
        w = F.when(F.col("y") == y, F.lit(wt)).otherwise(w)
    model = _pipeline(smoothing).fit(train.withColumn("w", w))
    scored = model.transform(data.withColumn("w", F.lit(1.0)))
    predictions = scored.select(
        "review_id", "label",
        F.when(F.col("prediction") == 1.0, "bad").otherwise("good").alias("predicted"), "held_out")
    return LabelModelResult(predictions, label_quality(predictions))


def store_label_predictions(reviews: DataFrame, folder: str) -> None:
    """Train the label model and write its ``predictions`` and held-out ``quality`` as tables under ``folder``."""
    result = train_label_model(reviews)
    result.predictions.write.parquet(f"{folder}/predictions")
    written = reviews.sparkSession.read.parquet(f"{folder}/predictions")
    label_quality(written).write.parquet(f"{folder}/quality")
