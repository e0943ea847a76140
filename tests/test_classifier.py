"""The review label model meets its held-out accuracy and bad-recall targets."""

from __future__ import annotations

from revlens.operators.classify import train_label_model
from revlens.plans import catalog


def test_label_model_holdout_quality(spark, sf001):
    result = train_label_model(catalog._clean(spark, sf001, "reviews"))
    m = result.metrics.first()
    assert m.held_out_rows > 0
    assert m.accuracy >= 0.88, m
    assert m.bad_recall >= 0.75, m
    preds = result.predictions
    labelled = catalog._clean(spark, sf001, "reviews").where("stars is not null and text is not null")
    assert preds.count() == labelled.count()
    assert {r.predicted for r in preds.select("predicted").distinct().collect()} <= {"good", "bad"}


def test_model_quality_query(spark, sf001):
    m = catalog.review_label_model_quality(spark, sf001).first()
    assert m.accuracy >= 0.88 and m.bad_recall >= 0.75
