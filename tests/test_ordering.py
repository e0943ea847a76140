"""Reports that promise an order deliver rows in that order."""

from __future__ import annotations

import pytest

from revlens.plans import catalog


def _desc_nulls_last(values):
    present = [v for v in values if v is not None]
    nulls_at_end = all(v is None for v in values[len(present):])
    return present == sorted(present, reverse=True) and nulls_at_end


def _asc_nulls_first(values):
    nulls = [v for v in values if v is None]
    rest = values[len(nulls):]
    return all(v is None for v in values[:len(nulls)]) and rest == sorted(rest)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ordered_reports(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert _desc_nulls_last([r.review_counts for r in catalog.business_review_counts(spark, d).collect()])
    assert _desc_nulls_last([r.business_count for r in catalog.city_avg_stars(spark, d).collect()])
    assert _desc_nulls_last([r.date for r in catalog.daily_review_stats(spark, d).collect()])
    assert _desc_nulls_last([r.date for r in catalog.tip_daily_stats(spark, d).collect()])
    assert _asc_nulls_first([r.state for r in catalog.rating_label_counts_by_state(spark, d).collect()])
    assert _desc_nulls_last([r.num_user_business_reviews for r in catalog.running_review_stats(spark, d).collect()])
    assert _desc_nulls_last([r.user_business_total_compliments
                             for r in catalog.running_tip_compliments(spark, d).collect()])
    top = [(r.review_count, r.stars) for r in catalog.city_top_rated(spark, d).collect()]
    assert _desc_nulls_last([c for c, _ in top])
    ranks = [r["rank"] for r in catalog.report_top_k(spark, d).collect()]
    assert ranks == list(range(1, len(ranks) + 1))
