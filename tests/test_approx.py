"""Sketch-based estimates stay inside their stated error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from revlens.plans import catalog


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_reviewers_within_five_percent(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    exact = defaultdict(set)
    days = defaultdict(set)
    for r in catalog._clean(spark, sf001, "reviews").select("business_id", "user_id", "date").collect():
        if r.business_id is not None:
            exact[r.business_id].add(r.user_id)
        if r.date is not None:
            days[r.date].add(r.user_id)
    per_business = catalog.distinct_reviewers_per_business_approx(spark, sf001).collect()
    assert {r.business_id for r in per_business} == set(exact)
    for r in per_business:
        n = len(exact[r.business_id] - {None})
        assert abs(r.reviewers_estimate - n) <= 0.05 * n
    per_day = catalog.distinct_reviewers_per_day_approx(spark, sf001).collect()
    assert {r.date for r in per_day} == set(days)
    for r in per_day:
        n = len(days[r.date] - {None})
        assert abs(r.reviewers_estimate - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    groups = defaultdict(list)
    for r in catalog._clean(spark, sf001, "businesses").select("state", "stars").collect():
        if r.stars is not None and not math.isnan(r.stars):
            groups[r.state].append(r.stars)
    got = {r.state: r for r in catalog.business_stars_quantiles_by_state_approx(spark, sf001).collect()}
    assert set(got) == set(groups)
    for state, values in groups.items():
        values.sort()
        n = len(values)
        assert got[state].rated_rows == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact_rank = math.ceil(q * n)
            value = got[state][col]
            assert value in values
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            tolerance = max(1, 0.01 * n)
            assert min(abs(rk - exact_rank) for rk in ranks) <= tolerance
