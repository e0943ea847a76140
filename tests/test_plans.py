"""Physical plans: filters reach the scan, no Python evaluation, bounded windows and
single-scan profiles."""

from __future__ import annotations

import inspect

import pytest

from revlens.plans import catalog

WRITES_FILES = {"csv_sink_roundtrip", "json_sink_roundtrip", "review_reports",
                "friend_graph_components", "reviewer_influence_rank", "review_label_classifier"}
QUERIES = sorted(n for n, f in inspect.getmembers(catalog, inspect.isfunction)
                 if not n.startswith("_") and f.__module__ == catalog.__name__ and n not in WRITES_FILES)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(catalog, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_state_filter_is_pushed_into_the_scan(spark, sf001):
    df = catalog.city_top_rated(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(state), IsNotNull(city), EqualTo(state,CA), EqualTo(city,Santa Barbara)]" in plan


def test_projection_reaches_the_scan(spark, sf001):
    plan = _plan(catalog.business_activity_summary(spark, sf001))
    scans = [line for line in plan.splitlines() if "reviews.parquet" in line]
    assert scans and all("text" not in line.split("ReadSchema:")[1] for line in scans)


def test_per_city_top_k_limits_before_the_shuffle(spark, sf001):
    plan = catalog.city_top_rated_per_city(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan
    physical = catalog.city_top_rated_per_city(spark, sf001)
    physical.collect()
    text = physical._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in text or "WindowGroupLimit" in text


def test_null_profile_scans_each_table_once(spark, sf001):
    df = catalog.null_profile(spark, sf001)
    plan = _plan(df)
    for table in ("businesses", "reviewers", "reviews", "tips", "checkins"):
        assert plan.count(f"{table}.parquet") == 1, table


def test_running_window_runs_over_daily_rows(spark, sf001):
    df = catalog.running_review_stats(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    window_at = plan.index("Window [")
    assert "Aggregate [" in plan[window_at:], "window input is the per-day aggregate"


def test_preview_is_a_top_k_not_a_full_sort(spark, sf001):
    df = catalog.report_top_k(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject(limit=10" in plan
