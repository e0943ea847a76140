"""Colluding reviewers against a plain computation over all pairs."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from revlens.operators import collusion
from revlens.operators.collusion import agreeing_reviewers, colluding_reviewer_groups
from revlens.sources import tables

SCHEMA = "user_id string, business_id string, stars double"


def _plain(rows, min_businesses=3, min_links=3):
    givers = defaultdict(set)
    for user, business, stars in rows:
        if user is not None and business is not None and stars is not None and not math.isnan(stars):
            givers[business, stars].add(user)
    agreed = defaultdict(set)
    for (business, _), users in givers.items():
        for pair in combinations(sorted(users), 2):
            agreed[pair].add(business)
    linked = defaultdict(set)
    for (a, b), businesses in agreed.items():
        if len(businesses) >= min_businesses:
            linked[a].add(b)
            linked[b].add(a)
    while weak := [u for u, others in linked.items() if len(others) < min_links]:
        for u in weak:
            for other in linked.pop(u):
                if other in linked:
                    linked[other].discard(u)
    found, seen = set(), set()
    for start in sorted(linked):
        if start in seen:
            continue
        group, todo = {start}, [start]
        while todo:
            new = linked[todo.pop()] - group
            group |= new
            todo += new
        seen |= group
        found |= {(u, start, len(group), len(linked[u])) for u in group}
    return found


def _check(reviews):
    rows = [tuple(r) for r in reviews.select("user_id", "business_id", "stars").collect()]
    got = [tuple(r) for r in colluding_reviewer_groups(reviews).collect()]
    want = _plain(rows)
    assert len(got) == len(want) and set(got) == want
    return want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_match_plain_version(spark, data_root, folder):
    _check(tables.load(spark, f"{data_root}/{folder}", "reviews"))


def test_made_up_rings_match_plain_version(spark):
    """Made-up rings of reviewers, all of whom also rate one popular business."""
    rng = random.Random(5)
    rows = [(f"u{u}", "popular", 5.0) for u in range(120)]
    for ring in range(6):
        places = [f"b{ring} {i}" for i in range(5)]
        for u in range(ring * 12, ring * 12 + 9):
            rows += [(f"u{u}", place, 5.0) for place in rng.sample(places, rng.choice((2, 3, 4)))]
    rows += [(f"u{rng.randrange(120)}", f"b{rng.randrange(6)} {rng.randrange(5)}", float(rng.randint(1, 5))) for _ in range(400)]
    rows += rows[:50] + [(None, "popular", 5.0), ("u1", None, 5.0), ("u1", "b0 1", None), ("u1", "b0 1", float("nan"))]
    assert len(_check(spark.createDataFrame(rows, SCHEMA))) > 10


@pytest.mark.parametrize(("popular", "min_businesses"), [(2, 3), (12, 3), (12, 2), (12, 1), (2, 4)])
def test_popular_businesses_count_like_others(spark, monkeypatch, popular, min_businesses):
    """Made-up ratings of some popular and many other businesses, a few of them given twice over."""
    monkeypatch.setattr(collusion, "POPULAR", popular)
    rng = random.Random(popular)
    rows = [(f"u{rng.randrange(60)}", f"b{int(40 * rng.random() ** 3)}", float(rng.choice((1, 4, 5, 5, 5)))) for _ in range(700)]
    given = defaultdict(set)
    for user, business, stars in rows:
        given[user].add((business, stars))
    want = {(a, b) for a, b in combinations(sorted(given), 2) if len({business for business, _ in given[a] & given[b]}) >= min_businesses}
    got = [tuple(r) for r in agreeing_reviewers(spark.createDataFrame(rows, SCHEMA), min_businesses).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def test_very_active_reviewer_is_not_sent_with_every_pair(spark):
    """A made-up reviewer shares one rating with each of 3000 others; pairs must not carry all those ratings."""
    pairs = spark.range(3000).selectExpr("explode(array('busy', concat('u', id))) AS user_id", "concat('b', id) AS business_id", "5.0D AS stars")
    others = spark.range(3000).selectExpr("concat('u', id) AS user_id", "explode(array(concat('x', id div 2), concat('y', id div 2))) AS business_id", "5.0D AS stars")
    found = agreeing_reviewers(pairs.union(others))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 0 and "collect_list(rating" not in plan


def test_two_ratings_of_one_business_count_once(spark):
    """Four made-up reviewers share four ratings, but of two businesses only."""
    rows = [(u, b, s) for u in "abcd" for b in "xy" for s in (1.0, 5.0)]
    assert _check(spark.createDataFrame(rows, SCHEMA)) == set()


def test_no_reviews(spark):
    assert colluding_reviewer_groups(spark.createDataFrame([], SCHEMA)).collect() == []
