"""Rating predictions, nearest competitors, friends' businesses and keywords on small made-up tables."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from revlens.operators import keywords
from revlens.operators.graph import business_affinity
from revlens.operators.keywords import business_keywords
from revlens.operators.places import EARTH_RADIUS_M, nearest_similar
from revlens.operators.quality import drop_exact_duplicates
from revlens.operators.ratings import predict_ratings, rated_pairs, train_rating_model
from revlens.plans import catalog


def test_model_learns_habits_and_tastes(spark, scratch):
    rng, ratings = random.Random(4), []
    for u in range(80):
        for b in rng.sample(range(40), 25):
            taste = 1.2 if u % 2 == b % 2 else -1.2
            ratings.append((f"u{u}", f"b{b}", float(min(5, max(1, round(3 + taste + (u % 3 - 1) * 0.5 + (b % 5 - 2) * 0.3))))))
    ratings += [(None, "b1", 1.0), ("u1", None, 1.0), ("u1", "b1", None), ("u1", "b1", float("nan"))]
    pairs = rated_pairs(spark.createDataFrame(ratings, "user_id string, business_id string, stars float"))
    assert pairs.count() == 2000
    train_rating_model(pairs, f"{scratch}/model")
    quality = spark.read.parquet(f"{scratch}/model/quality").first()
    assert 300 < quality.held_out_pairs < 500 and quality.error < 0.75 * quality.constant_error
    new = spark.createDataFrame([("u1", "b39", 1), ("u1", "new", 2), ("new", "b1", 3), ("new", "new", 4)], "user_id string, business_id string, n int")
    got = {r.n: r.predicted for r in predict_ratings(spark, f"{scratch}/model", new).collect()}
    assert len(got) == 4 and all(1 <= p <= 5 for p in got.values())


def test_predictions_keep_the_error_bound(spark, sf001):
    got = catalog.review_rating_prediction(spark, sf001).toPandas()
    held, learned = got[got["held_out"]], got[~got["held_out"]]
    assert 0.15 < len(held) / len(got) < 0.25 and got["predicted"].notna().all()
    assert got["predicted"].between(learned["stars"].min(), learned["stars"].max()).all() and not got.duplicated(["user_id", "business_id"]).any()
    error = lambda guess: math.sqrt(((held["stars"] - guess) ** 2).mean())
    assert error(held["predicted"]) <= 1.05 * error(learned["stars"].mean())


def metres(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1, h)))


def test_nearest_equals_all_pairs_everywhere_on_the_sphere(spark):
    rng = random.Random(7)
    centres = [(0.0, 179.9995), (0.0, -179.9995), (89.9999, 10.0), (89.9999, -170.0), (-89.99, 0.0), (34.42, -119.7), (34.421, -119.702)]
    rows = []
    for i in range(260):
        lat, lon = rng.choice(centres)
        spread = rng.choice([0, 0.0001, 0.01, 3])
        rows.append((f"b{i}", max(-90.0, min(90.0, lat + rng.uniform(-spread, spread))), lon + rng.uniform(-spread, spread),
                     ", ".join(rng.sample(["Bars", "Food", "Pets", "Rare"], rng.choice([1, 2])))))
    rows += [(f"same{i:02}", 10.0, 10.0, "Food") for i in range(30)] + [("b1", 34.42, -119.7, "Pets"), ("far", -45.0, 100.0, "Rare"), ("x", None, 1.0, "Food"),
                                                                    ("y", 1.0, float("nan"), "Food"), ("z", 1.0, 1.0, None), ("alone", 1.0, 1.0, "Only")]
    places, kinds = {}, {}
    for b, lat, lon, listed in rows:
        if lat is not None and not math.isnan(lon):
            places.setdefault(b, []).append((lat, lon))
        kinds.setdefault(b, set()).update((listed or "").split(", ") if listed else ())
    expected = set()
    for a in places:
        near = sorted((round(min(metres(p, q) for p in places[a] for q in places[b])), b) for b in places if a != b and kinds[a] & kinds[b])
        expected |= {(a, i, b, d, len(kinds[a] & kinds[b])) for i, (d, b) in enumerate(near[:10], 1)}
    df = spark.createDataFrame(rows, "business_id string, latitude double, longitude double, categories string").withColumn("stars", F.lit(1.0))
    assert {tuple(r) for r in nearest_similar(df).collect()} == expected
    assert nearest_similar(df.limit(0)).count() == 0


def test_affinity_by_hand(spark):
    members = spark.createDataFrame([("a", "b, c"), ("b", "None"), ("c", ""), ("d", "a, ghost, d"), ("a", "b")], "user_id string, friends string")
    reviews = spark.createDataFrame([("b", "x"), ("c", "x"), ("b", "y"), ("b", "y"), ("a", "y"), ("a", "z"), ("ghost", "w"), (None, "x"), ("c", None)],
                                    "user_id string, business_id string")
    assert {tuple(r) for r in business_affinity(members, reviews).collect()} == {
        ("a", "x", 2, 1), ("b", "z", 1, 1), ("c", "y", 1, 1), ("c", "z", 1, 1), ("d", "y", 1, 1), ("d", "z", 1, 1)}


def test_affinity_deals_the_counts_once(spark, sf0001):
    plan = catalog.reviewer_business_affinity(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"(Join \[|hashpartitioning\()user_id#\w+, \w+#", plan)


@pytest.mark.parametrize("k", [1, 10])
def test_keywords_by_hand(spark, k):
    reviews = spark.createDataFrame([("a", "The pie, the PIE!"), ("a", "pie-crust 7"), ("b", "the soup"), (None, "pie"), ("c", None), ("d", "...")],
                                    "business_id string, text string")
    got = [tuple(r)[:4] for r in business_keywords(reviews, k).orderBy("business_id", "rank").collect()]
    expected = [("a", 1, "pie", 3), ("a", 2, "7", 1), ("a", 3, "crust", 1), ("b", 1, "soup", 1)]
    assert got == [r for r in expected if r[1] <= k]


def test_keyword_tasks_stay_small_and_duplicates_are_dropped_in_place(spark, monkeypatch):
    """Made-up reviews, half of them of one business and each there twice."""
    monkeypatch.setattr(keywords, "REVIEWS_PER_TASK", 100)
    reviews = spark.range(4000).selectExpr("CASE WHEN id % 4 < 2 THEN 'big' ELSE concat('b', id % 100 div 2) END AS business_id",
                                           "concat('text ', id div 2) AS text", "id div 2 AS review_id")
    spread = drop_exact_duplicates(keywords.spread_reviews(reviews), ["business_id", "text"])
    sizes = spread.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 2000 and len(sizes) > 30 and max(r["count"] for r in sizes) < 200
    assert spread._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
