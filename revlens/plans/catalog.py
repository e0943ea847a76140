"""Named queries over a folder of raw review-data tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the raw tables as
``<name>.parquet`` or ``<name>.json`` (businesses, reviewers, reviews, tips, checkins,
business_feed), and returns a lazy DataFrame. "Loaded" tables carry their declared schema
(``revlens.sources.tables``); "clean" tables are loaded and free of exact duplicate rows.
Report-style defaults (state CA, city Santa Barbara, rating threshold 3, ten-row
previews) are parameters of the underlying operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import (activity, approx, classify, collusion, enrich, graph, integrity, keywords, parsing,
                               places, quality, ratings, running, similarity, summaries)
from revlens.operators.quality import drop_exact_duplicates
from revlens.plans import reports, stores
from revlens.streaming import compaction
from revlens.session import fresh_folder
from revlens.sources import json_lines, schemas, sinks, tables


def _loaded(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.load(spark, data_dir, name)


def _clean(spark: SparkSession, data_dir: str, name: str, keep: list[str] | None = None) -> DataFrame:
    return drop_exact_duplicates(_loaded(spark, data_dir, name), keep)


def _directory_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean businesses narrowed to the columns reports and lookups read."""
    return _clean(spark, data_dir, "businesses", reports.BUSINESS_COLUMNS)


def _directory_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean members narrowed to the columns lookups read."""
    return _clean(spark, data_dir, "reviewers", reports.REVIEWER_COLUMNS)


def _all_loaded(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: _loaded(spark, data_dir, name) for name in schemas.DECLARED}


# ---------------------------------------------------------------- typed sources

def load_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses under the declared 14-column schema, every row kept."""
    return _loaded(spark, data_dir, "businesses")


def load_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members under the declared 22-column schema, every row kept."""
    return _loaded(spark, data_dir, "reviewers")


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews under the declared 9-column schema, every row kept."""
    return _loaded(spark, data_dir, "reviews")


def load_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips under the declared 5-column schema, every row kept."""
    return _loaded(spark, data_dir, "tips")


def load_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins under the declared 2-column schema (first listed date per row)."""
    return _loaded(spark, data_dir, "checkins")


def json_scan_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw business JSON lines parsed under the declared business schema, keyed by line_no."""
    feed = tables.read_table(spark, data_dir, "business_feed")
    return json_lines.parse_lines(feed, schemas.BUSINESS_SCHEMA)


def json_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw business lines under the schema that they themselves suggest.

    The feed table holds its delivery line by line, so the lines are written out as a JSON
    Lines folder first, which is then read without a declared schema.
    """
    path = fresh_folder(spark, "business-feed-lines")
    tables.read_table(spark, data_dir, "business_feed").select("line").write.text(path)
    return json_lines.read_json_lines(spark, path)


def feed_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw business lines that are not exactly one JSON object: (line_no, line).

    The delivery is split into a parsed-rows output and a quarantine output, written apart
    under a new folder; the quarantine is returned as written.
    """
    feed = tables.read_table(spark, data_dir, "business_feed")
    base = fresh_folder(spark, "business-feed")
    json_lines.write_split_feed(feed, schemas.BUSINESS_SCHEMA, f"{base}/parsed", f"{base}/quarantine")
    return spark.read.schema(schemas.RAW_FEED_SCHEMA).parquet(f"{base}/quarantine")


def csv_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean businesses written as a headerless CSV folder and read back under the schema."""
    path = fresh_folder(spark, "businesses-csv")
    sinks.write_csv(_clean(spark, data_dir, "businesses"), path)
    return sinks.read_csv(spark, path, schemas.BUSINESS_SCHEMA)


def json_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tips written as JSON Lines (never over an existing folder) and read back."""
    path = fresh_folder(spark, "tips-json")
    sinks.write_json_lines(_clean(spark, data_dir, "tips"), path)
    return sinks.read_json_lines_typed(spark, path, schemas.TIP_SCHEMA)


# ---------------------------------------------------------------- cleaning and profiling

def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded reviews with exact duplicate rows removed."""
    return _clean(spark, data_dir, "reviews")


def dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after exact duplicate removal, per loaded table."""
    return quality.dedup_counts(_all_loaded(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every column holding nulls, per loaded table."""
    return quality.null_profile(_all_loaded(spark, data_dir))


def select_integer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded members projected onto their 32-bit integer columns."""
    return quality.select_columns_of_type(_loaded(spark, data_dir, "reviewers"))


def duplicate_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids delivered in several versions, with versions and copies."""
    return quality.duplicate_ids(_loaded(spark, data_dir, "reviews"), "review_id")


# ---------------------------------------------------------------- enrichment

def reviews_with_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews without text, enriched with their business."""
    return enrich.reviews_with_business(
        _clean(spark, data_dir, "reviews", reports.REVIEW_COLUMNS), _directory_businesses(spark, data_dir))


def reviews_with_business_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews with their business and reviewer."""
    rb = reviews_with_business(spark, data_dir)
    return enrich.reviews_with_business_user(rb, _directory_reviewers(spark, data_dir))


def tips_with_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tips without text, enriched with their author."""
    return enrich.tips_with_user(_clean(spark, data_dir, "tips", reports.TIP_COLUMNS),
                                 _directory_reviewers(spark, data_dir))


def tips_with_user_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tips with their author and the rating of their business."""
    return enrich.tips_with_user_business(tips_with_user(spark, data_dir),
                                          _directory_businesses(spark, data_dir))


# ---------------------------------------------------------------- the eight reports

def business_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business of state CA: name and the sum of stored review counters."""
    return summaries.state_review_counts(_directory_businesses(spark, data_dir), "CA")


def city_avg_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city of state CA: mean rating and number of rated rows."""
    return summaries.city_avg_stars(_directory_businesses(spark, data_dir), "CA")


def city_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of Santa Barbara, CA: most reviewed first, then best rated."""
    return summaries.city_top_rated(_directory_businesses(spark, data_dir), "CA", "Santa Barbara")


def daily_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global daily series of mean rating, usefulness votes and review count, after the business join."""
    return activity.daily_review_stats(reviews_with_business(spark, data_dir))


def running_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched review with its reviewer-business running mean rating and count."""
    return running.running_review_report(_clean(spark, data_dir, "reviews", reports.REVIEW_COLUMNS),
                                         _directory_businesses(spark, data_dir), _directory_reviewers(spark, data_dir))


def rating_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean businesses with a good or bad label from their rating."""
    return summaries.rating_label(_clean(spark, data_dir, "businesses"))


def rating_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of business rows per rating label."""
    return summaries.rating_label_counts(summaries.rating_label(_directory_businesses(spark, data_dir)))


def rating_label_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of business rows per state and rating label."""
    return summaries.rating_label_counts_by_state(summaries.rating_label(_directory_businesses(spark, data_dir)))


def running_tip_compliments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched tip with its author-business running sum of compliments."""
    return running.running_tip_report(_clean(spark, data_dir, "tips", reports.TIP_COLUMNS),
                                      _directory_businesses(spark, data_dir), _directory_reviewers(spark, data_dir))


def report_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-row preview of the CA business review count report, ranked."""
    report = business_review_counts(spark, data_dir)
    return summaries.top_k(report, [F.desc_nulls_last("review_counts"), F.asc("business_id")], 10)


def review_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job, writing eight CSV folders; returns (report, row_count)."""
    return reports.run_review_reports(spark, data_dir, fresh_folder(spark, "review-reports"))


# ---------------------------------------------------------------- reports for every group

def state_review_counts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business review count report for every state at once."""
    return summaries.state_review_counts(_directory_businesses(spark, data_dir), None)


def city_avg_stars_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city rating report for every state at once."""
    return summaries.city_avg_stars(_directory_businesses(spark, data_dir), None).select(
        "state", "city", "avg_city_stars", "business_count")


def city_top_rated_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most reviewed rows of every city."""
    return summaries.city_top_rated_per_city(_directory_businesses(spark, data_dir), 10)


# ---------------------------------------------------------------- activity

def daily_review_stats_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily review count, mean rating and votes per business, from reviews alone."""
    return activity.daily_review_stats_by_business(_clean(spark, data_dir, "reviews", reports.REVIEW_COLUMNS))


def monthly_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly review volume, distinct reviews, mean rating and usefulness votes."""
    return activity.monthly_review_stats(_clean(spark, data_dir, "reviews", reports.REVIEW_COLUMNS))


def user_business_review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer and business: reviews, mean rating, first and last dates."""
    return activity.user_business_review_totals(_clean(spark, data_dir, "reviews", reports.REVIEW_COLUMNS))


def user_business_tip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author and business: tips, compliments, first and last dates."""
    return activity.user_business_tip_totals(_clean(spark, data_dir, "tips", reports.TIP_COLUMNS))


def tip_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tip volume, compliments and distinct authors."""
    return activity.tip_daily_stats(_clean(spark, data_dir, "tips", reports.TIP_COLUMNS))


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per sign-up year with mean stored rating and total fans."""
    return activity.reviewer_cohorts(
        _clean(spark, data_dir, "reviewers", ["user_id", "member_since", "average_stars", "fans"]))


def review_star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows per business state and review rating."""
    return activity.review_star_distribution(reviews_with_business(spark, data_dir))


def _checkin_events(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.read_table(spark, data_dir, "checkins").select("business_id", "date")
    return activity.checkin_events(raw.distinct())


def checkin_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed check-in as (business_id, checkin_time)."""
    return _checkin_events(spark, data_dir)


def checkin_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins per business and day."""
    return activity.checkin_daily_counts(_checkin_events(spark, data_dir))


def business_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: distinct reviews, tips and check-ins."""
    return activity.business_activity_summary(
        _loaded(spark, data_dir, "businesses"),
        _loaded(spark, data_dir, "reviews"),
        _clean(spark, data_dir, "tips", ["business_id"]),
        _checkin_events(spark, data_dir))


def category_monthly_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly review rows and mean rating per business category."""
    cats = parsing.business_categories(
        _clean(spark, data_dir, "businesses", ["business_id", "stars", "categories"]))
    return activity.category_monthly_review_stats(
        _clean(spark, data_dir, "reviews", reports.REVIEW_COLUMNS), cats)


def state_monthly_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly review rows and mean rating per business state."""
    return activity.state_monthly_review_stats(reviews_with_business(spark, data_dir))


# ---------------------------------------------------------------- integrity

def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose business or reviewer is missing from the directories."""
    return integrity.orphan_reviews(
        _clean(spark, data_dir, "reviews", ["review_id", "user_id", "business_id", "date"]),
        _loaded(spark, data_dir, "businesses"),
        _loaded(spark, data_dir, "reviewers"))


def orphan_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips whose business or author is missing from the directories."""
    return integrity.orphan_tips(
        _clean(spark, data_dir, "tips"),
        _loaded(spark, data_dir, "businesses"),
        _loaded(spark, data_dir, "reviewers"))


def business_review_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored review counters against distinct reviews present."""
    return integrity.business_review_recount(
        _loaded(spark, data_dir, "businesses"),
        _loaded(spark, data_dir, "reviews"))


def business_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored business ratings against the mean rating of their reviews."""
    return integrity.business_rating_drift(
        _loaded(spark, data_dir, "businesses"),
        _clean(spark, data_dir, "reviews", reports.REVIEW_COLUMNS))


def reviewer_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored member average ratings against the mean rating of their reviews."""
    return integrity.reviewer_rating_drift(
        _loaded(spark, data_dir, "reviewers"),
        _clean(spark, data_dir, "reviews", reports.REVIEW_COLUMNS))


def copied_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review texts posted under several review ids."""
    # Distinct counts ignore repeated rows, so the text is not shuffled to drop them.
    return integrity.copied_texts(_loaded(spark, data_dir, "reviews"))


# ---------------------------------------------------------------- packed text columns

def category_business_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct businesses listing each category."""
    return parsing.category_business_counts(
        _clean(spark, data_dir, "businesses", ["business_id", "stars", "categories"]))


def category_avg_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated rows and mean rating per category."""
    return parsing.category_avg_stars(
        _clean(spark, data_dir, "businesses", ["business_id", "stars", "categories"]))


def elite_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elite years of each member."""
    return parsing.elite_years(_loaded(spark, data_dir, "reviewers"))


def friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct friends listed for each member."""
    return parsing.friend_counts(_loaded(spark, data_dir, "reviewers"))


def business_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening hours per business and weekday, in minutes."""
    return parsing.business_weekly_hours(_clean(spark, data_dir, "businesses", ["business_id", "hours"]))


def business_weekly_open_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days open and total open minutes per week for each business."""
    return parsing.business_weekly_open_minutes(business_weekly_hours(spark, data_dir))


def business_directory_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean business directory with one spelling per city and state."""
    return places.one_spelling_per_city(_clean(spark, data_dir, "businesses"))


def opening_hours_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins of each business outside its stated opening hours."""
    return activity.opening_hours_check(business_weekly_hours(spark, data_dir), _checkin_events(spark, data_dir))


def business_attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per business attribute and value."""
    return parsing.business_attribute_values(
        _clean(spark, data_dir, "businesses", ["business_id", "attributes"]))


# ---------------------------------------------------------------- sketches, similarity, graph, model

def distinct_reviewers_per_business_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers of each business."""
    # Businesses are many small groups: the exact count ships fewer bytes than sketches.
    reviews = _clean(spark, data_dir, "reviews", reports.REVIEW_COLUMNS)
    return approx.distinct_estimate(reviews, "business_id", "user_id", rsd=None)


def distinct_reviewers_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active reviewers per day."""
    reviews = _clean(spark, data_dir, "reviews", reports.REVIEW_COLUMNS)
    # Many days have few reviewers, where one collision in a sketch is a large error.
    return approx.distinct_estimate(reviews, "date", "user_id", rsd=None)


def business_stars_quantiles_by_state_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of business ratings per state."""
    return approx.stars_quantiles_by_state(_clean(spark, data_dir, "businesses", ["state", "stars"]))


def near_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct reviews whose word sets have Jaccard similarity of at least 0.9."""
    # Exact re-deliveries cannot change the pairs, so the text is not shuffled to drop them.
    return similarity.near_duplicate_pairs(_loaded(spark, data_dir, "reviews").select("review_id", "text"))


def friend_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of members in the friend graph."""
    return graph.friend_graph_components(_loaded(spark, data_dir, "reviewers"))


def reviewer_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence rank of each member over the friend graph."""
    return graph.reviewer_influence_rank(_loaded(spark, data_dir, "reviewers"))


def _label_model(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One of the tables that a run of the review label model stores."""
    folder = fresh_folder(spark, "review-labels")
    classify.store_label_predictions(_clean(spark, data_dir, "reviews"), folder)
    return spark.read.parquet(f"{folder}/{table}")


def review_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good or bad label per review predicted from its text; held-out accuracy and recall are stored beside it."""
    return _label_model(spark, data_dir, "predictions").select("review_id", "label", "predicted")


def review_label_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows, accuracy and bad-label recall of the review label model."""
    return _label_model(spark, data_dir, "quality")


# ---------------------------------------------------------------- change logs, bursts

def streaming_upsert_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every key in the change log of the upsert tables, from a stored snapshot."""
    snapshots = fresh_folder(spark, "upsert-snapshots")
    compaction.fold_changes(spark, tables.read_table(spark, data_dir, "stream_changes"), snapshots)
    return compaction.read_snapshot(spark, snapshots)


def business_review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest seven days of each business, and its ratings then and otherwise."""
    return activity.business_review_bursts(_clean(spark, data_dir, "reviews", reports.REVIEW_COLUMNS))


# ---------------------------------------------------------------- recommendations and competition

def review_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected rating of every reviewed pair, from a stored model that four fifths of them taught."""
    pairs = ratings.rated_pairs(_clean(spark, data_dir, "reviews", reports.REVIEW_COLUMNS))
    model = fresh_folder(spark, "rating-model")
    ratings.train_rating_model(pairs, model)
    return ratings.predict_ratings(spark, model, pairs)


def nearest_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest businesses that share a category with each business."""
    return places.nearest_similar(_loaded(spark, data_dir, "businesses"))


def reviewer_business_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses that friends of a member reviewed and the member did not."""
    return graph.business_affinity(_loaded(spark, data_dir, "reviewers"), _loaded(spark, data_dir, "reviews"))


def colluding_reviewer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of reviewers who keep giving the same ratings to the same businesses."""
    return collusion.colluding_reviewer_groups(_loaded(spark, data_dir, "reviews"))


def business_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that most set the reviews of each business apart."""
    reviews = keywords.spread_reviews(_loaded(spark, data_dir, "reviews"))
    return keywords.business_keywords(drop_exact_duplicates(reviews, ["business_id", "text"]))


# ---------------------------------------------------------------- stored tables

def business_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored business directory after a raw delivery was merged into it."""
    return stores.apply_delivery(spark, tables.read_table(spark, data_dir, "business_feed"),
                                 fresh_folder(spark, "business-directory"), _loaded(spark, data_dir, "businesses"))


def review_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table and year of a typed store built from the raw tables."""
    folder = fresh_folder(spark, "review-store")
    stores.build_review_store(spark, data_dir, folder)
    return stores.stored_counts(spark, folder)
