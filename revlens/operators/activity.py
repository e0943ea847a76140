"""Activity series and per-pair totals over reviews, tips and check-ins.

Every measure is a built-in aggregate, combined partially before the shuffle. Distinct
counts group by (key, value) first, so a hot business or day contributes one row per
distinct value rather than one per fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import local_datetime
from revlens.functions.text import split_items


def daily_review_stats(rows: DataFrame) -> DataFrame:
    """One global daily series: (date, stars_avg, usefulness_sum, review_id_count), newest first.

    Takes reviews (bare, or already paired with businesses, in which case a business
    delivered in two versions counts its reviews twice).
    """
    return (rows.groupBy("date")
            .agg(F.avg("stars").alias("stars_avg"),
                 F.sum("useful").cast("bigint").alias("usefulness_sum"),
                 F.count("review_id").alias("review_id_count"))
            .orderBy(F.desc_nulls_last("date")))


def daily_review_stats_by_business(reviews: DataFrame) -> DataFrame:
    """Per (business_id, date): review_rows, review_id_count, stars_avg, usefulness_sum."""
    return (reviews.groupBy("business_id", "date")
            .agg(F.count(F.lit(1)).alias("review_rows"),
                 F.count("review_id").alias("review_id_count"),
                 F.avg("stars").alias("stars_avg"),
                 F.sum("useful").cast("bigint").alias("usefulness_sum")))


def monthly_review_stats(reviews: DataFrame) -> DataFrame:
    """Per calendar month (yyyy-MM) of dated rows: rows, distinct ids, mean rating, votes."""
    return (reviews.where(F.col("date").isNotNull())
            .groupBy(F.date_format("date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("review_rows"),
                 F.count_distinct("review_id").alias("distinct_reviews"),
                 F.avg("stars").alias("stars_avg"),
                 F.sum("useful").cast("bigint").alias("useful_sum")))


def user_business_review_totals(reviews: DataFrame) -> DataFrame:
    """Per (user_id, business_id) over rows with stars and review_id: count, mean, first/last date."""
    return (reviews.where(F.col("stars").isNotNull() & F.col("review_id").isNotNull())
            .groupBy("user_id", "business_id")
            .agg(F.count(F.lit(1)).alias("review_rows"),
                 F.avg("stars").alias("avg_stars"),
                 F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))


def user_business_tip_totals(tips: DataFrame) -> DataFrame:
    """Per (user_id, business_id): tips, compliments, first and last tip date."""
    return (tips.groupBy("user_id", "business_id")
            .agg(F.count(F.lit(1)).alias("tips"),
                 F.sum("compliment_count").cast("bigint").alias("compliments"),
                 F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))


def tip_daily_stats(tips: DataFrame) -> DataFrame:
    """Per date (null is one date): tips, compliments and distinct authors, newest first."""
    return (tips.groupBy("date")
            .agg(F.count(F.lit(1)).alias("tips"),
                 F.sum("compliment_count").cast("bigint").alias("compliments"),
                 F.count_distinct("user_id").alias("distinct_users"))
            .orderBy(F.desc_nulls_last("date")))


def reviewer_cohorts(reviewers: DataFrame) -> DataFrame:
    """Per sign-up year: distinct members, mean stored rating over rows, total fans."""
    return (reviewers.groupBy(F.year("member_since").cast("int").alias("signup_year"))
            .agg(F.count_distinct("user_id").alias("members"),
                 F.avg("average_stars").alias("avg_average_stars"),
                 F.sum("fans").cast("bigint").alias("total_fans")))


def review_star_distribution(reviews_business: DataFrame) -> DataFrame:
    """Per (business state, review stars): number of review rows."""
    return reviews_business.groupBy("state", "stars").agg(F.count(F.lit(1)).alias("review_rows"))


def checkin_events(checkins_raw: DataFrame) -> DataFrame:
    """One row per listed check-in: (business_id, checkin_time as local timestamp_ntz).

    Each list is split at commas and items trimmed; every valid ``yyyy-MM-dd HH:mm:ss``
    item counts (a repeated item counts twice); empty, null and invalid items give nothing.
    A very long list is exploded inside its own row, so it never forms a skewed group.
    """
    items = checkins_raw.select("business_id", F.explode(split_items("date")).alias("_item"))
    return (items.select("business_id", local_datetime("_item").alias("checkin_time"))
            .where(F.col("checkin_time").isNotNull()))


def checkin_daily_counts(events: DataFrame) -> DataFrame:
    """Per (business_id, calendar date of the check-in): number of check-ins."""
    return (events.groupBy("business_id", F.to_date("checkin_time").alias("date"))
            .agg(F.count(F.lit(1)).alias("checkins")))


WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
WEEK_MINUTES = 7 * 24 * 60


def opening_hours_check(weekly_hours: DataFrame, events: DataFrame) -> DataFrame:
    """Per business with opening hours: its check-ins, those outside the hours, and their share.

    ``weekly_hours`` has (business_id, day, opens, open_minutes); hours may run into the next
    day, from Sunday into Monday too, and days not in ``WEEKDAYS`` do not count. Check-ins are
    first counted per minute of the week, so a busy business has at most ``WEEK_MINUTES`` rows.
    The share is null without check-ins.
    """
    day_no = F.array_position(F.array(*map(F.lit, WEEKDAYS)), F.col("day")) - 1
    hours = (weekly_hours.where(F.col("day").isin(*WEEKDAYS))
             .groupBy("business_id").agg(F.collect_set(F.struct((day_no * 1440 + F.col("opens")).alias("start"), "open_minutes")).alias("spans")))
    minute = F.weekday("checkin_time") * 1440 + F.hour("checkin_time") * 60 + F.minute("checkin_time")
    visits = events.groupBy("business_id", minute.alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    is_open = F.exists("spans", lambda s: F.pmod(F.col("minute") - s.start, F.lit(WEEK_MINUTES)) < s.open_minutes)
    counted = (hours.join(visits, "business_id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
               .groupBy("business_id").agg(F.sum("n").alias("checkins"),
                                           F.sum(F.when(is_open, 0).otherwise(F.col("n"))).alias("outside_checkins")))
    share = F.when(F.col("checkins") > 0, F.col("outside_checkins") / F.col("checkins"))
    return counted.withColumn("outside_share", share)


def checkin_pieces(events: DataFrame, pause_seconds: int) -> DataFrame:
    """(business_id, session_start, session_end, checkins): check-ins that surely belong to one session.

    Check-ins within one window as long as the pause are never further apart than it, so a
    busy business comes down to a few rows a day before anything is sorted.
    """
    return (events.groupBy("business_id", F.window("checkin_time", f"{pause_seconds} seconds").alias("_w"))
            .agg(F.min("checkin_time").alias("session_start"), F.max("checkin_time").alias("session_end"),
                 F.count(F.lit(1)).alias("checkins")).drop("_w"))


def numbered_sessions(pieces: DataFrame, pause_seconds: int) -> DataFrame:
    """``pieces`` with the number of their session within the business, as ``session_no``.

    A piece begins a new session if it starts more than ``pause_seconds`` after the end of
    all earlier ones.
    """
    earlier = Window.partitionBy("business_id").orderBy("session_start", "session_end")
    until = F.max("session_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("session_start") > F.col("_until") + F.make_dt_interval(secs=F.lit(pause_seconds)), F.lit(True))
    return (pieces.withColumn("_until", until).withColumn("_begins", begins.cast("long"))
            .withColumn("session_no", F.sum("_begins").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("_until", "_begins"))


def business_activity_summary(businesses: DataFrame, reviews: DataFrame, tips: DataFrame,
                              events: DataFrame) -> DataFrame:
    """Per distinct business_id of the directory: distinct reviews, tips and check-ins.

    Facts are aggregated per business before they meet the directory, so each join is
    between one-row-per-business tables. Unknown and null business ids are ignored.
    """
    ids = businesses.select("business_id").where(F.col("business_id").isNotNull()).distinct()
    r = reviews.groupBy("business_id").agg(F.count_distinct("review_id").alias("reviews"))
    t = tips.groupBy("business_id").agg(F.count(F.lit(1)).alias("tips"))
    c = events.groupBy("business_id").agg(F.count(F.lit(1)).alias("checkins"))
    out = ids.join(r, "business_id", "left").join(t, "business_id", "left").join(c, "business_id", "left")
    return out.select("business_id", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m)
                                       for m in ("reviews", "tips", "checkins")])


def category_monthly_review_stats(reviews: DataFrame, business_categories: DataFrame) -> DataFrame:
    """Per (category, month yyyy-MM): review rows and mean review rating of dated reviews.

    ``business_categories`` holds (business_id, category); each distinct pair counts once,
    so a review counts once for every category its business lists. The fact side keeps
    only the columns it needs before the join, and the busy business's reviews are split
    across tasks by adaptive skew handling.
    """
    cats = business_categories.select("business_id", "category").distinct()
    dated = (reviews.where(F.col("date").isNotNull())
             .select("business_id", F.date_format("date", "yyyy-MM").alias("month"), "stars"))
    return (dated.join(cats, "business_id")
            .groupBy("category", "month")
            .agg(F.count(F.lit(1)).alias("review_rows"), F.avg("stars").alias("stars_avg")))


def state_monthly_review_stats(reviews_business: DataFrame) -> DataFrame:
    """Per (business state, month yyyy-MM) of dated reviews: review rows and mean rating.

    Takes reviews paired with their business (an unknown business gives a null state), so
    a business delivered in two versions counts its reviews under each version's state.
    """
    return (reviews_business.where(F.col("date").isNotNull())
            .groupBy("state", F.date_format("date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("review_rows"), F.avg("stars").alias("stars_avg")))


def business_review_bursts(reviews: DataFrame, days: int = 7) -> DataFrame:
    """Per business, the ``days`` consecutive days with most reviews, and the ratings outside them.

    A span starts on a day with a review; of equally busy spans the earliest counts. Reviews
    are summed per day first, so the windows run over days, not over reviews.
    """
    rated = F.col("stars").cast("double")
    daily = (reviews.where(F.col("business_id").isNotNull() & F.col("date").isNotNull())
             .groupBy("business_id", "date")
             .agg(F.count(F.lit(1)).alias("n"), F.count(rated).alias("rated"), F.coalesce(F.sum(rated), F.lit(0.0)).alias("stars")))
    span = Window.partitionBy("business_id").orderBy(F.unix_date("date")).rangeBetween(0, days - 1)
    spans = daily.select("business_id", "date", *[F.col(c) for c in ("n", "rated", "stars")],
                         *[F.sum(c).over(span).alias(f"week_{c}") for c in ("n", "rated", "stars")])
    best = F.max_by(F.struct("date", "week_n", "week_rated", "week_stars"), F.struct("week_n", -F.unix_date("date"))).alias("w")
    total = spans.groupBy("business_id").agg(best, *[F.sum(c).alias(c) for c in ("n", "rated", "stars")])
    return total.select(
        "business_id", F.col("w.date").alias("week_start"), F.col("w.week_n").alias("week_reviews"),
        F.try_divide("w.week_stars", "w.week_rated").alias("week_avg_stars"), (F.col("n") - F.col("w.week_n")).alias("other_reviews"),
        F.try_divide(F.col("stars") - F.col("w.week_stars"), F.col("rated") - F.col("w.week_rated")).alias("other_avg_stars"))
