"""The batch report job: load four tables, drop exact duplicates once, write eight reports.

Each cleaned table is deduplicated once and checkpointed to the shared checkpoint folder,
so the eight reports reuse it instead of re-reading and re-deduplicating raw input, and a
lost executor recomputes from the checkpoint rather than from the raw files. Columns a
report never reads (review and tip text, unused member columns) leave right after
duplicate removal, carried through it only as a fingerprint.

Every report is written as a headerless CSV folder named after it, replacing any earlier
folder, so a rerun (also one after a stop part-way) leaves exactly one clean run's folders.
The reports are independent Spark jobs over the same checkpointed inputs, so they are
submitted from a few threads at once and share the cluster instead of queueing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import enrich, running, summaries
from revlens.operators.activity import daily_review_stats
from revlens.operators.quality import drop_exact_duplicates
from revlens.session import materialize
from revlens.sources import sinks, tables

REPORTS = (
    "business_review_counts", "city_avg_stars", "city_top_rated", "daily_review_stats",
    "running_review_stats", "rating_label_counts", "rating_label_counts_by_state",
    "running_tip_compliments",
)

BUSINESS_COLUMNS = ["business_id", "name", "city", "state", "stars", "review_count"]
REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "date", "useful", "funny", "cool"]
REVIEWER_COLUMNS = ["user_id", "name", "review_count", "member_since", "average_stars"]
TIP_COLUMNS = ["date", "compliment_count", "business_id", "user_id"]


@dataclass
class CleanTables:
    """Loaded tables after exact duplicate removal, narrowed to what the reports read."""
    businesses: DataFrame
    reviewers: DataFrame
    reviews: DataFrame
    tips: DataFrame


def clean_tables(spark: SparkSession, data_dir: str, checkpoint: bool = False) -> CleanTables:
    """Load and deduplicate the four report inputs; optionally checkpoint each once."""
    t = CleanTables(
        businesses=drop_exact_duplicates(tables.load(spark, data_dir, "businesses"), BUSINESS_COLUMNS),
        reviewers=drop_exact_duplicates(tables.load(spark, data_dir, "reviewers"), REVIEWER_COLUMNS),
        reviews=drop_exact_duplicates(tables.load(spark, data_dir, "reviews"), REVIEW_COLUMNS),
        tips=drop_exact_duplicates(tables.load(spark, data_dir, "tips"), TIP_COLUMNS),
    )
    if checkpoint:
        with ThreadPoolExecutor(max_workers=4) as pool:
            t = CleanTables(*pool.map(materialize, (t.businesses, t.reviewers, t.reviews, t.tips)))
    return t


def build_reports(t: CleanTables, state: str = "CA", city: str = "Santa Barbara") -> dict[str, DataFrame]:
    """The eight reports as lazy DataFrames, keyed by report name."""
    labelled = summaries.rating_label(t.businesses)
    return {
        "business_review_counts": summaries.state_review_counts(t.businesses, state),
        "city_avg_stars": summaries.city_avg_stars(t.businesses, state),
        "city_top_rated": summaries.city_top_rated(t.businesses, state, city),
        "daily_review_stats": daily_review_stats(enrich.reviews_with_business(t.reviews, t.businesses)),
        "running_review_stats": running.running_review_report(t.reviews, t.businesses, t.reviewers),
        "rating_label_counts": summaries.rating_label_counts(labelled),
        "rating_label_counts_by_state": summaries.rating_label_counts_by_state(labelled),
        "running_tip_compliments": running.running_tip_report(t.tips, t.businesses, t.reviewers),
    }


def run_review_reports(spark: SparkSession, data_dir: str, output_dir: str,
                       state: str = "CA", city: str = "Santa Barbara", parallel: int = 4) -> DataFrame:
    """Run the whole job, writing ``<output_dir>/<report>`` folders; returns (report, row_count).

    Row counts are read back from the written folders, so they count what was written.
    ``parallel`` reports are written at a time.
    """
    t = clean_tables(spark, data_dir, checkpoint=True)
    reports = build_reports(t, state, city)

    def write(name: str) -> tuple[str, int]:
        path = f"{output_dir.rstrip('/')}/{name}"
        sinks.write_csv(reports[name], path)
        return name, sinks.read_csv(spark, path, reports[name].schema).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(write, REPORTS))
    return spark.createDataFrame(counts, "report string, row_count bigint").select(
        "report", F.col("row_count").cast("bigint"))
