"""The report job writes eight headerless CSV folders and a rerun replaces them."""

from __future__ import annotations

import glob
import os

from revlens.plans import reports
from revlens.sources import tables


def test_report_job_reads_json_lines_deliveries(spark, sf001, scratch):
    json_dir = os.path.join(scratch, "json")
    for name in ("businesses", "reviewers", "reviews", "tips"):
        tables.read_table(spark, sf001, name).write.json(os.path.join(json_dir, f"{name}.json"))
    from_json = {r.report: r.row_count for r in
                 reports.run_review_reports(spark, json_dir, os.path.join(scratch, "a")).collect()}
    from_parquet = {r.report: r.row_count for r in
                    reports.run_review_reports(spark, sf001, os.path.join(scratch, "b")).collect()}
    assert from_json == from_parquet
    a = tables.load(spark, json_dir, "reviews")
    b = tables.load(spark, sf001, "reviews")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
