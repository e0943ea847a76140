"""Command line: run the report job, a named query, or a streaming job.

    python -m revlens reports --data DIR --out DIR [--state CA] [--city "Santa Barbara"]
    python -m revlens query NAME --data DIR [--out DIR] [--format parquet|csv|json]
    python -m revlens stream JOB --source DIR --table DIR --checkpoint DIR [--every SECONDS]
    python -m revlens list

Spark settings come from the usual places (``spark-submit --conf``, ``spark-defaults``);
jobs that write intermediate tables use ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from revlens.plans import catalog, reports
from revlens.session import build_session
from revlens.streaming import catalog as streams
from revlens.streaming import jobs

# Streaming jobs by name: arriving raw files in, an output table out.
STREAM_JOBS = {
    "review_dedup": jobs.start_review_dedup,
    "daily_review_stats": jobs.start_daily_review_stats,
    "user_business_review_totals": jobs.start_user_business_review_totals,
    "user_business_tip_totals": jobs.start_user_business_tip_totals,
    "checkin_daily_counts": jobs.start_checkin_daily_counts,
    "business_feed": jobs.start_business_feed,
}


def named_queries() -> dict:
    """Every named query of the batch and streaming catalogs."""
    out = {}
    for module in (catalog, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="revlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("reports", help="run the eight-report batch job")
    rep.add_argument("--data", required=True, help="folder of raw tables (<name>.parquet)")
    rep.add_argument("--out", required=True, help="folder receiving one CSV folder per report")
    rep.add_argument("--state", default="CA")
    rep.add_argument("--city", default="Santa Barbara")
    q = sub.add_parser("query", help="run one named query")
    q.add_argument("name")
    q.add_argument("--data", required=True)
    q.add_argument("--out", help="write the result here instead of printing a preview")
    q.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    stream = sub.add_parser("stream", help="run a streaming job over arriving files")
    stream.add_argument("job", choices=sorted(STREAM_JOBS))
    stream.add_argument("--source", required=True, help="folder receiving raw Parquet files")
    stream.add_argument("--table", required=True, help="output table folder")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder of this job")
    stream.add_argument("--every", type=int, default=0,
                        help="seconds between micro-batches; 0 processes what is there and stops")
    sub.add_parser("list", help="list the named queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(named_queries())))
        return 0
    spark = build_session()
    if args.command == "reports":
        reports.run_review_reports(spark, args.data, args.out, args.state, args.city).show(truncate=False)
        return 0
    if args.command == "stream":
        trigger = {"processingTime": f"{args.every} seconds"} if args.every else {"availableNow": True}
        STREAM_JOBS[args.job](spark, args.source, args.table, args.checkpoint, trigger=trigger).awaitTermination()
        return 0
    queries = named_queries()
    if args.name not in queries:
        parser.error(f"unknown query {args.name!r}; see `python -m revlens list`")
    df = queries[args.name](spark, args.data)
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
