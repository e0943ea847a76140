"""Reference SQL for the named queries, in DuckDB's dialect, one ``sql/<query>.sql`` file each.

Each file states what its query returns over the raw tables registered as views under
their table names (businesses, reviewers, reviews, tips, checkins, business_feed). The
test suite runs them in DuckDB and compares the results with the Spark queries. Queries
whose result is an estimate, a learned model or an iterative fixed point have no file;
their tests compare against brute-force computations instead.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
