"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import duckdb
import pytest

from revlens.plans import catalog
from revlens.plans.reference_sql import reference_sql
from revlens.streaming import catalog as streams
from tests.compare import assert_same_rows

TABLES = ("businesses", "reviewers", "reviews", "tips", "checkins", "business_feed", "stream_changes")
SQL = reference_sql()


def _duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _query(name: str):
    return getattr(catalog, name, None) or getattr(streams, name)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    expected, columns = _duckdb_rows(data_dir, SQL[name])
    df = _query(name)(spark, data_dir)
    assert df.columns == columns, f"{name}: columns {df.columns} != {columns}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, name)
