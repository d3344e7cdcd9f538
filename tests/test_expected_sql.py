"""Each job with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import os

import duckdb
import pytest

from revscope.plans import jobs
from revscope.expected_sql import all_sql
from tests.compare import diff_rows

JOB_FOR = {"save_review_store": jobs.save_review_store_job}
TABLES = ("review_feed", "tagged_reviews", "uploads", "questions", "stop_words", "documents", "benchmark")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(all_sql()))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, folder):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    tables_dir = os.path.join(root, folder)
    job = JOB_FOR.get(name) or getattr(jobs, name)
    got = job(spark, tables_dir).collect()
    expected = duck(tables_dir).execute(all_sql()[name]).fetchall()
    problems = diff_rows(got, expected)
    assert not problems, "\n".join(problems)
