"""The command-line runner."""

from __future__ import annotations

import os

import pytest

from revscope.__main__ import job_names, main
from revscope.plans import jobs


def test_job_list_holds_the_runnable_jobs():
    names = job_names()
    assert {"product_leaderboard", "answer_questions", "feed_quality_report"} <= set(names)
    assert "review_index" not in names and "stream_ingest" not in names


def test_runs_a_job_and_writes_its_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "bounds")
    assert main(["price_bounds", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_parameters_choose_the_scope(spark, small_dir, scratch):
    out = os.path.join(scratch, "profile")
    assert main(["column_profile", small_dir, "--set", "column=brand", "--out", out]) == 0
    assert {r["column"] for r in spark.read.parquet(out).select("column").distinct().collect()} == {"brand"}
    with pytest.raises(SystemExit):
        main(["price_bounds", small_dir, "--set", "colour=red"])


def test_one_question_as_text(spark, small_dir):
    assert [r["rank"] for r in jobs.search_reviews(spark, small_dir, question="battery life").orderBy("rank").collect()] == [1, 2, 3, 4, 5]
