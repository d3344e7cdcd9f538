"""Physical-plan properties of the main jobs: pushdown, pruning, no Python, no single-task steps."""

from __future__ import annotations

import contextlib
import io

import re

import pytest

from revscope.operators import metrics
from revscope.plans import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_explorer_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(jobs.filter_reviews(spark, small_dir))
    assert "PushedFilters: [IsNotNull(category), IsNotNull(sentiment), IsNotNull(price), " \
           "EqualTo(category,Kitchen & Dining), EqualTo(sentiment,NEGATIVE)" in text


def test_leaderboard_reads_only_needed_columns(spark, small_dir):
    text = plan_text(metrics.leaderboard_stats(jobs.store(spark, small_dir)))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("product_type" not in s and "sentiment_score" not in s for s in schemas)


@pytest.mark.parametrize("job", ["clean_reviews", "retag_store", "product_leaderboard", "feed_product_leaderboard",
                                 "sentiment_movers", "category_overview", "search_reviews", "answer_tally",
                                 "describe_reviews", "term_counts"])
def test_core_jobs_run_without_python_udfs(spark, small_dir, job):
    text = plan_text(getattr(jobs, job)(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


@pytest.mark.parametrize("job", ["clean_reviews", "term_counts", "build_search_index",
                                 "weekly_positive_share", "category_sentiment_movers"])
def test_no_single_partition_exchange_over_reviews(spark, small_dir, job):
    assert "SinglePartition" not in plan_text(getattr(jobs, job)(spark, small_dir))


def test_dedup_partitions_on_the_whole_review_key(spark, small_dir):
    text = plan_text(jobs.clean_reviews(spark, small_dir))
    keys = [line for line in text.splitlines() if "hashpartitioning(" in line]
    assert any("product_name" in k and "review_text" in k and "review_date" in k for k in keys)
    assert "WindowGroupLimit" in text


def test_question_side_is_broadcast_and_top_k_is_cut_early(spark, small_dir):
    text = plan_text(jobs.search_reviews(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert "WindowGroupLimit" in text


def test_a_question_reads_only_the_postings_of_its_terms(spark, small_dir):
    text = plan_text(jobs.search_reviews(spark, small_dir, question="battery"))
    assert re.search(r"PartitionFilters: \[isnotnull\(term_bucket#\d+\), \(term_bucket#\d+ = \d+\)\]", text)


def test_leaderboard_ranks_without_a_single_task_over_products(spark, small_dir):
    text = plan_text(jobs.product_leaderboard(spark, small_dir))
    lines = text.splitlines()
    singles = [i for i, line in enumerate(lines) if "SinglePartition" in line]
    # The only single-partition step is the per-partition offsets table (_pid, row count).
    assert singles
    assert all("_pid" in lines[i - 1] and "_n" in lines[i - 1] for i in singles)


def test_store_review_counts_do_not_read_the_text(spark, small_dir):
    text = plan_text(metrics.leaderboard_stats(jobs.store(spark, small_dir), text_present=True))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("review_text" not in s for s in schemas)
