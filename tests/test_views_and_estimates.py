"""Approximate aggregates and the page views."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revscope.operators import metrics, profiles
from revscope.plans import jobs, views


def test_dashboard_stacks_its_tables(spark, small_dir):
    reviews = jobs.store(spark, small_dir)
    long = views.dashboard_view(reviews)
    sections = {r.section for r in long.select("section").distinct().collect()}
    assert sections == {"kpis", "sentiment_distribution", "category_overview", "product_leaderboard"}
    board = metrics.product_leaderboard(reviews)
    n_rows = long.filter(F.col("section") == "product_leaderboard").select("row_key").distinct().count()
    assert n_rows == board.count()


def test_report_is_written_and_scoped(spark, small_dir, scratch):
    reviews = jobs.store(spark, small_dir)
    category = reviews.filter(F.col("category").isNotNull()).select("category").first()[0]
    long = views.write_report(reviews, os.path.join(scratch, "report"), [category])
    kpi = {r.metric: r.value for r in long.filter(F.col("section") == "kpis").collect()}
    expected = reviews.filter(F.col("category") == category).count()
    assert int(kpi["reviews"]) == expected
    assert os.path.isdir(os.path.join(scratch, "report", "mover_insights"))


@pytest.mark.parametrize("column,kind", [("price", "series"), ("sentiment", "weekly_counts"),
                                         ("brand", "group_value_counts")])
def test_column_profile_dispatch(spark, small_dir, column, kind):
    reviews = jobs.store(spark, small_dir)
    long = profiles.column_profiles_long(reviews, [column])
    assert {r.summary for r in long.select("summary").distinct().collect()} == {kind}


def test_column_profile_without_dates_or_groups(spark, small_dir):
    reviews = jobs.tagged(spark, small_dir).drop("review_date")
    assert profiles.column_profile(reviews, "price", None).columns == ["bin", "lower", "upper", "count"]
    assert profiles.column_profile(reviews, "price").columns == ["product_name", "mean_price"]
    assert profiles.column_profile(reviews, "sentiment").columns == ["sentiment", "count"]
    assert profiles.column_profile(reviews, "missing").count() == 0
