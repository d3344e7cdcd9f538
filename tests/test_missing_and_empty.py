"""Operators on an empty table and on tables missing optional columns."""

from __future__ import annotations

import pytest

from revscope.operators import metrics, profiles, trends
from revscope.sources.store import parse_dates

SCHEMA = ("review_id long, product_name string, category string, brand string, review_text string, "
          "star_rating double, price double, review_date string, sentiment string")
ROWS = [(1, "A", "c", "b", "good", 4.0, 10.0, "2026-01-05", "POSITIVE"),
        (2, "A", "c", "b", "bad", 2.0, 12.0, "2026-01-12", "NEGATIVE"),
        (3, "B", "d", None, "fine", None, None, None, None)]


@pytest.fixture
def empty(spark):
    return parse_dates(spark.createDataFrame([], SCHEMA))


@pytest.fixture
def full(spark):
    return parse_dates(spark.createDataFrame(ROWS, SCHEMA))


def test_empty_table_gives_typed_empty_results(empty):
    assert metrics.product_leaderboard(empty).count() == 0
    assert metrics.category_overview(empty).count() == 0
    assert trends.sentiment_movers(empty).count() == 0
    assert trends.mover_insights(trends.sentiment_movers(empty)).count() == 0
    assert profiles.numeric_histogram(empty, "price").count() == 0
    kpi = metrics.review_kpis(empty).first()
    assert (kpi.reviews, kpi.products, kpi.avg_rating, kpi.positive_pct) == (0, 0, None, None)
    assert [r["count"] for r in metrics.sentiment_counts_dense(empty).collect()] == [0, 0, 0]
    assert tuple(metrics.price_bounds(empty).first()) == (None, None)


@pytest.mark.parametrize("missing", ["category", "brand", "price", "star_rating", "sentiment", "review_date"])
def test_leaderboard_drops_only_what_needs_a_missing_column(full, missing):
    board = metrics.product_leaderboard(full.drop(missing))
    needs = {"category": ["category"], "brand": ["brand"], "price": ["latest_price"],
             "star_rating": ["avg_rating"], "sentiment": ["positive_pct", "negative_pct"], "review_date": []}
    for column in needs[missing]:
        assert column not in board.columns
    assert board.count() == 2
    assert [r.product_name for r in board.orderBy("rank").collect()] in (["A", "B"], ["B", "A"])


def test_movers_without_dates_or_labels_are_empty_and_typed(full):
    for missing in ("review_date", "sentiment"):
        movers = trends.sentiment_movers(full.drop(missing))
        assert movers.count() == 0
        assert movers.columns == ["rank", "product_name", "latest_pos_pct", "prev_pos_pct", "delta"]
