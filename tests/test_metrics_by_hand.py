"""Every aggregate over one small review table, with its rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from revscope.operators import filters, metrics, profiles, trends
from revscope.plans import uploads, views

COLUMNS = ("review_id long, product_name string, category string, brand string, review_text string, "
           "star_rating double, price double, review_date timestamp_ntz, sentiment string")


def day(number: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, number, hour)


# 5 and 12 January 2026 are Mondays.
ROWS = [
    (1, "Lamp", "Home", "Lumo", "bright", 5.0, 10.0, day(5), "POSITIVE"),
    (2, "Lamp", "Home", "Lumo", "dim", 2.0, 12.0, day(6), "NEGATIVE"),
    (3, "Lamp", "Home", "Luma", "nice", 4.0, 11.0, day(12), "POSITIVE"),
    (4, "Fan", "Home", None, "loud", 1.0, 30.0, day(7), "NEGATIVE"),
    (5, "Fan", "Home", None, "quiet", None, None, day(13, 6), "POSITIVE"),
    (6, "Radio", "Audio", "Waves", "clear", 4.0, 50.0, day(8), "POSITIVE"),
    (7, "Radio", "Audio", "Waves", "clear", 3.0, 55.0, None, None),
    (8, "Horn", None, "Waves", "odd", 3.0, 7.0, day(9), "NEUTRAL"),
]


@pytest.fixture(scope="module")
def reviews(spark):
    return spark.createDataFrame(ROWS, COLUMNS).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_scope(reviews):
    assert [r[0] for r in rows(filters.filter_reviews(reviews, category="Home", sentiment="POSITIVE", min_price=10.0, max_price=11.0))] == [1, 3]
    assert [r[0] for r in rows(filters.scope_products(reviews, ["Fan", "Horn", "None such"]))] == [4, 5, 8]
    assert rows(metrics.list_categories(reviews)) == [("Audio",), ("Home",)]
    assert rows(metrics.list_products(reviews, "Home")) == [("Fan",), ("Lamp",)]


def test_counts_and_means(reviews):
    assert rows(metrics.sentiment_distribution(reviews)) == [("POSITIVE", 4), ("NEGATIVE", 2), ("NEUTRAL", 1)]
    assert rows(metrics.category_overview(reviews)) == [("Home", 2, 5, 15.75, 3.0), ("Audio", 1, 2, 52.5, 3.5)]
    assert sorted(rows(metrics.category_scope_kpis(reviews))) == [
        ("Audio", 2, 1, 3.5, 52.5, 50.0, 0.0), ("Home", 5, 2, 3.0, 15.75, 60.0, 40.0)]
    assert sorted(rows(profiles.group_mean(reviews, "price", "product_name"))) == [("Fan", 30.0), ("Horn", 7.0), ("Lamp", 11.0), ("Radio", 52.5)]
    assert sorted(rows(profiles.group_value_counts(reviews, "sentiment", "product_name"))) == [
        ("Fan", "NEGATIVE", 1), ("Fan", "POSITIVE", 1), ("Horn", "NEUTRAL", 1), ("Lamp", "NEGATIVE", 1), ("Lamp", "POSITIVE", 2),
        ("Radio", "POSITIVE", 1)]
    assert rows(profiles.value_counts(reviews, "brand")) == [("Waves", 3), ("Lumo", 2), ("Luma", 1)]


def test_products(reviews):
    # The undated review counts as the latest one.
    assert sorted(rows(metrics.latest_per_product(reviews))) == [
        ("Fan", 5, day(13, 6), "Home", None, None), ("Horn", 8, day(9), None, "Waves", 7.0),
        ("Lamp", 3, day(12), "Home", "Luma", 11.0), ("Radio", 7, None, "Audio", "Waves", 55.0)]
    assert rows(metrics.compare_products(reviews, ["Lamp", "Fan", "None such"])) == [
        (1, "Lamp", "Home", "Luma", 11.0, 3.67, 3, 66.67, 33.33), (2, "Fan", "Home", None, None, 1.0, 2, 50.0, 50.0)]
    assert rows(metrics.top_products(reviews, 2)) == [(1, "Lamp", 3.67, 66.67, 3), (2, "Radio", 3.5, 50.0, 2)]
    assert rows(metrics.most_reviewed_products(reviews, 3)) == [(1, "Lamp", 3), (2, "Fan", 2), (3, "Radio", 2)]


def test_weekly_figures(reviews):
    first, second = dt.date(2026, 1, 5), dt.date(2026, 1, 12)
    assert rows(trends.sentiment_trend(reviews, ["Lamp", "Fan"])) == [
        (first, "NEGATIVE", 2), (first, "POSITIVE", 1), (second, "POSITIVE", 2)]
    assert sorted(rows(trends.weekly_positive_share(reviews))) == [
        ("Fan", first, 0.0), ("Fan", second, 100.0), ("Horn", first, 0.0), ("Lamp", first, 50.0), ("Lamp", second, 100.0), ("Radio", first, 100.0)]
    assert sorted(rows(trends.category_sentiment_movers(reviews))) == [
        ("Home", 1, "Fan", 100.0, 0.0, 100.0), ("Home", 2, "Lamp", 100.0, 50.0, 50.0)]


def test_series(reviews):
    assert rows(trends.price_trend(reviews, ["Radio"])) == [(6, "Radio", day(8), 50.0), (7, "Radio", None, 55.0)]
    assert rows(trends.numeric_series(reviews.where("category = 'Home'"), "star_rating")) == [
        (1, "Lamp", day(5), 5.0), (2, "Lamp", day(6), 2.0), (4, "Fan", day(7), 1.0), (3, "Lamp", day(12), 4.0)]
    points = rows(trends.top_product_price_series(reviews, 2))
    assert sorted(p[:4] for p in points) == [(1, "Lamp", 0, 10.0), (2, "Lamp", 1, 12.0), (3, "Lamp", 7, 11.0), (4, "Fan", 2, 30.0)]
    assert all(p[4:] == pytest.approx((9.0, 33.0)) for p in points)


def test_compared_columns_hold_the_leaderboard_of_the_chosen_products(reviews):
    stacked = views.compare_columns(reviews, ["Lamp", "Fan"]).collect()
    assert stacked and not any("Radio" in str(r) or "Horn" in str(r) for r in stacked)


def test_uploads_are_ranked_one_by_one(spark):
    lines = [(1, 1, "Lamp", "good", 5.0), (1, 2, "Fan", "bad", 1.0), (2, 1, "Fan", "fine", 3.0), (2, 2, "Fan", " ", 5.0)]
    raw = spark.createDataFrame(lines, "upload_id long, line_no long, product_name string, review_text string, star_rating double")
    board = uploads.upload_product_leaderboard(uploads.activate_uploads(raw))
    assert sorted((r.upload_id, r["rank"], r.product_name, r.avg_rating, r.review_count) for r in board.collect()) == [
        (1, 1, "Lamp", 5.0, 1), (1, 2, "Fan", 1.0, 1), (2, 1, "Fan", 3.0, 1)]
