"""Rules of cleaning, tagging, rounding, ranking and trends on small hand-made tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revscope.functions.dates import parse_review_date, week_start
from revscope.functions.numbers import round_ratio, rounded_mean
from revscope.operators import cleaning, metrics, profiles, trends
from revscope.operators.ranking import global_rank
from revscope.operators.sentiment import tag_rating_first, tag_sentiment
from revscope.sources.store import parse_dates

FEED_SCHEMA = ("review_id long, product_name string, category string, brand string, review_text string, "
               "star_rating double, price double, review_date string, ingested_at timestamp")
T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def test_headers_are_normalised_and_missing_reported(spark):
    df = spark.createDataFrame([(1, "x")], "` Product_Name ` long, `REVIEW_TEXT` string")
    assert cleaning.normalize_columns(df).columns == ["product_name", "review_text"]
    assert cleaning.missing_columns(df) == ["category", "brand", "star_rating", "price", "review_date"]


def test_cleaning_drops_blank_text_keeps_blank_product(spark):
    rows = [
        (1, "  P  ", "c", "b", None, 4.0, 1.0, "2026-01-01", T0),
        (2, "P", "c", "b", "\t 　 ", 4.0, 1.0, "2026-01-01", T0),
        (3, "   ", "c", "b", " ok ", 4.0, 1.0, "2026-01-01", T0),
        (4, None, "c", "b", "text", 4.0, 1.0, "2026-01-01", T0),
    ]
    out = cleaning.clean_reviews(spark.createDataFrame(rows, FEED_SCHEMA)).collect()
    assert [(r.review_id, r.product_name, r.review_text) for r in out] == [(3, "", "ok")]


def test_duplicate_survivor_is_earliest_then_lowest_id(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [
        (5, "P", "c", "b", "same", 4.0, 9.0, None, later),
        (7, " P", "c", "b", "same ", 4.0, 8.0, None, T0),
        (6, "P", "c", "b", "same", 4.0, 7.0, None, T0),
        (8, "p", "c", "b", "same", 4.0, 6.0, None, T0),
        (9, "P", "c", "b", "same", 4.0, 5.0, "2026-01-01", T0),
    ]
    out = cleaning.clean_reviews(spark.createDataFrame(rows, FEED_SCHEMA))
    assert sorted(r.review_id for r in out.collect()) == [6, 8, 9]


def test_cleaning_is_idempotent(spark):
    rows = [(i, f" P{i % 3} ", "c", "b", f" text {i % 4}\n", 3.0, 1.0, None if i % 5 == 0 else "2026-01-02",
             T0 + dt.timedelta(minutes=i)) for i in range(40)]
    once = cleaning.clean_reviews(spark.createDataFrame(rows, FEED_SCHEMA))
    twice = cleaning.clean_reviews(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def _tag(spark, text, rating):
    df = spark.createDataFrame([(text, rating)], "review_text string, star_rating double")
    r = tag_sentiment(df).first()
    return r.sentiment, r.sentiment_score


def test_word_list_rule(spark):
    assert _tag(spark, "good good GOOD", 1.0) == ("POSITIVE", 0.7)
    assert _tag(spark, "amazing best great good value", 1.0) == ("POSITIVE", 0.95)
    assert _tag(spark, "'good'", 5.0) == ("POSITIVE", 0.6)  # quoted token is not 'good'; rating decides
    assert _tag(spark, "I would not recommend it", 1.0) == ("POSITIVE", 0.7)
    assert _tag(spark, "disappointing and poor", 5.0) == ("NEGATIVE", 0.8)
    assert _tag(spark, "good but issues", 2.0) == ("NEGATIVE", 0.6)
    assert _tag(spark, "nothing to say", 3.5) == ("NEUTRAL", 0.5)
    assert _tag(spark, "nothing to say", None) == ("NEUTRAL", 0.5)
    assert _tag(spark, "nothing to say", float("nan")) == ("NEUTRAL", 0.5)
    assert _tag(spark, "café good", 3.0) == ("POSITIVE", 0.7)


def test_rating_first_rule(spark):
    df = spark.createDataFrame([(1, "bad", 3.5), (2, "good", 2.5), (3, "bad bad", 3.0), (4, "fine", None)],
                               "review_id long, review_text string, star_rating double")
    got = {r.review_id: (r.sentiment, r.sentiment_score) for r in tag_rating_first(df).collect()}
    assert got == {1: ("POSITIVE", 0.85), 2: ("NEGATIVE", 0.85), 3: ("NEGATIVE", 0.7), 4: ("NEUTRAL", 0.5)}


def test_rounding_is_half_even_on_exact_values(spark):
    df = spark.createDataFrame([(1, 0.54), (1, 0.55), (2, 0.57), (2, 0.58), (3, 1.01), (3, 1.02), (4, None)],
                               "g int, v double")
    got = {r.g: r.m for r in df.groupBy("g").agg(rounded_mean(F.col("v")).alias("m")).collect()}
    assert got == {1: 0.54, 2: 0.58, 3: 1.02, 4: None}
    ratios = spark.createDataFrame([(1, 3), (2, 3), (-3, 8), (5, 0)], "n long, d long")
    out = [r.x for r in ratios.select(round_ratio(F.col("n") * 100, F.col("d"), 1).alias("x")).collect()]
    assert out == [33.3, 66.7, -37.5, None]


def test_dates_parse_strictly_and_weeks_start_monday(spark):
    values = ["2026-08-16", "2026-08-17", " 2026-01-19T13:26:18 ", "2026-02-30", "12/31/2025", "unknown",
              "", None, "2026-01-01 10:00"]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    rows = df.select(parse_review_date(F.col("d")).alias("p")).select("p", week_start(F.col("p")).alias("w")).collect()
    assert rows[0].w == dt.date(2026, 8, 10)
    assert rows[1].w == dt.date(2026, 8, 17)
    assert rows[2].p == dt.datetime(2026, 1, 19, 13, 26, 18)
    assert all(r.p is None for r in rows[3:])


LEADER_SCHEMA = ("review_id long, product_name string, category string, brand string, review_text string, "
                 "star_rating double, price double, review_date string, sentiment string")


def test_leaderboard_latest_row_and_shares(spark):
    rows = [
        (1, "A", "c1", "b1", "t", 4.0, 10.0, "2026-01-01", "POSITIVE"),
        (2, "A", "c2", None, "t", 5.0, None, None, None),            # undated: counts as latest
        (3, "B", "c1", "b2", "t", None, 3.333, "2026-01-05", "NEGATIVE"),
        (4, "B", "c3", "b3", "t", None, 4.445, "2026-01-05", "NEGATIVE"),  # same date: higher id wins
    ]
    df = parse_dates(spark.createDataFrame(rows, LEADER_SCHEMA))
    board = {r.product_name: r for r in metrics.product_leaderboard(df).collect()}
    a, b = board["A"], board["B"]
    assert (a.rank, a.category, a.brand, a.latest_price, a.avg_rating, a.positive_pct) == (1, "c2", None, None, 4.5, 50.0)
    assert (b.rank, b.category, b.latest_price, b.avg_rating, b.negative_pct) == (2, "c3", 4.44, None, 100.0)


def test_global_rank_matches_a_single_sort(spark):
    df = spark.range(0, 5000, numPartitions=13).select(
        F.col("id"), ((F.col("id") * 7919) % 1000).alias("v"))
    ranked = global_rank(df, [F.col("v").desc(), F.col("id").asc()]).collect()
    expected = sorted(((r.v, r.id) for r in ranked), key=lambda t: (-t[0], t[1]))
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [(r.v, r.id) for r in by_rank] == expected
    assert [r["rank"] for r in by_rank] == list(range(1, 5001))


def test_bottom_products_keep_their_ranks(spark):
    rows = [(i, f"P{i}", "c", "b", "t", float(i % 5) if i % 4 else None, 1.0, "2026-01-01", "POSITIVE")
            for i in range(1, 13)]
    df = parse_dates(spark.createDataFrame(rows, LEADER_SCHEMA))
    board = sorted(metrics.product_leaderboard(df).collect(), key=lambda r: r["rank"])
    bottom = metrics.bottom_products(df).collect()
    assert [(r["rank"], r.product_name) for r in bottom] == [(r["rank"], r.product_name) for r in board[-5:]]


def test_movers_use_last_two_observed_weeks(spark):
    rows = []
    rid = 0
    for product, weeks in (("A", [("2026-01-05", ["POSITIVE", "NEGATIVE", "NEUTRAL"]),
                                  ("2026-02-09", ["POSITIVE", "POSITIVE", "NEGATIVE"])]),
                           ("B", [("2026-01-05", ["POSITIVE"])])):
        for day, labels in weeks:
            for lab in labels:
                rid += 1
                rows.append((rid, product, "c", "b", "t", 3.0, 1.0, day, lab))
    df = parse_dates(spark.createDataFrame(rows, LEADER_SCHEMA))
    movers = trends.sentiment_movers(df).collect()
    assert [(m.product_name, m.latest_pos_pct, m.prev_pos_pct, m.delta) for m in movers] == [("A", 66.7, 33.3, 33.3)]


def test_insight_names_a_negative_gainer_with_its_sign(spark):
    movers = spark.createDataFrame([(1, "A", -10.0), (2, "B", -20.0)], "rank int, product_name string, delta double")
    row = trends.mover_insights(movers).first()
    assert row.gainer == "A" and row.loser == "B" and row.loser_delta == -20.0
    assert "(-10.0% positive sentiment" in row.insight
    assert "The biggest negative mover is B (-20.0% week-over-week)." in row.insight
    empty = spark.createDataFrame([], "rank int, product_name string, delta double")
    assert trends.mover_insights(empty).count() == 0


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10]], "price double")
    hist = profiles.numeric_histogram(df, "price", 20).collect()
    assert len(hist) == 20 and hist[-1]["count"] == 2 and sum(h["count"] for h in hist) == 12
    assert hist[0].lower == 0.0 and hist[-1].upper == 10.0
    const = spark.createDataFrame([(5.0,), (5.0,)], "price double")
    assert [tuple(r) for r in profiles.numeric_histogram(const, "price").collect()] == [(0, 5.0, 5.0, 2)]
    none = spark.createDataFrame([(None,)], "price double")
    assert profiles.numeric_histogram(none, "price").count() == 0


def test_price_bounds_unrounded_when_equal(spark):
    df = spark.createDataFrame([(3.14159,), (3.14159,)], "price double")
    assert tuple(metrics.price_bounds(df).first()) == (3.14159, 3.14159)
    df2 = spark.createDataFrame([(0.005,), (2.675,), (None,)], "price double")
    assert tuple(metrics.price_bounds(df2).first()) == (0.0, 2.68)


def test_kpis_count_null_labels_in_the_denominator(spark):
    df = spark.createDataFrame([("A", "POSITIVE", 4.0), ("A", None, None)], "product_name string, sentiment string, star_rating double")
    r = metrics.review_kpis(df.withColumn("price", F.lit(None).cast("double"))).first()
    assert (r.reviews, r.products, r.avg_rating, r.avg_price, r.positive_pct, r.negative_pct) == (2, 1, 4.0, None, 50.0, 0.0)


def test_dense_counts_always_three_rows(spark):
    df = spark.createDataFrame([("POSITIVE",), ("other",), (None,)], "sentiment string")
    assert [tuple(r) for r in metrics.sentiment_counts_dense(df).collect()] == [
        ("POSITIVE", 1), ("NEGATIVE", 0), ("NEUTRAL", 0)]
