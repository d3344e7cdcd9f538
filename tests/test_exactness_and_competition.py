"""Figures on small made-up rows with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from revscope.functions.numbers import rounded_mean
from revscope.operators.profiles import describe_reviews, numeric_histogram
from revscope.operators.quality import review_quality_flags
from revscope.operators.trends import price_movers, sentiment_movers
from revscope.sources.store import load_review_store
from revscope.streaming import ingest


def test_means_use_every_digit(spark):
    df = spark.createDataFrame([(0.0050000001,), (None,)], "x double")
    assert df.agg(rounded_mean(F.col("x"))).first()[0] == 0.01
    assert spark.createDataFrame([(0.005,), (0.005,)], "x double").agg(rounded_mean(F.col("x"))).first()[0] == 0.0


def test_wide_histogram_keeps_values_in_their_bin(spark):
    df = spark.createDataFrame([(0.0,), (5000.0,), (5000.001,), (100000.01,)], "price double")
    assert [r["count"] for r in numeric_histogram(df, "price").collect()][:2] == [2, 1]


def test_stored_set_in_headed_csv(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as f:
        f.write('product_name,review_text,review_date\n"Lamp","two\nlines",2026-01-05\n')
    row = load_review_store(spark, scratch, "csv").first()
    assert (row.product_name, row.review_text, row.review_date) == ("Lamp", "two\nlines", dt.datetime(2026, 1, 5))


FEED = "review_id long, product_name string, review_text string, star_rating double, review_date string, ingested_at timestamp"


def test_ingest_starts_with_an_all_blank_batch(spark, scratch):
    at = dt.datetime(2026, 1, 5)
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    ingest.ingest_batch(spark.createDataFrame([(1, "Lamp", " ", 5.0, "2026-01-05", at)], FEED), 0, scratch)
    assert ingest.ingested_reviews(spark, scratch).count() == ingest.weekly_sentiment(spark, scratch).count() == 0
    ingest.ingest_batch(spark.createDataFrame([(2, "Lamp", "great", 5.0, "2026-01-05", at)] * 2, FEED), 1, scratch)
    ingest.ingest_batch(spark.createDataFrame([(3, "Lamp", "great", 5.0, "2026-01-05", at)], FEED), 2, scratch)
    assert [r.review_id for r in ingest.ingested_reviews(spark, scratch).collect()] == [2]
    assert [r["count"] for r in ingest.weekly_sentiment(spark, scratch).collect()] == [1]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached


def test_quality_flags(spark):
    at = dt.datetime(2026, 1, 5)
    rows = [(1, "Lamp", "good", 5.0, "2026-01-05", at), (1, "Lamp", "good", 5.0, "2026-01-05", at), (2, " Lamp", "good ", 0.0, "2026-01-05", at),
            (3, None, "x", 3.5, "soon", at), (4, "Lamp", "  ", None, None, at)]
    got = {r.review_id: tuple(r)[1:] for r in review_quality_flags(spark.createDataFrame(rows, FEED)).collect()}
    assert got == {1: (2, False, False, False, False, False, False, True), 2: (1, False, False, True, False, True, True, False),
                   3: (1, True, False, False, True, False, False, False), 4: (1, False, True, True, False, False, False, False)}


REVIEWS = ("review_id long, product_name string, product_type string, category string, brand string, review_text string, "
           "star_rating double, price double, review_date timestamp_ntz, sentiment string")


def review(i, product, kind, text, stars, price, sentiment, day=5):
    return (i, product, kind, "Home", "B", text, stars, price, dt.datetime(2026, 1, day), sentiment)


def test_movers_with_very_many_reviews(spark, monkeypatch):
    from revscope.operators import trends

    n = 320_000_000
    weekly = spark.createDataFrame([("A", dt.date(2026, 1, 5), n // 2, n), ("A", dt.date(2026, 1, 12), n, n)], "product_name string, week date, _pos long, _n long")
    monkeypatch.setattr(trends, "_weekly_counts", lambda df, group: weekly)
    df = spark.createDataFrame([], "product_name string, review_date timestamp_ntz, sentiment string")
    assert [tuple(r) for r in sentiment_movers(df).collect()] == [(1, "A", 100.0, 50.0, 50.0)]


def test_described_columns(spark):
    rows = [(1, "Acme", 1.0, None), (2, "Acme", 2.0, None), (3, "Lumo", 2.0, None), (4, None, 10.0, None), (5, "Bree", None, None)]
    got = {r["column"]: r for r in describe_reviews(spark.createDataFrame(rows, "review_id long, brand string, price double, stars double")).collect()}
    assert list(got) == ["brand", "price", "stars"]
    assert tuple(got["brand"])[1:5] == (4, 3, "Acme", 2)
    assert tuple(got["price"])[1:3] == (4, None)
    assert [got["price"][c] for c in ("mean", "min", "p25", "p50", "p75", "max")] == [3.75, 1.0, 1.75, 2.0, 4.0, 10.0]
    assert (got["stars"]["count"], got["stars"]["p50"]) == (0, None)


def test_price_movers_by_hand(spark):
    """Prices are made up. Weeks start on 5, 12 and 19 January 2026."""
    rows = [("Lamp", 5, 99.0), ("Lamp", 12, 10.0), ("Lamp", 13, 20.0), ("Lamp", 19, 18.0), ("Lamp", 20, 0.0), ("Lamp", 21, None),
            ("Fan", 12, 40.0), ("Fan", 19, 30.0), ("Tiny", 5, 0.00000002), ("Tiny", 19, 0.00000003), ("Once", 5, 7.0), (None, 5, 1.0), (None, 12, 9.0)]
    df = spark.createDataFrame([(p, dt.datetime(2026, 1, day), price) for p, day, price in rows], "product_name string, review_date timestamp_ntz, price double")
    third, second, first = dt.date(2026, 1, 19), dt.date(2026, 1, 12), dt.date(2026, 1, 5)
    assert [tuple(r) for r in price_movers(df).collect()] == [
        (1, "Tiny", third, 0.0, first, 0.0, 50.0), (2, "Fan", third, 30.0, second, 40.0, -25.0), (3, "Lamp", third, 18.0, second, 15.0, 20.0)]
    wide = df.where("product_name = 'Fan'").withColumn("price", F.col("price") * 1e11).withColumn("_", F.explode(F.sequence(F.lit(1), F.lit(2000))))
    assert price_movers(wide).first().change_pct == -25.0
