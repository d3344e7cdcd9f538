"""Safe saves, updates from the feed, the index that follows them, date formats and channels."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from revscope.operators.cleaning import recognise_dates
from revscope.sources.store import load_review_store, save_review_store

STORE = ("review_id long, product_name string, category string, product_type string, brand string, review_text string, star_rating double, "
         "price double, review_date string, sentiment string, sentiment_score double")
FEED = "review_id long, category string, product_type string, brand string, star_rating double, price double"
# Invented reviews of invented products.
ROWS = [(1, "Lamp", "Home", "lamp", "Lumo", "arrived today", 5.0, 10.0, "2026-01-01", "POSITIVE", 0.9),
        (2, "Lamp", None, "lamp", "Lumo", "warm light", 3.0, None, None, None, None),
        (3, "Cup", "Kitchen", "cup", "Cera", "holds tea", 4.0, 3.0, "2026-01-03", "POSITIVE", 0.8),
        (4, "Cup", "Kitchen", "cup", "Cera", "holds coffee", None, 3.0, "2026-01-04", "NEUTRAL", 0.5)]


def test_failed_save_keeps_the_stored_set(spark, scratch):
    store, path = spark.createDataFrame(ROWS, STORE), f"{scratch}/store"
    save_review_store(store, path)
    with pytest.raises(Exception, match="broken row"):
        save_review_store(store.withColumn("brand", F.when(F.col("review_id") == 4, F.raise_error(F.lit("broken row"))).otherwise("x")), path)
    assert sorted(r.brand for r in load_review_store(spark, path).collect()) == ["Cera", "Cera", "Lumo", "Lumo"]
    save_review_store(load_review_store(spark, path).where("review_id > 2"), path)
    assert load_review_store(spark, path).count() == 2


def test_dates_by_file(spark):
    lines = [(1, "31/01/2026"), (1, "05/02/2026 10:11:12"), (1, "2026/03/04"), (1, "01.02.2026"), (2, "05/02/2026"), (2, " 12/31/2025\n"), (2, "31.04.2026"),
             (3, "05/02/2026"), (3, "13/02/2026"), (3, "02/13/2026"), (4, None), (4, "2026-02-30"), (4, "2026-02-03T04:05:06"), (None, "13/01/2026")]
    df = spark.createDataFrame(lines, "upload_id long, review_date string")
    got = {(r.upload_id, r.raw_date): (r.review_date, r.day_first) for r in recognise_dates(df, "upload_id").collect()}
    day = lambda *d: dt.datetime(*d)
    assert got == {
        (1, "31/01/2026"): (day(2026, 1, 31), True), (1, "05/02/2026 10:11:12"): (day(2026, 2, 5, 10, 11, 12), True),
        (1, "2026/03/04"): (day(2026, 3, 4), True), (1, "01.02.2026"): (day(2026, 2, 1), True), (2, "05/02/2026"): (day(2026, 5, 2), False),
        (2, " 12/31/2025\n"): (day(2025, 12, 31), False), (2, "31.04.2026"): (None, False), (3, "05/02/2026"): (day(2026, 5, 2), False),
        (3, "13/02/2026"): (None, False), (3, "02/13/2026"): (day(2026, 2, 13), False), (4, None): (None, False), (4, "2026-02-30"): (None, False),
        (4, "2026-02-03T04:05:06"): (day(2026, 2, 3, 4, 5, 6), False), (None, "13/01/2026"): (day(2026, 1, 13), True)}
    alone = recognise_dates(df.where("upload_id = 1").drop("upload_id"))
    assert {r.day_first for r in alone.collect()} == {True}
