"""Sinks, stored indexes, uploads and streams: round trips, overwrites and restarts."""

from __future__ import annotations

import datetime as dt
import os

from revscope.operators import cleaning
from revscope.operators.sentiment import tag_sentiment
from revscope.plans import uploads
from revscope.sources.store import load_review_store, save_review_store
from revscope.streaming import ingest

FEED_SCHEMA = ("review_id long, product_name string, category string, product_type string, brand string, "
               "review_text string, star_rating double, price double, review_date string, source string, "
               "ingested_at timestamp")
T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def _feed_rows():
    # Invented reviews; some are deliberately padded, blank or repeated for the test.
    return [
        (1, " Alpha Kettle ", "Kitchen", "kettle", "Acme", "Great value, \"really\" good\nsecond line", 5.0, 20.0,
         "2026-02-01", "web", T0),
        (2, "Alpha Kettle", "Kitchen", "kettle", "Acme", "Great value, \"really\" good\nsecond line", 1.0, 21.0,
         "2026-02-01", "app", T0 + dt.timedelta(hours=30)),
        (3, "Beta Lamp", None, "lamp", "Lumo", "  ", 3.0, 10.0, "2026-02-02", "web", T0 + dt.timedelta(hours=1)),
        (4, "Beta Lamp", "Home", "lamp", "Lumo", "broken on arrival, poor", None, None, "unknown", "email",
         T0 + dt.timedelta(hours=2)),
        (5, "Beta Lamp", "Home", "lamp", "Lumo", "Café crème, naïve 東京 😀", 4.0, 0.0, None, "web",
         T0 + dt.timedelta(hours=50)),
        (6, "Beta Lamp", "Home", "lamp", "Lumo", "Café crème, naïve 東京 😀", 2.0, 3.0, None, "web",
         T0 + dt.timedelta(hours=3)),
        (7, "Gamma Fan", "Home", "fan", "", "", 4.0, 5.0, "", "app", T0 + dt.timedelta(hours=4)),
    ]


def test_store_save_is_lossless_and_overwrites(spark, scratch):
    feed = spark.createDataFrame(_feed_rows(), FEED_SCHEMA)
    target = os.path.join(scratch, "store")
    save_review_store(feed, target)
    save_review_store(feed, target)
    back = load_review_store(spark, target)
    assert back.count() == feed.count()
    assert dict(back.dtypes)["review_date"] == "timestamp_ntz"
    assert sorted(r.review_text or "" for r in back.collect()) == sorted(r.review_text or "" for r in feed.collect())


def test_uploads_are_cleaned_within_each_file(spark):
    rows = [(1, 1, "P", "c", "same", 4.0), (1, 2, "P ", "c", "same", 2.0), (2, 1, "P", "c", "same", 1.0),
            (2, 2, None, "c", "x", 1.0)]
    up = spark.createDataFrame(rows, "upload_id long, line_no long, `Product_Name ` string, category string, "
                                     "review_text string, star_rating double")
    active = uploads.activate_uploads(up)
    assert sorted((r.upload_id, r.line_no) for r in active.collect()) == [(1, 1), (2, 1)]
    audit = {r.upload_id: r for r in uploads.audit_uploads(up, active).collect()}
    assert audit[1].missing_columns == ["brand", "price", "review_date"]
    assert (audit[1].raw_rows, audit[1].clean_rows, audit[2].raw_rows, audit[2].clean_rows) == (2, 1, 2, 1)


def test_stream_ingest_matches_batch_and_survives_restart(spark, scratch):
    feed = spark.createDataFrame(_feed_rows(), FEED_SCHEMA)
    arrivals = os.path.join(scratch, "arrivals")
    ordered = sorted(_feed_rows(), key=lambda r: r[-1])
    for i in range(0, len(ordered), 2):
        spark.createDataFrame(ordered[i:i + 2], FEED_SCHEMA).coalesce(1).write.parquet(
            os.path.join(arrivals, f"part{i:03d}"))
        for root, _dirs, files in os.walk(os.path.join(arrivals, f"part{i:03d}")):
            for f in files:
                if f.endswith(".parquet"):
                    os.rename(os.path.join(root, f), os.path.join(arrivals, f"arrival-{i:03d}.parquet"))
    out = os.path.join(scratch, "stream_out")
    for _ in range(2):  # the second start resumes from the checkpoint and adds nothing
        stream = ingest.feed_stream(spark, arrivals, feed.schema, files_per_batch=1, glob="arrival-*.parquet")
        ingest.start_ingest(stream, out, os.path.join(out, "_checkpoint")).awaitTermination()
    got = ingest.ingested_reviews(spark, out)
    batch = tag_sentiment(cleaning.clean_reviews(feed))
    assert sorted(map(tuple, got.select(*batch.columns).collect())) == sorted(map(tuple, batch.collect()))
    weekly = {(r.week, r.sentiment): r["count"] for r in ingest.weekly_sentiment(spark, out).collect()}
    assert sum(weekly.values()) == 1  # only review 1 has a parseable date among the survivors


def test_sample_becomes_the_active_store_and_stays_unchanged(spark, scratch):
    from revscope.sources.store import activate_sample

    sample = os.path.join(scratch, "sample")
    spark.createDataFrame(_feed_rows(), FEED_SCHEMA).write.parquet(sample)
    active = activate_sample(spark, sample, os.path.join(scratch, "active"))
    assert active.count() == 7 and dict(active.dtypes)["review_date"] == "timestamp_ntz"
    assert dict(spark.read.parquet(sample).dtypes)["review_date"] == "string"


def test_column_choice_keeps_the_key_and_rejects_nothing_chosen(spark):
    import pytest

    from revscope.operators.filters import select_columns

    df = spark.createDataFrame(_feed_rows(), FEED_SCHEMA)
    assert select_columns(df, ["price", "nope", "review_id"]).columns == ["review_id", "price"]
    with pytest.raises(ValueError):
        select_columns(df, ["nope"])
