"""Uploaded files, learned sentiment, and feeds that arrive out of order, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from revscope.operators.sentiment import tag_rating_first
from revscope.operators.sentiment_model import accuracy, fit_sentiment, predict_sentiment
from revscope.plans import uploads
from revscope.streaming import ingest, merge

UPLOADS = "upload_id long, line_no long, product_name string, category string, review_text string, star_rating double, review_date string"
FEED = ("review_id long, product_name string, review_text string, star_rating double, review_date string, "
        "ingested_at timestamp")


def _uploaded(spark):
    return spark.createDataFrame([
        (1, 1, "Lamp", "Home", "warm light, great", 5.0, None), (1, 2, "Lamp", "Home", "light broken", 1.0, None),
        (1, 3, "Fan", "Home", "quiet", 3.0, None), (2, 1, "Kettle", "Kitchen", "light kettle", 4.0, None)], UPLOADS)


def test_questions_are_answered_from_the_asked_upload_alone(spark, scratch):
    active, index = uploads.load_or_activate(_uploaded(spark), None, scratch)
    asked = spark.createDataFrame([(1, 1, "Light", 5), (2, 2, "quiet", 2), (3, 9, "light", 5), (4, 1, " ", 5), (5, 1, "fan", None)],
                                  "query_id long, upload_id long, query string, top_k int")
    got = {r.query_id: r for r in uploads.answer_upload_questions(asked, active, index, None).collect()}
    assert sorted(got) == [1, 2, 5]
    assert sorted(got[1].sources) == [1, 2]
    assert (got[1].upload_id, got[1].positive, got[1].negative, got[1].lean) == (1, 1, 1, "mixed")
    assert got[2].sources == [1]  # no line matches: the lowest line stands in
    assert got[5].sources == [3] and "for Fan" in got[5].summary


def test_saved_uploads_are_reused_until_a_file_is_lost(spark, scratch):
    path = f"{scratch}/uploads"
    _uploaded(spark).write.parquet(path)
    raw = spark.read.parquet(path)
    files = lambda: sorted(f for _, _, names in os.walk(f"{scratch}/out/index") for f in names if f.startswith("part"))
    first = uploads.load_or_activate(raw, None, f"{scratch}/out")[1].count()
    saved = files()
    uploads.load_or_activate(raw, None, f"{scratch}/out")
    assert files() == saved
    folder, lost = next((d, n) for d, _, names in os.walk(f"{scratch}/out/index") for n in names if n.startswith("part"))
    os.remove(os.path.join(folder, lost))
    spark.catalog.refreshByPath(f"{scratch}/out")
    assert uploads.load_or_activate(raw, None, f"{scratch}/out")[1].count() == first
    assert files() != saved


def _labelled(spark):
    texts = {"POSITIVE": "lovely thing", "NEGATIVE": "awful thing", "NEUTRAL": "plain thing"}
    return spark.createDataFrame([(i, text, label) for i in range(30) for label, text in texts.items()],
                                 "review_id long, review_text string, sentiment string")


def test_sentiment_is_learned_saved_and_loaded(spark, scratch):
    model = fit_sentiment(_labelled(spark))
    model.write().overwrite().save(f"{scratch}/model")
    rows = _labelled(spark).withColumn("held_out", F.lit(True))
    before, after = (predict_sentiment(m, rows, F.col("review_text")) for m in (model, PipelineModel.load(f"{scratch}/model")))
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))
    assert tuple(accuracy(after).first()) == (90, 1.0)
    assert fit_sentiment(_labelled(spark).withColumn("sentiment", F.lit(None).cast("string"))) is None


def test_model_labels_only_ambiguous_reviews_and_word_lists_the_rest(spark):
    rows = spark.createDataFrame([(1, "awful", 3.0), (2, "lovely", None), (3, "awful", 5.0), (4, None, None), (5, "?", 3.0),
                                  (6, "lovely " + "x" * 600 + " awful awful", 3.0)],
                                 "review_id long, review_text string, star_rating double")
    got = {r.review_id: r for r in tag_rating_first(rows, model=fit_sentiment(_labelled(spark))).collect()}
    assert {i: r.sentiment for i, r in got.items()} == {1: "NEGATIVE", 2: "POSITIVE", 3: "POSITIVE", 4: "NEUTRAL", 5: "NEUTRAL", 6: "POSITIVE"}
    assert (got[3].sentiment_score, got[4].sentiment_score) == (0.85, 0.5)
    words = {r.review_id: r.sentiment for r in tag_rating_first(rows).collect()}
    assert words[1] == words[2] == "NEUTRAL"


def _arrived(spark, *rows):
    return spark.createDataFrame([(i, name, text, stars, "2026-01-05", dt.datetime(2026, 1, day)) for i, name, text, stars, day in rows], FEED)


def test_an_earlier_copy_that_arrives_later_replaces_the_first(spark, scratch):
    ingest.ingest_batch(_arrived(spark, (1, "Lamp", "plain", 5.0, 9), (2, "Fan", "plain", 5.0, 9)), 0, scratch)
    second = _arrived(spark, (3, "Lamp", "plain", 1.0, 7), (4, "Fan", "plain", 1.0, 10))
    for _ in range(2):  # a replayed batch changes nothing
        ingest.ingest_batch(second, 1, scratch)
    ingest.ingest_batch(_arrived(spark, (5, "Lamp", "plain", 3.0, 6), (6, "Lamp", "plain", 3.0, 8)), 2, scratch)
    assert sorted(r.review_id for r in ingest.ingested_reviews(spark, scratch).collect()) == [2, 5]
    assert {r.sentiment: r["count"] for r in ingest.weekly_sentiment(spark, scratch).collect()} == {"POSITIVE": 1, "NEUTRAL": 1}


def test_feed_is_merged_without_what_the_store_holds(spark, scratch):
    store = spark.createDataFrame([(1, "Lamp", "plain", 5.0, "2026-01-05", "NEGATIVE", 0.7)],
                                  "review_id long, product_name string, review_text string, star_rating double, review_date string, "
                                  "sentiment string, sentiment_score double")
    rows = _arrived(spark, (1, "Lamp", "changed", 5.0, 6), (2, "Lamp", " plain ", 5.0, 6), (3, "Fan", "good", 4.0, 8), (4, "Fan", "good", 4.0, 7),
                    (7, "Lamp", "changed", 5.0, 8))
    for i in (1, 3, 2, 7, 4):
        rows.where(F.col("review_id") == i).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    for _ in range(2):  # the second start finds nothing new
        merge.start_merge(ingest.feed_stream(spark, f"{scratch}/feed", rows.schema, 1), store, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    got = {r.review_id: r.sentiment for r in merge.merged_reviews(spark, f"{scratch}/out").collect()}
    assert got == {1: "NEGATIVE", 4: "POSITIVE"}


def test_one_large_upload_is_written_by_several_tasks(spark, scratch):
    """Reviews are made up; upload 1 holds nearly all of them."""
    raw = spark.range(20_000).selectExpr(
        "if(id < 19990, 1L, id) AS upload_id", "id AS line_no", "concat('product ', id % 50) AS product_name",
        "concat('review ', sha2(string(id), 512)) AS review_text", "5.0D AS star_rating", "'2026-01-05' AS review_date").repartition(8)
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        active = uploads.activate_and_write(raw, None, scratch)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    files = {i: len(glob.glob(f"{scratch}/active/upload_id={i}/part*")) for i in (1, 19995)}
    assert active.count() == 20_000 and files[1] > 1 and files[19995] == 1
