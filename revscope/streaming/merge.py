"""Merge the review feed into the stored review set as it arrives.

The store is copied once, with the key digest and date bucket that the ingest
stream uses. Each micro-batch then goes through the ingest stream's cleaning
and de-duplication, and each surviving row is marked when the store holds its
``review_id`` or its ``(product_name, review_text, review_date)``. Marked rows are
kept as the first arrival of their key, so that a later copy cannot slip in,
but are not part of the merged set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revscope.sources.tables import exists, write_table
from revscope.streaming.ingest import BUCKET, KEY, ingested_reviews, start_ingest, with_key

STORED = "_stored"


def _copy_store(store: DataFrame, out_dir: str) -> None:
    """Copy the store unless an earlier start finished doing so; a half-written copy is replaced."""
    if exists(store.sparkSession, f"{out_dir}/store_copied"):
        return
    write_table(with_key(store).hint("rebalance", F.col(BUCKET)), f"{out_dir}/store", partition_by=[BUCKET])
    write_table(store.sparkSession.range(1).coalesce(1), f"{out_dir}/store_copied")


def _mark_stored(rows: DataFrame, out_dir: str) -> DataFrame:
    store = rows.sparkSession.read.parquet(f"{out_dir}/store")
    buckets = [r[0] for r in rows.select(BUCKET).distinct().collect()]
    ids = (store.select("review_id").join(rows.select("review_id"), "review_id", "left_semi").distinct()
           .withColumn("_by_id", F.lit(True)))
    keys = (store.filter(F.col(BUCKET).isin(buckets)).select(KEY).join(rows.select(KEY), KEY, "left_semi").distinct()
            .withColumn("_by_key", F.lit(True)))
    return (rows.join(ids, "review_id", "left").join(keys, KEY, "left")
            .withColumn(STORED, F.coalesce("_by_id", "_by_key", F.lit(False))).drop("_by_id", "_by_key"))


def start_merge(feed_stream: DataFrame, store: DataFrame, out_dir: str, checkpoint: str,
                available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start merging a streaming feed into ``store``; the merged set is kept below ``out_dir``."""
    _copy_store(store, out_dir)
    return start_ingest(feed_stream, out_dir, checkpoint, available_now, processing_time,
                        mark=lambda rows: _mark_stored(rows, out_dir))


def merged_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored reviews, unchanged, and the new ones merged so far."""
    store = spark.read.parquet(f"{out_dir}/store").drop(KEY, BUCKET)
    new = ingested_reviews(spark, out_dir).filter(~F.col(STORED))
    return store.unionByName(new.select(*store.columns))
