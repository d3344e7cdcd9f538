"""Continuous ingest: clean, de-duplicate and tag the review feed as it arrives.

The feed is read with Structured Streaming; rows may arrive in any order. Each
micro-batch is handled by a ``foreachBatch`` function that

1. strips and filters the batch like ``clean_reviews``;
2. keeps the first arrival of each ``(product_name, review_text,
   review_date)`` key in the batch (earliest ``ingested_at``, then lowest
   ``review_id``);
3. looks the keys up in the rows of earlier batches. A row whose key is held
   already is dropped, unless it has the earlier ``ingested_at``: then it is
   written with the label it replaces, and readers see it instead of the row
   written before;
4. tags the survivors and writes them, plus the batch's changes to the weekly
   sentiment counts, as partition ``_batch=<id>`` of two tables.

There is no watermark: nothing is dropped for lateness.

Exactly-once: a batch that is replayed after a failure overwrites its own
partitions (dynamic partition overwrite) and only sees keys from *earlier*
batches, so it writes the same rows again instead of adding copies. Progress
lives in the streaming checkpoint, so a restart resumes after the last
committed batch.

Written rows are also partitioned by a bucket of the date text, which is part of
the key. A batch mostly holds reviews of a few days and thus reads a few
buckets of the history, and of those only a SHA-256 digest of the exact key
(length prefixed, nulls marked) and the arrival columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revscope.functions.dates import parse_review_date, week_start
from revscope.operators.cleaning import drop_incomplete, normalize_columns, strip_fields
from revscope.operators.sentiment import tag_sentiment
from revscope.sources.tables import exists

BATCH = "_batch"
BUCKET = "_bucket"
KEY = "_key"
REPLACED = "_replaced"
DATE_BUCKETS = 64


def key_digest(product: Column, text: Column, date: Column) -> Column:
    """SHA-256 of the exact review key; distinct keys give distinct inputs to the hash."""
    def part(c: Column) -> Column:
        return F.when(c.isNull(), F.lit("N")).otherwise(
            F.concat(F.lit("S"), F.length(c).cast("string"), F.lit(":"), c))
    return F.unhex(F.sha2(F.concat(part(product), part(text), part(date)), 256))


def with_key(reviews: DataFrame) -> DataFrame:
    """Add the digest of each review's key and the bucket of its date text."""
    date = F.col("review_date")
    return reviews.withColumns({
        KEY: key_digest(F.col("product_name"), F.col("review_text"), date),
        BUCKET: F.pmod(F.crc32(F.coalesce(date, F.lit(""))), F.lit(DATE_BUCKETS)).cast("int")})


def _arrival() -> Column:
    """Orders the rows of one key: earliest arrival, then lowest id, nulls last."""
    return F.struct(F.col("ingested_at").isNull().alias("a"), F.col("ingested_at").alias("b"),
                    F.col("review_id").isNull().alias("c"), F.col("review_id").alias("d"))


def _written(spark: SparkSession, path: str) -> DataFrame:
    """All rows written to ``path``; its column types are stored beside it, so no row is needed to tell them."""
    return spark.read.schema(spark.read.parquet(f"{path}_columns").schema).parquet(path)


def _write_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    df.limit(0).write.mode("ignore").parquet(f"{path}_columns")
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by)
       .parquet(path))


def _not_held(first: DataFrame, history: DataFrame) -> DataFrame:
    """Rows whose key ``history`` lacks, or holds only from a later arrival."""
    buckets = [r[0] for r in first.select(BUCKET).distinct().collect()]
    held = (history.filter(F.col(BUCKET).isin(buckets)).join(first.select(KEY), KEY, "left_semi")
            .groupBy(KEY).agg(F.min(_arrival()).alias("_held"), F.min_by("sentiment", _arrival()).alias(REPLACED)))
    return (first.join(held, KEY, "left")
            .filter(F.col("_held").isNull() | (_arrival() < F.col("_held"))).drop("_held"))


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str, mark=None) -> None:
    """Process one micro-batch into ``<out_dir>/reviews`` and ``<out_dir>/weekly``.

    ``mark`` may add columns to the rows before they are written.
    """
    spark = batch.sparkSession
    reviews = f"{out_dir}/reviews"
    keyed = with_key(strip_fields(drop_incomplete(normalize_columns(batch))))
    order = Window.partitionBy(KEY).orderBy(_arrival())
    first = keyed.withColumn("_i", F.row_number().over(order)).filter(F.col("_i") == 1).drop("_i").persist()
    try:
        if exists(spark, f"{reviews}_columns") and exists(spark, reviews):
            kept = _not_held(first, _written(spark, reviews).filter(F.col(BATCH) < batch_id))
        else:
            kept = first.withColumn(REPLACED, F.lit(None).cast("string"))
        tagged = tag_sentiment(mark(kept) if mark else kept).withColumn(BATCH, F.lit(batch_id))
        _write_partitions(tagged.hint("rebalance", F.col(BUCKET)), reviews, [BATCH, BUCKET])
        one = lambda label, n: F.struct(F.col(label).alias("sentiment"), F.lit(n).alias("n"))
        weekly = (_written(spark, reviews).filter(F.col(BATCH) == batch_id)
                  .select(parse_review_date(F.col("review_date")).alias("_d"),
                          F.explode(F.array(one("sentiment", 1), one(REPLACED, -1))).alias("_c"))
                  .filter(F.col("_d").isNotNull() & F.col("_c.sentiment").isNotNull())
                  .groupBy(week_start(F.col("_d")).alias("week"), F.col("_c.sentiment").alias("sentiment"))
                  .agg(F.sum("_c.n").alias("count"))
                  .withColumn(BATCH, F.lit(batch_id)))
        _write_partitions(weekly.coalesce(1), f"{out_dir}/weekly", [BATCH])
    finally:
        first.unpersist()


def start_ingest(feed_stream: DataFrame, out_dir: str, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None, mark=None) -> StreamingQuery:
    """Start the ingest stream from a streaming feed DataFrame."""
    writer = (feed_stream.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, out_dir, mark)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def feed_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None,
                glob: str | None = None) -> DataFrame:
    """Read Parquet feed files arriving in ``folder`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def ingested_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """The reviews the stream has kept so far, without bookkeeping columns.

    Rows that a later batch replaced are left out. Replacements are few, so Spark
    can broadcast them and the reviews need no shuffle.
    """
    rows = _written(spark, f"{out_dir}/reviews")
    last = rows.filter(F.col(REPLACED).isNotNull()).groupBy(KEY).agg(F.max(BATCH).alias("_last"))
    return (rows.join(last, KEY, "left").filter(F.col("_last").isNull() | (F.col(BATCH) == F.col("_last")))
            .drop(BATCH, BUCKET, KEY, REPLACED, "_last"))


def weekly_sentiment(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current weekly sentiment counts: the per-batch changes summed."""
    return (_written(spark, f"{out_dir}/weekly")
                 .groupBy("week", "sentiment")
                 .agg(F.sum("count").cast("bigint").alias("count"))
                 .filter(F.col("count") > 0))
