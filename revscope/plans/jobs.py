"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder of Parquet tables named ``<table>.parquet``:
``review_feed`` (raw incoming reviews), ``tagged_reviews`` (the stored,
tagged review set), ``uploads`` (user-uploaded review files), ``questions``
(free-text questions), ``stop_words`` (search stop words), and ``documents``
and ``benchmark`` for document search.

Jobs that write tables write below the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a folder fixed by the job name and input
folder, so a rerun replaces its own earlier output.

Scope parameters (category, products, price range) are keyword arguments
with the explorer's default scope.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revscope.operators import answers as ans
from revscope.operators import approx, cleaning, competition, filters, metrics, profiles, quality, retrieval, sentiment, sentiment_model, themes, trends
from revscope.plans import pipeline, uploads, views
from revscope.session import job_dir
from revscope.sources import index_store
from revscope.sources.store import parse_dates, read_reviews, save_review_store
from revscope.sources.tables import input_fingerprint, materialize, read_table, write_table
from revscope.streaming.questions import start_answering, streamed_answers

LOG = logging.getLogger("revscope.jobs")

# The stored review set never holds a null review text (it is written by the
# cleaning step, which drops them), so review counts over it need not read
# the text column.
STORE_TEXT_PRESENT = True

# The explorer's default scope.
EXPLORER_CATEGORY = "Kitchen & Dining"
EXPLORER_SENTIMENT = "NEGATIVE"
EXPLORER_PRICE_RANGE = (0.0, 100.0)
FOCUS_CATEGORY = "Audio"
FOCUS_PRODUCT = "Orvella PulseBlend Pro Blender"
FOCUS_PRODUCT_VARIANTS = ("Orvella PulseBlend Pro Blender", "orvella pulseblend pro blender")
COMPARED_PRODUCTS = ("Orvella PulseBlend Pro Blender", "orvella pulseblend pro blender", "Missing Product X1")

TAGGED_COLUMNS = ["review_id", "product_name", "category", "product_type", "brand", "review_text",
                  "star_rating", "price", "review_date", "sentiment", "sentiment_score"]
UPLOAD_COLUMNS = ["upload_id", "line_no", "product_name", "category", "review_text", "star_rating",
                  "price", "review_date", "verified_purchase", "helpful_votes"]


# --------------------------------------------------------------------------- inputs

def tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored reviews as stored (text dates)."""
    return read_table(spark, tables_dir, "tagged_reviews")


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored reviews with parsed dates."""
    return parse_dates(tagged(spark, tables_dir))


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw review feed."""
    return read_table(spark, tables_dir, "review_feed")


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")


def questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "questions")


def upload_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uploaded review files, one ``upload_id`` per file."""
    return read_table(spark, tables_dir, "uploads")


# --------------------------------------------------------------------------- store and sources

def load_review_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored reviews with review dates parsed to date-times."""
    return store(spark, tables_dir)


def save_review_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the loaded store as the active dataset and read it back."""
    target = job_dir(spark, "active_store", tables_dir)
    save_review_store(store(spark, tables_dir), target)
    return read_reviews(spark, target)


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed cleaned and de-duplicated."""
    return cleaning.clean_reviews(feed(spark, tables_dir))


def review_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which dirt each review of the feed carries, and whether cleaning keeps it."""
    return quality.review_quality_flags(feed(spark, tables_dir))


def competitive_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's place among the products of its type."""
    return competition.competitive_position(store(spark, tables_dir), text_present=STORE_TEXT_PRESENT)


def complaint_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms that set each category's negative reviews apart from its positive ones."""
    return competition.complaint_terms(tagged(spark, tables_dir), stop_words(spark, tables_dir))


def normalize_upload_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.normalize_columns(upload_table(spark, tables_dir))


def filter_reviews(spark: SparkSession, tables_dir: str, category: str = EXPLORER_CATEGORY,
                   sentiment_label: str = EXPLORER_SENTIMENT,
                   price_range: tuple[float, float] = EXPLORER_PRICE_RANGE) -> DataFrame:
    return filters.filter_reviews(store(spark, tables_dir), category=category, sentiment=sentiment_label,
                                  min_price=price_range[0], max_price=price_range[1])


# --------------------------------------------------------------------------- tagging

def retag_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-tag the stored reviews by the word-list rule and write the re-tagged store."""
    target = job_dir(spark, "retagged_store", tables_dir)
    return pipeline.retag_store(tagged(spark, tables_dir), target).select(*TAGGED_COLUMNS)


def tag_reviews_rating_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.tag_rating_first(tagged(spark, tables_dir)).select(*TAGGED_COLUMNS)


def saved_sentiment_model(spark: SparkSession, tables_dir: str) -> PipelineModel | None:
    """Learn sentiment from the store's labels, held-out reviews aside, save the model and load it again."""
    model = sentiment_model.fit_sentiment(tagged(spark, tables_dir).filter(~sentiment_model.held_out()))
    if model is None:
        return None
    path = job_dir(spark, "sentiment_model", tables_dir)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def train_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every stored review with a classifier learned from the store; logs and writes its held-out accuracy.

    Without any stored label there is nothing to learn, and every review is NEUTRAL with score 0.5.
    """
    reviews = tagged(spark, tables_dir).select("review_id", sentiment_model.held_out().alias("held_out"), "sentiment", "review_text")
    model = saved_sentiment_model(spark, tables_dir)
    if model is None:
        labelled = reviews.withColumns({"predicted": F.lit("NEUTRAL"), "score": F.lit(0.5)})
    else:
        labelled = sentiment_model.predict_sentiment(model, reviews, F.col("review_text"))
    report = job_dir(spark, "sentiment_model_accuracy", tables_dir)
    write_table(sentiment_model.accuracy(labelled), report)
    found = spark.read.parquet(report).first()
    LOG.info("sentiment model: accuracy %s on %d held-out reviews", found["accuracy"], found["reviews"])
    return labelled.drop("review_text")


def model_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating-first tagging with the learned classifier for three-star and unrated reviews."""
    return sentiment.tag_rating_first(tagged(spark, tables_dir), model=saved_sentiment_model(spark, tables_dir)).select(*TAGGED_COLUMNS)


# --------------------------------------------------------------------------- store builds

def build_review_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, tag and index the feed, writing every stage; logs the raw and clean row counts."""
    out = job_dir(spark, "review_store", tables_dir)
    built = pipeline.build_review_store(feed(spark, tables_dir), stop_words(spark, tables_dir), out)
    LOG.info("review store at %s: %d raw rows, %d clean rows", out, built.raw_rows, built.clean_rows)
    return built.tagged


def merge_feed_into_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "merged_store", tables_dir)
    return pipeline.merge_feed_into_store(tagged(spark, tables_dir), feed(spark, tables_dir),
                                          stop_words(spark, tables_dir), out).select(*TAGGED_COLUMNS)


def update_stored_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring stored reviews up to date with what the feed delivers again under the same id."""
    reviews, stops = tagged(spark, tables_dir), stop_words(spark, tables_dir)
    out = job_dir(spark, "updated_store", tables_dir, input_fingerprint(reviews), input_fingerprint(stops))
    return pipeline.update_store(reviews, feed(spark, tables_dir), stops, out).select(*TAGGED_COLUMNS, "updated")


def channel_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each product is priced, rated and liked in each channel of the feed."""
    return competition.channel_comparison(sentiment.tag_sentiment(cleaning.clean_reviews(feed(spark, tables_dir))))


def review_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort the stored reviews into themes; also writes their centres, heaviest terms and sizes."""
    reviews = tagged(spark, tables_dir)
    found = themes.find_themes(reviews, stop_words(spark, tables_dir))
    out = job_dir(spark, "review_themes", tables_dir)
    views.write_tables({"centres": found.centres, "terms": found.heaviest_terms(), "sizes": found.sizes(reviews)}, out)
    return found.members


def similar_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the products of its type whose reviews say the most similar things."""
    return competition.similar_products(store(spark, tables_dir), stop_words(spark, tables_dir))


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw feed rows each cleaning rule drops or repairs."""
    from revscope.operators.quality import feed_quality_report as report

    return report(feed(spark, tables_dir))


def feed_product_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, tag and rank the raw feed in one job."""
    rows = parse_dates(sentiment.tag_sentiment(cleaning.clean_reviews(feed(spark, tables_dir))))
    return metrics.product_leaderboard(rows, text_present=True)


# --------------------------------------------------------------------------- uploads

def activate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "active_uploads", tables_dir)
    active = uploads.activate_and_write(upload_table(spark, tables_dir), stop_words(spark, tables_dir), out)
    return active.select(*UPLOAD_COLUMNS, "sentiment", "sentiment_score")


def upload_search_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer questions about uploaded files, each from its own file, and write the answers table."""
    stops = stop_words(spark, tables_dir)
    active, index = uploads.load_or_activate(upload_table(spark, tables_dir), stops, job_dir(spark, "active_uploads", tables_dir))
    asked = read_table(spark, tables_dir, "upload_questions")
    target = job_dir(spark, "upload_answers", tables_dir)
    write_table(uploads.answer_upload_questions(asked, active, index, stops), target)
    return spark.read.parquet(target)


def audit_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = upload_table(spark, tables_dir)
    return uploads.audit_uploads(raw, uploads.activate_uploads(raw))


def upload_product_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.upload_product_leaderboard(uploads.activate_uploads(upload_table(spark, tables_dir)))


# --------------------------------------------------------------------------- metrics

def list_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.list_categories(tagged(spark, tables_dir))


def list_products_in_category(spark: SparkSession, tables_dir: str, category: str = FOCUS_CATEGORY) -> DataFrame:
    return metrics.list_products(tagged(spark, tables_dir), category)


def price_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.price_bounds(tagged(spark, tables_dir))


def review_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.review_kpis(tagged(spark, tables_dir))


def category_scope_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.category_scope_kpis(tagged(spark, tables_dir))


def sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.sentiment_distribution(tagged(spark, tables_dir))


def sentiment_counts_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.sentiment_counts_dense(tagged(spark, tables_dir))


def category_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.category_overview(tagged(spark, tables_dir), text_present=STORE_TEXT_PRESENT)


def product_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.product_leaderboard(store(spark, tables_dir), text_present=STORE_TEXT_PRESENT)


def compare_products(spark: SparkSession, tables_dir: str, products=COMPARED_PRODUCTS) -> DataFrame:
    return metrics.compare_products(store(spark, tables_dir), list(products), text_present=STORE_TEXT_PRESENT)


def latest_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.latest_per_product(store(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_products(store(spark, tables_dir), text_present=STORE_TEXT_PRESENT)


def bottom_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.bottom_products(store(spark, tables_dir), text_present=STORE_TEXT_PRESENT)


def most_reviewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.most_reviewed_products(tagged(spark, tables_dir), text_present=STORE_TEXT_PRESENT)


def approx_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_products_per_category(tagged(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_price_quantiles(tagged(spark, tables_dir))


# --------------------------------------------------------------------------- trends

def sentiment_trend(spark: SparkSession, tables_dir: str, products=FOCUS_PRODUCT_VARIANTS) -> DataFrame:
    return trends.sentiment_trend(store(spark, tables_dir), list(products))


def weekly_positive_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.weekly_positive_share(store(spark, tables_dir))


def sentiment_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.sentiment_movers(store(spark, tables_dir))


def category_sentiment_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.category_sentiment_movers(store(spark, tables_dir))


def price_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products whose weekly mean price moved most between their last two priced weeks."""
    return trends.price_movers(store(spark, tables_dir))


def mover_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.mover_insights(trends.sentiment_movers(store(spark, tables_dir)))


def price_trend(spark: SparkSession, tables_dir: str, product: str = FOCUS_PRODUCT) -> DataFrame:
    return trends.price_trend(store(spark, tables_dir), [product])


def numeric_series(spark: SparkSession, tables_dir: str, category: str = FOCUS_CATEGORY) -> DataFrame:
    scoped = filters.scope_categories(store(spark, tables_dir), category)
    return trends.numeric_series(scoped, "star_rating", "product_name")


def top_product_price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.top_product_price_series(store(spark, tables_dir))


# --------------------------------------------------------------------------- profiles

def group_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.group_mean(tagged(spark, tables_dir), "price", "product_name", "mean_price")


def price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.numeric_histogram(tagged(spark, tables_dir), "price", 20)


def group_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.group_value_counts(tagged(spark, tables_dir), "sentiment", "product_name")


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.value_counts(tagged(spark, tables_dir), "brand")


def describe_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.describe_reviews(tagged(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str, column: str | None = None) -> DataFrame:
    """Profile of a column per product; by default those of price, rating and sentiment, stacked."""
    reviews = store(spark, tables_dir)
    return profiles.column_profiles_long(reviews, [column] if column else profiles.default_profile_columns(reviews))


def compare_columns(spark: SparkSession, tables_dir: str, products=FOCUS_PRODUCT_VARIANTS) -> DataFrame:
    return views.compare_columns(store(spark, tables_dir), list(products))


def dashboard_view(spark: SparkSession, tables_dir: str, categories=None) -> DataFrame:
    return views.dashboard_view(store(spark, tables_dir), categories, STORE_TEXT_PRESENT)


def report_tables(spark: SparkSession, tables_dir: str, categories=None) -> DataFrame:
    out = job_dir(spark, "report", tables_dir, repr(categories))
    return views.write_report(store(spark, tables_dir), out, categories, STORE_TEXT_PRESENT)


# --------------------------------------------------------------------------- search

def search_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retrieval.search_corpus(tagged(spark, tables_dir))


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retrieval.term_counts(retrieval.search_corpus(tagged(spark, tables_dir)), stop_words(spark, tables_dir))


def review_index(spark: SparkSession, tables_dir: str) -> retrieval.SearchIndex:
    """The store's search index, fitted in this job (not saved)."""
    return retrieval.fit_review_index(tagged(spark, tables_dir), stop_words(spark, tables_dir))


def stored_review_index(spark: SparkSession, tables_dir: str) -> retrieval.SearchIndex:
    """The store's saved search index; built and saved first when none matches the input."""
    reviews, stops = tagged(spark, tables_dir), stop_words(spark, tables_dir)
    fingerprint = input_fingerprint(reviews) + ":" + input_fingerprint(stops)
    path = job_dir(spark, "review_index", tables_dir)
    return index_store.load_or_build_index(spark, path, lambda: retrieval.fit_review_index(reviews, stops),
                                           fingerprint)


def tfidf_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_index(spark, tables_dir).vocabulary


def build_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_index(spark, tables_dir).postings


def load_or_build_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_store.postings_table(stored_review_index(spark, tables_dir))


def cosine_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question-review cosine scores against the store's saved index."""
    return retrieval.cosine_scores(questions(spark, tables_dir), stored_review_index(spark, tables_dir),
                                   stop_words(spark, tables_dir))


def search_reviews(spark: SparkSession, tables_dir: str, question: str | None = None) -> DataFrame:
    """The top-k reviews of each stored question, or of the one ``question`` given, from the store's saved index."""
    asked = questions(spark, tables_dir) if question is None else spark.createDataFrame([(0, question)], "query_id long, query string")
    return retrieval.search(asked, stored_review_index(spark, tables_dir),
                            stop_words(spark, tables_dir))


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Written first, so that Spark knows how few hits there are and need not shuffle the store to fetch them.
    return ans.join_hits(materialize(search_reviews(spark, tables_dir), "hits"), tagged(spark, tables_dir))


def answer_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ans.answer_tally(_hits(spark, tables_dir))


def answer_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ans.answer_products(_hits(spark, tables_dir))


def answer_top_mention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ans.answer_top_mention(_hits(spark, tables_dir))


def answer_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ans.answer_evidence(_hits(spark, tables_dir))


def answer_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every question from the saved index and write the answers table."""
    reviews, stops = tagged(spark, tables_dir), stop_words(spark, tables_dir)
    index = stored_review_index(spark, tables_dir)
    qs = retrieval.usable_questions(questions(spark, tables_dir))
    hits = materialize(retrieval.search(qs, index, stops), "hits")
    out = ans.answers(qs, ans.join_hits(hits, reviews))
    target = job_dir(spark, "answers", tables_dir)
    write_table(out, target)
    return spark.read.parquet(target)


def search_documents(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Batch search of ``documents`` with ``benchmark`` items as the questions."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    stops = stop_words(spark, tables_dir)
    fingerprint = input_fingerprint(docs) + ":" + input_fingerprint(stops)
    index = index_store.load_or_build_index(
        spark, job_dir(spark, "document_index", tables_dir),
        lambda: retrieval.fit_index(docs, stops, "doc_id", "text"), fingerprint)
    items = read_table(spark, tables_dir, "benchmark")
    hits = retrieval.search(items, index, stops, id_column="item_id", text_column="text", k_column=None,
                            default_k=k)
    return hits.select("item_id", "rank", "doc_id", "relevance")


# --------------------------------------------------------------------------- streams

def stream_ingest(spark: SparkSession, feed_dir: str, glob: str | None = None,
                  files_per_batch: int | None = None) -> str:
    """Run the ingest stream over the feed files in ``feed_dir`` until all have arrived.

    Returns the output folder; progress is checkpointed there, so calling
    again after a stop resumes where the stream left off.
    """
    from revscope.streaming.ingest import feed_stream, start_ingest

    out = job_dir(spark, "stream_ingest", feed_dir, glob or "")
    schema = (spark.read.option("pathGlobFilter", glob).parquet(feed_dir) if glob
              else spark.read.parquet(feed_dir)).schema
    query = start_ingest(feed_stream(spark, feed_dir, schema, files_per_batch, glob), out, f"{out}/_checkpoint")
    query.awaitTermination()
    return out


def stream_ingest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed table through cleaning, de-duplication and tagging."""
    from revscope.streaming.ingest import ingested_reviews

    return ingested_reviews(spark, stream_ingest(spark, tables_dir, glob="review_feed.parquet"))


def stream_weekly_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly sentiment counts kept by the ingest stream."""
    from revscope.streaming.ingest import weekly_sentiment

    return weekly_sentiment(spark, stream_ingest(spark, tables_dir, glob="review_feed.parquet"))


def start_stream_answers(spark: SparkSession, tables_dir: str, questions_dir: str, out: str, glob: str | None = None,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Start answering questions that arrive as Parquet files in ``questions_dir``, into ``<out>/answers``."""
    index = stored_review_index(spark, tables_dir)
    reader = spark.readStream.schema(questions(spark, tables_dir).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return start_answering(reader.parquet(questions_dir), tagged(spark, tables_dir), index,
                           stop_words(spark, tables_dir), f"{out}/answers", f"{out}/_checkpoint")


def stream_answers(spark: SparkSession, tables_dir: str, questions_dir: str, glob: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Answer questions arriving as Parquet files in ``questions_dir`` against the stored index."""
    out = job_dir(spark, "stream_answers", tables_dir, questions_dir, glob or "")
    start_stream_answers(spark, tables_dir, questions_dir, out, glob, files_per_batch).awaitTermination()
    return streamed_answers(spark, f"{out}/answers")


def stream_answer_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer the questions table as a stream against the stored index."""
    return stream_answers(spark, tables_dir, tables_dir, glob="questions.parquet")


def read_review_csv(spark: SparkSession, csv_path: str, schema=None) -> DataFrame:
    """Read a headed review CSV export."""
    from revscope.sources.csv import read_review_csv as _read

    return _read(spark, csv_path, schema)
