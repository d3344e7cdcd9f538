"""Uploaded review files: audit, activation and per-file leaderboards.

Each ``upload_id`` is one uploaded file and is handled on its own: duplicate
lines are removed within a file only (the lowest line number survives), and
the search vocabulary, idf and leaderboard ranks are computed per file. All
files are processed by one distributed job keyed by ``upload_id``; no file is
pulled to the driver.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revscope.operators.cleaning import clean_reviews, missing_columns, normalize_columns
from revscope.operators.metrics import LEADERBOARD_COLUMNS, leaderboard_order, leaderboard_stats
from revscope.operators.answers import answers
from revscope.operators.retrieval import (
    DEFAULT_K,
    MAX_TERMS,
    best_hits,
    normalise_weights,
    search_corpus,
    term_counts,
    usable_questions,
    with_lowest_ids,
)
from revscope.operators.reports import most_reviewed, report_tables, review_facts
from revscope.operators.sentiment import tag_sentiment
from revscope.plans.views import stack, write_tables
from revscope.sources.store import parse_dates
from revscope.sources.tables import input_fingerprint, materialize, write_table

UPLOAD_KEY = "upload_id"
LINE_KEY = "line_no"


def activate_uploads(uploads: DataFrame) -> DataFrame:
    """Normalise headers, clean within each upload, and tag the surviving lines."""
    norm = normalize_columns(uploads)
    cleaned = clean_reviews(norm, order=[F.col(LINE_KEY).asc()], within=[UPLOAD_KEY])
    return tag_sentiment(cleaned)


def audit_uploads(uploads: DataFrame, active: DataFrame) -> DataFrame:
    """Per upload: missing expected columns, rows before cleaning, rows kept."""
    missing = missing_columns(uploads)
    raw = uploads.groupBy(UPLOAD_KEY).agg(F.count(F.lit(1)).alias("raw_rows"))
    kept = active.groupBy(UPLOAD_KEY).agg(F.count(F.lit(1)).alias("clean_rows"))
    return (raw.join(kept, UPLOAD_KEY, "left")
               .select(UPLOAD_KEY,
                       F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
                       "raw_rows",
                       F.coalesce(F.col("clean_rows"), F.lit(0)).cast("bigint").alias("clean_rows")))


def upload_product_leaderboard(active: DataFrame) -> DataFrame:
    """Leaderboard of each upload: latest row by date (ties to the highest line), ranked per upload.

    The rank window is partitioned by upload, whose size is bounded by one file.
    """
    rows = parse_dates(active)
    # Activated lines always have text (cleaning drops the rest): counting
    # rows avoids reading the text column.
    stats = leaderboard_stats(rows, group=[UPLOAD_KEY], tie=LINE_KEY, text_present=True)
    w = Window.partitionBy(UPLOAD_KEY).orderBy(*leaderboard_order(stats))
    ranked = stats.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select(UPLOAD_KEY, *[c for c in LEADERBOARD_COLUMNS if c in ranked.columns])


def upload_index(active: DataFrame, stop_words: DataFrame | None, max_terms: int = MAX_TERMS) -> DataFrame:
    """Per-upload search index rows ``(upload_id, line_no, term, tf, idf, weight)``.

    Vocabulary, document counts and idf are computed within each upload.
    Uploads whose text column did not survive get no rows.
    """
    if "review_text" not in active.columns:
        return active.sparkSession.createDataFrame(
            [], "upload_id bigint, line_no bigint, term string, tf bigint, idf double, weight double")
    docs = search_corpus(active.withColumn("_doc", F.struct(UPLOAD_KEY, LINE_KEY)), "_doc")
    counts = term_counts(docs, stop_words, "_doc").withColumn(UPLOAD_KEY, F.col(f"_doc.{UPLOAD_KEY}"))
    n_docs = active.groupBy(UPLOAD_KEY).agg(F.count(F.lit(1)).alias("_n"))
    stats = counts.groupBy(UPLOAD_KEY, "term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("doc_freq"))
    w = Window.partitionBy(UPLOAD_KEY).orderBy(F.desc("total"), F.asc("term"))
    vocab = (stats.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= max_terms)
                  .join(n_docs, UPLOAD_KEY)
                  .select(UPLOAD_KEY, "term",
                          (F.log((F.lit(1.0) + F.col("_n")) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0))
                          .alias("idf")))
    joined = counts.join(vocab, [UPLOAD_KEY, "term"])
    return (normalise_weights(joined, "_doc")
            .select(UPLOAD_KEY, F.col(f"_doc.{LINE_KEY}").alias(LINE_KEY), "term", "tf", "idf", "weight"))


def activate_and_write(uploads: DataFrame, stop_words: DataFrame | None, out_dir: str) -> DataFrame:
    """Activate every upload and write its review set, audit and index below ``out_dir``.

    The active sets are written partitioned by ``upload_id`` (one folder per
    uploaded file); small uploads share a task and a large one is split over
    several. The written table is read back for the audit and index. A
    one-row ``meta`` table, written last, says what they were built from.
    """
    spark = uploads.sparkSession
    built_from = _built_from(uploads, stop_words)
    _write_meta(spark, out_dir, "")
    write_table(activate_uploads(uploads).hint("rebalance", F.col(UPLOAD_KEY)), f"{out_dir}/active", partition_by=[UPLOAD_KEY])
    active = _by_upload(spark, f"{out_dir}/active")
    write_table(audit_uploads(uploads, active), f"{out_dir}/audit")
    write_table(upload_index(active, stop_words).hint("rebalance", F.col(UPLOAD_KEY)), f"{out_dir}/index", partition_by=[UPLOAD_KEY])
    _write_meta(spark, out_dir, f"{built_from}:{_stored_files(spark, out_dir)}")
    return active


def _by_upload(spark: SparkSession, path: str) -> DataFrame:
    # Folder names lose their type: small ids would read back as int.
    return spark.read.parquet(path).withColumn(UPLOAD_KEY, F.col(UPLOAD_KEY).cast("bigint"))


def _built_from(uploads: DataFrame, stop_words: DataFrame | None) -> str:
    return ":".join(input_fingerprint(df) for df in (uploads, stop_words) if df is not None)


def _stored_files(spark: SparkSession, out_dir: str) -> str:
    return ":".join(input_fingerprint(spark.read.parquet(f"{out_dir}/{name}")) for name in ("active", "index"))


def _write_meta(spark: SparkSession, out_dir: str, state: str) -> None:
    write_table(spark.createDataFrame([(state,)], "state string").coalesce(1), f"{out_dir}/meta")


def load_or_activate(uploads: DataFrame, stop_words: DataFrame | None, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The active review sets and their indexes saved at ``out_dir``.

    They are built and saved first when missing, incomplete or made from other files.
    """
    spark = uploads.sparkSession
    try:
        state = spark.read.parquet(f"{out_dir}/meta").first()["state"]
        current = state == f"{_built_from(uploads, stop_words)}:{_stored_files(spark, out_dir)}"
    except AnalysisException:
        current = False
    if not current:
        activate_and_write(uploads, stop_words, out_dir)
    return _by_upload(spark, f"{out_dir}/active"), _by_upload(spark, f"{out_dir}/index")


def search_uploads(questions: DataFrame, active: DataFrame, index: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    """``(query_id, rank, line_no, relevance)``: each question's best lines of the one upload it asks.

    ``questions`` has ``query_id``, ``upload_id``, ``query`` and ``top_k``. Terms
    are weighted by the asked upload's own index. Questions without text, or
    about an upload without active lines, give no rows.
    """
    asked = usable_questions(questions)
    wanted = asked.select("query_id", UPLOAD_KEY, F.coalesce(F.col("top_k").cast("int"), F.lit(DEFAULT_K)).alias("_k"))
    max_k = wanted.agg(F.max("_k")).first()[0] or DEFAULT_K
    terms = term_counts(asked, stop_words, "query_id", "query").join(wanted.select("query_id", UPLOAD_KEY), "query_id")
    idf = index.join(terms.select(UPLOAD_KEY, "term"), [UPLOAD_KEY, "term"], "left_semi").groupBy(UPLOAD_KEY, "term").agg(F.first("idf").alias("idf"))
    # Written once, so that Spark knows its size when it picks the join.
    vectors = materialize(normalise_weights(terms.join(idf, [UPLOAD_KEY, "term"]), "query_id")
                          .select("query_id", UPLOAD_KEY, "term", F.col("weight").alias("qweight")), "vectors")
    scores = (index.select(UPLOAD_KEY, LINE_KEY, "term", "weight").join(vectors, [UPLOAD_KEY, "term"])
              .groupBy("query_id", LINE_KEY).agg(F.sum(F.col("qweight") * F.col("weight")).alias("score")))
    by_line = Window.partitionBy(UPLOAD_KEY).orderBy(LINE_KEY)
    lowest = active.select(UPLOAD_KEY, LINE_KEY).withColumn("rank", F.row_number().over(by_line)).filter(F.col("rank") <= max_k)
    fallback = wanted.join(lowest, UPLOAD_KEY).filter(F.col("rank") <= F.col("_k")).select("query_id", LINE_KEY, "rank")
    return with_lowest_ids(best_hits(scores, "query_id", LINE_KEY, max_k), fallback, wanted.drop(UPLOAD_KEY), "query_id", LINE_KEY)


def answer_upload_questions(questions: DataFrame, active: DataFrame, index: DataFrame,
                            stop_words: DataFrame | None) -> DataFrame:
    """One answer per question from the lines of the upload it asks; ``sources`` are line numbers."""
    hits = materialize(search_uploads(questions, active, index, stop_words)
                       .join(questions.select("query_id", UPLOAD_KEY), "query_id"), "hits")
    named = [c for c in ("product_name", "sentiment", "star_rating") if c in active.columns]
    text = [F.col("review_text").alias("_text")] if "review_text" in active.columns else []
    cited = hits.join(active.select(UPLOAD_KEY, LINE_KEY, *named, *text), [UPLOAD_KEY, LINE_KEY])
    asked = hits.select("query_id", UPLOAD_KEY).distinct()
    found = answers(asked, cited.withColumnRenamed(LINE_KEY, "review_id"))
    return asked.join(found, "query_id").select("query_id", UPLOAD_KEY, *found.columns[1:])


# Report tables, the section each fills and the column that names its items.
REPORT_SECTIONS = {"kpis": ("kpi", None), "sentiment_counts": ("sentiment", "sentiment"), "category_overview": ("category", "category"),
                   "top_products": ("top", "product_name"), "bottom_products": ("bottom", "product_name"), "sentiment_movers": ("mover", "product_name")}


def report_uploads(cleaned: DataFrame, out_dir: str) -> DataFrame:
    """The analysis report of every upload, from cleaned lines with whatever columns there are.

    Lines with a text are labelled first. Returns ``(upload_id, section, item, metric,
    value)``; figures that need a missing column have no row. Also writes, below ``out_dir``,
    the report's tables, the insight sentences (``mover_insights``) and the price
    points of each upload's most-reviewed products (``price_points``).
    """
    lines = parse_dates(tag_sentiment(cleaned) if "review_text" in cleaned.columns else cleaned)
    facts = materialize(review_facts(lines, [UPLOAD_KEY], text_present=True), "upload_facts")
    tables = report_tables(facts, [UPLOAD_KEY])
    if all(c in lines.columns for c in ("product_name", "price", "review_date")):
        tables["price_points"] = (lines.join(most_reviewed(facts, [UPLOAD_KEY]), [UPLOAD_KEY, "product_name"], "left_semi")
                                  .filter("review_date IS NOT NULL AND price IS NOT NULL")
                                  .select(UPLOAD_KEY, LINE_KEY, "product_name", "review_date", "price"))
    written = write_tables(tables, out_dir)
    parts = []
    for name, (section, item) in REPORT_SECTIONS.items():
        if name in written:
            metrics = [c for c in written[name].columns if c not in (UPLOAD_KEY, item)]
            values = F.array(*(F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in metrics))
            parts.append(written[name].select(UPLOAD_KEY, F.lit(section).alias("section"), (F.col(item) if item else F.lit("")).alias("item"),
                                              F.inline(values)))
    return stack(parts)
