"""Feed quality: how many raw rows each cleaning rule drops or repairs.

One aggregate over the feed plus one over its duplicate groups; every check
is a conditional count, so the whole report is two partial + final
aggregates regardless of table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.dates import parse_review_date
from revscope.functions.text import strip_ws
from revscope.operators.cleaning import clean_reviews

ISO_WITH_TIME = r"^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\s*$"


def feed_quality_report(feed: DataFrame, late_after_hours: int = 36) -> DataFrame:
    """``(check, rows)`` for each cleaning rule and each kind of dirt found in the feed."""
    name, text = F.col("product_name"), F.col("review_text")
    stripped_text = strip_ws(text)
    parsed = parse_review_date(F.col("review_date"))
    rating = F.col("star_rating")
    # Late: arrived more than ``late_after_hours`` after the review day ended
    # (UTC), compared in epoch microseconds so no session time zone applies.
    day_end_us = (F.unix_date(F.to_date(parsed)) + 1).cast("bigint") * 86_400_000_000
    late = F.unix_micros(F.col("ingested_at")) > day_end_us + int(late_after_hours) * 3_600_000_000
    checks = {
        "rows": F.lit(True),
        "null_product": name.isNull(),
        "null_text": text.isNull(),
        "blank_text": text.isNotNull() & (stripped_text == ""),
        "padded_product": name.isNotNull() & (strip_ws(name) != name),
        "padded_text": text.isNotNull() & (stripped_text != text) & (stripped_text != ""),
        "missing_date": F.col("review_date").isNull() | (strip_ws(F.col("review_date")) == ""),
        "unparseable_date": F.col("review_date").isNotNull() & (strip_ws(F.col("review_date")) != "")
        & parsed.isNull(),
        "date_with_time": F.col("review_date").rlike(ISO_WITH_TIME) & parsed.isNotNull(),
        "null_rating": rating.isNull(),
        "fractional_rating": rating.isNotNull() & (rating != F.floor(rating)),
        "rating_out_of_range": rating.isNotNull() & ((rating < 1) | (rating > 5)),
        "null_or_zero_price": F.col("price").isNull() | (F.col("price") == 0),
        "late_arrival": parsed.isNotNull() & late,
    }
    row_counts = feed.agg(*[F.count_if(c).alias(k) for k, c in checks.items()])
    clean = clean_reviews(feed)
    cleaned = feed.sparkSession.range(1).select(
        clean.select(F.count(F.lit(1))).scalar().alias("kept_after_cleaning"),
        feed.select("review_id").distinct().select(F.count(F.lit(1))).scalar().alias("distinct_review_ids"))
    long = row_counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(k).alias("check"), F.col(k).cast("bigint").alias("rows"))
        for i, k in enumerate(checks)])).alias("s")).select("s.*")
    extra = cleaned.select(F.explode(F.array(
        F.struct(F.lit(len(checks)).alias("_i"), F.lit("distinct_review_ids").alias("check"),
                 F.col("distinct_review_ids").cast("bigint").alias("rows")),
        F.struct(F.lit(len(checks) + 1).alias("_i"), F.lit("kept_after_cleaning").alias("check"),
                 F.col("kept_after_cleaning").cast("bigint").alias("rows")))).alias("s")).select("s.*")
    return long.unionByName(extra).orderBy("_i").drop("_i")


def review_quality_flags(feed: DataFrame) -> DataFrame:
    """One row per review id: which dirt the review carries and whether cleaning keeps it.

    Feed rows that share an id are copies. All flags are true or false.
    """
    name, text, date, rating = (F.col(f"_r.{c}") for c in ("product_name", "review_text", "review_date", "star_rating"))
    reviews = feed.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(F.struct("product_name", "review_text", "review_date", "star_rating")).alias("_r"))
    kept = clean_reviews(feed).select("review_id", F.lit(True).alias("_kept"))
    flagged = reviews.join(kept, "review_id", "left").select(
        "review_id", "copies",
        (name.isNull() | text.isNull()).alias("missing_value"),
        F.coalesce(strip_ws(text) == "", F.lit(False)).alias("blank_text"),
        (F.coalesce(strip_ws(name) != name, F.lit(False)) | F.coalesce(strip_ws(text) != text, F.lit(False))).alias("padded"),
        (date.isNotNull() & parse_review_date(date).isNull()).alias("junk_date"),
        F.coalesce(~rating.between(1, 5), F.lit(False)).alias("odd_rating"),
        F.coalesce("_kept", F.lit(False)).alias("kept"))
    duplicate = ~(F.col("missing_value") | F.col("blank_text") | F.col("kept"))
    return flagged.select("review_id", "copies", "missing_value", "blank_text", "padded", "junk_date", "odd_rating",
                          duplicate.alias("duplicate"), "kept")
