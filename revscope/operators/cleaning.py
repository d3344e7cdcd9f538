"""Review cleaning: header normalisation, audit, stripping and de-duplication.

Cleaning runs in this order: normalise headers, drop rows without product or
text, strip both fields of Unicode white space, drop empty texts, and keep one
row per ``(product_name, review_text, review_date)``. Dates compare as raw
text, before any parsing, and null dates equal each other. The survivor of a
duplicate group is picked by an explicit ordering, never by file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.dates import WITH_SLASHES, parse_any_date
from revscope.functions.text import strip_ws

# The columns a review table is expected to have, in report order.
EXPECTED_COLUMNS = ("product_name", "category", "brand", "review_text",
                    "star_rating", "price", "review_date")
DEDUP_KEYS = ("product_name", "review_text", "review_date")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case column names and strip surrounding white space; values untouched."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


# Other names under which files carry a standard column.
HEADER_NAMES = {"product": "product_name", "comment": "review_text"}


def standard_columns(df: DataFrame) -> DataFrame:
    """Normalised column names, with ``HEADER_NAMES`` renamed where the standard column is absent."""
    out = normalize_columns(df)
    return out.withColumnsRenamed({name: standard for name, standard in HEADER_NAMES.items() if standard not in out.columns})


def missing_columns(df: DataFrame) -> list[str]:
    """Expected columns that match no header once headers are normalised.

    Read from the schema while the plan is built; costs no job.
    """
    present = {c.strip().lower() for c in df.columns}
    return [c for c in EXPECTED_COLUMNS if c not in present]


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows whose product or text is null, for whichever of the two exist."""
    present = [c for c in ("product_name", "review_text") if c in df.columns]
    return df.dropna(subset=present) if present else df


def strip_fields(df: DataFrame) -> DataFrame:
    """Strip product and text of Unicode white space; drop rows left with empty text.

    A product name that strips to '' is kept.
    """
    out = df
    for c in ("product_name", "review_text"):
        if c in out.columns:
            out = out.withColumn(c, strip_ws(F.col(c)))
    if "review_text" in out.columns:
        out = out.filter(F.col("review_text") != F.lit(""))
    return out


def dedup_reviews(df: DataFrame, order: list[Column], within: list[str] | None = None) -> DataFrame:
    """Keep the first row of each ``(product_name, review_text, review_date)`` group.

    ``order`` ranks rows inside a group (first wins); ``within`` adds keys that
    scope the de-duplication, such as an upload id. Keys compare exactly.
    The shuffle is hashed on all key columns, so a product with many reviews
    still spreads over many partitions.
    """
    keys = list(within or []) + [c for c in DEDUP_KEYS if c in df.columns]
    if not keys:
        return df
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_first", F.row_number().over(w))
              .filter(F.col("_first") == 1)
              .drop("_first"))


def feed_order(df: DataFrame) -> list[Column]:
    """Survivor order for the raw feed: earliest arrival, then lowest id."""
    order = []
    if "ingested_at" in df.columns:
        order.append(F.col("ingested_at").asc_nulls_last())
    if "review_id" in df.columns:
        order.append(F.col("review_id").asc_nulls_last())
    return order or [F.lit(1)]


def clean_reviews(df: DataFrame, order: list[Column] | None = None,
                  within: list[str] | None = None) -> DataFrame:
    """Normalise headers, drop incomplete rows, strip, drop empty texts, de-duplicate."""
    out = strip_fields(drop_incomplete(normalize_columns(df)))
    return dedup_reviews(out, order if order is not None else feed_order(out), within)


def ingest_audit(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: the expected columns the raw table lacks, its rows, and the rows kept."""
    spark = raw.sparkSession
    missing = missing_columns(raw)
    return spark.range(1).select(
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
        raw.select(F.count(F.lit(1))).scalar().alias("raw_rows"),
        clean.select(F.count(F.lit(1))).scalar().alias("clean_rows"))


def recognise_dates(df: DataFrame, within: str | None = None, column: str = "review_date") -> DataFrame:
    """Parse ``column`` in whichever format its file uses; the text stays as ``raw_date``.

    ``within`` names the column that tells files apart; without it the table is one
    file. Whether dates with slashes put the day first is settled by a vote of the
    file's lines whose date is real in one order only. ``day_first`` holds the outcome; a tie
    means month first. Counting is done before files are joined with their votes, so a
    large file spreads over many tasks.
    """
    text = F.col(column)
    as_day, as_month = (parse_any_date(text, F.lit(first)).isNotNull() for first in (True, False))
    vote = F.count_if(as_day & ~as_month) > F.count_if(as_month & ~as_day)
    slashed = df.filter(strip_ws(text).rlike(WITH_SLASHES))
    if within:
        # Files whose lines are all unambiguous need no row here.
        votes = slashed.groupBy(F.col(within).alias("_file")).agg(vote.alias("_vote")).filter("_vote")
        voted = df.join(votes, F.col(within).eqNullSafe(F.col("_file")), "left").drop("_file")
    else:
        voted = df.withColumn("_vote", slashed.select(vote).scalar())
    return (voted.withColumn("day_first", F.coalesce("_vote", F.lit(False))).withColumn("raw_date", text)
            .withColumn(column, parse_any_date(text, F.col("day_first"))).drop("_vote"))
