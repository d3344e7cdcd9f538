"""Review metrics: scope lists, KPIs, sentiment counts, overviews, leaderboard.

Conventions:

* Null group keys give no group; keys compare exactly (case and spaces).
* Shares divide by all rows of the group, null labels included.
* Grouped review counts count non-null texts; KPI ``reviews`` counts rows.
* Rounded figures are rounded half to even on their exact value
  (``functions.numbers``).
* Each output column appears only when the columns it needs exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.functions.lexicon import NEGATIVE, NEUTRAL, POSITIVE
from revscope.functions.numbers import (
    round_half_even,
    rounded_mean,
    rounded_share_pct,
    share_pct,
)
from revscope.operators.ranking import first_n, global_rank


def _has(df: DataFrame, *cols: str) -> bool:
    return all(c in df.columns for c in cols)


def list_categories(df: DataFrame) -> DataFrame:
    """Distinct non-null categories, ascending in binary order."""
    if not _has(df, "category"):
        return df.sparkSession.createDataFrame([], "category string")
    return df.select("category").dropna().distinct().orderBy("category")


def list_products(df: DataFrame, category: str | None = None) -> DataFrame:
    """Distinct products, optionally only those with a review in ``category``."""
    if not _has(df, "product_name"):
        return df.sparkSession.createDataFrame([], "product_name string")
    scoped = df
    if category not in (None, "", "All") and _has(df, "category"):
        scoped = df.filter(F.col("category") == F.lit(category))
    return scoped.select("product_name").dropna().distinct().orderBy("product_name")


def price_bounds(df: DataFrame) -> DataFrame:
    """Lowest and highest non-null price; both rounded to 2 decimals when they differ."""
    agg = df.agg(F.min("price").alias("lo"), F.max("price").alias("hi"))
    differ = F.col("lo") != F.col("hi")
    return agg.select(
        F.when(differ, round_half_even(F.col("lo"), 2)).otherwise(F.col("lo")).alias("min_price"),
        F.when(differ, round_half_even(F.col("hi"), 2)).otherwise(F.col("hi")).alias("max_price"),
    )


def kpi_columns(df: DataFrame) -> list[Column]:
    """Aggregate expressions for the headline figures; nothing is rounded."""
    null_d = F.lit(None).cast("double")
    cols = [F.count(F.lit(1)).alias("reviews")]
    cols.append(F.count_distinct("product_name").alias("products") if _has(df, "product_name")
                else F.lit(None).cast("bigint").alias("products"))
    cols.append(F.avg("star_rating").alias("avg_rating") if _has(df, "star_rating")
                else null_d.alias("avg_rating"))
    cols.append(F.avg("price").alias("avg_price") if _has(df, "price") else null_d.alias("avg_price"))
    if _has(df, "sentiment"):
        cols.append(share_pct(F.col("sentiment") == POSITIVE).alias("positive_pct"))
        cols.append(share_pct(F.col("sentiment") == NEGATIVE).alias("negative_pct"))
    else:
        cols += [null_d.alias("positive_pct"), null_d.alias("negative_pct")]
    return cols


def review_kpis(df: DataFrame) -> DataFrame:
    """One row: rows, distinct products, mean rating and price, positive and negative shares."""
    return df.agg(*kpi_columns(df))


def category_scope_kpis(df: DataFrame) -> DataFrame:
    """``review_kpis`` for every non-null category at once, in one aggregate."""
    return (df.filter(F.col("category").isNotNull())
              .groupBy("category").agg(*kpi_columns(df)))


def sentiment_distribution(df: DataFrame) -> DataFrame:
    """Rows per non-null sentiment label, largest first, then label."""
    return (df.filter(F.col("sentiment").isNotNull())
              .groupBy("sentiment").agg(F.count(F.lit(1)).alias("count"))
              .orderBy(F.desc("count"), "sentiment"))


def sentiment_counts_dense(df: DataFrame) -> DataFrame:
    """Exactly three rows, POSITIVE, NEGATIVE, NEUTRAL, zero-filled."""
    counts = df.agg(*[F.count_if(F.col("sentiment") == lab).alias(lab) for lab in (POSITIVE, NEGATIVE, NEUTRAL)])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_order"), F.lit(lab).alias("sentiment"), F.col(lab).alias("count"))
        for i, lab in enumerate((POSITIVE, NEGATIVE, NEUTRAL))])).alias("s")).select("s.*")
    return stacked.orderBy("_order").drop("_order")


def _text_count(text_present: bool, text: str = "review_text") -> Column:
    """Aggregate: rows with non-null text.

    With ``text_present`` (an input whose texts are never null, such as a
    cleaned set) it counts rows, so the scan never reads the text column,
    usually the bulk of a review table.
    """
    return F.count(F.lit(1)) if text_present else F.count(text)


def category_overview(df: DataFrame, text_present: bool = False) -> DataFrame:
    """Per category: distinct products, non-null texts, mean price and rating to 2 decimals."""
    return (df.filter(F.col("category").isNotNull())
              .groupBy("category")
              .agg(F.count_distinct("product_name").alias("products"),
                   _text_count(text_present).alias("reviews"),
                   rounded_mean(F.col("price")).alias("avg_price"),
                   rounded_mean(F.col("star_rating")).alias("avg_rating"))
              .orderBy(F.desc("reviews"), "category"))


def latest_key(df: DataFrame, tie: str = "review_id") -> Column:
    """Ordering key of a product's latest row: undated rows latest, then date, then ``tie``."""
    date = F.col("review_date") if _has(df, "review_date") else F.lit(None).cast("timestamp_ntz")
    tie_col = F.col(tie) if _has(df, tie) else F.lit(None).cast("bigint")
    return F.struct(date.isNull().alias("undated"), date.alias("date"), tie_col.alias("tie"))


def latest_per_product(df: DataFrame) -> DataFrame:
    """Each product's latest row: its id, parsed date, category, brand and price."""
    fields = [c for c in ("review_id", "review_date", "category", "brand", "price") if _has(df, c)]
    latest = F.max_by(F.struct(*[F.col(c) for c in fields]), latest_key(df))
    return (df.groupBy("product_name").agg(latest.alias("_l"))
              .select("product_name", *[F.col(f"_l.{c}").alias(c) for c in fields]))


LEADERBOARD_COLUMNS = ("rank", "product_name", "category", "brand", "latest_price", "avg_rating",
                       "review_count", "positive_pct", "negative_pct")


def leaderboard_stats(df: DataFrame, group: list[str] | None = None, tie: str = "review_id",
                      text_present: bool = False) -> DataFrame:
    """Unranked leaderboard figures per product (and optional outer ``group``).

    One aggregate: the latest row is picked with ``max_by`` on
    ``(undated, date, tie)`` in the same pass as the means and shares, so no
    join back to the reviews is needed.
    """
    keys = list(group or []) + ["product_name"]
    latest_fields = [c for c in ("category", "brand", "price") if _has(df, c)]
    aggs = []
    if latest_fields:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in latest_fields]), latest_key(df, tie)).alias("_l"))
    if _has(df, "star_rating"):
        aggs.append(rounded_mean(F.col("star_rating")).alias("avg_rating"))
    text = "review_text" if _has(df, "review_text") else df.columns[0]
    # Counting a flag instead of the text keeps long texts out of the sort
    # that the latest-row aggregate needs; with ``text_present`` the flag is
    # constant and the text column is not read at all.
    aggs.append(F.count_if(F.col("_has_text")).alias("review_count"))
    if _has(df, "sentiment"):
        aggs.append(rounded_share_pct(F.col("sentiment") == POSITIVE).alias("positive_pct"))
        aggs.append(rounded_share_pct(F.col("sentiment") == NEGATIVE).alias("negative_pct"))
    has_text = F.lit(True) if text_present and _has(df, "review_text") else F.col(text).isNotNull()
    slim = df.filter(F.col("product_name").isNotNull()).withColumn("_has_text", has_text)
    stats = slim.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    for c in ("category", "brand"):
        if c in latest_fields:
            cols.append(F.col(f"_l.{c}").alias(c))
    if "price" in latest_fields:
        cols.append(round_half_even(F.col("_l.price"), 2).alias("latest_price"))
    cols += [F.col(c) for c in ("avg_rating", "review_count", "positive_pct", "negative_pct") if c in stats.columns]
    return stats.select(*cols)


def leaderboard_order(stats: DataFrame) -> list[Column]:
    """Best-rated first, unrated last, then name."""
    if "avg_rating" in stats.columns:
        return [F.col("avg_rating").desc_nulls_last(), F.col("product_name").asc()]
    return [F.col("product_name").asc()]


def _leaderboard_select(ranked: DataFrame, group: list[str] | None = None) -> DataFrame:
    cols = list(group or []) + [c for c in LEADERBOARD_COLUMNS if c in ranked.columns]
    return ranked.select(*cols)


def product_leaderboard(df: DataFrame, text_present: bool = False) -> DataFrame:
    """Per product: latest category, brand and price, mean rating, review count, shares, rank."""
    if not _has(df, "product_name"):
        return df.sparkSession.createDataFrame([], "rank int, product_name string")
    stats = leaderboard_stats(df, text_present=text_present)
    return _leaderboard_select(global_rank(stats, leaderboard_order(stats))).orderBy("rank")


def compare_products(df: DataFrame, product_names: list[str], text_present: bool = False) -> DataFrame:
    """Leaderboard rows for the listed products only, renumbered in leaderboard order.

    The product filter is applied before the aggregate and reaches the scan.
    """
    scoped = df.filter(F.col("product_name").isin(list(product_names))) if product_names else df.limit(0)
    return product_leaderboard(scoped, text_present)


def top_products(df: DataFrame, n: int = 5, text_present: bool = False) -> DataFrame:
    """The ``n`` best-placed leaderboard rows."""
    stats = leaderboard_stats(df, text_present=text_present)
    top = first_n(stats, leaderboard_order(stats), n)
    return top.select("rank", "product_name", "avg_rating", "positive_pct", "review_count").orderBy("rank")


def bottom_products(df: DataFrame, n: int = 5, text_present: bool = False) -> DataFrame:
    """The ``n`` lowest-placed leaderboard rows, listed best-first with their ranks."""
    stats = leaderboard_stats(df, text_present=text_present)
    reverse = [F.col("avg_rating").asc_nulls_first(), F.col("product_name").desc()]
    total = stats.select(F.count(F.lit(1))).scalar()
    bottom = first_n(stats, reverse, n, name="_from_end")
    return (bottom.select((total - F.col("_from_end") + 1).cast("int").alias("rank"),
                          "product_name", "avg_rating", "positive_pct", "review_count")
                  .orderBy("rank"))


def most_reviewed_products(df: DataFrame, n: int = 5, text_present: bool = False) -> DataFrame:
    """The ``n`` products with the most non-null texts, ties by name."""
    counts = (df.filter(F.col("product_name").isNotNull())
                .groupBy("product_name").agg(_text_count(text_present).alias("review_count")))
    top = first_n(counts, [F.desc("review_count"), F.asc("product_name")], n)
    return top.select("rank", "product_name", "review_count").orderBy("rank")
