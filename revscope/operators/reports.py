"""The analysis report's small tables, all from one pass over the reviews.

``review_facts`` counts and adds up the reviews by product, category, label and
week. Every table of the report follows from these rows, of which there are far fewer than
reviews. ``within`` names columns, such as an upload id, whose every value gets a
report of its own. A table or figure that needs a column which the reviews lack is left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.dates import week_start
from revscope.functions.lexicon import NEGATIVE, NEUTRAL, POSITIVE
from revscope.functions.numbers import INT38, VALUE_SCALE, exact_sum, round_ratio
from revscope.operators.metrics import leaderboard_order
from revscope.operators.ranking import first_n
from revscope.operators.trends import mover_insights, movers_of_weeks

MEASURES = ("price", "star_rating")
LISTED_PRODUCTS = 5


def review_facts(reviews: DataFrame, within: Sequence[str] = (), text_present: bool = False) -> DataFrame:
    """Rows, texts, and exact sums of price and rating per product, category, label and week.

    With ``text_present`` every review is taken to have a text, and the text column is not read.
    """
    keys = [F.col(c) for c in (*within, "product_name", "category", "sentiment") if c in reviews.columns]
    if "review_date" in reviews.columns:
        keys.append(week_start(F.col("review_date")).alias("week"))
    texts = F.count(F.lit(1) if text_present or "review_text" not in reviews.columns else F.col("review_text"))
    sums = [a for c in MEASURES if c in reviews.columns for a in (exact_sum(F.col(c)).alias(f"{c}_sum"), F.count(c).alias(f"{c}_n"))]
    return reviews.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), texts.alias("texts"), *sums)


def _mean(measure: str, decimals: int | None = None) -> Column:
    total, count = F.sum(f"{measure}_sum"), F.sum(f"{measure}_n")
    if decimals is None:
        return F.try_divide(total.cast("double") / 10.0 ** VALUE_SCALE, count)
    return round_ratio(total, count.cast(INT38) * F.lit(10 ** VALUE_SCALE).cast(INT38), decimals)


def _rows_labelled(label: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("sentiment") == label, F.col("n"))), F.lit(0))


def _first(products: DataFrame, order: list[Column], within: Sequence[str], name: str) -> DataFrame:
    if not within:
        return first_n(products, order, LISTED_PRODUCTS, name)
    place = F.row_number().over(Window.partitionBy(*within).orderBy(*order)).cast("int")
    return products.withColumn(name, place).filter(F.col(name) <= LISTED_PRODUCTS)


def _bottom(products: DataFrame, within: Sequence[str]) -> DataFrame:
    worst = [F.col("avg_rating").asc_nulls_first()] if "avg_rating" in products.columns else []
    last = _first(products, [*worst, F.col("product_name").desc()], within, "_from_end")
    if within:
        last = last.join(products.groupBy(*within).agg(F.count(F.lit(1)).alias("_all")), list(within))
    else:
        last = last.withColumn("_all", products.select(F.count(F.lit(1))).scalar())
    return last.withColumn("rank", (F.col("_all") - F.col("_from_end") + 1).cast("int")).drop("_all", "_from_end")


def most_reviewed(facts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The products with the most texts, ties by name."""
    counts = facts.filter(F.col("product_name").isNotNull()).groupBy(*within, "product_name").agg(F.sum("texts").alias("texts"))
    return _first(counts, [F.desc("texts"), F.asc("product_name")], within, "rank").select(*within, "product_name")


def report_tables(facts: DataFrame, within: Sequence[str] = ()) -> dict[str, DataFrame]:
    """KPIs, label counts, category overview, top and bottom products, sentiment movers and their insight."""
    has = lambda *columns: all(c in facts.columns for c in columns)
    labelled, measured = has("sentiment"), [c for c in MEASURES if has(f"{c}_n")]
    share = lambda label: F.try_divide(100.0 * _rows_labelled(label), F.sum("n"))
    kpis = [F.coalesce(F.sum("n"), F.lit(0)).alias("reviews")]
    if has("product_name"):
        kpis.append(F.count_distinct("product_name").alias("products"))
    kpis += [_mean(c).alias({"price": "avg_price", "star_rating": "avg_rating"}[c]) for c in reversed(measured)]
    if labelled:
        kpis += [share(POSITIVE).alias("positive_pct"), share(NEGATIVE).alias("negative_pct")]
    tables = {"kpis": facts.groupBy(*within).agg(*kpis)}

    if labelled:
        counts = F.array(*(F.struct(F.lit(label).alias("sentiment"), _rows_labelled(label).alias("count")) for label in (POSITIVE, NEGATIVE, NEUTRAL)))
        tables["sentiment_counts"] = facts.groupBy(*within).agg(counts.alias("c")).select(*within, F.inline("c"))
    if has("category"):
        rounded = [_mean(c, 2).alias({"price": "avg_price", "star_rating": "avg_rating"}[c]) for c in measured]
        products = [F.count_distinct("product_name").alias("products")] if has("product_name") else []
        tables["category_overview"] = (facts.filter(F.col("category").isNotNull()).groupBy(*within, "category")
                                       .agg(*products, F.sum("texts").alias("reviews"), *rounded))
    if has("product_name"):
        figures = [_mean("star_rating", 2).alias("avg_rating")] if "star_rating" in measured else []
        if labelled:
            figures.append(round_ratio(_rows_labelled(POSITIVE) * 100, F.sum("n"), 2).alias("positive_pct"))
        board = facts.filter(F.col("product_name").isNotNull()).groupBy(*within, "product_name").agg(*figures, F.sum("texts").alias("review_count"))
        columns = [*within, "rank", *(c for c in board.columns if c not in within)]
        tables["top_products"] = _first(board, leaderboard_order(board), within, "rank").select(*columns)
        tables["bottom_products"] = _bottom(board, within).select(*columns)
    if has("product_name", "sentiment", "week"):
        weekly = (facts.filter(F.col("week").isNotNull()).groupBy(*within, "product_name", "week")
                  .agg(_rows_labelled(POSITIVE).alias("_pos"), F.sum("n").alias("_n")))
        tables["sentiment_movers"] = movers_of_weeks(weekly, within, LISTED_PRODUCTS)
        tables["mover_insights"] = mover_insights(tables["sentiment_movers"], within)
    return tables
