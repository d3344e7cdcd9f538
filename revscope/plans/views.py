"""Page views as tables: the dashboard, the analysis report and the comparison view.

Each view is a set of named DataFrames. ``as_long`` stacks them into one
``(section, row_key, metric, value)`` table so a whole view can be returned,
written or compared as a single result.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.operators.filters import scope_categories, scope_products
from revscope.operators.metrics import (
    category_overview,
    compare_products,
    product_leaderboard,
    review_kpis,
    sentiment_distribution,
)
from revscope.operators.profiles import column_profiles_long, default_profile_columns
from revscope.operators.reports import LISTED_PRODUCTS, most_reviewed, report_tables, review_facts
from revscope.operators.trends import price_trend, sentiment_trend, top_product_price_series
from revscope.sources.tables import materialize, write_table

def as_long(section: str, df: DataFrame, key_columns: list[str]) -> DataFrame:
    """One row per (row, non-key column): the value rendered as a string."""
    keys = [c for c in key_columns if c in df.columns]
    key = (F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in keys])
           if keys else F.lit(""))
    metrics = [c for c in df.columns if c not in keys]
    if not metrics:
        return df.select(F.lit(section).alias("section"), key.alias("row_key"),
                         F.lit("").alias("metric"), F.lit(None).cast("string").alias("value"))
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics])
    return (df.select(F.lit(section).alias("section"), key.alias("row_key"), F.explode(pairs).alias("mv"))
              .select("section", "row_key", "mv.metric", "mv.value"))


def stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_tables(reviews: DataFrame, categories=None, text_present: bool = False) -> dict[str, DataFrame]:
    """The overview page for a category scope: KPIs, sentiment counts, category overview, leaderboard.

    ``text_present`` says every review has a text (true for a cleaned store),
    so review counts need not read the text column.
    """
    scoped = scope_categories(reviews, categories)
    return {
        "kpis": review_kpis(scoped),
        "sentiment_distribution": sentiment_distribution(scoped),
        "category_overview": category_overview(scoped, text_present),
        "product_leaderboard": product_leaderboard(scoped, text_present),
    }


SECTION_KEYS = {
    "kpis": [],
    "sentiment_distribution": ["sentiment"],
    "sentiment_counts": ["sentiment"],
    "category_overview": ["category"],
    "product_leaderboard": ["product_name"],
    "top_products": ["rank"],
    "bottom_products": ["rank"],
    "price_series": ["review_id"],
    "sentiment_movers": ["rank"],
    "mover_insights": [],
    "compare_products": ["product_name"],
    "price_trend": ["review_id"],
    "sentiment_trend": ["week", "sentiment"],
}


def dashboard_view(reviews: DataFrame, categories=None, text_present: bool = False) -> DataFrame:
    """The dashboard's tables stacked into one long table."""
    tables = dashboard_tables(reviews, categories, text_present)
    return stack([as_long(name, df, SECTION_KEYS[name]) for name, df in tables.items()])


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write small tables below ``out_dir`` side by side, replacing earlier ones, and read them back."""
    def write(name: str) -> None:
        write_table(tables[name].coalesce(1), f"{out_dir}/{name}")

    with ThreadPoolExecutor() as pool:
        list(pool.map(write, tables))
    return {name: df.sparkSession.read.parquet(f"{out_dir}/{name}") for name, df in tables.items()}


def write_report(reviews: DataFrame, out_dir: str, categories=None, text_present: bool = False) -> DataFrame:
    """Write each table of the analysis report below ``out_dir`` and return them stacked, read back.

    The reviews are read twice: once for the facts from which all small tables
    follow, and once for the price points of the most-reviewed products. Tables that
    need a column which the reviews lack are left out.
    """
    scoped = scope_categories(reviews, categories)
    facts = materialize(review_facts(scoped, text_present=text_present), "review_facts")
    tables = report_tables(facts)
    if all(c in scoped.columns for c in ("review_id", "product_name", "review_date", "price")):
        tables["price_series"] = top_product_price_series(scoped, LISTED_PRODUCTS, most_reviewed(facts))
    return stack([as_long(name, df, SECTION_KEYS[name]) for name, df in write_tables(tables, out_dir).items()])


def compare_columns(reviews: DataFrame, products: list[str], columns: list[str] | None = None) -> DataFrame:
    """Comparison view for chosen products: column profiles beside leaderboard rows,
    price history and sentiment trend, stacked into one long table."""
    chosen = scope_products(reviews, products)
    cols = columns or default_profile_columns(chosen)
    profiles = column_profiles_long(chosen, cols)
    profile_long = profiles.select(
        F.concat(F.lit("profile:"), F.col("column")).alias("section"),
        F.col("summary").alias("row_key"),
        F.lit("row").alias("metric"),
        F.to_json(F.col("row")).alias("value"))
    return stack([
        profile_long,
        as_long("compare_products", compare_products(reviews, products), SECTION_KEYS["compare_products"]),
        as_long("price_trend", price_trend(reviews, products), SECTION_KEYS["price_trend"]),
        as_long("sentiment_trend", sentiment_trend(reviews, products), SECTION_KEYS["sentiment_trend"]),
    ])
