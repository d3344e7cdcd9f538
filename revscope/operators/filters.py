"""Row filters: the explorer filter and category / product scopes.

A disabled term (``None``, ``''``, ``'All'`` or an absent column) adds no
condition; a price bound of 0 is active. Filters are plain predicates, so
Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OFF = (None, "", "All")


def filter_reviews(df: DataFrame, category: str | None = None, product: str | None = None,
                   sentiment: str | None = None, min_price: float | None = None,
                   max_price: float | None = None) -> DataFrame:
    """AND of exact matches on category, product and sentiment and an inclusive price range."""
    cond = F.lit(True)
    for column, value in (("category", category), ("product_name", product), ("sentiment", sentiment)):
        if value not in _OFF and column in df.columns:
            cond = cond & (F.col(column) == F.lit(value))
    if "price" in df.columns:
        if min_price is not None:
            cond = cond & (F.col("price") >= F.lit(float(min_price)))
        if max_price is not None:
            cond = cond & (F.col("price") <= F.lit(float(max_price)))
    return df.filter(cond)


def scope_categories(df: DataFrame, categories) -> DataFrame:
    """Rows of one category or a list; ``'All'``, ``None`` or an empty list keeps everything."""
    if categories in _OFF or categories == [] or "category" not in df.columns:
        return df
    values = [categories] if isinstance(categories, str) else list(categories)
    if "All" in values:
        return df
    return df.filter(F.col("category").isin(values))


def scope_products(df: DataFrame, products) -> DataFrame:
    """Rows of the listed products; an empty list keeps nothing.

    ``products`` may be a list of names or a DataFrame with ``product_name``
    (matched with a left-semi join).
    """
    if isinstance(products, DataFrame):
        return df.join(products.select("product_name"), "product_name", "left_semi")
    values = list(products or [])
    if not values:
        return df.limit(0)
    return df.filter(F.col("product_name").isin(values))


def select_columns(df: DataFrame, columns: list[str], key: str | None = "review_id") -> DataFrame:
    """Keep a chosen, non-empty subset of columns (plus the row key when present).

    Names not in the table are ignored; raises when none of the chosen
    columns exists, since an empty projection is never a useful review set.
    """
    chosen = [c for c in columns if c in df.columns and c != key]
    if not chosen:
        raise ValueError("choose at least one existing column")
    keep = ([key] if key and key in df.columns else []) + chosen
    return df.select(*keep)
