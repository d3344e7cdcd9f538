"""Weekly sentiment, movers, and price and rating series.

Weeks start on Monday (``trunc(date, 'week')``). Inputs carry parsed review
dates (``sources.store.parse_dates``); undated rows are left out of weekly
figures. Series are one point per review, not per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.dates import week_start
from revscope.functions.lexicon import POSITIVE
from revscope.functions.numbers import INT38, VALUE_SCALE, exact_sum, round_ratio
from revscope.operators.filters import scope_products
from revscope.operators.metrics import most_reviewed_products

MOVER_COLUMNS = "rank int, product_name string, latest_pos_pct double, prev_pos_pct double, delta double"


def sentiment_trend(df: DataFrame, products) -> DataFrame:
    """Weekly counts per sentiment, pooled over the listed products; no zero rows."""
    scoped = scope_products(df, products)
    return (scoped.filter(F.col("review_date").isNotNull() & F.col("sentiment").isNotNull())
                  .groupBy(week_start(F.col("review_date")).alias("week"), "sentiment")
                  .agg(F.count(F.lit(1)).alias("count"))
                  .orderBy("week", "sentiment"))


def _weekly_counts(df: DataFrame, group: list[str]) -> DataFrame:
    """Per group and week: positive rows and all rows (exact integers)."""
    return (df.filter(F.col("review_date").isNotNull())
              .groupBy(*group, week_start(F.col("review_date")).alias("week"))
              .agg(F.count_if(F.col("sentiment") == POSITIVE).alias("_pos"),
                   F.count(F.lit(1)).alias("_n")))


def weekly_positive_share(df: DataFrame) -> DataFrame:
    """Per product and week: 100 x positive rows / all rows, unrounded."""
    return (_weekly_counts(df, ["product_name"])
            .select("product_name", "week",
                    (F.col("_pos") * F.lit(100.0) / F.col("_n")).alias("pos_pct")))


def _mover_candidates(weekly: DataFrame, group: list[str]) -> DataFrame:
    """Each product's last two observed weeks as one row, with exact rounded figures.

    The window is partitioned by product: a product has at most one row per
    week after the weekly aggregate, so even the busiest product is small here.
    """
    w = Window.partitionBy(*group, "product_name").orderBy(F.col("week").desc())
    last_two = (weekly.withColumn("_i", F.row_number().over(w))
                      .filter(F.col("_i") <= 2))
    paired = (last_two.groupBy(*group, "product_name")
              .agg(F.max_by(F.struct("_pos", "_n"), F.col("_i") == 1).alias("latest"),
                   F.max_by(F.struct("_pos", "_n"), F.col("_i") == 2).alias("prev"),
                   F.count(F.lit(1)).alias("_weeks"))
              .filter(F.col("_weeks") == 2))
    # Products of two counts outgrow a bigint for very busy products.
    a, b, c, d = (F.col(x).cast("decimal(38,0)") for x in ("latest._pos", "latest._n", "prev._pos", "prev._n"))
    # delta = 100 (a/b - c/d) = 100 (a d - c b) / (b d), rounded from the exact value.
    return paired.select(
        *group, "product_name",
        round_ratio(a * 100, b, 1).alias("latest_pos_pct"),
        round_ratio(c * 100, d, 1).alias("prev_pos_pct"),
        round_ratio((a * d - c * b) * 100, b * d, 1).alias("delta"))


def sentiment_movers(df: DataFrame, top_n: int = 5) -> DataFrame:
    """Products whose positive share changed most between their last two observed weeks."""
    if not all(c in df.columns for c in ("review_date", "sentiment", "product_name")):
        return df.sparkSession.createDataFrame([], MOVER_COLUMNS)
    return movers_of_weeks(_weekly_counts(df, ["product_name"]), [], top_n).orderBy("rank")


def movers_of_weeks(weekly: DataFrame, group: Sequence[str], top_n: int = 5) -> DataFrame:
    """The biggest movers of each ``group`` from weekly counts of positive (``_pos``) and all (``_n``) rows per product."""
    cands = _mover_candidates(weekly, list(group))
    order = [F.abs(F.col("delta")).desc(), F.col("product_name").asc()]
    if not group:
        cands = cands.orderBy(*order).limit(top_n)
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int")
    return (cands.withColumn("rank", place).filter(F.col("rank") <= top_n)
                 .select(*group, "rank", "product_name", "latest_pos_pct", "prev_pos_pct", "delta"))


def category_sentiment_movers(df: DataFrame, top_n: int = 5) -> DataFrame:
    """``sentiment_movers`` for every non-null category, each from its own rows only."""
    weekly = _weekly_counts(df.filter(F.col("category").isNotNull()), ["category", "product_name"])
    return movers_of_weeks(weekly, ["category"], top_n)


def mover_insights(movers: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Top gainer and loser among the movers (of each ``group``) and one sentence about them.

    No movers gives no row.
    """
    agg = movers.groupBy(*group).agg(
        F.max_by(F.struct("product_name", "delta"), F.struct(F.col("delta"), -F.col("rank"))).alias("g"),
        F.min_by(F.struct("product_name", "delta"), F.struct(F.col("delta"), F.col("rank"))).alias("l"),
        F.count(F.lit(1)).alias("_n"))
    gd = F.col("g.delta")
    ld = F.col("l.delta")
    gain = F.concat(
        F.lit("The biggest positive mover this period is "), F.col("g.product_name"), F.lit(" ("),
        F.when(gd >= 0, F.lit("+")).otherwise(F.lit("-")), F.format_string("%.1f", F.abs(gd)),
        F.lit("% positive sentiment week-over-week). "))
    loss = F.when(
        ld < 0,
        F.concat(F.lit("The biggest negative mover is "), F.col("l.product_name"), F.lit(" ("),
                 F.format_string("%.1f", ld),
                 F.lit("% week-over-week). Consider reviewing recent reviews for that product "
                       "to identify concerns.")),
    ).otherwise(F.lit("All tracked products show stable or improving sentiment this period."))
    return (agg.filter(F.col("_n") > 0)
               .select(*group, F.col("g.product_name").alias("gainer"), gd.alias("gainer_delta"),
                       F.when(ld < 0, F.col("l.product_name")).alias("loser"),
                       F.when(ld < 0, ld).alias("loser_delta"),
                       F.concat(gain, loss).alias("insight")))


def price_trend(df: DataFrame, products) -> DataFrame:
    """One price point per review of the listed products, by date (undated last)."""
    return (scope_products(df, products)
            .select("review_id", "product_name", "review_date", "price")
            .orderBy(F.col("review_date").asc_nulls_last(), "review_id"))


def numeric_series(df: DataFrame, column: str, group: str | None = "product_name") -> DataFrame:
    """A numeric column by review date, one point per review with a date and a value."""
    cols = ["review_id"] + ([group] if group else []) + ["review_date", column]
    return (df.filter(F.col("review_date").isNotNull() & F.col(column).isNotNull())
              .select(*cols)
              .orderBy("review_date", "review_id"))


def top_product_price_series(df: DataFrame, n: int = 5, top: DataFrame | None = None) -> DataFrame:
    """Price points of the ``n`` most-reviewed products against whole days elapsed.

    ``day`` counts from the earliest point of all those products; ``y_min`` and
    ``y_max`` are the chart's price range. The product list has ``n`` rows, so
    the semi-join broadcasts a bounded table; ``top`` can pass an already
    computed list of the products.
    """
    if top is None:
        top = most_reviewed_products(df, n)
    top = top.select("product_name").limit(n)
    points = (df.join(F.broadcast(top), "product_name", "left_semi")
                .filter(F.col("review_date").isNotNull() & F.col("price").isNotNull())
                .select("review_id", "product_name", "review_date", "price"))
    # One scalar subquery (reused for all three fields) instead of a join.
    bounds = points.select(F.struct(F.min("review_date").alias("start"),
                                    F.min("price").alias("lo"),
                                    F.max("price").alias("hi"))).scalar()
    start, lo, hi = bounds.getField("start"), bounds.getField("lo"), bounds.getField("hi")
    return points.select(
        "review_id", "product_name",
        F.timestamp_diff("DAY", start, F.col("review_date")).cast("int").alias("day"),
        "price",
        F.greatest(F.lit(0.0), F.lit(0.9) * lo).alias("y_min"),
        (F.lit(1.1) * hi).alias("y_max"))


PRICE_MOVER_COLUMNS = ("rank int, product_name string, latest_week date, latest_avg_price double, "
                       "prev_week date, prev_avg_price double, change_pct double")

# Up to here a sum of whole price units times a count leaves room for the rounding steps.
MOST_EXACT = 1e33


def price_movers(df: DataFrame, top_n: int = 5) -> DataFrame:
    """Products whose mean price moved most between their last two observed weeks.

    Weekly means are over dated rows with a positive price (a zero price is
    a missing value in review feeds, not a sale at no cost); the change is
    ``100 * (latest - prev) / prev`` on exact means, rounded half to even to
    1 decimal (means to 2); weeks of tens of millions of prices for one product
    are compared in double precision. Products with fewer than two priced weeks, or a
    zero mean in the earlier week, are skipped. Ranked by the rounded
    absolute change, then name.
    """
    if not all(c in df.columns for c in ("review_date", "price", "product_name")):
        return df.sparkSession.createDataFrame([], PRICE_MOVER_COLUMNS)
    weekly = (df.filter(F.col("review_date").isNotNull() & (F.col("price") > 0)
                        & F.col("product_name").isNotNull())
                .groupBy("product_name", week_start(F.col("review_date")).alias("week"))
                .agg(exact_sum(F.col("price")).alias("_s"), F.count(F.lit(1)).cast(INT38).alias("_n")))
    w = Window.partitionBy("product_name").orderBy(F.col("week").desc())
    last_two = weekly.withColumn("_i", F.row_number().over(w)).filter(F.col("_i") <= 2)
    paired = (last_two.groupBy("product_name")
              .agg(F.max_by(F.struct("week", "_s", "_n"), F.col("_i") == 1).alias("a"),
                   F.max_by(F.struct("week", "_s", "_n"), F.col("_i") == 2).alias("b"),
                   F.count(F.lit(1)).alias("_weeks"))
              .filter((F.col("_weeks") == 2) & (F.col("b._s") != 0)))
    sa, na, sb, nb = F.col("a._s"), F.col("a._n"), F.col("b._s"), F.col("b._n")
    # change = 100 (sa/na - sb/nb) / (sb/nb) = 100 (sa nb - sb na) / (na sb)
    rough_a, rough_b = sa.cast("double") / na.cast("double"), sb.cast("double") / nb.cast("double")
    fits = F.greatest(sa.cast("double") * nb.cast("double"), sb.cast("double") * na.cast("double")) < MOST_EXACT
    unit = F.lit(10 ** VALUE_SCALE)
    moves = paired.select(
        "product_name",
        F.col("a.week").alias("latest_week"),
        round_ratio(sa, na * unit, 2).alias("latest_avg_price"),
        F.col("b.week").alias("prev_week"),
        round_ratio(sb, nb * unit, 2).alias("prev_avg_price"),
        F.when(fits, round_ratio((sa * nb - sb * na) * 100, na * sb, 1))
         .otherwise(F.bround(100 * (rough_a - rough_b) / rough_b, 1)).alias("change_pct"))
    order = [F.abs(F.col("change_pct")).desc(), F.col("product_name").asc()]
    top = moves.orderBy(*order).limit(top_n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
               .select("rank", "product_name", "latest_week", "latest_avg_price", "prev_week",
                       "prev_avg_price", "change_pct")
               .orderBy("rank"))
