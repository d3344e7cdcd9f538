"""Column profiles: group means, histograms, value counts, describe, and dispatch.

``column_profile`` picks the summary that suits a column:

=====================  ===========  =========  ======================
column                 has date     has group  summary
=====================  ===========  =========  ======================
``sentiment``          yes / no     ignored    weekly counts / counts
numeric                yes          any        series by date
numeric                no           yes / no   group means / histogram
anything else          any          yes / no   group counts / counts
=====================  ===========  =========  ======================
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from revscope.functions.dates import week_start
from revscope.functions.numbers import VALUE_SCALE, whole_units
from revscope.operators.ranking import running_total
from revscope.operators.trends import numeric_series
from revscope.sources.tables import materialize

# Text values longer than this are counted by their start and a digest.
SHORT_VALUE = 32


def group_mean(df: DataFrame, column: str, group: str, alias: str | None = None) -> DataFrame:
    """Mean of non-null ``column`` per ``group``, unrounded."""
    return (df.filter(F.col(group).isNotNull())
              .groupBy(group).agg(F.avg(column).alias(alias or f"mean_{column}")))


def numeric_histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Counts of non-null ``column`` in ``bins`` equal-width bins from its min to its max.

    Values and bin edges compare exactly, unless they exceed ``numbers.MOST_UNITS``; the
    maximum falls in the last bin. All bins are returned, empty ones with count 0. A constant
    column gives one bin; no values give no rows.
    """
    vals = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    bounds = vals.select(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"),
                                  F.count(F.lit(1)).alias("n"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    # Whole numbers of 10**-18 hold every digit of a price; a bin edge is then a whole number over ``bins``.
    low, span = whole_units(lo), whole_units(hi) - whole_units(lo)
    reach = (whole_units(F.col("v")) - low) * F.lit(bins)
    exact = ((reach - F.pmod(reach, span)) / span).cast("int")
    rough = F.floor((F.col("v") - lo) / (hi - lo) * bins).cast("int")
    b = F.when(lo == hi, F.lit(0)).otherwise(F.least(F.greatest(F.coalesce(exact, rough), F.lit(0)), F.lit(bins - 1)))
    counts = vals.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    # One row per bin from the single bounds row: at most ``bins`` rows.
    grid = (vals.sparkSession.range(1)
            .select(bounds.alias("b"))
            .filter(F.col("b.n") > 0)
            .select(F.explode(F.when(F.col("b.lo") == F.col("b.hi"), F.array(F.lit(0)))
                              .otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))).alias("bin")))

    def edge(number: Column) -> Column:
        exactly = (low * F.lit(bins) + number * span).cast("double") / (bins * 10.0 ** VALUE_SCALE)
        return F.when(number == 0, lo).when(lo == hi, lo).otherwise(F.coalesce(exactly, lo + number * (hi - lo) / bins))

    return (grid.join(counts, "bin", "left")
                .select(F.col("bin").cast("int"), edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"),
                        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
                .orderBy("bin"))


def group_value_counts(df: DataFrame, column: str, group: str) -> DataFrame:
    """Rows per (group, value) pair with both non-null."""
    return (df.filter(F.col(group).isNotNull() & F.col(column).isNotNull())
              .groupBy(group, column).agg(F.count(F.lit(1)).alias("count")))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value, largest first, then value."""
    return (df.filter(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("count"))
              .orderBy(F.desc("count"), F.asc(column)))


DESCRIBE_SCHEMA = ("column string, count bigint, unique bigint, top string, freq bigint, mean double, "
                   "std double, min double, p25 double, p50 double, p75 double, max double")


def _is_numeric(df: DataFrame, column: str) -> bool:
    dtype = df.schema[column].dataType
    return isinstance(dtype, (NumericType, BooleanType))


def quartiles(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, p25, p50, p75)``: exact quartiles, interpolated linearly between neighbouring values.

    Equal values are counted first and the counts added up in value order over
    all partitions, so no task holds a column's distinct values. Columns without
    values give no row.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
    counts = (df.select(F.explode(pairs).alias("p")).select("p.*").filter(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    upto = running_total(counts, [F.col("column"), F.col("value")], "n", "upto")
    spans = upto.groupBy("column").agg(F.max("upto").alias("end"), F.sum("n").alias("total"))
    # Position of each value's last row within its column, from 0.
    placed = upto.join(F.broadcast(spans), "column").withColumn("last", F.col("upto") - F.col("end") + F.col("total") - 1)
    picks = []
    for name, share in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        at = (F.col("total") - 1) * share
        low, high = (F.min(F.when(F.col("last") >= edge, F.col("value"))) for edge in (F.floor(at), F.ceil(at)))
        part = F.first(at - F.floor(at))
        picks.append(F.when(low == high, low).otherwise((1 - part) * low + part * high).alias(name))
    return placed.groupBy("column").agg(*picks)


def most_common_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, count, unique, top, freq)`` of text columns; ties for the top go to the smallest value.

    Long values are counted under their first characters and a digest, so whole
    texts are not shuffled. Only where such a value may be the most common one is the
    column read again, and just the rows that begin like it.
    """
    def key(value: Column) -> Column:
        return F.when(F.length(value) <= SHORT_VALUE, value).otherwise(F.concat(F.substring(value, 1, SHORT_VALUE), F.sha2(value, 256)))

    pairs = F.array(*(F.struct(F.lit(c).alias("column"), key(F.col(c).cast("string")).alias("key")) for c in columns))
    counts = materialize(df.select(F.inline(pairs)).filter(F.col("key").isNotNull()).groupBy("column", "key").agg(F.count(F.lit(1)).alias("n")),
                         "value_counts")
    start = F.substring("key", 1, SHORT_VALUE)
    # One row per column. At equal counts and starts, a short value comes before the longer ones.
    best = counts.groupBy("column").agg(F.sum("n"), F.count(F.lit(1)), F.min(F.struct(-F.col("n"), start, F.length("key") > SHORT_VALUE))).collect()
    rows = []
    for column, count, unique, (freq, top, is_long) in best:
        if is_long:
            tied = counts.filter((F.col("column") == column) & (F.col("n") == -freq) & F.col("key").startswith(top)).select("key")
            value = F.col(column).cast("string")
            top = (df.select(value.alias("value")).filter(F.col("value").startswith(top)).withColumn("key", key(F.col("value")))
                   .join(tied, "key", "left_semi").agg(F.min("value")).first()[0])
        rows.append((column, count, unique, top, -freq))
    return df.sparkSession.createDataFrame(rows, "column string, count bigint, unique bigint, top string, freq bigint")


def describe_reviews(df: DataFrame, exclude: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """One profile row per column.

    Text columns: non-null count, distinct values, most common value (ties to
    the smallest) and its count. Numeric columns: count, mean, sample standard
    deviation, min, linear-interpolated quartiles, max.
    """
    spark = df.sparkSession
    cols = [c for c in df.columns if c not in exclude]
    numeric = [c for c in cols if _is_numeric(df, c)]
    text = [c for c in cols if c not in numeric]
    parts = []
    # Quartiles and common values each write a table of counts; the two do not wait for each other.
    with ThreadPoolExecutor() as pool:
        spread = pool.submit(quartiles, df, numeric) if numeric else None
        common = pool.submit(most_common_values, df, text) if text else None
    if numeric:
        aggs = []
        for c in numeric:
            v = F.col(c).cast("double")
            aggs.append(F.struct(
                F.lit(c).alias("column"), F.count(v).alias("count"), F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max")))
        wide = df.agg(F.array(*aggs).alias("a")).select(F.explode("a").alias("s")).select("s.*")
        parts.append(wide.join(F.broadcast(spread.result()), "column", "left").select(
            "column", "count", F.lit(None).cast("bigint").alias("unique"),
            F.lit(None).cast("string").alias("top"), F.lit(None).cast("bigint").alias("freq"),
            "mean", "std", "min", "p25", "p50", "p75", "max"))
    if text:
        parts.append(common.result().select(
            "column", "count", "unique", "top", "freq",
            *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")]))
    if not parts:
        return spark.createDataFrame([], DESCRIBE_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    all_cols = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _i int")
    # Keep one row per column, also for text columns that are entirely null.
    return (F.broadcast(all_cols).join(out, "column", "left")
            .select("column",
                    F.when(F.col("count").isNull(), F.lit(0)).otherwise(F.col("count")).cast("bigint").alias("count"),
                    F.when(F.col("column").isin(text), F.coalesce("unique", F.lit(0))).cast("bigint").alias("unique"),
                    "top", "freq", "mean", "std", "min", "p25", "p50", "p75", "max", "_i")
            .orderBy("_i").drop("_i"))


def column_profile(df: DataFrame, column: str, group: str | None = "product_name") -> DataFrame:
    """The summary table that suits ``column`` (see the module table)."""
    if column not in df.columns:
        return df.sparkSession.createDataFrame([], "value string")
    has_date = "review_date" in df.columns
    grp = group if group and group in df.columns and group != column else None
    if column == "sentiment":
        if has_date:
            return (df.filter(F.col("review_date").isNotNull() & F.col("sentiment").isNotNull())
                      .groupBy(week_start(F.col("review_date")).alias("week"), "sentiment")
                      .agg(F.count(F.lit(1)).alias("count"))
                      .orderBy("week", "sentiment"))
        return value_counts(df, "sentiment")
    if _is_numeric(df, column):
        if has_date:
            return numeric_series(df, column, grp)
        return group_mean(df, column, grp) if grp else numeric_histogram(df, column)
    return group_value_counts(df, column, grp) if grp else value_counts(df, column)


def default_profile_columns(df: DataFrame, product_key: str = "product_name") -> list[str]:
    """Those of price, star_rating, sentiment present; else the first three other columns."""
    preferred = [c for c in ("price", "star_rating", "sentiment") if c in df.columns]
    if preferred:
        return preferred
    return [c for c in df.columns if c not in (product_key, "review_id")][:3]


def column_profiles_long(df: DataFrame, columns: list[str], group: str | None = "product_name") -> DataFrame:
    """Several ``column_profile`` tables as one long table.

    Columns: ``column``, ``summary`` (the kind of table), ``row`` (its fields
    as a string map) so that tables of different shapes stack.
    """
    spark = df.sparkSession
    out = None
    for c in columns:
        prof = column_profile(df, c, group)
        kind = _profile_kind(df, c, group)
        as_map = F.create_map(*[x for f in prof.columns for x in (F.lit(f), F.col(f).cast("string"))])
        part = prof.select(F.lit(c).alias("column"), F.lit(kind).alias("summary"), as_map.alias("row"))
        out = part if out is None else out.unionByName(part)
    return out if out is not None else spark.createDataFrame([], "column string, summary string, row map<string,string>")


def _profile_kind(df: DataFrame, column: str, group: str | None) -> str:
    if column not in df.columns:
        return "empty"
    has_date = "review_date" in df.columns
    grp = group if group and group in df.columns and group != column else None
    if column == "sentiment":
        return "weekly_counts" if has_date else "value_counts"
    if _is_numeric(df, column):
        if has_date:
            return "series"
        return "group_mean" if grp else "histogram"
    return "group_value_counts" if grp else "value_counts"
