"""Ranking helpers that keep the work distributed.

``global_rank`` numbers the rows of a whole DataFrame 1, 2, 3, ... in a given
order without moving every row into one task (which an unpartitioned
``Window`` does). The frame is range-sorted, each sorted partition numbers its
own rows, and a table with one row per partition supplies the offsets. Use it
on aggregated frames (one row per product, say), not on raw rows: the sorted
frame is written once to the shared checkpoint folder.

``first_n`` is a top-k cut that plans as ``TakeOrderedAndProject``: each
task keeps only its best ``n`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.sources.tables import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (must be a total order)."""
    # The numbered frame is written once: a range sort picks its boundaries
    # from a sample, and recomputing it for the offsets could sample
    # differently and number the partitions inconsistently.
    sorted_df = materialize(df.orderBy(*order)
                              .withColumn("_pid", F.spark_partition_id())
                              .withColumn("_pos", F.monotonically_increasing_id()
                                          .bitwiseAND(F.lit((1 << _ROW_BITS) - 1))),
                            "ranked")
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the offset window is tiny by construction.
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    ranked = sorted_df.join(F.broadcast(offsets), "_pid")
    rank = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1).cast("int")
    return ranked.withColumn(name, rank).drop("_pid", "_pos", "_offset")


def running_total(df: DataFrame, order: list[Column], amount: str, name: str) -> DataFrame:
    """Add ``name`` = sum of ``amount`` over all rows up to and including each one in ``order`` (a total order).

    Works like ``global_rank``: every sorted partition adds up its own rows, and
    a table with one row per partition supplies what comes before it.
    """
    sorted_df = materialize(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()), "sorted")
    before = sorted_df.groupBy("_pid").agg(F.sum(amount).alias("_n")).select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    within = F.sum(amount).over(Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return sorted_df.withColumn(name, within).join(F.broadcast(before), "_pid").withColumn(name, F.col(name) + F.col("_before")).drop("_pid", "_before")


def first_n(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with ``name`` = 1..n."""
    top = df.orderBy(*order).limit(n)
    # At most n rows remain, so a window over all of them is cheap.
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))

