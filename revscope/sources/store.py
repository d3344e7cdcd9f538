"""The stored review set: load with parsed dates, save as a new version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.dates import parse_review_date
from revscope.sources.tables import exists, read_version, save_version


def parse_dates(df: DataFrame, column: str = "review_date") -> DataFrame:
    """Replace the text ``column`` with its parsed ``timestamp_ntz`` value.

    Values that are not ISO dates or date-times, or that name no real day
    or time, become null. Tables without the column pass through.
    """
    if column not in df.columns:
        return df
    if dict(df.dtypes)[column] in ("timestamp_ntz", "timestamp", "date"):
        return df.withColumn(column, F.col(column).cast("timestamp_ntz"))
    return df.withColumn(column, parse_review_date(F.col(column)))


def read_reviews(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a review set; CSV files have a header line and may hold quoted multi-line text.

    Of a set saved with ``save_review_store`` the current version is read.
    """
    if fmt == "parquet" and exists(spark, f"{path}/saves"):
        return read_version(spark, path)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(header=True, inferSchema=True, multiLine=True, escape='"')
    return reader.load(path)


def load_review_store(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the stored review set at ``path`` and parse its review dates."""
    return parse_dates(read_reviews(spark, path, fmt))


def save_review_store(df: DataFrame, path: str) -> None:
    """Make ``df`` the stored review set at ``path``.

    Readers see the set stored before until the new one is complete, also when
    saving fails. Text dates are parsed first, so a stored set always holds date-times.
    """
    save_version(parse_dates(df), path)


def activate_sample(spark: SparkSession, sample_path: str, active_path: str, fmt: str = "parquet") -> DataFrame:
    """Load a sample review set from ``sample_path`` and save it as the active store.

    Only ``active_path`` is written; the sample stays as it is.
    """
    save_review_store(read_reviews(spark, sample_path, fmt), active_path)
    return load_review_store(spark, active_path)
