"""revscope: review analytics as Spark DataFrame jobs.

The package cleans and de-duplicates product-review tables, tags sentiment,
ranks and compares products and categories, follows weekly sentiment and
prices, profiles columns, and answers tables of free-text questions through
TF-IDF search. Every operator is a ``DataFrame -> DataFrame`` function so that
Catalyst plans whole jobs; nothing is collected to the driver.

Layout:

* ``functions`` -- column expressions (rounding, text, dates, lexicon).
* ``sources``   -- readers and writers (Parquet tables, CSV, stored index).
* ``operators`` -- single-purpose DataFrame operators.
* ``plans``     -- composite jobs (store build, uploads, report, dashboard) and
  the ``(spark, tables_dir)`` job catalogue in ``plans.jobs``.
* ``streaming`` -- Structured Streaming versions of ingest, weekly counts and
  question answering.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
