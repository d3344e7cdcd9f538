"""The report's tables from facts equal the figures computed from the reviews themselves."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revscope.operators import metrics, reports, trends
from revscope.plans import jobs, uploads, views
from tests.compare import diff_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_equal_direct_figures(spark, folder):
    store = jobs.store(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    tables = reports.report_tables(reports.review_facts(store))
    direct = {"kpis": metrics.review_kpis(store), "sentiment_counts": metrics.sentiment_counts_dense(store),
              "category_overview": metrics.category_overview(store), "top_products": metrics.top_products(store),
              "bottom_products": metrics.bottom_products(store), "sentiment_movers": trends.sentiment_movers(store)}
    for name, expected in direct.items():
        assert set(tables[name].columns) == set(expected.columns)
        assert not diff_rows(tables[name].select(*expected.columns).collect(), expected.collect()), name


@pytest.mark.parametrize("missing", ["sentiment", "star_rating", "review_date", "category", "price", "review_text"])
def test_report_without_a_column(spark, small_dir, scratch, missing):
    store = jobs.store(spark, small_dir).drop(missing)
    sections = {r.section for r in views.write_report(store, f"{scratch}/report").select("section").distinct().collect()}
    without = {"sentiment": {"sentiment_counts", "sentiment_movers", "mover_insights"}, "category": {"category_overview"}, "price": {"price_series"},
               "review_date": {"price_series", "sentiment_movers", "mover_insights"}}
    assert sections == set(views.SECTION_KEYS) - {"sentiment_distribution", "product_leaderboard", "compare_products", "price_trend",
                                                  "sentiment_trend"} - without.get(missing, set())


LINES = "upload_id long, line_no long, product_name string, category string, review_text string, star_rating double, price double, review_date string"


def test_upload_report_by_hand(spark, scratch):
    rows = [(4, 1, "Lamp", "Home", "great", 5.0, 10.0, "2026-01-05"), (4, 2, "Lamp", "Home", "bad", None, 20.0, "2026-01-12"),
            (4, 3, "Cup", None, "fine", 3.0, None, "junk"), (8, 1, "Lamp", "Home", "bad", 1.0, 5.0, None)]
    lines = spark.createDataFrame(rows, LINES)
    got = {(r.upload_id, r.section, r.item, r.metric): r.value for r in uploads.report_uploads(lines, f"{scratch}/all").collect()}
    assert {k[3]: v for k, v in got.items() if k[:2] == (4, "kpi")} == {
        "reviews": 3, "products": 2, "avg_rating": 4, "avg_price": 15, "positive_pct": pytest.approx(100 / 3), "negative_pct": pytest.approx(100 / 3)}
    assert {k[2:]: v for k, v in got.items() if k[:2] == (4, "mover")} == {
        ("Lamp", "rank"): 1, ("Lamp", "latest_pos_pct"): 0, ("Lamp", "prev_pos_pct"): 100, ("Lamp", "delta"): -100}
    assert {k[2:]: v for k, v in got.items() if k[:2] == (4, "top") and k[3] == "rank"} == {("Lamp", "rank"): 1, ("Cup", "rank"): 2}
    assert {k[2]: v for k, v in got.items() if k[:2] == (8, "sentiment")} == {"POSITIVE": 0, "NEGATIVE": 1, "NEUTRAL": 0}
    assert not [k for k in got if k[:2] == (8, "mover")]
    assert spark.read.parquet(f"{scratch}/all/price_points").filter(F.col("upload_id") == 4).count() == 2

    plain = uploads.report_uploads(lines.drop("star_rating", "review_text", "category"), f"{scratch}/plain").collect()
    assert {(r.section, r.item, r.metric, r.value) for r in plain if r.upload_id == 4} == {
        ("kpi", "", "reviews", 3), ("kpi", "", "products", 2), ("kpi", "", "avg_price", 15),
        ("top", "Cup", "rank", 1), ("top", "Cup", "review_count", 1), ("top", "Lamp", "rank", 2), ("top", "Lamp", "review_count", 2),
        ("bottom", "Cup", "rank", 1), ("bottom", "Cup", "review_count", 1), ("bottom", "Lamp", "rank", 2), ("bottom", "Lamp", "review_count", 2)}
