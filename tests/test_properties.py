"""Properties checked against brute-force Python versions on generated input."""

from __future__ import annotations

import re
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revscope.functions.lexicon import NEGATIVE_WORDS, POSITIVE_WORDS
from revscope.functions.numbers import round_ratio
from revscope.operators import metrics
from revscope.operators.sentiment import tag_sentiment
from revscope.sources.store import parse_dates

WORDS = POSITIVE_WORDS[:6] + NEGATIVE_WORDS[:6] + ["Good", "BAD", "'good'", "not", "café", "it's", "x"]
SEPARATORS = [" ", ", ", "\n", "-", "é", "  "]


def brute_force_label(text: str | None, rating: float | None):
    tokens = {t.lower() for t in re.findall(r"[A-Za-z']+", text or "")}
    m = len(tokens & set(POSITIVE_WORDS)) - len(tokens & set(NEGATIVE_WORDS))
    if m > 0:
        return "POSITIVE", min(0.95, 0.6 + 0.1 * abs(m))
    if m < 0:
        return "NEGATIVE", min(0.95, 0.6 + 0.1 * abs(m))
    if rating is not None and rating >= 4:
        return "POSITIVE", 0.6
    if rating is not None and rating <= 2:
        return "NEGATIVE", 0.6
    return "NEUTRAL", 0.5


texts = st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPARATORS)), max_size=8).map(
    lambda parts: "".join(w + s for w, s in parts))
ratings = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.0, 2.5, 3.0, 3.5, 4.0, 5.0, 10.0]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), texts), ratings), min_size=1, max_size=40))
def test_tagging_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(i, t, r) for i, (t, r) in enumerate(rows)],
                               "review_id long, review_text string, star_rating double")
    got = {r.review_id: (r.sentiment, r.sentiment_score) for r in tag_sentiment(df).collect()}
    assert got == {i: brute_force_label(t, r) for i, (t, r) in enumerate(rows)}


def brute_force_round(num: int, den: int, places: int) -> float:
    value = Fraction(num, den) * 10 ** places
    q, r = divmod(abs(value.numerator), value.denominator)
    twice = 2 * r
    if twice > value.denominator or (twice == value.denominator and q % 2 == 1):
        q += 1
    sign = -1 if num < 0 else 1
    return sign * q / 10 ** places


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-10 ** 12, 10 ** 12), st.integers(1, 10 ** 6)), min_size=1, max_size=60),
       st.integers(0, 3))
def test_exact_rounding_matches_fractions(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.x for r in df.select(round_ratio(F.col("n"), F.col("d"), places).alias("x")).collect()]
    assert got == [brute_force_round(n, d, places) for n, d in pairs]


def test_leaderboard_survives_repartitioning(spark, small_dir):
    reviews = parse_dates(spark.read.parquet(f"{small_dir}/tagged_reviews.parquet"))
    base = sorted(map(tuple, metrics.product_leaderboard(reviews).collect()))
    for n in (1, 7, 23):
        shuffled = reviews.repartition(n, F.rand(seed=n))
        assert sorted(map(tuple, metrics.product_leaderboard(shuffled).collect())) == base
