"""Histograms on exact values, and the most common texts without moving whole texts."""

from __future__ import annotations

from revscope.operators import profiles


def bins(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "price double")
    return [tuple(r) for r in profiles.numeric_histogram(df, "price").collect()]


def test_values_just_below_an_edge_stay_below(spark):
    got = bins(spark, [0.0, 0.999999999, 0.9999999999999999, 1.0, 20.0])
    assert [r[3] for r in got][:3] == [3, 1, 0]
    assert [r[1] for r in got] == [float(i) for i in range(20)]
    assert [r[3] for r in bins(spark, [-1e30, 0.0, 1e30])] == [1] + [0] * 9 + [1] + [0] * 8 + [1]


def test_edges_of_decimal_prices(spark):
    got = bins(spark, [0.1, 0.3, 0.7, 2.1])
    assert [i for i, r in enumerate(got) if r[3]] == [0, 2, 6, 19]


def test_most_common_long_and_short_texts(spark):
    start = "x" * profiles.SHORT_VALUE
    cases = {
        "tied long": ([start + "b", start + "a", start + "b", start + "a", start + "0", "y"], (start + "a", 2)),
        "all differ": ([start + "b", start + "a", "z"], (start + "a", 1)),
        "short first": ([start + "a", start, "z"], (start, 1)),
        "long wins": (["a", start + "b", start + "b"], (start + "b", 2)),
        "short wins": (["b", "b", "a", None, start], ("b", 2)),
    }
    for name, (values, expected) in cases.items():
        df = spark.createDataFrame([(v, None) for v in values], "text string, nothing string")
        got = {r.column: r for r in profiles.describe_reviews(df).collect()}
        assert (got["text"].top, got["text"].freq) == expected, name
        assert got["text"].unique == len({v for v in values if v is not None})
        assert (got["nothing"]["count"], got["nothing"].unique, got["nothing"].top) == (0, 0, None)
