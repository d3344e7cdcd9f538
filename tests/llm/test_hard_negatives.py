"""Hard negatives against a full comparison."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from revscope.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def expected(rows, positives=5, negatives=10):
    usable = {}
    for i, vector, label, _ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            candidate = label, [math.floor(x * 256) for x in vector]
            usable[i] = min(usable.get(i, candidate), candidate)
    out = []
    for a in (i for i in usable if i % 10 == 0):
        label, vector = usable[a]
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, lab) for i, (lab, v) in usable.items() if i != a)
        for p, i, _ in [r for r in ranked if r[2] == label][:positives]:
            inside = [(n, j) for n, j, lab in ranked if lab != label and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(a, i, k, j, -p, -n) for k, (n, j) in enumerate(inside[:negatives], 1)]
    return sorted(out)


def clustered(rng, count, width):
    """Rows around few centres, with copies, as floats that 32 bits hold exactly."""
    centres = [[rng.randint(-300, 300) / 512 for _ in range(width)] for _ in range(8)]
    rows = []
    for i in range(count):
        centre = rng.choice(centres)
        noise = rng.choice([0, 0, 20, 300])
        rows.append((i, [x + rng.randint(-noise, noise) / 512 for x in centre], rng.randint(0, 3), "x"))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_full_comparison(spark, seed):
    rng = random.Random(seed)
    rows = clustered(rng, 700, 12)
    rows += [(1000, None, 1, "x"), (1001, [0.5] * 12, None, "x"), (1010, [float("nan")] * 12, 1, "x"), (1020, [None] * 12, 1, "x"),
             (1030, [float("inf")] * 12, 1, "x"), (None, [0.5] * 12, 1, "x"), (1040, [0.0] * 12, 1, "x"), (1050, [], 2, "x"),
             (1060, [0.25] * 5, 2, "x"), rows[0], (10, [0.25] * 12, 0, "x"), (11, [0.25] * 12, 3, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()))
    padded = [(i, v and v + [0.0] * (12 - len(v)) if v else v if v is None else [0.0] * 12, lab, x) for i, v, lab, x in rows]
    assert got == expected(padded)


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1, ""), (1, [0.5, 0.5], 1, ""), (2, [0.25, 1.0], 2, "")], SCHEMA)
    assert [tuple(r) for r in mine_hard_negatives(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 32768, 16384)]
    assert mine_hard_negatives(few.limit(0), F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(few, F.lit(False)).count() == 0
