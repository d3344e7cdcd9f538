"""Periodic runs against a search of all starts and periods."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np

from revscope.llm.periodic_runs import CommonPrefixes, find_periodic_runs, periodic_runs


def brute_runs(words, fewest=24, repeats=3):
    """Every run by definition, with its smallest period."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(fewest, repeats * period) and end > at:
                found.setdefault((at, end + period), period)
            at = max(end, at) + 1
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def joined(texts):
    sizes = np.array([len(t) for t in texts])
    values, top = [], 1000
    for t in texts:
        top += 1
        values += [*t, top]
    return np.array(values), np.cumsum(sizes + 1) - sizes - 1, sizes


def random_text(rng):
    text = []
    while len(text) < rng.randint(0, 300):
        unit = [rng.randint(1, rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(1, 25))]
        text += unit * rng.randint(1, 8)
        if rng.random() < 0.5 and text:
            text[rng.randrange(len(text))] = rng.randint(1, 50)
    return text


def test_common_prefixes():
    rng = random.Random(3)
    values, _, _ = joined([random_text(rng) for _ in range(6)])
    common = CommonPrefixes(values)
    pairs = np.array([sorted(rng.sample(range(len(values)), 2)) for _ in range(2000)])
    for (a, b), got in zip(pairs, common(pairs[:, 0], pairs[:, 1])):
        n = 0
        while b + n < len(values) and values[a + n] == values[b + n]:
            n += 1
        assert n == got, (a, b)


def test_runs_of_random_texts():
    rng = random.Random(4)
    for fewest, repeats in ((24, 3), (4, 2), (10, 3)):
        texts = [random_text(rng) for _ in range(60)] + [[], [7], [7] * 100, [1, 2] * 40]
        values, starts, sizes = joined(texts)
        runs = periodic_runs(values, starts, sizes, fewest, repeats).tolist()
        expected = [[s + at, e + at, p] for text, at in zip(texts, starts.tolist()) for s, e, p in brute_runs(text, fewest, repeats)]
        assert runs == expected


def row(doc_id, text):
    words = (text or "").encode().split()
    runs = brute_runs(words)
    best = (None,) * 4
    if runs:
        s, e, p = min(runs, key=lambda r: (-Fraction(r[1] - r[0], r[2]), r[0], r[2]))
        best = s, e - s, p, 1000 * (e - s) // p
    kept = [w for i, w in enumerate(words) if not any(s + p <= i < e for s, e, p in runs)]
    listed = "".join(f"{s},{e - s},{p}\n" for s, e, p in runs)
    return (doc_id, len(runs), *best, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(b" ".join(kept)).hexdigest())


def test_documents(spark):
    texts = {1: None, 2: "", 3: " \n\t", 4: "a b " * 12, 5: "a b " * 11, 6: "x " + "one two three four five six seven eight nine\n" * 3 + "one y",
             7: "é b c\x0bd " * 20, 8: "no run here at all", 9: "a b " * 12 + "c d e " * 9}
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, "z " * 30, None), (9, texts[9], "y")],
                               "doc_id long, text string, period string")
    got = sorted(map(tuple, find_periodic_runs(df, digest_only=True).collect()), key=str)
    assert got == sorted([*(row(i, t) for i, t in texts.items()), row(None, "z " * 30), row(9, texts[9])], key=str)
    assert find_periodic_runs(df.limit(0), digest_only=True).count() == 0


def test_runs_and_collapsed_text(spark):
    df = spark.createDataFrame([(1, "start " + "la li lu " * 9 + "end")], "doc_id long, text string")
    found = find_periodic_runs(df).first()
    assert found.collapsed == "start la li lu end"
    assert [tuple(r) for r in found.runs] == [(1, 27, 3)]


def test_very_long_text(spark):
    text = " ".join(f"w{i * i % 9973}" for i in range(400_000)) + " again and" * 50_000
    found = find_periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string"), digest_only=True).first()
    assert (found.start, found.length, found.period) == (400_000, 100_000, 2)
