"""Themes of reviews: clear subjects come apart, equal texts stay together, few texts do no harm."""

from __future__ import annotations

import random

from revscope.operators.themes import find_themes

SUBJECTS = [[f"{name}{i}" for i in range(6)] for name in ("battery", "screen", "strap", "smell", "noise", "price", "colour", "size", "delivery", "taste")]


def test_clear_subjects_become_themes(spark):
    rng = random.Random(6)
    rows, subject = [], {}
    for i in range(400):
        subject[i] = rng.randrange(10)
        rows.append((i, " ".join([*rng.choices(SUBJECTS[subject[i]], k=5), rng.choice(["arrived", "bought", "product"])])))
    rows += [(1000 + i, rows[i][1].upper()) for i in range(50)] + [(2000, ""), (2001, None), (2002, "a b")]
    df = spark.createDataFrame(rows, "review_id long, review_text string")
    found = find_themes(df, None)
    theme = {r.review_id: r.theme for r in found.members.collect()}
    assert theme.keys() == {r[0] for r in rows}
    assert set(theme.values()) == {None, *range(1, 11)}
    assert {i for i, t in theme.items() if t is None} == {2000, 2001, 2002}
    assert all(theme[i] == theme[1000 + i] for i in range(50))
    together = sum(theme[a] == theme[b] for a in range(0, 400) for b in range(a) if subject[a] == subject[b])
    assert together > 0.7 * sum(subject[a] == subject[b] for a in range(400) for b in range(a))
    terms = found.heaviest_terms().collect()
    assert {r["rank"] for r in terms} == set(range(1, 11)) and len(terms) == 100


def test_few_or_no_texts(spark):
    df = spark.createDataFrame([(1, "good lamp"), (2, "Good lamp"), (3, "bad cup")], "review_id long, review_text string")
    theme = {r.review_id: r.theme for r in find_themes(df, None).members.collect()}
    assert theme[1] == theme[2] != theme[3]
    assert find_themes(df.limit(0), None).members.count() == 0
