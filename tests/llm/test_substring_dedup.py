"""Passage removal against a dictionary of all windows."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from revscope.llm import substring_dedup
from revscope.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, block string, n_words string"


def expected(rows, window):
    words = {i: (t or "").encode().split() for i, t, *_ in rows}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][p:p + window]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for p in range(len(w) - window + 1):
            if first[tuple(w[p:p + window])] < i:
                gone.update(range(p, p + window))
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


def made_up_documents(seed=5, count=60):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)] + ["élan", "naïve", "a\x01b"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(10, 60))] for _ in range(8)]
    rows = []
    for i in range(count):
        parts = []
        for _ in range(rng.randint(0, 5)):
            parts += rng.choice(passages)[rng.randint(0, 5):] if rng.random() < 0.6 else [rng.choice(vocabulary) for _ in range(30)]
        rows.append((i * 3, rng.choice([" ", "\n", " \t"]).join(parts), "x", None))
    return rows + [(1000, None, None, None), (1001, "", None, None), (1002, "one " * 3000, None, None),
                   (1003, "one " * 40, None, None), (1004, "  " * 20, None, None)]


def test_matches_dictionary_of_windows(spark, monkeypatch):
    monkeypatch.setattr("revscope.llm.substring_dedup.BLOCK_DOCUMENTS", 9)
    rows = made_up_documents()
    want = expected(rows, 13)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want
    assert sum(r.n_removed for r in got) > 500


def test_common_line_spreads_over_shards(spark, monkeypatch):
    """Made-up texts around one short line: few segments share an anchor, and the result stays exact."""
    monkeypatch.setattr(substring_dedup, "BLOCK_DOCUMENTS", 50)
    monkeypatch.setattr(substring_dedup, "HOT_SEGMENTS", 100, raising=False)
    rng = random.Random(4)
    line = "all of these words stand in every text here".split()
    around = [[f"a{rng.randrange(10**6)}" for _ in range(16)] for _ in range(350)]
    around += [rng.choice(around)[:8] + rng.choice(around)[8:] for _ in range(50)]
    rows = [(i, " ".join(a[:8] + line + a[8:]), "x", None) for i, a in enumerate(around)]
    earlier = substring_dedup._earlier_places

    def watched(sent, window):
        _, counts = np.unique(np.frombuffer(b"".join(sent["anchors"]), np.uint32), return_counts=True)
        assert counts.max() <= 100, "one anchor holds most texts"
        return earlier(sent, window)

    monkeypatch.setattr(substring_dedup, "_earlier_places", watched)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected(rows, 13)
    assert sum(r.n_removed for r in got) >= 50 * 13


def test_digests_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b")], SCHEMA.split(", block")[0])
    assert remove_repeated_passages(df, digest_only=True).first().kept_sha256 == hashlib.sha256(b"a b").hexdigest()
    assert remove_repeated_passages(df.limit(0)).count() == 0


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(map(str, range(20)))
    df = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(df).collect()) == [(0, 20), (1, 0), (1, 0)]
