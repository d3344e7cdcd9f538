"""Exact and near copies, and source mixing, against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from revscope.llm.components import connected_components
from revscope.llm.exact_dedup import exact_duplicates
from revscope.llm.simhash_dedup import _roots, fingerprint, near_duplicates
from revscope.llm.source_mix import mix_sources, targets

SCHEMA = "doc_id long, text string, source string, size long, row long, print long"


def rows_with_copies(seed=3):
    rng = random.Random(seed)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(rng.randint(0, 40))) for _ in range(25)]
    rows = []
    for i in range(120):
        text = rng.choice(texts)
        if rng.random() < 0.4:
            text = text.replace(" ", rng.choice(["  ", "\n", "\t "]))
        if rng.random() < 0.3:
            text += rng.choice([" x", " é", "\x0b"])
        rows.append((i, text, rng.choice(["a", "b", "é", None]), 1, 2, 3))
    return rows + [(500, None, None, None, None, None), (501, "", "a", None, None, None), (502, " \n", "a", None, None, None),
                   (503, "long " * 30_000, "b", None, None, None), (None, "no id", "b", None, None, None), (None, None, None, None, None, None)]


def test_exact_copies(spark):
    rows = rows_with_copies()
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(b"".join((text or "").encode().split()), []).append((-len(text or ""), i is None, i or 0))
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(groups)
    want = {i: (min(g)[2], len(g)) for g in groups.values() for _, none, i in g if not none}
    assert {r.doc_id: (r.keep_id or 0, r.group_size) for r in got if r.doc_id is not None} == want


def test_exact_copies_of_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "same")] * 3, "doc_id long, text string")
    assert sorted(r.kept for r in exact_duplicates(df).collect()) == [False, False, True]
    assert exact_duplicates(df.limit(0)).count() == 0


def test_linked_positions_share_their_smallest():
    chain = np.array([(1, 8), (2, 8), (2, 7), (3, 7), (3, 5), (5, 6), (4, 6), (4, 9), (0, 9)])
    assert _roots(11, *chain.T).tolist() == [0] * 10 + [10]
    assert _roots(3, *np.zeros((2, 0), np.int64)).tolist() == [0, 1, 2]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for _, text, *_ in rows_with_copies():
        assert fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("pairs_up_to", [4096, 3])
def test_near_copies_match_all_pairs(spark, monkeypatch, pairs_up_to):
    from revscope.llm import simhash_dedup

    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(500):
        p = rng.choice(prints)
        for _ in range(rng.randint(1, 3)):
            p ^= 1 << rng.randrange(64)
        prints.append(p)
    prints = np.array(prints, np.uint64)
    keys, at = simhash_dedup.anchors(prints, 2)
    order = np.argsort(keys, kind="stable")
    monkeypatch.setattr(simhash_dedup, "_PAIRS_UP_TO", pairs_up_to)
    a, b = simhash_dedup._links_at_anchors(keys[order], prints[at][order], 2)
    found = connected_components(spark.createDataFrame(list(zip(a.view(np.int64).tolist(), b.view(np.int64).tolist(), strict=True)), "a long, b long"))
    root = {r.node: r.root for r in found.collect()}
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 2
    signed = prints.view(np.int64)
    label = signed.copy()
    while (new := np.array([label[n].min() for n in near])).tolist() != label.tolist():
        label = new
    assert [root.get(p, p) for p in signed.tolist()] == label.tolist()


def test_near_copies_of_documents(spark):
    rows = rows_with_copies()
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect() if r.doc_id is not None}
    assert all(got[i].fingerprint == f"{plain_fingerprint(t):016x}" for i, t, *_ in rows if i is not None)
    assert got[501].component_id == got[502].component_id == got[500].component_id <= 500
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(70)] + [(200, 201), (5, 5)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == dict.fromkeys(range(71), 0) | {200: 200, 201: 200}


def test_targets_stop_at_three_times_a_source():
    assert targets(np.array([100, 1000, 10]), np.array([1, 2, 3])).tolist() == [300.0, 780.0, 30.0]
    assert targets(np.array([0, 0]), np.array([1, 2])).tolist() == [0.0, 0.0]


def test_mix_meets_targets(spark):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randint(0, 60), ["a", "b", "c", None][min(3, rng.randrange(8))], None, None, None) for i in range(3000)]
    df = spark.createDataFrame(rows + [(9000, None, "a", None, None, None)], SCHEMA)
    got = mix_sources(df).toPandas()
    assert len(got) == 3001 and (got.taken <= 3 * got["size"]).all()
    by = got.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert ((by.taken - by.target).abs() <= 60).all()
    again = mix_sources(df.repartition(5)).toPandas()
    assert again.sort_values("doc_id").taken.tolist() == got.sort_values("doc_id").taken.tolist()
    assert mix_sources(df.limit(0)).count() == 0
