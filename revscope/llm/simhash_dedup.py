"""Near duplicates by SimHash fingerprints, found through anchor points.

A fingerprint's 64 bits fall into two halves. Two fingerprints that differ in
at most ``d`` bits differ in at most ``d // 2`` bits of one half. The anchors of
a half are the words of a covering code: a Hamming code on 31 bits, with the
last bit free, leaves no 32-bit value further than one bit from an anchor. Each
fingerprint goes to every anchor within that radius plus the threshold, so two
linked fingerprints always meet at an anchor, where they are compared in full.
Only distinct fingerprints are replicated, and an anchor returns one link per
member, to the smallest of its linked group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.components import connected_components
from revscope.llm.words import checkpointed, columns_ddl, encoded

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
COVERING_RADIUS = 1
_SHINGLES_AT_ONCE = 1 << 16
_PAIRS_UP_TO = 4096


def fingerprint(text: object, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = encoded(text).lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    breaks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    size = min(shingle_words, len(words))
    starts = [0, *(b + 1 for b in breaks)][:len(words) - size + 1]
    ends = [*breaks, len(joined)][size - 1:]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        part = slice(at, at + _SHINGLES_AT_ONCE)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, [joined[s:e] for s, e in zip(starts[part], ends[part], strict=True)], repeat(SEED)), np.uint64)
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * set_bits > len(starts)).tolist())


def _syndrome(values: np.ndarray) -> np.ndarray:
    """Which of the bits 1 to 31 a Hamming code would correct; bit 0 is free."""
    out = np.zeros(len(values), np.int64)
    for bit in range(1, 32):
        out ^= np.where((values >> np.uint64(bit)) & np.uint64(1), bit, 0)
    return out


@lru_cache
def _steps_to_anchors(radius: int) -> list[np.ndarray]:
    """For each syndrome, the bit patterns of at most ``radius`` bits that lead to an anchor."""
    steps = np.array([sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(32), n)], np.uint64)
    found = _syndrome(steps)
    return [steps[found == s] for s in range(32)]


def anchors(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor numbers (with their half in bit 32) and the row of the fingerprint each belongs to."""
    steps = _steps_to_anchors(COVERING_RADIUS + max_distance // 2)
    keys, rows = [], []
    for half in (0, 1):
        values = (prints >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        syndromes = _syndrome(values)
        for s in range(32):
            at = np.flatnonzero(syndromes == s)
            keys.append(((values[at][:, None] ^ steps[s]) | np.uint64(half << 32)).ravel())
            rows.append(np.repeat(at, len(steps[s])))
    return np.concatenate(keys), np.concatenate(rows)


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position linked to each of ``size`` positions."""
    root = np.arange(size)
    while (apart := root[a] != root[b]).any():
        left, right = root[a[apart]], root[b[apart]]
        low = np.minimum(left, right)
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
    return root


def _links_at_anchors(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within whole anchor groups; rows come sorted by anchor."""
    begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[begins, len(keys)])
    left, right = [], []
    group_end = np.repeat(begins + sizes, sizes)
    at = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= _PAIRS_UP_TO), sizes))
    for step in range(1, _PAIRS_UP_TO):
        at = at[at + step < group_end[at]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_distance]
        left.append(near)
        right.append(near + step)
    flips = None
    for g in np.flatnonzero(sizes > _PAIRS_UP_TO).tolist():
        if flips is None:
            flips = [np.uint64(sum(1 << b for b in bits)) for n in range(1, max_distance + 1) for bits in combinations(range(64), n)]
        own = slice(begins[g], begins[g] + sizes[g])
        order = np.argsort(prints[own])
        members = prints[own][order]
        for flip in flips:
            place = np.minimum(np.searchsorted(members, members ^ flip), len(members) - 1)
            hit = np.flatnonzero(members[place] == members ^ flip)
            left.append(begins[g] + order[hit])
            right.append(begins[g] + order[place[hit]])
    none = np.zeros(0, np.int64)
    root = _roots(len(keys), np.concatenate([none, *left]), np.concatenate([none, *right]))
    linked = np.flatnonzero(root != np.arange(len(keys)))
    return prints[linked], prints[root[linked]]


def _replicated(batches: Iterator[pd.DataFrame], max_distance: int) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        prints = pdf["print"].to_numpy(np.int64).view(np.uint64)
        keys, rows = anchors(prints, max_distance)
        yield pd.DataFrame({"anchor": keys.view(np.int64), "print": prints[rows].view(np.int64)})


def _compared(batches: Iterator[pd.DataFrame], max_distance: int) -> Iterator[pd.DataFrame]:
    """Compare the members of each anchor; a group that runs on into the next batch waits for its rest."""
    key, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for pdf in batches:
        key = np.r_[key, pdf["anchor"].to_numpy(np.int64)]
        prints = np.r_[prints, pdf["print"].to_numpy(np.int64).view(np.uint64)]
        cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
        if cut:
            yield _link_rows(key[:cut], prints[:cut], max_distance)
            key, prints = key[cut:], prints[cut:]
    if len(key):
        yield _link_rows(key, prints, max_distance)


def _link_rows(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> pd.DataFrame:
    a, b = _links_at_anchors(keys, prints, max_distance)
    return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in at most ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits), ``component_id``, the smallest id reachable over links, ``root``, a
    number that names the group also where ids repeat or are null, and the input
    columns that ``keep`` names. Only A-Z
    are lower-cased. A null or blank text has fingerprint zero and is linked
    like any other. Null ids get a component but never name one, unless no
    member has an id. Other input columns are not read.
    """
    def prints_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in pdf["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": pdf["doc_id"].astype("Int64"), "print": prints.view(np.int64), **{c: pdf[c] for c in keep}})

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), *keep)
    prints = checkpointed(rows.mapInPandas(prints_of, "doc_id long, print long" + columns_ddl(documents, keep)))
    distinct = checkpointed(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once, as finding components reads them several times.
    links = checkpointed(distinct.select("print").mapInPandas(lambda b: _replicated(b, max_distance), "anchor long, print long")
             .repartition(partitions, "anchor").sortWithinPartitions("anchor")
             .mapInPandas(lambda b: _compared(b, max_distance), "a long, b long").distinct())
    roots = connected_components(links).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("print", "component_id", "root")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "root", *keep)
