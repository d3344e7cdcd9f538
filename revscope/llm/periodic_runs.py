"""Periodic runs: stretches of a text that repeat the same words over and over.

How far the text reads alike from two positions is answered by an index of few
suffixes. The positions of a difference cover modulo ``COVER`` are chosen so that
any two positions reach chosen ones within a few words and the same step. Only the
suffixes at chosen positions are sorted, by doubling; neighbours in that order get
the length they have in common, and a sparse table gives the least of these over
any range. Two positions are then compared word by word up to the synchronised
step, and by the table from there.

Runs are enumerated on a harmonic grid: for each period, a run of the wanted
length must hold a pair of grid points one period apart.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.words import encoded

# Every difference modulo 31 occurs between two of these.
COVER, CHOSEN = 31, (1, 5, 11, 24, 25, 27)
FEWEST_WORDS = 24
FEWEST_REPEATS = 3
_WORDS_AT_ONCE = 300_000
_PAIRS_AT_ONCE = 2_000_000


def _synchronising_steps() -> np.ndarray:
    """The least step that takes two residues to chosen ones."""
    chosen = np.isin(np.arange(2 * COVER) % COVER, CHOSEN)
    both = [[np.flatnonzero(chosen[a:a + COVER] & chosen[b:b + COVER])[0] for b in range(COVER)] for a in range(COVER)]
    return np.array(both)


_STEPS = _synchronising_steps()


class CommonPrefixes:
    """Lengths of common prefixes of suffixes of one sequence, whose last value occurs nowhere else."""

    def __init__(self, values: np.ndarray):
        self.values = np.r_[values, np.full(2 * COVER, values.max(initial=0) + 1)].astype(np.uint32)
        at = np.arange(len(values))
        at = at[np.isin(at % COVER, CHOSEN)]
        self.number = np.zeros(len(values) + COVER, np.int32)
        self.number[at] = np.arange(len(at))
        # Suffixes by their first COVER words, then by twice as many until all differ.
        blocks = np.lib.stride_tricks.sliding_window_view(self.values, COVER)[at].astype(">u4").view(f"S{4 * COVER}").ravel()
        rank = np.unique(blocks, return_inverse=True)[1] + 1
        levels = [rank]
        while len(at) and rank.max() < len(at):
            following = np.zeros(len(at), np.int64)
            step = len(CHOSEN) << (len(levels) - 1)
            following[:-step] = rank[step:]
            rank = np.unique(rank * (len(at) + 1) + following, return_inverse=True)[1] + 1
            levels.append(rank)
        self.rank = levels[-1] - 1
        self._tabulate(at, levels)

    def _tabulate(self, at: np.ndarray, levels: list[np.ndarray]) -> None:
        """Common prefixes of neighbours in sorted order, and their least over ranges of every power of two."""
        order = np.argsort(self.rank)
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            rank = np.r_[levels[level], np.full(len(CHOSEN) << len(levels), -1)]
            rank[len(at):] = -1 - np.arange(len(rank) - len(at))
            same = rank[a] == rank[b]
            common += same * (COVER << level)
            a, b = a + same * (len(CHOSEN) << level), b + same * (len(CHOSEN) << level)
        common += self._alike(at[order[:-1]] + common, at[order[1:]] + common)
        self.least = [common]
        while 2 << (len(self.least) - 1) <= len(common):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _alike(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, counted up to ``COVER``."""
        out, going = np.zeros(len(a), np.int64), np.arange(len(a))
        for step in range(COVER):
            going = going[self.values[a[going] + step] == self.values[b[going] + step]]
            if not len(going):
                break
            out[going] += 1
        return out

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words read alike from each ``a`` and ``b``; ``a`` < ``b``."""
        step, common = _STEPS[a % COVER, b % COVER], self._alike(a, b)
        on = np.flatnonzero(common >= step)
        x, y = (self.rank[self.number[p[on] + step[on]]] for p in (a, b))
        low, high = np.minimum(x, y), np.maximum(x, y)
        width = np.frexp(high - low)[1] - 1
        found = np.zeros(len(on), np.int64)
        for k in np.unique(width):
            w = np.flatnonzero(width == k)
            found[w] = np.minimum(self.least[k][low[w]], self.least[k][high[w] - (1 << k)])
        common[on] = step[on] + found
        return common


def _grid(starts: np.ndarray, sizes: np.ndarray, fewest: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(position, period, first position of its text)`` of every grid point, some at a time."""
    periods = sizes // repeats * (sizes >= fewest)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = np.maximum(fewest, repeats * period) - period
    points = (sizes[text] - period - 1) // step + 1
    ends = np.cumsum(points)
    at = 0
    while at < len(text):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _PAIRS_AT_ONCE)))
        n = points[at:upto]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        first = np.repeat(starts[text[at:upto]], n)
        yield first + nth * np.repeat(step[at:upto], n), np.repeat(period[at:upto], n), first
        at = upto


def periodic_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, fewest: int = FEWEST_WORDS,
                  repeats: int = FEWEST_REPEATS) -> np.ndarray:
    """``start, end, period`` of all runs in several texts, ordered by start, then period.

    Text ``k`` is ``values[starts[k]:starts[k] + sizes[k]]`` and is followed by a
    value that occurs nowhere else.
    """
    common, found = None, [np.zeros((0, 3), np.int64)]
    for at, period, first in _grid(starts, sizes, fewest, repeats):
        alike = values[at] == values[at + period]
        at, period, first = at[alike], period[alike], first[alike]
        if not len(at):
            continue
        common = common or CommonPrefixes(values)
        end = at + period + common(at, at + period)
        # The run must begin early enough to be long enough, but after the grid point before.
        latest = np.minimum(at, end - np.maximum(fewest, repeats * period))
        earliest = np.maximum(first, at - (np.maximum(fewest, repeats * period) - period) + 1)
        on = np.flatnonzero(latest >= earliest)
        on = on[common(latest[on], latest[on] + period[on]) >= at[on] - latest[on]]
        at, period, end, low, high = at[on], period[on], end[on], np.maximum(earliest[on] - 1, first[on]), latest[on]
        # Halve the range in which the run begins: from there on, the words repeat up to the grid point.
        while (open_ := low < high).any():
            middle = (low + high) // 2
            reaches = common(middle, middle + period) >= at - middle
            high, low = np.where(open_ & reaches, middle, high), np.where(open_ & ~reaches, middle + 1, low)
        # One that begins before the earliest start was found from the grid point before.
        new = high >= earliest[on]
        found.append(np.stack([high, end, period], axis=1)[new])
    runs = np.concatenate(found)
    # A run also shows up under the multiples of its period; the smallest is its own.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _described(words: list[bytes], runs: np.ndarray, digest_only: bool) -> tuple:
    """The result columns of one text after its id."""
    lengths = runs[:, 1] - runs[:, 0]
    best = (None,) * 4
    if len(runs):
        share = lengths / runs[:, 2]
        near = np.flatnonzero(share >= share.max() * (1 - 1e-9))
        top = min(near.tolist(), key=lambda i: (-Fraction(int(lengths[i]), int(runs[i, 2])), runs[i, 0], runs[i, 2]))
        length, period = int(lengths[top]), int(runs[top, 2])
        best = int(runs[top, 0]), length, period, 1000 * length // period
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
    triples = np.stack([runs[:, 0], lengths, runs[:, 2]], axis=1).tolist()
    collapsed = b" ".join(words)
    if digest_only:
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in triples)
        return len(runs), *best, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(collapsed).hexdigest()
    return len(runs), *best, [{"start": s, "length": n, "period": p} for s, n, p in triples], collapsed.decode()


def find_periodic_runs(documents: DataFrame, digest_only: bool = False) -> DataFrame:
    """Find the periodic runs of every document and collapse each to its first period.

    A run is a stretch of words that all equal the word one ``period`` later, the
    smallest such period, that no neighbouring word extends. It counts from
    ``FEWEST_WORDS`` words and ``FEWEST_REPEATS`` periods on.

    Returns ``doc_id``, ``n_runs``; ``start``, ``length``, ``period`` and
    ``exponent_milli`` (1000 x length / period, rounded down) of the run with the
    most repeats, ties to the first start, then the smallest period, all null
    without a run; ``runs`` and the ``collapsed`` text, its words joined by single
    spaces. With ``digest_only``, ``runs_sha256`` (a line ``start,length,period`` for
    each run) and ``collapsed_sha256`` stand for the last two. Null and blank texts
    have no words and no runs. Rows that repeat an id are each searched.
    """
    content = ("runs_sha256 string, collapsed_sha256 string" if digest_only
               else "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    names = ["n_runs", "start", "length", "period", "exponent_milli", *(c.split()[0] for c in content.split(", ") if "_sha256" in c)]
    names = names if digest_only else [*names, "runs", "collapsed"]

    def searched(ids: list, texts: list[list[bytes]]) -> pd.DataFrame:
        sizes = np.array([len(t) for t in texts])
        starts = np.cumsum(sizes + 1) - sizes - 1
        numbers = defaultdict(count().__next__)
        values = np.fromiter(map(numbers.__getitem__, chain.from_iterable((*t, i) for i, t in enumerate(texts))), np.int64)
        runs = periodic_runs(values, starts, sizes)
        cuts = np.searchsorted(runs[:, 0], [*starts, len(values)])
        rows = [_described(t, runs[a:b] - [s, s, 0], digest_only) for t, s, a, b in zip(texts, starts, cuts, cuts[1:], strict=False)]
        out = pd.DataFrame({"doc_id": pd.array(ids, "Int64")})
        for k, name in enumerate(names):
            values = [r[k] for r in rows]
            out[name] = pd.array(values, "Int64") if k < 5 else pd.Series(values, dtype=object)
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids.append(doc_id)
                texts.append(encoded(text).split())
                held += len(texts[-1]) + 1
                if held >= _WORDS_AT_ONCE:
                    yield searched(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield searched(ids, texts)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        run, f"doc_id long, n_runs long, start long, length long, period long, exponent_milli long, {content}")
