"""Hard-negative mining: rows of another label that score close below an anchor's positives.

Rows lie in blocks by a hash of their id, and every anchor visits every block.
A block searches by falling thresholds. Its index holds only the leading
dimensions: the rest is left out while the length of what remains is too short to
reach the threshold alone. Partial scores add up over the indexed dimensions,
rows whose remaining length cannot lift them to the threshold are pruned, and the
others are scored in full. The threshold then falls, and the index takes in
further dimensions, until the anchor's windows are full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.llm.words import checkpointed

BLOCK_ROWS = 50_000
FEWEST_BLOCKS = 32
# Thresholds as shares of the highest score that the lengths of anchor and rows allow.
THRESHOLDS = (0.8, 0.6, 0.45, 0.35, 0.25, 0.15, 0.05, -np.inf)
_ANYTHING = 1 << 62
_PAIRS = 4_000_000
_HITS = "anchor_id long, ids array<long>, scores array<long>"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of one matrix; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


class Block:
    """Some of the rows, searchable for the best scores within windows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        self.order = np.argsort(-np.square(vectors).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.rest = self._lengths(self.vectors)
        self.longest = self.rest[0].max()

    @staticmethod
    def _lengths(vectors: np.ndarray) -> np.ndarray:
        """Length of each vector from every dimension on; the last row is zero."""
        squares = np.cumsum(np.square(vectors[:, ::-1]), axis=1)[:, ::-1]
        return np.sqrt(np.vstack([squares.T, np.zeros(len(vectors))]))

    def _indexed(self, threshold: float) -> int:
        """How many leading dimensions the index needs: without them no row reaches the threshold."""
        short = np.flatnonzero(self.rest.max(axis=1) < threshold * self.longest)
        return int(short[0]) if len(short) else self.vectors.shape[1]

    def best(self, anchors: pd.DataFrame, count: int, same_label: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(anchor id, row ids, scores)``: the ``count`` best rows of every window of each anchor."""
        vectors = _matrix(anchors["vector"], len(self.order))[:, self.order]
        rest = self._lengths(vectors)
        wanted = list(zip(anchors["vec_id"], anchors["label"], anchors["lows"], anchors["highs"], strict=True))
        partial, depth, open_ = np.zeros((len(vectors), len(self.ids))), 0, np.arange(len(vectors))
        for share in THRESHOLDS:
            reach, before = self._indexed(share), depth
            depth = max(depth, reach)
            partial[open_] += vectors[open_, before:depth] @ self.vectors[:, before:depth].T
            unfilled = []
            for i in open_:
                own, label, lows, highs = wanted[i]
                threshold = share * rest[0, i] * self.longest if rest[0, i] * self.longest else -np.inf
                # Scores are whole numbers, so one is more than any rounding of the lengths.
                found = np.flatnonzero(partial[i] + rest[depth, i] * self.rest[depth] >= threshold - 1)
                found = found[((self.labels[found] == label) == same_label) & (self.ids[found] != own)]
                scores = self.vectors[found].astype(np.int64) @ vectors[i].astype(np.int64)
                order = np.lexsort((self.ids[found], -scores))
                found, scores = found[order], scores[order]
                picked, full = np.zeros(len(found), bool), True
                for low, high in zip(lows, highs, strict=True):
                    inside = np.flatnonzero((scores <= high) & (scores >= max(low, threshold)))[:count]
                    picked[inside] = True
                    full &= len(inside) == count or threshold <= low
                if full or share == THRESHOLDS[-1]:
                    yield own, self.ids[found[picked]], scores[picked]
                else:
                    unfilled.append(i)
            open_ = np.array(unfilled, int)
            if not len(open_):
                return


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, width: int, count: int, same_label: bool) -> DataFrame:
    """``(anchor_id, vec_id, score)``: each block's best rows for the windows of every anchor."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, rows, block = None, [], None
        for batch in batches:
            for (number, asks), part in batch.groupby(["block", "asks"]):
                if number != at:
                    at, rows, block = number, [], None
                if not asks:
                    rows.append((part["vec_id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"], width)))
                    continue
                if not rows:
                    continue
                if block is None:
                    ids, labels, vectors = map(np.concatenate, zip(*rows, strict=True))
                    first = np.r_[True, ids[1:] != ids[:-1]]
                    block = Block(ids[first], labels[first], vectors[first])
                step = max(1, _PAIRS // len(block.ids))
                for start in range(0, len(part), step):
                    yield pd.DataFrame(block.best(part.iloc[start:start + step], count, same_label), columns=["anchor_id", "ids", "scores"])

    number = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    nothing = F.lit(None).cast("array<long>")
    held = rows.select(number.alias("block"), F.lit(False).alias("asks"), "vec_id", "label", "vector", nothing.alias("lows"), nothing.alias("highs"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"),
                           "vec_id", "label", "vector", "lows", "highs")
    # A block's rows come first, then the anchors stream past them.
    placed = held.union(asked).repartition(blocks, "block").sortWithinPartitions("block", "asks", "vec_id", "label", "vector")
    return (placed.mapInPandas(run, _HITS).select("anchor_id", F.explode(F.arrays_zip("ids", "scores")).alias("hit"))
            .select("anchor_id", F.col("hit.ids").alias("vec_id"), F.col("hit.scores").alias("score")))


def _ranked(hits: DataFrame, keys: list[str], count: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """The best-scoring rows of other labels within a window below each positive of each anchor.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Components are scaled and
    rounded down to whole numbers, so that scores (inner products) are exact and
    ties are real; ties go to the smaller id. An anchor's positives are its best
    rows of the same label. ``window`` gives the lowest and highest score of a
    negative in percent of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``; fewer rows where fewer qualify. Rows
    with a null id or label, no vector, or a null or non-finite component take no
    part. Of rows that repeat an id, the one with the smallest label, then vector,
    counts. Missing components at the end of a shorter vector count as zero.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"), is_anchor.alias("is_anchor")))
    total, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks = max(FEWEST_BLOCKS, -(-total // BLOCK_ROWS))
    # One row per id here too, so that its windows are its own.
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.*")

    everything = anchors.withColumns({"lows": F.array(F.lit(-_ANYTHING)), "highs": F.array(F.lit(_ANYTHING))})
    liked = checkpointed(_ranked(_search(rows, everything, blocks, width, positives, True), ["anchor_id"], positives)
                         .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    share = lambda percent: F.col("positive_score").cast("decimal(38,0)") * percent / 100
    windows = liked.withColumns({"low": F.ceil(share(window[0])).cast("long"), "high": F.floor(share(window[1])).cast("long")}).where("low <= high")
    asked = anchors.join(windows.groupBy(F.col("anchor_id").alias("vec_id"))
                         .agg(F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs")), "vec_id")
    hits = _search(rows, asked, blocks, width, negatives, False).join(windows, "anchor_id").where("score between low and high")
    return _ranked(hits, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
