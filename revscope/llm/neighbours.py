"""Nearest neighbours through learned partitions.

A bounded sample of vectors forms a neighbour graph, which is cut into parts of
equal size by growing each part along its links and then moving vectors towards
the part most of their neighbours are in. A small softmax classifier learns the
part of a vector from its components. It places every row in its most probable
part and sends a query to its most probable parts until their probabilities
reach a mass that found nearly all true neighbours of sample vectors. Vectors
without close neighbours have flat probabilities and thus visit more parts.
Within a part the search is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.llm.words import checkpointed

SAMPLE_ROWS = 6000
PARTS = 24
GRAPH_LINKS = 10
CELL_ROWS = 20_000
WANTED_RECALL = 0.97
_MASSES = (0.5, 0.7, 0.8, 0.9, 0.95, 0.98, 0.99, 0.995, 0.999, 1.0)


def neighbour_graph(vectors: np.ndarray, links: int) -> np.ndarray:
    """Positions of each unit vector's nearest others, found in blocks."""
    rows = []
    for at in range(0, len(vectors), 1000):
        near = vectors[at:at + 1000] @ vectors.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -2
        rows.append(np.argsort(-near, axis=1, kind="stable")[:, :links])
    return np.concatenate(rows)


def balanced_parts(graph: np.ndarray, parts: int, sweeps: int = 5) -> np.ndarray:
    """Cut a neighbour graph into parts of nearly equal size with few links between them."""
    size = len(graph)
    room = -(-size // parts)
    part = np.full(size, -1)
    free = 0
    for p in range(parts):
        links, count = {}, 0
        while count < room and free < size:
            node = max(links, key=links.get) if links else free
            links.pop(node, None)
            if part[node] < 0:
                part[node] = p
                count += 1
                for other in graph[node].tolist():
                    if part[other] < 0:
                        links[other] = links.get(other, 0) + 1
            while free < size and part[free] >= 0:
                free += 1
    counts = np.bincount(part, minlength=parts)
    for _ in range(sweeps):
        for node in range(size):
            votes = np.bincount(part[graph[node]], minlength=parts)
            best = int(np.argmax(np.where(counts < 1.1 * room, votes, -1)))
            if votes[best] > votes[part[node]]:
                counts[part[node]] -= 1
                counts[best] += 1
                part[node] = best
    return part


@dataclass(frozen=True)
class Router:
    """A softmax classifier from unit vectors to parts, and the probability mass a query visits."""

    weights: np.ndarray
    mass: float

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        found = vectors @ self.weights[:-1] + self.weights[-1]
        found = np.exp(found - found.max(axis=1, keepdims=True))
        return found / found.sum(axis=1, keepdims=True)

    def visits(self, vectors: np.ndarray, mass: float | None = None) -> np.ndarray:
        """Which parts each query visits: the most probable ones that reach the mass."""
        share = self.probabilities(vectors)
        order = np.argsort(-share, axis=1, kind="stable")
        before = np.cumsum(np.take_along_axis(share, order, 1), axis=1) - np.take_along_axis(share, order, 1)
        chosen = np.zeros(share.shape, bool)
        np.put_along_axis(chosen, order, before < (self.mass if mass is None else mass), 1)
        return chosen


def learn_router(vectors: np.ndarray, parts: int = PARTS, wanted_recall: float = WANTED_RECALL) -> Router:
    """Fit the classifier on a sample's balanced parts and choose the mass by recall on the sample."""
    parts = max(1, min(parts, len(vectors) // 50))
    graph = neighbour_graph(vectors, min(GRAPH_LINKS, len(vectors) - 1)) if len(vectors) > 1 else np.zeros((len(vectors), 0), int)
    part = balanced_parts(graph, parts) if parts > 1 else np.zeros(len(vectors), int)
    weights = np.zeros((vectors.shape[1] + 1, parts))
    inputs, wanted = np.c_[vectors, np.ones(len(vectors))], np.eye(parts)[part]
    speed = np.zeros_like(weights)
    for _ in range(300 if parts > 1 else 0):
        error = wanted - Router(weights, 1.0).probabilities(vectors)
        speed = 0.9 * speed + inputs.T @ error / len(vectors) - 1e-4 * weights
        weights = weights + 2.0 * speed
    router = Router(weights, 1.0)
    if parts > 1:
        home = np.argmax(router.probabilities(vectors), axis=1)
        for mass in _MASSES:
            if np.take_along_axis(router.visits(vectors, mass), home[graph[:, :5]], 1).mean() >= wanted_recall:
                return Router(weights, mass if mass < 1 else 2.0)
    return Router(weights, 2.0)


def _unit(values: pd.Series) -> np.ndarray:
    rows = np.stack(values.to_numpy()).astype(np.float64)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """Exact nearest rows of one cell; a matrix product picks out rows, which are then measured one by one."""
    out = []
    if len(rows) and len(queries):
        ids, vectors = rows["vec_id"].to_numpy(np.int64), np.stack(rows["vector"].to_numpy()).astype(np.float64)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        unit = vectors / norms[:, None]
        for at in range(0, len(queries), 200):
            part = queries.iloc[at:at + 200]
            asked = np.stack(part["vector"].to_numpy()).astype(np.float64)
            near = _unit(part["vector"]) @ unit.T
            own = part["query_id"].to_numpy(np.int64)
            near[own[:, None] == ids[None]] = -np.inf
            k = min(count, len(ids))
            least = -np.partition(-near, k - 1, axis=1)[:, k - 1] - 1e-9
            for i, query in enumerate(own.tolist()):
                close = np.flatnonzero((near[i] >= least[i]) & np.isfinite(near[i]))
                score = (vectors[close] * asked[i]).sum(axis=1) / (norms[close] * np.sqrt((asked[i] * asked[i]).sum()))
                best = np.lexsort((ids[close], -score))[:count]
                out += [(query, v, s) for v, s in zip(ids[close][best].tolist(), score[best].tolist(), strict=True)]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, count: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``count`` nearest rows found for each query by cosine, never the query's own id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine in
    double precision), ties to the smaller id. Null or zero vectors, vectors with
    null or non-finite components, and rows without an id take no part; rows that
    repeat an id count once. All vectors must have the same length. The router
    learns from at most ``SAMPLE_ROWS`` rows, those with the lowest hash of their id.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.where(F.col(id_column).isNotNull() & fine & F.exists(vector, lambda x: x != 0))
                .select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector")).dropDuplicates(["vec_id"]))

    rows = usable(embeddings)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    if not len(sample):
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    router = learn_router(_unit(sample["vector"]))

    def place(batches):
        for pdf in batches:
            if len(pdf):
                yield pdf.assign(part=np.argmax(router.probabilities(_unit(pdf["vector"])), axis=1))

    def route(batches):
        for pdf in batches:
            if len(pdf):
                query, part = np.nonzero(router.visits(_unit(pdf["vector"])))
                yield pdf.iloc[query].rename(columns={"vec_id": "query_id"}).assign(part=part)

    def search(batches):
        at, held = None, []
        for batch in batches:
            for (part, cell, asks), some in batch.groupby(["part", "cell", "asks"]):
                if (part, cell) != at:
                    at, held = (part, cell), []
                if not asks:
                    held.append(some)
                elif held:
                    held = [pd.concat(held)] if len(held) > 1 else held
                    yield _nearest(some.rename(columns={"vec_id": "query_id"}), held[0], count)

    placed = checkpointed(rows.mapInPandas(place, "vec_id long, vector array<double>, part long"))
    sizes = {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}
    parts = router.weights.shape[1]
    cells = F.array(*(F.lit(-(-sizes.get(p, 1) // CELL_ROWS)).cast("long") for p in range(parts)))[F.col("part").cast("int")]
    held = placed.select("vec_id", "vector", "part", F.pmod(F.xxhash64("vec_id"), cells).alias("cell"), F.lit(False).alias("asks"))

    def found(routed: DataFrame) -> DataFrame:
        asked = routed.select("query_id", "vector", "part", F.explode(F.sequence(F.lit(0).cast("long"), cells - 1)), F.lit(True))
        # A cell's rows come first, then all queries stream past them, however many there are.
        met = held.union(asked).repartition("part", "cell").sortWithinPartitions("part", "cell", "asks")
        return met.mapInPandas(search, "query_id long, vec_id long, score double")

    wanted = usable(queries)
    first = checkpointed(found(wanted.mapInPandas(route, "query_id long, vector array<double>, part long")))
    filled = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= count).select(F.col("query_id").alias("vec_id"))
    short = wanted.join(filled, "vec_id", "left_anti")
    if not short.isEmpty():
        # Queries whose parts hold too few rows visit all parts.
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part")
        first = first.union(found(short.select(F.col("vec_id").alias("query_id"), "vector", every))).dropDuplicates(["query_id", "vec_id"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
