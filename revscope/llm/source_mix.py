"""Mix sources to target weights by entropy balancing.

Each document gets a rate, the number of times the mix takes it. Among all
rates that meet every source's target number of words and stay at most
``MAX_REPEATS``, entropy balancing picks those closest to one in relative
entropy. They are exponential tilts, ``min(MAX_REPEATS, exp(t * size))``, with
one tilt ``t`` per source, found by Newton steps on the convex dual. A step
needs two sums per source, taken over the counts of equal sizes. Rates are then
rounded to whole copies, largest documents first, each rounding making up for
the error so far, in cells of bounded size.

The list of sources (names and totals) is held by the driver; documents never are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.words import checkpointed, columns_ddl, encoded

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
CELL_ROWS = 1000
TOLERANCE = 1e-6
_MAX_STEPS = 60


def targets(sizes: np.ndarray, weights: np.ndarray, max_repeats: float = MAX_REPEATS) -> np.ndarray:
    """Share the total size by weight; what a full source cannot take is shared again among the rest."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    limits, full = max_repeats * sizes, np.zeros(len(sizes), bool)
    while True:
        rest = sizes.sum() - limits[full].sum()
        share = np.where(full, limits, rest * weights / max(weights[~full].sum(), 1e-300))
        above = ~full & (share > limits)
        if not above.any():
            return share
        full |= above


def tilted_rates(sizes: np.ndarray, tilt: np.ndarray | float, max_repeats: float = MAX_REPEATS) -> np.ndarray:
    return np.exp(np.minimum(tilt * np.asarray(sizes, float), np.log(max_repeats)))


def _solve_tilts(counts: DataFrame, sources: pd.DataFrame, max_repeats: float) -> np.ndarray:
    """One tilt per source, so that the tilted sizes sum to its target."""
    spark = counts.sparkSession
    open_ = ((sources["target"] < max_repeats * sources["source_size"] * (1 - TOLERANCE)) & (sources["source_size"] > 0)).to_numpy()
    scale = 1.0 / np.maximum(sources["source_size"] / np.maximum(sources["n_docs"], 1), 1e-9).to_numpy()
    tilt, low, high = np.where(open_, 0.0, np.inf), np.full(len(sources), -np.inf), np.full(len(sources), np.inf)
    target = sources["target"].to_numpy()
    for _ in range(_MAX_STEPS):
        if not open_.any():
            break
        now = spark.createDataFrame([(int(i), float(tilt[i])) for i in np.flatnonzero(open_)], "source_no long, tilt double")
        power = F.col("tilt") * F.col("size")
        rate = F.least(F.exp(F.least(power, F.lit(float(np.log(max_repeats))))), F.lit(float(max_repeats)))
        sums = (counts.join(F.broadcast(now), "source_no").groupBy("source_no")
                .agg(F.sum(F.col("n") * F.col("size") * rate).alias("value"),
                     F.sum(F.when(power < float(np.log(max_repeats)), F.col("n") * F.col("size") * F.col("size") * rate).otherwise(0.0)).alias("slope"))
                .collect())
        for r in sums:
            i, gap = r.source_no, target[r.source_no] - r.value
            low[i], high[i] = (tilt[i], high[i]) if gap > 0 else (low[i], tilt[i])
            if abs(gap) <= TOLERANCE * max(target[i], 1.0):
                open_[i] = False
                continue
            step = tilt[i] + gap / r.slope if r.slope > 0 else np.nan
            if not low[i] < step < high[i]:
                step = (low[i] + high[i]) / 2 if np.isfinite(low[i] + high[i]) else tilt[i] + np.sign(gap) * max(scale[i], abs(tilt[i]))
            tilt[i] = step
    return tilt


def _copies(pdf: pd.DataFrame, max_repeats: int, keep: tuple[str, ...] = ()) -> pd.DataFrame:
    """Whole copies for one cell: each document rounds so as to cancel the error left by larger ones."""
    pdf = pdf.sort_values(["size", "doc_id", "row"], ascending=[False, True, True])
    size = pdf["size"].to_numpy(np.int64)
    tilt = float(pdf["tilt"].iat[0])
    rate = np.full(len(size), float(max_repeats)) if np.isinf(tilt) else tilted_rates(size, tilt, max_repeats)
    copies, owed = np.zeros(len(size), np.int64), 0.0
    for i, (s, r) in enumerate(zip(size.tolist(), rate.tolist(), strict=True)):
        if s:
            low = int(r)
            owed += s * r
            copies[i] = low + (low < max_repeats and owed - low * s > s / 2)
            owed -= int(copies[i]) * s
        else:
            copies[i] = 1
    return pdf.assign(copies=copies, rate=rate)[["row", "doc_id", "size", "source_no", "rate", "copies", *keep]]


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, keep: tuple[str, ...] = ()) -> DataFrame:
    """How many copies of each document the mix takes.

    A document's size is its number of words (null text: 0). Sources in code
    point order, null last, weigh ``weights`` in turn and share the size of all
    documents; a target stops at ``max_repeats`` times its source's size.
    Returns one row per input row: ``doc_id``, ``size``, ``source_size``,
    ``target``, ``taken`` (``copies * size``), ``copies``, ``rate`` and the input columns
    that ``keep`` names. Documents
    without words are taken once and count nothing. Reruns give the same copies,
    except which of several rows with equal id and size is repeated.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"row": pdf["row"], "doc_id": pdf["doc_id"].astype("Int64"), "source": pdf["source"],
                                "size": [len(encoded(t).split()) for t in pdf["text"]], **{c: pdf[c] for c in keep}})

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("doc_id"),
                            F.col(source_column).cast("string").alias("source"), F.col(text_column).alias("text"), *keep)
    carried = columns_ddl(documents, keep)
    sized = checkpointed(rows.mapInPandas(measure, "row long, doc_id long, source string, size long" + carried))
    found = sized.groupBy("source").agg(F.sum("size"), F.count(F.lit(1))).collect()
    sources = pd.DataFrame(sorted((tuple(r) for r in found), key=lambda r: (r[0] is None, r[0] or "")),
                           columns=["source", "source_size", "n_docs"])
    if len(sources):
        sources["target"] = targets(sources["source_size"].to_numpy(), np.resize(weights, len(sources)), max_repeats)
    numbered = documents.sparkSession.createDataFrame(
        [(r.source, i, int(r.source_size), float(r.target), -(-int(r.n_docs) // CELL_ROWS)) for i, r in enumerate(sources.itertuples())],
        "source string, source_no long, source_size long, target double, cells long")
    placed = sized.join(F.broadcast(numbered), sized["source"].eqNullSafe(numbered["source"])).drop("source")
    counts = checkpointed(placed.groupBy("source_no", "size").agg(F.count(F.lit(1)).alias("n")))
    tilt = _solve_tilts(counts, sources, max_repeats) if len(sources) else np.zeros(0)
    tilts = documents.sparkSession.createDataFrame([(i, float(t)) for i, t in enumerate(tilt)], "source_no long, tilt double")
    copies = (placed.join(F.broadcast(tilts), "source_no")
              .groupBy("source_no", F.pmod(F.xxhash64(F.coalesce("doc_id", "row")), F.col("cells")).alias("cell"))
              .applyInPandas(lambda pdf: _copies(pdf, max_repeats, keep),
                             "row long, doc_id long, size long, source_no long, rate double, copies long" + carried))
    return copies.join(F.broadcast(numbered), "source_no").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate", *keep)
