"""Exact duplicates by sorting content.

Each text is normalised by deleting its ASCII white space. Sampled splitters
range-partition the normalised bytes, each partition is sorted (spilling to
disk as needed), and equal texts then stand side by side, where neighbours are
compared in full. The splitters hold only a text's first bytes, a hash and the
document id, so a sample stays small however long the texts are, and a text
with very many copies spreads over several partitions. A run of equal texts is
named by its SHA-256, which joins the parts of a run that splitters cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.words import checkpointed, columns_ddl, encoded

HEAD_BYTES = 16


def _normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(2).to_pylist()
        contents = [b"".join(encoded(t).split()) for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([len(t or "") for t in texts], pa.int64()),
             pa.array([c[:HEAD_BYTES] for c in contents], pa.binary()),
             pa.array([xxhash.xxh64_intdigest(c) - (1 << 63) for c in contents], pa.int64()), pa.array(contents, pa.binary()), *batch.columns[3:]],
            names=["row", "doc_id", "n_chars", "head", "mark", "content", *batch.schema.names[3:]])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    previous, digest = None, ""
    for batch in batches:
        digests = []
        for content in batch.column(3).to_pylist():
            if content != previous:
                previous, digest = content, hashlib.sha256(content).hexdigest()
            digests.append(digest)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), pa.array(digests, pa.string()), *batch.columns[4:]],
                                         names=["row", "doc_id", "n_chars", "text_sha256", *batch.schema.names[4:]])


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Which row of each group of equal texts stays.

    Texts are equal when they are identical without ASCII white space; a null
    text counts as empty. The row with the most characters stays, then the one
    with the smallest id (null ids last); of rows equal in both, one stays.
    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256`` and the input columns that ``keep`` names. Other input
    columns are not read.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("doc_id"),
                            F.col(text_column).cast("string").alias("text"), *keep)
    carried = columns_ddl(documents, keep)
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (rows.mapInArrow(_normalised, "row long, doc_id long, n_chars long, head binary, mark long, content binary" + carried)
               .repartitionByRange(partitions, "head", "mark", "doc_id")
               .sortWithinPartitions("head", "mark", "content"))
    runs = checkpointed(ordered.select("row", "doc_id", "n_chars", "content", *keep).mapInArrow(
        _runs, "row long, doc_id long, n_chars long, text_sha256 string" + carried).withColumn("part", F.spark_partition_id()))
    # A text's copies stay apart by partition: only one row for each part of a run meets the others.
    parts = runs.groupBy("text_sha256", "part").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct((-F.col("n_chars")).alias("length"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first"))
    best = parts.groupBy("text_sha256").agg(F.sum("n").alias("group_size"), F.min("first").alias("best"))
    decided = parts.select("text_sha256", "part").join(best, "text_sha256")
    return runs.join(decided, ["text_sha256", "part"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256", *keep)
