"""From raw documents to token ids for language-model training.

``STAGES`` lists the stages in order. Each is a function of
``(spark, docs, tables_dir)`` and returns a DataFrame that is written as Parquet
and read again as the next stage's ``docs``. All but the last return the
columns of ``docs``, whatever further ones there are. Every row is a document of
its own, also where ids repeat or are null: of equal rows one stays.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm.encoding import encode_documents
from revscope.llm.exact_dedup import exact_duplicates
from revscope.llm.quality import ACCEPTED, learn_quality
from revscope.llm.simhash_dedup import near_duplicates
from revscope.llm.source_mix import mix_sources
from revscope.session import checkpoint_root
from revscope.sources.tables import read_table


def _placed(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc`` beside its ``place``, the file and row number that name it in every later read."""
    try:
        file = docs.metadataColumn("_metadata")
        return docs.select(F.struct("*").alias("doc"), F.concat_ws(":", file["row_index"], file["file_path"]).alias("place"))
    except AnalysisException:
        # Not read from Parquet: rows get a place by being written.
        path = f"{checkpoint_root(docs.sparkSession)}/corpus-rows-{uuid.uuid4().hex}"
        docs.write.parquet(path)
        return _placed(docs.sparkSession.read.parquet(path))


def _texts(placed: DataFrame) -> DataFrame:
    return placed.select("doc.doc_id", "doc.text", "doc.source", "place")


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the learned quality score rejects."""
    model = learn_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= ACCEPTED)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    placed = _placed(docs)
    kept = exact_duplicates(_texts(placed), keep=("place",)).where("kept")
    return placed.join(kept.select("place"), "place", "left_semi").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group with linked fingerprints."""
    placed = _placed(docs)
    groups = near_duplicates(_texts(placed), keep=("place",)).groupBy("root")
    first = groups.agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "place")).alias("first"))
    return placed.join(first.select("first.place"), "place", "left_semi").select("doc.*")


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source reaches its share of words."""
    placed = _placed(docs)
    copies = mix_sources(_texts(placed), keep=("place",)).where("copies > 0").select("place", "copies")
    return placed.join(copies, "place").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_documents(docs, keep=("lang", "source")).drop("decoded")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("source mix", balance_sources),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written below the shared checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
