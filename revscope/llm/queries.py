"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revscope.llm.encoding import encode_documents
from revscope.llm.exact_dedup import exact_duplicates
from revscope.llm.license_scan import find_licenses
from revscope.llm.neighbours import nearest_neighbours
from revscope.llm.packing import pack_documents
from revscope.llm.quality import learn_quality, score_quality
from revscope.llm.secret_scan import find_secrets
from revscope.llm.simhash_dedup import near_duplicates
from revscope.llm.source_mix import mix_sources
from revscope.llm.substring_dedup import remove_repeated_passages
from revscope.sources.tables import read_table


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left in each document once passages of earlier documents are removed."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents"), digest_only=True)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is taken so that its source reaches its share of the mix."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-identical documents by fingerprint."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learned from preferences between labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    return score_quality(documents, learn_quality(documents, read_table(spark, tables_dir, "labels")))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the decoded text."""
    return encode_documents(read_table(spark, tables_dir, "documents"), digest_only=True)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document, by pattern and by learned format."""
    return find_secrets(read_table(spark, tables_dir, "documents"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return find_licenses(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest vectors of every fiftieth vector, searched among all."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of each document lie in training sequences of 2,048."""
    return pack_documents(read_table(spark, tables_dir, "documents"), digest_only=True)
