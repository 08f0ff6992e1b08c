"""The operators applied to whole tables, each with its production parameters.

Every function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.llm import copied_passages as passages
from tariffscope.llm import exact_dedup, extraction, mixing, ngram_join, packing, prefix_forest, quality
from tariffscope.llm import repeated_bytes as strings
from tariffscope.llm import vector_links as vectors


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row of each group of equal texts stays."""
    groups = exact_dedup.copy_groups(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at target weights takes."""
    mix = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "source", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"))


def placed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of the documents lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.cut_documents(docs)
    narrow = pieces.select("doc_id", "piece", "start", F.col("length").cast("long"),
                           F.crc32("ids").alias("ids_crc32"), "shard", "nth")
    return packing.place_pieces(narrow).withColumn("offset", F.col("offset").cast("long"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return placed_pieces(_table(spark, tables_dir, "documents"))


def copied_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the passages of 50 words that an earlier document has."""
    left = passages.drop_copied_passages(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the strings of 100 bytes that occur earlier."""
    left = strings.drop_repeated_bytes(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings whose cosine is at least 0.95."""
    return vectors.similar_vectors(_table(spark, tables_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings by inner product of every twentieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return prefix_forest.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and classes of all documents whose sets of five-word n-grams are similar by 0.8 or more."""
    return ngram_join.similar_documents(_table(spark, tables_dir, "documents"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.main_texts(_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of every document to be fit for training, and whether it stays."""
    return quality.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
