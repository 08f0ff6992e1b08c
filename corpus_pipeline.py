"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  ``run`` stores
every stage's result in the session's shared checkpoint folder and reads it
back, so a lost executor never costs more than one stage.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffscope.llm import exact_dedup, mixing, ngram_join, packing, quality
from tariffscope.llm.store import stored


def fit_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that are junk or toxic."""
    return quality.drop_unfit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.drop_near_copies(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the target weight of its source asks for."""
    return mixing.take_mix(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of at most 2048; ``ids`` holds them."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", fit_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", dissimilar_documents),
    ("mixing sources to target weights", mixed_documents),
    ("best-fit packing", packed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of what is left of ``documents`` after all stages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
