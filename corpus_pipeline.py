"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; all
but the last return the columns of ``documents``. ``run`` writes every stage's
result as Parquet and gives the next stage what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebill.llm import exact_dedup, jaccard_join, mixing, packing, quality
from leasebill.llm.encoding import BYTE_VOCABULARY, vocabulary_path
from leasebill.llm.staging import read_table, staged


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out the documents that the quality classifier rejects."""
    net = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return docs.where(quality.quality_score(net)(F.col("text")) >= quality.ACCEPTED)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document for each text."""
    return exact_dedup.without_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return jaccard_join.one_of_each_class(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or thins out documents until each domain has its share of all tokens."""
    return mixing.mixed(docs, read_table(spark, folder, "labels"))


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every document in training sequences."""
    return packing.pack_documents(docs, vocabulary_path(BYTE_VOCABULARY))


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("mixing", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
