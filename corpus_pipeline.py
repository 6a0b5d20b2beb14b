"""Prepare a text corpus for training: from raw documents to packed token sequences.

``STAGES`` run in order. Each takes (spark, docs, folder) and returns a
DataFrame, which is written as Parquet and read again as the next one's ``docs``.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdlake.llm import language, packing, quality, simhash
from herdlake.llm.queries import vocabulary
from herdlake.operators.partitioning import materialize
from herdlake.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are too short, repeat themselves, or hold little but lines common on their host."""
    return quality.keep_good(docs)


def language_id(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents without letters or far from every known language; without labelled ones, no language is known."""
    found = language.identify(docs, language.fit(docs), into="_language")
    return found.where("_language.accepted").drop("_language")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into token sequences of equal length."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_id),
    ("near-duplicates", near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
