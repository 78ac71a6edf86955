"""From raw documents to packed training sequences, one stored table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.exact_dedup import drop_copies
from strata.llm.near_dedup import drop_near_copies
from strata.llm.packing import packing_plan
from strata.llm.personal_data import find_personal_data, mask
from strata.llm.quality import judge_quality, trusted_documents
from strata.llm.staging import staged
from strata.sources.landed import read_landed


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs, trusted_documents(spark, sf_dir)).filter("kept").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of similar texts."""
    return drop_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of each personal identifier in its place."""
    found = find_personal_data(docs)
    return found.withColumn("text", mask(found["text"], found["spans"])).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4,096 tokens."""
    return packing_plan(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_version),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_landed(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
