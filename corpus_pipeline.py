"""From raw documents to packed training sequences, in stages that each store their result.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is stored and read again
before the next stage.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import near_duplicates, personal_data, quality, toxicity
from tessera.llm.jobs import packed
from tessera.session import load_table, new_run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity machine does not reject."""
    return toxicity.drop_toxic(docs, load_table(spark, tables_dir, "labels"))


def remove_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.drop_low_quality(docs, load_table(spark, tables_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by the names of their kinds."""
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality rules", remove_low_quality),
    ("near duplicates", remove_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
