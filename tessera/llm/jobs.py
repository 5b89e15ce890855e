"""Ready-to-run jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import class_model, licenses, neighbours, packing, piece_tokens, quality, token_alignment, toxicity
from tessera.llm import voronoi_join, web_archive
from tessera.llm import near_duplicates as near_duplicates_
from tessera.llm import personal_data as personal_data_
from tessera.session import load_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and a keep-or-drop verdict for every document."""
    return quality.quality_verdicts(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))


def piece_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return piece_tokens.token_digests(load_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens packed into training sequences of 2,048 tokens."""
    return packed(load_table(spark, tables_dir, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` packed with the byte-level vocabulary and its added tokens."""
    added = packing.added_tokens(tokenizer_file("byte_bpe_50k.json"))
    return packing.packing_table(docs, tokenizer_file("byte_bpe_50k.tiktoken"), added=added)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document under a class-based language model of the collection."""
    return class_model.language_model_table(load_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict for every document."""
    return toxicity.toxicity_table(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to a web archive and read back."""
    return web_archive.archive_table(load_table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    return neighbours.nearest(load_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicate documents that each document belongs to."""
    return near_duplicates_.duplicate_classes(load_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email addresses, IP addresses, card and phone numbers and other identifiers per document."""
    return personal_data_.personal_data_table(load_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.license_table(load_table(spark, tables_dir, "documents"))


def best_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every 50th vector, exactly."""
    return voronoi_join.best_rows(load_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of every document in the byte-level and the piece vocabulary match."""
    docs = load_table(spark, tables_dir, "documents")
    return token_alignment.alignment_table(docs, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
