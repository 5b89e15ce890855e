"""File sources and sinks: text, delimited, JSON and Parquet, partitioned and bucketed layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_lines(spark: SparkSession, path: str, whole_text: bool = False) -> DataFrame:
    """One row per line (``value``), or one per file with ``whole_text``; LF and CRLF both end a line."""
    return spark.read.text(path, wholetext=whole_text)


def delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = False, schema=None) -> DataFrame:
    """Delimited text with a declared schema, or positional strings when none is given."""
    reader = spark.read.option("sep", sep).option("header", header)
    return reader.schema(schema).csv(path) if schema is not None else reader.csv(path)


def json_lines(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """JSON lines; an absent field reads as null."""
    reader = spark.read
    return reader.schema(schema).json(path) if schema is not None else reader.json(path)


def json_column(df: DataFrame, col: str, schema: str, alias: str = "r") -> DataFrame:
    """A column of JSON text expanded into nested columns."""
    return df.withColumn(alias, F.from_json(F.col(col), schema))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Rows are first gathered by ``partition_by``, so that a folder gets few files; the shuffle
    splits large folders among several tasks."""
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).json(path)


def write_text(df: DataFrame, col: str, path: str, mode: str = "errorifexists") -> None:
    """One line per row from one column rendered as text, each ended by ``\n``."""
    df.select(F.col(col).cast("string").alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def merged_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Parquet files under ``root`` with their schemas merged and ``key=value`` folders as columns."""
    return spark.read.option("mergeSchema", "true").parquet(root)


def bucketed_table(
    df: DataFrame, table: str, buckets: int, by: list[str], sort_by: list[str] | None = None,
    partition_by: list[str] | None = None, path: str | None = None,
) -> None:
    """Save as a bucketed catalog table so later joins and aggregates on ``by`` skip the shuffle.
    Rows are gathered by bucket first, so that a bucket gets few files."""
    bucket = F.pmod(F.hash(*by), F.lit(buckets))
    gathered = df.withColumn("_bucket", bucket).hint("rebalance", "_bucket").drop("_bucket")
    writer = gathered.write.mode("overwrite").bucketBy(buckets, *by)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.format("parquet").saveAsTable(table)


def query_file(spark: SparkSession, fmt: str, path: str, select: str = "*") -> DataFrame:
    """SQL straight over a file, without registering a table."""
    return spark.sql(f"SELECT {select} FROM {fmt}.`{path}`")
