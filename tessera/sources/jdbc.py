"""Relational databases over JDBC.

Reads split on a numeric column so that several tasks read in parallel, and the filter is given
as a Column condition so Spark sends it to the database instead of fetching every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
    where: Column | None = None,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A table read in ``partitions`` ranges of ``partition_column``; ``where`` is pushed down."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    df = reader.load()
    return df.where(where) if where is not None else df


def append_table(
    df: DataFrame,
    url: str,
    table: str,
    column_types: str | None = None,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Append rows, creating the table with ``column_types`` (``"name VARCHAR(64), n INT"``)."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
