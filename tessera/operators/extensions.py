"""Extension points for a user's own Python logic, each on the vectorised (Arrow) path.

* :func:`register_average` registers a grouped-aggregate pandas UDF callable from SQL.
* :func:`mergeable_aggregate` runs a user aggregator with a vectorised ``partial`` step (one
  state row per key and batch) and a vectorised ``final`` merge of those small states after a
  shuffle by key, so a key with very many rows is combined before the shuffle, like a built-in
  partial aggregate.
* :func:`map_rows`, :func:`map_partitions` and :func:`foreach_partition` cover per-row and
  per-partition user code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def register_average(spark: SparkSession, name: str = "my_average"):
    """Register ``name(x)``: the mean of the non-null values of a group as DOUBLE, null for a
    group without values.  Grouped-aggregate pandas UDFs have no partial step, so prefer the
    built-in ``avg`` for very large groups; this is the hook for custom logic."""

    @F.pandas_udf(T.DoubleType())
    def average(values: pd.Series) -> float:
        present = values.dropna()
        if present.empty:
            return None
        return float(present.astype("float64").sum() / len(present))

    spark.udf.register(name, average)
    return average


def mergeable_aggregate(
    df: DataFrame,
    keys: list[str],
    partial: Callable[[pd.DataFrame], pd.DataFrame],
    final: Callable[[pd.DataFrame], pd.DataFrame],
    state_schema: str,
    result_schema: str,
) -> DataFrame:
    """A user aggregate over whole records whose result does not depend on how rows are split.

    ``partial(rows)`` turns one Arrow batch of rows (any keys) into one state row per key, with
    the key columns and the ``state_schema`` columns.  ``final(states)`` merges state rows into one
    result row per key (key columns and ``result_schema`` columns); it receives every state of
    each key it sees.  States are built in ``mapInPandas`` before the shuffle, so a key with very
    many rows sends one small state per batch; the states are then hash-partitioned and sorted by
    key and merged batch by batch, with the states of the last key carried over to the next batch.
    """
    types = dict(df.dtypes)
    key_schema = ", ".join(f"{k} {types[k]}" for k in keys)

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield partial(pdf)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for pdf in batches:
            if not len(pdf):
                continue
            pdf = pdf if rest is None else pd.concat([rest, pdf], ignore_index=True)
            last = pdf[keys].iloc[-1]
            open_ = ((pdf[keys] == last) | (pdf[keys].isna() & last.isna())).all(axis=1)
            if not open_.all():
                yield final(pdf[~open_])
            rest = pdf[open_]
        if rest is not None:
            yield final(rest)

    states = df.mapInPandas(partials, f"{key_schema}, {state_schema}")
    return states.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(merge, f"{key_schema}, {result_schema}")


def map_rows(df: DataFrame, fn: Callable[[pd.Series], pd.Series], col: str, return_type: str, name: str) -> DataFrame:
    """Add ``name = fn(col)`` computed one Arrow batch at a time."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(name, udf(F.col(col)))


def map_partitions(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of each partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def foreach_partition(
    df: DataFrame,
    open_writer: Callable[[], Any],
    write: Callable[[Any, Any], None],
    close: Callable[[Any], None],
    abort: Callable[[Any], None] | None = None,
) -> None:
    """Executor-side output with one resource (connection, file) per partition.

    ``close`` commits the partition's output after its last row; when writing fails, ``abort``
    (or, without one, ``close``) releases the resource and the error fails the task, which Spark
    retries.
    """

    def run(rows):
        resource = open_writer()
        try:
            for row in rows:
                write(resource, row)
        except BaseException:
            (abort or close)(resource)
            raise
        close(resource)

    df.foreachPartition(run)
