"""Bounded, evenly drawn samples of labelled documents for training small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, allowed: Column | None = None) -> DataFrame:
    """At most ``rows`` labelled documents as (doc_id, text, label), the same ones in every run.

    Documents are drawn by a hash of their id, each class up to half of the sample, so that a rare
    class is well represented.  Rows without id or label are left out, and a repeated id counts
    once.  ``allowed`` is a condition on ``doc_id``.  The drawn ids are few, whatever the size of the
    tables, so they are broadcast to the scan of the documents.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    if allowed is not None:
        known = known.where(allowed)
    one = known.groupBy("doc_id").agg(F.max(F.col(label)).cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    drawn = [one.where(F.col("label") == c).orderBy(*order).limit(rows // 2) for c in (0, 1)]
    ids = drawn[0].unionByName(drawn[1])
    text = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    return text.dropDuplicates(["doc_id"])
