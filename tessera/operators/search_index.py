"""A search index over documents, kept as sorted tables, and the searches that read it.

``terms`` holds the term index sorted by term and field, ``values`` a digest of every field value sorted
by digest, and ``documents`` the number of tokens of each document.  Searches filter the sorted column,
so Parquet's statistics let them skip all files and row groups without a match; no search reads a
document again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import word_tokens
from tessera.operators.documents import flatten, term_index
from tessera.operators.ordering import with_positions

#: How much repeated terms count, and how much a document's length does.
REPEATS, LENGTH = 1.2, 0.75


def build_index(docs: DataFrame, folder: str) -> None:
    """Write the index of ``docs`` (doc_id, index_name, fields) to a fresh folder."""
    terms = term_index(docs).repartitionByRange("term", "field", "doc_id")
    terms.sortWithinPartitions("term", "field", "doc_id").write.parquet(f"{folder}/terms")
    values = flatten(docs).where("value is not null").select(F.sha2("value", 256).alias("digest"), "doc_id", "index_name").distinct()
    values.repartitionByRange("digest", "doc_id").sortWithinPartitions("digest", "doc_id").write.parquet(f"{folder}/values")
    tokens = F.aggregate(F.map_values("fields"), F.lit(0).cast("bigint"), lambda n, v: n + F.coalesce(F.size(word_tokens(v)), F.lit(0)))
    sizes = docs.select("doc_id", "index_name", F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(0)).alias("tokens"))
    sizes.repartitionByRange("doc_id").sortWithinPartitions("doc_id").write.parquet(f"{folder}/documents")


@dataclass
class SearchIndex:
    """The index in ``folder``."""

    spark: SparkSession
    folder: str

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def field_term(self, field: str, term: str) -> DataFrame:
        """Documents whose named field holds ``term`` among its tokens."""
        return self._table("terms").where((F.col("term") == term.lower()) & (F.col("field") == field)).select("doc_id", "index_name")

    def prefix_value(self, prefix: str | None = None, value: str | None = None) -> DataFrame:
        """Documents with a token starting with ``prefix`` in any field and a field equal to ``value``;
        without one of the two, that condition is left out."""
        found = self._table("documents").select("doc_id", "index_name")
        if prefix is not None:
            found = self._table("terms").where(F.col("term").startswith(prefix.lower())).select("doc_id", "index_name").distinct()
        if value is None:
            return found
        equal = self._table("values").where(F.col("digest") == F.sha2(F.lit(value), 256)).select("doc_id", "index_name")
        return equal if prefix is None else equal.join(found, "doc_id", "left_semi")

    def ranked(self, query: str) -> DataFrame:
        """Documents with at least one token of ``query``, best first (Okapi BM25 over all fields together).

        A term weighs more the fewer documents hold it; repeats count less and less, and the more so the
        longer the document.  Gives doc_id, index_name, matched (different query terms), score, position.
        """
        tokens = self.spark.range(1).select(F.array_distinct(word_tokens(F.lit(query)))).first()[0]
        hits = self._table("terms").where(F.col("term").isin(tokens) if tokens else F.lit(False))
        found = hits.groupBy("term", "doc_id", "index_name").agg(F.sum("occurrences").alias("f"))
        holders = found.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
        sizes = self._table("documents").where("tokens > 0")
        whole = sizes.agg(F.count(F.lit(1)).alias("all_docs"), F.avg("tokens").alias("mean_tokens"))
        rare = F.log1p((F.col("all_docs") - F.col("n") + 0.5) / (F.col("n") + 0.5))
        room = REPEATS * (1 - LENGTH + LENGTH * F.col("tokens") / F.col("mean_tokens"))
        scored = found.join(F.broadcast(holders), "term").join(sizes.select("doc_id", "tokens"), "doc_id").crossJoin(F.broadcast(whole))
        best = scored.groupBy("doc_id", "index_name").agg(
            F.count(F.lit(1)).cast("int").alias("matched"), F.sum(rare * F.col("f") * (REPEATS + 1) / (F.col("f") + room)).alias("score")
        )
        # Sums of equal terms in another order differ in their last digits.
        return with_positions(best, [F.desc(F.round("score", 9)), "doc_id"], "position")
