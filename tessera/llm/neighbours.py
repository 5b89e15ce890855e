"""Nearest vectors by inner product with a hash-prefix forest.

A tree gives every vector a long string of hash bits (on which side of random planes it lies) and
keeps the strings as a sorted array, in which any prefix is one range.  A query starts at its longest
matching prefixes and goes up in all trees together, one bit at a time, until the ranges hold enough
vectors.  Those candidates are compared exactly.

The rows are dealt into blocks of fixed size with a forest each.  All queries visit all blocks, and
the best of each block are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import new_run_dir

BLOCK_ROWS = 10_000
QUERIES_TOGETHER = 5_000
TREES = 20
BITS = 48
#: A query goes up until its ranges in all trees hold this share of the block's size.
VISITED = 1.5
SEED = 11


class Forest:
    """Sorted hash strings of one block.  Vectors are lengthened to equal norms first, so that the
    nearest by angle are the nearest by inner product."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES):
        rng = np.random.default_rng(SEED)
        norms = (vectors**2).sum(1)
        lifted = np.hstack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))[:, None]])
        self.vectors = vectors
        self.planes = rng.normal(size=(trees, lifted.shape[1], BITS))
        hashes = [self._hash(lifted, p) for p in self.planes]
        self.order = [np.argsort(h, kind="stable") for h in hashes]
        self.sorted = [h[o] for h, o in zip(hashes, self.order)]

    @staticmethod
    def _hash(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return ((vectors @ planes > 0) * (np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64))).sum(1, dtype=np.uint64)

    def _ranges(self, hashes: list[np.ndarray], depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the vectors that share the first ``depth`` bits with each query begin and end in every tree."""
        rest = (np.uint64(1) << (BITS - depth).astype(np.uint64)) - np.uint64(1)
        low = [np.searchsorted(own, h & ~rest, side="left") for own, h in zip(self.sorted, hashes)]
        high = [np.searchsorted(own, h | rest, side="right") for own, h in zip(self.sorted, hashes)]
        return np.array(low), np.array(high)

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query, the positions of at least ``wanted`` vectors (all, if there are fewer)."""
        lifted = np.hstack([queries, np.zeros((len(queries), 1))])
        hashes = [self._hash(lifted, p) for p in self.planes]
        # Shorter prefixes have larger ranges, so halving finds the longest that are short enough.
        depth, too_deep = np.zeros(len(queries), dtype=np.int64), np.full(len(queries), BITS + 1)
        while (too_deep - depth > 1).any():
            middle = (depth + too_deep) // 2
            low, high = self._ranges(hashes, middle)
            enough = (high - low).sum(0) >= wanted
            depth, too_deep = np.where(enough, middle, depth), np.where(enough, too_deep, middle)
        low, high = self._ranges(hashes, depth)
        for q in range(len(queries)):
            seen = np.zeros(len(self.vectors), dtype=bool)
            for t, order in enumerate(self.order):
                seen[order[low[t, q] : high[t, q]]] = True
            yield np.flatnonzero(seen)

    def scores(self, found: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Inner products of a query with the vectors at the positions ``found``.

        Copying more than a third of the vectors takes longer than comparing all of them.
        """
        if 3 * len(found) > len(self.vectors):
            return (self.vectors @ query)[found]
        return self.vectors[found] @ query


def _clean(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the vectors that can take part, each row once."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    width = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return usable.where(F.size("embedding") == (width["width"] if width else 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")
    ).distinct()


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to a fresh folder: they are counted first and then used."""
    folder = new_run_dir(rows.sparkSession, "nearest")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def nearest(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors of each row for which the condition ``is_query`` holds.

    ``vectors`` has vec_id and embedding.  Vectors that are null, zero or not finite, or not as long
    as most, take no part.  Ties go to the smaller vec_id.  Of equal vectors only the first ``k + 1``
    by id can ever be among the nearest, so only those are searched.
    """
    clean = _stored(_clean(vectors))
    same = Window.partitionBy("vector").orderBy("vec_id")
    searched = _stored(clean.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1).drop("_n"))
    queries = clean.where(is_query)
    blocks = max(1, -(-searched.count() // BLOCK_ROWS))
    groups = max(1, -(-queries.count() // QUERIES_TOGETHER))
    spread = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = searched.select("*", spread(blocks).alias("block")).select("*", every(groups).alias("part"))
    right = queries.select("*", spread(groups).alias("part")).select("*", every(blocks).alias("block"))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        ids, wanted = (t["vec_id"].to_numpy() for t in (rows, asked))
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(ids) and len(wanted):
            matrix = lambda t: np.asarray(t["vector"].combine_chunks().flatten(), dtype=np.float64).reshape(len(t), -1)
            forest, points = Forest(matrix(rows)), matrix(asked)
            for query, point, found in zip(wanted, points, forest.candidates(points, int(VISITED * len(ids)) + k + 1)):
                found = found[ids[found] != query]
                score = forest.scores(found, point)
                if len(found) > k:
                    near = score >= np.partition(score, -k)[-k]
                    found, score = found[near], score[near]
                best = np.lexsort((ids[found], -score))[:k]
                out.append((np.full(len(best), query), ids[found[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
