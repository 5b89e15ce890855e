"""Shared parts of the exact vector searches.

Similar queries are gathered in cells, near cells in groups, and all other rows in blocks of bounded
size.  A task compares one group with one block.  There each cell walks one list of the block's rows,
sorted so that an upper bound on the scores still to come falls, and stops once the bound proves that
nothing better can follow.

Scores are inner products of whole numbers: with a ``scale``, a component ``x`` counts as
``floor(scale * x)``.  They are exact.  Scores beyond the range of a long count as its limits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import new_run_dir

#: Numbers in a block of rows, and queries in a group: what a task holds at once.
BLOCK_VALUES = 1 << 19
GROUP_QUERIES = 4_000
#: Cells hold about this many queries, and there are at most ``MOST_CELLS`` of them.
CELL_QUERIES = 100
MOST_CELLS = 256
#: Rows and queries whose scores are computed in one go.
TILE_ROWS = 1_024
TILE_QUERIES = 256
LIMIT = 2**63 - 1


@dataclass
class Rows:
    """A stored table of vectors that can be compared, with their number, length and greatest norm."""

    table: DataFrame
    count: int
    width: int
    norm: float


def comparable_rows(vectors: DataFrame, scale: int, filled: tuple[str, ...] = ()) -> Rows:
    """``vec_id``, ``vector`` and the columns ``filled`` of the rows that can take part.

    Left out are rows with a null in any of these, vectors holding null, NaN or infinite components,
    and vectors that are not as long as most.  Equal rows count once.
    """
    number = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = number & F.col("vec_id").isNotNull()
    for name in filled:
        usable = usable & F.col(name).isNotNull()
    folder = new_run_dir(vectors.sparkSession, "vectors")
    chosen = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), *filled, F.col("embedding").alias("vector"))
    chosen.distinct().write.parquet(folder)
    table = vectors.sparkSession.read.parquet(folder)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    sizes = table.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n"), F.max(square).alias("square"))
    most = sizes.orderBy(F.desc("n"), "width").first()
    if most is None:
        return Rows(table, 0, 0, 0.0)
    # Rounding down moves a component by less than one.
    norm = scale * float(np.sqrt(most["square"])) + float(np.sqrt(most["width"]))
    return Rows(table.where(F.size("vector") == most["width"]), most["n"], most["width"], norm)


def first_of_equal(rows: DataFrame, most: int, same: tuple[str, ...] = ("vector",)) -> DataFrame:
    """Of rows equal in ``same``, the ``most`` with the smallest ids: no others can be in a list that long."""
    order = Window.partitionBy(*same).orderBy("vec_id")
    return rows.withColumn("_copy", F.row_number().over(order)).where(F.col("_copy") <= most).drop("_copy")


def matrix(column: pa.ChunkedArray | pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    parts = [c.flatten().to_numpy(zero_copy_only=False).astype(np.float64) for c in chunks]
    return np.floor(scale * np.concatenate(parts or [np.zeros(0)])).reshape(sum(map(len, chunks)), width)


def sample_vectors(rows: DataFrame, width: int, scale: int, most: int) -> np.ndarray:
    """At most ``most`` different vectors, chosen by a hash of their ids."""
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).select("vector").collect()
    points = np.array([r["vector"] for r in drawn], dtype=np.float64).reshape(len(drawn), width)
    return np.unique(np.floor(scale * points), axis=0)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all of ``b``."""
    if a.size and b.size and a.shape[1] * np.abs(a).max() * np.abs(b).max() >= 2**53:
        whole = np.vectorize(int, otypes=[object])
        return np.clip(whole(a) @ whole(b).T, -LIMIT, LIMIT).astype(np.int64)
    return (a @ b.T).astype(np.int64)


def deal_cells(counts: np.ndarray, apart: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Put cells into groups of at most ``most`` queries, near cells together.

    A cell with more is cut into parts with a group each.  Gives the parts of each cell, its first
    group, and the number of groups.  ``apart[i, j]`` is the distance of cells ``i`` and ``j``.
    """
    parts = np.maximum(1, -(-counts // most))
    first = np.zeros(len(counts), dtype=np.int64)
    large = np.flatnonzero(parts > 1)
    first[large] = np.cumsum(parts[large]) - parts[large]
    groups = int(parts[large].sum())
    left = set(np.flatnonzero((parts == 1) & (counts > 0)).tolist())
    while left:
        seed, room = min(left), most
        for cell in np.argsort(apart[seed], kind="stable").tolist():
            if cell in left and counts[cell] <= room:
                left.remove(cell)
                first[cell], room = groups, room - counts[cell]
        groups += 1
    return parts, first, groups


def group_column(cells: np.ndarray, first: np.ndarray, parts: np.ndarray) -> F.Column:
    """The group of a query from its column ``cell``; ``cells`` lists the cells in use."""
    at = F.create_map(*[F.lit(int(x)) for c in cells for x in (c, first[c])])
    width = F.create_map(*[F.lit(int(x)) for c in cells for x in (c, parts[c])])
    return (at[F.col("cell")] + F.pmod(F.xxhash64("vec_id"), width[F.col("cell")])).cast("int")


def block_column(rows: Rows) -> tuple[F.Column, int]:
    """The block of a row, and the number of blocks."""
    blocks = max(1, -(-rows.count * rows.width // BLOCK_VALUES))
    return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), blocks


def every(n: int) -> F.Column:
    """One copy of a row for each number below ``n``."""
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def leading(owner: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each owner, in order; ties go to smaller ids."""
    order = np.lexsort((ids, -score, owner))
    sorted_owner = owner[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_owner, sorted_owner) < k]


@dataclass
class Claims:
    """Claim ``c`` asks for the first rows of query ``query[c]`` that score from ``low[c]`` to ``high[c]``."""

    query: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def one_each(cls, queries: int) -> Claims:
        return cls(np.arange(queries), np.full(queries, -LIMIT), np.full(queries, LIMIT))


def walk(
    points: np.ndarray, rows: np.ndarray, ids: np.ndarray, claims: Claims, k: int,
    bound: Callable[[int], np.ndarray], allowed: Callable[[np.ndarray, slice], np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``k`` rows of every claim as (claim, score, id), highest first.

    ``bound(i)`` gives for each query a number that no row from ``i`` on scores above, and must not rise
    with ``i``.  ``allowed(queries, part)`` tells which rows of a part each of these queries may have.
    """
    claim = score = found = np.zeros(0, dtype=np.int64)
    kth = np.full(len(claims.query), -LIMIT)
    going = np.ones(len(kth), dtype=bool)
    for start in range(0, len(rows), TILE_ROWS):
        ahead = bound(start)[claims.query]
        going &= ~((ahead < kth) | (ahead < claims.low))
        part = slice(start, start + TILE_ROWS)
        live = np.flatnonzero(going)
        if not len(live):
            break
        who, at = np.unique(claims.query[live], return_inverse=True)
        scores = products(points[who], rows[part])[at]
        least = np.maximum(kth, claims.low)[live]
        good = allowed(who, part)[at] & (scores >= least[:, None]) & (scores <= claims.high[live][:, None])
        if scores.shape[1] > k:
            good &= scores >= np.partition(np.where(good, scores, -LIMIT), -k, axis=1)[:, -k][:, None]
        row, column = np.nonzero(good)
        claim = np.concatenate([claim, live[row]])
        score = np.concatenate([score, scores[row, column]])
        found = np.concatenate([found, ids[part][column]])
        best = leading(claim, score, found, k)
        claim, score, found = claim[best], score[best], found[best]
        full = np.flatnonzero(np.bincount(claim, minlength=len(kth)) == k)
        kth[full] = score[np.searchsorted(claim, full, side="right") - 1]
    return claim, score, found
