"""The exact best rows for every query by a nearest-neighbour join over Voronoi cells.

Every row gains one component so that all have equal norms; then the nearest by distance are those
with the largest inner product.  Queries and rows belong to the cell of their nearest pivot.  From a
summary per cell (how far its queries lie from the pivot, and how near its nearest rows) follows a
distance within which each query cell surely finds enough rows.  A row is sent only to the groups of
queries that it may reach within that distance, and each group is solved where its rows arrive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import vector_search as vs

#: Distances are compared with this much room for rounding.
ROOM = 1e-9


def _apart(points: np.ndarray, norms: np.ndarray, others: np.ndarray, other_norms: np.ndarray) -> np.ndarray:
    """Distances of all points to all others, from the vectors and their squared lengthened norms."""
    square = norms[:, None] + other_norms[None] - 2 * points @ others.T
    return np.sqrt(np.maximum(square, 0))


class Cells:
    """Pivots among the lengthened rows.  The extra component is 0 for queries."""

    def __init__(self, pivots: np.ndarray, norm: float):
        self.pivots = pivots
        self.square = norm**2
        self.extra = self._extra(pivots)

    def _extra(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.square - (points**2).sum(1), 0))

    def from_queries(self, points: np.ndarray) -> np.ndarray:
        return _apart(points, (points**2).sum(1), self.pivots, np.full(len(self.pivots), self.square))

    def from_rows(self, points: np.ndarray) -> np.ndarray:
        long = np.hstack([points, self._extra(points)[:, None]])
        pivots = np.hstack([self.pivots, self.extra[:, None]])
        return _apart(long, (long**2).sum(1), pivots, (pivots**2).sum(1))


def _with_cell(rows: DataFrame, distances, width: int, scale: int) -> DataFrame:
    """``rows`` with the cell of their nearest pivot and the distance to it."""
    kind = rows.schema["vector"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = distances(vs.matrix(batch.column("vector"), width, scale))
            cell = apart.argmin(1)
            more = [pa.array(cell.astype(np.int32)), pa.array(apart[np.arange(len(cell)), cell])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], names=["vec_id", "vector", "cell", "apart"])

    return rows.select("vec_id", "vector").mapInArrow(run, f"vec_id long, vector {kind}, cell int, apart double")


def best_rows(
    vectors: DataFrame, is_query, k: int = 5, scale: int = 256, group_queries: int = vs.GROUP_QUERIES, cell_queries: int = vs.CELL_QUERIES
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row for which ``is_query`` holds.

    ``vectors`` has vec_id and embedding, whose components ``x`` count as ``floor(scale * x)``.  Gives
    query_id, rank (from 1), vec_id and score.  Ties go to the smaller vec_id, a query never finds its
    own id, and a query with fewer than ``k`` other rows gets them all.  Null vectors and vectors with null or
    non-finite components take no part, nor do those not as long as most; zero vectors do.  Equal rows
    count once.  An empty table gives no rows.
    """
    rows = vs.comparable_rows(vectors, scale)
    table, width = rows.table, rows.width
    queries, searched = table.where(is_query), vs.first_of_equal(table, k + 1)
    total = queries.count()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    wanted = min(vs.MOST_CELLS, 1 + total // cell_queries)
    cells = Cells(vs.sample_vectors(table, width, scale, wanted), rows.norm)
    n = len(cells.pivots)

    asked = _with_cell(queries, cells.from_queries, width, scale)
    held = _with_cell(searched, cells.from_rows, width, scale)
    # Summaries: at most one row per cell, and k + 1 per cell.
    counts, radius = np.zeros(n, dtype=np.int64), np.zeros(n)
    for r in asked.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("apart").alias("radius")).collect():
        counts[r["cell"]], radius[r["cell"]] = r["n"], r["radius"]
    nearest = Window.partitionBy("cell").orderBy("apart")
    near = held.select("cell", "apart").withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= k + 1).collect()
    between = cells.from_rows(cells.pivots)
    ways = np.array([r["apart"] for r in near]) + between[:, [r["cell"] for r in near]]
    # One of the rows found within this distance may be the query itself.
    within = radius + (np.sort(ways, axis=1)[:, k] if ways.shape[1] > k else np.inf)
    reach = (radius + within) * (1 + ROOM) + ROOM * rows.norm
    parts, first, groups = vs.deal_cells(counts, between, group_queries)
    used = np.flatnonzero(counts)
    members = [used[(first[used] <= g) & (g < first[used] + parts[used])] for g in range(groups)]
    block, blocks = vs.block_column(rows)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needed = ~(cells.from_rows(vs.matrix(batch.column("vector"), width, scale)) > reach)
            for group, own in enumerate(members):
                part = batch.filter(pa.array(needed[:, own].any(1)))
                group_of = pa.array(np.full(part.num_rows, group, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([*part.columns, group_of], names=["vec_id", "vector", "block", "group"])

    def solve(rows_: pa.Table, asked_: pa.Table) -> pa.Table:
        ids, query_ids, cell = (t.to_numpy() for t in (rows_["vec_id"], asked_["vec_id"], asked_["cell"]))
        points, queries_ = (vs.matrix(t["vector"], width, scale) for t in (rows_, asked_))
        out = [(np.zeros(0, np.int64),) * 3]
        from_pivots = cells.from_rows(points)
        for c in np.unique(cell):
            order = np.argsort(from_pivots[:, c], kind="stable")
            ordered, ordered_ids, apart = points[order], ids[order], from_pivots[order, c]
            members_ = np.flatnonzero(cell == c)
            for at in range(0, len(members_), vs.TILE_QUERIES):
                who = members_[at : at + vs.TILE_QUERIES]
                mine, own_ids = queries_[who], query_ids[who]
                square, own = (mine**2).sum(1) + cells.square, cells.from_queries(mine)[:, c]

                def bound(i: int) -> np.ndarray:
                    least = np.maximum(apart[i] * (1 - ROOM) - own, 0)
                    return (square * (1 + ROOM) - least**2) / 2 + 1

                def allowed(some: np.ndarray, part: slice) -> np.ndarray:
                    return own_ids[some][:, None] != ordered_ids[part]

                claim, score, found = vs.walk(mine, ordered, ordered_ids, vs.Claims.one_each(len(who)), k, bound, allowed)
                out.append((own_ids[claim], found, score))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    left = searched.select("vec_id", "vector", block.alias("block")).mapInArrow(
        send, f"vec_id long, vector {table.schema['vector'].dataType.simpleString()}, block int, group int"
    )
    right = asked.select("*", vs.group_column(used, first, parts).alias("group"), vs.every(blocks).alias("block"))
    found = left.groupBy("group", "block").cogroup(right.groupBy("group", "block")).applyInArrow(
        solve, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
