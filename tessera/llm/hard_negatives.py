"""Hard negatives for contrastive training: rows of other labels that score just below the positives.

Anchors that point the same way form a cluster.  For each cluster the rows of a block are sorted once
by an upper bound on their score with any member, from the angle between row and centre and the widest
angle of a member.  Every member walks that shared list from the top and stops as soon as the bound
certifies that its answer is complete.  The first walk finds each anchor's positives, the second the
negatives in the range below each positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import vector_search as vs

#: Angles are widened by this much for rounding.
ROOM = 1e-6


def _angles(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Angles between points and centres; those of zero vectors count as 0."""
    size = np.sqrt((points**2).sum(1))[:, None] * np.sqrt((centres**2).sum(1))[None]
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.arccos(np.clip(np.where(size > 0, points @ centres.T / size, 1), -1, 1))


def _clustered(anchors: DataFrame, centres: np.ndarray, width: int, scale: int) -> DataFrame:
    """``anchors`` with the ``cell`` of the centre that they form the smallest angle with."""
    kind, label = (anchors.schema[c].dataType.simpleString() for c in ("vector", "label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = _angles(vs.matrix(batch.column("vector"), width, scale), centres).argmin(1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], names=["vec_id", "label", "vector", "cell"])

    return anchors.select("vec_id", "label", "vector").mapInArrow(run, f"vec_id long, label {label}, vector {kind}, cell int")


def _walk_lists(rows: pa.Table, anchors: pa.Table, centres: np.ndarray, width: int, scale: int, k: int, same: bool, claims_of):
    """Walk the shared list of every cluster over one block of rows.

    ``same`` asks for rows of the anchor's own label, else for those of other labels.  ``claims_of``
    gives the claims of the anchors at some positions and a name for each claim.  Returns anchor ids,
    names, ids found and scores.
    """
    out = [(np.zeros(0, dtype=np.int64),) * 4]
    ids, anchor_ids, cell = (t.to_numpy() for t in (rows["vec_id"], anchors["vec_id"], anchors["cell"]))
    both = pa.chunked_array(rows["label"].chunks + anchors["label"].chunks, rows["label"].type).combine_chunks()
    codes = both.dictionary_encode().indices.to_numpy()
    label, anchor_label = codes[: len(ids)], codes[len(ids) :]
    points, directions = (vs.matrix(t["vector"], width, scale) for t in (rows, anchors))
    norms = np.sqrt((points**2).sum(1))
    from_centres = _angles(points, centres)
    for c in np.unique(cell):
        members = np.flatnonzero(cell == c)
        widest = _angles(directions[members], centres[c : c + 1]).max() + ROOM
        most = norms * np.cos(np.maximum(from_centres[:, c] - widest, 0))
        order = np.argsort(-most, kind="stable")
        ordered, ordered_ids, ordered_label, most = points[order], ids[order], label[order], most[order]
        for at in range(0, len(members), vs.TILE_QUERIES):
            who = members[at : at + vs.TILE_QUERIES]
            length = np.sqrt((directions[who] ** 2).sum(1))

            def bound(i: int) -> np.ndarray:
                return length * (most[i] + ROOM * norms.max()) + 1

            def allowed(some: np.ndarray, part: slice) -> np.ndarray:
                own = who[some][:, None]
                return ((anchor_label[own] == ordered_label[part]) == same) & (anchor_ids[own] != ordered_ids[part])

            claims, names = claims_of(who)
            claim, score, found = vs.walk(directions[who], ordered, ordered_ids, claims, k, bound, allowed)
            out.append((anchor_ids[who][claims.query[claim]], names[claim], found, score))
    return tuple(map(np.concatenate, zip(*out)))


def hard_negatives(
    vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 5, scale: int = 256,
    group_queries: int = vs.GROUP_QUERIES, cell_queries: int = vs.CELL_QUERIES,
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score 80 to 100 % of the positive.

    ``vectors`` has vec_id, label and embedding, whose components ``x`` count as ``floor(scale * x)``.
    Anchors are the rows for which ``is_anchor`` holds.  An anchor's positives are the ``positives``
    other rows of its label with the highest inner product (all, if fewer).  Gives anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score for up to ``negatives`` rows per pair.
    Ties go to the smaller vec_id.  Rows with a null label or a vector that is null, holds null or
    non-finite components or is not as long as most take no part.  Equal rows count once.  Negative
    positives have no rows in their range.  An empty table gives no rows.
    """
    rows = vs.comparable_rows(vectors, scale, ("label",))
    table, width = rows.table, rows.width
    anchors = table.where(is_anchor)
    total = anchors.count()
    if not total:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )
    searched = vs.first_of_equal(table, max(positives, negatives) + 1, ("vector", "label"))
    centres = vs.sample_vectors(anchors, width, scale, min(vs.MOST_CELLS, 1 + total // cell_queries))
    clustered = _clustered(anchors, centres, width, scale)
    counts = np.zeros(len(centres), dtype=np.int64)
    for r in clustered.groupBy("cell").count().collect():  # at most one row per centre
        counts[r["cell"]] = r["count"]
    parts, first, groups = vs.deal_cells(counts, _angles(centres, centres), group_queries)
    block, blocks = vs.block_column(rows)
    dealt = clustered.withColumn("group", vs.group_column(np.flatnonzero(counts), first, parts))
    left = searched.select("*", block.alias("block"), vs.every(groups).alias("group")).groupBy("group", "block")

    def find_positives(rows_: pa.Table, anchors_: pa.Table) -> pa.Table:
        def claims_of(who: np.ndarray):
            return vs.Claims.one_each(len(who)), who

        _, at, found, score = _walk_lists(rows_, anchors_, centres, width, scale, positives, True, claims_of)
        return pa.table({"vec_id": anchors_["vec_id"].to_numpy()[at], "positive_id": found, "positive_score": score})

    def find_negatives(rows_: pa.Table, anchors_: pa.Table) -> pa.Table:
        pairs = pa.concat_arrays([pa.array([], anchors_["pairs"].type), *anchors_["pairs"].chunks])
        start, flat = np.append(0, np.cumsum(pc.list_value_length(pairs).to_numpy())), pairs.flatten()
        high, positive = (flat.field(f).to_numpy() for f in ("positive_score", "positive_id"))

        def claims_of(who: np.ndarray):
            size = np.diff(start)[who]
            at = np.repeat(start[who] - np.cumsum(size) + size, size) + np.arange(size.sum())
            # The least whole number of at least four fifths of the positive's score.
            return vs.Claims(np.repeat(np.arange(len(who)), size), high[at] - high[at] // 5, high[at]), at

        anchor, at, found, score = _walk_lists(rows_, anchors_, centres, width, scale, negatives, False, claims_of)
        return pa.table({
            "anchor_id": anchor, "positive_id": positive[at], "negative_id": found, "positive_score": high[at], "negative_score": score
        })

    right = dealt.select("*", vs.every(blocks).alias("block")).groupBy("group", "block")
    found = left.cogroup(right).applyInArrow(find_positives, "vec_id long, positive_id long, positive_score long")
    nearest = Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = found.withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= positives)
    pairs = chosen.groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("pairs"))
    asked = dealt.join(pairs, "vec_id").select("*", vs.every(blocks).alias("block")).groupBy("group", "block")
    found = left.cogroup(asked).applyInArrow(
        find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    )
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
