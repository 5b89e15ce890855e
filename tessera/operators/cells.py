"""Versioned wide-column cells kept as a long table ``(row_key, family, qualifier, ts, value)``.

A cell is ``(row_key, family, qualifier)``; a version adds ``ts``.  Reads see the current
version of each cell: the largest ``ts``, and among equal ``ts`` the largest value in byte order.
Every operation here is a plain DataFrame job: mutations are unions and anti joins, reads are
aggregates and semi joins, and nothing is looked up one key at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import long_or_null
from tessera.schemas import CELL_COLUMNS

CELL = ["row_key", "family", "qualifier"]
VERSION = CELL + ["ts"]


def cells_of(df: DataFrame) -> DataFrame:
    """Only the cell columns, in order."""
    return df.select(*CELL_COLUMNS)


def current_cells(cells: DataFrame, columns: list[tuple[str, str]] | None = None) -> DataFrame:
    """The current version of every cell, optionally only for chosen (family, qualifier) columns.

    A max over ``(ts, value)`` per cell is an ordinary aggregate with a map-side partial step, so a
    row with very many cells or versions is reduced before the shuffle.
    """
    if columns:
        cond = reduce(
            lambda a, b: a | b,
            [(F.col("family") == f) & (F.col("qualifier") == q) for f, q in columns],
        )
        cells = cells.where(cond)
    newest = cells.groupBy(*CELL).agg(F.max(F.struct("ts", "value")).alias("_v"))
    return newest.select(*CELL, F.col("_v.ts").alias("ts"), F.col("_v.value").alias("value"))


def row_keys(cells: DataFrame, columns: list[tuple[str, str]] | None = None) -> DataFrame:
    """Distinct row keys having any cell in scope."""
    if columns:
        cond = reduce(lambda a, b: a | b, [(F.col("family") == f) & (F.col("qualifier") == q) for f, q in columns])
        cells = cells.where(cond)
    return cells.select("row_key").distinct()


def puts_of(ops: DataFrame) -> DataFrame:
    return ops.where(F.col("op") == "put").select("op_id", *CELL_COLUMNS)


def merge_puts(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Stored cells plus puts, all versions kept.  A put replaces stored values of the same version;
    among puts of one version the largest ``op_id`` wins; exact repeats appear once.

    Only versions that puts touch are shuffled for the replacement: the winning put per version is
    an aggregate over the (small) puts, and stored versions are removed by an anti join on it.
    """
    winners = puts.groupBy(*VERSION).agg(F.max_by("value", "op_id").alias("value"))
    kept = cells_of(cells).join(winners.select(*VERSION), VERSION, "left_anti")
    return kept.unionByName(winners.select(*CELL_COLUMNS)).distinct()


def keep_versions(cells: DataFrame, n: int = 3) -> DataFrame:
    """The newest ``n`` distinct versions of each cell (by ts, then value, descending)."""
    w = Window.partitionBy(*CELL).orderBy(F.col("ts").desc(), F.col("value").desc())
    return (
        cells_of(cells).distinct()
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= n)
        .drop("_r")
    )


def expire_cells(cells: DataFrame, ttl_seconds: int | None, as_of_ms: int | None) -> DataFrame:
    """Drop versions older than ``as_of - ttl``; with no TTL nothing expires."""
    out = cells_of(cells).distinct()
    if ttl_seconds is None:
        return out
    cutoff = as_of_ms - 1000 * ttl_seconds
    return out.where(F.col("ts") >= F.lit(cutoff))


def requested_keys(ops: DataFrame, op: str) -> DataFrame:
    return ops.where(F.col("op") == op).select("row_key").distinct()


def bulk_get(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Current cells of the requested rows; unknown keys give nothing.  The keys are a semi join,
    so the cell scan is filtered before the per-cell aggregate."""
    return current_cells(cells.join(keys.select("row_key").distinct(), "row_key", "left_semi"))


def nest_cells(cells: DataFrame) -> DataFrame:
    """One row per row key: family -> (qualifier -> current value)."""
    cur = current_cells(cells)
    per_family = cur.groupBy("row_key", "family").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("q")
    )
    return per_family.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("family", "q"))).alias("families")
    )


def _row_filter(cells_current: DataFrame, family: str, qualifier: str, passes: Column, keep_missing: bool) -> DataFrame:
    """Current cells of rows whose current (family, qualifier) value passes; rows without that
    column pass when ``keep_missing``.  Older versions never decide."""
    col_cells = cells_current.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    if keep_missing:
        failing = col_cells.where(~F.coalesce(passes, F.lit(False))).select("row_key")
        return cells_current.join(failing, "row_key", "left_anti")
    passing = col_cells.where(F.coalesce(passes, F.lit(False))).select("row_key")
    return cells_current.join(passing, "row_key", "left_semi")


def rows_where_equal(cells: DataFrame, family: str, qualifier: str, value: str, keep_missing: bool = True) -> DataFrame:
    """Whole rows whose current value of one column equals ``value`` exactly."""
    cur = current_cells(cells)
    return _row_filter(cur, family, qualifier, F.col("value") == F.lit(value), keep_missing)


def rows_where_between(
    cells: DataFrame,
    filters: list[tuple[str, str, str, str]],
    keep_missing: bool = True,
    numeric: bool = False,
) -> DataFrame:
    """Whole rows whose current value of each filtered column lies in ``[lo, hi]``; the filters are
    ANDed.  Values compare as strings in byte order unless ``numeric``, where non-integers fail."""
    out = current_cells(cells)
    for family, qualifier, lo, hi in filters:
        if numeric:
            v = long_or_null(F.col("value"))
            cond = v.between(F.lit(int(lo)), F.lit(int(hi)))
        else:
            cond = F.col("value").between(F.lit(lo), F.lit(hi))
        out = _row_filter(out, family, qualifier, cond, keep_missing)
    return out


def qualifier_prefix(cells: DataFrame, prefix: str) -> DataFrame:
    """Current cells whose qualifier starts with ``prefix`` (case-sensitive)."""
    return current_cells(cells.where(F.col("qualifier").startswith(prefix)))


def page_rows(cells: DataFrame, start_key: str, n: int) -> DataFrame:
    """The first ``n`` row keys from ``start_key`` (inclusive, byte order) with all current cells.

    The page is a global top-n over distinct keys (each task keeps n candidates), then a join that
    broadcasts the page when ``n`` is small; the limit is exact for the whole table, not per file.
    """
    keys = cells.where(F.col("row_key") >= start_key).select("row_key").distinct()
    page = keys.orderBy("row_key").limit(n)
    w = Window.orderBy("row_key")
    page = page.withColumn("page_pos", F.row_number().over(w))
    # Only the page's own cells are aggregated.
    cur = current_cells(cells.where(F.col("row_key") >= start_key).join(page.select("row_key"), "row_key", "left_semi"))
    return cur.join(page, "row_key").select(*CELL_COLUMNS, F.col("page_pos").cast("int"))


def delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """All versions of cells whose row is not deleted; exact repeats once."""
    return cells_of(cells).join(keys.select("row_key").distinct(), "row_key", "left_anti").distinct()


def delete_columns(cells: DataFrame, deletions: DataFrame) -> DataFrame:
    """Remove all versions of named columns (or whole families, when the qualifier is null) in the
    named rows.  Column deletions and family deletions are two anti joins."""
    d = deletions.select("row_key", "family", "qualifier").distinct()
    columns = d.where(F.col("qualifier").isNotNull())
    families = d.where(F.col("qualifier").isNull()).select("row_key", "family").distinct()
    out = cells_of(cells).join(columns, CELL, "left_anti")
    out = out.join(families, ["row_key", "family"], "left_anti")
    return out.distinct()


def drop_families(cells: DataFrame, families: list[str]) -> DataFrame:
    """All versions of cells outside the named families, in every row; exact repeats once."""
    return cells_of(cells).where(~F.coalesce(F.col("family").isin(families), F.lit(False))).distinct()


def update_existing(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply only the puts whose row already has a cell."""
    existing = cells.select("row_key").distinct()
    return merge_puts(cells, puts.join(existing, "row_key", "left_semi"))


def counter_running_totals(ops: DataFrame, bucket_ms: int = 86_400_000) -> DataFrame:
    """For each increment: the counter's running value after it (by ts, then op_id) and its total.

    A counter with a very large number of increments is not summed in one task: running sums are
    taken within (counter, ts bucket), and each bucket's offset is the sum of the earlier buckets,
    from a summary with one row per counter and bucket.  Null amounts add nothing; a running value
    is null only while no amount has been seen.
    """
    inc = ops.where(F.col("op") == "increment").select("op_id", *CELL, "ts", "amount")
    # Increments without a version time sort first, so they form the lowest bucket.
    inc = inc.withColumn("_b", F.coalesce(F.floor(F.col("ts") / F.lit(bucket_ms)), F.lit(-(2**63)).cast("bigint")))
    local_w = Window.partitionBy(*CELL, "_b").orderBy("ts", "op_id").rowsBetween(Window.unboundedPreceding, 0)
    local = inc.withColumn("_run", F.sum("amount").over(local_w))
    buckets = inc.groupBy(*CELL, "_b").agg(F.sum("amount").alias("_bsum"))
    bw = Window.partitionBy(*CELL).orderBy("_b")
    offsets = buckets.select(
        *CELL, "_b",
        F.sum("_bsum").over(bw.rowsBetween(Window.unboundedPreceding, -1)).alias("_off"),
        F.sum("_bsum").over(Window.partitionBy(*CELL)).alias("_total"),
    )
    keys = [*CELL, "_b"]
    o = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in keys], "_off", "_total")
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys])
    joined = local.join(o, cond)
    running = F.when(F.col("_off").isNull() & F.col("_run").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_off"), F.lit(0)) + F.coalesce(F.col("_run"), F.lit(0))
    )
    return joined.select(
        "op_id", *CELL, "ts", "amount",
        running.cast("bigint").alias("running"),
        F.col("_total").cast("bigint").alias("total"),
    )


def ops_unknown_rows(ops: DataFrame, cells: DataFrame) -> DataFrame:
    """Per op kind: ops naming known rows, ops naming unknown rows, and distinct unknown keys."""
    known = cells.select("row_key").distinct().withColumn("_known", F.lit(True))
    tagged = ops.select("op", "row_key").join(known, "row_key", "left")
    is_known = F.coalesce(F.col("_known"), F.lit(False))
    return tagged.groupBy("op").agg(
        F.count_if(is_known).alias("known"),
        F.count_if(~is_known).alias("unknown"),
        F.count_distinct(F.when(~is_known, F.col("row_key"))).alias("unknown_keys"),
    )


COUNTER_FAMILY = "C"
_COUNTER_EVENT_SCHEMA = "op_id long, value string"


def _fold_counters(batches):
    """Replay counter events in (counter, op) order and emit each increment's written value.

    The events arrive sorted by counter and op id within the partition; state (the counter cell's
    versions) is kept for the current counter only and carried across Arrow batch boundaries.
    Events: stored versions (op_id -1), puts, deletes covering the cell and increments.  An
    increment reads the current version (largest ts, then largest value in byte order), adds its
    amount to it when it is an integer (else to 0) and writes the total at its own ts, replacing
    the versions with that ts.
    """
    import pandas as pd

    current_key = None
    versions: dict[int, set[str]] = {}
    for pdf in batches:
        ids, values = [], []
        cols = zip(pdf["row_key"], pdf["qualifier"], pdf["kind"], pdf["op_id"], pdf["ts"], pdf["value"], pdf["amount"])
        for row_key, qualifier, kind, op_id, ts, value, amount in cols:
            if (row_key, qualifier) != current_key:
                current_key = (row_key, qualifier)
                versions = {}
            if kind == "delete":
                versions.clear()
            elif kind == "stored":
                versions.setdefault(int(ts), set()).add(value)
            elif kind == "put":
                versions[int(ts)] = {value}
            else:
                base = 0
                if versions:
                    top = versions[max(versions)]
                    current = max(top, key=lambda v: v.encode("utf-8"))
                    if _is_long(current):
                        base = int(current)
                total = _wrap64(base + int(amount))
                versions[int(ts)] = {str(total)}
                ids.append(int(op_id))
                values.append(str(total))
        yield pd.DataFrame({"op_id": pd.Series(ids, dtype="int64"), "value": pd.Series(values, dtype="object")})


def _is_long(text) -> bool:
    import re

    return (
        isinstance(text, str)
        and re.fullmatch(r"[+-]?[0-9]+", text) is not None
        and -(2**63) <= int(text) < 2**63
    )


def _wrap64(n: int) -> int:
    return (n + 2**63) % 2**64 - 2**63


def well_formed(ops: DataFrame) -> DataFrame:
    """Ops carrying the fields their kind needs; malformed ops (a put without a version time, an
    increment without an amount, ...) have no effect."""
    need = {
        "put": ["family", "qualifier", "ts", "value"],
        "increment": ["qualifier", "ts", "amount"],
        "delete_column": ["family"],
        "delete_row": [],
        "get": [],
    }
    cond = F.lit(False)
    for op, cols in need.items():
        ok = F.col("op") == op
        for c in cols:
            ok = ok & F.col(c).isNotNull()
        cond = cond | ok
    return ops.where(F.col("row_key").isNotNull() & cond)


def counter_values(cells: DataFrame, ops: DataFrame) -> DataFrame:
    """The value each increment writes, as ``(op_id, value)``.

    The events touching counter cells (stored versions, puts, covering deletes and increments) are
    hash-partitioned by counter and sorted by op id within each partition, then folded in one pass
    per partition; memory holds the versions of one counter at a time.
    """
    inc = ops.where(F.col("op") == "increment").select(
        "op_id", "row_key", "qualifier", "ts", "amount"
    )
    counters = inc.select("row_key", "qualifier").distinct()
    stored = (
        cells.where(F.col("family") == COUNTER_FAMILY)
        .join(counters, ["row_key", "qualifier"], "left_semi")
        .select(F.lit(-1).cast("bigint").alias("op_id"), "row_key", "qualifier", "ts", "value",
                F.lit(None).cast("bigint").alias("amount"), F.lit("stored").alias("kind"))
    )
    puts = (
        ops.where((F.col("op") == "put") & (F.col("family") == COUNTER_FAMILY))
        .join(counters, ["row_key", "qualifier"], "left_semi")
        .select("op_id", "row_key", "qualifier", "ts", "value",
                F.lit(None).cast("bigint").alias("amount"), F.lit("put").alias("kind"))
    )
    dels = ops.where(
        (F.col("op") == "delete_row")
        | ((F.col("op") == "delete_column") & (F.col("family") == COUNTER_FAMILY))
    ).select(
        "op_id", "row_key",
        F.when(F.col("op") == "delete_row", F.lit(None)).otherwise(F.col("qualifier")).alias("_dq"),
    )
    covering = (
        dels.join(counters, "row_key")
        .where(F.col("_dq").isNull() | (F.col("_dq") == F.col("qualifier")))
        .select("op_id", "row_key", "qualifier", F.lit(None).cast("bigint").alias("ts"),
                F.lit(None).cast("string").alias("value"), F.lit(None).cast("bigint").alias("amount"),
                F.lit("delete").alias("kind"))
    )
    increments = inc.select("op_id", "row_key", "qualifier", "ts", F.lit(None).cast("string").alias("value"),
                            "amount", F.lit("increment").alias("kind"))
    events = stored.unionByName(puts).unionByName(covering).unionByName(increments)
    ordered = events.repartition("row_key", "qualifier").sortWithinPartitions("row_key", "qualifier", "op_id")
    return ordered.mapInPandas(_fold_counters, _COUNTER_EVENT_SCHEMA)


def apply_batch(cells: DataFrame, ops: DataFrame) -> DataFrame:
    """Apply a mutation batch in ``op_id`` order and return the final store, exact repeats once.

    A version is written by the store (before every op), a put or an increment.  Of all writes to
    one version only the latest can survive, and it survives unless a row, family or column delete
    covering it comes later.  Both rules are joins against small per-key aggregates of the ops, so
    the store itself is only scanned, joined and de-duplicated.  Counter values depend on the
    counter's current version, so they come from :func:`counter_values`.
    """
    ops = well_formed(ops)
    stored = cells_of(cells).distinct().withColumn("_at", F.lit(-1).cast("bigint"))
    puts = ops.where(F.col("op") == "put").select(F.col("op_id").alias("_at"), *CELL_COLUMNS)
    incs = (
        ops.where(F.col("op") == "increment")
        .select("op_id", "row_key", F.lit(COUNTER_FAMILY).alias("family"), "qualifier", "ts")
        .join(counter_values(cells, ops), "op_id")
        .select(F.col("op_id").alias("_at"), *CELL_COLUMNS)
    )
    written = puts.unionByName(incs)

    row_dels = ops.where(F.col("op") == "delete_row").groupBy("row_key").agg(F.max("op_id").alias("_del_row"))
    col_dels = (
        ops.where((F.col("op") == "delete_column") & F.col("qualifier").isNotNull())
        .groupBy(*CELL).agg(F.max("op_id").alias("_del_col"))
    )
    fam_dels = (
        ops.where((F.col("op") == "delete_column") & F.col("qualifier").isNull())
        .groupBy("row_key", "family").agg(F.max("op_id").alias("_del_fam"))
    )
    last_write = written.groupBy(*VERSION).agg(F.max("_at").alias("_last"))

    versions = stored.unionByName(written).join(last_write, VERSION, "left")
    latest = versions.where(F.col("_last").isNull() | (F.col("_at") == F.col("_last")))
    covered = (
        latest.join(row_dels, "row_key", "left")
        .join(col_dels, CELL, "left")
        .join(fam_dels, ["row_key", "family"], "left")
    )
    last_delete = F.greatest(
        F.coalesce(F.col("_del_row"), F.lit(-2)),
        F.coalesce(F.col("_del_col"), F.lit(-2)),
        F.coalesce(F.col("_del_fam"), F.lit(-2)),
    )
    return covered.where(last_delete < F.col("_at")).select(*CELL_COLUMNS).distinct()


def batch_changes(cells: DataFrame, ops: DataFrame) -> DataFrame:
    """Current cells that a mutation batch inserts, deletes or updates, with their old and new versions.

    Every op changes cells of its own row only, so rows that the batch does not name are left out
    before any work on versions.
    """
    named = ops.where(F.col("op") != "get").select("row_key").distinct()
    stored = cells_of(cells).join(named, "row_key", "left_semi")
    version, none = F.struct("ts", "value"), F.lit(None).cast("struct<ts:bigint,value:string>")
    before = current_cells(stored).select(*CELL, version.alias("old"), none.alias("new"))
    after = current_cells(apply_batch(stored, ops)).select(*CELL, none.alias("old"), version.alias("new"))
    both = before.union(after).groupBy(*CELL).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *CELL, change.alias("change"), F.col("old.ts").alias("old_ts"), F.col("old.value").alias("old_value"),
        F.col("new.ts").alias("new_ts"), F.col("new.value").alias("new_value"),
    )


def sorted_export(cells: DataFrame, n: int) -> DataFrame:
    """Distinct cells spread over ``n`` disjoint row-key ranges, each sorted by row, family and
    qualifier ascending and ts descending: the layout a bulk loader consumes."""
    return (
        cells_of(cells)
        .distinct()
        .repartitionByRange(n, "row_key")
        .sortWithinPartitions("row_key", "family", "qualifier", F.col("ts").desc())
    )
