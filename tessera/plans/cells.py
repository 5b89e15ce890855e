"""Cell-store jobs over ``cell_store`` and the mutation batch ``cell_ops``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cells as C
from tessera.session import load_table, new_run_dir

# Instant the default expiry is measured back from: 2025-09-05T00:00:00Z in epoch milliseconds.
DEFAULT_AS_OF_MS = 1_757_030_400_000
NINETY_DAYS_S = 90 * 86_400


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "cell_store")


def ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "cell_ops")


def write_version(df: DataFrame, name: str) -> DataFrame:
    """Write a new version of a cell table to a fresh folder and read it back.

    The previous version is never touched, so a failed run leaves it intact; readers switch to
    the new folder only after the write has committed.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def merge_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_version(C.merge_puts(store(spark, tables_dir), C.puts_of(ops(spark, tables_dir))), "merge_cells")


def keep_versions(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return C.keep_versions(store(spark, tables_dir), n)


def expire_cells(spark: SparkSession, tables_dir: str, ttl_seconds: int | None = NINETY_DAYS_S,
                 as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    return C.expire_cells(store(spark, tables_dir), ttl_seconds, as_of_ms)


def scan_cells(spark: SparkSession, tables_dir: str, columns: list[tuple[str, str]] | None = None) -> DataFrame:
    return C.current_cells(store(spark, tables_dir), columns)


def bulk_get(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.bulk_get(store(spark, tables_dir), C.requested_keys(ops(spark, tables_dir), "get"))


def nest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.nest_cells(store(spark, tables_dir))


def rows_where_equal(spark: SparkSession, tables_dir: str, family: str = "D", qualifier: str = "HttpStatus",
                     value: str = "200", keep_missing: bool = True) -> DataFrame:
    return C.rows_where_equal(store(spark, tables_dir), family, qualifier, value, keep_missing)


def rows_where_between(spark: SparkSession, tables_dir: str, family: str = "D", qualifier: str = "HttpStatus",
                       lo: str = "200", hi: str = "299", keep_missing: bool = True, numeric: bool = False) -> DataFrame:
    return C.rows_where_between(store(spark, tables_dir), [(family, qualifier, lo, hi)], keep_missing, numeric)


def qualifier_prefix(spark: SparkSession, tables_dir: str, prefix: str = "Site") -> DataFrame:
    return C.qualifier_prefix(store(spark, tables_dir), prefix)


def page_rows(spark: SparkSession, tables_dir: str, start_key: str = "8", n: int = 20) -> DataFrame:
    return C.page_rows(store(spark, tables_dir), start_key, n)


def delete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = ops(spark, tables_dir).where(F.col("op") == "delete_row").select("row_key")
    return write_version(C.delete_rows(store(spark, tables_dir), keys), "delete_rows")


def delete_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    dels = ops(spark, tables_dir).where(F.col("op") == "delete_column")
    return C.delete_columns(store(spark, tables_dir), dels)


def drop_family(spark: SparkSession, tables_dir: str, family: str = "M") -> DataFrame:
    """The cell table without one family, in every row."""
    return write_version(C.drop_families(store(spark, tables_dir), [family]), "drop_family")


def update_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.update_existing(store(spark, tables_dir), C.puts_of(ops(spark, tables_dir)))


def cell_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.counter_running_totals(ops(spark, tables_dir))


def apply_cell_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_version(C.apply_batch(store(spark, tables_dir), ops(spark, tables_dir)), "apply_cell_batch")


def cell_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.batch_changes(store(spark, tables_dir), ops(spark, tables_dir))


def cells_bulk_export(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Distinct cells written as ``n`` Parquet files with disjoint, internally sorted key ranges."""
    path = new_run_dir(spark, "cells_bulk_export")
    C.sorted_export(store(spark, tables_dir), n).write.parquet(path)
    return spark.read.parquet(path)


def ops_unknown_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.ops_unknown_rows(ops(spark, tables_dir), store(spark, tables_dir))


_CURRENT = """cur AS (
  SELECT row_key, family, qualifier, max(ts) AS ts, arg_max(value, (ts, value)) AS value
  FROM cell_store GROUP BY row_key, family, qualifier
)"""

MERGE_CELLS_SQL = """
WITH puts AS (
  SELECT row_key, family, qualifier, ts, arg_max(value, op_id) AS value FROM cell_ops WHERE op = 'put'
  GROUP BY row_key, family, qualifier, ts
)
SELECT DISTINCT * FROM (
  SELECT s.row_key, s.family, s.qualifier, s.ts, s.value FROM cell_store s
  ANTI JOIN puts p ON s.row_key = p.row_key AND s.family = p.family AND s.qualifier = p.qualifier AND s.ts = p.ts
  UNION ALL SELECT row_key, family, qualifier, ts, value FROM puts
)"""

KEEP_VERSIONS_SQL = """
SELECT row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS r
  FROM (SELECT DISTINCT * FROM cell_store)
) WHERE r <= 3"""

EXPIRE_CELLS_SQL = f"""
SELECT DISTINCT * FROM cell_store WHERE ts >= {DEFAULT_AS_OF_MS}::BIGINT - 1000::BIGINT * {NINETY_DAYS_S}"""

SCAN_CELLS_SQL = f"WITH {_CURRENT} SELECT * FROM cur"

BULK_GET_SQL = f"""WITH {_CURRENT}
SELECT * FROM cur WHERE row_key IN (SELECT row_key FROM cell_ops WHERE op = 'get')"""

NEST_CELLS_SQL = f"""WITH {_CURRENT}, fam AS (
  SELECT row_key, family, map_from_entries(list(struct_pack(k := qualifier, v := value))) AS q FROM cur GROUP BY ALL
)
SELECT row_key, map_from_entries(list(struct_pack(k := family, v := q))) AS families FROM fam GROUP BY row_key"""

ROWS_WHERE_EQUAL_SQL = f"""WITH {_CURRENT}
SELECT * FROM cur WHERE row_key NOT IN (
  SELECT row_key FROM cur WHERE family = 'D' AND qualifier = 'HttpStatus' AND value <> '200')"""

ROWS_WHERE_BETWEEN_SQL = f"""WITH {_CURRENT}
SELECT * FROM cur WHERE row_key NOT IN (
  SELECT row_key FROM cur WHERE family = 'D' AND qualifier = 'HttpStatus' AND NOT (value BETWEEN '200' AND '299'))"""

QUALIFIER_PREFIX_SQL = f"WITH {_CURRENT} SELECT * FROM cur WHERE starts_with(qualifier, 'Site')"

PAGE_ROWS_SQL = f"""WITH {_CURRENT}, page AS (
  SELECT row_key, row_number() OVER (ORDER BY row_key)::INT AS page_pos
  FROM (SELECT DISTINCT row_key FROM cell_store WHERE row_key >= '8') ORDER BY row_key LIMIT 20
)
SELECT c.*, p.page_pos FROM cur c JOIN page p USING (row_key)"""

DELETE_ROWS_SQL = """
SELECT DISTINCT * FROM cell_store WHERE row_key NOT IN (SELECT row_key FROM cell_ops WHERE op = 'delete_row')"""

DELETE_COLUMNS_SQL = """
SELECT DISTINCT s.* FROM cell_store s WHERE NOT EXISTS (
  SELECT 1 FROM cell_ops o WHERE o.op = 'delete_column' AND o.row_key = s.row_key AND o.family = s.family
    AND (o.qualifier IS NULL OR o.qualifier = s.qualifier))"""

UPDATE_EXISTING_SQL = """
WITH puts AS (
  SELECT row_key, family, qualifier, ts, arg_max(value, op_id) AS value FROM cell_ops
  WHERE op = 'put' AND row_key IN (SELECT row_key FROM cell_store)
  GROUP BY row_key, family, qualifier, ts
)
SELECT DISTINCT * FROM (
  SELECT s.row_key, s.family, s.qualifier, s.ts, s.value FROM cell_store s
  ANTI JOIN puts p ON s.row_key = p.row_key AND s.family = p.family AND s.qualifier = p.qualifier AND s.ts = p.ts
  UNION ALL SELECT row_key, family, qualifier, ts, value FROM puts
)"""

CELL_COUNTERS_SQL = """
SELECT op_id, row_key, family, qualifier, ts, amount,
  sum(amount) OVER (PARTITION BY row_key, family, qualifier ORDER BY ts NULLS FIRST, op_id ROWS UNBOUNDED PRECEDING)::BIGINT AS running,
  sum(amount) OVER (PARTITION BY row_key, family, qualifier)::BIGINT AS total
FROM cell_ops WHERE op = 'increment'"""

CELLS_BULK_EXPORT_SQL = "SELECT DISTINCT * FROM cell_store"

OPS_UNKNOWN_ROWS_SQL = """
SELECT op, count(*) FILTER (WHERE k) AS known, count(*) FILTER (WHERE NOT k) AS unknown,
  count(DISTINCT row_key) FILTER (WHERE NOT k) AS unknown_keys
FROM (SELECT op, row_key, row_key IN (SELECT row_key FROM cell_store) AS k FROM cell_ops) GROUP BY op"""

DROP_FAMILY_SQL = "SELECT DISTINCT row_key, family, qualifier, ts, value FROM cell_store WHERE family IS DISTINCT FROM 'M'"
