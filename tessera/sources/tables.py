"""Catalog tables over Parquet folders, with idempotent loads.

Loads are written so that running the same load again leaves the table unchanged: a dated load
replaces its own partition (dynamic partition overwrite), and an append of records first removes
the records the table already holds in the partitions the batch touches.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _ddl_type(dtype: str) -> str:
    return dtype.upper()


def ensure_table(
    spark: SparkSession,
    name: str,
    columns: list[tuple[str, str]],
    location: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Create the table with declared column types if it does not exist yet.

    When the folder already holds data (a table written by an earlier session), its partitions are
    recovered so the catalog sees every row already loaded.
    """
    cols = ", ".join(f"`{c}` {_ddl_type(t)}" for c, t in columns)
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt}{parts} LOCATION '{location}'")
    if partition_by:
        try:
            spark.catalog.recoverPartitions(name)
        except Exception as exc:
            if "does not exist" not in str(exc):
                raise


@dataclass
class LoadReport:
    table: str
    rows_written: int


def replace_partition(df: DataFrame, table: str, spec: dict[str, str], row_count: bool = True) -> LoadReport:
    """Write ``df`` as exactly one partition of a catalog table, replacing that partition only.

    ``spec`` names the partition (``{"CREATE_DATE": "20250601"}``); ``df`` holds the other
    columns, matched by name.  The number of rows written is observed during the write itself.
    """
    spark = df.sparkSession
    data_cols = [c for c in spark.table(table).columns if c not in spec]
    obs = Observation(f"load_{table}")
    observed = df.select(*data_cols)
    if row_count:
        observed = observed.observe(obs, F.count(F.lit(1)).alias("rows"))
    view = f"load_{uuid.uuid4().hex}"
    observed.createOrReplaceTempView(view)
    try:
        part = ", ".join(f"`{k}` = '{v}'" for k, v in spec.items())
        cols = ", ".join(f"`{c}`" for c in data_cols)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({part}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return LoadReport(table, int(obs.get["rows"]) if row_count else -1)


def stored_partitions(df: DataFrame, table: str, partition_col: str) -> DataFrame:
    """The rows of a table that lie in the partitions which ``df`` has rows for.

    The names of these partitions, no more than the folders a load writes, go to the driver, so that
    the scan skips all others.
    """
    touched = [r[0] for r in df.select(partition_col).distinct().collect()]
    return df.sparkSession.table(table).where(F.col(partition_col).isin(touched))


def append_new_rows(df: DataFrame, table: str, partition_col: str | None = None) -> LoadReport:
    """Append the rows of ``df`` that the table does not hold yet (compared null-safely on every
    column), so a repeated load appends nothing.  With ``partition_col``, which must not be null, only
    the partitions present in ``df`` are read for the comparison."""
    spark = df.sparkSession
    existing = stored_partitions(df, table, partition_col) if partition_col else spark.table(table)
    cols = df.columns
    cond = None
    for c in cols:
        eq = df[c].eqNullSafe(existing[c])
        cond = eq if cond is None else cond & eq
    fresh = df.join(existing, cond, "left_anti")
    obs = Observation(f"append_{table}")
    fresh.observe(obs, F.count(F.lit(1)).alias("rows")).select(*cols).write.mode("append").insertInto(table)
    spark.sql(f"REFRESH TABLE {table}")
    return LoadReport(table, int(obs.get["rows"]))
