"""Total orders with consecutive positions, computed without gathering rows in one task.

A global ``row_number()`` window puts every row into a single partition.  Instead the rows are
range-partitioned and sorted, each partition numbers its own rows (a narrow step), the row count
of every partition is aggregated into a table with one row per partition, and its running sum
gives each partition's first position.  That table is bounded by the number of partitions, so it
is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_root

#: Spark's increasing ids hold the partition above this bit and the row's place in it below.
PLACE_BITS = 33


def with_positions(df: DataFrame, order: list[Column | str], name: str = "pos") -> DataFrame:
    """``df`` with a 1-based position column following ``order`` (ties keep an arbitrary but
    consistent order; pass a unique tie-breaker for a deterministic result)."""
    work_root(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    numbered = numbered.withColumn("_p", F.shiftright("_id", PLACE_BITS))
    sizes = numbered.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.col("_id").bitwiseAND((1 << PLACE_BITS) - 1)
    out = numbered.join(F.broadcast(starts), "_p").withColumn(name, (F.col("_start") + place + 1).cast("bigint"))
    return out.drop("_p", "_id", "_start")
