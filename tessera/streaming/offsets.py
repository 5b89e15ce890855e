"""Which messages of a topic have been seen, kept as intervals of offsets.

Offsets of a topic partition are consecutive, so all messages seen so far are a few intervals per
partition: the table grows with the gaps in them and not with the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.http import MESSAGE_KEY

SEEN_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("low", T.LongType()),
    T.StructField("high", T.LongType()),
])
#: Offsets are compared and numbered in blocks of this size, so that a busy partition is spread over tasks.
BLOCK = 1 << 16


def _block(offset: F.Column) -> F.Column:
    return F.floor(offset / BLOCK)


def unseen(messages: DataFrame, seen: DataFrame) -> DataFrame:
    """The messages outside the intervals ``seen``, each once."""
    ends = messages.groupBy("topic", "partition").agg(F.min("offset").alias("_from"), F.max("offset").alias("_to"))
    near = seen.join(ends, ["topic", "partition"]).select(
        "topic", "partition", F.greatest("low", "_from").alias("low"), F.least("high", "_to").alias("high")
    )
    near = near.where("low <= high").withColumn("_block", F.explode(F.sequence(_block(F.col("low")), _block(F.col("high")))))
    new, old = messages.withColumn("_block", _block(F.col("offset"))).alias("new"), near.alias("old")
    same = [F.col(f"new.{c}") == F.col(f"old.{c}") for c in ("topic", "partition", "_block")]
    inside = F.col("new.offset").between(F.col("old.low"), F.col("old.high"))
    # With the block among the keys, copies are found where the join has put them, without another shuffle.
    return new.join(old, [*same, inside], "left_anti").dropDuplicates([*MESSAGE_KEY, "_block"]).drop("_block")


def with_offsets(seen: DataFrame, messages: DataFrame) -> DataFrame:
    """The intervals ``seen`` together with the offsets of ``messages``, which must all be new."""
    block = _block(F.col("offset")).alias("_block")
    order = Window.partitionBy("topic", "partition", "_block").orderBy("offset")
    runs = messages.select(*MESSAGE_KEY, block).withColumn("_run", F.col("offset") - F.row_number().over(order))
    added = runs.groupBy("topic", "partition", "_block", "_run").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    both = seen.select(SEEN_SCHEMA.names).unionByName(added.select(SEEN_SCHEMA.names))
    # Intervals that touch become one.
    order = Window.partitionBy("topic", "partition").orderBy("low")
    apart = F.coalesce((F.col("low") > F.lag("high").over(order) + 1).cast("int"), F.lit(1))
    numbered = both.withColumn("_apart", apart).withColumn("_run", F.sum("_apart").over(order))
    return numbered.groupBy("topic", "partition", "_run").agg(F.min("low").alias("low"), F.max("high").alias("high")).select(SEEN_SCHEMA.names)
