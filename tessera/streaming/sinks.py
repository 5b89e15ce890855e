"""Replay-safe sinks for micro-batch output.

``foreachBatch`` runs at least once, so every batch writes into its own ``batch=<id>`` folder
with overwrite: a replayed batch replaces what it wrote before instead of adding to it.  Readers
then pick the newest row per key (update mode) or the newest snapshot (complete mode).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch"


def batch_folder_writer(out_dir: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each (optionally transformed) batch to its own folder in
    one pass; an empty batch leaves an empty folder, which reads as no rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(f"{out_dir}/{BATCH_COL}={batch_id}")

    return write


def _delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder through the Hadoop file system of its path (any shared store)."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def snapshot_writer(out_dir: str, keep: int = 1):
    """A ``foreachBatch`` function for complete-mode output: each batch's full snapshot goes to its
    own folder, and once it has been written all but the newest ``keep`` snapshots written by this same
    run are removed, so storage stays small however long the stream runs.  Folders of earlier
    runs are left alone; readers take the newest folder (:func:`latest_snapshot`)."""
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out_dir}/{BATCH_COL}={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        if folder not in written:
            written.append(folder)
        while len(written) > keep:
            _delete_folder(batch.sparkSession, written.pop(0))

    return write


def latest_rankings(batches: DataFrame, groups: list[str]) -> DataFrame:
    """The rows that each group had in the latest batch that ranked it."""
    newest = F.max(BATCH_COL).over(Window.partitionBy(*groups))
    return batches.withColumn("_newest", newest).where(F.col(BATCH_COL) == F.col("_newest")).drop("_newest", BATCH_COL)


def ranking_writer(out_dir: str, rank: Callable[[DataFrame], DataFrame], groups: list[str], member: str):
    """A ``foreachBatch`` function that keeps the first places of each group up to date.

    Batches hold the new counts of the members that changed (update mode), and ``rank`` turns counts into
    first places.  Counts never fall, so whoever is now among the first was so before or has just
    changed: a batch reads the last places of the groups that it touches, and ranks only those.
    ``groups`` starts with the window's start.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.persist()
        try:
            first, last = counts.agg(F.min(groups[0]), F.max(groups[0])).first()
            schema = rank(counts).schema
            near = F.col(groups[0]).between(F.lit(first), F.lit(last))  # lets the files of other windows be skipped
            before = read_batches(batch.sparkSession, out_dir, schema).where((F.col(BATCH_COL) < batch_id) & near)
            held = latest_rankings(before.join(counts.select(*groups).distinct(), groups, "left_semi"), groups)
            unchanged = held.join(counts, [*groups, member], "left_anti").select(*counts.columns)
            rank(counts.unionByName(unchanged)).write.mode("overwrite").parquet(f"{out_dir}/{BATCH_COL}={batch_id}")
        finally:
            counts.unpersist()

    return write


def start(
    stream: DataFrame,
    checkpoint: str,
    output_mode: str = "append",
    foreach_batch=None,
    fmt: str | None = None,
    path: str | None = None,
    partition_by: list[str] | None = None,
    available_now: bool = True,
    processing_time: str = "10 seconds",
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a stream with saved progress.  ``available_now`` drains what has landed and stops;
    otherwise a micro-batch runs every ``processing_time``."""
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    if query_name:
        w = w.queryName(query_name)
    if foreach_batch is not None:
        return w.foreachBatch(foreach_batch).start()
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.format(fmt or "parquet").start(path)


def drain(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; fail loudly on error, or after ``timeout_s`` if given."""
    try:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def read_batches(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Every batch folder's rows with the ``batch`` id column; empty when nothing was written."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType(), True)])
    try:
        return spark.read.schema(full).parquet(out_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode output: the row each key had in the latest batch that emitted it."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return batches.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", BATCH_COL)


def latest_snapshot(batches: DataFrame) -> DataFrame:
    """For complete-mode output: the rows of the newest snapshot only."""
    last = batches.agg(F.max(BATCH_COL).alias("_last"))
    return batches.join(F.broadcast(last), F.col(BATCH_COL) == F.col("_last")).drop("_last", BATCH_COL)
