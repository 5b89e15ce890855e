"""Stream sources: folders of landed files, a single landed file, topic feeds and tagged intakes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder in its own Hadoop file system (any shared store)."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of files as they land in a folder, oldest first.

    ``path`` may also name one file; the stream then waits for that file only, whatever else lies beside it.
    A folder may be named like a file, as Spark names the tables that it writes in parts.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if path.endswith(f".{fmt}") and "*" not in path and not _is_folder(spark, path):
        # Spark streams no plain file path.  A pattern that only this file matches spares listing its whole
        # folder, which fails if partitioned tables lie there too.
        return reader.load(f"{path[:-1]}[{path[-1]}]")
    return reader.load(path)


def topic_stream(
    spark: SparkSession,
    servers: str,
    subscribe: str | None = None,
    subscribe_pattern: str | None = None,
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Messages from a topic feed (Kafka) with key and value decoded as UTF-8 text.

    Without saved progress the stream starts from ``starting_offsets``; once a checkpoint exists
    the saved offsets win.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("startingOffsets", starting_offsets)
    )
    if subscribe:
        reader = reader.option("subscribe", subscribe)
    if subscribe_pattern:
        reader = reader.option("subscribePattern", subscribe_pattern)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def tagged_text_streams(
    spark: SparkSession,
    intakes: dict[str, str],
    whole_file: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One text stream per intake folder, each tagged with its intake name as ``key``, merged.

    By line (``\\n`` ends a line; a carriage return stays part of it) or one row per whole file.
    """
    schema = T.StructType([T.StructField("value", T.StringType(), True)])
    streams = []
    for tag, folder in intakes.items():
        opts = {"wholetext": "true"} if whole_file else {"lineSep": "\n"}
        s = file_stream(spark, folder, schema, "text", max_files_per_trigger, opts)
        streams.append(s.select(F.lit(tag).alias("key"), "value"))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out
