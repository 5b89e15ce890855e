"""User-code extension points over the project tables: per-row pandas functions, table functions,
per-partition functions and per-partition writers."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udtf

from tessera.operators import extensions as X
from tessera.session import load_table, new_run_dir


def map_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each access line's length in bytes from a vectorised user function."""
    lines = load_table(spark, tables_dir, "access_lines").select("source_file", "line_no", "line")

    def utf8_bytes(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else len(v.encode("utf-8"))).astype("Int64")

    return X.map_rows(lines, utf8_bytes, "line", "bigint", "bytes").drop("line")


@arrow_udtf(returnType="source_file string, line_no bigint, key string, value string")
class FieldPairs:
    """One row per ``key=value`` pair of the query strings in column ``target``, a batch at a time."""

    def eval(self, requests: pa.RecordBatch):
        parts = pc.split_pattern(pc.fill_null(requests.column("target"), ""), "?", max_splits=1)
        asked = requests.filter(pc.greater(pc.list_value_length(parts), 1))
        query = pc.list_element(parts.filter(pc.greater(pc.list_value_length(parts), 1)), 1)
        pairs = pc.split_pattern(query, "&")
        owner, pair = pc.list_parent_indices(pairs), pc.list_flatten(pairs)
        full = pc.not_equal(pair, "")
        owner, cut = owner.filter(full), pc.extract_regex(pair.filter(full), "(?s)^(?P<key>[^=]*)=?(?P<value>.*)$")
        yield pa.table({
            "source_file": asked.column("source_file").take(owner), "line_no": asked.column("line_no").take(owner),
            "key": pc.struct_field(cut, "key"), "value": pc.struct_field(cut, "value"),
        })


def flat_map_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query-string parameters of every access-log request, from a table function called in SQL."""
    lines = load_table(spark, tables_dir, "access_lines")
    req = lines.select("source_file", "line_no", F.regexp_extract("line", r'"[A-Z]+ ([^ "]*)', 1).alias("target"))
    spark.udtf.register("field_pairs", FieldPairs)
    view = "access_targets_" + new_run_dir(spark, "flat_map_rows").rsplit("-", 1)[-1]
    req.createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM field_pairs(TABLE({view}))")


def map_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's label and first feature shifted by 100, batch by batch within partitions."""
    pts = load_table(spark, tables_dir, "labelled_points").select("point_id", F.get("features", 0).alias("x0"))

    def shift(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.assign(x0=pdf["x0"] + 100.0)

    return X.map_partitions(pts, shift, "point_id long, x0 double")


def foreach_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocklist words written by executors, one output file per partition, then read back.

    Each task writes to a file private to its attempt, in the store of the shared work folder, and
    renames it to a name fixed by the partition id when done.  A retried or speculative task finds
    its partition's file and removes its own.
    """
    out = new_run_dir(spark, "foreach_partition")
    words = load_table(spark, tables_dir, "blocklist").select("word")

    def open_writer():
        from pyarrow import fs
        from pyspark import TaskContext

        ctx = TaskContext.get()
        store, folder = fs.FileSystem.from_uri(out.replace("file:/", "/") if out.startswith("file:") else out)
        store.create_dir(folder)
        own = f"{folder}/.part-{ctx.partitionId():05d}.attempt-{ctx.taskAttemptId()}"
        return store, store.open_output_stream(own), own, f"{folder}/part-{ctx.partitionId():05d}.txt"

    def write(resource, row):
        resource[1].write(f"{row.word}\n".encode())

    def close(resource):
        store, stream, own, final = resource
        stream.close()
        if store.get_file_info(final).is_file:
            store.delete_file(own)
        else:
            store.move(own, final)

    def abort(resource):
        store, stream, own, _ = resource
        stream.close()
        store.delete_file(own)

    X.foreach_partition(words, open_writer, write, close, abort)
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("word"))


MAP_ROWS_SQL = "SELECT source_file, line_no, octet_length(encode(line))::BIGINT AS bytes FROM access_lines"
MAP_PARTITIONS_SQL = "SELECT point_id, features[1] + 100.0 AS x0 FROM labelled_points"
FOREACH_PARTITION_SQL = "SELECT word FROM blocklist"

FLAT_MAP_ROWS_SQL = """
WITH t AS (SELECT source_file, line_no, regexp_extract(line, '"[A-Z]+ ([^ "]*)', 1) AS target FROM access_lines),
q AS (SELECT source_file, line_no, substr(target, strpos(target, '?') + 1) AS qs FROM t WHERE contains(target, '?')),
p AS (SELECT source_file, line_no, unnest(string_split(qs, '&')) AS pair FROM q)
SELECT source_file, line_no, split_part(pair, '=', 1) AS key,
  CASE WHEN contains(pair, '=') THEN substr(pair, strpos(pair, '=') + 1) ELSE '' END AS value
FROM p WHERE pair <> ''"""
