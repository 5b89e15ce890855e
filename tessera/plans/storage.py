"""File and catalog round trips over the project tables: Parquet, text, SQL on files, bucketed
tables and save modes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import load_table, new_run_dir
from tessera.sources import files


def parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips written as Parquet partitioned by line and read back with the same schema."""
    trips = load_table(spark, tables_dir, "bus_trips")
    path = new_run_dir(spark, "parquet_roundtrip")
    files.write_parquet(trips, path, partition_by=["line_id"])
    back = spark.read.schema(trips.schema).parquet(path)
    return back.select(*trips.columns)


def sql_on_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL straight over the blocklist file, without registering a table."""
    return files.query_file(spark, "parquet", f"{tables_dir.rstrip('/')}/blocklist.parquet",
                            "word, coalesce(blocked, false) AS blocked")


def text_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream lines written as a text folder of part files (one line per row, ``\\n`` ending each)
    and read back."""
    lines = load_table(spark, tables_dir, "text_feed")
    path = new_run_dir(spark, "text_write")
    files.write_text(lines, "line", path)
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def bucketed_write(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Valid HTTP records saved as a table bucketed and sorted by subscriber; the per-subscriber
    aggregate read from it needs no shuffle.  By default there are as many buckets as the session has
    shuffle partitions."""
    from tessera.operators.http import http_records

    recs = http_records(load_table(spark, tables_dir, "http_feed"), "MSISDN", "BeginTime", "Domain").select("MSISDN", "BeginTime", "Domain")
    path = new_run_dir(spark, "bucketed_write")
    table = "http_by_subscriber_" + path.rsplit("-", 1)[-1]
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    files.bucketed_table(recs, table, buckets, ["MSISDN"], sort_by=["BeginTime"], path=path)
    return spark.table(table).groupBy("MSISDN").agg(F.count(F.lit(1)).alias("requests"),
                                                   F.min("BeginTime").alias("first_begin"))


def save_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save modes on one target: error when absent writes, ignore keeps, append adds, overwrite
    replaces.  The result is the target after: write(all) + overwrite(blocked) + ignore(all) + append(unblocked)."""
    block = load_table(spark, tables_dir, "blocklist")
    path = new_run_dir(spark, "save_modes")
    blocked = block.where(F.col("blocked") == F.lit(True))
    unblocked = block.where(~F.coalesce(F.col("blocked"), F.lit(False)))
    block.write.mode("errorifexists").parquet(path)
    blocked.write.mode("overwrite").parquet(path)
    block.write.mode("ignore").parquet(path)
    unblocked.write.mode("append").parquet(path)
    return spark.read.schema(block.schema).parquet(path)


PARQUET_ROUNDTRIP_SQL = ("SELECT card_id, line_id, begin_time, end_time, station_from, station_to, bus_id, "
                         "recv_time AT TIME ZONE 'UTC' AS recv_time FROM bus_trips")
SQL_ON_FILES_SQL = "SELECT word, coalesce(blocked, false) AS blocked FROM blocklist"
TEXT_WRITE_SQL = "SELECT line FROM text_feed"
SAVE_MODES_SQL = "SELECT word, blocked FROM blocklist WHERE blocked OR NOT coalesce(blocked, false)"


def _bucketed_write_sql() -> str:
    from tessera.plans.http import _VALID_RECORDS_SQL

    return _VALID_RECORDS_SQL + """
SELECT MSISDN, count(*) AS requests, min(BeginTime) AS first_begin FROM rec GROUP BY MSISDN"""


BUCKETED_WRITE_SQL = _bucketed_write_sql()
