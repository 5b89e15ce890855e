"""HTTP traffic records: parsing landed topic messages and the reports built on them.

A landed message carries one tab-separated record of 29 fields.  Parsing keeps every text field
exactly as written (empty stays empty) and reads the three time fields as 64-bit integers; a
record with the wrong field count or a non-integer time field is rejected with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import long_or_null
from tessera.functions.times import format_utc, millis_to_timestamp, utc_date_of_millis
from tessera.schemas import HTTP_FIELDS, HTTP_LONG_FIELDS

MESSAGE_KEY = ["topic", "partition", "offset"]


def decode_messages(raw: DataFrame) -> DataFrame:
    """Topic messages with key and value as UTF-8 text; binary payloads are decoded, text kept."""
    cols = []
    for name in ("key", "value"):
        dtype = dict(raw.dtypes)[name]
        c = F.col(name)
        cols.append((F.decode(c, "UTF-8") if dtype == "binary" else c.cast("string")).alias(name))
    return raw.select(*cols, "topic", "partition", "offset", "timestamp")


def _fields(value: Column) -> Column:
    """The tab-separated fields after dropping one trailing carriage return; empties are kept."""
    cleaned = F.when(value.endswith("\r"), F.substring(value, F.lit(1), F.length(value) - 1)).otherwise(value)
    return F.split(cleaned, "\t", -1)


# A valid record: 29 tab-separated fields, the first two and the last base-10 integers, at most
# one carriage return at the very end.  The pattern is linear: no field can contain a tab.
RECORD_SHAPE = r"^[+-]?[0-9]+\t[+-]?[0-9]+(\t[^\t]*){26}\t[+-]?[0-9]+\r?\z"


def is_valid_record(value: Column) -> Column:
    """True when the message value is a valid record; one regular-expression pass plus range
    checks of the three integer fields, without splitting the value into an array."""
    cleaned = F.when(value.endswith("\r"), F.substring(value, F.lit(1), F.length(value) - 1)).otherwise(value)
    first = F.substring_index(value, "\t", 1)
    second = F.substring_index(F.substring_index(value, "\t", 2), "\t", -1)
    last = F.substring_index(cleaned, "\t", -1)
    in_range = (
        first.try_cast("bigint").isNotNull() & second.try_cast("bigint").isNotNull() & last.try_cast("bigint").isNotNull()
    )
    return F.coalesce(value.rlike(RECORD_SHAPE) & in_range, F.lit(False))


def reject_reason(value: Column) -> Column:
    """Why a message value is not a valid record, or null when it is valid."""
    parts = _fields(value)
    n = F.size(parts)
    checks = [(value.isNull(), "null value"), (n != F.lit(29), F.concat(F.lit("field count "), n.cast("string")))]
    for name in HTTP_LONG_FIELDS:
        idx = HTTP_FIELDS.index(name)
        checks.append((long_or_null(F.get(parts, idx)).isNull(), f"{name} is not an integer"))
    expr = F.when(is_valid_record(value), F.lit(None).cast("string"))
    for cond, reason in checks:
        reason_col = reason if isinstance(reason, Column) else F.lit(reason)
        expr = expr.when(cond, reason_col)
    return expr


def _typed(parts: Column) -> list[Column]:
    """The 29 typed record columns from the fields of a valid message, in file order."""
    out = []
    for i, name in enumerate(HTTP_FIELDS):
        piece = F.get(parts, i)
        out.append((long_or_null(piece) if name in HTTP_LONG_FIELDS else piece).alias(name))
    return out


def parsed_fields(value: Column) -> list[Column]:
    """The 29 typed record columns of a valid message value, in file order."""
    return _typed(_fields(value))


def http_records(feed: DataFrame, *fields: str) -> DataFrame:
    """Valid records once per message, with their message position, key and arrival time.

    ``fields`` names the record columns to keep (default: all), so that only those are shuffled to find
    copies.  They are parsed in the scan stage, with the full parallelism of the input splits.  If all are
    kept, the record is shuffled as one text in its plainest spelling, which is equal for equal records and
    half as large as 29 columns.
    """
    ok = feed.where(is_valid_record(F.col("value")))
    place = [*MESSAGE_KEY, "key", "timestamp"]
    if fields:
        kept = [c for name, c in zip(HTTP_FIELDS, parsed_fields(F.col("value"))) if name in fields]
        return ok.select(*place, *kept).distinct()
    parts = _fields(F.col("value")).alias("_parts")
    plain = F.concat_ws("\t", *[c.cast("string") for c in _typed(F.col("_parts"))])
    once = ok.select(*place, parts).select(*place, plain.alias("value")).distinct()
    return once.select(*place, parts).select(*place, *_typed(F.col("_parts")))


@dataclass
class ParsedFeed:
    records: DataFrame
    rejects: DataFrame


def parse_feed(feed: DataFrame, load_date: str) -> ParsedFeed:
    """Split landed messages into the typed record table (with ``CREATE_DATE``) and a quarantine of
    rejected messages with their position and reason."""
    records = http_records(feed).select(*HTTP_FIELDS, F.lit(load_date).alias("CREATE_DATE"))
    rejects = (
        feed.where(~is_valid_record(F.col("value")))
        .select(*MESSAGE_KEY, "value", reject_reason(F.col("value")).alias("reason"))
        .distinct()
    )
    return ParsedFeed(records, rejects)


def daily_rows(loaded: DataFrame, load_date: str) -> DataFrame:
    """One load day's records with time, subscriber and source address present."""
    return loaded.where(
        (F.col("CREATE_DATE") == load_date)
        & F.col("BeginTime").isNotNull()
        & F.col("EndTime").isNotNull()
        & F.col("MSISDN").isNotNull()
        & F.col("SourceIP").isNotNull()
    ).select(
        "BeginTime", "EndTime", "MSISDN", "SourceIP", "SiteName", F.col("CREATE_DATE").alias("create_date")
    )


def subscriber_daily_usage(records: DataFrame) -> DataFrame:
    """Requests, bytes up and down, and first and last request per subscriber and UTC day.

    A byte sum beyond the range of BIGINT is null.
    """

    def total(name: str) -> Column:
        exact = F.sum(long_or_null(F.col(name)).cast("decimal(20,0)"))
        return F.coalesce(exact, F.lit(0)).try_cast("bigint")

    return (
        records.where(F.col("MSISDN") != "")
        .groupBy(F.col("MSISDN").alias("msisdn"), utc_date_of_millis(F.col("BeginTime")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            total("UpPayLoad").alias("up_bytes"),
            total("DownPayLoad").alias("down_bytes"),
            millis_to_timestamp(F.min("BeginTime")).alias("first_begin"),
            millis_to_timestamp(F.max("BeginTime")).alias("last_begin"),
        )
    )


def top_values_per_group(df: DataFrame, key: str, value: Column, n: int, out_key: str, out_col: str) -> DataFrame:
    """The ``n`` largest values of each group, largest first, duplicates kept, no padding.

    Ranking uses a row number over the group; Spark plans it with a group limit below the window,
    so each task keeps only ``n`` candidates per group before the final sort.
    """
    ranked = df.select(F.col(key).alias(out_key), value.alias("_v")).where(F.col("_v").isNotNull())
    w = Window.partitionBy(out_key).orderBy(F.col("_v").desc())
    top = ranked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return top.groupBy(out_key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_r", "_v"))), lambda s: s["_v"]
        ).alias(out_col)
    )


def site_top_downloads(records: DataFrame, n: int = 3) -> DataFrame:
    """For each domain, its ``n`` largest download payloads, largest first."""
    return top_values_per_group(records, "Domain", long_or_null(F.col("DownPayLoad")), n, "domain", "top_values")


def record_id(topic: Column, partition: Column, offset: Column) -> Column:
    """A stable text id of a message: ``topic:partition:offset``."""
    return F.concat_ws(":", topic, partition.cast("string"), offset.cast("string"))


def salt(text: Column, width: int = 8) -> Column:
    """The first ``width`` lower-case hex characters of the MD5 of ``text``."""
    return F.substring(F.md5(text), 1, width)


def salted_row_keys(feed: DataFrame, width: int = 8) -> DataFrame:
    """A stable salted row key per message: a hash prefix spreads writes over key ranges, and
    hashing the message position (not a random draw) makes retried tasks write the same keys."""
    msgs = feed.where(F.col("value").isNotNull()).select(*MESSAGE_KEY, "key").distinct()
    rid = record_id(F.col("topic"), F.col("partition"), F.col("offset"))
    return msgs.select(
        *MESSAGE_KEY,
        F.concat(salt(rid, width), F.lit("-"), F.coalesce(F.col("key"), rid)).alias("row_key"),
    )


def cell_row_key(width: int = 8) -> Column:
    """The salted row key of a record.

    Its suffix is the subscriber number, or the UTC begin time as ``yyyyMMddHHmmss`` when the number is
    empty.
    """
    rid = record_id(F.col("topic"), F.col("partition"), F.col("offset"))
    suffix = F.when(F.col("MSISDN") != "", F.col("MSISDN")).otherwise(
        format_utc(millis_to_timestamp(F.col("BeginTime")), "yyyyMMddHHmmss")
    )
    return F.concat(salt(rid, width), F.lit("-"), suffix)


def to_cells(records: DataFrame, family: str = "D", width: int = 8) -> DataFrame:
    """One string cell per field of each record, keyed by its salted row key; the version time is the
    arrival time in epoch milliseconds."""
    keyed = records.select(
        cell_row_key(width).alias("row_key"),
        F.unix_millis(F.col("timestamp")).alias("ts"),
        *[F.col(name).cast("string").alias(name) for name in HTTP_FIELDS],
    )
    cells = keyed.unpivot(["row_key", "ts"], HTTP_FIELDS, "qualifier", "value")
    return cells.select("row_key", F.lit(family).alias("family"), "qualifier", "ts", "value").where(
        F.col("value").isNotNull()
    )


def sorted_cells(records: DataFrame, parts: int, width: int = 8) -> DataFrame:
    """The cells of all records in order of row key, family and qualifier, in ``parts`` partitions.

    Each partition takes an equal share of the salts, which are spread evenly.  Whole records are moved
    there and cut into cells afterwards: cells repeat the row key and the field name for every value.
    """
    salt_number = F.conv(F.substring(cell_row_key(width), 1, width), 16, 10).cast("bigint")
    part = F.floor(salt_number * parts / 16**width).cast("int")
    return to_cells(records.repartitionById(parts, part), width=width).sortWithinPartitions("row_key", "family", "qualifier")


def from_cells(cells: DataFrame, family: str = "D") -> DataFrame:
    """Typed records rebuilt from the newest version of each data cell; a missing field is null.
    A row with only other qualifiers has all fields null.

    The newest value per (row, field) is a partial aggregate; the pivot over the fixed field list
    then needs one more aggregate per row key, with no value collected in a list.
    """
    newest = (
        cells.where(F.col("family") == family)
        .groupBy("row_key", "qualifier")
        .agg(F.max(F.struct("ts", "value"))["value"].alias("value"))
    )
    wide = newest.groupBy("row_key").pivot("qualifier", HTTP_FIELDS).agg(F.first("value"))
    return wide.select(
        "row_key",
        *[
            (long_or_null(F.col(name)) if name in HTTP_LONG_FIELDS else F.col(name)).alias(name)
            for name in HTTP_FIELDS
        ],
    )


def sessions(records: DataFrame, gap_ms: int = 10_000, bucket_ms: int = 3_600_000) -> DataFrame:
    """Sessions per subscriber: a new session starts when the gap to the previous request is
    ``gap_ms`` or more.

    A heavy subscriber must not land in one task, so sessions are first cut inside time buckets of
    ``bucket_ms`` (partitioned by subscriber and bucket), and only the much smaller per-bucket
    session summaries are merged per subscriber across bucket edges.  Times too far apart to subtract
    are in different sessions.
    """
    ev = records.where(F.col("MSISDN") != "").select(
        F.col("MSISDN").alias("id"), F.col("BeginTime").alias("t")
    ).withColumn("bucket", F.floor(F.col("t") / F.lit(bucket_ms)))
    w = Window.partitionBy("id", "bucket").orderBy("t")
    local = ev.withColumn(
        "_new", F.coalesce((F.try_subtract(F.col("t"), F.lag("t").over(w)) >= gap_ms).cast("int"), F.lit(1))
    ).withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = local.groupBy("id", "bucket", "_sid").agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("n")
    )
    w2 = Window.partitionBy("id").orderBy("first", "last")
    merged = pieces.withColumn(
        "_new",
        F.coalesce((F.try_subtract(F.col("first"), F.lag("last").over(w2)) >= gap_ms).cast("int"), F.lit(1)),
    ).withColumn("_sid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return merged.groupBy("id", "_sid").agg(
        millis_to_timestamp(F.min("first")).alias("session_start"),
        (F.max("last") - F.min("first")).alias("durationMs"),
        F.sum("n").cast("int").alias("numEvents"),
        F.lit(True).alias("expired"),
    ).drop("_sid")


def approx_distinct_subscribers(records: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct non-empty subscribers and exact requests per domain and UTC day.

    HyperLogLog sketches merge across partitions, so the distinct count needs no shuffle of
    subscriber numbers and its memory stays fixed however many there are.
    """
    return records.groupBy(
        F.col("Domain").alias("domain"), utc_date_of_millis(F.col("BeginTime")).alias("day")
    ).agg(
        F.approx_count_distinct(F.when(F.col("MSISDN") != "", F.col("MSISDN")), rsd).alias("approx_subscribers"),
        F.count(F.lit(1)).alias("requests"),
    )


def sample_subscribers(feed: DataFrame, n: int, seed: int) -> DataFrame:
    """A reproducible sample of ``n`` distinct subscribers: those with the smallest hash of
    ``seed:key``, so every subscriber has the same chance whatever its row count."""
    keys = feed.where(F.col("key").isNotNull()).select("key").distinct()
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col("key")))
    return keys.orderBy(h, F.col("key")).limit(n)


def field_functions(records: DataFrame) -> DataFrame:
    """Hash, encoding, string, radix and math columns over parsed records."""
    port = long_or_null(F.col("DestinationPort"))
    down = long_or_null(F.col("DownPayLoad"))
    return records.select(
        *MESSAGE_KEY,
        F.md5(F.col("MSISDN")).alias("msisdn_md5"),
        F.crc32(F.col("MSISDN")).alias("msisdn_crc"),
        F.base64(F.encode(F.col("URL"), "UTF-8")).alias("url_b64"),
        F.upper(F.col("Domain")).alias("domain_upper"),
        F.length(F.col("URL")).alias("url_len"),
        F.upper(F.hex(port)).alias("port_hex"),
        F.log1p(down.cast("double")).alias("log_down"),
    )


def subscriber_day_sets(feed: DataFrame, day_a: str, day_b: str) -> DataFrame:
    """Compare the subscribers seen on two UTC arrival days with the four set operations.

    ``union_all`` keeps every occurrence, ``subtract`` removes every key found on day B but keeps
    the other repeats of day A, ``intersect`` and ``except`` are distinct.  Each is computed from
    per-key counts of both days, so only one aggregate shuffle runs.
    """
    from tessera.functions.times import utc_date

    day = utc_date(F.col("timestamp"))
    counts = (
        feed.where(F.col("key").isNotNull())
        .select("key", day.alias("_day"))
        .where(F.col("_day").isin(F.lit(day_a).cast("date"), F.lit(day_b).cast("date")))
        .groupBy("key")
        .agg(
            F.count_if(F.col("_day") == F.lit(day_a).cast("date")).alias("a"),
            F.count_if(F.col("_day") == F.lit(day_b).cast("date")).alias("b"),
        )
    )
    ops = F.array(
        F.struct(F.lit("union_all").alias("op"), (F.col("a") + F.col("b")).alias("n")),
        F.struct(F.lit("intersect").alias("op"), F.when((F.col("a") > 0) & (F.col("b") > 0), F.lit(1)).alias("n")),
        F.struct(F.lit("subtract").alias("op"), F.when(F.col("b") == 0, F.col("a")).alias("n")),
        F.struct(F.lit("except").alias("op"), F.when((F.col("a") > 0) & (F.col("b") == 0), F.lit(1)).alias("n")),
    )
    return (
        counts.select("key", F.explode(ops).alias("o"))
        .select(F.col("o.op").alias("op"), "key", F.col("o.n").cast("bigint").alias("n"))
        .where(F.col("n") > 0)
    )


def partition_profile(feed: DataFrame, partitions: int) -> DataFrame:
    """Rows per physical partition after hash-partitioning the feed by subscriber key."""
    spread = feed.repartition(partitions, "key")
    return spread.groupBy(F.spark_partition_id().alias("partition_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("key").alias("keys")
    )


def row_provenance(df: DataFrame, seed: int) -> DataFrame:
    """Each row tagged with its source file, a unique id and uniform and normal random draws."""
    return df.select(
        "*",
        F.input_file_name().alias("source_file"),
        F.monotonically_increasing_id().alias("row_id"),
        F.rand(seed).alias("uniform"),
        F.randn(seed).alias("normal"),
    )
