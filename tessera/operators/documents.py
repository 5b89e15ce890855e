"""Schemaless documents ``(doc_id, fields MAP<STRING,STRING>)``: writing, flattening and search.

Search works on tokens: a value is lower-cased and split on every run of characters that are not
Unicode letters or digits.  Searches are filters, so they distribute like any scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import DECIMAL_TEXT, long_or_null
from tessera.functions.text import word_tokens
from tessera.functions.times import add_whole_days, format_utc, parse_time_formats
from tessera.sources.files import json_column


def flatten(docs: DataFrame) -> DataFrame:
    """One row per (document, field) with the value; empty maps give no row."""
    return docs.select("doc_id", "index_name", F.explode("fields").alias("field", "value"))


def content_id(fields) -> F.Column:
    """Lower-case hex SHA-256 of the fields as JSON with keys sorted and null entries removed."""
    clean = F.map_filter(fields, lambda k, v: v.isNotNull())
    ordered = F.map_from_entries(F.array_sort(F.map_entries(clean)))
    return F.sha2(F.to_json(ordered), 256)


def content_addressed(docs: DataFrame) -> DataFrame:
    """Documents keyed by a hash of their content, null fields removed; identical contents collapse.

    The id is a pure function of the content, so a retried task writes the same ids.
    """
    clean = F.map_filter(F.col("fields"), lambda k, v: v.isNotNull())
    keyed = docs.select(content_id(F.col("fields")).alias("doc_id"), clean.alias("fields"))
    return keyed.groupBy("doc_id").agg(F.first("fields").alias("fields"))


def search_field(docs: DataFrame, field: str, term: str) -> DataFrame:
    """Documents whose named field holds ``term`` among its tokens."""
    value = F.try_element_at(F.col("fields"), F.lit(field))
    hit = value.isNotNull() & F.array_contains(word_tokens(value), F.lit(term.lower()))
    return docs.where(hit).select("doc_id", "index_name")


def search_prefix_value(docs: DataFrame, prefix: str | None = None, value: str | None = None) -> DataFrame:
    """Documents with a token starting with ``prefix`` in any field and/or a field equal to ``value``."""
    cond = F.lit(True)
    if prefix is not None:
        p = prefix.lower()
        cond = cond & F.exists(
            F.map_values(F.col("fields")),
            lambda v: v.isNotNull() & F.exists(word_tokens(v), lambda t: t.startswith(p)),
        )
    if value is not None:
        cond = cond & F.array_contains(F.map_values(F.col("fields")), F.lit(value))
    return docs.where(cond).select("doc_id", "index_name")


def term_index(docs: DataFrame) -> DataFrame:
    """Each field's terms with the documents that hold them: how often, and in how many documents.

    Terms are counted per document first, so a frequent term costs one row per document.
    """
    terms = flatten(docs).select("field", F.explode(word_tokens(F.col("value"))).alias("term"), "doc_id", "index_name")
    found = terms.groupBy("field", "term", "doc_id", "index_name").agg(F.count(F.lit(1)).alias("occurrences"))
    spread = found.groupBy("field", "term").agg(F.count(F.lit(1)).alias("docs"))
    return found.join(spread, ["field", "term"])


def checkin_times(docs: DataFrame, field: str = "checkintime") -> DataFrame:
    """Check-in times in several layouts normalised to one UTC timestamp and reformatted."""
    raw = F.try_element_at(F.col("fields"), F.lit(field))
    with_raw = docs.where(F.map_contains_key(F.col("fields"), F.lit(field))).select(
        "doc_id", raw.alias("raw")
    )
    ts = parse_time_formats(F.col("raw"), epoch_millis=True)
    out = with_raw.withColumn("checkin_ts", ts)
    day = F.date_from_unix_date(F.floor(F.unix_millis(F.col("checkin_ts")) / 86_400_000).cast("int"))
    return out.select(
        "doc_id",
        "raw",
        "checkin_ts",
        format_utc(F.col("checkin_ts"), "yyyy-MM-dd HH:mm:ss").alias("checkin_text"),
        F.dayofweek(day).alias("weekday"),
        add_whole_days(F.col("checkin_ts"), 7).alias("plus_7d"),
    )


def field_profile(docs: DataFrame) -> DataFrame:
    """Per index and field: presence, nulls, blanks, length range and numeric summary."""
    flat = flatten(docs)
    v = F.col("value")
    num = F.when(v.rlike(DECIMAL_TEXT), v.try_cast("double"))
    return flat.groupBy("index_name", "field").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(F.btrim(v, F.lit(" ")) == "").alias("empties"),
        F.min(F.length(v)).alias("min_len"),
        F.max(F.length(v)).alias("max_len"),
        F.count(num).alias("numeric"),
        F.min(num).alias("num_min"),
        F.max(num).alias("num_max"),
        F.avg(num).alias("num_mean"),
    )


PEOPLE_SCHEMA = "id STRING, name STRING, age STRING, checkintime STRING"


def json_round_trip(docs: DataFrame, index_name: str = "people", schema: str = PEOPLE_SCHEMA) -> DataFrame:
    """Each document rendered as a JSON object (null values kept as JSON null) and parsed back
    with a declared schema; an absent field parses as null."""
    people = docs.where(F.col("index_name") == index_name)
    rendered = people.select(
        "doc_id", F.to_json(F.col("fields"), {"ignoreNullFields": "false"}).alias("json")
    )
    parsed = json_column(rendered, "json", schema, "r")
    age_num = long_or_null(F.col("r.age"))
    return parsed.select(
        "doc_id",
        "json",
        "r.id",
        "r.name",
        "r.age",
        "r.checkintime",
        F.when(age_num.between(-(2**31), 2**31 - 1), age_num.cast("int")).alias("age_num"),
        F.btrim(F.col("r.name"), F.lit(" ")).alias("name_trim"),
    )
