"""Document-store jobs over ``doc_store``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import documents as D
from tessera.operators.search_index import SearchIndex, build_index
from tessera.session import load_table, new_run_dir
from tessera.sources import files


def docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "doc_store")


def documents_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.flatten(docs(spark, tables_dir))


def documents_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content-addressed documents saved as JSON lines and as Parquet; the JSON copy is read back
    with the declared schema, so the returned rows are the written ones."""
    out = D.content_addressed(docs(spark, tables_dir))
    base = new_run_dir(spark, "documents_write")
    out.write.parquet(f"{base}/parquet")
    files.write_json(out, f"{base}/json")
    return spark.read.schema("doc_id STRING, fields MAP<STRING,STRING>").json(f"{base}/json")


def search_index(spark: SparkSession, tables_dir: str) -> SearchIndex:
    """A fresh search index of all documents.  To search often, keep it and call its methods."""
    folder = new_run_dir(spark, "search_index")
    build_index(docs(spark, tables_dir), folder)
    return SearchIndex(spark, folder)


def search_field(spark: SparkSession, tables_dir: str, field: str = "name", term: str = "chen") -> DataFrame:
    return search_index(spark, tables_dir).field_term(field, term)


def search_prefix_value(spark: SparkSession, tables_dir: str, prefix: str | None = "sta",
                        value: str | None = None) -> DataFrame:
    return search_index(spark, tables_dir).prefix_value(prefix, value)


def search_ranked(spark: SparkSession, tables_dir: str, query: str = "river station 公交") -> DataFrame:
    """All documents that hold a word of the query, best matches first."""
    return search_index(spark, tables_dir).ranked(query)


def document_term_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The term index of all documents, as written to its table."""
    folder = new_run_dir(spark, "term_index")
    D.term_index(docs(spark, tables_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def doc_checkin_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.checkin_times(docs(spark, tables_dir))


def doc_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.field_profile(docs(spark, tables_dir))


def doc_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.json_round_trip(docs(spark, tables_dir))


_TOKENS = "list_filter(regexp_split_to_array(lower({0}), '[^\\p{{L}}\\p{{N}}]+'), lambda t: t <> '')"

DOCUMENTS_SCAN_SQL = """
SELECT doc_id, index_name, e.key AS field, e.value AS value
FROM (SELECT doc_id, index_name, unnest(map_entries(fields)) AS e FROM doc_store)"""

SEARCH_FIELD_SQL = f"""
SELECT doc_id, index_name FROM doc_store
WHERE fields['name'] IS NOT NULL AND list_contains({_TOKENS.format("fields['name']")}, 'chen')"""

SEARCH_PREFIX_VALUE_SQL = f"""
SELECT doc_id, index_name FROM doc_store
WHERE len(list_filter(map_values(fields), lambda v: v IS NOT NULL AND
  len(list_filter({_TOKENS.format("v")}, lambda t: starts_with(t, 'sta'))) > 0)) > 0"""

SEARCH_RANKED_SQL = f"""
WITH v AS (SELECT doc_id, index_name, unnest(map_values(fields)) AS v FROM doc_store),
t AS (SELECT doc_id, index_name, unnest({_TOKENS.format("v")}) AS term FROM v WHERE v IS NOT NULL),
l AS (SELECT doc_id, count(*) AS len, avg(count(*)) OVER () AS mean, count(*) OVER () AS total FROM t GROUP BY doc_id),
f AS (SELECT doc_id, index_name, term, count(*) AS f, count(*) OVER (PARTITION BY term) AS n FROM t
  WHERE term IN ('river', 'station', '公交') GROUP BY doc_id, index_name, term),
s AS (SELECT doc_id, index_name, count(*)::INT AS matched,
  sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len / mean))) AS score
  FROM f JOIN l USING (doc_id) GROUP BY doc_id, index_name)
SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, doc_id) AS position FROM s"""

DOC_CHECKIN_TIMES_SQL = """
WITH r AS (SELECT doc_id, fields['checkintime'] AS raw FROM doc_store WHERE map_contains(fields, 'checkintime')),
p AS (SELECT doc_id, raw, coalesce(
  CASE WHEN regexp_full_match(raw, '[0-9]{14}') THEN try_strptime(raw, '%Y%m%d%H%M%S') END,
  CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(raw, '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_full_match(raw, '[0-9]{13}') THEN make_timestamp(raw::BIGINT * 1000) END) AS ts FROM r)
SELECT doc_id, raw, ts AS checkin_ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS checkin_text,
  (dayofweek(ts) + 1)::INT AS weekday, ts + INTERVAL 7 DAY AS plus_7d
FROM p"""

DOC_FIELD_PROFILE_SQL = """
WITH f AS (SELECT index_name, e.key AS field, e.value AS v FROM (SELECT index_name, unnest(map_entries(fields)) AS e FROM doc_store)),
n AS (SELECT *, CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN try_cast(v AS DOUBLE) END AS x FROM f)
SELECT index_name, field, count(*) AS docs, count(*) FILTER (WHERE v IS NULL) AS nulls,
  count(*) FILTER (WHERE trim(v, ' ') = '') AS empties, min(length(v))::INT AS min_len, max(length(v))::INT AS max_len,
  count(x) AS "numeric", min(x) AS num_min, max(x) AS num_max, avg(x) AS num_mean
FROM n GROUP BY ALL"""

DOC_JSON_EXPORT_SQL = """
SELECT doc_id, to_json(fields)::VARCHAR AS json, fields['id'] AS id, fields['name'] AS name, fields['age'] AS age,
  fields['checkintime'] AS checkintime,
  CASE WHEN regexp_full_match(fields['age'], '[+-]?[0-9]+') THEN try_cast(fields['age'] AS INT) END AS age_num,
  trim(fields['name'], ' ') AS name_trim
FROM doc_store WHERE index_name = 'people'"""

DOCUMENTS_WRITE_SQL = """
WITH c AS (
  SELECT map_from_entries(list_sort(list_filter(map_entries(fields), lambda e: e.value IS NOT NULL))) AS f FROM doc_store
)
SELECT DISTINCT sha256(to_json(f)::VARCHAR) AS doc_id, f AS fields FROM c"""

DOCUMENT_TERM_INDEX_SQL = f"""
WITH v AS (SELECT doc_id, index_name, unnest(map_entries(fields)) AS e FROM doc_store),
t AS (SELECT doc_id, index_name, e.key AS field, unnest({_TOKENS.format("e.value")}) AS term FROM v WHERE e.value IS NOT NULL)
SELECT field, term, doc_id, index_name, count(*) AS occurrences, count(*) OVER (PARTITION BY field, term) AS docs
FROM t GROUP BY field, term, doc_id, index_name"""
