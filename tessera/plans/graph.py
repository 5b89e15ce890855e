"""Link-graph and classifier jobs over ``page_links`` and ``labelled_points``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import graph, regression
from tessera.session import load_table


def links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "page_links")


def pagerank(spark: SparkSession, tables_dir: str, iterations: int = 10) -> DataFrame:
    return graph.pagerank(links(spark, tables_dir), iterations)


def transitive_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.transitive_closure(links(spark, tables_dir))


def link_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return graph.top_linked(links(spark, tables_dir), k)


def link_degree_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.degree_report(links(spark, tables_dir))


def link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages grouped by whether a chain of links, followed either way, connects them."""
    return graph.link_components(links(spark, tables_dir))


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "labelled_points")


def logistic_regression(spark: SparkSession, tables_dir: str, iterations: int = 5, w0: list[float] | None = None) -> DataFrame:
    return regression.weights_frame(spark, regression.fit(points(spark, tables_dir), iterations, w0))


def classify_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = points(spark, tables_dir)
    return regression.classify(p, regression.fit(p))


LINK_TOP_K_SQL = """
SELECT row_number() OVER (ORDER BY in_links DESC, page)::INT AS pos, page, in_links FROM (
  SELECT dst AS page, count(DISTINCT src) AS in_links FROM page_links GROUP BY dst ORDER BY in_links DESC, page LIMIT 10)"""

LINK_DEGREE_REPORT_SQL = """
WITH pages AS (SELECT src AS page FROM page_links UNION SELECT dst FROM page_links),
o AS (SELECT src AS page, count(DISTINCT dst) AS out_deg, count(*) AS rows_, bool_or(src = dst) AS self FROM page_links GROUP BY src),
i AS (SELECT dst AS page, count(DISTINCT src) AS in_deg FROM page_links GROUP BY dst)
SELECT p.page, coalesce(out_deg, 0) AS out_deg, coalesce(in_deg, 0) AS in_deg, coalesce(self, false) AS self_link,
  coalesce(rows_, 0) - coalesce(out_deg, 0) AS repeats, coalesce(out_deg, 0) = 0 AS dangling
FROM pages p LEFT JOIN o USING (page) LEFT JOIN i USING (page)"""

TRANSITIVE_CLOSURE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM page_links),
tc(src, dst) AS (
  SELECT src, dst FROM e
  UNION
  SELECT tc.src, e.dst FROM tc JOIN e ON tc.dst = e.src
)
SELECT src, dst FROM tc"""


def _pagerank_sql(iterations: int = 10) -> str:
    """PageRank unrolled into one CTE per step: the reference for :func:`pagerank`."""
    parts = [
        "e AS (SELECT DISTINCT src, dst FROM page_links)",
        "d AS (SELECT src, count(*) AS deg FROM e GROUP BY src)",
        "r0 AS (SELECT src AS node, 1.0::DOUBLE AS rank FROM d)",
    ]
    for i in range(1, iterations + 1):
        parts.append(
            f"r{i} AS (SELECT e.dst AS node, 0.15 + 0.85 * sum(r.rank / d.deg) AS rank "
            f"FROM e JOIN d ON e.src = d.src JOIN r{i - 1} r ON r.node = e.src GROUP BY e.dst)"
        )
    return "WITH " + ",\n".join(parts) + f"\nSELECT node, rank FROM r{iterations}"


PAGERANK_SQL = _pagerank_sql(10)


def _regression_sql(iterations: int = 5) -> tuple[str, str]:
    """Logistic regression unrolled into one CTE per gradient step (the weights of each step are
    scalar subqueries), and scoring with the final weights: the reference for
    :func:`logistic_regression` and :func:`classify_points`."""
    from tessera.operators.regression import default_start_weights

    dims = 10
    w0 = default_start_weights(dims)
    parts = ["w0 AS (SELECT " + ", ".join(f"{v!r}::DOUBLE AS w{i}" for i, v in enumerate(w0)) + ")"]
    for k in range(1, iterations + 1):
        dot = " + ".join(f"features[{i + 1}] * (SELECT w{i} FROM w{k - 1})" for i in range(dims))
        coeff = f"(1.0 / (1.0 + exp(-label * ({dot}))) - 1.0) * label"
        grads = ", ".join(f"(SELECT w{i} FROM w{k - 1}) - sum(c * features[{i + 1}]) AS w{i}" for i in range(dims))
        parts.append(f"w{k} AS (SELECT {grads} FROM (SELECT features, {coeff} AS c FROM labelled_points))")
    weights = "WITH " + ",\n".join(parts)
    fit = weights + (f"\nSELECT unnest(range({dims}))::INT AS index, unnest([" + ", ".join(f"w{i}" for i in range(dims))
                     + f"]) AS weight FROM w{iterations}")
    margin = " + ".join(f"features[{i + 1}] * (SELECT w{i} FROM w{iterations})" for i in range(dims))
    score = weights + f"""
SELECT point_id, m AS margin, 1.0 / (1.0 + exp(-m)) AS probability,
  CASE WHEN m >= 0 THEN 1.0 ELSE -1.0 END AS predicted, (CASE WHEN m >= 0 THEN 1.0 ELSE -1.0 END) = label AS correct
FROM (SELECT point_id, label, {margin} AS m FROM labelled_points)"""
    return fit, score


LOGISTIC_REGRESSION_SQL, CLASSIFY_POINTS_SQL = _regression_sql(5)

LINK_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT src a, dst b FROM page_links UNION SELECT dst, src FROM page_links
    UNION SELECT src, src FROM page_links UNION SELECT dst, dst FROM page_links),
reach(page, other) AS (SELECT a, b FROM e UNION SELECT r.page, e.b FROM reach r JOIN e ON e.a = r.other),
c AS (SELECT page, min(other) component FROM reach GROUP BY page)
SELECT page, component, count(*) OVER (PARTITION BY component) pages FROM c
"""
