"""Link-graph jobs: degree reports, most-linked pages, PageRank and transitive closure.

Iterative jobs persist their loop-invariant input, cut the lineage of the loop state with a
reliable checkpoint (under ``spark.checkpoint.dir``) so the plan stays flat and a lost executor
only costs the current step, and read only loop scalars on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import new_run_dir, work_root


def _partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def distinct_edges(links: DataFrame) -> DataFrame:
    return links.select("src", "dst").distinct()


def degree_report(links: DataFrame) -> DataFrame:
    """Per page: distinct out- and in-neighbours, a self link, repeated edge rows, dangling."""
    out_stats = links.groupBy(F.col("src").alias("page")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("dst").alias("out_deg"),
        F.max((F.col("src") == F.col("dst")).cast("int")).alias("_self"),
    )
    in_stats = links.select("dst", "src").distinct().groupBy(F.col("dst").alias("page")).agg(
        F.count(F.lit(1)).alias("in_deg")
    )
    pages = out_stats.join(in_stats, "page", "full")
    return pages.select(
        "page",
        F.coalesce(F.col("out_deg"), F.lit(0)).alias("out_deg"),
        F.coalesce(F.col("in_deg"), F.lit(0)).alias("in_deg"),
        F.coalesce(F.col("_self") == 1, F.lit(False)).alias("self_link"),
        (F.coalesce(F.col("_rows"), F.lit(0)) - F.coalesce(F.col("out_deg"), F.lit(0))).alias("repeats"),
        (F.coalesce(F.col("out_deg"), F.lit(0)) == 0).alias("dangling"),
    )


def top_linked(links: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pages with the most distinct incoming links (ties by page), numbered from 1."""
    in_links = distinct_edges(links).groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("in_links"))
    top = in_links.orderBy(F.col("in_links").desc(), F.col("page").asc()).limit(k)
    w = Window.orderBy(F.col("in_links").desc(), F.col("page").asc())
    return top.select(F.row_number().over(w).alias("pos"), "page", "in_links")


def pagerank(links: DataFrame, iterations: int = 10, damping: float = 0.85, hub_links: int = 100_000) -> DataFrame:
    """Classic damped PageRank over distinct edges, self links included.

    Every page with an out-edge starts at 1.0; each step a page sends ``rank / outdegree`` along
    its edges and a receiving page gets ``(1 - damping) + damping * received``.  A page that
    receives nothing drops out and stops sending: dangling mass is lost and ranks are not
    normalised.  Contributions are summed with a partial aggregate, so a page with a huge number
    of in-links is combined per task before the shuffle.  The links that leave one page are dealt
    into parts of about ``hub_links``, and its rank is copied to each part.
    """
    work_root(links.sparkSession)
    edges = distinct_edges(links)
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    parts = F.ceil(F.col("_deg") / hub_links).cast("int")
    weighted = edges.join(out_deg, "src").select(
        "src", F.pmod(F.xxhash64("dst"), parts).cast("int").alias("part"), "dst", (F.lit(1.0) / F.col("_deg")).alias("_share")
    )
    # Hash-partitioned once and kept: each step then shuffles only the ranks to meet it.
    weighted = weighted.repartition(_partitions(links.sparkSession), "src", "part").persist()
    hubs = out_deg.where(parts > 1).select(F.col("src").alias("node"), parts.alias("_parts")).persist()
    ranks = out_deg.select(F.col("src").alias("node"), F.lit(1.0).alias("rank"))
    try:
        for _ in range(iterations):
            sent = ranks.join(hubs, "node", "left").select(
                F.col("node").alias("src"), "rank", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)).alias("part")
            )
            contribs = weighted.join(sent, ["src", "part"]).select(F.col("dst").alias("node"), (F.col("rank") * F.col("_share")).alias("_c"))
            ranks = contribs.groupBy("node").agg((F.lit(1.0 - damping) + F.lit(damping) * F.sum("_c")).alias("rank"))
            ranks = ranks.checkpoint(eager=True)
        return ranks
    finally:
        weighted.unpersist()
        hubs.unpersist()


class FixpointNotReached(RuntimeError):
    """Raised when an iterative job hits its iteration cap before converging."""


def _moved(df: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """``df`` with the nodes of a column replaced by those that ``moves`` (node, target) sends them to."""
    found = df.join(moves.withColumnRenamed("node", column), column, "left")
    return found.withColumn(column, F.coalesce("target", column)).drop("target")


def transitive_closure(links: DataFrame, max_iterations: int = 100) -> DataFrame:
    """All (src, dst) pairs joined by a directed path of one or more edges, each once.

    Nodes on a common cycle reach the same nodes, so one of them stands for all.  Each step joins the
    known paths end to end, which doubles the length covered, and then merges nodes that reach each
    other into the smaller one.  What remains are the paths between such groups, and only the result
    lists the pairs of their members.  The number of steps grows with the logarithm of the longest path.
    Reaching ``max_iterations`` first is an error, never a partial result.
    """
    work_root(links.sparkSession)
    pairs = distinct_edges(links).checkpoint()
    members = pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct().select("node", F.col("node").alias("group"))
    known = pairs.count()
    for _ in range(max_iterations):
        # A pair of nodes that occurs in both directions.
        both = pairs.where("src <> dst").groupBy(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("target"))
        mutual = both.agg(F.count(F.lit(1)).alias("_n")).where("_n = 2")
        moves = mutual.groupBy("node").agg(F.min("target").alias("target")).checkpoint()
        merged = not moves.isEmpty()
        if merged:
            members = _moved(members, "group", moves).checkpoint()
            pairs = _moved(_moved(pairs, "src", moves), "dst", moves).select("src", "dst").distinct()
        steps = pairs.where("src <> dst")
        longer = steps.select("src", F.col("dst").alias("mid")).join(steps.select(F.col("src").alias("mid"), "dst"), "mid")
        pairs = pairs.union(longer.select("src", "dst")).distinct().checkpoint()
        before, known = known, pairs.count()
        if not merged and known == before:
            starts = members.select(F.col("node").alias("from"), F.col("group").alias("src"))
            ends = members.select(F.col("node").alias("to"), F.col("group").alias("dst"))
            return pairs.join(starts, "src").join(ends, "dst").select(F.col("from").alias("src"), F.col("to").alias("dst"))
    raise FixpointNotReached(f"transitive closure did not converge in {max_iterations} steps")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a table of its own, which forgets how its rows were partitioned."""
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def connected_components(links: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """(node, component) for every end of a link; component is the smallest node reachable.

    Links are rewritten until each node points straight at its component's smallest node: one step
    links the larger neighbours of a node to its smallest one, the next does so for the smaller
    neighbours.  The number of steps grows with the logarithm of the longest chain.  Links with a
    null end are left out.

    In a large component very many links meet at one node.  The smallest neighbours are stored before
    the links are joined with them: joined straight from their aggregate, both sides would keep its
    partitions, and adaptive execution could not split the busy one.
    """
    work_root(links.sparkSession)
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    nodes = ends.select("u").union(ends.select("v")).distinct()
    pairs = ends.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    seen = None
    while True:
        both = pairs.union(pairs.select("v", "u"))
        least = _stored(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "least")
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        large = _stored(large, "links")
        least = _stored(large.groupBy("u").agg(F.min("v").alias("m")), "least")
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
        pairs = small.where("u <> v").distinct().checkpoint()
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return nodes.join(pairs, "u", "left").select(F.col("u").alias("node"), F.coalesce("v", "u").alias("component"))


def link_components(links: DataFrame) -> DataFrame:
    """Per page its component (the smallest page connected to it) and how many pages that has."""
    found = connected_components(links)
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("pages"))
    return found.join(sizes, "component").select(F.col("node").alias("page"), "component", "pages")
