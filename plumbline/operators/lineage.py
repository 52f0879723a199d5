"""Lineage reach over declared edges: ancestors, descendants, depth, cycles.

Reachability is a breadth-first search run as joins: each step joins the
frontier (source, node) to the edges, drops pairs already visited with an
anti join, and stops when a step adds nothing. Because a pair is kept only
the first time it is reached, every distance is the fewest edges and cycles
are followed once. Each step's new pairs are checkpointed to the shared
folder, which cuts the plan's lineage so the loop's plan stays flat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.exprs import norm_name
from plumbline.sources.storage import ensure_checkpoint_dir


def clean_edges(edges: DataFrame, declared_by: str | None = None) -> DataFrame:
    """Distinct (src, dst) with names trimmed and upper-cased."""
    e = edges if declared_by is None else edges.filter(F.col("declared_by") == declared_by)
    return e.select(norm_name("src").alias("src"), norm_name("dst").alias("dst")).distinct()


def all_nodes(edges: DataFrame) -> DataFrame:
    """Every name that occurs as src or dst in any edge row."""
    return edges.select(F.explode(F.array(norm_name("src"), norm_name("dst"))).alias("node")).distinct()


def reach(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """(source, node, distance) for every node reachable from each source.

    `edges` has columns (src, dst) and `sources` a column `node`. A source
    appears as its own node only when it lies on a cycle, at the cycle's
    length.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select("src", "dst").checkpoint()
    frontier = sources.select(F.col("node").alias("source"), F.col("node").alias("node")).distinct().checkpoint()
    visited = spark.createDataFrame([], "source string, node string, distance int")
    step = 0
    while True:
        step += 1
        nxt = (
            frontier.join(e, frontier.node == e.src)
            .select("source", F.col("dst").alias("node")).distinct()
            .join(visited.select("source", "node"), ["source", "node"], "left_anti")
            .withColumn("distance", F.lit(step))
            .checkpoint()
        )
        if nxt.isEmpty():
            break
        visited = visited.unionByName(nxt)
        frontier = nxt.select("source", "node")
    return visited


def reversed_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def upstream(edges_raw: DataFrame, prefix: str = "MARTS.") -> DataFrame:
    """Ancestors of every node starting with `prefix`, from upstream-declared edges."""
    e = clean_edges(edges_raw, "upstream")
    targets = all_nodes(edges_raw).filter(F.col("node").startswith(prefix))
    r = reach(reversed_edges(e), targets).filter(F.col("source") != F.col("node"))
    has_parent = e.select(F.col("dst").alias("node")).distinct().withColumn("__hp", F.lit(True))
    return r.join(has_parent, "node", "left").select(
        F.col("source").alias("target"), F.col("node").alias("ancestor"), "distance",
        (F.col("distance") == 1).alias("is_direct_parent"),
        F.col("__hp").isNull().alias("is_root"),
    )


def downstream(edges_raw: DataFrame, prefix: str = "RAW.") -> DataFrame:
    """Descendants of every node starting with `prefix`, from downstream-declared edges."""
    e = clean_edges(edges_raw, "downstream")
    sources = all_nodes(edges_raw).filter(F.col("node").startswith(prefix))
    r = reach(e, sources).filter(F.col("source") != F.col("node"))
    has_child = e.select(F.col("src").alias("node")).distinct().withColumn("__hc", F.lit(True))
    return r.join(has_child, "node", "left").select(
        "source", F.col("node").alias("descendant"), "distance",
        F.col("__hc").isNull().alias("is_terminal"),
    )


def both_directions(edges_raw: DataFrame, target: str = "RAW.ORDERS") -> DataFrame:
    spark = edges_raw.sparkSession
    t = spark.createDataFrame([(target.strip().upper(),)], "node string")
    up = reach(reversed_edges(clean_edges(edges_raw, "upstream")), t)
    down = reach(clean_edges(edges_raw, "downstream"), t)
    return (
        up.select(F.lit("upstream").alias("direction"), "source", "node", "distance")
        .unionByName(down.select(F.lit("downstream").alias("direction"), "source", "node", "distance"))
        .filter(F.col("node") != F.col("source")).drop("source")
    )


def dag(edges_raw: DataFrame) -> DataFrame:
    """Every node with its layer and its parent and child counts (upstream-declared edges)."""
    e = clean_edges(edges_raw, "upstream")
    parents = e.groupBy(F.col("dst").alias("node")).agg(F.count_distinct("src").alias("parent_count"))
    children = e.groupBy(F.col("src").alias("node")).agg(F.count_distinct("dst").alias("child_count"))
    return all_nodes(edges_raw).join(parents, "node", "left").join(children, "node", "left").select(
        "node", F.substring_index("node", ".", 1).alias("layer"),
        F.coalesce("parent_count", F.lit(0)).cast("long").alias("parent_count"),
        F.coalesce("child_count", F.lit(0)).cast("long").alias("child_count"),
    )


def closure(edges_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, reach pairs) over all edges regardless of who declared them."""
    e = clean_edges(edges_raw)
    nodes = all_nodes(edges_raw)
    return nodes, reach(e, nodes)


def depth(edges_raw: DataFrame) -> DataFrame:
    nodes, r = closure(edges_raw)
    per = r.filter(F.col("source") != F.col("node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("ancestor_count"), F.max("distance").alias("depth"))
    return nodes.join(per, "node", "left").select(
        "node", F.coalesce("ancestor_count", F.lit(0)).cast("long").alias("ancestor_count"),
        F.coalesce("depth", F.lit(0)).cast("int").alias("depth"))


def closure_counts(edges_raw: DataFrame) -> DataFrame:
    nodes, r = closure(edges_raw)
    r = r.filter(F.col("source") != F.col("node"))
    anc = r.groupBy("node").agg(F.count(F.lit(1)).alias("ancestor_count"))
    desc = r.groupBy(F.col("source").alias("node")).agg(F.count(F.lit(1)).alias("descendant_count"))
    return nodes.join(anc, "node", "left").join(desc, "node", "left").select(
        "node", F.coalesce("ancestor_count", F.lit(0)).cast("long").alias("ancestor_count"),
        F.coalesce("descendant_count", F.lit(0)).cast("long").alias("descendant_count"))


def _on_paths(edges: DataFrame) -> DataFrame:
    """The edges left when those that start at a source or end at a sink go, again and again."""
    edges, n = edges.checkpoint(), None
    while n != (now := edges.count()):
        n = now
        edges = edges.join(edges.select(F.col("dst").alias("src")), "src", "left_semi").join(
            edges.select(F.col("src").alias("dst")), "dst", "left_semi").select("src", "dst").checkpoint()
    return edges


def _smallest_ancestors(edges: DataFrame) -> DataFrame:
    """(node, group_id): for each node the smallest name among itself and all that reach it."""
    names = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    found = names.select("node", F.col("node").alias("group_id")).checkpoint()
    while True:
        passed = edges.join(found.toDF("src", "passed"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.min("passed").alias("passed"))
        found = found.join(passed, "node", "left").select(
            "node", F.least("group_id", "passed").alias("group_id"),
            (F.col("passed") < F.col("group_id")).alias("changed")).checkpoint()
        settled = found.filter("changed").isEmpty()
        found = found.drop("changed")
        if settled:
            return found


def strong_groups(edges: DataFrame) -> DataFrame:
    """(node, group_id) of every node that lies on a cycle of two or more nodes.

    Nodes of one cycle have the same smallest ancestor. Where that ancestor is
    reached from a node again, the node is in its group; such groups are set
    aside and the rest is searched anew. The state is one row per node, never
    the pairs of nodes that reach each other.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    groups = edges.sparkSession.createDataFrame([], "node string, group_id string")
    left = _on_paths(edges.filter("src != dst").select("src", "dst"))
    while not left.isEmpty():
        smallest = _smallest_ancestors(left)
        inside = left.join(smallest.toDF("src", "group_id"), "src").join(
            smallest.toDF("dst", "group_id"), ["dst", "group_id"]).checkpoint()
        members = frontier = smallest.filter("node = group_id")
        while not frontier.isEmpty():
            frontier = inside.join(frontier.toDF("dst", "group_id"), ["dst", "group_id"]).select(
                F.col("src").alias("node"), "group_id").distinct().join(members, "node", "left_anti").checkpoint()
            members = members.unionByName(frontier)
        groups = groups.unionByName(members)
        done = members.select("node")
        left = _on_paths(inside.join(done.toDF("src"), "src", "left_anti").join(done.toDF("dst"), "dst", "left_anti")
                         .select("src", "dst"))
    return groups


def cycles(edges_raw: DataFrame) -> DataFrame:
    """Nodes on a cycle: strongly connected groups of two or more, or a self edge."""
    e = clean_edges(edges_raw)
    groups = strong_groups(e)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).filter("group_size > 1")
    shared = groups.join(sizes, "group_id").select("node", "group_id", "group_size")
    self_edge = e.filter("src = dst").select(F.col("src").alias("node"))
    lone = self_edge.join(shared, "node", "left_anti").select(
        "node", F.col("node").alias("group_id"), F.lit(1).cast("long").alias("group_size"))
    return shared.unionByName(lone)


def reach_counts(edges_raw: DataFrame, starts: DataFrame, declared_by: str | None = "downstream") -> DataFrame:
    """Per start node (column `node`): reachable nodes and terminal nodes among them."""
    e = clean_edges(edges_raw, declared_by)
    r = reach(e, starts).filter(F.col("source") != F.col("node"))
    has_child = e.select(F.col("src").alias("node")).distinct().withColumn("__hc", F.lit(True))
    return r.join(has_child, "node", "left").groupBy(F.col("source").alias("node")).agg(
        F.count(F.lit(1)).alias("downstream_count"), F.count_if(F.col("__hc").isNull()).alias("terminal_count"))
