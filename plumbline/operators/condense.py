"""Plans over the lineage graph: rebuild order, critical path, root causes, triage, conflicting edges.

Tables that feed each other form a group; between groups the graph has no cycles. Waves and
times are found with one row per group, never from pairs of tables that reach each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.exprs import elapsed_seconds, norm_name
from plumbline.operators.history import finding_incidents
from plumbline.operators.lineage import clean_edges, reach, reach_counts, strong_groups
from plumbline.operators.quantiles import exact_percentiles
from plumbline.operators.schedule import critical_path, earliest_times
from plumbline.sources.storage import ensure_checkpoint_dir


def reached(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Every `node` that edges lead to from a node in `starts`, over one edge or more."""
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("src", "dst").checkpoint()
    found = frontier = edges.join(starts.select(F.col("node").alias("src")), "src", "left_semi").select(
        F.col("dst").alias("node")).distinct().checkpoint()
    while not frontier.isEmpty():
        frontier = edges.join(frontier.select(F.col("node").alias("src")), "src", "left_semi").select(
            F.col("dst").alias("node")).distinct().join(found, "node", "left_anti").checkpoint()
        found = found.unionByName(frontier)
    return found


def condense(edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The group of each of `nodes` (`node`, `group_id`) and the distinct edges between groups.

    A node on no cycle is its own group. `edges` join only nodes in `nodes`.
    """
    cycles = strong_groups(edges)
    groups = nodes.join(cycles, "node", "left").select(
        "node", F.coalesce("group_id", "node").alias("group_id")).checkpoint()
    between = edges.join(groups.toDF("src", "from_group"), "src").join(groups.toDF("dst", "to_group"), "dst")
    between = between.where("from_group != to_group").select(
        F.col("from_group").alias("src"), F.col("to_group").alias("dst")).distinct().checkpoint()
    return groups, between


def broken_tables(load_log: DataFrame) -> DataFrame:
    """`node`: tables whose latest load, of those that ended, did not succeed."""
    ended = load_log.where("status != 'RUNNING'").select(norm_name("table_name").alias("node"), "started_at", "status")
    latest = ended.groupBy("node", "started_at").agg(F.max(F.col("status") != "SUCCESS").alias("failed"))
    return latest.groupBy("node").agg(F.max_by("failed", "started_at").alias("failed")).where("failed").select("node")


def rebuild_plan(load_log: DataFrame, lineage_edges: DataFrame) -> DataFrame:
    """Every broken table and every table fed by one, with the wave in which to rebuild it."""
    ensure_checkpoint_dir(load_log.sparkSession)
    edges = clean_edges(lineage_edges).checkpoint()
    broken = broken_tables(load_log).checkpoint()
    listed = broken.union(reached(edges, broken)).distinct().checkpoint()
    inside = edges.join(listed.toDF("src"), "src", "left_semi").join(listed.toDF("dst"), "dst", "left_semi").select("src", "dst")
    groups, between = condense(inside, listed)
    one_each = groups.select("group_id").distinct().withColumn("seconds", F.lit(1))
    waves = earliest_times(one_each, between).select("group_id", F.col("ends").alias("wave"))
    return groups.join(waves, "group_id").join(broken.withColumn("_broken", F.lit(True)), "node", "left").select(
        F.col("node").alias("table_name"), F.coalesce("_broken", F.lit(False)).alias("is_broken"), F.col("wave").cast("int").alias("wave"))


def root_causes(findings: DataFrame, lineage_edges: DataFrame) -> DataFrame:
    """Each table with a critical finding and the flagged tables its trouble can have come from.

    A flagged group is a root if no other flagged group leads to it. Only from roots are
    distances searched.
    """
    ensure_checkpoint_dir(findings.sparkSession)
    critical = findings.where(F.upper(F.trim("severity")) == "CRITICAL")
    flagged = critical.groupBy(norm_name("table_name").alias("node")).agg(
        F.count_distinct("finding_id").alias("root_findings"), F.min("raised_at").alias("root_first_raised")).checkpoint()
    edges = clean_edges(lineage_edges, "upstream").checkpoint()
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).union(flagged.select("node")).distinct()
    groups, between = condense(edges, nodes)
    marked = groups.join(flagged, "node")
    later = reached(between, marked.select(F.col("group_id").alias("node")).distinct())
    roots = marked.join(later.toDF("group_id"), "group_id", "left_anti").select("node", "root_findings", "root_first_raised")
    ways = reach(edges, roots.select("node")).where("source != node").join(flagged.select("node"), "node", "left_semi")
    ways = ways.select("source", "node", "distance").union(
        roots.select("node", "node", F.lit(0)))
    return ways.join(roots.withColumnRenamed("node", "source"), "source").select(
        F.col("node").alias("table_name"), F.col("source").alias("root_table"), F.col("distance").cast("int").alias("distance"),
        "root_findings", "root_first_raised")


def build_critical_path(load_log: DataFrame, lineage_edges: DataFrame) -> DataFrame:
    """When each table can be built at the earliest in a full rebuild, and how much slack it has.

    A table takes the median time of its successful loads; tables on one cycle are built one after another.
    """
    ensure_checkpoint_dir(load_log.sparkSession)
    edges = clean_edges(lineage_edges).checkpoint()
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    loads = load_log.where("status = 'SUCCESS' and finished_at is not null").dropDuplicates(["load_id"]).select(
        norm_name("table_name").alias("node"), F.greatest(elapsed_seconds("started_at", "finished_at"), F.lit(0.0)).alias("took"))
    usual = exact_percentiles(loads, "took", [0.5], ["node"]).select("node", F.floor(F.col("p_0") + 0.5).alias("seconds"))
    groups, between = condense(edges, nodes)
    timed = groups.join(usual, "node", "left").select("node", "group_id", F.coalesce("seconds", F.lit(0)).cast("long").alias("seconds")).checkpoint()
    times = critical_path(timed.groupBy("group_id").agg(F.sum("seconds").alias("seconds")), between)
    return timed.join(times, "group_id").select(
        F.col("node").alias("table_name"), "seconds", F.col("starts").alias("earliest_start"), F.col("ends").alias("earliest_finish"), "slack")


def triage_queue(findings: DataFrame, lineage_edges: DataFrame) -> DataFrame:
    """Open incidents in the order in which to fix them: by severity, then by the tables they can reach.

    There is at most one open incident per check, so numbering them all takes one small task.
    """
    still_open = finding_incidents(findings).where("closed_at is null").drop("closed_at", "findings").checkpoint()
    reached_by = reach_counts(lineage_edges, still_open.select(F.col("table_name").alias("node")).distinct())
    queue = still_open.join(reached_by, F.col("table_name") == F.col("node"), "left").withColumn(
        "reached_tables", F.coalesce("downstream_count", F.lit(0)).cast("long"))
    # CRITICAL sorts before WARNING.
    order = Window.orderBy("severity", F.desc("reached_tables"), F.desc_nulls_last("max_affected_rows"), "table_name", "check_type", "column_name")
    return queue.select(F.row_number().over(order).cast("long").alias("position"), "table_name", "check_type", "column_name", "opened_at",
                        "severity", "reached_tables", "max_affected_rows")


def edge_conflicts(lineage_edges: DataFrame) -> DataFrame:
    """Pairs of tables whose dependency only one side declares, or whose sides disagree on it."""
    src, dst = norm_name("src"), norm_name("dst")
    sides = lineage_edges.where("declared_by in ('upstream', 'downstream')").select(
        F.least(src, dst).alias("table_a"), F.greatest(src, dst).alias("table_b"), (src <= dst).alias("forward"),
        "declared_by", F.struct("src", "dst").alias("spelling"))
    forward = lambda side, way: F.count_if((F.col("declared_by") == side) & (F.col("forward") == way)) > 0

    def direction(side: str):
        return F.when(forward(side, True) & forward(side, False), "BOTH").when(forward(side, True), "A_TO_B").when(
            forward(side, False), "B_TO_A")

    spelled = lambda side: F.array_sort(F.collect_set(F.when(F.col("declared_by") == side, F.col("spelling"))))
    pairs = sides.groupBy("table_a", "table_b").agg(
        direction("upstream").alias("upstream_direction"), direction("downstream").alias("downstream_direction"),
        (spelled("upstream") != spelled("downstream")).alias("_spelled_apart"))
    conflict = F.when(F.col("downstream_direction").isNull(), "UPSTREAM_ONLY").when(
        F.col("upstream_direction").isNull(), "DOWNSTREAM_ONLY").when(
        F.col("upstream_direction") != F.col("downstream_direction"), "DIRECTION").when(F.col("_spelled_apart"), "SPELLING")
    return pairs.withColumn("conflict", conflict).where("conflict is not null").drop("_spelled_apart")
