"""Graph algorithms over an edge DataFrame (``src``, ``dst``), as iterative Spark jobs.

Each round is a join of the current frontier with the edges; the driver
only reads one small number per round (a count or a sum) to decide whether
to go on. Intermediate results are cut from their lineage with reliable
checkpoints in the shared folder, so a long iteration neither grows an
unbounded plan nor depends on executor-local state. The rounds' joins are merge
joins: a broadcast goes through the driver, where those of many rounds add up.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.session import ensure_checkpoint_dir


def cut(df: DataFrame) -> DataFrame:
    """The rows from a reliable checkpoint, without the plan that made them."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def merged(df: DataFrame) -> DataFrame:
    """Keeps a join with these rows from being a broadcast."""
    return df.hint("merge")


def nodes_of(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def transitive_closure(edges: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """All (ancestor, descendant, distance) pairs joined by a path of one or
    more edges, with the fewest edges. Breadth-first: pairs found in round d
    have distance d, so the first discovery is the shortest. With ``starts`` (column ``node``)
    only paths from those nodes are followed."""
    e = cut(edges.select("src", "dst").distinct())
    first = e if starts is None else e.join(starts.select(F.col("node").alias("src")), "src", "left_semi")
    paths = cut(first.select(F.col("src").alias("ancestor"), F.col("dst").alias("descendant"), F.lit(1).alias("distance")))
    frontier = paths
    for d in itertools.count(2):
        step = (
            frontier.join(merged(e), frontier["descendant"] == e["src"])
            .select("ancestor", F.col("dst").alias("descendant"))
            .distinct()
        )
        new = cut(step.join(merged(paths), ["ancestor", "descendant"], "left_anti").withColumn("distance", F.lit(d)))
        if new.isEmpty():
            break
        # A union of checkpointed rounds stays a shallow plan; compact it now and then.
        paths = paths.unionByName(new)
        if d % 10 == 0:
            paths = cut(paths)
        frontier = new
    return paths


def longest_path_levels(edges: DataFrame) -> DataFrame:
    """Level of each node: 0 without incoming edges, else 1 + the greatest
    level of its sources once all of them have one. Nodes on a cycle or
    downstream of one keep a null level. Also the number of distinct sources."""
    e = cut(edges.select("src", "dst").distinct())
    nodes = nodes_of(e)
    fathers = e.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("n_fathers"))
    base = cut(nodes.join(fathers, "node", "left").withColumn("n_fathers", F.coalesce("n_fathers", F.lit(0))))
    levels = cut(base.where(F.col("n_fathers") == 0).select("node", F.lit(0).alias("level")))
    frontier = levels
    rounds = 0
    while True:
        # Only children of the newest nodes can become ready now.
        candidates = frontier.join(merged(e), frontier["node"] == e["src"]).select(F.col("dst").alias("node")).distinct()
        candidates = candidates.join(merged(levels.select("node")), "node", "left_anti")
        known = e.join(merged(candidates.withColumnRenamed("node", "dst")), "dst").join(
            merged(levels.withColumnRenamed("node", "src")), "src"
        )
        ready = (
            known.groupBy(F.col("dst").alias("node"))
            .agg(F.count("*").alias("_done"), F.max("level").alias("_max"))
            .join(merged(base), "node")
            .where(F.col("_done") == F.col("n_fathers"))
            .select("node", (F.col("_max") + 1).alias("level"))
        )
        ready = cut(ready)
        if ready.isEmpty():
            break
        levels = levels.unionByName(ready)
        rounds += 1
        if rounds % 10 == 0:
            levels = cut(levels)
        frontier = ready
    return base.join(levels, "node", "left").select("node", F.col("level").cast("int"), "n_fathers")


def cyclic_core(edges: DataFrame) -> DataFrame:
    """The edges left when nodes that nothing leads to, or that lead nowhere, are
    dropped until there are none. Every cycle lies in them."""
    core = cut(edges.select("src", "dst").distinct())
    before, left = None, core.count()
    while left != before:
        reached = core.select(F.col("dst").alias("src")).distinct()
        leading = core.select(F.col("src").alias("dst")).distinct()
        core = cut(core.join(merged(reached), "src", "left_semi").join(merged(leading), "dst", "left_semi").select("src", "dst"))
        before, left = left, core.count()
    return core


def strongly_connected_groups(closure: DataFrame) -> DataFrame:
    """Nodes on a cycle with their group: the nodes each reaches and is reached by.
    group_id is the least name of the group."""
    on_cycle = closure.where(F.col("ancestor") == F.col("descendant")).select(F.col("ancestor").alias("node"))
    fwd = closure.join(on_cycle, closure["ancestor"] == on_cycle["node"], "left_semi")
    back = closure.select(F.col("ancestor").alias("_a"), F.col("descendant").alias("_d"))
    mutual = fwd.join(back, (fwd["ancestor"] == back["_d"]) & (fwd["descendant"] == back["_a"]), "left_semi")
    return mutual.groupBy(F.col("ancestor").alias("node")).agg(
        F.min("descendant").alias("group_id"), F.count("*").alias("group_size")
    )


def linked_groups(links: DataFrame) -> DataFrame:
    """Groups of items joined by links ``(a, b)`` in either direction, by alternating star contraction.

    Returns ``(node, component)`` for every item that is linked with another
    one; ``component`` is the least item of its group. Links with a null end
    or from an item to itself count for nothing.

    Each round hangs every item's neighbours below the least of them, first the
    larger neighbours, then the smaller ones. Long chains shrink by halves, so few
    rounds are needed. Only two numbers a round reach the driver.
    """
    ends = links.where("a is not null and b is not null and a <> b")
    edges = cut(ends.select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small")).distinct())
    before = None
    while before != (now := edges.agg(F.count("*"), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first()):
        before = now
        both = edges.select(F.col("big").alias("u"), F.col("small").alias("v")).union(edges.select("small", "big"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
        large = both.where("v > u").join(merged(least), "u").select(F.col("v").alias("big"), F.col("least").alias("small")).distinct()
        roots = large.groupBy("big").agg(F.min("small").alias("root"))
        small = large.join(merged(roots), "big").select(F.col("small").alias("big"), F.col("root").alias("small")).where("big <> small")
        edges = cut(small.union(roots.select("big", F.col("root").alias("small"))).distinct())
    return edges.select(F.col("big").alias("node"), F.col("small").alias("component")).union(edges.select("small", "small").distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The group of each node under undirected edges, all of whose ends are among ``nodes``.

    ``group_id`` is the least name of the group; a node without edges is alone."""
    groups = linked_groups(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    labels = nodes.select("node").distinct().join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("group_id"))
    return labels.join(labels.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select("node", "group_id", "group_size")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11, max_rounds: int = 500) -> DataFrame:
    """Stationary PageRank over ``src -> dst`` edges (duplicates once, self-edges
    dropped); nodes without out-edges spread their score evenly. Iterates until
    the L1 change falls below ``tol``, and raises if ``max_rounds`` don't get it there."""
    spark: SparkSession = edges.sparkSession
    all_nodes = nodes_of(edges)
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    outdeg = e.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("_out"))
    nodes = cut(all_nodes.join(outdeg, "node", "left").withColumn("_out", F.coalesce("_out", F.lit(0))))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, score double")
    e = cut(e)
    ranks = cut(nodes.withColumn("score", F.lit(1.0 / n)))
    dangling = ranks.where(F.col("_out") == 0).agg(F.sum("score")).first()[0] or 0.0
    for _ in range(max_rounds):
        contrib = (
            e.join(
                merged(ranks.where(F.col("_out") > 0).select(F.col("node").alias("src"), (F.col("score") / F.col("_out")).alias("_c"))),
                "src",
            )
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum("_c").alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        nxt = ranks.join(merged(contrib), "node", "left").select(
            "node",
            "_out",
            (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score"),
            F.col("score").alias("_old"),
        )
        # Each round starts from a checkpointed leaf, so plans stay one round deep.
        nxt = cut(nxt)
        delta, dangling = nxt.agg(
            F.sum(F.abs(F.col("score") - F.col("_old"))),
            F.coalesce(F.sum(F.when(F.col("_out") == 0, F.col("score"))), F.lit(0.0)),
        ).first()
        ranks = nxt.drop("_old")
        if delta < tol:
            return ranks.select("node", "score")
    raise RuntimeError(f"PageRank still changes by {delta} after {max_rounds} rounds")


def reachable(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """The start nodes and all that paths from them lead to, as ``node``. Pairs are never built."""
    e = cut(edges.select("src", "dst").distinct())
    found = frontier = cut(starts.select("node").distinct())
    for d in itertools.count(1):
        step = e.join(merged(frontier.withColumnRenamed("node", "src")), "src").select(F.col("dst").alias("node")).distinct()
        frontier = cut(step.join(merged(found), "node", "left_anti"))
        if frontier.isEmpty():
            return found
        found = found.unionByName(frontier)
        if d % 10 == 0:
            found = cut(found)
