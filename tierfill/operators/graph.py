"""Path flattening and cycle detection for directed graphs of any depth.

Graphs are given as ``parent`` and ``child`` edges. Both algorithms repeat a join until they
converge. Each iteration is materialized, so the query plan does not grow and losing an executor
recomputes at most one iteration.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.operators.joins import union_all
from tierfill.sources.scratch import materialize

# A node is not inlined into its parents while it has more open paths than this.
_MAX_INLINED_PATHS = 16

_TRIM_STEPS = 4


class FlattenResult(NamedTuple):
    """The result of :func:`flatten`."""

    paths: DataFrame
    """``parent``, ``leaf``, total ``units`` (null on 64-bit overflow) and the maximum ``depth``."""

    blocked: DataFrame
    """Each ``parent`` that is on a cycle or can reach one. These are excluded from ``paths``."""


def flatten(links: DataFrame, tell_leaves_apart: bool = True) -> FlattenResult:
    """Multiply ``units`` along every path to a leaf, and sum them per (parent, leaf) pair.

    A path is open until it is known to end in a leaf. Each iteration extends every open path with
    the paths of its end node, so path lengths double and a chain of n edges takes about log n
    iterations. Nodes with many open paths are deferred, so a node with high fan-in and fan-out does
    not produce the cross product of its parents and children.

    Each edge adds 1 to a path's depth, unless it has its own ``depth``, such as a duration.
    If only depths matter, ``tell_leaves_apart=False`` merges all leaves into one null leaf.
    """
    depth = "depth" if "depth" in links.columns else "1 AS depth"
    paths = links.selectExpr(
        "parent", "child", "bigint(units) AS units", depth, "true AS open"
    )
    previous_remaining = None
    while True:
        open_counts = paths.filter("open").groupBy("parent").count()
        remaining, max_open_paths = open_counts.agg(
            F.count("*"), F.max("count")
        ).first()
        # Each iteration resolves the lowest unresolved node that cannot reach a cycle, if any,
        # so an unchanged count means that only blocked nodes remain.
        if remaining in (0, previous_remaining):
            break
        previous_remaining = remaining
        onward = paths
        if max_open_paths > _MAX_INLINED_PATHS:
            deferred_nodes = materialize(
                open_counts.filter(f"count > {_MAX_INLINED_PATHS}")
            )
            onward = _defer_waiting_nodes(paths, deferred_nodes)
        paths = materialize(_extend_paths(paths, onward, tell_leaves_apart))
    blocked = materialize(open_counts.select("parent"))
    resolved = paths.join(blocked, "parent", "left_anti")
    return FlattenResult(
        resolved.selectExpr("parent", "child AS leaf", "units", "depth"), blocked
    )


def find_cycle_nodes(links: DataFrame) -> DataFrame:
    """Return each ``node`` that is on a cycle.

    Every node is labelled with its minimum descendant and minimum ancestor. Nodes on the same cycle
    share both labels, so edges between differently labelled nodes are dropped. Nodes whose two
    labels are equal both reach that node and are reachable from it, so they form a strongly
    connected component. The remaining nodes are relabelled. Unlike a transitive closure, this never
    enumerates the node pairs within a cycle.
    """
    cycle_nodes = [links.filter("parent = child").select("parent")]
    pending = materialize(
        _trim_acyclic_edges(links.filter("parent <> child").select("parent", "child"))
    )
    while not pending.isEmpty():
        labels = _propagate_min_labels(pending)
        same_label_edges = materialize(
            pending.join(labels.withColumnRenamed("node", "parent"), "parent").join(
                labels.withColumnRenamed("node", "child"), ["child", "below", "above"]
            )
        )
        cycle_nodes.append(same_label_edges.filter("below = above").select("parent"))
        pending = same_label_edges.filter("below <> above").select("parent", "child")
        if not pending.isEmpty():
            pending = materialize(_trim_acyclic_edges(pending))
    return union_all(cycle_nodes).distinct().withColumnRenamed("parent", "node")


def _defer_waiting_nodes(paths: DataFrame, deferred_nodes: DataFrame) -> DataFrame:
    """Replace the outgoing ``paths`` of each deferred node with a zero-length self-loop."""
    self_loops = deferred_nodes.selectExpr(
        "parent", "parent AS child", "1L AS units", "0 AS depth", "true AS open"
    )
    return paths.join(deferred_nodes, "parent", "left_anti").unionByName(self_loops)


def _extend_paths(
    paths: DataFrame, onward: DataFrame, tell_leaves_apart: bool
) -> DataFrame:
    # Paths around a cycle grow without bound, so overflow returns null instead of raising.
    leaf = "child" if tell_leaves_apart else "NULL"
    steps = onward.selectExpr(
        "parent AS child", "struct(child, units, depth, open) AS step"
    )
    extended = (
        paths.filter("open")
        .join(steps, "child", "left")
        .selectExpr(
            "parent",
            f"IF(step IS NULL, {leaf}, step.child) AS child",
            "IF(step IS NULL, units, try_multiply(units, step.units)) AS units",
            "IF(step IS NULL, depth, try_add(depth, step.depth)) AS depth",
            "coalesce(step.open, false) AS open",
        )
    )
    return (
        extended.unionByName(paths.filter("NOT open"))
        .groupBy("parent", "child", "open")
        .agg(
            F.expr("IF(count(units) = count(*), try_sum(units), NULL) AS units"),
            F.max("depth").alias("depth"),
        )
    )


def _trim_acyclic_edges(links: DataFrame) -> DataFrame:
    """Cheaply prune edges with no long incoming path, since they cannot be on a cycle."""
    trimmed = links
    for _ in range(_TRIM_STEPS):
        reachable = trimmed.selectExpr("child AS parent").distinct()
        trimmed = links.join(reachable, "parent", "left_semi")
    return trimmed


def _propagate_min_labels(links: DataFrame) -> DataFrame:
    """Label each ``node`` with its minimum descendant (``below``) and ancestor (``above``).

    Each node starts as its own label, then takes the minimum label among its neighbours and the
    node its label points to. With nodes ranked by hash, this pointer jumping traverses a long chain
    in far fewer iterations than it has edges.
    """
    neighbours = links.selectExpr(
        "stack(2, true, parent, child, false, child, parent) AS (downward, node, source)"
    )
    labels = (
        links.selectExpr("explode(array(parent, child)) AS node")
        .distinct()
        .selectExpr(
            "explode(array(true, false)) AS downward",
            "node",
            "struct(xxhash64(node) AS rank, node) AS label",
        )
    )
    while True:
        sources = neighbours.union(
            labels.selectExpr("downward", "node", "label.node AS source")
        )
        source_labels = labels.selectExpr("downward", "node AS source", "label")
        candidates = sources.join(source_labels, ["downward", "source"])
        labels = materialize(
            union_all(
                [
                    candidates,
                    labels.selectExpr("downward", "node", "label", "label AS own"),
                ]
            )
            .groupBy("downward", "node")
            .agg(
                F.min("label").alias("label"),
                F.expr("min(label) < min(own) AS changed"),
            )
        )
        if labels.filter("changed").isEmpty():
            return labels.groupBy("node").agg(
                F.expr("max(IF(downward, label.node, NULL)) AS below"),
                F.expr("max(IF(downward, NULL, label.node)) AS above"),
            )
