"""Bill of materials (BOM) explosion and graph analysis.

Only rows with a positive ``units_per`` are edges. An item with no outgoing edges is a leaf, which
represents a purchased component.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.operators.graph import flatten, find_cycle_nodes
from tierfill.operators.joins import union_all
from tierfill.sources.commits import commit_tables
from tierfill.sources.scratch import materialize

_CHECKED_UNITS_EXPR = """coalesce(
    units, raise_error(concat(parent, ' needs more of ', leaf, ' than 64 bits can count'))
) AS units_needed"""


class BomExplosion(NamedTuple):
    """A bill of materials flattened to purchased components."""

    needs: DataFrame
    """Total ``units_needed`` and ``max_depth`` over all paths, per parent and ``component``."""

    left_out: DataFrame
    """Each ``parent_type`` that cannot be exploded because it reaches a cycle."""


def explode_bom(bill: DataFrame) -> BomExplosion:
    """Compute the purchased components required per unit of each product or assembly."""
    paths, blocked = flatten(get_bom_edges(bill))
    requirements = paths.selectExpr(
        "parent AS parent_type",
        "leaf AS component",
        _CHECKED_UNITS_EXPR,
        "depth AS max_depth",
    )
    return BomExplosion(
        requirements, blocked.withColumnRenamed("parent", "parent_type")
    )


def explode_bom_with_lead_times(bill: DataFrame, lead_times: DataFrame) -> DataFrame:
    """Return :func:`explode_bom` requirements with total ``lead_weeks`` on the critical path."""
    max_lead_times = get_max_lead_times(lead_times).selectExpr(
        "product_type AS parent", "bigint(lead) AS depth"
    )
    edges = materialize(
        get_bom_edges(bill).join(max_lead_times, "parent", "left").fillna({"depth": 0})
    )
    return flatten(edges).paths.selectExpr(
        "parent AS parent_type",
        "leaf AS component",
        _CHECKED_UNITS_EXPR,
        "depth AS lead_weeks",
    )


def get_max_lead_times(lead_times: DataFrame) -> DataFrame:
    """Return the maximum ``lead`` for each ``product_type``, floored at 0."""
    max_lead = F.greatest(F.max("lead_weeks"), F.lit(0))
    return lead_times.groupBy("product_type").agg(max_lead.alias("lead"))


def write_bom_explosion(bill: DataFrame, output_dir: str) -> BomExplosion:
    """Commit the explosion as the tables ``flattened_bill`` and ``left_out`` in ``output_dir``."""
    requirements, blocked = explode_bom(bill)
    return BomExplosion(
        *commit_tables(
            output_dir, {"flattened_bill": requirements, "left_out": blocked}
        )
    )


def heights(bill: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each parent's ``level`` (longest path to a leaf) and the parents blocked by cycles."""
    paths, blocked = flatten(get_bom_edges(bill), tell_leaves_apart=False)
    levels = materialize(paths.selectExpr("parent AS product_type", "depth AS level"))
    return levels, blocked.withColumnRenamed("parent", "product_type")


def compute_build_levels(bill: DataFrame) -> DataFrame:
    """Compute each item's ``build_level`` above purchased components and its ``in_loop`` flag.

    Items that are in a cycle or depend on one cannot be built and have a null level.
    """
    edges = get_bom_edges(bill)
    paths, blocked = flatten(edges, tell_leaves_apart=False)
    blocked_edges = edges.join(
        blocked.withColumnRenamed("parent", "child"), "child", "left_semi"
    )
    cycle_nodes = find_cycle_nodes(
        materialize(blocked_edges.select("parent", "child").distinct())
    )
    children = edges.selectExpr("child AS parent").distinct()
    leaves = children.join(edges.select("parent").distinct(), "parent", "left_anti")
    return union_all(
        [
            paths.select("parent", "depth"),
            leaves.selectExpr("parent", "0 AS depth"),
            blocked.join(
                cycle_nodes.selectExpr("node AS parent", "node"), "parent", "left"
            ),
        ]
    ).selectExpr(
        "parent AS product_type", "depth AS build_level", "node IS NOT NULL AS in_loop"
    )


def get_bom_edges(bill: DataFrame) -> DataFrame:
    """Return ``parent`` to ``child`` edges with ``units`` per parent, keeping duplicates."""
    return bill.filter("units_per > 0").selectExpr(
        "parent_type AS parent", "child_type AS child", "units_per AS units"
    )
