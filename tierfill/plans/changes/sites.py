"""Incrementally refresh site reports by recomputing only the sites whose inputs have changed.

Sites are planned independently, so a site's report stays valid until its input rows change. Those
rows are hashed into a signature that is committed with the report. Hashes are summed map-side, so
change detection shuffles only each site's customer names, not its orders.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.operators.joins import union_all
from tierfill.operators.skew import NO_HOT_GROUPS
from tierfill.plans.allocation.jobs import solve_sites
from tierfill.plans.allocation.tiers import enrich_demand
from tierfill.plans.quality.screening import (
    accepted_deliveries,
    accepted_orders,
    get_rejected_rows,
)
from tierfill.rules import DEFAULT_FALLBACK, ORDER_RECIPE, FallbackTier, Recipe
from tierfill.sources.commits import CommitLog
from tierfill.sources.schemas import LONG, ORDER_COLUMNS, TEXT, build_schema
from tierfill.sources.tables import from_records

SITES_SCHEMA = build_schema(site=TEXT, signature=TEXT, solved_in=LONG)


class SiteReports(NamedTuple):
    """The stored report for all sites, and the commit in which each site was last computed."""

    report: DataFrame
    sites: DataFrame


def refresh_sites(
    orders: DataFrame,
    deliveries: DataFrame,
    master: DataFrame,
    output_dir: str,
    recipe: Recipe = ORDER_RECIPE,
    fallback: FallbackTier = DEFAULT_FALLBACK,
) -> SiteReports:
    """Update ``report`` and ``quarantine`` in ``output_dir`` to match a full recompute of all sites.

    Files of unchanged sites are kept, sites with no remaining rows are removed, and nothing is
    committed if nothing has changed. All sites are recomputed if the rules or input schemas have
    changed, or if another job made the last commit.
    """
    spark = orders.sparkSession
    commit_log = CommitLog(spark, output_dir)
    state = commit_log.newest()
    metadata = {
        "solved_under": repr((recipe, fallback, orders.dtypes, deliveries.dtypes))
    }
    is_compatible = state.notes == metadata
    stored_sites = (
        state.read("sites") if is_compatible else from_records(spark, [], SITES_SCHEMA)
    )
    # Safe to collect: one row per site, and the manifest has to list every site anyway.
    stored_by_site = {row.site: row for row in stored_sites.collect()}
    signatures = dict(
        compute_site_signatures(orders, deliveries, master, fallback).collect()
    )
    unchanged = {
        x.site: x.solved_in
        for x in stored_by_site.values()
        if signatures.get(x.site) == x.signature
    }
    changed = [site for site in signatures | stored_by_site if site not in unchanged]
    if changed or not is_compatible:
        with commit_log.committing(metadata, state) as state:
            inputs = (orders, deliveries, master)
            sites = changed if unchanged else None
            solve_sites(state.replace_divisions, *inputs, sites, recipe, fallback)
            site_records = (
                dict(
                    zip(
                        SITES_SCHEMA.names,
                        (site, signature, unchanged.get(site, state.number)),
                    )
                )
                for site, signature in signatures.items()
            )
            state.replace(
                "sites", from_records(spark, site_records, SITES_SCHEMA).coalesce(1)
            )
    return SiteReports(state.read("report"), state.read("sites"))


def compute_site_signatures(
    orders: DataFrame,
    deliveries: DataFrame,
    master: DataFrame,
    fallback: FallbackTier = DEFAULT_FALLBACK,
) -> DataFrame:
    """Compute a ``signature`` per ``site`` over all inputs to its report and quarantine.

    The signature combines the row count with the exact sum of 64-bit row hashes, so it reflects
    duplicates but not row order. A customer's tiers and segments are hashed once per site where
    that customer has orders, so a change to the master invalidates only those sites.
    """
    valid_orders = accepted_orders(orders)
    rejected_rows = get_rejected_rows(orders, deliveries)
    customers = valid_orders.select("site", "customer_name").distinct()
    customer_tiers = enrich_demand(customers, master, fallback, NO_HOT_GROUPS)
    hashes = [
        _hash_rows("order", valid_orders, ORDER_COLUMNS),
        _hash_rows(
            "listing", customer_tiers, ["customer_name", "priority", "market_segment"]
        ),
        _hash_rows(
            "delivery",
            accepted_deliveries(deliveries),
            ["week", "product_type", "quantity"],
        ),
        _hash_rows("rejected", rejected_rows, rejected_rows.columns),
    ]
    signature = F.concat_ws(":", F.count("*"), F.sum(F.col("hash").cast("decimal(28)")))
    return union_all(hashes).groupBy("site").agg(signature.alias("signature"))


def _hash_rows(record_type: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # xxhash64 skips nulls, so without null flags a value could move between columns undetected.
    null_flags = (F.isnull(column) for column in columns)
    return df.select(
        "site", F.xxhash64(F.lit(record_type), *null_flags, *columns).alias("hash")
    )
