"""Clear-to-build planning and allocation of scarce supply on Apache Spark."""

import argparse
import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tierfill.catalog import QUERIES
from tierfill.plans.allocation import jobs as allocation_jobs
from tierfill.plans.allocation.revisions import diff_report_commits
from tierfill.plans.allocation.tiers import filter_orders_by_tier
from tierfill.plans.changes.sites import refresh_sites
from tierfill.plans.changes.store import AllocationStore
from tierfill.plans.materials.bill import write_bom_explosion
from tierfill.plans.materials.releases import plan_releases, write_releases
from tierfill.plans.planning import jobs as planning_jobs
from tierfill.plans.quality import screening
from tierfill.plans.snapshots import history, loading, publishing
from tierfill.plans.snapshots import jobs as snapshot_jobs
from tierfill.plans.snapshots.archiving import SnapshotArchive
from tierfill.rules import (
    DEFAULT_FALLBACK,
    ORDER_RECIPE,
    PLANNING_RECIPE,
    FallbackTier,
    Recipe,
)
from tierfill.session import build_session, temporary_settings
from tierfill.sources.archive import ExtractArchive
from tierfill.sources.commits import CommitConflict, CommitLog
from tierfill.sources.drop_folder import DropFolder
from tierfill.sources.extracts import DEMAND, SUPPLY, infer_extract_kind
from tierfill.sources.location import Location
from tierfill.sources.retention import KEEP_VERSIONS_KEY
from tierfill.sources.schemas import TABLE_SCHEMAS
from tierfill.sources.sinks import (
    REPLACED,
    list_expired_versions,
    write_csv,
    write_table,
)
from tierfill.sources.tables import Tables
from tierfill.streaming import orders as order_streams
from tierfill.streaming import supply as supply_streams
from tierfill.streaming.job import StreamJob
from tierfill.streaming.snapshots import build_snapshot_allocation_job

_SNAPSHOT_KINDS = {kind.name: kind for kind in (SUPPLY, DEMAND)}

_STREAM_JOBS: dict[str, Callable[[Tables, str], StreamJob]] = {
    "order-intake": lambda tables, output_dir: order_streams.order_intake(
        tables.stream("demand_orders"), tables.master, output_dir
    ),
    "distinct-orders": lambda tables, output_dir: order_streams.distinct_orders(
        tables.stream("demand_orders"), output_dir
    ),
    "order-states": lambda tables, output_dir: order_streams.order_states(
        tables.stream("order_changes"), output_dir
    ),
    "booking-rate": lambda tables, output_dir: order_streams.booking_rate(
        tables.stream("demand_orders"), tables.master, output_dir
    ),
    "commit-board": lambda tables, output_dir: supply_streams.commit_board(
        tables.stream("demand_orders"), tables.stream("supply_deliveries"), output_dir
    ),
    "delivery-gaps": lambda tables, output_dir: supply_streams.delivery_gaps(
        tables.stream("supply_deliveries"), output_dir
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``. On invalid input, exit with a message and status 1."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {inspect.getdoc(query)}")
        return
    spark, keep_versions = build_session(f"tierfill {args.command}"), vars(args).get(
        "keep"
    )
    try:
        with temporary_settings(
            spark,
            {} if keep_versions is None else {KEEP_VERSIONS_KEY: str(keep_versions)},
        ):
            args.run(spark, args)
    except (AnalysisException, CommitConflict, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"tierfill {args.command}: {error}") from error


def _allocate(spark: SparkSession, args: Namespace) -> None:
    """Allocate supply to orders and write the CSV report."""
    tables = _get_tables(spark, args)
    inputs = tables.orders, tables.deliveries, tables.master
    if args.fixed_names:
        paths = (
            f"{args.output}/{allocation_jobs.REPORT_FILE}",
            f"{args.output}/quarantine",
        )
        allocation_jobs.allocate(*inputs, *paths, *_get_allocation_rules(args))
    else:
        allocation_jobs.write_allocation_report(
            *inputs, args.output, *_get_allocation_rules(args)
        )


def _report_changes(spark: SparkSession, args: Namespace) -> None:
    """Write the orders whose units differ between two committed reports, as CSV."""
    write_csv(
        diff_report_commits(spark, args.reports, args.since),
        f"{args.output}/report_changes.csv",
    )


def _allocate_sites(spark: SparkSession, args: Namespace) -> None:
    """Allocate each site from its own supply."""
    tables = _get_tables(spark, args)
    job = (
        allocation_jobs.export_sites
        if args.fixed_names
        else allocation_jobs.allocate_sites
    )
    job(
        tables.orders,
        tables.deliveries,
        tables.master,
        args.output,
        args.sites,
        *_get_allocation_rules(args),
    )


def _refresh_sites(spark: SparkSession, args: Namespace) -> None:
    """Allocate only the sites whose orders, deliveries or customers have changed."""
    tables = _get_tables(spark, args)
    refresh_sites(
        tables.orders,
        tables.deliveries,
        tables.master,
        args.output,
        *_get_allocation_rules(args),
    )


def _allocate_folder(spark: SparkSession, args: Namespace) -> None:
    """Allocate from the latest CSV extracts in a drop folder."""
    snapshot_jobs.allocate_latest(
        _get_drop_folder(spark, args), args.output, *_get_allocation_rules(args)
    )


def _write_executive_pack(spark: SparkSession, args: Namespace) -> None:
    """Write the weekly view and the order report from the same set of latest extracts."""
    source = _get_drop_folder(spark, args)
    snapshot_jobs.write_executive_pack(
        source, args.output, *_get_allocation_rules(args)
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Allocate every demand snapshot that is new or whose inputs have changed."""
    source = _get_drop_folder(spark, args)
    history.backfill(
        source, f"{args.output}/history", *_get_allocation_rules(args), redo=args.redo
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV snapshots into a typed table."""
    source = _get_drop_folder(spark, args)
    files = args.files and [source.named(name) for name in args.files]
    loading.load_snapshots(source, _SNAPSHOT_KINDS[args.kind], args.output, files)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Merge new snapshots into the archive and optionally retire old files."""
    archive = SnapshotArchive(spark, args.output)
    archive.update(args.drop_folder)
    if args.retire_all_but is not None:
        archive.retire(args.drop_folder, args.retire_all_but)


def _unarchive(spark: SparkSession, args: Namespace) -> None:
    """Restore an archived snapshot as a CSV extract."""
    snapshot_df = SnapshotArchive(spark, args.archive).restore(args.file)
    write_csv(
        snapshot_df.toDF(*infer_extract_kind(args.file).header.split(",")),
        f"{args.output}/{args.file}",
    )


def _manage_versions(spark: SparkSession, args: Namespace) -> None:
    """Print the current paths of a folder's committed tables, or the paths of expired versions."""
    commit_log = CommitLog(spark, args.folder)
    folder = Location(spark, args.folder)
    if args.expired is None:
        latest_commit = commit_log.newest()
        paths = [
            version
            for table in latest_commit.tables
            for version in latest_commit.versions(table)
        ]
    else:
        paths = commit_log.expired(args.expired)
        for name in (folder / REPLACED).names():
            paths += list_expired_versions(folder / name, args.expired)
    for path in paths:
        print(path)


def _roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll the reports back to an earlier commit."""
    CommitLog(spark, args.folder).roll_back(args.to)


def _plan(spark: SparkSession, args: Namespace) -> None:
    """Build the weekly plan and write its reports."""
    args.layout(_get_tables(spark, args).planning_records, args.output, _recipe(args))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish orders, deliveries and the customer master to a drop folder."""
    tables = _get_tables(spark, args)
    publishing.publish(tables.orders, tables.deliveries, tables.master, args.output)


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore archived extracts to a drop folder."""
    ExtractArchive(_get_tables(spark, args)).restore(args.output)


def _validate_inputs(spark: SparkSession, args: Namespace) -> None:
    """Split orders and deliveries into accepted and quarantined rows."""
    tables = _get_tables(spark, args)
    screening.validate_and_quarantine(
        tables.orders, tables.deliveries, args.output, args.strict
    )


def _export_tier_orders(spark: SparkSession, args: Namespace) -> None:
    """Export one tier's orders as CSV, optionally filtered to a single customer."""
    tables = _get_tables(spark, args)
    orders_df = filter_orders_by_tier(
        tables.orders, tables.master, args.priority, args.customer
    )
    write_csv(orders_df, f"{args.output}/tier_orders.csv")


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge both change feeds into the stored order book and customer master, then reallocate."""
    tables = _get_tables(spark, args)
    store = AllocationStore(spark, args.output, *_get_allocation_rules(args))
    if args.reload or not store.is_loaded():
        store.load(tables.orders, tables.master)
    store.refresh(tables.order_changes, tables.tier_changes, tables.deliveries)


def _explode_bill(spark: SparkSession, args: Namespace) -> None:
    """Flatten the bill of materials and list the parents excluded because of cycles."""
    write_bom_explosion(_get_tables(spark, args).bill, args.output)


def _plan_releases(spark: SparkSession, args: Namespace) -> None:
    """Plan production and purchase order releases by site and week."""
    tables = _get_tables(spark, args)
    plan = plan_releases(
        tables.orders, tables.deliveries, tables.bill, tables.lead_times
    )
    write_releases(plan, args.output)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run or resume a streaming job."""
    _STREAM_JOBS[args.job](_get_tables(spark, args), args.output).start(
        args.every
    ).awaitTermination()


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Reallocate whenever a newer extract lands in a drop folder."""
    job = build_snapshot_allocation_job(
        spark, args.drop_folder, args.output, *_get_allocation_rules(args)
    )
    job.start(args.every).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query shown by 'list', and save its result or print the first rows."""
    result_df = QUERIES[args.name](spark, args.tables)
    if args.output:
        write_table(result_df, f"{args.output}/{args.name}")
    else:
        result_df.show(truncate=40)


def _get_tables(spark: SparkSession, args: Namespace) -> Tables:
    return Tables(spark, args.tables, dict(args.table))


def _get_drop_folder(spark: SparkSession, args: Namespace) -> DropFolder:
    return DropFolder.indexed(spark, args.drop_folder, args.output)


def _recipe(args: Namespace) -> Recipe:
    return Recipe(tuple(args.components), args.product)


def _get_allocation_rules(args: Namespace) -> tuple[Recipe, FallbackTier]:
    return _recipe(args), FallbackTier(args.fallback_priority, args.fallback_segment)


def _parse_table_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in TABLE_SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with one of: {', '.join(TABLE_SCHEMAS)}"
        )
    return table, path


def _build_recipe_parser(default_recipe: Recipe) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--components", nargs="+", default=default_recipe.components, metavar="NAME"
    )
    parser.add_argument(
        "--product", default=default_recipe.product, help="takes one of each component"
    )
    return parser


def _build_parser() -> ArgumentParser:
    output_opts, table_opts, folder_opts, fallback_opts, trigger_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    output_opts.add_argument("--output", required=True, help="folder to write to")
    output_opts.add_argument(
        "--keep", type=int, help="of this run's old versions, keep only so many"
    )
    table_opts.add_argument(
        "--tables", required=True, help="folder that holds <table>.parquet"
    )
    table_opts.add_argument(
        "--table",
        type=_parse_table_path,
        action="append",
        default=[],
        help="NAME=PATH, if elsewhere",
    )
    folder_opts.add_argument(
        "--drop-folder", required=True, help="folder of CSV extracts"
    )
    fallback_opts.add_argument(
        "--fallback-priority", type=int, default=DEFAULT_FALLBACK.priority
    )
    fallback_opts.add_argument("--fallback-segment", default=DEFAULT_FALLBACK.segment)
    trigger_opts.add_argument(
        "--every", help="keep running, such as '5 minutes'; else catch up and stop"
    )
    rule_opts = _build_recipe_parser(ORDER_RECIPE), fallback_opts

    parser = ArgumentParser(prog="tierfill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        return subparser

    allocate = add_command("allocate", _allocate, table_opts, output_opts, *rule_opts)
    allocate.add_argument(
        "--fixed-names", action="store_true", help="plain folders, no manifest"
    )
    changes = add_command("report-changes", _report_changes, output_opts)
    changes.add_argument(
        "--reports", required=True, help="the output folder of an allocation"
    )
    changes.add_argument(
        "--since", type=int, metavar="COMMIT", help="default: the one before last"
    )
    sites = add_command(
        "allocate-sites", _allocate_sites, table_opts, output_opts, *rule_opts
    )
    sites.add_argument(
        "--site", dest="sites", action="append", help="redo only this site"
    )
    sites.add_argument(
        "--null-site", dest="sites", action="append_const", help="redo rows of none"
    )
    sites.add_argument(
        "--fixed-names", action="store_true", help="plain folders, no manifest"
    )
    add_command("refresh-sites", _refresh_sites, table_opts, output_opts, *rule_opts)
    add_command(
        "allocate-folder", _allocate_folder, folder_opts, output_opts, *rule_opts
    )
    add_command(
        "executive-pack", _write_executive_pack, folder_opts, output_opts, *rule_opts
    )
    backfill = add_command("backfill", _backfill, folder_opts, output_opts, *rule_opts)
    backfill.add_argument("--redo", nargs="+", default=[], metavar="DEMAND_FILE")

    plan = add_command(
        "plan", _plan, table_opts, output_opts, _build_recipe_parser(PLANNING_RECIPE)
    )
    layout_group = plan.add_mutually_exclusive_group()
    for flag, layout, help_text in (
        ("--by-site", planning_jobs.write_site_summaries, "one plan for each site"),
        ("--wide", planning_jobs.write_matrices, "CSV sheets with weeks as columns"),
    ):
        layout_group.add_argument(
            flag, dest="layout", action="store_const", const=layout, help=help_text
        )
    plan.set_defaults(layout=planning_jobs.write_planning_reports)

    add_command("publish", _publish, table_opts, output_opts)
    add_command("restore", _restore, table_opts, output_opts)
    load = add_command("load", _load, folder_opts, output_opts)
    load.add_argument("kind", choices=_SNAPSHOT_KINDS)
    load.add_argument(
        "--file", dest="files", action="append", help="load only this snapshot"
    )
    archive = add_command("archive", _archive, folder_opts, output_opts)
    archive.add_argument(
        "--retire-all-but", type=int, metavar="N", help="files of each kind"
    )
    unarchive = add_command("unarchive", _unarchive, output_opts)
    unarchive.add_argument("file", help="the snapshot's name")
    unarchive.add_argument(
        "--archive", required=True, help="the output folder of 'archive'"
    )
    versions = add_command("versions", _manage_versions)
    versions.add_argument("folder")
    versions.add_argument(
        "--expired", type=int, metavar="KEEP", help="all but so many old ones"
    )
    roll_back = add_command("roll-back", _roll_back)
    roll_back.add_argument("folder")
    roll_back.add_argument("--to", type=int, required=True, metavar="COMMIT")
    screen = add_command("screen", _validate_inputs, table_opts, output_opts)
    screen.add_argument("--strict", action="store_true", help="fail if any row is bad")
    tier_orders = add_command(
        "tier-orders", _export_tier_orders, table_opts, output_opts
    )
    tier_orders.add_argument("--priority", type=int, required=True)
    tier_orders.add_argument("--customer")
    refresh = add_command("refresh", _refresh, table_opts, output_opts, *rule_opts)
    refresh.add_argument(
        "--reload", action="store_true", help="start again from the exports"
    )
    add_command("explode-bill", _explode_bill, table_opts, output_opts)
    add_command("releases", _plan_releases, table_opts, output_opts)

    add_command(
        "stream", _run_stream, table_opts, output_opts, trigger_opts
    ).add_argument("job", choices=_STREAM_JOBS)
    add_command("watch", _watch, folder_opts, output_opts, trigger_opts, *rule_opts)

    query = add_command("query", _run_query)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--tables", required=True, help="folder that holds <table>.parquet"
    )
    query.add_argument("--output", help="folder to store the result in")
    subparsers.add_parser("list", help="Show the name and purpose of every query.")
    return parser
