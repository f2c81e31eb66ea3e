"""Test the physical plan properties required to run at scale."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tierfill import Allocation, Tables
from tierfill.catalog import QUERIES
from tierfill.operators.skew import NO_HOT_GROUPS
from tierfill.plans.allocation import tiers
from tierfill.plans.allocation.jobs import write_allocation_report
from tierfill.plans.allocation.promising import peg_deliveries
from tierfill.plans.allocation.service import compute_service_levels
from tierfill.plans.allocation.waterfall import Waterfall
from tierfill.plans.changes.merging import merge_order_changes
from tierfill.plans.planning.reports import build_weekly_plan
from tierfill.session import temporary_settings
from tierfill.sources.scratch import materialize

NUM_ORDERS = 60_000


def get_executed_plan(df) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().rpartition("\n+- == Initial Plan ==")[0]


@contextmanager
def recorded_plans(spark):
    """Yield a list that is populated on exit with the final plan of each query run in the block."""

    def iter_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )

    plans = []
    previous_execution_id = iter_executions().next().executionId()
    explain_settings = {
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with temporary_settings(spark, explain_settings):
        yield plans
    newest_first = iter_executions()
    while (execution := newest_first.next()).executionId() > previous_execution_id:
        plans.append(
            execution.physicalPlanDescription().rsplit("\n+- == Initial Plan ==", 1)[0]
        )


def get_shuffle_row_counts(df) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle, in ascending order."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    stages = execution.executedPlan().context().stageCache().values().iterator()
    counts = []
    while stages.hasNext():
        records_written = stages.next().plan().metrics().get("shuffleRecordsWritten")
        counts += [records_written.get().value()] if records_written.isDefined() else []
    return sorted(counts)


def get_max_partition_size(df) -> int:
    # Hash all columns so that Spark cannot prune the operators that compute them.
    sizes = df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max(F.hash("*")))
    return max(size for _, size, _ in sizes.collect())


@pytest.fixture(scope="module")
def sample(spark, samples):
    return Tables(spark, str(samples / "sf0.01"))


@pytest.fixture
def skewed(spark, configure):
    """Return skewed orders (a third identical), supply for half the demand, and a large master."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    configure("spark.tierfill.hotGroupRows", 1000)
    skewed_ids = spark.range(NUM_ORDERS, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS no"
    )
    orders = skewed_ids.selectExpr(
        "string(no % 50) AS week",
        "'TBD' AS delivery_date",
        "string(no) AS order_id",
        "sha(string(no % 9000)) AS customer_name",
        "'Advanced_Chip' AS product_type",
        "2L AS quantity",
    )
    deliveries = spark.range(1, 3).selectExpr(
        "'0' AS week",
        "concat('Subcomponent_', id) AS product_type",
        f"{NUM_ORDERS}L AS quantity",
    )
    master = spark.range(9000).selectExpr(
        "sha(string(id)) AS customer_name",
        "1 AS priority",
        "'Retail' AS market_segment",
    )
    return [materialize(df) for df in (orders, deliveries, master)]


def test_scans_use_predicate_pushdown_and_column_pruning(sample, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(
        tiers.filter_orders_by_tier(sample.orders, sample.master, 1).select("order_id")
    )
    assert "EqualTo(priority,1)" in plan and "GreaterThanOrEqual(quantity,0)" in plan
    assert "booked_at" not in plan
    assert "site" not in get_executed_plan(build_weekly_plan(sample.planning_records))


def test_orders_are_never_materialized_or_shuffled_twice(sample, configure):
    allocation = Allocation(sample.orders, sample.deliveries, sample.master)
    partial_pools = allocation.pools.where("fill_rate > 0 AND fill_rate < 1")
    (partial_pool_order_count,) = partial_pools.agg(F.sum("order_count")).first()
    assert 0 < partial_pool_order_count < allocation.order_count / 2
    with recorded_plans(sample.spark) as plans:
        report = allocation.report()
    assert not any("demand_orders" in plan for plan in plans)
    assert get_shuffle_row_counts(report) == [partial_pool_order_count]
    assert not re.search("Python|Pandas|SinglePartition", get_executed_plan(report))

    # When the master is too large to broadcast, the order queues reuse the join's shuffle.
    configure("spark.sql.autoBroadcastJoinThreshold", "5k")
    master_row_count = sample.master.where("customer_name IS NOT NULL").count()
    assert get_shuffle_row_counts(allocation.report()) == [
        master_row_count,
        allocation.orders.count(),
    ]


@pytest.mark.parametrize(("supply", "stores"), [(NUM_ORDERS, 1), (2 * NUM_ORDERS, 0)])
def test_hot_customer_is_materialized_only_if_partially_filled(
    spark, skewed, tmp_path, supply, stores
):
    orders, deliveries, master = skewed
    deliveries = deliveries.withColumn("quantity", F.lit(supply))
    with recorded_plans(spark) as plans:
        write_allocation_report(orders, deliveries, master, str(tmp_path))
    orders_dir = orders.inputFiles()[0].split("/")[-2]
    # One scan each for the totals, the quarantine, the non-skewed customers and the hot customer.
    assert sum(plan.count(orders_dir) for plan in plans) == 4
    write_pattern = re.compile(
        r"InsertIntoHadoopFsRelationCommand (\S*/step-\w+),.*order_id"
    )
    materialized_paths = [
        path
        for plan in plans
        if orders_dir in plan
        for path in write_pattern.findall(plan)
    ]
    customer_dfs = [
        spark.read.parquet(path).select("customer_name").distinct()
        for path in materialized_paths
    ]
    assert [df.count() for df in customer_dfs] == [1] * stores


def test_pegging_computes_report_once_and_merges_in_one_shuffle(sample, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxConcurrentOutputFileWriters", 0)
    report = Allocation(sample.orders, sample.deliveries, sample.master).report()
    with recorded_plans(sample.spark) as plans:
        pegs = peg_deliveries(report, sample.deliveries)
    assert sum("demand_orders" in plan for plan in plans) == 1
    # Bucket totals scan only the partition of boundary-crossing lots, written without a sort.
    (totals_plan,) = (plan for plan in plans if "partial_max(left_lot" in plan)
    assert len(re.findall(r"PartitionFilters: \[[^\]]*_crosses", totals_plan)) >= 2
    assert not any("Sort [_crosses" in plan for plan in plans)
    assert sample.spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    carryover_count, lot_count = get_shuffle_row_counts(pegs)
    assert carryover_count < lot_count / 20


def test_hot_customer_is_spread_across_partitions_without_adaptive_skew_join(
    skewed, configure
):
    configure("spark.sql.adaptive.skewJoin.enabled", False)
    orders, _, master = skewed
    hot_customer = orders.where("order_id = '0'").first().customer_name
    master_without_hot_customer = master.where(F.col("customer_name") != hot_customer)
    assert (
        get_max_partition_size(orders.join(master, "customer_name", "left"))
        > NUM_ORDERS / 3
    )
    for joined in (
        tiers.enrich_demand(orders, master),
        tiers.counted_orders(orders, master, hot=tiers.hot_customers(orders, master)),
        tiers.filter_orders_by_tier(orders, master, 1),
        tiers.filter_orders_by_tier(orders, master, 1, hot_customer),
        tiers.filter_orders_by_tier(orders, master_without_hot_customer, 99),
        tiers.enrich_demand(orders.replace(hot_customer, None), master),
    ):
        assert (
            joined.count() >= NUM_ORDERS / 3
            and get_max_partition_size(joined) < NUM_ORDERS / 4
        )


def test_ledger_shuffles_only_tier_week_aggregates_with_broadcast_master(
    sample, configure
):
    def collect_ledger_and_shuffle_keys():
        sample.master.count()
        with recorded_plans(sample.spark) as plans:
            ledger = Waterfall(
                Allocation(sample.orders, sample.deliveries, sample.master)
            ).ledger
        keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", "".join(plans))
        return collect_sorted_rows(ledger), [re.sub(r"#\d+", "", key) for key in keys]

    ledger, keys = collect_ledger_and_shuffle_keys()
    assert keys == ["week, priority", "week"]
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    ledger_without_broadcast, keys = collect_ledger_and_shuffle_keys()
    assert ledger_without_broadcast == ledger and "customer_name, week" in keys


def test_hot_customer_queue_is_split_across_tasks(skewed):
    allocation = Allocation(*skewed)
    assert get_max_partition_size(allocation.report()) < NUM_ORDERS / 6
    assert get_max_partition_size(allocation.sequence()) < NUM_ORDERS / 6


@pytest.mark.parametrize("broadcast_limit", ["20k", "10m"])
def test_task_size_stays_bounded_with_few_shuffle_partitions(
    skewed, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    configure("spark.sql.shuffle.partitions", 2)
    orders, deliveries, master = skewed
    inputs = orders.where("order_id <> '0'"), deliveries, master
    expected = collect_sorted_rows(Allocation(*inputs).report())
    configure("spark.tierfill.taskRows", 4000)
    report = Allocation(*inputs).report()
    assert (
        get_max_partition_size(report) < 5000
        and collect_sorted_rows(report) == expected
    )


def test_service_levels_count_customers_without_distinct_aggregation(spark, configure):
    configure("spark.tierfill.taskRows", 300)
    report = spark.range(6000, numPartitions=4).selectExpr(
        "nullif(string(pmod(hash(id, 1), 900)), '7') AS customer_name",
        "pmod(hash(id, 2), 3) AS priority",
        "nullif(string(pmod(hash(id, 3), 3)), '0') AS market_segment",
        "string(pmod(hash(id, 4), 4)) AS week",
        "1L AS quantity",
        "1L AS allocated_qty",
        "'Full' AS status",
    )
    group_keys = ["priority", "market_segment", "week"]
    expected = collect_sorted_rows(
        report.rollup(*group_keys).agg(F.count("*"), F.count_distinct("customer_name"))
    )
    assert "distinct" not in get_executed_plan(compute_service_levels(report))
    for levels in (
        compute_service_levels(report),
        compute_service_levels(report, 6000),
    ):
        assert (
            collect_sorted_rows(levels, *group_keys, "order_count", "customer_count")
            == expected
        )


def test_joins_on_hot_key_use_adaptive_skew_join(spark, skewed, configure):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    orders, _, master = skewed
    orders = materialize(
        orders.withColumn("delivery_date", F.expr("sha2(uuid(), 512)"))
    )
    changes = orders.selectExpr(
        "*", "1 AS change_id", "1 AS changed_at", "'amend' AS change_type"
    )
    unsalted = tiers.enrich_demand(orders, master, hot=NO_HOT_GROUPS)
    for joined in (unsalted, merge_order_changes(orders, changes)):
        assert "skew=true" in get_executed_plan(joined)


@pytest.mark.parametrize(
    "name",
    [
        "tier_waterfall",
        "order_promise_weeks",
        "site_pooling_gain",
        "what_if_weekly_backlog",
    ],
)
def test_grids_and_range_lookups_avoid_nested_loop_joins(spark, sample, name):
    plan = get_executed_plan(QUERIES[name](spark, sample.folder))
    assert "Scan parquet" in plan and not re.search("NestedLoop|Cartesian", plan)
