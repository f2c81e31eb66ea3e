"""Persist the order book, customer master and allocation report between runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierfill.functions.units import sum_where
from tierfill.operators.joins import union_all
from tierfill.plans.allocation.engine import REPORT_SCHEMA, Allocation
from tierfill.plans.changes import merging
from tierfill.plans.quality.screening import (
    DELIVERY_RULES,
    ORDER_RULES,
    accepted_deliveries,
    violates_any_rule,
    get_rejected_rows,
)
from tierfill.rules import DEFAULT_FALLBACK, ORDER_RECIPE, FallbackTier, Recipe
from tierfill.session import run_concurrently, use_unsorted_partition_writes
from tierfill.sources.schemas import (
    MASTER,
    TIMESTAMP_NTZ,
    ORDER_KEY,
    ORDERS,
    build_schema,
)
from tierfill.sources.scratch import materialize
from tierfill.sources.sinks import write_table
from tierfill.sources.versioned import ChangeLogTable, VersionedTable

ORDER_BOOK_SCHEMA = StructType([*ORDERS[:-1], *build_schema(updated_at=TIMESTAMP_NTZ)])
STORED_MASTER_SCHEMA = StructType([*MASTER, *build_schema(changed_at=TIMESTAMP_NTZ)])


class AllocationStore:
    """Stores the ``order_book``, ``master``, ``report`` and ``quarantine`` tables in one directory.

    The order book and master are full exports plus a change log, and the report is versioned, so
    readers see a consistent snapshot. Every step is idempotent, so interrupted runs can be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        recipe: Recipe = ORDER_RECIPE,
        fallback: FallbackTier = DEFAULT_FALLBACK,
    ):
        self.spark = spark
        self.folder = folder
        self.recipe = recipe
        self.fallback = fallback
        make_log_table = partial(
            ChangeLogTable, spark, order=merging.CHANGE_VERSION_SCHEMA
        )
        self._book = make_log_table(
            f"{folder}/order_book", ORDER_BOOK_SCHEMA, ORDER_KEY
        )
        self._master = make_log_table(
            f"{folder}/master", STORED_MASTER_SCHEMA, ["customer_name"]
        )
        self._report = VersionedTable(spark, f"{folder}/report", REPORT_SCHEMA)

    @property
    def order_book(self) -> DataFrame:
        """The stored orders."""
        return self._book.read()

    @property
    def master(self) -> DataFrame:
        """The stored customer master."""
        return self._master.read()

    @property
    def report(self) -> DataFrame:
        """The report from the last completed allocation."""
        return self._report.read()

    def is_loaded(self) -> bool:
        """Return whether both the order book and the master have been stored."""
        return self._book.exists() and self._master.exists()

    def load_orders(self, orders: DataFrame) -> DataFrame:
        """Overwrite the order book with a full export."""
        return self._book.write(merging.as_order_book(orders))

    def load_master(self, master: DataFrame) -> DataFrame:
        """Overwrite the master with a full export."""
        return self._master.write(merging.as_stored_master(master))

    def load(self, orders: DataFrame, master: DataFrame) -> None:
        """Overwrite the order book and the master concurrently with full exports."""
        load_tasks = partial(self.load_orders, orders), partial(
            self.load_master, master
        )
        run_concurrently(self.spark, *load_tasks)

    def merge_orders(self, changes: DataFrame) -> None:
        """Merge changes into the order book, ignoring any older than the key's last merged change."""
        timestamped_changes = changes.withColumn("updated_at", F.col("changed_at"))
        self._book.merge(timestamped_changes, F.expr(merging.CANCELS_ORDER))

    def merge_master(self, changes: DataFrame) -> None:
        """Merge tier changes into the master, ignoring any older than the key's last merged change."""
        self._master.merge(changes, F.expr(merging.DELETES_CUSTOMER))

    def condense(self, deliveries: DataFrame) -> DataFrame:
        """Pre-aggregate ``deliveries`` for reuse without changing the report or quarantine.

        Valid rows are summed by week and component, and rejected rows pass through unchanged.
        Other products keep one placeholder row per week, because they can still set the plan's start.
        """
        is_component = F.col("product_type").isin(*self.recipe.components)
        weekly_totals = (
            accepted_deliveries(deliveries)
            .groupBy(
                "week",
                F.when(is_component, F.col("product_type")).alias("product_type"),
            )
            .agg(sum_where(is_component).alias("quantity"))
        )
        return materialize(
            union_all(
                [deliveries.filter(violates_any_rule(DELIVERY_RULES)), weekly_totals]
            )
        )

    def allocate(self, deliveries: DataFrame) -> DataFrame:
        """Allocate the stored order book, then write and return the new report."""
        # Store rejected orders separately so the quarantine can skip the rest of a merged order book.
        snapshot_order_book = partial(
            self._book.snapshot, apart=violates_any_rule(ORDER_RULES)
        )
        with use_unsorted_partition_writes(self.spark):
            order_book, master = run_concurrently(
                self.spark, snapshot_order_book, self._master.snapshot
            )
        allocation = Allocation(
            order_book, deliveries, master, self.recipe, self.fallback
        )
        report, _ = run_concurrently(
            self.spark,
            allocation.report,
            partial(
                write_table,
                get_rejected_rows(order_book, deliveries),
                f"{self.folder}/quarantine",
            ),
        )
        return self._report.write(report)

    def refresh(
        self, order_changes: DataFrame, tier_changes: DataFrame, deliveries: DataFrame
    ) -> DataFrame:
        """Merge both change feeds and return the new report.

        One changed order can affect the fill rate of its tier and every lower-priority tier, so
        the allocation is fully recomputed.
        """
        run_concurrently(
            self.spark,
            partial(self.merge_orders, order_changes),
            partial(self.merge_master, tier_changes),
        )
        return self.allocate(deliveries)
