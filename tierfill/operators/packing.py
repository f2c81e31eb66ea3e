"""Distributed solver that maximizes total item units subject to shared resource capacities.

This is a sparse linear program (LP) too large for one machine. Items are hash-partitioned into
shards of bounded size, and each shard is solved against its own share of the stock (Narayanan et
al. 2021, "Solving Large-Scale Granular Resource Allocation Problems Efficiently with POP"). Stock
is then rebalanced towards the shards with the highest dual prices, using the alternating direction
method of multipliers (ADMM). The mean prices give an upper bound on the optimum, which provides
the stopping criterion. Requirements, shares and prices stay in distributed tables.
"""

from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.operators.pricing import (
    RequirementMatrix,
    consolidate_amounts,
    optimize_amounts_and_prices,
)
from tierfill.operators.running import SumBefore, with_running_aggregates
from tierfill.sources.scratch import materialize

NEEDS_PER_SHARD = 50_000

# Large items are split across shards so that each makes up about 1 / _GRAIN of a shard's units.
_GRAIN = 500
# Percentage increase in a shard's stock share when its dual price is 1% above the mean.
_ELASTICITY = 0.2
# Abort when this many iterations together reduce the optimality gap by less than 1%.
_PATIENCE = 25
_CELL_COLUMNS = ["shard", "item", "resource", "units", "limit", "amount"]


def solve_packing(
    items: DataFrame,
    requirements: DataFrame,
    stock: DataFrame,
    tolerance: float = 0.002,
    needs_per_shard: int = NEEDS_PER_SHARD,
) -> DataFrame:
    """Assign each ``item`` an integer ``amount`` from 0 to its ``limit`` without exceeding stock.

    ``requirements`` holds the positive ``units`` of a ``resource`` consumed per unit of an
    ``item``, and ``stock`` holds the ``stock`` of each available resource. The total is within
    ``tolerance`` of the LP optimum, minus a rounding loss of about one unit per resource.
    """
    requirements = materialize(
        requirements.join(stock, "resource", "left").fillna({"stock": 0})
    )
    stock_limits = requirements.groupBy("item").agg(
        F.expr("min(stock DIV units) AS alone")
    )
    items = items.join(stock_limits, "item", "left").selectExpr(
        "item", "least(limit, alone) AS limit"
    )
    items = materialize(items)
    demands = requirements.join(items.where("limit > 0"), "item")
    scarce_resources = materialize(
        demands.groupBy("resource", "stock")
        .agg(
            F.expr("sum(double(limit) * units) AS required"),
            F.sum("limit").alias("wanted"),
        )
        .where("required > stock")
    )
    demands = materialize(demands.join(scarce_resources, "resource", "left_semi"))
    unconstrained = items.join(demands, "item", "left_anti").selectExpr(
        "item", "limit AS amount"
    )
    row_count, total_limit = demands.agg(
        F.count("*"), F.sum(F.col("limit").cast("double"))
    ).first()
    if not row_count:
        return unconstrained
    cells = _shard_requirements(
        demands, scarce_resources, ceil(row_count / needs_per_shard), total_limit
    )
    solution, upper_bound = _solve_lp_relaxation(
        cells, demands, scarce_resources, tolerance / 2
    )
    return unconstrained.union(
        _round_to_integers(
            solution, demands, (1 - tolerance) * upper_bound - scarce_resources.count()
        )
    )


def _shard_requirements(
    demands: DataFrame, scarce_resources: DataFrame, num_shards: int, total_limit: float
) -> DataFrame:
    """Shard the requirements, giving each shard a stock ``share`` proportional to its demand."""
    num_splits = F.least(
        F.ceil(F.col("limit") / total_limit * num_shards * _GRAIN), F.lit(num_shards)
    )
    cells = (
        demands.withColumn("piece", F.explode(F.sequence(F.lit(1), num_splits)))
        .withColumn("shard", F.pmod(F.hash("item") + F.col("piece"), F.lit(num_shards)))
        .withColumns({"limit": F.col("limit") / num_splits, "amount": F.lit(0.0)})
        .select(*_CELL_COLUMNS)
    )
    shares = (
        cells.groupBy("shard", "resource")
        .agg(F.expr("sum(limit * units) AS own"))
        .join(scarce_resources, "resource")
        .selectExpr("shard", "resource", "stock * own / required AS share")
    )
    return cells.join(shares, ["shard", "resource"]).selectExpr(
        "*", "0D price", "0D elasticity"
    )


def _solve_lp_relaxation(
    cells: DataFrame, demands: DataFrame, scarce_resources: DataFrame, tolerance: float
) -> tuple[DataFrame, float]:
    """Return a feasible solution and an upper bound, with a relative gap within ``tolerance``."""
    upper_bound, best_gaps = float("inf"), []
    while True:
        cells = materialize(
            cells.groupBy("shard").applyInPandas(_solve_shard, cells.schema)
        )
        shard_usage = cells.groupBy(
            "shard", "resource", "share", "price", "elasticity"
        ).agg(F.expr("sum(amount * units) AS used"))
        resource_stats = materialize(
            shard_usage.groupBy("resource")
            .agg(
                F.expr("avg(price) mean"),
                F.expr("sum(used) used"),
                F.expr("count(*) bidders"),
            )
            .join(scarce_resources, "resource")
        )
        solution = materialize(
            demands.join(
                cells.groupBy("item", "resource").sum("amount"), ["item", "resource"]
            )
            .join(resource_stats.drop("stock"), "resource")
            .groupBy("item", "limit")
            .agg(
                F.expr(
                    "min(`sum(amount)` * stock / greatest(used * (1 + 1e-9), stock)) AS exact"
                ),
                F.expr("limit * greatest(1 - sum(units * mean), 0) AS surplus"),
            )
        )
        stock_value = resource_stats.selectExpr("0 AS exact", "mean * stock AS surplus")
        primal_value, dual_value = (
            solution.select("exact", "surplus")
            .union(stock_value)
            .groupBy()
            .sum()
            .first()
        )
        upper_bound = min(upper_bound, dual_value)
        if primal_value >= (1 - tolerance) * upper_bound:
            return solution, upper_bound
        best_gaps.append(min([1 - primal_value / upper_bound, *best_gaps[-1:]]))
        if (
            len(best_gaps) > _PATIENCE
            and best_gaps[-1] >= 0.99 * best_gaps[-1 - _PATIENCE]
        ):
            raise RuntimeError(
                f"The mix has stopped improving, {best_gaps[-1]:.2%} below its bound"
            )
        shard_params = shard_usage.join(resource_stats, "resource").selectExpr(
            "shard",
            "resource",
            "share + elasticity * (price - mean) AS share",
            "mean AS price",
            f"""IF(bidders = 1, 0, {_ELASTICITY}D) * stock / bidders
                / (mean + 0.02 * wanted / required) AS elasticity""",
        )
        cells = cells.select(*_CELL_COLUMNS).join(shard_params, ["shard", "resource"])


def _round_to_integers(
    solution: DataFrame, demands: DataFrame, target_total: float
) -> DataFrame:
    """Round down, then allocate leftover stock by largest remainder, one unit per item per pass."""
    solution = solution.selectExpr(
        "item", "limit", "exact", "least(floor(exact), limit) AS amount"
    )
    while True:
        usage = demands.drop("limit").join(solution, "item")
        slack = usage.groupBy("resource").agg(
            F.expr("max(stock) - sum(amount * units) AS spare")
        )
        candidates = materialize(usage.where("amount < limit").join(slack, "resource"))
        candidates = candidates.join(
            candidates.where("units > spare").select("item"), "item", "left_anti"
        )
        order = [F.expr("amount - exact"), "item"]
        increments = (
            with_running_aggregates(
                candidates, ["resource"], order, {"ahead": SumBefore("units")}
            )
            .groupBy("item")
            .agg(F.expr("int(every(ahead + units <= spare)) AS extra"))
        )
        solution = materialize(
            solution.drop("extra")
            .join(increments, "item", "left")
            .withColumn("amount", F.expr("amount + coalesce(extra, 0)"))
        )
        total_units, added_units = solution.agg(F.sum("amount"), F.sum("extra")).first()
        if total_units >= target_total or not added_units:
            return solution.select("item", "amount")


def _solve_shard(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values(["item", "resource"])
    item_idx, resource_idx = (
        pd.factorize(cells[name])[0] for name in ("item", "resource")
    )
    matrix = RequirementMatrix(item_idx, resource_idx, cells["units"].to_numpy(float))
    limits, amounts = cells.drop_duplicates("item")[["limit", "amount"]].to_numpy().T
    shard_params = (
        cells.drop_duplicates("resource")[["share", "price", "elasticity"]].to_numpy().T
    )
    amounts, prices = optimize_amounts_and_prices(
        matrix, limits, amounts, *shard_params
    )
    return cells.assign(
        amount=consolidate_amounts(matrix, limits, amounts)[item_idx],
        price=prices[resource_idx],
    )
