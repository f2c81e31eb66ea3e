"""Test edge-case bill of materials (BOM) graphs and the build mix optimiser."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparing import assert_matches_sql, connect, collect_sorted_rows
from tests.simplex import solve_linear_program
from tierfill.catalog import QUERIES
from tierfill.operators import graph
from tierfill.operators.packing import solve_packing
from tierfill.plans.materials import bill
from tierfill.sources.scratch import materialize
from tierfill.specs import load_spec_sql


@pytest.fixture
def stored_passes(monkeypatch):
    """Record the DataFrames that the graph algorithms materialize, one or two per iteration."""
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(graph, "materialize", spy_materialize)
    return materialized_dfs


def test_deep_chain_converges_in_few_iterations(make, stored_passes):
    chain = [(f"N{i}", f"N{i + 1}", 2 if i % 100 == 0 else 1) for i in range(500)]
    requirements = bill.explode_bom(make.bill(chain)).needs
    assert collect_sorted_rows(requirements.filter("parent_type = 'N0'")) == [
        ("N0", "N500", 32, 500)
    ]
    assert len(stored_passes) <= 10


def test_hub_node_does_not_cross_join_parents_and_children(make, stored_passes):
    edges = [
        edge
        for i in range(200)
        for edge in (
            (f"Top{i}", "Hub", 2),
            ("Hub", f"Part{i}", 1),
            (f"Part{i}", "Screw", 3),
        )
    ]
    requirements = bill.explode_bom(make.bill(edges)).needs
    assert collect_sorted_rows(requirements.filter("parent_type = 'Top7'")) == [
        ("Top7", "Screw", 1200, 3)
    ]
    assert max(df.count() for df in stored_passes) <= len(edges)


def test_nodes_between_and_above_cycles_are_blocked_but_not_flagged_as_cyclic(
    make, tmp_path
):
    long_cycle = [(f"L{i}", f"L{(i + 1) % 40}", 2**31 - 1) for i in range(40)]
    other_edges = [
        ("Top", "L0", 1),
        ("L5", "Bridge", 1),
        ("Bridge", "Self", 1),
        ("Self", "Self", 1),
    ]
    bom = make.bill(
        [*long_cycle, *other_edges, ("Self", "Fine", 1), ("Fine", "Screw", 1)]
    )
    levels = {
        name: rest
        for name, *rest in collect_sorted_rows(bill.compute_build_levels(bom))
    }
    assert levels == {
        **{parent: [None, True] for parent, _, _ in long_cycle},
        "Top": [None, False],
        "Bridge": [None, False],
        "Self": [None, True],
        "Fine": [1, False],
        "Screw": [0, False],
    }
    requirements, excluded = bill.write_bom_explosion(bom, str(tmp_path))
    assert (collect_sorted_rows(requirements), excluded.count()) == (
        [("Fine", "Screw", 1, 1)],
        43,
    )


def test_random_graph_with_many_cycles_matches_sql(spark, tmp_path):
    rng = random.Random(7)
    edges = [
        {
            "parent_type": str(node),
            "child_type": str(node + rng.randint(-3, 8)),
            "units_per": 1,
        }
        for node in rng.choices(range(300), k=480)
    ]
    folder = write_tables(tmp_path, bill_of_materials=edges)
    for name in ("bom_build_levels", "bom_explosion"):
        assert_matches_sql(QUERIES[name](spark, folder), name, connect(folder))


def test_requirement_overflowing_int64_raises(make):
    requirements = bill.explode_bom(
        make.bill([(f"N{i}", f"N{i + 1}", 2**30) for i in range(3)])
    ).needs
    with pytest.raises(Exception, match="N0 needs more of N3"):
        requirements.collect()


def upper_bound(limits, requirements, stock) -> float:
    """Return a dual bound on the LP relaxation, valid for any solver's non-negative prices."""
    _, dual_prices = solve_linear_program(limits, requirements.T * limits, stock)
    assert (dual_prices >= 0).all()
    return dual_prices @ stock + limits @ np.maximum(1 - requirements @ dual_prices, 0)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 2**32),
    st.integers(1, 12),
    st.integers(1, 300),
    st.sampled_from([2, 10**7]),
)
def test_lp_solution_is_feasible_and_meets_dual_bound(
    seed, num_resources, num_items, max_limit
):
    rng = np.random.default_rng(seed)
    requirements = rng.integers(0, 4, (num_items, num_resources)) ** rng.integers(
        1, 8, (num_items, 1)
    )
    limits = np.floor(max_limit ** rng.random(num_items))
    stock = np.ceil(limits @ requirements * rng.random(num_resources) ** 3) + 1
    fractions, _ = solve_linear_program(limits, requirements.T * limits, stock)
    assert ((limits * fractions) @ requirements <= stock * (1 + 1e-8)).all()
    assert limits @ fractions >= upper_bound(limits, requirements, stock) * (1 - 1e-4)


def pack_and_validate(make, limits, requirements, stock, **options) -> np.ndarray:
    """Return packed amounts for dense ``requirements``, asserting they fit the limits and stock."""
    nonzero_entries = zip(
        *(
            axis.tolist()
            for axis in (*requirements.nonzero(), requirements[requirements > 0])
        )
    )
    input_dfs = (
        make.table("item long, limit long", enumerate(limits.tolist())),
        make.table("item long, resource long, units long", nonzero_entries),
        make.table("resource long, stock long", enumerate(stock.tolist())),
    )
    amounts = np.array(collect_sorted_rows(solve_packing(*input_dfs, **options)))[:, 1]
    assert ((amounts >= 0) & (amounts <= limits)).all() and (
        amounts @ requirements <= stock
    ).all()
    return amounts


@pytest.mark.parametrize(("kinds", "shard"), [(1, 50_000), (7, 50_000), (3000, 4000)])
def test_packing_single_units_has_negligible_rounding_loss(make, kinds, shard):
    rng = np.random.default_rng(8)
    requirements = rng.integers(0, 6, (kinds, 5))[np.arange(3000) % kinds]
    stock = requirements.sum(axis=0) // np.array([2, 3, 5, 9, 4]) + 1
    amounts = pack_and_validate(
        make, np.ones(3000, int), requirements, stock, needs_per_shard=shard
    )
    assert (
        amounts.sum()
        >= 0.998 * upper_bound(np.ones(3000), requirements, stock.astype(float)) - 5
    )


def test_packing_raises_when_solver_stops_improving(make, monkeypatch):
    monkeypatch.setattr("tierfill.operators.packing._PATIENCE", 1)
    # A negative tolerance can never be met: it requires a solution above the upper bound.
    with pytest.raises(RuntimeError, match="stopped improving"):
        pack_and_validate(
            make, np.array([9, 9]), np.array([[2], [3]]), np.array([20]), tolerance=-1
        )


def test_packing_scales_to_two_thousand_scarce_resources(make):
    # Adjacent items on a ring share a resource. Each unit uses 2 of 100,000 in stock, so 50,000 fit.
    requirements = np.eye(2000, dtype=int) + np.roll(np.eye(2000, dtype=int), 1, axis=1)
    limits = 30 + np.arange(2000) % 7
    assert (
        pack_and_validate(make, limits, requirements, np.full(2000, 50)).sum()
        >= 0.99 * 50_000
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_build_mix_is_feasible_and_near_optimal(spark, samples, tmp_path, tables):
    is_sample = tables == "sample"
    folder = (
        str(samples / "sf0.01")
        if is_sample
        else write_tables(tmp_path, **generate_edge_case_tables(1))
    )
    connection = connect(folder)

    def sum_quantity_by_product(spec_name):
        rows = connection.sql(load_spec_sql(spec_name)).df()
        return rows.groupby("product_type")["quantity"].sum()

    exploded_bom = connection.sql(load_spec_sql("bom_explosion")).df()
    requirements = exploded_bom.pivot(
        index="parent_type", columns="component", values="units_needed"
    ).fillna(0)
    demand = sum_quantity_by_product("accepted_orders").loc[
        lambda units: units.index.isin(requirements.index)
    ]
    stock = (
        sum_quantity_by_product("accepted_deliveries")
        .reindex(requirements.columns, fill_value=0)
        .to_numpy(float)
    )
    requirements = requirements.loc[demand.index].to_numpy(float)

    mix = collect_sorted_rows(QUERIES["shared_component_build_mix"](spark, folder))
    built_units = np.array([row[2] for row in mix])
    assert [row[:2] for row in mix] == list(demand.items())
    assert ((built_units >= 0) & (built_units <= demand)).all() and (
        built_units @ requirements <= stock
    ).all()
    dual_bound = upper_bound(demand.to_numpy(float), requirements, stock + 1e-3)
    assert built_units.sum() >= 0.99 * dual_bound - len(stock)
