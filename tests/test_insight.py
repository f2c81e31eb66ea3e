"""Test sketches against exact results and evaluate models on held-out data."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables, write_tables
from tests.building import listing, order, make_planning_record
from tests.comparing import connect, collect_sorted_rows
from tierfill import Tables
from tierfill.catalog import QUERIES
from tierfill.plans.insight import outlook, sketches
from tierfill.plans.insight.cancellation import score_recent_orders
from tierfill.plans.insight.tier_suggestion import suggest_tiers
from tierfill.specs import load_spec_sql


@pytest.fixture(scope="module")
def sample(spark, samples):
    return Tables(spark, str(samples / "sf0.01"))


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return Tables(
        spark,
        write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=2)
        ),
    )


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_customer_estimates_are_exact_for_small_groups(tables):
    exact = connect(tables.folder).sql(
        f"""SELECT ['site_week', 'site', 'week', 'total'][grouping(site, week) + 1], site, week,
                   count(*), count(DISTINCT customer_name)
            FROM ({load_spec_sql("accepted_orders")}) GROUP BY CUBE (site, week)"""
    )
    assert set(
        collect_sorted_rows(sketches.estimate_active_customers(tables.orders))
    ) == set(exact.fetchall())


def test_large_customer_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    orders = spark.range(120_000).selectExpr(
        "string(id) AS customer_name",
        "string(id % 3) AS site",
        "'w' AS week",
        "1L AS quantity",
    )
    baseline = collect_sorted_rows(sketches.estimate_active_customers(orders))
    assert all(
        estimate == pytest.approx(count, rel=0.05) for *_, count, estimate in baseline
    )
    with_duplicates = orders.union(orders.where("site = '1'")).repartition(5)
    result = collect_sorted_rows(sketches.estimate_active_customers(with_duplicates))
    assert [row[-1] for row in result] == [row[-1] for row in baseline]


def test_order_size_quantiles_are_within_rank_tolerance(spark, tables):
    counted_orders = connect(tables.folder).sql(load_spec_sql("counted_orders")).df()
    groups = dict(
        list(counted_orders.groupby(["priority", "market_segment"])["quantity"])
    )
    result = collect_sorted_rows(
        QUERIES["approx_order_size_quantiles"](spark, tables.folder)
    )
    assert {row[:2]: row[2] for row in result} == {
        key: len(x) for key, x in groups.items()
    }
    for priority, segment, _, *values in result:
        sizes = groups[priority, segment]
        for probability, value in zip((0.5, 0.9, 0.99), values):
            assert (sizes == value).any()
            assert (sizes < value).mean() <= probability + 0.002
            assert (sizes <= value).mean() >= probability - 0.002


def test_forecast_beats_mean_baseline_without_holdout_leakage(sample):
    records = sample.planning_records
    result = outlook.backtest_demand(records).toPandas()
    errors = result[["forecast", "baseline"]].sub(result["actual"], axis=0).abs().sum()
    assert errors["forecast"] < 0.8 * errors["baseline"]

    is_held_out = F.col("delivery_date") >= F.lit("2026-10-05").cast("timestamp_ntz")
    perturbed = records.withColumn(
        "quantity", F.when(is_held_out, 5.0).otherwise(F.col("quantity"))
    )
    forecasts = collect_sorted_rows(
        outlook.backtest_demand(perturbed), "site", "week", "forecast"
    )
    assert forecasts == sorted(
        result[["site", "week", "forecast"]].itertuples(index=False)
    )


def test_forecast_covers_every_holdout_week_for_sites_with_training_data(make):
    records = [
        make_planning_record("C", 12, due=1, site="N"),
        make_planning_record("C", -6, due=3, site="S"),
        make_planning_record("C", 5, due=16, site="N"),
        make_planning_record("C", 9, due=16, site="Late"),
        make_planning_record("C", 9, due=2),
        make_planning_record("C", 9, due=30),
        make_planning_record("A", 9, due=40, site="N"),
    ]
    result = collect_sorted_rows(outlook.backtest_demand(make.records(records)))
    weeks = [f"2026-W{week:02d}" for week in range(4, 17)]
    assert [row[:4] for row in result] == [
        *(("N", label, 5 if label == weeks[-1] else 0, 4.0) for label in weeks),
        *(("S", label, 0, -2.0) for label in weeks),
    ]
    assert all(0 <= row[4] < math.inf for row in result)


def test_forecast_fits_seasonality_and_opposite_trends_despite_outlier(make):
    def compute_demand(site, week):
        trend = 500 + 6 * week if site == "Growing" else 900 - 4 * week
        return trend * (1 + 0.3 * math.sin(2 * math.pi * week / 9))

    sites = ("Growing", "Fading")
    weeks = range(1, 100)
    records = [
        make_planning_record("C", compute_demand(site, week), week, site=site)
        for site in sites
        for week in weeks
    ]
    records.append(make_planning_record("C", 1e9, due=80, site="Fading"))
    for _, _, actual, _, forecast in collect_sorted_rows(
        outlook.backtest_demand(make.records(records))
    ):
        assert forecast == pytest.approx(actual, rel=0.15)


def test_shortage_probabilities_are_calibrated_on_future_weeks(make):
    rng = random.Random(9)
    records, was_short, actual_limiting = [], {}, {}
    for site in map(str, range(150)):
        rates = {"A": rng.gauss(104, 4), "B": rng.gauss(104, 4), "C": 100}
        totals = Counter()
        for week in range(1, 53):
            for product, rate in rates.items():
                units = int(rng.gauss(rate, 20))
                totals[product] += units
                if week <= 39:
                    records.append(
                        make_planning_record(product, units, week, site=site)
                    )
            actual_limiting[site, week - 39] = min("AB", key=totals.get)
            was_short[site, week - 39] = (
                totals[actual_limiting[site, week - 39]] < totals["C"]
            )

    result = outlook.forecast_shortage_probabilities(make.records(records)).toPandas()
    keys = list(zip(result["site"], result["weeks_ahead"]))
    result["short"] = [float(was_short[key]) for key in keys]
    assert len(result) == 150 * 13
    assert result["short_chance"].mean() == pytest.approx(
        result["short"].mean(), abs=0.05
    )
    assert ((result["short_chance"] - result["short"]) ** 2).mean() < 0.5 * result[
        "short"
    ].var()
    assert (
        result["limiting_component"] == [actual_limiting[key] for key in keys]
    ).mean() > 0.8


def test_first_week_and_bulk_deliveries_increase_expected_supply(make):
    extra_deliveries = {"Plain": (0, 1), "Early": (100, 1), "Bulk": (400, 55)}
    weeks = range(1, 61)
    records = [
        make_planning_record(p, 100, week, site=site)
        for site in extra_deliveries
        for p in "ABC"
        for week in weeks
    ]
    records += [
        make_planning_record("A", *delivery, site=site)
        for site, delivery in extra_deliveries.items()
    ]
    forecast = outlook.forecast_shortage_probabilities(make.records(records), horizon=1)
    supply = dict(collect_sorted_rows(forecast, "site", "expected_supply_a"))
    assert supply["Plain"] == 100 and 100 < supply["Early"] < supply["Bulk"] < 130


def test_shortage_forecast_is_accurate_on_thirteen_week_holdout(sample):
    records = sample.planning_records.fillna({"site": "none"})
    training_records = records.where(
        F.col("delivery_date") < F.lit("2026-10-05").cast("timestamp_ntz")
    )
    result = outlook.forecast_shortage_probabilities(training_records).toPandas()
    weekly = (
        outlook.build_weekly_series(records)
        .toPandas()
        .set_index(["week_index", "series", "site"])
    )
    totals = weekly["units"].unstack(["series", "site"]).fillna(0).sort_index().cumsum()
    keys = zip(totals.index.max() - 13 + result["weeks_ahead"], result["site"])
    actual = totals.stack(future_stack=True).fillna(0).loc[list(keys)].reset_index()
    net_position = actual[["A", "B"]].min(axis=1) - actual["C"]
    shortfall = (-net_position).clip(lower=0)
    assert (
        shortfall.between(result["shortfall_low"], result["shortfall_high"]).mean()
        >= 0.8
    )
    assert (
        result["shortfall_high"] - result["shortfall_low"]
    ).sum() < 0.4 * shortfall.sum()
    assert (
        result["expected_standing"] - net_position
    ).abs().sum() < 0.1 * net_position.abs().sum()
    assert ((result["short_chance"] - (net_position < 0)) ** 2).mean() < 0.02


def test_shortage_probability_is_one_for_missing_component_and_zero_for_exact_supply(
    make,
):
    records = [
        make_planning_record(p, 10, week, site="Even")
        for p in "ABC"
        for week in range(1, 9)
    ]
    records += [
        make_planning_record(p, 10, week, site="No B")
        for p in "AC"
        for week in range(1, 9)
    ]
    forecast = outlook.forecast_shortage_probabilities(make.records(records), horizon=1)
    columns = (
        "site",
        "week",
        "expected_standing",
        "limiting_component",
        "short_chance",
    )
    assert collect_sorted_rows(forecast, *columns) == [
        ("Even", "2026-W09", 0.0, "A", 0.0),
        ("No B", "2026-W09", -90.0, "B", 1.0),
    ]


def test_cancellation_risk_ranks_held_out_orders_without_label_leakage(sample):
    scores = score_recent_orders(sample.orders, sample.order_changes)
    result = scores.toPandas()
    ranks = result["risk"].rank()
    cancelled = result["cancelled"]
    roc_auc = (ranks[cancelled].mean() - (cancelled.sum() + 1) / 2) / (~cancelled).sum()
    assert roc_auc > 0.72

    training_changes = sample.order_changes.join(
        scores, ["customer_name", "order_id"], "left_anti"
    )
    columns = ("customer_name", "order_id", "risk")
    scores_without_labels = score_recent_orders(sample.orders, training_changes)
    assert collect_sorted_rows(scores_without_labels, *columns) == collect_sorted_rows(
        scores, *columns
    )


def test_cancellation_risk_scores_exactly_the_recent_orders(awkward):
    expected = connect(awkward.folder).sql(
        """SELECT customer_name, order_id, min(booked_at) AS booked,
                  coalesce(bool_or(change_type = 'cancel'), false)
           FROM demand_orders LEFT JOIN order_changes USING (customer_name, order_id)
           WHERE customer_name IS NOT NULL AND order_id IS NOT NULL
           GROUP BY customer_name, order_id
           HAVING booked >= (SELECT max(booked_at) - INTERVAL 180 DAY FROM demand_orders)"""
    )
    result = collect_sorted_rows(
        score_recent_orders(awkward.orders, awkward.order_changes)
    )
    assert result and [row[:4] for row in result] == sorted(expected.fetchall())
    assert all(0 <= row[4] <= 1 for row in result)


def test_suggested_tiers_beat_majority_class_baseline(sample):
    result = (
        suggest_tiers(sample.orders, sample.master)
        .toPandas()
        .dropna(subset="listed_priority")
    )
    baseline_accuracy = result["listed_priority"].value_counts(normalize=True).max()
    assert (
        result["listed_priority"] == result["suggested_priority"]
    ).mean() > baseline_accuracy + 0.3


def test_tier_suggestion_excludes_customers_own_label(make):
    orders = make.orders([order("a", 5, "X"), order("b", 0, "Y"), order("c", 500, "Z")])

    def collect_suggestions(*master_rows):
        suggested = suggest_tiers(orders, make.master(master_rows))
        return collect_sorted_rows(suggested, "customer_name", "suggested_priority")

    assert collect_suggestions(listing("X", 1), listing("Y", None)) == [
        ("X", None),
        ("Y", 1),
        ("Z", 1),
    ]
    assert collect_suggestions(listing("X", 1), listing("Y", 2))[:2] == [
        ("X", 2),
        ("Y", 1),
    ]


@pytest.mark.parametrize(
    "name", ["demand_forecast", "shortage_outlook", "tier_suggestion"]
)
def test_predictions_are_finite_and_non_null_on_edge_case_data(spark, awkward, name):
    result = (
        QUERIES[name](spark, awkward.folder).drop("site", "listed_priority").toPandas()
    )
    assert len(result) and not result.isin([math.inf, -math.inf]).any(axis=None)
    assert result.notna().all(axis=None)
