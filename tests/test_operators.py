"""Test the skew-resistant operators against plain Python reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.comparing import sort_rows, collect_sorted_rows
from tierfill.operators import intervals, queues, running, skew
from tierfill.operators.fetching import iter_rows_descending
from tierfill.operators.near_match import fuzzy_match_names
from tierfill.operators.quantiles import exact_quantiles

pytestmark = pytest.mark.usefixtures("tiny_tasks")

# The null and "hot" keys each account for about a third of the rows.
GROUPS = [None] * 10 + ["hot"] * 10 + list("abcdefghij")

MEASURES = {
    "count": running.rows_before,
    "total": lambda: running.SumBefore("value"),
    "most": lambda: running.MaxBefore("value"),
}


@pytest.fixture(scope="module")
def skewed(make):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(GROUPS),
            rng.choice([1, 1, 1, 2, None]),
            rng.choice([None, -2, 5, 5, 5, 9]),
        )
        for _ in range(600)
    ]
    return rows, make.table("key string, step int, value long", rows)


def test_groups_larger_than_average_partition_are_hot(skewed, configure):
    _, df = skewed
    sizes = df.groupBy("key").count()
    detected_groups = skew.find_hot_groups(df, ["key"])
    for hot_groups in (detected_groups, skew.hot_groups_among(sizes, ["key"], "count")):
        assert collect_sorted_rows(
            df.filter(hot_groups.member).select("key").distinct()
        ) == [(None,), ("hot",)]
        assert hot_groups.rows == df.filter(hot_groups.member).count()
    configure(skew.HOT_GROUP_ROWS_KEY, 1000)
    assert not skew.find_hot_groups(df, ["key"])


@pytest.mark.parametrize("count", [0, 6, 7])
def test_pagination_yields_each_row_once_in_order(spark, monkeypatch, count):
    monkeypatch.setattr("tierfill.operators.fetching.PAGE_ROWS", 3)
    df = spark.range(count).selectExpr("id % 2 AS odd", "id")
    expected = sorted(((number % 2, number) for number in range(count)), reverse=True)
    assert list(iter_rows_descending(df, ["odd", "id"])) == expected


def test_identical_rows_are_spread_over_ranges(spark):
    duplicates_df = spark.range(8000, numPartitions=8).selectExpr("'same' AS key")
    with_range_ids = skew.assign_range_ids(duplicates_df, ["key"], 8000)
    sizes = collect_sorted_rows(
        with_range_ids.groupBy(skew.RANGE_COLUMN).count(), "count"
    )
    assert sum(size for (size,) in sizes) == 8000 and max(sizes) <= (2000,)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("in_steps", [False, True])
def test_running_aggregates_match_sequential_reference(skewed, keys, in_steps):
    rows, df = skewed
    measures = {name: measure() for name, measure in MEASURES.items()}
    if in_steps:
        result = running.with_running_aggregates_by_step(
            df, keys, "step", ["value", "key"], measures
        )
    else:
        result = running.with_running_aggregates(
            df, keys, ["step", "value", "key"], measures
        )

    expected, seen = [], defaultdict(list)
    for row in sorted(
        rows, key=lambda row: [(x is None, x) for x in (*row[1:], row[0])]
    ):
        preceding = seen[row[0] if keys else ""]
        values = [value for value in preceding if value is not None]
        expected.append((*row, len(preceding), sum(values), max(values, default=None)))
        preceding.append(row[2])
    assert collect_sorted_rows(result, *df.columns, *MEASURES) == sort_rows(expected)


def test_greedy_selection_matches_sequential_reference(make):
    rng = random.Random(4)
    pools = {key: rng.randrange(50, 3000) for key in GROUPS}
    sizes = [1, 2, 3, 10, 40, 200, 700, 1500, 10**12]
    claims = [
        (rng.choice(GROUPS), position, rng.choice(sizes)) for position in range(600)
    ]
    df = make.table(
        "key string, place long, quantity long, pool long",
        [(*c, pools[c[0]]) for c in claims],
    )
    expected = []
    for key, position, quantity in claims:
        if quantity <= pools[key]:
            pools[key] -= quantity
            expected.append((key, position, quantity))
    assert collect_sorted_rows(queues.select_claims_greedily(df, ["key"])) == sort_rows(
        expected
    )


@pytest.mark.parametrize("lot_size", [1, 7_000, 10**15])
def test_fifo_matching_pairs_units_one_to_one(make, lot_size):
    rng = random.Random(5)

    def make_queue(id_column, num_lots):
        sizes = [rng.choice([1, 1, 2, 3, 30]) for _ in range(num_lots)]
        starts = itertools.accumulate(sizes, initial=0)
        lots = [
            (lot_id, start * lot_size, n * lot_size)
            for lot_id, (start, n) in enumerate(zip(starts, sizes))
        ]
        unit_lot_ids = [
            lot_id for lot_id, size in enumerate(sizes) for _ in range(size)
        ]
        return (
            make.table(f"{id_column} int, start long, units long", lots),
            unit_lot_ids,
        )

    (left, left_lot_ids), (right, right_lot_ids) = make_queue("giver", 60), make_queue(
        "taker", 40
    )
    expected = [
        (*pair, n * lot_size)
        for pair, n in Counter(zip(left_lot_ids, right_lot_ids)).items()
    ]
    assert collect_sorted_rows(
        intervals.match_units_fifo(left, right, [])
    ) == sort_rows(expected)


@pytest.mark.parametrize("prepare", [lambda lots: lots, intervals.stored_queue])
def test_fifo_matching_handles_bucket_boundaries_null_keys_and_empty_queues(
    make, prepare
):
    def make_queue(id_column, sizes_by_key):
        lots = [
            (key, lot_id, sum(sizes[:lot_id]), size)
            for key, sizes in sizes_by_key.items()
            for lot_id, size in enumerate(sizes)
        ]
        return prepare(
            make.table(f"key string, {id_column} int, start long, units long", lots)
        )

    # One queue ends inside a large lot of the other; some lots end exactly on a bucket boundary.
    left = make_queue("giver", {None: [10**6], "a": [20_000, 20_000, 5], "alone": [7]})
    right = make_queue("taker", {None: [60_000, 3, 3], "a": [19_999, 1, 10**15]})
    assert collect_sorted_rows(
        intervals.match_units_fifo(left, right, ["key"])
    ) == sort_rows(
        [
            *[(None, 0, 0, 60_000), (None, 0, 1, 3), (None, 0, 2, 3)],
            *[("a", 0, 0, 19_999), ("a", 0, 1, 1), ("a", 1, 2, 20_000), ("a", 2, 2, 5)],
        ]
    )
    assert (
        collect_sorted_rows(
            intervals.match_units_fifo(left, make_queue("taker", {}), ["key"])
        )
        == []
    )


def test_exact_quantiles_match_nearest_rank_values(skewed):
    rows, df = skewed
    probabilities = {"low": Fraction(1, 5), "high": Fraction(5, 6)}
    expected = []
    for key in set(GROUPS):
        values = sorted(row[2] for row in rows if row[0] == key and row[2] is not None)
        expected.append(
            (
                key,
                *(
                    values[math.ceil(p * len(values)) - 1]
                    for p in probabilities.values()
                ),
            )
        )
    quantiles = exact_quantiles(
        df.dropna(subset="value"), ["key"], "value", probabilities
    )
    assert collect_sorted_rows(quantiles) == sort_rows(expected)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_fuzzy_matching_agrees_with_brute_force(make):
    rng = random.Random(6)
    alphabet = "aAbÉé \U0001f600"
    names = sorted(
        {"".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(500)}
    )
    rng.shuffle(names)
    candidates, queries = names[:60], names[60:]
    normalized = {name: name.lower().replace(" ", "") for name in names}
    nearest = {
        q: min((edit_distance(normalized[q], normalized[c]), c) for c in candidates)
        for q in queries
    }
    expected = [
        (name, match, distance)
        for name, (distance, match) in nearest.items()
        if distance <= 1
    ]

    input_dfs = make.table("name string", zip(queries)), make.table(
        "name string", zip([*candidates, None])
    )
    assert collect_sorted_rows(fuzzy_match_names(*input_dfs, "name")) == sort_rows(
        expected
    )
