"""Tests comparing running aggregates, as-of joins and connected components with brute force."""

import random

import pytest
from pyspark.sql import functions as F

from ratebook.operators.components import connected_components
from ratebook.operators.history import in_force
from ratebook.operators.ordered import (
    BLOCK_COLUMN,
    as_of_join,
    with_range_blocks,
    rank_values,
    with_preceding_aggregates,
)
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def generate_skewed_rows(n_rows, seed):
    """Return ``(key, time, id, value)`` rows where about half share a key and most share a time."""
    rng = random.Random(seed)
    return [
        (rng.choice([0, rng.randrange(30)]), rng.choice([5, 5, rng.randrange(12)]), n)
        + (rng.choice([None, rng.randrange(-50, 50)]),)
        for n in range(n_rows)
    ]


def test_hot_key_with_tied_times_is_split_into_balanced_blocks(spark):
    df = make_df(
        spark, "key int, time int, id int, value int", generate_skewed_rows(4000, 0)
    )
    block_sizes_df = (
        with_range_blocks(df, ["key"], ["time", "id"]).groupBy(BLOCK_COLUMN).count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < 4000 / 8 * 1.5


@pytest.mark.parametrize("own_blocks", [False, True])
def test_running_aggregates_accumulate_across_blocks(spark, own_blocks):
    rows = generate_skewed_rows(600, 1)
    df = make_df(spark, "key int, time int, id int, value int", rows)
    if own_blocks:
        df = df.withColumn(BLOCK_COLUMN, F.floor(F.col("time") / 3))
    value_col = F.col("value")
    result_df = with_preceding_aggregates(
        df,
        ["key"],
        ["time", "id"],
        sums={"sum": value_col},
        maxima={"max": value_col, "previous": F.struct("time", "id")},
        totals={"n": F.lit(1)},
    )

    def compute_expected(row):
        group_rows = sorted(other for other in rows if other[0] == row[0])
        preceding_rows = group_rows[: group_rows.index(row)]
        values = [other[3] for other in preceding_rows if other[3] is not None]
        previous = preceding_rows[-1][1:3] if preceding_rows else None
        return row[2], sum(values), max(values, default=None), previous, len(group_rows)

    assert_same_rows(
        collect_sorted_rows(result_df, "id", "sum", "max", "previous", "n"),
        map(compute_expected, rows),
    )


@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join(spark, strictly_before):
    left = [row[:3] for row in generate_skewed_rows(300, 2)] + [
        (None, 5, -1),
        (0, None, -2),
        (0, 7, -3),
    ] * 2
    right = {(key, time): value for key, time, _, value in generate_skewed_rows(80, 3)}
    right |= {(None, 1): 99, (0, None): 98}
    joined_df = as_of_join(
        make_df(spark, "key int, time int, id int", left),
        make_df(
            spark,
            "key int, since int, value int",
            [(*key_time, value) for key_time, value in right.items()],
        ),
        ["key"],
        "time",
        "since",
        strictly_before=strictly_before,
    )

    def compute_expected(row):
        key, time, _ = row
        upper_bound = 0 if None in (key, time) else time + (not strictly_before)
        times = [since for since in range(upper_bound) if (key, since) in right]
        return (*row, times[-1], right[key, times[-1]]) if times else (*row, None, None)

    assert_same_rows(collect_sorted_rows(joined_df), map(compute_expected, left))


def test_in_force_matches_as_of_join_on_months(spark):
    rng = random.Random(6)
    months = [190001, 202311, 202312, 202401, 202407, 202501]
    history = [
        (key, month, rng.choice([None, key + month]))
        for key in range(20)
        for month in rng.sample(months, key // 4)
    ]
    lookups = [
        (key, month)
        for key in [None, *range(21)]
        for month in [None, 101, 202403, 999912, *months]
    ]
    join_inputs = (
        make_df(spark, "key int, month int", lookups),
        make_df(spark, "key int, since int, value int", history),
    )
    actual_df, expected_df = (
        join(*join_inputs, ["key"], "month", "since") for join in (in_force, as_of_join)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_rank_values(spark):
    rows = [
        (key, value)
        for key, _, _, value in generate_skewed_rows(500, 4)
        if value is not None
    ]
    ranked_df = rank_values(
        make_df(spark, "key int, value int", rows), ["key"], "value"
    )

    def compute_expected(key, value):
        group_values = [other for other_key, other in rows if other_key == key]
        return (
            key,
            value,
            group_values.count(value),
            sum(other < value for other in group_values),
            len(group_values),
        )

    actual = collect_sorted_rows(ranked_df, "key", "value", "n", "n_below", "n_all")
    assert_same_rows(actual, [compute_expected(*row) for row in set(rows)])


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(1000, 1300)] + [
        (5000, n) for n in range(4800, 5200)
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [
        (7, 7),
        (8, None),
    ]

    components = {}
    for edge in edges:
        merged = set().union(
            *(components.get(node, {node}) for node in edge if node is not None)
        )
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        collect_sorted_rows(
            connected_components(make_df(spark, "a int, b int", edges))
        ),
        expected,
    )
