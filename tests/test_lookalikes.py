"""Tests for fuzzy grouping of segment names, checked against brute-force pairwise comparison."""

import random
import time
from itertools import combinations

from ratebook.operators.lookalikes import segment_name_groups
from tests.bulletins import make_segment_rate_row
from tests.helpers import make_df, collect_sorted_rows


def get_lookalike_groups(spark, names):
    rows = [make_segment_rate_row(202401, label=name) for name in names]
    groups_df = segment_name_groups(make_df(spark, "stored_segment_rates", rows))
    return collect_sorted_rows(groups_df, "segmento_credito", "canonical", "group_size")


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return (
            sum(left_char != right_char for left_char, right_char in zip(left, right))
            == 1
        )
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_fuzzy_groups_match_brute_force(spark, many_partitions):
    rng = random.Random(0)
    letters = "AB\N{DESERET CAPITAL LETTER LONG I}"
    names = {"".join(rng.choices(letters, k=rng.randrange(4, 10))) for _ in range(250)}

    groups = {name: {name} for name in names}
    for left, right in combinations((name for name in names if len(name) >= 5), 2):
        if is_one_edit_apart(left, right):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    expected = sorted((name, min(group), len(group)) for name, group in groups.items())
    assert len({size for *_, size in expected}) > 3
    assert get_lookalike_groups(spark, names) == expected


def test_long_names_are_compared_in_linear_time_without_truncation(spark):
    name = "".join(random.Random(1).choices("ABCDEFG", k=150_000))
    start_time = time.monotonic()
    actual = get_lookalike_groups(spark, [name, name + "X", name[:-2] + "YZ"])
    assert [size for *_, size in actual] == [2, 2, 1]
    assert time.monotonic() - start_time < 60
