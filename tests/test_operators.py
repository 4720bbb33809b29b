"""Check the distributed operators against plain Python, using skewed data whose hot key spans many blocks."""

import random
from itertools import accumulate, combinations, groupby
from statistics import median_low

import pytest

from tests.brute_force import components_of, is_one_edit_apart
from tests.support import assert_same_rows, collect_tuples
from tillbook.operators import joins, ordered
from tillbook.operators.components import connected_components
from tillbook.operators.hierarchy import roll_up
from tillbook.operators.near_match import find_one_edit_pairs


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame and its rows, grouped by key and ordered by step."""
    rng = random.Random(7)
    rows = [
        (rng.choice(["hot"] * 8 + [None] * 3 + list("abc")), step, rng.randint(-9, 9))
        for step in range(200)
    ]
    groups = [
        list(group)
        for _, group in groupby(
            sorted(rows, key=lambda row: str(row[0])), lambda row: row[0]
        )
    ]
    return (
        spark.createDataFrame(
            rng.sample(rows, len(rows)), "key string, step int, value int"
        ),
        groups,
    )


def test_row_numbers_are_consecutive_with_nulls_first(skewed, as_if_large):
    df, groups = skewed
    expected = [
        (*row, row_number) for row_number, row in enumerate(sum(groups, []), start=1)
    ]
    assert_same_rows(ordered.with_row_number(df, ["key", "step"], "position"), expected)


def test_previous_rows_are_found_across_blocks(skewed, as_if_large):
    df, groups = skewed
    lagged_df = ordered.with_previous_row(df, ["key"], ["step"], ["step"])
    expected = [
        (row[1], prev_row and prev_row[1])
        for rows in groups
        for row, prev_row in zip(rows, [None, *rows])
    ]
    assert_same_rows(lagged_df.selectExpr("step", "previous.step AS before"), expected)


@pytest.mark.parametrize(
    ("operator", "combine"),
    [(ordered.with_running_sum, None), (ordered.with_running_max, max)],
)
def test_running_aggregates_carry_across_blocks(skewed, as_if_large, operator, combine):
    df, groups = skewed
    expected = []
    for rows in groups:
        running_values = list(accumulate([row[2] for row in rows], combine))
        expected += [
            (*row, running_value, running_values[-1])
            for row, running_value in zip(rows, running_values)
        ]
    assert_same_rows(operator(df, ["key"], ["step"], "value"), expected)


def test_medians_are_exact(skewed, as_if_large):
    df, groups = skewed
    medians_df = ordered.lower_medians(ordered.cumulative_counts(df, ["key"], "value"))
    assert_same_rows(
        medians_df.select("key", "value"),
        [(rows[0][0], median_low(r[2] for r in rows)) for rows in groups],
    )


@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_does_not_drop_or_duplicate_rows(
    spark, skewed, as_if_large, match_nulls
):
    df, groups = skewed
    names = {"hot": "H", "a": "A", None: "missing", "unused": "U"}
    joined_df = joins.join_dimension(
        df,
        spark.createDataFrame(names.items(), "key string, name string"),
        ["key"],
        match_nulls,
    )
    expected_names = names if match_nulls else names | {None: None}
    assert_same_rows(
        joined_df,
        [(*row, expected_names.get(row[0])) for rows in groups for row in rows],
    )


def test_salting_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    joined_df = joins.join_dimension(
        skewed[0],
        spark.createDataFrame([("hot", "H")], "key string, name string"),
        ["key"],
    )
    rows = collect_tuples(joined_df.selectExpr("name", "spark_partition_id()"))
    assert len({partition_id for name, partition_id in rows if name}) >= 4


def test_broadcast_size_estimate_includes_string_bytes(spark):
    assert (
        joins.size_in_bytes(
            spark.createDataFrame([(1, "é" * 500), (2, None)], "id int, name string")
        )
        == 1048
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, monkeypatch):
    # Lower the threshold so that only the later iterations are small enough to broadcast.
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 3000)
    rng = random.Random(3)
    edges = (
        [(node, node + 1) for node in range(120)]
        + [(200, leaf) for leaf in range(201, 300)]
        + [(5, 4), (999, 999)]
    )
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    rows = collect_tuples(
        connected_components(spark.createDataFrame(edges, "left bigint, right bigint"))
    )
    assert len(rows) == len(dict(rows))
    components = {
        frozenset(node for node, label in rows if label == component_id)
        for _, component_id in rows
    }
    assert components == components_of(edges)


def test_one_edit_pairs_yield_same_components_as_brute_force(spark):
    rng = random.Random(5)
    texts = sorted(
        {"".join(rng.choices("abé𝒜", k=rng.randint(3, 7))) for _ in range(250)}
    )
    edges = collect_tuples(
        find_one_edit_pairs(
            spark.createDataFrame(zip(texts, texts), "node string, text string")
        )
    )
    assert all(is_one_edit_apart(*edge) for edge in edges)
    assert components_of(edges) == components_of(
        pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)
    )


@pytest.mark.parametrize(
    "shape", ["deep chain", "random with cycles", "cycle with tails"]
)
def test_roll_up_counts_every_descendant_once(spark, shape):
    rng = random.Random(11)
    parents = {
        "deep chain": {node: node - 1 if node else None for node in range(70)},
        "random with cycles": {
            node: node // 12 * 12 + rng.randrange(13) for node in range(240)
        },
        "cycle with tails": {
            node: (node + 8) % 37 if node < 37 else rng.randrange(node)
            for node in range(150)
        },
    }[shape]
    subtrees = {node: [] for node in parents}
    for descendant in parents:
        path = [descendant]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        for depth, ancestor in enumerate(path):
            subtrees[ancestor].append((depth, descendant * descendant))

    rows = [(node, parent, node * node) for node, parent in parents.items()]
    totals_df = roll_up(
        spark.createDataFrame(rows, "node bigint, parent bigint, worth bigint"),
        ["worth"],
    )
    assert_same_rows(
        totals_df,
        [
            (node, max(subtree)[0], sum(value for _, value in subtree))
            for node, subtree in subtrees.items()
        ],
    )
