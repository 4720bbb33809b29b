"""Roll-up aggregation over hierarchies that may be deep or contain cycles."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from tillbook.operators.frames import union_by_name
from tillbook.operators.joins import fits_broadcast, join_dimension
from tillbook.operators.ordered import with_running_max
from tillbook.storage.scratch import stage


def roll_up(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum `measures` over each `node` and all its descendants, counting each node once.

    `depth` is the distance in edges to the farthest descendant. A node with a null or unknown `parent` is a root.
    Measures must not be null.

    Uses pointer doubling to avoid materialising ancestor-descendant pairs. Each pass doubles the distance covered and
    keeps one row per node, so a hierarchy of depth d takes about log2(d) passes.
    """
    state = stage(
        nodes.select(
            "node",
            "parent",
            *measures,
            *[col(measure).alias(f"own_{measure}") for measure in measures],
            lit(0).cast("bigint").alias("depth"),
            col("parent").alias("ancestor"),
            lit(True).alias("growing"),
            col("node").alias("least_above"),
            lit(0).cast("bigint").alias("links_to_least"),
        )
    )
    # Nodes with no new descendants and no remaining ancestor to contribute to are excluded from later passes.
    is_active = col("growing") | isnotnull("ancestor")
    converged, can_broadcast = [], False
    for iteration in count():
        can_broadcast = can_broadcast or fits_broadcast(state)
        state = stage(
            _pointer_doubling_step(state, measures, 2**iteration, can_broadcast)
        )
        any_growing, any_changed = state.agg(
            bool_or("growing"), bool_or("changed")
        ).first()
        if not (any_growing and any_changed):
            break
        converged.append(state.filter(~is_active))
        state = state.filter(is_active)

    # At convergence, the nodes that are still gaining descendants are exactly those on a cycle.
    tree_totals = union_by_name([*converged, state.filter(~col("growing"))]).select(
        "node", "depth", *measures
    )
    return (
        tree_totals.unionByName(_roll_up_cycles(state, measures))
        if any_growing
        else tree_totals
    )


def _pointer_doubling_step(
    state: DataFrame, measures: Sequence[str], distance: int, can_broadcast: bool
) -> DataFrame:
    """Double the range of the totals (under `distance` edges down) and the `ancestor` pointer (`distance` edges up).

    A node is `growing` if it has a descendant exactly `distance` edges below it. `least_above` is the minimum node on
    the ancestor path so far. For nodes on a cycle, it eventually identifies that cycle.
    """
    descendant_totals = (
        state.filter(col("ancestor").isNotNull())
        .groupBy(col("ancestor").alias("node"))
        .agg(
            (F.max("depth") + distance).alias("below_depth"),
            *[F.sum(measure).alias(f"below_{measure}") for measure in measures],
        )
    )
    ancestors = state.select(
        col("node").alias("ancestor"),
        col("ancestor").alias("next_ancestor"),
        col("least_above").alias("next_least"),
        (col("links_to_least") + distance).alias("links_to_next_least"),
    )
    is_growing = col("below_depth").isNotNull()
    has_new_min = coalesce(col("next_least") < col("least_above"), lit(False))
    return (
        join_dimension(state, ancestors, ["ancestor"], known_to_fit=can_broadcast)
        .join(descendant_totals, "node", "left")
        .select(
            "node",
            "parent",
            *[
                (col(name) + coalesce(f"below_{name}", lit(0))).alias(name)
                for name in measures
            ],
            *[f"own_{measure}" for measure in measures],
            coalesce("below_depth", "depth").alias("depth"),
            col("next_ancestor").alias("ancestor"),
            is_growing.alias("growing"),
            least("least_above", "next_least").alias("least_above"),
            when(has_new_min, col("links_to_next_least"))
            .otherwise(col("links_to_least"))
            .alias("links_to_least"),
            ((is_growing != col("growing")) | (is_growing & has_new_min)).alias(
                "changed"
            ),
        )
    )


def _roll_up_cycles(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Roll up nodes on cycles. Each node's totals cover its whole cycle and all subtrees attached to that cycle."""
    cycle_nodes = state.filter("growing")
    own_values = cycle_nodes.select(
        "node",
        lit(0).alias("depth"),
        *[col(f"own_{name}").alias(name) for name in measures],
    )
    subtrees = state.filter(~col("growing")).select(
        col("parent").alias("node"), (col("depth") + 1).alias("depth"), *measures
    )
    sums = [F.sum(measure).alias(measure) for measure in measures]
    branches = (
        own_values.unionByName(subtrees)
        .groupBy("node")
        .agg(F.max("depth").alias("height"), *sums)
    )

    # A cycle is identified by its minimum node, and a member's position (`place`) is its distance to that node.
    positions = cycle_nodes.select(
        "node", col("least_above").alias("cycle"), col("links_to_least").alias("place")
    )
    members = stage(positions.join(branches, "node"))
    cycle_totals = members.groupBy("cycle").agg(F.count("*").alias("length"), *sums)

    # A path from a branch at an earlier position wraps around past the minimum node, which adds the cycle length.
    # Each member's probe row sorts at 2 * place, just before its value row, so its running max excludes its own value.
    probe_rows = members.select(
        "node", "cycle", "place", (2 * col("place")).alias("turn")
    )
    value_rows = members.select(
        "cycle",
        (2 * col("place") + 1).alias("turn"),
        (col("height") + col("place")).alias("to_least"),
    )
    running_maxima = with_running_max(
        probe_rows.unionByName(value_rows, allowMissingColumns=True),
        ["cycle"],
        ["turn"],
        "to_least",
    )
    longest_path = greatest(col("overall"), col("running") + col("length"))
    return join_dimension(
        running_maxima.filter(col("node").isNotNull()), cycle_totals, ["cycle"]
    ).select("node", (longest_path - col("place")).alias("depth"), *measures)
