"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillbook.operators.joins import fits_broadcast, join_dimension
from tillbook.storage.scratch import stage, temporary_stages

_ORDERED_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node in `edges` (`left`, `right`) with a `component`, a representative node of its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Each pass merges every node into its lowest-hash neighbour, shrinking the graph by a constant factor on average.
    A chain therefore takes a logarithmic number of passes, and no component is ever collected. The first passes
    rank by node value instead of hash, which collapses the common cases, stars and cliques, immediately.
    """
    with temporary_stages(edges.sparkSession) as stage_temp:
        edges = stage_temp(edges)
        # The node count only decreases, so once one pass's targets can be broadcast, all later ones can too.
        passes, can_broadcast = [], False
        while not passes or not edges.isEmpty():
            targets = stage_temp(_choose_merge_targets(edges, seed=len(passes)))
            can_broadcast = can_broadcast or fits_broadcast(targets)
            passes.append((targets, can_broadcast))
            edges = stage_temp(_contract_edges(edges, targets, can_broadcast))

        components, can_broadcast = passes.pop()
        for targets, can_broadcast_targets in reversed(passes):
            joined = join_dimension(
                targets,
                components.toDF("component", "final"),
                ["component"],
                known_to_fit=can_broadcast,
            )
            components = joined.select(
                "node", coalesce("final", "component").alias("component")
            )
            can_broadcast = can_broadcast_targets
            if not can_broadcast:
                components = stage_temp(components)
        return stage(components)


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node: str) -> Column:
        return xxhash64(node, lit(seed)) if seed >= _ORDERED_PASSES else col(node)

    left_ranks_lower = rank("left") < rank("right")
    candidates = edges.select(
        explode(array("left", "right")).alias("node"),
        when(left_ranks_lower, col("left")).otherwise(col("right")).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        min_by("offer", rank("offer")).alias("component")
    )


def _contract_edges(
    edges: DataFrame, targets: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Map edge endpoints to their merge targets, dropping self-loops and duplicate edges."""
    for side in ("left", "right"):
        edges = join_dimension(
            edges,
            targets.toDF(side, f"merged_{side}"),
            [side],
            known_to_fit=can_broadcast,
        )
    endpoints = col("merged_left"), col("merged_right")
    remaining_edges = edges.filter(endpoints[0] != endpoints[1])
    return remaining_edges.select(
        least(*endpoints).alias("left"), greatest(*endpoints).alias("right")
    ).distinct()
