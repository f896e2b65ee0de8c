"""Compute the k-core of the bipartite host-family graph by iteratively removing low-degree nodes."""

from collections.abc import Mapping
from itertools import cycle, permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from strainscope.config import MIN_HOSTS
from strainscope.operators.components import connected_components
from strainscope.runtime import materialize

# Iterations between searches for cascading removals. Typical matrices converge in a few iterations.
CASCADE_SEARCH_INTERVAL = 8


def _find_cascading_removals(
    cells: DataFrame, degrees: Mapping[str, DataFrame], min_degrees: Mapping[str, int]
) -> DataFrame:
    """Return (side, id) for the nodes in removal cascades triggered by nodes below their minimum degree.

    A node at exactly its minimum is removed along with any neighbor, so a connected component of them
    is removed together. Finding it takes logarithmically many steps rather than one iteration per edge.
    """
    node_exprs = {side: f"concat('{side}:', {side}) AS node" for side in min_degrees}
    edges = cells
    low_degree_nodes = []
    for side, min_degree in min_degrees.items():
        edges = edges.join(
            degrees[side].filter(col("degree") <= min_degree), side, "left_semi"
        )
        low_degree_nodes.append(
            degrees[side]
            .filter(col("degree") < min_degree)
            .selectExpr(node_exprs[side])
        )
    components = connected_components(
        edges.selectExpr(*node_exprs.values()).toDF("a", "b")
    )
    removals = components.join(
        components.join(DataFrame.union(*low_degree_nodes), "node"),
        "leader",
        "left_semi",
    )
    return removals.selectExpr(
        "split(node, ':')[0] AS side", "bigint(split(node, ':')[1]) AS id"
    )


def _decrement_degrees(
    degrees: DataFrame, side: str, decrements: DataFrame
) -> DataFrame:
    """Decrement each id's degree once per occurrence in ``decrements``."""
    joined = degrees.join(decrements.groupBy(side).count(), side, "left")
    return materialize(joined.selectExpr(side, "degree - coalesce(count, 0) AS degree"))


def compute_k_core(
    cells: DataFrame, min_hosts: int = MIN_HOSTS, min_families: int = 2
) -> DataFrame:
    """Return the largest subset of cells in which every family and host meets its minimum degree.

    Alternately removes families and hosts below their minimum until none remain. Degrees are computed
    once and updated incrementally: each iteration looks up only the cells of the removed ids and
    decrements their neighbors' degrees.
    """
    min_degrees = {"family_id": min_hosts, "host_id": min_families}
    degrees = {
        side: materialize(cells.groupBy(side).agg(count("*").alias("degree")))
        for side in min_degrees
    }
    for iteration, (side, other) in enumerate(cycle(permutations(min_degrees)), 1):
        is_below_min = col("degree") < min_degrees[side]
        removed, degrees[side] = degrees[side].filter(is_below_min), degrees[
            side
        ].filter(~is_below_min)
        if (
            iteration > 1
            and removed.isEmpty()
            and degrees[other].filter(col("degree") < min_degrees[other]).isEmpty()
        ):
            break
        degrees[other] = _decrement_degrees(
            degrees[other], other, cells.join(materialize(removed), side, "left_semi")
        )
        if iteration % CASCADE_SEARCH_INTERVAL == 0:
            cascade_nodes = materialize(
                _find_cascading_removals(cells, degrees, min_degrees)
            )
            for cascade_side in min_degrees:
                cascade_ids = cascade_nodes.filter(
                    col("side") == cascade_side
                ).selectExpr(f"id AS {cascade_side}")
                degrees[cascade_side] = _decrement_degrees(
                    degrees[cascade_side], cascade_side, cascade_ids
                )
    core = cells
    for side, remaining in degrees.items():
        core = core.join(remaining, side, "left_semi")
    return core.select(*cells.columns)
