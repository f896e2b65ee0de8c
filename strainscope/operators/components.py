"""Compute the connected components of a graph from its edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from strainscope.functions import kernels
from strainscope.runtime import materialize

# Once the contracted graph has at most this many edges, it is solved in a single task.
MAX_TASK_EDGES = 200_000


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Return (node, leader), where the leader has the lowest hash among the node and its neighbours."""
    directed_edges = array(
        struct(col("a").alias("node"), col("b").alias("neighbor")),
        struct(col("b").alias("node"), col("a").alias("neighbor")),
    )
    node_candidate, neighbor_candidate = (
        struct(
            xxhash64(lit(iteration), endpoint).alias("draw"),
            col(endpoint).alias("leader"),
        )
        for endpoint in ("node", "neighbor")
    )
    leader = F.min(least(node_candidate, neighbor_candidate))["leader"].alias("leader")
    return edges.select(inline(directed_edges)).groupBy("node").agg(leader)


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    relabeled = edges.join(leaders.toDF("a", "x"), "a").join(
        leaders.toDF("b", "y"), "b"
    )
    endpoints = least("x", "y").alias("a"), greatest("x", "y").alias("b")
    return relabeled.filter(col("x") != col("y")).select(*endpoints).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, leader) for each node in the (a, b) edges; ``leader`` identifies its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges nodes into
    a neighbour and shrinks the graph by a constant factor, so even a long chain takes O(log n)
    iterations. High-degree nodes cause no skew because leader selection is aggregated map-side.
    """
    edges = materialize(edges.select("a", "b"))
    node_type = edges.schema["a"].dataType.simpleString()
    levels = []
    for iteration in count():
        levels.append(materialize(_select_representatives(edges, iteration)))
        edges = materialize(_contract_edges(edges, levels[-1]))
        if edges.count() <= MAX_TASK_EDGES:
            break
    leaders = edges.groupBy(lit(True)).applyInArrow(
        kernels.component_leaders, f"node {node_type}, leader {node_type}"
    )
    for level in reversed(levels):
        joined = level.join(leaders.toDF("leader", "later"), "leader", "left")
        leaders = materialize(
            joined.select("node", coalesce("later", "leader").alias("leader"))
        )
    return leaders
