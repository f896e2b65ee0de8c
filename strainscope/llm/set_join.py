"""Cluster sets by exact Jaccard similarity without enumerating all similar pairs.

Two similar sets share one of their rarest elements (the prefix filter of Chaudhuri, Ganti and
Kaushik, 2006). Each such element's *hub* is the candidate set with the highest fraction of shared
elements, so similar sets always have a hub in common. A hub's sets are partitioned into tiles of
bounded size, and a T-occurrence search of each tile's inverted index finds the similarity edges.

Searches skip sets that are already connected to the query. The first pass searches within each tile,
with the hub as an extra query, which connects a large cluster of near-duplicates in linear time. The
second pass queries a hub's tiles with the sets that are still outside its largest group.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from strainscope.llm import arrays
from strainscope.llm.divide_skip import InvertedIndex
from strainscope.llm.rows import alias_columns
from strainscope.operators.components import connected_components
from strainscope.runtime import materialize, compute_num_partitions

# A set's weight is its element count plus a fixed overhead, so this bounds both elements and sets per tile.
TILE_WEIGHT = 1 << 17
_SET_WEIGHT = 64
_TILES_PER_TASK = 4


def _filter_shared_elements(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep each set's shared elements, rarest first, and drop sets with too few to reach the threshold."""
    postings = sets.select("node", "size", explode("elements").alias("element"))
    frequencies = materialize(postings.groupBy("element").count().filter("count > 1"))
    sorted_elements = sort_array(collect_list(struct("count", "element")))[
        "element"
    ].alias("elements")
    shared_postings = postings.join(frequencies, "element").repartition("node")
    filtered_sets = shared_postings.groupBy("node", "size").agg(sorted_elements)
    min_overlap = expr(
        f"(size * {threshold.numerator} - 1) div {threshold.denominator} + 1"
    )
    return filtered_sets.withColumn(
        "n_prefix", F.size("elements") - min_overlap + 1
    ).filter("n_prefix > 0")


def _group_by_hub(sets: DataFrame) -> DataFrame:
    """Return (hub, n_tiles, tile, node, weight) such that any two similar sets share a hub."""
    n_shared = F.size("elements")
    prefix = explode(F.slice("elements", 1, col("n_prefix").cast("int")))
    set_stats = alias_columns(
        typical=n_shared / col("size"), weight=n_shared + _SET_WEIGHT
    )
    postings = sets.select("node", *set_stats, prefix.alias("element"))
    hub_node = F.max(struct("typical", "node"))["node"].alias("hub")
    hubs = materialize(
        postings.groupBy("element").agg(hub_node, count("*").alias("n")).filter("n > 1")
    )
    members = materialize(
        postings.join(hubs, "element").select("hub", "node", "weight").distinct()
    )
    tile_counts = materialize(
        members.groupBy("hub").agg(ceil(F.sum("weight") / TILE_WEIGHT).alias("n_tiles"))
    )
    return members.join(tile_counts, "hub").withColumn(
        "tile", pmod(xxhash64("node"), "n_tiles")
    )


def _find_tile_edges(tile: pa.Table, threshold: Fraction) -> list[tuple[int, int]]:
    """Return enough edges to connect all similar groups in the tile. Indexed rows must come first."""
    size = arrays.numbers(tile, "size")
    group = arrays.numbers(tile, "group").copy()
    sets = arrays.column(tile, "elements")
    elements = sets.flatten().to_numpy()
    n_shared = sets.value_lengths().to_numpy()
    offsets = arrays.lengths_to_offsets(n_shared)
    is_pending = arrays.numbers(tile, "is_indexed").copy()
    index = InvertedIndex(elements[: offsets[is_pending.sum()]], n_shared[is_pending])
    overlap_ratio = threshold / (1 + threshold)
    edges = []
    queries = np.flatnonzero(arrays.numbers(tile, "is_query"))
    for query in queries[np.argsort(size[queries] / n_shared[queries], kind="stable")]:
        is_pending[query] = False
        min_overlap = -(
            -(size + size[query]) * overlap_ratio.numerator // overlap_ratio.denominator
        )
        is_candidate = (
            is_pending
            & (group != group[query])
            & (np.minimum(n_shared, n_shared[query]) >= min_overlap)
        )
        if is_candidate.any():
            query_elements = elements[offsets[query] : offsets[query + 1]]
            matches, overlaps = index.search(
                query_elements, int(min_overlap[is_candidate].min()), is_candidate
            )
            if len(
                matched_groups := np.unique(
                    group[matches[overlaps >= min_overlap[matches]]]
                )
            ):
                edges += [(group[query], other) for other in matched_groups]
                group[arrays.search_sorted(matched_groups, group)[1]] = group[query]
    return edges


def _find_group_edges(
    index_df: DataFrame, query_df: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges (a, b) between groups. Index rows stay in their tile; query rows probe their hub's other tiles."""
    other_tiles = explode(
        array_remove(sequence(lit(0), col("n_tiles") - 1), col("tile"))
    )
    probes = query_df.withColumn("tile", other_tiles).withColumn("is_query", lit(True))
    rows = (
        index_df.withColumn("is_indexed", lit(True))
        .unionByName(probes, True)
        .fillna(False)
    )
    total_weight = rows.agg(F.sum("weight")).first()[0] or 0
    n_tasks = compute_num_partitions(
        sets.sparkSession, total_weight, TILE_WEIGHT, _TILES_PER_TASK * TILE_WEIGHT
    )
    task_id = pmod(xxhash64("hub") % n_tasks + col("tile"), lit(n_tasks))
    tiles = rows.join(sets, "node").withColumn("task", task_id)

    def find_task_edges(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "descending") for name in ("hub", "tile", "is_indexed", "node")]
        )
        starts = np.flatnonzero(
            arrays.flag_changes(
                arrays.numbers(table, "hub"), arrays.numbers(table, "tile")
            )
        )
        edges = [
            edge
            for a, b in pairwise([*starts, len(table)])
            for edge in _find_tile_edges(table[a:b], threshold)
        ]
        return pa.table([*np.array(edges, np.int64).reshape(-1, 2).T], ["a", "b"])

    return materialize(
        tiles.groupBy("task").applyInArrow(find_task_edges, "a long, b long")
    )


def find_similar_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (node, leader) for each of the materialized sets (node, size, elements) that is similar to another.

    Two sets share an edge when their Jaccard similarity is at least ``threshold``. Nodes have the
    same leader if and only if they are in the same connected component.
    """
    sets = materialize(_filter_shared_elements(sets, threshold))
    members = materialize(_group_by_hub(sets))
    singletons = members.withColumns({"group": col("node"), "is_query": lit(True)})
    edges = _find_group_edges(
        singletons, singletons.filter("node = hub"), sets, threshold
    )
    components = connected_components(edges)

    multi_tile_members = members.filter("n_tiles > 1").join(components, "node", "left")
    grouped = materialize(
        multi_tile_members.withColumn("group", coalesce("leader", "node")).drop(
            "leader"
        )
    )
    sizes = grouped.groupBy("hub", "group").count()
    largest_groups = materialize(
        sizes.groupBy("hub").agg(
            F.max(struct("count", "group"))["group"].alias("group")
        )
    )
    unresolved_members = materialize(
        grouped.join(largest_groups, ["hub", "group"], "left_anti")
    )
    if unresolved_members.isEmpty():
        return components
    unresolved_hubs = materialize(unresolved_members.select("hub").distinct())
    index_df = grouped.join(unresolved_hubs, "hub").withColumn("is_query", lit(False))
    return connected_components(
        edges.union(_find_group_edges(index_df, unresolved_members, sets, threshold))
    )
