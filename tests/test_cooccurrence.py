"""Use brute-force references to test graph and set algorithms that are hard to express in SQL."""

import math
import random
import statistics
from collections import Counter
from itertools import combinations

import pytest

from strainscope.config import GENERIC_FAMILIES
from strainscope.operators import components, cooccurrence, grouping, itemsets, peeling
from strainscope.queries import kits, matrices
from strainscope.sources import tables
from tests.helpers import assert_rows, connected_components, fetch, hosts_by_family


@pytest.mark.parametrize(
    ("folder", "longest_basket"),
    [
        ("sample_dir", itemsets.MAX_BASKET_ITEMS),
        ("awkward_dir", 100),
        ("awkward_dir", 3),
    ],
)
def test_frequent_itemsets_match_brute_force(
    spark, request, monkeypatch, folder, longest_basket
):
    monkeypatch.setattr(itemsets, "MAX_BASKET_ITEMS", longest_basket)
    data_dir = request.getfixturevalue(folder)
    hosts = hosts_by_family(data_dir)
    all_hosts = set().union(*hosts.values())
    min_support = max(3, math.ceil(len(all_hosts) / 1000))

    def extend_itemset(prefix, prefix_hosts, candidates):
        frequent = [
            name
            for name in candidates
            if len(prefix_hosts & hosts[name]) >= min_support
        ]
        for i, name in enumerate(frequent):
            yield [*prefix, name], len(prefix_hosts & hosts[name])
            yield from extend_itemset(
                [*prefix, name], prefix_hosts & hosts[name], frequent[i + 1 :]
            )

    expected = extend_itemset([], all_hosts, sorted(set(hosts) - set(GENERIC_FAMILIES)))
    assert_rows(
        kits.frequent_family_sets(spark, data_dir),
        [row for row in expected if len(row[0]) > 1],
    )


def test_host_with_thousands_of_frequent_families_counts_toward_support(spark):
    rows = [
        (guid, f"f{n:04}")
        for n in range(3000)
        for guid in ("clone", f"a{n // 3}", f"b{n // 3}")
    ]
    result_df = itemsets.mine_frequent_family_sets(
        spark.createDataFrame(rows, "guid string, family string")
    )
    triples = (
        [f"f{n:04}" for n in range(start, start + 3)] for start in range(0, 3000, 3)
    )
    expected = [
        (list(s), 3)
        for triple in triples
        for size in (2, 3)
        for s in combinations(triple, size)
    ]
    assert_rows(result_df, expected)


def test_outbreaks_match_reference_connected_components(spark, data_dir):
    rare_family_hosts = [
        hosts for hosts in hosts_by_family(data_dir).values() if 2 <= len(hosts) <= 5
    ]
    expected = []
    for outbreak in connected_components(
        pair for hosts in rare_family_hosts for pair in combinations(hosts, 2)
    ):
        summary = (
            min(outbreak),
            len(outbreak),
            sum(hosts <= outbreak for hosts in rare_family_hosts),
        )
        expected += [(guid, *summary) for guid in outbreak]
    assert_rows(kits.outbreak_components(spark, data_dir), expected)


def test_contraction_alone_resolves_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_TASK_EDGES", 0)
    edges = [
        *((n, n + 1) for n in range(300)),
        *((1000, 1001 + n) for n in range(200)),
        (-5, -5),
    ]
    rows = components.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    actual = {
        frozenset(node for node, label in rows if label == leader)
        for leader in {row.leader for row in rows}
    }
    assert actual == connected_components(edges) and len(rows) == 503


def compute_two_core(edges):
    while True:
        host_degrees, family_degrees = Counter(e[0] for e in edges), Counter(
            e[1] for e in edges
        )
        remaining = [
            edge
            for edge in edges
            if host_degrees[edge[0]] >= 2 and family_degrees[edge[1]] >= 3
        ]
        if len(remaining) == len(edges):
            return remaining
        edges = remaining


def test_dense_core_matches_reference_k_core(spark, data_dir):
    assert_rows(
        matrices.dense_matrix_core(spark, data_dir),
        compute_two_core(fetch(data_dir, "FROM ratings")),
    )


@pytest.mark.parametrize("length", [2, 5000])
def test_k_core_cascades_removals_and_preserves_cycle(spark, length):
    biclique = [(host, family) for host in (-1, -2, -3) for family in (-1, -2)]
    cycle = [
        (host, -10 - n) for n in range(4) for host in (-1, -10 - n, -10 - (n + 1) % 4)
    ]
    chain = [(host, family) for host in range(length) for family in (host, host + 1)]
    support_edges = [(-1, family) for family in range(length + 1)] + [(-2, length)]
    ratings = [(*edge, 1, False) for edge in biclique + cycle + chain + support_edges]
    assert_rows(
        peeling.compute_k_core(tables.RATINGS.of(spark, ratings)),
        ratings[: len(biclique + cycle)],
    )


def test_shared_host_counts_are_exact_for_large_and_duplicate_baskets(
    spark, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "WIDE_HOST_FAMILIES", 6)
    monkeypatch.setattr(grouping, "TILE_ITEMS", 5)
    rng = random.Random(1)
    basket_sizes = [40, 35, 30, 30, 20, 12, *[4] * 30]
    baskets = [
        sorted(rng.sample([f"f{n}" for n in range(40)], size)) for size in basket_sizes
    ]
    baskets += [baskets[4]] * 3
    rows = [
        (f"h{host}", family) for host, basket in enumerate(baskets) for family in basket
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    result_df = cooccurrence.count_shared_hosts(
        spark.createDataFrame(rows, "guid string, family string")
    )
    expected = [(*pair, n) for pair, n in counts.items() if n >= 3]
    assert_rows(result_df.select("family_a", "family_b", "n_both"), expected)


def test_exact_median_across_ranges(spark):
    rng = random.Random(2)
    choices = [-(10**9), -70_000, -1, 0, 1, 65_535, 65_536, 10**12]
    groups = {key: rng.choices(choices, k=rng.randint(1, 9)) for key in range(80)}
    counts = [
        (key, float(v), n) for key in groups for v, n in Counter(groups[key]).items()
    ]
    histogram_df = spark.createDataFrame(counts, "key int, value double, n bigint")
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_rows(grouping.exact_median(histogram_df, ["key"], "value"), expected)
