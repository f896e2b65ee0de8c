"""Approximate queries stay within their documented error bounds."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from strainscope.operators import neighbors, search, sketches
from strainscope.operators.matching import ClusterMatcher
from strainscope.operators.prepare import union_logs
from strainscope.queries import estimates, shared_sql
from strainscope.sources import tables
from tests.helpers import (
    fetch,
    hosts_by_family,
    collect_sorted_rows,
    squared_distances,
    load_vectors,
)


def assert_counts_close(estimated, exact):
    estimated = np.array(estimated)
    exact = np.array(exact)
    error = np.abs(estimated - exact)
    assert (error <= np.maximum(0.05 * exact, 2)).mean() >= 0.99
    assert (error <= np.maximum(0.15 * exact, 4)).all() and (estimated >= 1).all()


def test_approx_family_prevalence(spark, data_dir):
    result = sorted(estimates.approx_family_prevalence(spark, data_dir).collect())
    statement = f"WITH {shared_sql.IDENTIFIED_DETECTIONS} SELECT family, count(*), count(DISTINCT guid) FROM seen GROUP BY 1"
    exact = sorted(fetch(data_dir, statement))
    assert [row[:2] for row in result] == [row[:2] for row in exact]
    assert_counts_close([row[2] for row in result], [row[2] for row in exact])


def test_approx_cluster_reach(spark, data_dir):
    result = sorted(estimates.approx_cluster_reach(spark, data_dir).collect())
    statement = f"""
        WITH {shared_sql.MATCHES}
        SELECT DISTINCT line_no, ts // 604800 - (ts % 604800 < 0)::BIGINT AS week,
               count(*) OVER (PARTITION BY line_no, week),
               count(DISTINCT guid) OVER (PARTITION BY line_no, week),
               count(DISTINCT guid) OVER (PARTITION BY line_no ORDER BY week)
        FROM matches WHERE ts IS NOT NULL
    """
    exact = sorted(fetch(data_dir, statement))
    assert [row[:3] for row in result] == [row[:3] for row in exact]
    assert_counts_close([row[3:] for row in result], [row[3:] for row in exact])


def test_weekly_sketches_stay_small_and_merge_over_week_range(spark):
    # Four weeks of 60,000 hosts each; every week shares half of its hosts with the next.
    detections = spark.range(240_000).selectExpr(
        "string(id % 60000 + 30000 * (id div 60000)) AS guid",
        "604800 * (id div 60000) AS ts",
        "'A' AS signature",
    )
    report = spark.createDataFrame(
        [(1, ["A"])], "cluster_id bigint, families array<string>"
    )
    weekly_sketches = sketches.build_weekly_reach_sketches(
        detections, ClusterMatcher(report)
    )
    assert weekly_sketches.agg(F.max(length("hosts"))).first()[0] < 9000
    ((_, n_detections, approx_hosts),) = sketches.estimate_reach_between(
        weekly_sketches, 1, 2
    ).collect()
    assert n_detections == 120_000 and approx_hosts == pytest.approx(90_000, rel=0.05)


def assert_heavy_hitters(result, exact):
    total = sum(exact.values())
    assert {name for name in exact if exact[name] >= total / 1000} <= {
        row[0] for row in result
    }
    for name, estimate, n_total in result:
        assert n_total == total and exact[name] >= total / 2000
        assert abs(estimate - exact[name]) <= total / 2000


def test_approx_heavy_signatures(spark, data_dir):
    statement = "SELECT signature, count(*) FROM detections WHERE signature IS NOT NULL GROUP BY 1"
    assert_heavy_hitters(
        collect_sorted_rows(estimates.approx_heavy_signatures(spark, data_dir)),
        dict(fetch(data_dir, statement)),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.shuffle.partitions", "11")
    signature_expr = "string(if(id % 2 = 0, -id, int(sqrt(id % 100000))))"
    detections = spark.range(0, 600_000, 1, 6).selectExpr(
        f"{signature_expr} AS signature"
    )
    exact = dict(detections.groupBy("signature").count().toPandas().to_numpy())
    result = collect_sorted_rows(sketches.find_heavy_hitter_signatures(detections))
    assert len(result) > 100
    assert_heavy_hitters(result, exact)


def test_approx_similar_families(spark, data_dir):
    hosts = {
        family: guids
        for family, guids in hosts_by_family(data_dir).items()
        if len(guids) >= 3
    }
    expected = {
        (a, b): jaccard
        for a, b in combinations(sorted(hosts), 2)
        if (jaccard := len(hosts[a] & hosts[b]) / len(hosts[a] | hosts[b])) >= 0.5
    }
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            estimates.approx_similar_families(spark, data_dir)
        )
    }
    assert actual.items() <= expected.items() and len(actual) >= 0.9 * len(expected) > 0
    assert all(pair in actual for pair in expected if expected[pair] == 1)


def test_large_families_are_compared_by_minhash_signature(spark):
    host_ranges = {
        "a": (0, 6000),
        "alias": (0, 6000),
        "most": (1500, 6000),
        "some": (4800, 9000),
    }
    family_dfs = (
        spark.range(*host_ranges[name]).selectExpr(
            "string(id) guid", f"'{name}' family"
        )
        for name in host_ranges
    )
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            sketches.find_similar_families(union_logs(*family_dfs))
        )
    }
    assert actual == pytest.approx(
        {("a", "alias"): 1, ("a", "most"): 0.75, ("alias", "most"): 0.75}, abs=0.1
    )


def assert_approximate_neighbors(result, ids, points):
    distances = squared_distances(points, points)
    np.fill_diagonal(distances, np.inf)
    n_neighbors = min(5, len(ids) - 1)
    index_by_id = {id_: n for n, id_ in enumerate(ids)}
    result = sorted(result.collect())
    assert [row[:2] for row in result] == [
        (id_, n + 1) for id_ in ids for n in range(n_neighbors)
    ]
    assert result == sorted(
        result, key=lambda row: (row.host_id, row.sq_dist, row.neighbor_id)
    )
    assert len({(row.host_id, row.neighbor_id) for row in result}) == len(result)
    exact_distances = np.array(
        [
            distances[index_by_id[row.host_id], index_by_id[row.neighbor_id]]
            for row in result
        ]
    )
    assert [row.sq_dist for row in result] == pytest.approx(exact_distances)
    kth_distances = np.sort(distances, axis=1)[:, n_neighbors - 1].repeat(n_neighbors)
    assert (exact_distances <= kth_distances).mean() >= 0.8


def test_approx_nearest_hosts(spark, data_dir):
    assert_approximate_neighbors(
        estimates.approx_nearest_hosts(spark, data_dir),
        *load_vectors(data_dir, "host_factors"),
    )


@pytest.mark.parametrize("n_hosts", [3, 1500])
def test_approx_nearest_hosts_on_random_vectors_with_duplicates(
    spark, monkeypatch, n_hosts
):
    monkeypatch.setattr(search, "TILE_ROWS", 200)
    points = np.random.default_rng(3).normal(size=(n_hosts, 20))
    points[::3] = points[0]
    vectors = tables.HOST_FACTORS.of(spark, enumerate(points.tolist()))
    assert_approximate_neighbors(
        neighbors.approx_nearest_hosts(vectors), list(range(n_hosts)), points
    )


def test_approx_repeat_quantiles(spark, data_dir):
    statement = "SELECT family_id, list(n_detections ORDER BY n_detections) FROM ratings GROUP BY 1"
    exact = dict(fetch(data_dir, statement))
    result = estimates.approx_repeat_quantiles(spark, data_dir).collect()
    assert sorted(row.family_id for row in result) == sorted(exact)
    for row in result:
        values = exact[row.family_id]
        assert (row.n_hosts, row.max_detections) == (len(values), values[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.01 * len(values) + 1
            )
