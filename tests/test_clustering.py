"""Test k-means against NumPy: exact results for fixed initial centers, invariants for random initialization."""

from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import Broadcast

from strainscope.config import GENERIC_FAMILIES
from strainscope.operators import kmeans
from strainscope.queries import clustering, runs
from strainscope.sources import tables
from tests.helpers import (
    assert_kmeans_converged,
    assert_rows,
    fetch,
    squared_distances,
    total_sum_of_squares,
    load_vectors,
)


def noise_flags_by_member(data_dir):
    sql = "SELECT family_id, family, count(*) FROM ratings NATURAL JOIN family_index GROUP BY ALL"
    return {
        id_: n < 3 or name in GENERIC_FAMILIES for id_, name, n in fetch(data_dir, sql)
    }


def is_reported(family_ids, noise_flags):
    flags = [noise_flags[id_] for id_ in family_ids if id_ in noise_flags]
    return len(flags) >= 2 and not any(flags)


def test_refined_centers_match_lloyds_algorithm(spark, data_dir):
    _, points = load_vectors(data_dir, "family_factors")
    ids, centers = load_vectors(data_dir, "centers")
    labels, previous = np.zeros(0), None
    while not np.array_equal(labels, previous):
        previous, labels = labels, squared_distances(points, centers).argmin(axis=1)
        for label in np.unique(labels):
            centers[label] = points[labels == label].mean(axis=0)
    expected = [
        (
            id_,
            center.tolist(),
            int(mask.sum()),
            float(np.square(points[mask] - center).sum()),
        )
        for label, (id_, center) in enumerate(zip(ids, centers))
        for mask in [labels == label]
    ]
    assert_rows(clustering.refine_centers(spark, data_dir), expected)


def test_ties_between_identical_centers_resolve_to_lowest_id(spark):
    point = [0.1, 0.7]
    vectors_df = tables.FAMILY_FACTORS.of(spark, [(n, point) for n in range(1000)])
    centers_df = tables.CENTERS.of(spark, [(n, point) for n in range(9)])
    refined_df = kmeans.refine_centers(vectors_df, centers_df, "family_id", max_iter=4)
    assert_rows(refined_df, [(n, point, 0 if n else 1000, 0.0) for n in range(9)])


def test_refine_centers_destroys_every_broadcast(spark):
    vectors_df = tables.FAMILY_FACTORS.of(spark, [(n, [float(n)]) for n in range(8)])
    centers_df = tables.CENTERS.of(spark, [(0, [0.0]), (1, [1.0])])
    with (
        patch.object(
            spark.sparkContext, "broadcast", wraps=spark.sparkContext.broadcast
        ) as broadcast_spy,
        patch.object(
            Broadcast, "destroy", autospec=True, side_effect=Broadcast.destroy
        ) as destroy_spy,
    ):
        refined_df = kmeans.refine_centers(vectors_df, centers_df, "family_id")
    assert destroy_spy.call_count == broadcast_spy.call_count > 2
    assert_rows(refined_df, [(0, [1.5], 4, 5.0), (1, [5.5], 4, 5.0)])


def test_silhouette_scores_match_pairwise_definition(spark, data_dir):
    _, points = load_vectors(data_dir, "family_factors")
    ids, centers = load_vectors(data_dir, "centers")
    center_indices, labels = np.unique(
        squared_distances(points, centers).argmin(axis=1), return_inverse=True
    )
    sizes = np.bincount(labels)
    scores = defaultdict(list)
    for point, label in zip(points, labels):
        sums = np.bincount(labels, np.square(points - point).sum(axis=1))
        intra_dist = sums[label] / max(sizes[label] - 1, 1)
        inter_dist = np.delete(sums / sizes, label).min()
        score = (
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if sizes[label] > 1
            else 0.0
        )
        scores[ids[center_indices[label]]].append(score)
    expected = [
        (id_, len(cluster_scores), float(np.mean(cluster_scores)))
        for id_, cluster_scores in scores.items()
    ]
    assert_rows(clustering.cluster_silhouette(spark, data_dir), expected)


def test_fitted_centers_match_cluster_means(spark, data_dir):
    result = sorted(clustering.fit_family_centers(spark, data_dir).collect())
    _, points = load_vectors(data_dir, "family_factors")
    assert [row.cluster_id for row in result] == list(range(len(result))) and len(
        result
    ) <= 1600
    distances = squared_distances(points, np.array([row.center for row in result]))
    labels = distances.argmin(axis=1)
    for row in result:
        mask = labels == row.cluster_id
        assert (row.n_families, row.sse) == pytest.approx(
            (mask.sum(), distances[mask, row.cluster_id].sum())
        )
        assert (
            not mask.any()
            or np.linalg.norm(points[mask].mean(axis=0) - row.center) <= 1e-3
        )
    assert sum(row.sse for row in result) <= total_sum_of_squares(points) / 5


def test_stage_three_ranks_only_reportable_clusters(spark, sample_dir):
    result = sorted(runs.cluster_families(spark, sample_dir).collect())
    ids, points = load_vectors(sample_dir, "family_factors")
    assert [row.family_id for row in result] == ids
    sq_dists = assert_kmeans_converged(points, [row.cluster_id for row in result])
    assert [row.sq_dist for row in result] == pytest.approx(sq_dists, abs=1e-6)
    assert sq_dists.sum() <= total_sum_of_squares(points) / 5

    noise_flags = noise_flags_by_member(sample_dir)
    members = defaultdict(dict)
    for row in result:
        if row.family_id in noise_flags:
            members[row.cluster_id][row.family_id] = row.sq_dist
    reported = sorted(
        (sum(m.values()), cluster)
        for cluster, m in members.items()
        if is_reported(m, noise_flags)
    )
    ranks = {
        id_: rank
        for rank, (_, cluster) in enumerate(reported, 1)
        for id_ in members[cluster]
    }
    assert ranks and [row.report_rank for row in result] == [
        ranks.get(id_) for id_ in ids
    ]


def test_sweep_sse_decreases_as_k_increases(spark, sample_dir):
    result = clustering.sweep_cluster_counts(spark, sample_dir).collect()
    ids, points = load_vectors(sample_dir, "family_factors")
    noise_flags = noise_flags_by_member(sample_dir)
    sse_totals = []
    assert all(
        row.is_reported == is_reported(row.family_ids, noise_flags) for row in result
    )
    for k in clustering.SWEPT_COUNTS:
        clusters = [row for row in result if row.k == k]
        assignments = sorted(
            (id_, row.cluster_id) for row in clusters for id_ in row.family_ids
        )
        assert len(clusters) <= k and [id_ for id_, _ in assignments] == ids
        sse_totals.append(
            assert_kmeans_converged(points, [label for _, label in assignments]).sum()
        )
        assert sum(row.sse for row in clusters) == pytest.approx(sse_totals[-1])
    assert sse_totals == sorted(sse_totals, reverse=True)


def test_host_segmentation_converges(spark, data_dir):
    result = sorted(clustering.segment_hosts(spark, data_dir).collect())
    ids, points = load_vectors(data_dir, "host_factors")
    assert [row.host_id for row in result] == ids and all(
        0 <= r.segment_id < 50 for r in result
    )
    assert_kmeans_converged(points, [row.segment_id for row in result], tolerance=0.01)
    assert sum(row.sq_dist for row in result) <= 0.7 * total_sum_of_squares(points)


def test_stability_groups_families_with_identical_assignments(spark, sample_dir):
    result = sorted(clustering.cluster_stability(spark, sample_dir).collect())
    _, points = load_vectors(sample_dir, "family_factors")
    labels_by_run = np.array([row.cluster_ids for row in result]).T
    sse_totals = {
        assert_kmeans_converged(points, labels).sum() for labels in labels_by_run
    }
    assert len(sse_totals) == 5 and max(sse_totals) <= total_sum_of_squares(points) / 5
    groups = defaultdict(list)
    for row in result:
        groups[tuple(row.cluster_ids)].append(row.family_id)
    for row in result:
        group = groups[tuple(row.cluster_ids)]
        assert (row.group_id, row.group_size) == (min(group), len(group))


def test_single_vector_is_its_own_center(spark):
    vectors_df = tables.FAMILY_FACTORS.of(spark, [(7, [3.0, 4.0])])
    assert_rows(kmeans.fit_kmeans(vectors_df, "family_id", 1600), [(0, [3.0, 4.0])])


def test_l2_normalize_returns_unit_vectors_and_preserves_zero_vectors(spark):
    vectors_df = tables.FAMILY_FACTORS.of(spark, [(1, [3.0, 4.0]), (2, [0.0, 0.0])])
    assert_rows(kmeans.l2_normalize(vectors_df), [(1, [0.6, 0.8]), (2, [0.0, 0.0])])
