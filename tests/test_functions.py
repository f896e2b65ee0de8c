"""Unit tests for column expressions and NumPy kernels."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strainscope.functions import kernels, vectors
from strainscope.functions.buckets import epoch_day
from strainscope.functions.labels import extract_family
from strainscope.operators import prepare
from tests.awkward import MAX_TS, MIN_TS
from tests.helpers import connected_components, collect_sorted_rows

FAMILY_BY_SIGNATURE = {
    "TROJ_GEN.R01": "TROJ_GEN",
    "BKDR_A_V2.Y": "BKDR_A",
    "Malware": "Malware",
    "A.B_C": "A",
    "TROJ_": "TROJ",
    "A__B": "A_",
    "_A": "_A",
    " A_b ": " A_b ",
    **dict.fromkeys(["", ".", ".A", "_.A"], ""),
    None: None,
}


def test_extracts_family_from_signature(spark):
    signatures = spark.createDataFrame(
        [(name,) for name in FAMILY_BY_SIGNATURE], "signature string"
    )
    assert (
        dict(collect_sorted_rows(signatures.select("signature", extract_family())))
        == FAMILY_BY_SIGNATURE
    )


def test_epoch_day_floors_negative_and_boundary_timestamps(spark):
    timestamps = [MIN_TS, -86401, -86400, -1, 0, 86399, 86400, MAX_TS]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "ts bigint")
    assert dict(collect_sorted_rows(df.select("ts", epoch_day()))) == {
        ts: ts // 86400 for ts in timestamps
    }


def test_filter_by_pattern_includes_or_excludes_and_never_matches_null(spark):
    names = spark.createDataFrame([("xAy",), ("B",), (None,)], "name string")
    assert collect_sorted_rows(
        prepare.filter_by_pattern(names, "name", ["A", "y$"])
    ) == [("xAy",)]
    assert collect_sorted_rows(
        prepare.filter_by_pattern(names, "name", ["A"], keep=False)
    ) == [("B",), (None,)]
    assert collect_sorted_rows(prepare.filter_by_pattern(names, "name", [])) == []


def test_union_logs_preserves_duplicates(spark):
    log = spark.createDataFrame([("g1", "A")], "guid string, signature string")
    assert (
        collect_sorted_rows(
            prepare.union_logs(log, log, log.select("signature", "guid"))
        )
        == [("g1", "A")] * 3
    )


@pytest.mark.parametrize("rank", [1, 20, vectors.MAX_UNROLLED_RANK, 300])
def test_expressions_and_kernels_match_exactly(spark, rank):
    a, b = np.random.default_rng(rank).normal(size=(2, rank)).tolist()
    pair_df = spark.createDataFrame([(a, b)], "a array<double>, b array<double>")
    spark_result = pair_df.select(
        vectors.dot("a", "b", rank), vectors.squared_distance("a", "b", rank)
    ).first()
    left, right = (pa.table({"id": [0], "features": [vector]}) for vector in (a, b))
    negated_dot, distance = (
        kernels.find_top_k_matches(left, right, cost, 1, ["id"])["top"][0][0][
            "cost"
        ].as_py()
        for cost in ("negated_dot", "distance")
    )
    assert tuple(spark_result) == (-negated_dot, distance)


ELEMENTS = st.sampled_from([0.0, 0.1, 0.1 + 1e-12, -0.3, 1e6]) | st.floats(-10, 10)
VECTOR = st.just([0.1, 0.2, 0.3]) | st.lists(ELEMENTS, min_size=3, max_size=3)
VECTORS = st.lists(VECTOR, min_size=1, max_size=12)


def reference_cost(query, candidate, cost):
    total = 0.0
    for a, b in zip(query, candidate):
        total += (a - b) * (a - b) if cost == "distance" else -(a * b)
    return total


@settings(deadline=None, database=None)
@given(
    queries=VECTORS,
    candidates=VECTORS,
    excluded_ids=st.sets(st.integers(0, 14)),
    cost=st.sampled_from(["distance", "negated_dot"]),
    k=st.integers(1, 14),
)
def test_top_k_matches_agree_with_full_sort(queries, candidates, excluded_ids, cost, k):
    skip = pa.array([list(excluded_ids)] * len(queries), pa.list_(pa.int64()))
    left = pa.table({"id": range(len(queries)), "features": queries, "skip": skip})
    right = pa.table({"id": range(len(candidates))[::-1], "features": candidates[::-1]})
    matches_per_query = kernels.find_top_k_matches(left, right, cost, k, ["id"])[
        "top"
    ].to_pylist()
    for query, matches in zip(queries, matches_per_query, strict=True):
        costs = [
            (reference_cost(query, c, cost), n)
            for n, c in enumerate(candidates)
            if n not in excluded_ids
        ]
        assert [(match["cost"], match["id"]) for match in matches] == sorted(costs)[:k]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=40)
)
def test_component_leaders_identify_connected_components(edges):
    assignments = kernels.component_leaders(
        pa.table(list(zip(*edges)), names=["a", "b"])
    ).to_pylist()
    actual = {
        frozenset(r["node"] for r in assignments if r["leader"] == row["leader"])
        for row in assignments
    }
    assert actual == connected_components(edges)
