"""Exercise large-data code paths on small inputs by lowering the size thresholds."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from strainscope import runtime
from strainscope.operators import components, cooccurrence, grouping, search, sketches
from strainscope.operators.prepare import filter_identified_detections
from strainscope.sources import evidence
from strainscope.sources.dataset import Dataset
from tests.helpers import QUERIES, assert_matches_sql, physical_plan


@pytest.fixture
def nothing_is_small(monkeypatch, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(search, "TILE_ROWS", 3)
    monkeypatch.setattr(grouping, "TILE_ITEMS", 2)
    monkeypatch.setattr(cooccurrence, "WIDE_HOST_FAMILIES", 4)
    monkeypatch.setattr(components, "MAX_TASK_EDGES", 0)
    monkeypatch.setattr(evidence, "MAX_TASK_ROWS", 1)


@pytest.mark.parametrize(
    "name",
    [
        "assign_families",
        "nearest_families",
        "likely_next_families",
        "hosts_at_risk",
        "holdout_ranking_quality",
        "match_signatures_to_clusters",
        "substring_overmatches",
        "targeted_cluster_detections",
        "family_cooccurrence",
        "family_infection_order",
        "cooccurrence_groups",
    ],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_dir, nothing_is_small, name
):
    assert assert_matches_sql(spark, awkward_dir, name) > 0


@pytest.mark.parametrize(
    "name",
    [
        "cluster_profiles",
        "match_signatures_to_clusters",
        "family_cooccurrence",
        "host_profiles",
    ],
)
def test_count_queries_use_equi_joins_and_no_python_udfs(
    spark, awkward_dir, nothing_is_small, name
):
    plan = physical_plan(QUERIES[name](spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Arrow", plan)


def test_scans_prune_columns_and_push_down_filters(spark, awkward_dir):
    detections = filter_identified_detections(Dataset(spark, awkward_dir).detections)
    plan = physical_plan(sketches.approx_family_prevalence(detections))
    assert "ReadSchema: struct<guid:string,signature:string>" in plan
    assert "PushedFilters: [IsNotNull(guid), IsNotNull(signature)]" in plan
    assert "Exchange" not in physical_plan(
        QUERIES["clean_detections"](spark, awkward_dir)
    )


def test_salting_spreads_hot_key_across_all_partitions(spark, nothing_is_small):
    skewed_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id AS item"
    )
    bucket_counts = (
        grouping.salt_large_groups(skewed_df, ["key"], "item", 20)
        .groupBy("key", "part")
        .count()
    )
    hot_key_buckets = [
        row
        for row in bucket_counts.withColumn("partition", spark_partition_id()).collect()
        if row.key < 0
    ]
    assert (
        sum(row["count"] for row in hot_key_buckets) == 1000
        and max(row["count"] for row in hot_key_buckets) <= 40
    )
    assert len({row.partition for row in hot_key_buckets}) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_prefilter_by_keys_uses_broadcast_join_for_small_batch(spark):
    plan = physical_plan(
        runtime.prefilter_by_keys(spark.range(10**12), spark.range(5), "id")
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
