"""Find clusters and families confined to one industry or country, and measure their significance.

Unknown values are handled differently: an unknown industry counts as an industry, while an unknown
country is ignored. All functions expect detections that have both a host and a signature.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from strainscope.config import GENERIC_FAMILIES, MIN_HOSTS
from strainscope.functions import labels
from strainscope.functions.buckets import epoch_day
from strainscope.operators.matching import (
    ClusterMatcher,
    count_by_signature,
    count_matches,
    match_detections,
)
from strainscope.operators.matrix import TimeWindow
from strainscope.operators.prepare import union_logs
from strainscope.runtime import materialize, run_concurrently

ALL_VALUES = "*"


def compute_spread(counts: DataFrame, *keys: str) -> DataFrame:
    """Roll up detection counts by key into detection, industry and country counts and ``is_targeted``."""
    n_detections = F.sum("n_detections").alias("n_detections")
    totals = counts.groupBy(*keys).agg(
        n_detections, labels.industry_count(), labels.country_count()
    )
    return totals.withColumn("is_targeted", labels.is_targeted())


def filter_targeted_clusters(spread: DataFrame) -> DataFrame:
    """Return the clusters seen in exactly one industry or exactly one known country."""
    return spread.filter("is_targeted")


class ClusterAssessment(NamedTuple):
    """The result of matching a report to a log: the bridge table and each matched cluster's spread."""

    bridge: DataFrame
    spread: DataFrame

    def targeted_bridge(self) -> DataFrame:
        """Return the small subset of bridge rows for targeted clusters, used to extract log evidence."""
        targets = filter_targeted_clusters(self.spread).select("cluster_id")
        return materialize(self.bridge.join(targets, "cluster_id"))


def assess_clusters(
    detections: DataFrame, matcher: ClusterMatcher
) -> ClusterAssessment:
    """Test all clusters for targeting in one scan of the log, without reading hosts or timestamps.

    The scan pre-aggregates the log to counts per signature, industry and country. Both the matching
    and the test then run on that small table.
    """
    counts = materialize(count_by_signature(detections, "industry", "country"))
    bridge = materialize(matcher.bridge(counts))
    return ClusterAssessment(
        bridge, compute_spread(match_detections(counts, bridge), "cluster_id")
    )


def host_counts(detections: DataFrame, bridge: DataFrame) -> DataFrame:
    """Count the distinct hosts among each cluster's matches, returning (cluster_id, n_hosts)."""
    hosts = count_matches(detections, bridge, "guid")
    return hosts.groupBy("cluster_id").agg(count("*").alias("n_hosts"))


def profile_clusters(clusters: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Left-join the metrics onto every cluster. Unmatched clusters get zeros and aren't targeted."""
    for metric_df in metric_dfs:
        clusters = clusters.join(metric_df, "cluster_id", "left")
    return clusters.fillna(0).fillna(False)


def targeted_families(
    detections: DataFrame,
    min_hosts: int = MIN_HOSTS,
    generic_families: Sequence[str] = GENERIC_FAMILIES,
) -> DataFrame:
    """Return targeted families with their single industry or country, excluding generic and rare ones."""
    non_generic = detections.filter(
        ~col("family").isin(list(generic_families))
    ).withColumns(
        {"industry": labels.normalize_industry(), "country": labels.country_or_null()}
    )
    host_cols = ("guid", "industry", "country")
    counts = non_generic.groupingSets(
        [("family", name) for name in host_cols], "family", *host_cols
    ).count()
    families = counts.groupBy("family").agg(
        count("guid").alias("n_hosts"),
        count("industry").alias("n_industries"),
        count("country").alias("n_countries"),
        when(count("industry") == 1, F.max("industry")).alias("industry"),
        when(count("country") == 1, F.max("country")).alias("country"),
    )
    return families.filter((col("n_hosts") >= min_hosts) & labels.is_targeted())


def _unpivot_dimensions(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot industry and country into ``id_cols`` plus (dimension, value), dropping unknown countries."""
    dimension_map = create_map(
        lit("industry"),
        labels.normalize_industry(),
        lit("country"),
        labels.country_or_null(),
    )
    return df.select(
        *id_cols, explode(dimension_map).alias("dimension", "value")
    ).dropna(subset="value")


def _compute_host_shares(df: DataFrame, *keys: str) -> DataFrame:
    """Count distinct hosts per key and dimension: by value (``value_hosts``) and in total (``n_hosts``)."""
    group_cols = [*keys, "dimension"]
    counts = materialize(
        _unpivot_dimensions(df, *keys, "guid")
        .groupingSets([group_cols, [*group_cols, "value"]], *group_cols, "value")
        .agg(count_distinct("guid").alias("value_hosts"))
    )
    totals = counts.filter(isnull("value")).selectExpr(
        *group_cols, "value_hosts AS n_hosts"
    )
    return counts.filter(isnotnull("value")).join(totals, group_cols)


def get_top_dimension_values(detections: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return the value with the most hosts per cluster and dimension, with its population baseline.

    ``share`` is the fraction of the cluster's hosts with ``top_value``, ``base_share`` is the same
    fraction across all hosts, and ``n_values`` is the number of distinct values in the cluster.
    """
    host_cols = ("guid", "industry", "country")
    cluster_shares, overall_shares = run_concurrently(
        detections.sparkSession,
        lambda: _compute_host_shares(
            count_matches(detections, bridge, *host_cols), "cluster_id"
        ),
        lambda: _compute_host_shares(detections.select(*host_cols).distinct()),
    )
    top_values = cluster_shares.groupBy("cluster_id", "dimension", "n_hosts").agg(
        F.min(struct(-col("value_hosts"), "value"))["value"].alias("top_value"),
        (F.max("value_hosts") / col("n_hosts")).alias("share"),
        count("*").alias("n_values"),
    )
    baseline = overall_shares.selectExpr(
        "dimension", "value AS top_value", "value_hosts / n_hosts AS base_share"
    )
    return top_values.join(baseline, ["dimension", "top_value"])


def add_lift(top_values: DataFrame) -> DataFrame:
    """Compute ``lift``, the ratio of cluster share to baseline share, from ``get_top_dimension_values``."""
    return top_values.selectExpr(
        "cluster_id",
        "dimension",
        "top_value",
        "n_hosts",
        "share",
        "share / base_share AS lift",
    )


def targeting_by_chance(top_values: DataFrame) -> DataFrame:
    """Compute ``surprise`` for the single-valued dimensions from ``get_top_dimension_values``.

    Surprise is -log10 of the probability that the same number of randomly sampled hosts would
    all have that value.
    """
    return top_values.filter(col("n_values") == 1).selectExpr(
        "cluster_id",
        "dimension",
        "top_value AS target",
        "n_hosts",
        "base_share",
        "n_hosts * log10(1 / base_share) AS surprise",
    )


def campaign_timeline(matches: DataFrame) -> DataFrame:
    """Count detections, hosts, new hosts and cumulative hosts per cluster and day.

    Both windows run over daily aggregates, so a window partition holds at most one row per day,
    regardless of the number of detections or hosts.
    """
    host_days = (
        matches.filter(isnotnull("ts"))
        .groupBy("cluster_id", "guid", epoch_day().alias("day"))
        .count()
    )
    first_day = F.min("day").over(Window.partitionBy("cluster_id", "guid"))
    daily_counts = (
        host_days.withColumn("is_new", col("day") == first_day)
        .groupBy("cluster_id", "day")
        .agg(
            F.sum("count").alias("n_detections"),
            count("*").alias("n_hosts"),
            count_if("is_new").alias("n_new_hosts"),
        )
    )
    cumulative_hosts = F.sum("n_new_hosts").over(
        Window.partitionBy("cluster_id").orderBy("day")
    )
    return daily_counts.withColumn("n_hosts_so_far", cumulative_hosts)


def detect_breakouts(
    detections: DataFrame, matcher: ClusterMatcher, period: TimeWindow
) -> DataFrame:
    """Return ``origin``, ``first_ts`` and the time a second value appeared, per cluster and dimension.

    A campaign that started out targeted and then spread fails the targeting test over the full log,
    but a long delay before ``breakout_ts`` still identifies it. ``breakout_ts`` is null while it stays
    confined to its origin. Timestamps outside the log's ``period`` are treated as clock errors and
    only counted, in ``n_untimely``.
    """
    first_seen = materialize(
        detections.groupBy("signature", "industry", "country").agg(
            F.min(when(period.covers(), col("ts"))).alias("ts"),
            count_if(~period.covers()).alias("n"),
        )
    )
    unpivoted = _unpivot_dimensions(
        match_detections(first_seen, matcher.bridge(first_seen)),
        "cluster_id",
        "ts",
        "n",
    )
    dimension_window = Window.partitionBy("cluster_id", "dimension")
    ordered_window = dimension_window.orderBy(asc_nulls_last("ts"), "value")
    by_value = unpivoted.groupBy("cluster_id", "dimension", "value").agg(
        expr("min(ts) ts"), expr("sum(n) n")
    )
    ranked = by_value.select(
        "cluster_id",
        "dimension",
        when(isnotnull("ts"), col("value")).alias("origin"),
        col("ts").alias("first_ts"),
        lead("ts").over(ordered_window).alias("breakout_ts"),
        F.sum("n").over(dimension_window).alias("n_untimely"),
        row_number().over(ordered_window).alias("place"),
    )
    return ranked.filter("place = 1").drop("place")


def backtest(
    earlier: DataFrame, later: DataFrame, matcher: ClusterMatcher
) -> DataFrame:
    """Validate each cluster's ``target``, its only industry or country in ``earlier``, against ``later``.

    ``n_hosts`` counts the earlier hosts. Among the later hosts, ``n_inside`` match the target (``n_new``
    of them seen for the first time) and ``n_outside`` have another value. The verdict is ``refuted`` if
    any host is outside the target, else ``confirmed`` if there is a new host, and otherwise ``untested``.
    """
    assessment = assess_clusters(earlier, matcher)
    extended = assessment._replace(
        bridge=assessment.bridge.union(matcher.bridge(later)).distinct()
    )
    host_cols = ["guid", "industry", "country"]
    target_keys = ["cluster_id", "dimension"]
    labeled_logs = (
        log.select("signature", *host_cols, lit(is_later).alias("is_later"))
        for log, is_later in ((earlier, False), (later, True))
    )
    matches = count_matches(
        union_logs(*labeled_logs), extended.targeted_bridge(), *host_cols, "is_later"
    )
    unpivoted = materialize(
        _unpivot_dimensions(matches, "cluster_id", "guid", "is_later")
    )
    single_value = when(F.min("value") == F.max("value"), F.min("value")).alias(
        "target"
    )
    targets = materialize(
        unpivoted.filter("NOT is_later").groupBy(target_keys).agg(single_value).dropna()
    )
    host_flags = (
        unpivoted.join(targets, target_keys)
        .repartition(*target_keys, "guid")
        .groupBy(*target_keys, "target", "guid")
        .agg(
            expr("any(NOT is_later) AS is_known"),
            expr("any(is_later AND value = target) AS is_inside"),
            expr("any(is_later AND value <> target) AS is_outside"),
        )
    )
    counts = host_flags.groupBy(*target_keys, "target").agg(
        expr("count_if(is_known) AS n_hosts"),
        expr("count_if(is_inside) AS n_inside"),
        expr("count_if(is_inside AND NOT is_known) AS n_new"),
        expr("count_if(is_outside) AS n_outside"),
    )
    verdict = when(col("n_outside") > 0, "refuted").when(col("n_new") > 0, "confirmed")
    return counts.withColumn("verdict", verdict.otherwise("untested"))


def compute_exposure_totals(
    detections: DataFrame, targeted_bridge: DataFrame
) -> DataFrame:
    """Count hosts, affected hosts and targeted clusters per industry and country.

    Includes subtotals and a grand total. Rolled-up columns hold ``*``, and ``level`` gives each
    row's aggregation level.
    """
    exposures = (
        detections.join(targeted_bridge, "signature", "left")
        .select(
            labels.normalize_industry().alias("industry"),
            labels.normalize_country().alias("country"),
            "guid",
            "cluster_id",
        )
        .distinct()
    )
    count_exprs = [
        count_distinct("guid").alias("n_hosts"),
        count_distinct(when(isnotnull("cluster_id"), col("guid"))).alias("n_hit_hosts"),
        count_distinct("cluster_id").alias("n_clusters"),
    ]
    dimensions = ("industry", "country")
    subtotals = exposures.groupingSets(
        [dimensions, ("industry",), ("country",)], *dimensions
    ).agg(*count_exprs)
    # A global aggregate, unlike an empty grouping set, returns a row even when the log is empty.
    totals = subtotals.unionByName(
        exposures.agg(*count_exprs), allowMissingColumns=True
    )
    level = (
        when(isnotnull("industry") & isnotnull("country"), "pair")
        .when(isnotnull("industry"), "industry")
        .when(isnotnull("country"), "country")
        .otherwise("all")
    )
    return totals.select(level.alias("level"), "*").fillna(ALL_VALUES, list(dimensions))
