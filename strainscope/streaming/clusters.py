"""Streaming jobs that match incoming detections against the clusters in a static report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from strainscope.operators.matching import ClusterMatcher, match_detections
from strainscope.operators.prepare import filter_identified_detections
from strainscope.operators.targeting import compute_spread, filter_targeted_clusters
from strainscope.runtime import materialize, run_concurrently
from strainscope.sources import log_text
from strainscope.sources.store import Transaction
from strainscope.sources.tables import QUARANTINE, Table
from strainscope.streaming.runner import start_batch_commits

ALERTS = Table(
    "alerts",
    "cluster_id bigint, guid string, first_ts bigint, n_detections bigint, raised_in_batch bigint",
    key=("cluster_id", "guid"),
    combine=(("first_ts", "min"), ("n_detections", "sum"), ("raised_in_batch", "min")),
)
CLUSTER_LOCATIONS = Table(
    "cluster_places",
    "cluster_id bigint, industry string, country string, n_detections bigint",
)
LIVE_FINDINGS = Table(
    "findings",
    "cluster_id bigint, n_detections bigint, n_industries bigint, n_countries bigint",
)


def start_cluster_alerts(
    detections: DataFrame,
    root: str,
    matcher: ClusterMatcher,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one alert per cluster and host.

    An alert is inserted by the batch containing its first match, recorded in ``raised_in_batch``.
    Later matches only update its count and earliest timestamp. Batches never read the stored alerts.
    """

    def aggregate_by_signature_and_host(batch: DataFrame) -> DataFrame:
        return batch.groupBy("signature", "guid").agg(
            F.min("ts").alias("first_ts"), count("*").alias("n_detections")
        )

    def upsert_alerts(out: Transaction, counts: DataFrame, batch_id: int) -> None:
        matches = match_detections(counts, materialize(matcher.bridge(counts)))
        alerts = matches.groupBy(*ALERTS.key).agg(
            F.min("first_ts").alias("first_ts"),
            F.sum("n_detections").alias("n_detections"),
        )
        out.upsert(ALERTS, alerts.withColumn("raised_in_batch", lit(batch_id)))

    return start_batch_commits(
        filter_identified_detections(detections),
        root,
        upsert_alerts,
        interval,
        aggregate_by_signature_and_host,
    )


def start_target_watch(
    lines: DataFrame, root: str, matcher: ClusterMatcher, interval: str | None = None
) -> StreamingQuery:
    """Maintain the table of targeted clusters from a stream of (shard, line).

    The only state is a count per cluster, industry and country. Findings are recomputed from these
    counts after each batch, so a cluster that has spread too widely is removed.
    """

    def count_valid_lines(batch: DataFrame) -> DataFrame:
        parsed = log_text.route_parsed_lines(log_text.parse_log_lines(batch))
        invalid_row_id = when(isnotnull("reason"), monotonically_increasing_id())
        group_keys = (
            "signature",
            "industry",
            "country",
            *QUARANTINE.columns,
            "own_row",
        )
        return (
            parsed.withColumn("own_row", invalid_row_id)
            .groupBy(*group_keys)
            .agg(count("*").alias("n_detections"))
        )

    def recompute_findings(out: Transaction, counts: DataFrame) -> None:
        batch_locations = match_detections(counts, matcher.bridge(counts)).select(
            *CLUSTER_LOCATIONS.columns
        )
        all_locations = batch_locations.unionByName(out.read(CLUSTER_LOCATIONS))
        totals = all_locations.groupBy("cluster_id", "industry", "country").agg(
            F.sum("n_detections").alias("n_detections")
        )
        spread = compute_spread(out.save(CLUSTER_LOCATIONS, totals), "cluster_id")
        out.write(LIVE_FINDINGS, filter_targeted_clusters(spread))

    def process_batch(out: Transaction, line_counts: DataFrame, batch_id: int) -> None:
        run_concurrently(
            out.spark,
            lambda: recompute_findings(out, line_counts.filter(isnull("reason"))),
            lambda: out.append(QUARANTINE, log_text.filter_invalid_lines(line_counts)),
        )
        out.tidy(QUARANTINE)

    return start_batch_commits(
        lines, root, process_batch, interval, condense=count_valid_lines
    )
