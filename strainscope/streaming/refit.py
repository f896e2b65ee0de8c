"""Streaming job that reruns the full analysis on a sliding window and tracks campaigns across refits."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    get,
    hll_sketch_estimate,
    lit,
    sequence,
    sort_array,
)
from pyspark.sql.streaming import StreamingQuery

from strainscope.config import IMPLICIT_CONFIG, AnalysisConfig
from strainscope.functions.buckets import DAY_SECONDS, epoch_day
from strainscope.operators.campaigns import track_campaigns
from strainscope.operators.matrix import TimeWindow
from strainscope.operators.prepare import filter_timestamped_detections
from strainscope.operators.sketches import host_sketch
from strainscope.plans import stages
from strainscope.sources import tables
from strainscope.sources.store import Transaction, Store
from strainscope.streaming.runner import start_batch_commits

log = logging.getLogger(__name__)

RECEIVED = tables.DETECTIONS
DAILY_HOSTS = tables.Table(
    "daily_hosts",
    "day bigint, hosts binary",
    key=("day",),
    combine=(("hosts", "hll_union_agg"),),
)
CAMPAIGN_HISTORY = tables.Table(
    "campaign_history",
    f"refit_day bigint, campaign string, status string, jaccard double, {tables.PROFILES.schema}",
)


@dataclass(frozen=True)
class RefitPolicy:
    """Refit schedule and training window size.

    Scheduling uses event time, not processing time, so a replay produces the same reports. Event time
    advances to a day when it ends a run of ``steady_days`` consecutive days, each with at least
    ``busy_share`` of the baseline host count. A few skewed clocks cannot produce such a run.

    The first refit is due on day ``window_days`` of the log, then one every ``every_days`` days.
    Each uses the preceding ``window_days`` full days, regardless of batch boundaries.
    """

    window_days: int = 28
    every_days: int = 7
    steady_days: int = 3
    busy_share: float = 0.2


class Progress(NamedTuple):
    """Event-time progress of a log: its first day, latest day reached and baseline daily host count."""

    first_day: int
    latest_day: int
    usual_hosts: int


def _group_by_period(daily_counts: DataFrame, window_days: int) -> GroupedData:
    """Group daily rows into sliding windows of ``window_days`` days, keyed by the ``end`` day."""
    return daily_counts.withColumn(
        "end", explode(sequence("day", col("day") + window_days - 1))
    ).groupBy("end")


def compute_log_progress(
    daily_counts: DataFrame, policy: RefitPolicy, previous: Progress | None = None
) -> Progress | None:
    """Compute event-time progress from (day, n_hosts) rows, or return None if there is too little data.

    The baseline is the highest median daily host count of any window. Once set, it can only
    decrease, so an outbreak cannot make normal days look inactive.
    """
    median = get(
        sort_array(collect_list("n_hosts"), asc=False), policy.window_days // 2
    )
    baseline = (
        _group_by_period(daily_counts, policy.window_days)
        .agg(median.alias("median"))
        .agg(F.max("median"))
        .first()[0]
    )
    if previous:
        baseline = min(baseline or previous.usual_hosts, previous.usual_hosts)
    if baseline is None:
        return None
    active_days = daily_counts.filter(col("n_hosts") >= policy.busy_share * baseline)
    active_windows = (
        _group_by_period(active_days, policy.steady_days)
        .count()
        .filter(col("count") == policy.steady_days)
    )
    first_end, last_end = active_windows.agg(F.min("end"), F.max("end")).first()
    if last_end is None:
        return previous
    return Progress(
        previous.first_day if previous else first_end - policy.steady_days + 1,
        last_end,
        baseline,
    )


def _drop_expired(out: Transaction, start: int) -> None:
    """Drop detections older than ``start`` once they outnumber the remaining rows.

    The window only moves forward, so expired rows are never needed again. This threshold keeps the
    total volume of rewritten data below the size of the log.
    """
    received = out.read(RECEIVED)
    is_recent = col("ts") >= start
    n_recent, n_expired = received.agg(
        count_if(is_recent), count_if(~is_recent)
    ).first()
    if n_expired > n_recent:
        out.write(RECEIVED, received.filter(is_recent))


def _refit(
    out: Transaction, detections: DataFrame, day: int, config: AnalysisConfig
) -> None:
    """Run all four stages in the transaction and append the new report to the campaign history."""
    stages.write_matrix(out, detections, config.split)
    ratings = out.read(tables.RATINGS)
    family_index = out.read(tables.FAMILY_INDEX)
    stages.write_factors(out, ratings, config.factors)
    stages.write_clusters(
        out, out.read(tables.FAMILY_FACTORS), family_index, ratings, config.clusters
    )
    stages.write_targets(out, detections, out.read(tables.REPORT), config.match)
    last_report = CAMPAIGN_HISTORY.read(
        out.spark, *out.paths(CAMPAIGN_HISTORY.name)[-1:]
    )
    active_campaigns = last_report.filter(col("status") != "ended")
    tracked_campaigns = track_campaigns(
        active_campaigns, out.read(tables.PROFILES), label=str(day)
    )
    out.append(CAMPAIGN_HISTORY, tracked_campaigns.withColumn("refit_day", lit(day)))


def start_refits(
    detections: DataFrame,
    root: str,
    config: AnalysisConfig = IMPLICIT_CONFIG,
    policy: RefitPolicy = RefitPolicy(),
    interval: str | None = None,
) -> StreamingQuery:
    """Store incoming detections and refit on the latest window as event time advances.

    Every due refit runs, even if one batch triggers several. Each commits its indexes, factors,
    report, findings and history atomically, so readers never see a report whose IDs or evidence
    belong to a different fit.
    """

    def ingest_batch(out: Transaction, batch: DataFrame, batch_id: int) -> None:
        out.append(RECEIVED, batch)
        appended = RECEIVED.read(out.spark, out.paths(RECEIVED.name)[-1])
        out.upsert(
            DAILY_HOSTS,
            appended.groupBy(epoch_day().alias("day")).agg(
                host_sketch().alias("hosts")
            ),
        )
        out.tidy(RECEIVED)

    def run_due_refits(store: Store) -> None:
        snapshot = store.current()
        metadata = snapshot.manifest.notes
        daily_counts = snapshot.read(DAILY_HOSTS).select(
            "day", hll_sketch_estimate("hosts").alias("n_hosts")
        )
        progress = compute_log_progress(
            daily_counts,
            policy,
            Progress(*metadata["progress"]) if "progress" in metadata else None,
        )
        if progress is None:
            return
        next_refit_day = metadata.get(
            "next_refit_day", progress.first_day + policy.window_days - 1
        )
        for day in range(next_refit_day, progress.latest_day + 1, policy.every_days):
            window = TimeWindow(
                (day - policy.window_days) * DAY_SECONDS, day * DAY_SECONDS
            )
            log.info("day %d: refitting on %s", day, window)
            with store.commit() as out:
                _drop_expired(out, window.start)
                _refit(out, out.read(RECEIVED).filter(window.covers()), day, config)
                out.manifest.notes.update(
                    next_refit_day=day + policy.every_days, progress=progress
                )

    timestamped = filter_timestamped_detections(detections).drop("family")
    return start_batch_commits(
        timestamped,
        root,
        ingest_batch,
        interval,
        catch_up=run_due_refits,
        store_batches=False,
    )
