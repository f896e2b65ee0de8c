"""Streaming job that maintains a table of infection episodes and handles arbitrarily late data."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from strainscope.functions.buckets import epoch_day
from strainscope.operators import episodes
from strainscope.operators.prepare import filter_timestamped_detections
from strainscope.runtime import prefilter_by_keys
from strainscope.sources.store import Transaction
from strainscope.sources.tables import Table
from strainscope.streaming.runner import start_batch_commits

# The key includes both timestamps so that time filters can run before change sets are merged.
EPISODES = Table(
    "episodes",
    "guid string, family string, start_ts bigint, end_ts bigint, n_detections bigint",
    key=("guid", "family", "start_ts", "end_ts"),
    sort_by=("start_ts",),
)

# A batch with more distinct days than this skips time pruning and scans the full history.
MAX_PRUNING_DAYS = 32

_MIN_TS, _MAX_TS = -(2**63), 2**63 - 1


def _time_range_filter(partial_episodes: DataFrame, max_gap: int) -> Column:
    """Build a Parquet pushdown predicate that keeps every stored episode a partial episode could merge with."""
    daily_bounds = partial_episodes.groupBy(epoch_day("start_ts")).agg(
        F.min("start_ts"), F.max("end_ts")
    )
    time_ranges = daily_bounds.limit(MAX_PRUNING_DAYS + 1).collect()
    if len(time_ranges) > MAX_PRUNING_DAYS:
        return lit(True)
    predicates = (
        (col("end_ts") >= max(first_ts - max_gap, _MIN_TS))
        & (col("start_ts") <= min(last_ts + max_gap, _MAX_TS))
        for _, first_ts, last_ts in time_ranges
    )
    return reduce(operator.or_, predicates, lit(False))


def _changes(stored: DataFrame, partial_episodes: DataFrame, max_gap: int) -> DataFrame:
    """Return new and updated episodes, plus tombstones (null count) for the episodes they replace."""
    bounds = struct("start_ts", "end_ts")
    spans = stored.withColumn("stored", bounds).unionByName(
        partial_episodes, allowMissingColumns=True
    )
    lineage_aggs = expr("collect_list(stored) AS absorbed"), expr(
        "any(stored IS NULL) AS has_news"
    )
    merged = episodes.merge_spans(spans, max_gap, *lineage_aggs).filter("has_news")
    changed = merged.withColumn(
        "changed", explode(array_union("absorbed", array(bounds)))
    )
    count = when(col("changed") == bounds, col("n_detections")).alias("n_detections")
    return changed.select("guid", "family", "changed.*", count)


def start_episode_tracking(
    detections: DataFrame,
    root: str,
    max_gap: int = episodes.MAX_GAP_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the episodes for each host and family, including open episodes.

    A session window would require a watermark and evict closed episodes. Instead, each batch is
    merged with stored episodes close to it in time, so a row weeks late can still merge two episodes.
    """

    def upsert_episodes(
        out: Transaction, partial_episodes: DataFrame, batch_id: int
    ) -> None:
        time_filter = _time_range_filter(partial_episodes, max_gap)
        stored = out.read(
            EPISODES,
            lambda df: prefilter_by_keys(
                df.filter(time_filter), partial_episodes, "guid", "family"
            ),
        )
        changes = _changes(stored, partial_episodes, max_gap)
        out.upsert(EPISODES, changes, delete_where=isnull("n_detections"))

    def sessionize_batch(batch: DataFrame) -> DataFrame:
        return episodes.build_partial_episodes(batch, max_gap)

    return start_batch_commits(
        filter_timestamped_detections(detections),
        root,
        upsert_episodes,
        interval,
        condense=sessionize_batch,
    )
