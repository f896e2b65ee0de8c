"""Streaming jobs that track emerging families and daily activity per family."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    isnotnull,
    lit,
    row_number,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from strainscope.config import MIN_HOSTS
from strainscope.functions.buckets import epoch_day
from strainscope.functions.labels import normalize_industry, country_or_null
from strainscope.operators.matrix import compute_family_prevalence
from strainscope.operators.prepare import filter_timestamped_detections
from strainscope.runtime import prefilter_by_keys
from strainscope.sources.store import Transaction
from strainscope.sources.tables import Table
from strainscope.streaming.runner import running_counts_by_key, start_batch_commits

ARRIVALS = Table(
    "arrivals",
    "family string, guid string, ts bigint",
    key=("family", "guid"),
    combine=(("ts", "min"),),
)
NEW_FAMILIES = Table(
    "new_families",
    "family string, n_hosts bigint, first_ts bigint, emerged_ts bigint",
    key=("family",),
)
DAILY_ACTIVITY = Table(
    "daily_activity",
    "family string, day bigint, n_detections bigint, n_hosts bigint, n_industries bigint, "
    "n_countries bigint",
    key=("family", "day"),
    combine=(
        ("n_detections", "max"),
        ("n_hosts", "sum"),
        ("n_industries", "sum"),
        ("n_countries", "sum"),
    ),
    sort_by=("day",),
)


def _find_emerged_families(arrivals: DataFrame, min_hosts: int) -> DataFrame:
    """Return families that reached ``min_hosts`` hosts, and when. Ranking shuffles only each task's earliest rows."""
    arrival_rank = row_number().over(Window.partitionBy("family").orderBy("ts"))
    emergence_times = (
        arrivals.withColumn("place", arrival_rank)
        .filter(col("place") <= min_hosts)
        .groupBy("family")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("emerged_ts"))
    )
    prevalent_families = compute_family_prevalence(arrivals, "family").filter(
        col("n_hosts") >= min_hosts
    )
    return prevalent_families.join(emergence_times, "family")


def start_emergence_watch(
    detections: DataFrame,
    root: str,
    family_index: DataFrame,
    min_hosts: int = MIN_HOSTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of families that are not in ``family_index`` and have reached ``min_hosts`` hosts.

    State is kept only for unindexed families. It holds each host's earliest timestamp, so a late
    row can still backdate a family's emergence.
    """

    def find_unindexed_arrivals(batch: DataFrame) -> DataFrame:
        first_seen = batch.groupBy(*ARRIVALS.key).agg(F.min("ts").alias("ts"))
        return first_seen.join(family_index, "family", "left_anti")

    def upsert_new_families(
        out: Transaction, arrivals: DataFrame, batch_id: int
    ) -> None:
        out.upsert(ARRIVALS, arrivals)
        affected_arrivals = out.read(
            ARRIVALS, lambda df: prefilter_by_keys(df, arrivals, "family")
        )
        out.upsert(NEW_FAMILIES, _find_emerged_families(affected_arrivals, min_hosts))

    return start_batch_commits(
        filter_timestamped_detections(detections),
        root,
        upsert_new_families,
        interval,
        find_unindexed_arrivals,
    )


def start_daily_activity(
    detections: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact daily counts of detections, hosts, industries and countries per family.

    Streaming state tracks the distinct values per family and day. Each batch increments the stored
    counts for first-seen values, so its cost scales with the batch size rather than the history.
    """
    distinct_measures = {
        "n_hosts": col("guid"),
        "n_industries": normalize_industry(),
        "n_countries": country_or_null(),
    }
    # Also count every detection under a constant value, whose running count is the daily total.
    measures = {**distinct_measures, "n_detections": lit("")}
    measure_map = create_map(
        *(item for name in measures for item in (lit(name), measures[name]))
    )
    unpivoted = filter_timestamped_detections(detections).select(
        "family",
        epoch_day().alias("day"),
        explode(measure_map).alias("measure", "value"),
    )
    running_counts = running_counts_by_key(
        unpivoted.filter(isnotnull("value")), "family", "day", "measure", "value"
    )

    def aggregate_by_family_and_day(batch: DataFrame) -> DataFrame:
        measure = col("measure")
        return batch.groupBy(*DAILY_ACTIVITY.key).agg(
            F.max(when(measure == "n_detections", col("n_detections"))).alias(
                "n_detections"
            ),
            *(
                count_if((measure == name) & col("is_new")).alias(name)
                for name in distinct_measures
            ),
        )

    def upsert_activity(out: Transaction, updates: DataFrame, batch_id: int) -> None:
        out.upsert(DAILY_ACTIVITY, updates)

    return start_batch_commits(
        running_counts,
        root,
        upsert_activity,
        interval,
        condense=aggregate_by_family_and_day,
    )
