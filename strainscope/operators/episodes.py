"""Sessionize detections into episodes per host and family, split by an inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_subtract, when

from strainscope.functions.buckets import epoch_period

MAX_GAP_SECONDS = 1800


def build_partial_episodes(
    detections: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return (guid, family, start_ts, end_ts, n_detections) per time bucket of ``max_gap`` seconds.

    No gap within a bucket can end an episode, so this map-side pre-aggregation is lossless. It
    produces one row per host, family and bucket, regardless of detection volume.
    """
    buckets = detections.groupBy(
        "guid", "family", epoch_period("ts", max_gap).alias("slot")
    )
    return buckets.agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("n_detections"),
    ).drop("slot")


def merge_spans(
    spans: DataFrame, max_gap: int = MAX_GAP_SECONDS, *extra_aggs: Column
) -> DataFrame:
    """Merge spans of the same host and family that overlap or are at most ``max_gap`` seconds apart.

    ``extra_aggs`` are additional aggregate expressions computed for each merged span.
    """
    window = Window.partitionBy("guid", "family").orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_episode = try_subtract("start_ts", prev_max_end) <= max_gap
    return (
        spans.withColumn("starts", when(is_same_episode, 0).otherwise(1))
        .withColumn("episode", F.sum("starts").over(window))
        .groupBy("guid", "family", "episode")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("n_detections").alias("n_detections"),
            *extra_aggs,
        )
        .drop("episode")
    )


def build_infection_episodes(
    detections: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Sessionize timestamped detections. A gap of exactly ``max_gap`` seconds doesn't split an episode."""
    return merge_spans(build_partial_episodes(detections, max_gap), max_gap)
