"""Track campaigns across reports, since cluster ids are not stable between model fits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, when

from strainscope.operators.clusters import (
    select_best_overlaps,
    compute_cluster_overlaps,
    explode_members,
)

# Clusters with a Jaccard similarity below this threshold are different campaigns.
MIN_JACCARD = 0.3


def track_campaigns(
    previous: DataFrame,
    profiles: DataFrame,
    label: str,
    min_jaccard: float = MIN_JACCARD,
) -> DataFrame:
    """Match a new report's clusters to previous ones, adding ``campaign``, ``status`` and ``jaccard``.

    ``previous`` holds the previously active campaigns, with ``cluster_id`` and ``families``. A
    cluster is ``continued`` if it and a campaign are mutual best matches, so each campaign maps
    to at most one cluster. Other clusters are ``new`` and get a name prefixed with ``label``.
    Unmatched campaigns are ``ended`` and appear one final time with their last known members.
    """
    overlaps = compute_cluster_overlaps(
        explode_members(profiles), explode_members(previous)
    )
    overlaps = overlaps.filter(col("jaccard") >= min_jaccard)
    mutual_matches = select_best_overlaps(
        overlaps, of="cluster_id", among="other_id"
    ).join(
        select_best_overlaps(overlaps, of="other_id", among="cluster_id"),
        ["cluster_id", "other_id"],
        "left_semi",
    )
    previous_campaigns = previous.selectExpr(
        "cluster_id AS other_id", "campaign", "families AS last_families"
    )
    campaign_matches = previous_campaigns.join(mutual_matches, "other_id", "left")
    status = (
        when(isnull("campaign"), "new")
        .when(isnull("jaccard"), "ended")
        .otherwise("continued")
    )
    return (
        profiles.join(campaign_matches, "cluster_id", "full")
        .withColumns(
            {
                "status": status,
                "campaign": coalesce(
                    "campaign", concat_ws("-", lit(label), "cluster_id")
                ),
                "families": coalesce("families", "last_families"),
            }
        )
        .select("campaign", "status", "jaccard", *profiles.columns)
    )
