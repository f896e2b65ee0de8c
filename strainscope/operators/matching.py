"""Match clusters to detections in the log.

Signatures repeat heavily in the log, so the match rule is evaluated once per distinct signature.
The result is a bridge table of (signature, cluster_id), which is equi-joined to the log.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    count,
    count_distinct,
    explode,
    lit,
    octet_length,
    xxhash64,
)

from strainscope import runtime
from strainscope.config import MatchRule
from strainscope.operators.clusters import explode_members
from strainscope.operators.prepare import normalize_family

# Estimated per-row overhead in a broadcast hash table, excluding string data.
_ROW_OVERHEAD_BYTES = 64


def _select_anchor_widths(name_widths: Iterable[int]) -> list[int]:
    """Select a few ascending anchor widths so each name has one between half and all of its width."""
    anchor_widths: list[int] = []
    for width in sorted(name_widths):
        if not anchor_widths or width > 2 * anchor_widths[-1]:
            anchor_widths.append(width)
    return anchor_widths


class ClusterMatcher:
    """Matches a report's cluster members to any number of logs, computing member statistics once.

    With the ``substring`` rule, a signature matches a cluster if it contains a member's name as a
    literal, so ``JS_E`` also matches ``XJS_EX.A``. With the ``exact`` rule, its family must equal
    a member.

    Substring matching uses an equi-join. The join key is a byte suffix of the name (its *anchor*):
    a signature can contain the name only if one of its byte n-grams equals the anchor. The cost
    therefore scales with signature length rather than with the number of members.
    """

    def __init__(self, clusters: DataFrame, rule: MatchRule = "substring") -> None:
        if rule not in ("substring", "exact"):
            raise ValueError(f"unknown match rule {rule!r}")
        self.rule = rule
        self.members = explode_members(clusters)
        if rule == "substring":
            name_widths, n_bytes = self.members.selectExpr(
                "collect_set(octet_length(family))",
                f"coalesce(sum(2 * octet_length(family) + {_ROW_OVERHEAD_BYTES}), 0)",
            ).first()
            self._widths = lit(_select_anchor_widths(name_widths)).cast("array<int>")
            self._is_small = n_bytes <= runtime.BROADCAST_BYTES

    def bridge(self, df: DataFrame) -> DataFrame:
        """Return the distinct (signature, cluster_id) matches for the signatures in ``df``."""
        return self.members_found(df).select("signature", "cluster_id").distinct()

    def members_found(self, df: DataFrame) -> DataFrame:
        """Return (signature, cluster_id, family) for each matched member. May contain duplicates."""
        signatures = df.select("signature").filter("signature IS NOT NULL").distinct()
        if self.rule == "exact":
            matches = normalize_family(signatures).join(self.members, "family")
        else:
            matches = self._candidates(signatures).filter("contains(signature, family)")
        return matches.select("signature", "cluster_id", "family")

    def _candidates(self, signatures: DataFrame) -> DataFrame:
        """Join each signature to the members whose anchor it contains."""
        eligible_widths = F.filter(
            self._widths, lambda width: width <= octet_length("family")
        )
        member_anchors = self.members.withColumn(
            "width", array_max(eligible_widths)
        ).selectExpr(
            "cluster_id", "family", "substring(binary(family), -width, width) AS anchor"
        )
        # Slice n-grams from UTF-8 bytes, since character offsets require a scan from the start.
        ngrams = (
            signatures.selectExpr("signature", "binary(signature) AS bytes")
            .withColumn("width", explode(self._widths))
            .filter("width <= length(bytes)")
            .selectExpr(
                "*",
                "explode(sequence(1, if(width > 0, length(bytes) - width + 1, 1))) at",
            )
            .selectExpr("signature", "substring(bytes, at, width) AS anchor")
        )
        if self._is_small:
            return ngrams.join(broadcast(member_anchors), "anchor")
        # This join shuffles every n-gram, so replace the signature with a hash to reduce shuffle size.
        digest = xxhash64("signature").alias("digest")
        anchor_matches = ngrams.select(digest, "anchor").join(
            member_anchors.hint("merge"), "anchor"
        )
        return anchor_matches.join(signatures.select("signature", digest), "digest")


def match_detections(df: DataFrame, bridge: DataFrame) -> DataFrame:
    """Join on signature to add ``cluster_id``, repeating each row once per matching cluster."""
    return df.join(bridge.select("signature", "cluster_id"), "signature")


def count_by_signature(detections: DataFrame, *columns: str) -> DataFrame:
    """Compute ``n_detections`` by signature and ``columns``, pre-aggregating the log for joins."""
    return detections.groupBy("signature", *columns).agg(
        count("*").alias("n_detections")
    )


def count_matches(detections: DataFrame, bridge: DataFrame, *columns: str) -> DataFrame:
    """Compute ``n_detections`` by cluster and ``columns`` using a materialized bridge table.

    The bridge table is broadcast if it is small enough, so the log needs only one shuffle.
    Otherwise the log is pre-aggregated before the join.
    """
    size_expr = f"coalesce(sum(octet_length(signature) + {_ROW_OVERHEAD_BYTES}), 0)"
    if bridge.selectExpr(size_expr).first()[0] <= runtime.BROADCAST_BYTES:
        counts = detections.withColumn("n_detections", lit(1))
        bridge = broadcast(bridge)
    else:
        counts = count_by_signature(detections, *columns)
    matches = match_detections(counts, bridge)
    return matches.groupBy("cluster_id", *columns).agg(
        F.sum("n_detections").alias("n_detections")
    )


def get_cluster_hosts(matches: DataFrame) -> DataFrame:
    """Return the distinct (cluster_id, guid) pairs in ``matches``."""
    return matches.select("cluster_id", "guid").distinct()


def count_signature_matches(
    detections: DataFrame, matcher: ClusterMatcher
) -> DataFrame:
    """Return (cluster_id, signature, n_members_found, n_detections) for each cluster's matches."""
    counts = runtime.materialize(count_by_signature(detections))
    matches = matcher.members_found(counts).join(counts, "signature")
    return matches.groupBy("cluster_id", "signature").agg(
        count_distinct("family").alias("n_members_found"),
        F.max("n_detections").alias("n_detections"),
    )


def count_non_member_matches(
    detections: DataFrame, matcher: ClusterMatcher
) -> DataFrame:
    """Count matched detections and hosts by cluster and family, for families not in that cluster."""
    bridge = normalize_family(matcher.bridge(detections))
    non_members = bridge.join(matcher.members, ["cluster_id", "family"], "left_anti")
    counts_by_host = count_matches(
        detections, runtime.materialize(non_members), "family", "guid"
    )
    return counts_by_host.groupBy("cluster_id", "family").agg(
        F.sum("n_detections").alias("n_detections"), count("*").alias("n_hosts")
    )
