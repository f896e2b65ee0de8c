"""Approximate aggregations using mergeable sketches, for logs too large to count exactly on every run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    collect_list,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from strainscope.config import MIN_HOSTS
from strainscope.functions.buckets import explode_buckets, epoch_week
from strainscope.operators.grouping import count_cooccurrences
from strainscope.operators.matching import ClusterMatcher, match_detections
from strainscope.runtime import materialize, session_settings

# HyperLogLog sketches have 2^13 registers: at most 8 kB, with a standard error of about 1.2%.
HLL_BITS = 13

# Maximum number of sketches a task keeps in memory. Each takes about 300 bytes, plus about 10 per host.
MAX_TASK_SKETCHES = 1 << 18
_SORT_FALLBACK_SETTING = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"

# Per-task frequent-item sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256

# A family's MinHash signature holds this many of its smallest host hashes. Similarities are exact when
# the signatures cover all hosts, and otherwise have a standard error of at most 0.032.
MINHASH_SIZE = 256
_ESTIMATE_MARGIN = 0.05

# A pair with similarity 0.5 collides in each band with probability >= 1/9, so in at least one with 97%.
LSH_BANDS = 30


def materialize_sketches(sketches: DataFrame) -> DataFrame:
    """Materialize a sketch aggregation, raising Spark's sort-based fallback threshold (default 128 keys)."""
    with session_settings(
        sketches.sparkSession, {_SORT_FALLBACK_SETTING: str(MAX_TASK_SKETCHES)}
    ):
        return materialize(sketches)


def host_sketch() -> Column:
    """Aggregate the distinct guids into a HyperLogLog sketch."""
    # Hash the guid first: sketches ignore empty strings, but the empty guid counts as a host.
    return hll_sketch_agg(xxhash64("guid"), HLL_BITS)


def approx_family_prevalence(detections: DataFrame) -> DataFrame:
    """Return (family, n_detections, approx_hosts). Tasks shuffle one sketch per family instead of guids."""
    return detections.groupBy("family").agg(
        count("*").alias("n_detections"),
        hll_sketch_estimate(host_sketch()).alias("approx_hosts"),
    )


def build_weekly_reach_sketches(
    detections: DataFrame, matcher: ClusterMatcher
) -> DataFrame:
    """Build (cluster_id, week, n_detections, hosts) in one scan of the log. ``hosts`` is an HLL sketch."""
    by_signature = materialize_sketches(
        detections.groupBy("signature", epoch_week().alias("week")).agg(
            count("*").alias("n_detections"), host_sketch().alias("hosts")
        )
    )
    return (
        match_detections(by_signature, matcher.bridge(by_signature))
        .groupBy("cluster_id", "week")
        .agg(
            F.sum("n_detections").alias("n_detections"),
            hll_union_agg("hosts").alias("hosts"),
        )
    )


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each cluster's weekly and cumulative distinct hosts using only the sketches."""
    cumulative_sketch = hll_union_agg("hosts").over(
        Window.partitionBy("cluster_id").orderBy("week")
    )
    return sketches.select(
        "cluster_id",
        "week",
        "n_detections",
        hll_sketch_estimate("hosts").alias("approx_hosts"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_hosts_so_far"),
    )


def estimate_reach_between(
    sketches: DataFrame, first_week: int, last_week: int
) -> DataFrame:
    """Merge the sketches for an inclusive range of weeks into (cluster_id, n_detections, approx_hosts)."""
    return (
        sketches.filter(col("week").between(first_week, last_week))
        .groupBy("cluster_id")
        .agg(
            F.sum("n_detections").alias("n_detections"),
            hll_sketch_estimate(hll_union_agg("hosts")).alias("approx_hosts"),
        )
    )


def find_heavy_hitter_signatures(
    detections: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return (signature, approx_detections, n_total) for signatures with frequency >= 1 / ``inverse_support``.

    Uses frequent-item sketches in a single pass. They never underestimate, so no heavy hitter
    is missed, and they overestimate by less than half the threshold.
    """
    max_items_tracked = 10 * inverse_support
    partial_sketches = (
        detections.filter(isnotnull("signature"))
        .withColumn("group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(signature, {max_items_tracked})").alias(
                "summary"
            ),
            count("*").alias("n_total"),
        )
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(summary, {max_items_tracked})").alias("summary"),
        F.sum("n_total").alias("n_total"),
    )
    top_items = merged.selectExpr(
        f"inline(approx_top_k_estimate(summary, {2 * inverse_support}))", "n_total"
    )
    heavy_hitters = top_items.filter(col("count") * inverse_support >= col("n_total"))
    return heavy_hitters.toDF("signature", "approx_detections", "n_total")


def compute_repeat_quantiles(
    cells: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute each family's host count and the approximate quantiles and maximum of detections per host."""
    quantiles = percentile_approx(
        "n_detections", [percentile / 100 for percentile in percentiles], 1000
    )
    return cells.groupBy("family_id").agg(
        count("*").alias("n_hosts"),
        *(
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
        F.max("n_detections").alias("max_detections"),
    )


def _build_minhash_signatures(detections: DataFrame, min_hosts: int) -> DataFrame:
    """Build bottom-k MinHash signatures as (family, hosts, reach).

    ``hosts`` holds all of a family's host hashes up to the cutoff ``reach``, which is null if the
    signature isn't full.
    """
    host_hashes = detections.select("family", xxhash64("guid").alias("host")).distinct()
    rank = row_number().over(Window.partitionBy("family").orderBy("host"))
    bottom_k = host_hashes.withColumn("place", rank).filter(
        col("place") <= MINHASH_SIZE
    )
    cutoff = when(count("*") == MINHASH_SIZE, F.max("host")).alias("reach")
    signatures = bottom_k.groupBy("family").agg(
        collect_list("host").alias("hosts"), cutoff
    )
    return signatures.filter(size("hosts") >= min(min_hosts, MINHASH_SIZE))


def _build_lsh_band_keys(signatures: DataFrame) -> DataFrame:
    """Return (sized, band, key), keyed on the signature's two hosts with the smallest per-band hashes.

    Using two distinct hosts per key stops one cloned host from putting its families in the same bucket.
    """
    band_hashes = sort_array(transform("hosts", lambda host: xxhash64(host, "band")))
    return signatures.withColumn("band", explode_buckets(LSH_BANDS)).select(
        struct(size("hosts").alias("n_hosts"), "family").alias("sized"),
        "band",
        xxhash64(F.slice(band_hashes, 1, 2)).alias("key"),
    )


def find_similar_families(
    detections: DataFrame, min_jaccard: float = 0.5, min_hosts: int = MIN_HOSTS
) -> DataFrame:
    """Return (family_a, family_b, jaccard) for pairs of families with highly similar host sets.

    A single pass reduces each family to a fixed-size MinHash signature. Locality-sensitive hashing
    generates candidate pairs, and similarity is estimated from the signatures alone, so the cost per
    pair is independent of host count. A few pairs may be missed, but none with identical host sets.
    """
    signatures = materialize(_build_minhash_signatures(detections, min_hosts))
    candidates = (
        count_cooccurrences(
            materialize(_build_lsh_band_keys(signatures)), ["band", "key"], "sized"
        )
        .filter(col("a.n_hosts") >= min_jaccard * col("b.n_hosts"))
        .selectExpr(
            "least(a.family, b.family) AS family_a",
            "greatest(a.family, b.family) AS family_b",
        )
        .distinct()
    )
    pairs = candidates.join(
        signatures.toDF("family_a", "hosts_a", "reach_a"), "family_a"
    )
    pairs = pairs.join(signatures.toDF("family_b", "hosts_b", "reach_b"), "family_b")
    cutoff = least("reach_a", "reach_b")
    union = F.filter(
        array_union("hosts_a", "hosts_b"),
        lambda host: isnull(cutoff) | (host <= cutoff),
    )
    jaccard = size(array_intersect("hosts_a", "hosts_b")) / size(union)
    threshold = when(isnull(cutoff), min_jaccard).otherwise(
        min_jaccard - _ESTIMATE_MARGIN
    )
    return pairs.filter(jaccard >= threshold).select(
        "family_a", "family_b", jaccard.alias("jaccard")
    )
