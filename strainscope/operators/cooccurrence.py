"""Family co-occurrence on hosts, computed from direct counts rather than a model.

Most functions take ``cells``: distinct (guid, family) pairs, materialized because they are read
repeatedly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from strainscope.config import GENERIC_FAMILIES, MIN_HOSTS
from strainscope.functions import labels
from strainscope.operators.clusters import explode_members
from strainscope.operators.components import connected_components
from strainscope.operators.grouping import exact_median, count_cooccurrences
from strainscope.operators.matrix import compute_family_prevalence
from strainscope.runtime import materialize

# Hosts with more families than this, such as cloned machine images, are treated as "wide".
WIDE_HOST_FAMILIES = 64

# Maximum wide hosts excluded from pair generation per family. The rest are paired block by block.
MAX_SPARED = 16


def get_distinct_cells(detections: DataFrame) -> DataFrame:
    """Materialize the distinct (guid, family) pairs of identified detections."""
    return materialize(detections.select("guid", "family").distinct())


def _compute_family_stats(
    cells: DataFrame, wide_cells: DataFrame, min_shared: int
) -> DataFrame:
    """Return (family, n_hosts, spared) for families with at least ``min_shared`` hosts.

    ``spared`` lists the family's widest hosts, which are excluded from pair generation.
    """
    width_window = Window.partitionBy("family").orderBy(desc("width"), "guid")
    excluded_hosts = (
        wide_cells.withColumn("place", row_number().over(width_window))
        .filter(col("place") <= min(min_shared - 1, MAX_SPARED))
        .groupBy("family")
        .agg(collect_list("guid").alias("spared"))
    )
    frequent = compute_family_prevalence(cells, "family").filter(
        col("n_hosts") >= min_shared
    )
    family_stats = frequent.join(excluded_hosts, "family", "left")
    return family_stats.withColumn(
        "spared", coalesce("spared", array().cast("array<string>"))
    )


def count_shared_hosts(
    cells: DataFrame, min_shared: int = MIN_HOSTS, min_jaccard: float = 0.0
) -> DataFrame:
    """Return (family_a, family_b, n_a, n_b, n_both, jaccard) for pairs that meet both thresholds.

    Prefix filtering gives exact counts without expanding the widest hosts into pairs. Each family
    excludes up to ``min_shared - 1`` wide hosts from candidate generation. A qualifying pair is
    still generated from its narrowest shared host, which neither family can have excluded. The
    excluded hosts are then checked for the candidate pairs only.
    """
    widths = cells.groupBy("guid").agg(count("*").alias("width"))
    wide_cells = cells.join(
        materialize(widths.filter(col("width") > WIDE_HOST_FAMILIES)), "guid"
    )
    family_stats = materialize(_compute_family_stats(cells, wide_cells, min_shared))
    prefix_cells = cells.join(family_stats, "family").filter(
        ~array_contains("spared", col("guid"))
    )
    candidates = (
        count_cooccurrences(prefix_cells, ["guid"], "family")
        .groupBy(col("a").alias("family_a"), col("b").alias("family_b"))
        .agg(F.sum("n").alias("n_met"))
        .join(family_stats.toDF("family_a", "n_a", "spared_a"), "family_a")
        .join(family_stats.toDF("family_b", "n_b", "spared_b"), "family_b")
        .withColumn("spared", array_union("spared_a", "spared_b"))
        .selectExpr("*", "least(n_met + size(spared), n_a, n_b) AS at_most")
        .filter(
            f"at_most >= {min_shared} AND at_most / (n_a + n_b - at_most) >= {min_jaccard}D"
        )
    )
    return (
        candidates.withColumn("guid", explode_outer("spared"))
        .selectExpr(
            "*", "if(array_contains(spared_a, guid), family_b, family_a) AS family"
        )
        .join(wide_cells, ["guid", "family"], "left")
        .groupBy("family_a", "family_b", "n_a", "n_b")
        .agg(expr("max(n_met) + count(width) AS n_both"))
        .selectExpr("*", "n_both / (n_a + n_b - n_both) AS jaccard")
        .filter((col("n_both") >= min_shared) & (col("jaccard") >= min_jaccard))
    )


def family_cooccurrence(cells: DataFrame, min_shared: int = MIN_HOSTS) -> DataFrame:
    """Return the pairs from ``count_shared_hosts`` with their ``lift``.

    Lift is the observed number of shared hosts divided by the number expected under independence.
    """
    n_hosts = cells.agg(count_distinct("guid")).scalar()
    lift = (
        col("n_both").cast("double")
        * n_hosts
        / (col("n_a").cast("double") * col("n_b"))
    )
    pairs = count_shared_hosts(cells, min_shared)
    return pairs.select("family_a", "family_b", "n_both", "jaccard", lift.alias("lift"))


def _find_identical_host_sets(cells: DataFrame, min_hosts: int) -> DataFrame:
    """Return (family, first_twin), mapping each family to the canonical family for its host set.

    Host sets are compared by a 128-bit checksum. The name that sorts first is canonical.
    """
    checksums = [
        bit_xor(xxhash64(lit(seed), "guid")).alias(f"sum{seed}") for seed in (0, 1)
    ]
    host_sets = cells.groupBy("family").agg(count("*").alias("n_hosts"), *checksums)
    host_sets = materialize(host_sets.filter(col("n_hosts") >= min_hosts))
    fingerprint_cols = ["n_hosts", "sum0", "sum1"]
    canonical_families = host_sets.groupBy(*fingerprint_cols).agg(
        F.min("family").alias("first_twin")
    )
    return host_sets.join(materialize(canonical_families), fingerprint_cols).select(
        "family", "first_twin"
    )


def cooccurrence_groups(
    detections: DataFrame,
    min_shared: int = MIN_HOSTS,
    min_jaccard: float = 0.5,
    generic_families: Sequence[str] = GENERIC_FAMILIES,
) -> DataFrame:
    """Group families into connected components by host overlap, and flag the targeted groups.

    Families with identical host sets are linked to one canonical family. Only that family is
    compared with others, so a large set of aliases costs no more than a single family.
    """
    non_generic = detections.filter(~col("family").isin(list(generic_families)))
    deduplicated = materialize(
        non_generic.select("guid", "family", "industry", "country").distinct()
    )
    cells = get_distinct_cells(deduplicated)
    aliases = _find_identical_host_sets(cells, min_shared)
    is_canonical = col("family") == col("first_twin")
    canonical_cells = materialize(
        cells.join(aliases.filter(is_canonical), "family", "left_semi")
    )
    pairs = count_shared_hosts(canonical_cells, min_shared, min_jaccard).select(
        "family_a", "family_b"
    )
    edges = pairs.union(aliases.filter(~is_canonical)).toDF("a", "b")
    groups = connected_components(edges).withColumnRenamed("node", "family")
    members = groups.groupBy("leader").agg(
        F.min("family").alias("first_family"),
        sort_array(collect_list("family")).alias("families"),
    )
    n_hosts = count_distinct("guid").alias("n_hosts")
    stats = deduplicated.join(groups, "family").groupBy("leader")
    stats = stats.agg(n_hosts, labels.industry_count(), labels.country_count())
    return (
        members.join(stats, "leader")
        .drop("leader")
        .withColumn("is_targeted", labels.is_targeted())
    )


def find_outbreak_components(cells: DataFrame, max_hosts: int = 5) -> DataFrame:
    """Return (guid, first_guid, n_hosts, n_families) for hosts connected by low-prevalence families.

    Only families with 2 to ``max_hosts`` hosts are used. Each host gets an edge to the family's
    lowest guid, which connects them without generating all pairs.
    """
    uncommon = compute_family_prevalence(cells, "family").filter(
        col("n_hosts").between(2, max_hosts)
    )
    uncommon_cells = materialize(
        cells.join(materialize(uncommon), "family", "left_semi")
    )
    anchors = uncommon_cells.groupBy("family").agg(F.min("guid").alias("anchor"))
    edges = (
        uncommon_cells.join(anchors, "family")
        .selectExpr("guid AS a", "anchor AS b")
        .filter("a != b")
    )
    host_components = connected_components(edges).withColumnRenamed("node", "guid")
    families_per_anchor = anchors.groupBy(col("anchor").alias("guid")).count()
    outbreaks = (
        host_components.join(families_per_anchor, "guid", "left")
        .groupBy("leader")
        .agg(
            F.min("guid").alias("first_guid"),
            count("*").alias("n_hosts"),
            F.sum("count").alias("n_families"),
        )
    )
    return host_components.join(materialize(outbreaks), "leader").drop("leader")


def compute_host_support(detections: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return (cluster_id, n_held, n_hosts, n_members), counting hosts with exactly ``n_held`` members."""
    n_members = size("families").cast("bigint").alias("n_members")
    members = clusters.select(
        "cluster_id", n_members, explode("families").alias("family")
    )
    return (
        detections.select("guid", "family")
        .distinct()
        .join(members, "family")
        .groupBy("cluster_id", "n_members", "guid")
        .agg(count("*").alias("n_held"))
        .groupBy("cluster_id", "n_members", "n_held")
        .agg(count("*").alias("n_hosts"))
        .select("cluster_id", "n_held", "n_hosts", "n_members")
    )


def compute_infection_order(detections: DataFrame, clusters: DataFrame) -> DataFrame:
    """For each pair in a cluster, count the shared hosts that saw each first and find the median gap.

    Only families in the same cluster are compared, so the work per host is bounded by the report,
    however many families the host has. Gaps are pre-aggregated by value before the shuffle.
    """
    first_seen = detections.groupBy("guid", "family").agg(F.min("ts").alias("ts"))
    events = first_seen.join(explode_members(clusters), "family")
    events = materialize(
        events.select("cluster_id", "guid", struct("family", "ts").alias("arrival"))
    )
    pair_keys = ["cluster_id", "family_a", "family_b"]
    gaps = count_cooccurrences(
        events, ["cluster_id", "guid"], "arrival", keep=["cluster_id"]
    ).selectExpr(
        "cluster_id",
        "n",
        "a.family AS family_a",
        "b.family AS family_b",
        "coalesce(double(try_subtract(b.ts, a.ts)), double(b.ts) - double(a.ts)) AS gap",
    )
    histogram = materialize(gaps.groupBy(*pair_keys, "gap").agg(F.sum("n").alias("n")))
    conditions = {"n_a_first": "gap > 0", "n_b_first": "gap < 0", "n_same": "gap = 0"}
    order_counts = histogram.groupBy(*pair_keys).agg(
        *(
            expr(f"sum(if({condition}, n, 0))").alias(name)
            for name, condition in conditions.items()
        )
    )
    medians = exact_median(histogram, pair_keys, "gap").withColumnRenamed(
        "median", "median_gap"
    )
    return order_counts.join(medians, pair_keys)
