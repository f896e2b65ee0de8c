"""Skew-resistant operations on groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, expr, floor, lit, xxhash64

from strainscope.functions.buckets import explode_buckets, hash_bucket
from strainscope.runtime import materialize

# Target number of items per block during pair generation.
TILE_ITEMS = 128

# Width of the coarse bins used to locate the median before selecting its exact value.
MEDIAN_RANGE = 65_536


def salt_large_groups(
    df: DataFrame, keys: Sequence[str], item_col: str, max_rows: int
) -> DataFrame:
    """Add ``n_parts`` and the salt ``part``, splitting groups into buckets of up to about ``max_rows``.

    Items must be unique within a group. Only the few oversized groups are joined back, on a hash of
    the keys: joining on the keys themselves would leave all of a group's buckets in one partition.
    """
    hashed = df.withColumn("_tag", xxhash64(*keys))
    bucket_counts = hashed.groupBy("_tag").agg(
        ceil(count("*") / max_rows).alias("n_parts")
    )
    joined = hashed.join(
        materialize(bucket_counts.filter("n_parts > 1")), "_tag", "left"
    ).fillna({"n_parts": 1})
    return joined.drop("_tag").withColumn("part", hash_bucket(item_col, col("n_parts")))


def _build_block_pairs(df: DataFrame, keys: Sequence[str], item_col: str) -> DataFrame:
    """Return one row per group and pair of blocks, with their items in ``lows`` and ``highs``.

    Each block is also paired with itself, with null ``highs``. A small group yields only that row.
    """
    salted = salt_large_groups(df.select(*keys, item_col), keys, item_col, TILE_ITEMS)
    replicated = salted.withColumn("other", explode_buckets(col("n_parts")))
    with_block_ids = replicated.selectExpr(
        "*", "least(part, other) AS low", "greatest(part, other) AS high"
    )
    return with_block_ids.groupBy(*keys, "low", "high").agg(
        expr(f"sort_array(collect_list(if(part = low, {item_col}, NULL))) AS lows"),
        expr(
            f"if(low < high, sort_array(collect_list(if(part > low, {item_col}, NULL))), NULL) AS highs"
        ),
    )


def count_cooccurrences(
    df: DataFrame, keys: Sequence[str], item_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` keys, item pairs ``a`` < ``b`` and partial co-occurrence counts ``n``.

    The caller must sum ``n`` to get the number of groups containing each pair.

    Large groups are split into blocks, so no task holds a whole group or expands more than one
    block pair at a time. Identical block pairs, such as those from cloned machines, are expanded
    only once. Item pairs are generated after the last shuffle and feed the caller's map-side
    aggregation, so they are never shuffled unaggregated.
    """
    block_pairs = _build_block_pairs(df, keys, item_col).filter(
        "size(lows) > 1 OR highs IS NOT NULL"
    )
    paired_items_expr = "coalesce(highs, slice(lows, index + 2, size(lows)))"
    return (
        block_pairs.groupBy(*keep, "lows", "highs")
        .agg(count("*").alias("n"))
        .selectExpr("*", "posexplode(lows) AS (index, one)")
        .selectExpr(*keep, "n", "one", f"explode({paired_items_expr}) AS two")
        .selectExpr(*keep, "least(one, two) AS a", "greatest(one, two) AS b", "n")
    )


def _filter_median_bins(
    counts: DataFrame, partition_cols: Sequence[str], order: str, offset: Column
) -> DataFrame:
    """Keep the histogram bins whose cumulative count range contains the midpoint of ``total``."""
    cumulative_count = F.sum("n").over(
        Window.partitionBy(*partition_cols).orderBy(order)
    )
    with_offsets = counts.withColumn("below", offset + cumulative_count - col("n"))
    lower_bound = 2 * col("below")
    upper_bound = 2 * (col("below") + col("n"))
    return with_offsets.filter(col("total").between(lower_bound, upper_bound))


def exact_median(histogram: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact ``median`` per group from a histogram of integer values with counts ``n``.

    Spark's built-in exact median holds all of a group's values in one task's memory. This first
    finds the coarse bin containing the median and then searches within it, so a task processes at
    most the bins of one group or the values of one bin.
    """
    binned = histogram.withColumn("range", floor(col(value) / MEDIAN_RANGE))
    bin_counts = binned.groupBy(*keys, "range").agg(F.sum("n").alias("n"))
    bin_counts = bin_counts.withColumn(
        "total", F.sum("n").over(Window.partitionBy(*keys))
    )
    median_bins = _filter_median_bins(bin_counts, keys, "range", lit(0)).drop("n")
    candidates = binned.join(median_bins, [*keys, "range"])
    middle_values = _filter_median_bins(
        candidates, [*keys, "range"], value, col("below")
    )
    return middle_values.groupBy(*keys).agg(avg(value).alias("median"))
