"""Mine frequent itemsets of families across hosts with MLlib's FP-growth.

FP-growth recurses once per item in a basket, so a cloned host with a thousand families would
overflow an executor's stack. Rather than dropping such hosts, baskets are repeatedly split into
shorter conditional baskets that preserve the frequent itemsets. Until all are short enough, they
stay in long format as (guid, family) rows, where guid identifies the basket and family the item.

An item is a set of families encoded as tab-delimited names. The logs are tab-separated, so names
never contain a tab. Initially, every item is a single family.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    size,
    sort_array,
    split,
    substring_index,
)

from strainscope.config import GENERIC_FAMILIES, MIN_HOSTS
from strainscope.operators.cooccurrence import count_shared_hosts
from strainscope.operators.matrix import compute_family_prevalence
from strainscope.runtime import materialize, get_target_parallelism

# With the JVM's default stack size, FP-growth fails at about 300 items.
MAX_BASKET_ITEMS = 128

_TAB = "\t"


def _filter_frequent_families(cells: DataFrame, threshold: int) -> DataFrame:
    """Keep the cells of frequent families. At most (cell count / ``threshold``) families qualify."""
    frequent = compute_family_prevalence(cells, "family").filter(
        col("n_hosts") >= threshold
    )
    return cells.join(materialize(frequent), "family", "left_semi")


def _build_conditional_baskets(
    basket_items: DataFrame, frequent_pairs: DataFrame
) -> DataFrame:
    """Split each basket into one per item, containing its frequent pairs with more frequent items.

    Every frequent itemset of three or more items is then found exactly once, under its rarest item.
    """
    ordered_pairs = frequent_pairs.selectExpr(
        "if(n_a <= n_b, family_a, family_b) AS head",
        "if(n_a <= n_b, family_b, family_a) AS partner",
    )
    candidates = basket_items.withColumnRenamed("family", "head").join(
        ordered_pairs, "head"
    )
    matched = candidates.join(
        basket_items.withColumnRenamed("family", "partner"),
        ["guid", "partner"],
        "left_semi",
    )
    # Items in the same basket differ only in their last family.
    extended_item = concat_ws(_TAB, "head", substring_index("partner", _TAB, -1))
    return matched.select(
        concat_ws(_TAB, "guid", "head").alias("guid"), extended_item.alias("family")
    )


def mine_frequent_family_sets(
    cells: DataFrame,
    support_denominator: int = 1000,
    min_hosts: int = MIN_HOSTS,
    generic_families: Sequence[str] = GENERIC_FAMILIES,
) -> DataFrame:
    """Return (families, n_hosts) for all frequent itemsets of two or more non-generic families.

    ``cells`` must be distinct (guid, family) pairs. An itemset is frequent if it occurs on at least
    ``1 / support_denominator`` of all hosts and on at least ``min_hosts`` hosts.
    """
    threshold = max(
        min_hosts,
        math.ceil(cells.select("guid").distinct().count() / support_denominator),
    )
    basket_items = _filter_frequent_families(
        cells.filter(~col("family").isin(list(generic_families))), threshold
    )
    itemset_dfs = []
    while True:
        basket_items = materialize(basket_items)
        basket_sizes = basket_items.groupBy("guid").count().filter("count > 1")
        n_baskets, max_basket_size = basket_sizes.agg(
            count("*"), F.max("count")
        ).first()
        if not n_baskets or max_basket_size <= MAX_BASKET_ITEMS:
            break
        frequent_pairs = materialize(count_shared_hosts(basket_items, threshold))
        itemset_dfs.append(
            frequent_pairs.selectExpr(
                "array(family_a, family_b) AS items", "n_both AS freq"
            )
        )
        basket_items = _build_conditional_baskets(basket_items, frequent_pairs)
    baskets = basket_items.groupBy("guid").agg(collect_list("family").alias("items"))
    baskets = materialize(baskets.filter(size("items") > 1))
    # MLlib expects support as a fraction of baskets; subtract 0.5 to guard against floating-point error.
    min_support = (threshold - 0.5) / max(n_baskets, threshold)
    model = FPGrowth(
        minSupport=min_support, numPartitions=get_target_parallelism(cells.sparkSession)
    ).fit(baskets)
    itemset_dfs.append(
        model.freqItemsets.filter((size("items") > 1) & (col("freq") >= threshold))
    )
    families = sort_array(array_distinct(split(array_join("items", _TAB), _TAB)))
    return reduce(DataFrame.union, itemset_dfs).select(
        families.alias("families"), expr("freq n_hosts")
    )
