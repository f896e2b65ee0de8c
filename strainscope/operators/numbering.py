"""Distributed row numbering, and the name-to-id index tables built with it."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from strainscope.runtime import materialize, prefilter_by_keys

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_PARTITION_OFFSET_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], column: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers ordered by a unique key, without shuffling to a single partition.

    The sort range-partitions the rows. A row's number is its offset within its partition plus the
    sizes of the preceding partitions, and only those sizes are collected to the driver. Range bounds
    are sampled and may change on recomputation, so the offsets are materialized before use.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(column, monotonically_increasing_id())
    )
    partition_id = shiftright(column, _PARTITION_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    partition_starts = expr(
        f"array({', '.join(f'{n}L' for n in accumulate(preceding_sizes, initial=start))})"
    )
    row_offset = col(column).bitwiseAND((1 << _PARTITION_OFFSET_BITS) - 1)
    return sorted_df.withColumn(column, partition_starts[partition_id] + row_offset)


def build_index(df: DataFrame, name_column: str, id_column: str) -> DataFrame:
    """Map the sorted distinct values of ``name_column`` to consecutive ids starting at 0."""
    return add_row_numbers(df.select(name_column).distinct(), [name_column], id_column)


def build_host_index(df: DataFrame) -> DataFrame:
    """Build the (guid, host_id) index for the hosts in ``df``."""
    return build_index(df, "guid", "host_id")


def build_family_index(df: DataFrame) -> DataFrame:
    """Build the (family, family_id) index for the families in ``df``."""
    return build_index(df, "family", "family_id")


def build_new_index_entries(index: DataFrame, df: DataFrame) -> DataFrame:
    """Build entries for the names in ``df`` that are missing from a (name, id) index.

    New ids start after the current maximum. Gaps aren't filled, since saved vectors may use those ids.
    """
    name_column, id_column = index.columns
    max_id = index.agg(F.max(id_column)).first()[0]
    new_names = (
        df.select(name_column)
        .distinct()
        .join(prefilter_by_keys(index, df, name_column), name_column, "left_anti")
    )
    start = 0 if max_id is None else max_id + 1
    return add_row_numbers(new_names, [name_column], id_column, start)
