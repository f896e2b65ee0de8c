"""DataFrame transformations shared by the corpus jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, shiftright, struct, xxhash64

from strainscope.runtime import materialize, get_target_parallelism

_NULL_ID_SENTINEL = (1 << 63) - 1
_BANDS_PER_TASK = 8


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(name, lit(""))


def document_key() -> dict[str, Column]:
    """Return a composite key that identifies and orders documents, even with null or duplicate ids.

    ``doc`` is the id, with nulls sorting last. ``variant`` distinguishes different texts with the
    same id. Rows with the same id and text share a key.
    """
    return {
        "doc": coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)),
        "variant": xxhash64(col("doc_id").cast("long"), text_or_empty()),
    }


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def nest_columns(
    df: DataFrame,
    passthrough_columns: Sequence[str] = ("*",),
    **working_columns: Column
) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the working columns."""
    return df.select(
        struct(*passthrough_columns).alias("row"), *alias_columns(**working_columns)
    )


def unnest_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, replacing any columns with the same names."""
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns), *result_columns
    )


def bounded_sample(
    df: DataFrame, row_hash: Column, n_rows: int, limit: int
) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``limit`` of the ``n_rows`` rows.

    Filtering first means the sort receives about ``limit`` rows in total rather than per task.
    """
    return (
        df.filter(pmod(row_hash, lit(max(n_rows, 1))) < limit)
        .orderBy(row_hash)
        .limit(limit)
    )


def add_running_total(
    df: DataFrame, group_key: str, hash_column: str, amount: Column, name: str
) -> DataFrame:
    """Add the exclusive cumulative sum of ``amount`` within each group, ordered by a 64-bit hash.

    To avoid processing a whole group in one task, the hash's leading bits split it into even bands.
    Band totals are accumulated first to get the starting offset for each band's running total.
    """
    band_bits = (_BANDS_PER_TASK * get_target_parallelism(df.sparkSession)).bit_length()
    banded = df.withColumn("band", shiftright(hash_column, 64 - band_bits))
    band_totals = banded.groupBy(group_key, "band").agg(F.sum(amount).alias("total"))
    cumulative_total = F.sum("total").over(
        Window.partitionBy(group_key).orderBy("band")
    )
    band_offsets = materialize(
        band_totals.select(
            group_key, "band", (cumulative_total - col("total")).alias(name)
        )
    )
    band_window = (
        Window.partitionBy(group_key, "band")
        .orderBy(hash_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col(name) + F.sum(amount).over(band_window) - amount
    return (
        banded.join(band_offsets, [group_key, "band"])
        .withColumn(name, running_total)
        .drop("band")
    )
