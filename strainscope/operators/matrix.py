"""The host-by-family matrix: counting, encoding, splitting and updating its cells."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from strainscope.config import GENERIC_FAMILIES, MIN_HOSTS, SplitConfig
from strainscope.runtime import materialize

_SPLIT_BUCKETS = 1_000_000


class TimeWindow(NamedTuple):
    """A time interval from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int

    def covers(self, ts_column: str = "ts") -> Column:
        """Return a predicate that is true for timestamps within the window."""
        return (col(ts_column) >= self.start) & (col(ts_column) < self.end)

    def moved(self, seconds: int) -> "TimeWindow":
        """Return the window shifted forward by ``seconds``."""
        return TimeWindow(self.start + seconds, self.end + seconds)


def count_pairs(detections: DataFrame) -> DataFrame:
    """Aggregate detections into the unencoded matrix of (guid, family, n_detections)."""
    return detections.groupBy("guid", "family").agg(count("*").alias("n_detections"))


def encode_hosts(
    pairs: DataFrame, host_index: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``host_id`` from the host index."""
    return pairs.join(host_index, "guid", how)


def encode_families(
    pairs: DataFrame, family_index: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``family_id`` from the family index."""
    return pairs.join(family_index, "family", how)


def encode_pairs(
    pairs: DataFrame, host_index: DataFrame, family_index: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add host and family ids. Unmatched pairs are dropped, or get null ids with ``how="left"``."""
    return encode_families(encode_hosts(pairs, host_index, how), family_index, how)


def decode_cells(
    cells: DataFrame, host_index: DataFrame, family_index: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``guid`` and ``family``. Unmatched cells are dropped, or get nulls with ``how="left"``."""
    return cells.join(host_index, "host_id", how).join(family_index, "family_id", how)


def add_test_flag(
    cells: DataFrame,
    config: SplitConfig = SplitConfig(),
    key_columns: Sequence[str] = ("guid", "family"),
) -> DataFrame:
    """Add ``is_test`` based on a seeded hash of the key columns.

    Unlike random sampling, this is stable across retries, repartitioning and log growth, so cells
    never leak between the training and test sets.
    """
    bucket = pmod(xxhash64(lit(config.seed), *key_columns), lit(_SPLIT_BUCKETS))
    return cells.withColumn("is_test", bucket < int(config.test_share * _SPLIT_BUCKETS))


def split_ratings(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cells into (train, test) on ``is_test``."""
    return cells.filter(~col("is_test")), cells.filter("is_test")


def _split_count_exprs() -> list[Column]:
    return [
        count_if(~col("is_test")).alias("n_train"),
        count_if("is_test").alias("n_test"),
    ]


def compute_split_sizes(cells: DataFrame, *group_columns: str) -> DataFrame:
    """Compute ``n_train`` and ``n_test``, overall or by ``group_columns``."""
    return cells.groupBy(*group_columns).agg(*_split_count_exprs())


def split_coverage(cells: DataFrame) -> DataFrame:
    """Return one row with the split sizes and counts of cold-start (test-only) ids and scorable cells."""
    train, test = split_ratings(cells)
    for entity in ("host", "family"):
        cold_ids = compute_split_sizes(cells, f"{entity}_id").filter(
            col("n_train") == 0
        )
        cold_ids = materialize(cold_ids.selectExpr(f"{entity}_id AS cold_{entity}"))
        test = test.join(cold_ids, col(f"{entity}_id") == col(f"cold_{entity}"), "left")
    is_scorable = col("is_test") & isnull("cold_host") & isnull("cold_family")
    return test.unionByName(train, allowMissingColumns=True).agg(
        *_split_count_exprs(),
        count_distinct("cold_host").alias("n_cold_hosts"),
        count_distinct("cold_family").alias("n_cold_families"),
        count_if(is_scorable).alias("n_scorable"),
    )


def compute_family_prevalence(
    cells: DataFrame, family_column: str = "family_id"
) -> DataFrame:
    """Compute ``n_hosts`` per family across training and test cells, ignoring detection counts."""
    return cells.groupBy(family_column).agg(count("*").alias("n_hosts"))


def get_family_info(family_index: DataFrame, cells: DataFrame) -> DataFrame:
    """Return (family_id, family, n_hosts) for families present in both the index and the matrix."""
    return family_index.join(compute_family_prevalence(cells), "family_id")


def flag_generic_families(
    families: DataFrame, generic_names: Sequence[str] = GENERIC_FAMILIES
) -> DataFrame:
    """Add ``is_generic``, true if the family exactly matches one of ``generic_names``."""
    return families.withColumn("is_generic", col("family").isin(list(generic_names)))


def flag_rare_families(families: DataFrame, min_hosts: int = MIN_HOSTS) -> DataFrame:
    """Add ``is_rare``, true if the family has fewer than ``min_hosts`` hosts."""
    return families.withColumn("is_rare", col("n_hosts") < min_hosts)


def audit_ids(
    id_column: str, index: DataFrame, cells: DataFrame, factors: DataFrame
) -> DataFrame:
    """Return the host or family ids that are inconsistent across the index, matrix and factors.

    A valid id has a name and at least one cell, and has a vector if and only if it has a training cell.
    """
    occurrences = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [
            cells.select(id_column, "is_test"),
            index.select(id_column, lit(True).alias("named")),
            factors.select(id_column, lit(True).alias("fitted")),
        ],
    )
    id_stats = occurrences.groupBy(col(id_column).alias("id")).agg(
        (count("named") > 0).alias("has_name"),
        (count("fitted") > 0).alias("has_vector"),
        *_split_count_exprs(),
    )
    has_cell = col("n_train") + col("n_test") > 0
    has_train_cell = col("n_train") > 0
    return id_stats.filter(
        ~(col("has_name") & has_cell & (col("has_vector") == has_train_cell))
    )


def apply_count_deltas(stored_counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return updated totals for the cells in ``deltas``. Other stored cells are omitted."""
    before = stored_counts.select(
        "guid", "family", col("n_detections").alias("n_before")
    )
    total = col("n_detections") + coalesce("n_before", lit(0))
    joined = deltas.join(before, ["guid", "family"], "left")
    return joined.select("guid", "family", total.alias("n_detections"))


def compute_window_deltas(
    history: DataFrame, batch: DataFrame, old: TimeWindow, new: TimeWindow
) -> DataFrame:
    """Compute each cell's count delta from sliding the window and ingesting a new batch.

    Only history that leaves or enters the window is read; the overlap is not recounted.
    """
    changed_history = history.filter(
        (old.covers() & ~new.covers()) | (new.covers() & ~old.covers())
    )
    records = changed_history.unionByName(batch.filter(new.covers()))
    delta = F.sum(when(new.covers(), 1).otherwise(-1)).alias("n_detections")
    return records.groupBy("guid", "family").agg(delta).filter(col("n_detections") != 0)


def compare_matrices(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return (guid, family, n_before, n_after, change) for every cell in either matrix."""
    counts = before.withColumnRenamed("n_detections", "n_before").join(
        after.withColumnRenamed("n_detections", "n_after"), ["guid", "family"], "full"
    )
    change_type = (
        when(col("n_before") == 0, "inserted")
        .when(col("n_after") == 0, "deleted")
        .when(col("n_before") == col("n_after"), "kept")
        .otherwise("updated")
    )
    return counts.fillna(0, ["n_before", "n_after"]).withColumn("change", change_type)
