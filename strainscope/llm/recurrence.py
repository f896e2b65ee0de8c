"""Detect which of the hashes extracted from each text occur more than once in the corpus.

Each kilobyte of text produces dozens of hashes. For both shuffles (to the bucket that counts them,
then back to their text), they are packed into one binary value per source and destination.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from strainscope.llm import arrays
from strainscope.runtime import compute_num_partitions

# Bounds on the number of hashes counted per task.
MIN_BUCKET_ENTRIES = 1 << 16
MAX_BUCKET_ENTRIES = 1 << 19

_PACKED = "bucket long, entries binary"


def _pack_by_bucket(entries: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    order, is_bucket_start = arrays.lexicographic_argsort([bucket])
    starts = np.flatnonzero(is_bucket_start)
    values = arrays.pack_runs([field.take(order) for field in entries], starts)
    return pa.record_batch(
        {"bucket": bucket[order[starts]], "entries": pa.array(values, pa.binary())}
    )


def _flag_duplicate_hashes(entries: np.ndarray) -> np.ndarray:
    """Flag entries with a duplicate hash in place, and return the index of one entry per hash."""
    order, is_first = arrays.lexicographic_argsort(entries[:1])
    is_last = np.roll(is_first, -1)
    entries[1][order.compress(~(is_first & is_last))] |= 1
    return order.compress(is_last)


class DuplicateHashDetector(ABC):
    """Base class for duplicate hash detection. Subclasses extract the hashes and aggregate the results.

    Each entry is one column of a 2D array. ``schema`` is the output schema of ``summarize``, and
    ``entries_per_byte`` is an estimate used to size the buckets.
    """

    schema: str
    entries_per_byte: float

    @abstractmethod
    def draw(self, texts: pa.RecordBatch) -> np.ndarray:
        """Extract entries from the texts: hash, duplicate flag, doc, variant and any extra fields."""

    @abstractmethod
    def report(self, entries: np.ndarray) -> np.ndarray:
        """Build reports from a bucket's flagged entries: doc, variant and any extra fields."""

    @abstractmethod
    def summarize(self, reports: np.ndarray) -> pa.Table:
        """Aggregate all reports for a subset of the documents into result rows."""

    def run(self, texts: DataFrame, text_column: str) -> DataFrame:
        """Run detection on ``text_column``. All other columns must be numeric keys, including doc and variant."""
        keys = texts.drop(text_column).columns
        n_bytes = texts.agg(F.sum(octet_length(text_column))).first()[0] or 0
        n_entries = int(n_bytes * self.entries_per_byte)
        n_buckets = compute_num_partitions(
            texts.sparkSession, n_entries, MIN_BUCKET_ENTRIES, MAX_BUCKET_ENTRIES
        )

        def partition_hashes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_distinct = arrays.flag_changes(
                    *(arrays.numbers(batch, key) for key in keys)
                )
                entries = self.draw(batch.filter(is_distinct))
                # Route one entry per hash and batch by hash. The rest are already flagged, so any bucket works.
                unique_indices = _flag_duplicate_hashes(entries)
                bucket = entries[3] % n_buckets
                bucket[unique_indices] = entries[0, unique_indices] % n_buckets
                yield _pack_by_bucket(entries, bucket)

        def report_duplicates(bucket: pa.Table) -> pa.Table:
            entries = arrays.unpack_matrix(*bucket["entries"].to_pylist())
            _flag_duplicate_hashes(entries)
            reports = self.report(entries)
            return pa.table(_pack_by_bucket(reports, reports[1] % n_buckets))

        def summarize_bucket(bucket: pa.Table) -> pa.Table:
            return self.summarize(arrays.unpack_matrix(*bucket["entries"].to_pylist()))

        # An entry's bucket depends on its batch, so sort to ensure a retried task forms the same batches.
        entries_df = texts.sortWithinPartitions(keys).mapInArrow(
            partition_hashes, _PACKED
        )
        reports_df = entries_df.groupBy("bucket").applyInArrow(
            report_duplicates, _PACKED
        )
        return reports_df.groupBy("bucket").applyInArrow(summarize_bucket, self.schema)
