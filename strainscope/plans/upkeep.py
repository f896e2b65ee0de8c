"""Incrementally update stored tables as deliveries arrive.

Each job is a single atomic, idempotent commit, so it is safe to interrupt and retry.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from strainscope.operators import matrix
from strainscope.operators.matrix import TimeWindow
from strainscope.operators.numbering import build_new_index_entries
from strainscope.operators.prepare import (
    filter_identified_detections,
    normalize_family,
    filter_timestamped_detections,
)
from strainscope.runtime import materialize, prefilter_by_keys, run_concurrently
from strainscope.sources import log_text
from strainscope.sources.store import Transaction, Snapshot, Store
from strainscope.sources.tables import (
    FAMILY_INDEX,
    HOST_INDEX,
    PAIR_COUNTS,
    QUARANTINE,
    Table,
)

log = logging.getLogger(__name__)

ENCODED_CELLS = Table(
    "encoded_cells", "host_id bigint, family_id bigint, n_detections bigint"
)
UNNAMED_CELLS = Table("unnamed_cells", ENCODED_CELLS.schema)
ENCODING_LOSSES = Table("encoding_losses", "n_pairs bigint, n_detections bigint")


def ingest_delivery(
    store: Store, delivery_id: str, log_paths: Sequence[str], strict: bool = False
) -> Snapshot:
    """Append a delivery of text shards to the detections and quarantine tables, exactly once.

    With ``strict``, any invalid line fails the load and nothing is committed.
    """
    if not store.current().has_applied(delivery_id):
        with store.commit(delivery_id) as out:
            lines = log_text.read_log_lines(store.spark, log_paths)
            log_text.write_log(out, lines, strict, append=True)
    return store.current()


def append_index_entries(out: Transaction, df: DataFrame) -> None:
    """Assign ids to the hosts and families in ``df`` that are missing from the stored indexes."""

    def extend_index(index: Table) -> None:
        out.append(index, build_new_index_entries(out.read(index), df))
        out.tidy(index)

    run_concurrently(
        out.spark,
        partial(extend_index, HOST_INDEX),
        partial(extend_index, FAMILY_INDEX),
    )


def extend_indexes(store: Store, detections: DataFrame) -> Snapshot:
    """Append new hosts and families to the indexes. Existing ids are stable, so a rerun adds nothing."""
    with store.commit() as out:
        append_index_entries(out, filter_identified_detections(detections))
    return out


def encode_detections(
    store: Store, detections: DataFrame, host_index: DataFrame, family_index: DataFrame
) -> Snapshot:
    """Write the matrix encoded with existing indexes, plus counts of unmatched pairs and detections."""
    pairs = matrix.count_pairs(filter_identified_detections(detections))
    with store.commit() as out:
        encoded = matrix.encode_pairs(pairs, host_index, family_index, "left")
        cells = materialize(encoded.select(*ENCODED_CELLS.columns))
        has_ids = isnotnull("host_id") & isnotnull("family_id")
        unmatched_counts = cells.filter(~has_ids).selectExpr(
            "count(*) AS n_pairs", "coalesce(sum(n_detections), 0) AS n_detections"
        )
        out.write_all(
            {ENCODED_CELLS: cells.filter(has_ids), ENCODING_LOSSES: unmatched_counts}
        )
    log.info("left out for lack of an id: %s", out.read(ENCODING_LOSSES).first())
    return out


def init_from_saved_matrix(
    store: Store, cells: DataFrame, host_index: DataFrame, family_index: DataFrame
) -> Snapshot:
    """Initialize an empty store by decoding a saved matrix, quarantining cells with unknown ids."""
    if not store.current().version:
        with store.commit() as out:
            decoded = matrix.decode_cells(cells, host_index, family_index, "left")
            has_names = isnotnull("guid") & isnotnull("family")
            out.write_all(
                {
                    PAIR_COUNTS: decoded.filter(has_names),
                    UNNAMED_CELLS: decoded.filter(~has_names),
                }
            )
    return store.current()


def _apply_deltas(
    out: Transaction, delivery_id: str, deltas: DataFrame, parsed: DataFrame
) -> None:
    """Upsert changed cells, delete those whose count reaches zero, and quarantine invalid lines."""
    out.manifest.notes.setdefault("delivered_in", {})[delivery_id] = out.version
    materialized_deltas, _ = run_concurrently(
        out.spark,
        lambda: materialize(deltas),
        lambda: out.append(QUARANTINE, log_text.filter_invalid_lines(parsed)),
    )
    affected_cells = out.read(
        PAIR_COUNTS,
        lambda cells: prefilter_by_keys(cells, materialized_deltas, "guid", "family"),
    )
    updated_counts = matrix.apply_count_deltas(affected_cells, materialized_deltas)
    out.upsert(PAIR_COUNTS, updated_counts, delete_where=col("n_detections") == 0)


def merge_delivery(store: Store, delivery_id: str, lines: DataFrame) -> Snapshot:
    """Merge a delivery of (shard, line) rows into the stored matrix, exactly once."""
    if not store.current().has_applied(delivery_id):
        with store.commit(delivery_id) as out:
            parsed = log_text.parse_log_lines(lines)
            new_detections = normalize_family(log_text.filter_valid_detections(parsed))
            _apply_deltas(out, delivery_id, matrix.count_pairs(new_detections), parsed)
    return store.current()


def init_window(store: Store, history: DataFrame, window: TimeWindow) -> Snapshot:
    """Initialize an empty store with the matrix of detections in a time window."""
    if not store.current().version:
        with store.commit() as out:
            out.write(
                PAIR_COUNTS,
                matrix.count_pairs(
                    filter_timestamped_detections(history).filter(window.covers())
                ),
            )
            out.manifest.notes["window"] = window
    return store.current()


def slide_window(
    store: Store,
    delivery_id: str,
    history: DataFrame,
    lines: DataFrame,
    window: TimeWindow,
) -> Snapshot:
    """Slide the stored matrix to a new time window and merge a delivery, exactly once.

    ``history`` holds all detections received before this delivery. Windowing uses event time, so
    late-arriving records count in the correct window and those past its end are deferred to a later one.
    """
    if not store.finished().has_applied(delivery_id):
        with store.commit(delivery_id) as out:
            previous_window = TimeWindow(*out.manifest.notes["window"])
            parsed = log_text.parse_log_lines(lines)
            new_detections = normalize_family(log_text.filter_valid_detections(parsed))
            _apply_deltas(
                out,
                delivery_id,
                matrix.compute_window_deltas(
                    filter_timestamped_detections(history),
                    new_detections,
                    previous_window,
                    window,
                ),
                parsed,
            )
            out.manifest.notes["window"] = window
    return store.current()


def diff_delivery(store: Store, delivery_id: str) -> DataFrame:
    """Compare the matrix snapshots immediately before and after a delivery, ignoring later commits."""
    version = store.finished().manifest.notes["delivered_in"][delivery_id]
    before = store.before(version)
    after = store.at(version)
    return matrix.compare_matrices(before.read(PAIR_COUNTS), after.read(PAIR_COUNTS))
