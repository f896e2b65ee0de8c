"""Shard a corpus using a fixed number of virtual slots.

Records are hashed into thousands of slots, and the slot count never changes. A small versioned map
assigns each slot to a shard. Rebalancing for new data or a different shard count updates that map
and reassigns only a few slots, so most records stay in the same shard.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, pmod, when, xxhash64

from strainscope.llm.rows import (
    nest_columns,
    add_running_total,
    text_or_empty,
    unnest_columns,
)
from strainscope.sources.store import Snapshot, Store
from strainscope.sources.tables import Table

SLOT_MAP = Table(
    "slot_map",
    "virtual_slot int, shard int, n_bytes bigint, is_split boolean, moved_from int",
)

# The slot map is computed on the driver and broadcast, so its size is capped.
MAX_SLOTS = 1 << 20

_NO_SHARD = -1


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding settings. ``tolerance`` is the relative deviation from the mean shard size allowed before slots move."""

    n_shards: int = 40
    n_slots: int = 4096
    tolerance: float = 0.01

    def __post_init__(self) -> None:
        if not 1 <= self.n_shards <= self.n_slots <= MAX_SLOTS:
            raise ValueError(f"expected 1 <= n_shards <= n_slots <= {MAX_SLOTS}")


def add_size_and_hash(docs: DataFrame, overhead: int = 16) -> DataFrame:
    """Add ``size`` (the text's UTF-8 byte length plus ``overhead``) and ``text_hash``.

    Downstream steps need only these columns and ``doc_id``. Null text is treated as empty.
    """
    size = octet_length(text_or_empty()).cast("long") + overhead
    return docs.withColumns({"size": size, "text_hash": xxhash64(text_or_empty())})


def _virtual_slot(n_slots: int, split_slots: list[int]) -> Column:
    """Compute a record's slot from its text hash, salted with ``doc_id`` if that slot is split."""
    text_slot = pmod("text_hash", lit(n_slots))
    salted_slot = pmod(xxhash64("text_hash", "doc_id"), lit(n_slots))
    return (
        when(text_slot.isin(split_slots), salted_slot).otherwise(text_slot).cast("int")
    )


def _compute_slot_sizes(
    records: DataFrame, n_slots: int, split_slots: list[int]
) -> np.ndarray:
    sizes = np.zeros(n_slots, np.int64)
    for slot, size in (
        records.groupBy(_virtual_slot(n_slots, split_slots))
        .agg(F.sum("size"))
        .collect()
    ):
        sizes[slot] = size
    return sizes


def _select_slot_to_move(
    shards: np.ndarray, sizes: np.ndarray, loads: np.ndarray, tolerance: float
) -> int | None:
    """Return the best slot to move from an overloaded shard to the least loaded, or None if no move is worthwhile."""
    mean_load, min_load = loads.mean(), loads.min()
    for source_shard in np.argsort(-loads, kind="stable"):
        excess = loads[source_shard] - mean_load
        deficit = mean_load - min_load
        if excess <= 0 or max(excess, deficit) <= tolerance * mean_load:
            break
        candidates = np.flatnonzero(
            (shards == source_shard)
            & (sizes > 0)
            & (sizes < loads[source_shard] - min_load)
        )
        if len(candidates):
            return candidates[np.abs(sizes[candidates] - min(excess, deficit)).argmin()]
    return None


def update_slot_map(
    previous: np.ndarray, sizes: np.ndarray, config: ShardingConfig
) -> np.ndarray:
    """Return the shard for each slot, given the previous assignments and the slot sizes in bytes.

    Unassigned slots go to the least loaded shard, largest first. After that, slots move only while
    some shard is outside the tolerance. Ties are broken by lowest index.
    """
    is_unassigned = (previous == _NO_SHARD) | (previous >= config.n_shards)
    shards = np.where(is_unassigned, np.arange(len(sizes)) % config.n_shards, previous)
    loads = np.zeros(config.n_shards, np.int64)
    np.add.at(loads, shards[~is_unassigned], sizes[~is_unassigned])
    for slot in sorted(
        np.flatnonzero(is_unassigned & (sizes > 0)), key=lambda slot: -sizes[slot]
    ):
        shards[slot] = loads.argmin()
        loads[shards[slot]] += sizes[slot]
    while (
        slot := _select_slot_to_move(shards, sizes, loads, config.tolerance)
    ) is not None:
        source_shard, shards[slot] = shards[slot], loads.argmin()
        loads[source_shard] -= sizes[slot]
        loads[shards[slot]] += sizes[slot]
    return shards


def rebalance(
    records: DataFrame, root: str, config: ShardingConfig = ShardingConfig()
) -> Snapshot:
    """Commit the next version of the slot map under ``root``, given records from ``add_size_and_hash``.

    Identical texts hash to the same slot and so share a shard. A slot larger than the mean shard size
    is permanently marked as split, and its records are salted by id across all slots. ``moved_from``
    holds the previous shard of each moved slot. With no records, slots are assigned round-robin.
    """
    spark = records.sparkSession
    n_slots = config.n_slots
    store = Store(spark, root)
    previous = np.full(n_slots, _NO_SHARD)
    was_split = np.zeros(n_slots, bool)
    if (current := store.current()).version:
        if current.manifest.notes["n_slots"] != n_slots:
            raise ValueError(
                f"the map in {root} has {current.manifest.notes['n_slots']} slots"
            )
        for entry in current.read(SLOT_MAP).collect():
            previous[entry.virtual_slot], was_split[entry.virtual_slot] = (
                entry.shard,
                entry.is_split,
            )
    sizes = _compute_slot_sizes(records, n_slots, [])
    is_split = was_split | (sizes > sizes.sum() // config.n_shards)
    if split_slots := np.flatnonzero(is_split).tolist():
        sizes = _compute_slot_sizes(records, n_slots, split_slots)
    shards = update_slot_map(previous, sizes, config)
    moved_from = pa.array(previous, mask=(previous == shards) | (previous == _NO_SHARD))
    entries = pa.table(
        [np.arange(n_slots), shards, sizes, is_split, moved_from], SLOT_MAP.columns
    )
    with store.commit() as snapshot:
        snapshot.write(SLOT_MAP, spark.createDataFrame(entries).coalesce(1))
        snapshot.manifest.notes.update(
            n_slots=n_slots, n_shards=config.n_shards, split_slots=split_slots
        )
    return snapshot


def assign_shards(records: DataFrame, slot_map: Snapshot) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position`` to records from ``add_size_and_hash``.

    Positions are contiguous from 0 within each shard and ordered by a hash of id and text, which also
    shuffles the shard for training. Every row gets a unique position, even with a null or duplicate id
    or empty or very long text; rows with the same id and text get adjacent positions. Other columns
    pass through unless a result column overwrites them. Empty input produces empty output.
    """
    metadata = slot_map.manifest.notes
    slot = _virtual_slot(metadata["n_slots"], metadata["split_slots"])
    hashed = nest_columns(
        records, virtual_slot=slot, draw=xxhash64("doc_id", "text_hash")
    )
    with_shard = hashed.join(
        broadcast(slot_map.read(SLOT_MAP).select("virtual_slot", "shard")),
        "virtual_slot",
    )
    with_position = add_running_total(with_shard, "shard", "draw", lit(1), "position")
    return unnest_columns(with_position, "virtual_slot", "shard", "position")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write records to a new path, partitioned by shard, with a contiguous range of positions per file."""
    sharded_df.orderBy("shard", "position").write.partitionBy("shard").parquet(path)
