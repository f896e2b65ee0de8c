"""Tests for sharding: balanced sizes, contiguous positions and low data movement when rebalancing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from strainscope.llm import queries, sharding
from strainscope.llm.sharding import SLOT_MAP, ShardingConfig
from strainscope.llm.tables import read_table
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def compute_shard_sizes(rows, position_col="position"):
    positions_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        positions_by_shard[row.shard].append(row[position_col])
        sizes[row.shard] += row.size
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    return sizes


def test_query_produces_forty_balanced_shards(spark, sample_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    rows = queries.sharded_documents(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sort_rows(row[:4] for row in rows) == sort_rows(expected)
    sizes = compute_shard_sizes(rows, "slot")
    assert sorted(sizes) == list(range(40)) and max(sizes.values()) < 1.02 * min(
        sizes.values()
    )


def test_colocates_duplicates_and_splits_hot_keys(spark, tmp_path):
    rows = [
        (n, generate_text("hot" if n % 3 == 0 else n // 3, 20)) for n in range(1500)
    ]
    records_df = sharding.add_size_and_hash(create_documents_df(spark, rows))
    slot_map = sharding.rebalance(records_df, str(tmp_path), ShardingConfig(8))
    sharded_rows = sharding.assign_shards(records_df, slot_map).collect()
    sizes = compute_shard_sizes(sharded_rows)
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in sharded_rows}
    )
    assert shards_per_text.pop(generate_text("hot", 20)) == 8 and set(
        shards_per_text.values()
    ) == {1}


def test_rebalance_updates_persisted_slot_map_incrementally(spark, tmp_path):
    records_df = sharding.add_size_and_hash(
        create_documents_df(
            spark, [(n, generate_text(n, 1 + n % 40)) for n in range(3000)]
        )
    )
    slot_maps = [
        sharding.rebalance(records_df, str(tmp_path), ShardingConfig(n, 1024))
        for n in (9, 9, 10, 6)
    ]
    assert [slot_map.version for slot_map in slot_maps] == [1, 2, 3, 4]
    _, rerun_moves, scale_out_moves, scale_in_moves = (
        m.read(SLOT_MAP).filter("moved_from IS NOT NULL").collect() for m in slot_maps
    )
    sizes_per_map = [
        compute_shard_sizes(sharding.assign_shards(records_df, slot_map).collect())
        for slot_map in slot_maps[1:]
    ]
    assert [len(sizes) for sizes in sizes_per_map] == [9, 10, 6]
    assert all(
        max(sizes.values()) < 1.03 * min(sizes.values()) for sizes in sizes_per_map
    )
    assert rerun_moves == [] and {entry.shard for entry in scale_out_moves} == {9}
    assert (
        sum(entry.n_bytes for entry in scale_out_moves)
        < 0.105 * sizes_per_map[0].total()
    )
    assert {entry.moved_from for entry in scale_in_moves} == {6, 7, 8, 9}
    with pytest.raises(ValueError, match="1024 slots"):
        sharding.rebalance(records_df, str(tmp_path), ShardingConfig(6, 2048))


def test_reassigns_slots_from_overloaded_shard():
    old_shards = np.arange(400) % 4
    slot_sizes = np.where(np.arange(400) % 4 == 0, 20, 10)
    new_shards = sharding.update_slot_map(
        old_shards, slot_sizes, ShardingConfig(4, 400)
    )
    assert (
        set(old_shards[new_shards != old_shards]) == {0}
        and np.ptp(np.bincount(new_shards, slot_sizes)) <= 20
    )


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    docs_df = with_clashing_columns(create_documents_df(spark, edge_case_rows()))
    records_df = sharding.add_size_and_hash(docs_df)
    slot_map = sharding.rebalance(records_df, f"{tmp_path}/map", ShardingConfig(3))
    sharded_df = sharding.assign_shards(records_df, slot_map)
    sharding.write_shards(sharded_df, f"{tmp_path}/shards")
    written_rows = (
        spark.read.parquet(f"{tmp_path}/shards").select(sharded_df.columns).collect()
    )
    assert sort_rows(row[:4] for row in written_rows) == sort_rows(edge_case_rows())
    assert compute_shard_sizes(written_rows).total() == sum(
        len((row[1] or "").encode()) + 16 for row in edge_case_rows()
    )
    assert {(row.row, row.band, row.draw) for row in written_rows} == {("mine",) * 3}
    assert sort_rows(
        sharding.assign_shards(records_df.repartition(5), slot_map).collect()
    ) == sort_rows(written_rows)


def test_empty_input_produces_uniform_slot_map(spark, tmp_path):
    records_df = sharding.add_size_and_hash(create_documents_df(spark, []))
    slot_map = sharding.rebalance(records_df, str(tmp_path), ShardingConfig(4, 64))
    assert Counter(
        entry.shard for entry in slot_map.read(SLOT_MAP).collect()
    ) == dict.fromkeys(range(4), 16)
    assert sharding.assign_shards(records_df, slot_map).collect() == []
