"""Tests that ingestion, merge and import/export jobs are lossless and idempotent."""

from pathlib import Path

import pytest

from strainscope.operators import matrix, numbering
from strainscope.operators.prepare import filter_timestamped_detections, union_logs
from strainscope.plans import exchange, upkeep
from strainscope.queries import archives, logs
from strainscope.queries.matrices import (
    DELIVERY_SECONDS,
    LOADED_WEEKS,
    merge_log_into_matrix,
    slide_matrix_window,
)
from strainscope.sources import log_text, replay
from strainscope.sources.dataset import Dataset
from strainscope.sources.store import Store
from strainscope.sources.tables import (
    DETECTIONS,
    FAMILY_INDEX,
    HOST_INDEX,
    LOG_LINES,
    PAIR_COUNTS,
    QUARANTINE,
)
from tests import awkward
from tests.helpers import fetch, get_file_mtimes, collect_sorted_rows


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def test_every_line_is_loaded_or_quarantined_once(data, store):
    log_paths = replay.write_log_shards(data.log_lines)
    snapshot = upkeep.ingest_delivery(store, "monday", log_paths)
    quarantined = [row.line for row in snapshot.read(QUARANTINE).collect()]
    assert (
        snapshot.read(DETECTIONS).count() + len(quarantined) == data.log_lines.count()
    )
    assert set(awkward.INVALID_LOG_LINES) <= set(quarantined)
    assert not set(awkward.EDGE_CASE_LOG_LINES) & set(quarantined)
    assert collect_sorted_rows(snapshot.read(DETECTIONS)) == collect_sorted_rows(
        log_text.read_detections(data.spark, log_paths)
    )

    mtimes_before = get_file_mtimes(store.root)
    upkeep.ingest_delivery(store, "monday", log_paths)
    assert get_file_mtimes(store.root) == mtimes_before
    next_snapshot = upkeep.ingest_delivery(store, "tuesday", log_paths)
    assert (
        next_snapshot.read(DETECTIONS).count() == 2 * snapshot.read(DETECTIONS).count()
    )


def test_strict_ingestion_is_atomic(data, store, tmp_path):
    with pytest.raises(log_text.InvalidLogError):
        upkeep.ingest_delivery(
            store, "monday", replay.write_log_shards(data.log_lines), strict=True
        )
    assert store.current().read(DETECTIONS).isEmpty()
    valid_log_path = tmp_path / "repaired"
    valid_log_path.write_text("g1\t1\t\tA_B.c\t-\n")
    snapshot = upkeep.ingest_delivery(
        store, "monday", [str(valid_log_path)], strict=True
    )
    assert collect_sorted_rows(snapshot.read(DETECTIONS)) == [
        ("g1", 1, "XXX", "A_B.c", "-")
    ]


def test_host_ids_are_consecutive_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.shuffle.partitions", "13")
    guids_df = spark.range(3000).selectExpr("string(id % 1000) AS guid").repartition(7)
    expected = {
        guid: host_id for host_id, guid in enumerate(sorted(map(str, range(1000))))
    }
    assert dict(collect_sorted_rows(numbering.build_host_index(guids_df))) == expected


def test_train_test_split_is_independent_of_partitioning(spark):
    pairs_df = spark.range(500).selectExpr(
        "string(id % 50) AS guid", "string(id div 50) AS family"
    )
    assert collect_sorted_rows(matrix.add_test_flag(pairs_df)) == collect_sorted_rows(
        matrix.add_test_flag(pairs_df.repartition(7))
    )


def test_extend_indexes_is_idempotent(data, store):
    with store.commit() as initial:
        initial.write_all(
            {HOST_INDEX: data.host_index, FAMILY_INDEX: data.family_index}
        )
    first, second = (upkeep.extend_indexes(store, data.detections) for _ in range(2))
    for index in (HOST_INDEX, FAMILY_INDEX):
        assert set(collect_sorted_rows(initial.read(index))) < set(
            collect_sorted_rows(first.read(index))
        )
        assert collect_sorted_rows(first.read(index)) == collect_sorted_rows(
            second.read(index)
        )


def test_encoding_accounts_for_every_detection(data, store):
    snapshot = upkeep.encode_detections(
        store, data.detections, data.host_index, data.family_index
    )
    (losses,) = snapshot.read(upkeep.ENCODING_LOSSES).collect()
    encoded_count = sum(
        row.n_detections for row in snapshot.read(upkeep.ENCODED_CELLS).collect()
    )
    assert losses.n_pairs > 0
    assert (
        encoded_count + losses.n_detections
        == data.detections.dropna(subset=["guid", "signature"]).count()
    )


def test_shard_merge_is_order_independent_and_idempotent(spark, data, tmp_path):
    batch_store = Store(spark, tmp_path / "at_once")
    incremental_store = Store(spark, tmp_path / "by_shard")
    for store in (batch_store, incremental_store):
        initial = upkeep.init_from_saved_matrix(
            store, data.ratings, data.host_index, data.family_index
        )
    unmatched_count = initial.read(upkeep.UNNAMED_CELLS).count()
    assert (
        unmatched_count > 0
        and unmatched_count + initial.read(PAIR_COUNTS).count() == data.ratings.count()
    )

    upkeep.merge_delivery(batch_store, "all", data.log_lines)
    for shard in ("junk", "b/c", "", "b/c", "a"):
        lines_df = data.log_lines
        upkeep.merge_delivery(
            incremental_store, shard, lines_df.filter(lines_df.shard == shard)
        )
    for table in (PAIR_COUNTS, QUARANTINE):
        assert collect_sorted_rows(
            incremental_store.current().read(table)
        ) == collect_sorted_rows(batch_store.current().read(table))


def test_sliding_window_twice_matches_full_rebuild(data, store):
    history_df, window = data.detections, LOADED_WEEKS
    delivery_df = log_text.filter_valid_detections(
        log_text.parse_log_lines(data.log_lines)
    )
    upkeep.init_window(store, history_df, window)
    for delivery_id in ("first", "second"):
        window = window.moved(DELIVERY_SECONDS)
        for _ in range(2):
            snapshot = upkeep.slide_window(
                store, delivery_id, history_df, data.log_lines, window
            )
        history_df = union_logs(history_df, delivery_df)
        expected_df = matrix.count_pairs(
            filter_timestamped_detections(history_df).filter(window.covers())
        )
        assert collect_sorted_rows(snapshot.read(PAIR_COUNTS)) == collect_sorted_rows(
            expected_df
        )


@pytest.fixture
def next_delivery(tmp_path_factory):
    lines = [("shard", f"newcomer\t{LOADED_WEEKS.end}\tTW\tA_B\tBank")]
    return awkward.write_tables(
        tmp_path_factory.mktemp("next"), awkward.generate_tables() | {LOG_LINES: lines}
    )


def test_distinct_deliveries_accumulate_in_same_store(
    spark, awkward_dir, next_delivery, store
):
    folders = awkward_dir, next_delivery, awkward_dir
    first_count, *later_counts = (
        logs.ingest_detection_log(spark, folder, store.root).count()
        for folder in folders
    )
    assert later_counts == [first_count + 1] * 2


@pytest.mark.parametrize("apply", [merge_log_into_matrix, slide_matrix_window])
def test_replayed_delivery_returns_its_original_changes(
    spark, awkward_dir, next_delivery, store, apply
):
    original_changes = collect_sorted_rows(apply(spark, awkward_dir, store.root))
    next_changes_df = apply(spark, next_delivery, store.root).filter("change <> 'kept'")
    assert collect_sorted_rows(next_changes_df.select("guid", "change")) == [
        ("newcomer", "inserted")
    ]
    assert (
        collect_sorted_rows(apply(spark, awkward_dir, store.root)) == original_changes
    )


def test_imports_account_for_every_line(spark, data, tmp_path):
    folders = replay.write_text_folders(data.archive_lines, exchange.RUN_FOLDERS)
    indexes = exchange.import_indexes(Store(spark, tmp_path / "indexes"), folders)
    ratings = exchange.import_ratings(Store(spark, tmp_path / "ratings"), folders)
    factors = exchange.import_factors(Store(spark, tmp_path / "factors"), folders)
    imported_count = (
        sum(row.n_lines for row in indexes.read(exchange.INDEX_ENTRIES).collect())
        + sum(ratings.read(table).count() for table in exchange.CELL_TABLES)
        + exchange.read_imported_vectors(factors).count()
    )
    rejected_rows = [
        row
        for snapshot in (indexes, ratings, factors)
        for row in snapshot.read(exchange.REJECTED_LINES).collect()
    ]
    assert imported_count + len(rejected_rows) == sum(
        len(awkward.ARCHIVE[name]) for name in exchange.RUN_FOLDERS
    )
    assert {row.reason for row in rejected_rows} == {
        "malformed",
        "not_finite",
        "wrong_length",
    }
    assert sorted(row.host_id for row in indexes.read(HOST_INDEX).collect()) == [
        1,
        5,
        6,
        7,
    ]


def test_single_files_export_coalesces_all_but_train_and_test(data, store):
    input_dfs = (
        df.repartition(3) for df in (data.ratings, data.host_index, data.family_index)
    )
    exported = exchange.export_matrix(store, *input_dfs, single_files=True)
    part_file_counts = {
        p.name: len(list(p.glob("part-*")))
        for p in Path(exported.folder).iterdir()
        if p.is_dir()
    }
    assert part_file_counts == dict(
        host_index=1, family_index=1, ratings=1, pair_counts=1, train=3, test=3
    )


def test_exported_vectors_round_trip_exactly(spark, data_dir):
    rows = archives.export_factors_text(spark, data_dir).collect()
    for folder in ("host_factors", "family_factors"):
        exported_vectors = sorted(
            (row.id, row.features) for row in rows if row.folder == folder
        )
        assert exported_vectors == fetch(data_dir, f"FROM {folder} ORDER BY 1")
    for row in rows:
        id_text, features_text = row.line.removeprefix("(").removesuffix(")").split(",")
        assert (int(id_text), list(map(float, features_text.split("\t")))) == (
            row.id,
            row.features,
        )


def test_reclustering_archived_run_uses_only_valid_records(spark, sample_dir):
    report = sorted(
        archives.recluster_archived_run(spark, sample_dir).collect(),
        key=lambda row: row.position,
    )
    reference_sql = f"""
        WITH cells AS (
            SELECT host_id, family_id FROM ({archives.IMPORT_RATINGS_TEXT_SQL})
            WHERE is_consistent GROUP BY ALL HAVING count(*) = 1
        )
        SELECT name, count(*) FROM cells JOIN ({archives.IMPORT_INDEX_TEXT_SQL}) ON id = family_id
        WHERE folder = 'family_index' AND NOT is_conflict GROUP BY name HAVING count(*) >= 3
    """
    members = [
        member for row in report for member in zip(row.families, row.host_counts)
    ]
    assert members and len(set(members)) == len(members)
    assert set(members) <= set(fetch(sample_dir, reference_sql))
    assert [row.sse for row in report] == sorted(row.sse for row in report)
