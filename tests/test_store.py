"""Stores commit versions atomically, merge upserts and never modify existing files."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from strainscope import files, runtime
from strainscope.sources import store as store_module
from strainscope.sources.store import Store
from strainscope.sources.tables import Table
from tests.helpers import get_file_mtimes, collect_sorted_rows

COUNTS = Table("counts", "name string, n bigint", key=("name",))
EVENTS = Table("events", COUNTS.schema)


def test_empty_store_has_empty_tables_and_no_committed_version(spark, tmp_path):
    store = Store(spark, tmp_path / "missing")
    assert collect_sorted_rows(store.current().read(COUNTS)) == []
    with pytest.raises(FileNotFoundError):
        store.finished()


def test_failed_commit_preserves_previous_version(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.publish(COUNTS, COUNTS.of(spark, [("a", 1)]))
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(InterruptedError), store.commit("delivery") as txn:
        txn.write(COUNTS, COUNTS.of(spark, [("b", 2)]))
        raise InterruptedError
    assert collect_sorted_rows(store.current().read(COUNTS)) == [("a", 1)]
    assert not store.current().has_applied("delivery")

    assert collect_sorted_rows(store.publish(COUNTS, COUNTS.of(spark, [("c", 3)]))) == [
        ("c", 3)
    ]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_tables_carry_over_unless_commit_is_fresh(spark, tmp_path):
    store = Store(spark, tmp_path)
    for batch_id in range(2):
        with store.commit("stream", batch_id) as txn:
            txn.append(EVENTS, EVENTS.of(spark, [("a", 1)]))
    store.publish(COUNTS, COUNTS.of(spark, []))
    assert collect_sorted_rows(store.current().read(EVENTS)) == [("a", 1), ("a", 1)]
    assert [store.current().has_applied("stream", n) for n in range(3)] == [
        True,
        True,
        False,
    ]
    with store.commit(fresh=True):
        pass
    assert collect_sorted_rows(store.current().read(EVENTS)) == []


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 3)
    store, expected = Store(spark, tmp_path), {}
    batches = [
        {"a": 1, "": 2, "x": 0},
        {"a": None},
        {"": 0, "b": 3},
        {"c": 1},
        {"": 5, "b": 0},
    ]
    for batch in batches:
        with store.commit() as txn:
            txn.upsert(
                COUNTS, COUNTS.of(spark, batch.items()), delete_where=col("n") == 0
            )
        expected = {name: n for name, n in (expected | batch).items() if n != 0}
        assert collect_sorted_rows(store.current().read(COUNTS)) == sorted(
            expected.items()
        )
    assert len(store.current().paths(COUNTS.name)) == 2


def test_upsert_aggregates_combine_columns_and_rejects_deletes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 2)
    store = Store(spark, tmp_path)
    totals = replace(COUNTS, combine=(("n", "sum"),))
    for batch in ({"a": 1}, {"a": 2, "b": 1}, {"a": 4}, {"b": 8}):
        with store.commit() as txn:
            txn.upsert(totals, totals.of(spark, batch.items()))
    assert collect_sorted_rows(store.current().read(totals)) == [("a", 7), ("b", 9)]
    with pytest.raises(ValueError, match="can't be deleted"), store.commit() as txn:
        txn.upsert(totals, totals.of(spark, []), delete_where=lit(True))


def test_small_upserts_do_not_rewrite_large_base_table(spark, tmp_path, monkeypatch):
    store, n_rows = Store(spark, tmp_path), 100_000
    store.publish(
        COUNTS, spark.range(n_rows).selectExpr("string(id) AS name", "1 AS n")
    )
    (base_path,) = store.current().paths(COUNTS.name)
    monkeypatch.delattr(files, "names_descending")
    for batch_id in range(50):
        with store.commit() as txn:
            changes = COUNTS.of(
                spark, [(str(batch_id), 0), ("latest", batch_id + 1)]
            ).coalesce(1)
            txn.upsert(COUNTS, changes, delete_where=col("n") == 0)
        assert (
            txn.paths(COUNTS.name)[0] == base_path and len(txn.paths(COUNTS.name)) <= 16
        )
    assert collect_sorted_rows(txn.read(COUNTS).selectExpr("count(*)", "sum(n)")) == [
        (n_rows - 49, n_rows)
    ]


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_SETTING)
    outer_df = runtime.materialize(spark.range(3))
    with runtime.scratch_scope(spark):
        (inner_df,) = runtime.run_concurrently(
            spark, lambda: runtime.materialize(spark.range(3))
        )
        inner_file = Path(inner_df.inputFiles()[0].removeprefix("file://"))
        assert inner_file.is_relative_to(checkpoint_dir) and inner_file.exists()
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_spark_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
