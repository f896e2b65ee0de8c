"""Commit streaming micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strainscope.runtime import is_local, materialize, scratch_scope
from strainscope.sources.store import Transaction, Store

STREAM = "stream"

# Streaming state grows with key cardinality, so keep it on disk unless the session overrides this.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the defaults during query startup, when the query copies the session config."""
    defaults = dict(STATE_DEFAULTS)
    if is_local(spark):
        # Stateful stages are never coalesced, and each partition commits files in every batch.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_checkpointed_writer(
    stream: DataFrame, root: str, interval: str | None
) -> DataStreamWriter:
    """Create a writer that checkpoints under ``root`` and triggers every ``interval``, or once if unset."""
    writer = stream.writeStream.option("checkpointLocation", f"{root}/checkpoint")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_batch_commits(
    stream: DataFrame,
    root: str,
    process_batch: Callable[[Transaction, DataFrame, int], None],
    interval: str | None = None,
    condense: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    catch_up: Callable[[Store], None] = lambda store: None,
    store_batches: bool = True,
) -> StreamingQuery:
    """Call ``process_batch(transaction, df, batch_id)`` for each micro-batch of new or updated rows.

    ``condense`` reduces a batch before it is materialized for ``process_batch`` to read repeatedly.
    The batch ID is committed atomically with its changes, so a batch replayed after a restart is
    detected and skipped. ``catch_up`` runs after every batch, including replays, to do any pending
    work in its own commits. ``store_batches=False`` skips materialization, which is safe for a
    stateless stream whose ``process_batch`` reads each batch only once.
    """
    spark = stream.sparkSession
    store = Store(spark, root)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Replayed batches must still be evaluated, because that commits the streaming state.
            df = (
                materialize(condense(batch), spark)
                if store_batches
                else condense(batch)
            )
            if not store.current().has_applied(STREAM, batch_id):
                with store.commit(STREAM, batch_id) as out:
                    process_batch(out, df, batch_id)
        catch_up(store)

    writer = create_checkpointed_writer(stream, root, interval).outputMode("update")
    with _apply_state_defaults(spark):
        return writer.foreachBatch(commit_batch).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def running_counts_by_key(stream: DataFrame, *keys: str) -> DataFrame:
    """Return the running ``n_detections`` for each key in a batch, with ``is_new`` true in its first batch.

    ``dropDuplicates`` would shuffle all rows of a hot key to one task; partial aggregation avoids that.
    """
    with_batch_time = stream.withColumn("batch_time", current_timestamp())
    return with_batch_time.groupBy(*keys).agg(
        count("*").alias("n_detections"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
