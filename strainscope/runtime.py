"""Spark session utilities: shared scratch storage, partition sizing and concurrent actions.

Results that are reused or feed an iterative step are materialized as Parquet under
``spark.checkpoint.dir``. They survive executor loss and give the planner accurate size statistics,
so it broadcasts them only when they are small.

Per-key aggregates that are joined back to their source rows are also materialized. Left in the
plan, they would prevent adaptive query execution from splitting the join's skewed partitions.
"""

import contextvars
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from strainscope import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Size limit for explicit broadcasts, each of which measures its data first.
BROADCAST_BYTES = 64 * 1024 * 1024

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs rebuild the same plans; these two settings reduce that overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_application_dirs: dict[tuple[str, str], str] = {}
_scope_dir: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scratch", default=None
)
_scope_broadcasts: contextvars.ContextVar[list[Broadcast]] = contextvars.ContextVar(
    "broadcasts"
)


def session_builder(app_name: str = "strainscope") -> SparkSession.Builder:
    """Return a session builder with tuned defaults. The jobs also run without these settings."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for actions run in the block, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it if needed. Only local mode may default to a temp dir."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="strainscope-"))
    return configured_dir or sc.getCheckpointDir()


def get_application_dir(spark: SparkSession) -> str:
    """Get or create this application's checkpoint subdirectory, which is deleted on exit."""
    checkpoint_dir = ensure_checkpoint_dir(spark).rstrip("/")
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_dirs:
        app_dir = f"{checkpoint_dir}/strainscope-{uuid4().hex}"
        files.create_directory(spark, app_dir)
        fs, hadoop_path = files.resolve_hadoop_path(spark, app_dir)
        fs.deleteOnExit(hadoop_path)
        _application_dirs[key] = app_dir
    return _application_dirs[key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared scratch storage."""
    return f"{_scope_dir.get() or get_application_dir(spark)}/{label}-{uuid4().hex}"


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size value for the lifetime of the enclosing scope, or of the application if none."""
    broadcast = spark.sparkContext.broadcast(value)
    _scope_broadcasts.get([]).append(broadcast)
    return broadcast


@contextmanager
def broadcast_scope() -> Iterator[None]:
    """Destroy the block's ``share`` broadcasts on exit. The block must write out results that depend on them."""
    broadcasts: list[Broadcast] = []
    token = _scope_broadcasts.set(broadcasts)
    try:
        yield
    finally:
        _scope_broadcasts.reset(token)
        for broadcast in broadcasts:
            broadcast.destroy()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Scope a new scratch directory and broadcasts to the block, so long runs don't leak resources."""
    scratch_dir = new_scratch_path(spark, "scope")
    files.create_directory(spark, scratch_dir)
    token = _scope_dir.set(scratch_dir)
    try:
        with broadcast_scope():
            yield
    finally:
        _scope_dir.reset(token)
        fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, truncating their lineage.

    The result is bound to ``spark`` if given, otherwise to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def compute_num_partitions(
    spark: SparkSession, n_rows: int, min_rows: int, max_rows: int
) -> int:
    """Return the partition count for an iterative fit: one per core, subject to the rows-per-partition bounds."""
    parallelism = min(spark.sparkContext.defaultParallelism, n_rows // min_rows)
    return max(1, parallelism, -(-n_rows // max_rows))


def spread(rows: DataFrame) -> DataFrame:
    """Rebalance partitions before a step whose per-row cost far exceeds that of the shuffle."""
    return rows.hint("rebalance")


def prefilter_by_keys(table: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Filter a large table to the keys present in a batch, for use in a lookup join.

    An outer or anti join can't broadcast the batch, so it would shuffle the entire table. This
    semi join can, if Spark estimates the batch is small, so the table is scanned without a shuffle.
    """
    return table.join(batch.select(*keys).distinct(), list(keys), "left_semi")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
