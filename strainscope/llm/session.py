"""Spark session helpers for corpus jobs: shipping code to executors and managing scratch storage."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

import strainscope
from strainscope import files
from strainscope.runtime import (
    get_application_dir,
    new_scratch_path,
    scratch_scope,
    session_settings,
)

# Each job step materializes its output, so its shuffle files can be cleaned up afterwards.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}

_shipped_app_ids: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by Python workers on all executors, including those added later."""
    sc = spark.sparkContext
    package_dir = Path(strainscope.__file__).parent
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_application_dir(spark)}/{package_dir.name}-{uuid4().hex}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope a job's steps so their shuffle files and intermediate tables are cleaned up as soon as possible.

    Yields a function that checkpoints a DataFrame so it outlives the ``with`` block. All tables are
    in the shared checkpoint directory, so losing an executor only reruns its part of the current step.
    """
    ship_code(spark)
    results_dir = new_scratch_path(spark, "results")

    def checkpoint(df: DataFrame) -> DataFrame:
        path = f"{results_dir}/{uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    with session_settings(spark, _STEP_SETTINGS), scratch_scope(spark):
        yield checkpoint
