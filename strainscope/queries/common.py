"""Helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from strainscope.runtime import new_scratch_path
from strainscope.sources.store import Store


def resolve_output_root(spark: SparkSession, root: str | None = None) -> str:
    """Return a query's output path: ``root`` if provided, otherwise a new scratch path."""
    return root or new_scratch_path(spark, "output")


def get_output_store(spark: SparkSession, root: str | None = None) -> Store:
    """Return the store at the path given by ``resolve_output_root``."""
    return Store(spark, resolve_output_root(spark, root))


def rename_cluster_id_to_line_no(df: DataFrame) -> DataFrame:
    """Rename ``cluster_id`` to ``line_no``, which identifies a cluster in a text report."""
    return df.withColumnRenamed("cluster_id", "line_no")
