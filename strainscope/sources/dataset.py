"""A directory of input tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strainscope.sources import tables
from strainscope.sources.tables import Table


def _table_property(table: Table) -> property:
    def read(dataset: "Dataset") -> DataFrame:
        return table.read(dataset.spark, dataset.path(table))

    return property(read, doc=f"The table {table.name} ({table.schema}).")


@dataclass(frozen=True)
class Dataset:
    """Accessor for the logs and saved results in a directory. Only tables that are used need to exist."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{table.name}.parquet"

    def paths(self, *requested_tables: Table) -> dict[Table, str]:
        """Map each requested table to its path."""
        return {table: self.path(table) for table in requested_tables}

    detections = _table_property(tables.DETECTIONS)
    log_lines = _table_property(tables.LOG_LINES)
    host_index = _table_property(tables.HOST_INDEX)
    family_index = _table_property(tables.FAMILY_INDEX)
    ratings = _table_property(tables.RATINGS)
    host_factors = _table_property(tables.HOST_FACTORS)
    family_factors = _table_property(tables.FAMILY_FACTORS)
    centers = _table_property(tables.CENTERS)
    report_lines = _table_property(tables.REPORT_LINES)
    archive_lines = _table_property(tables.ARCHIVE_LINES)
