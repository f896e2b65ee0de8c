"""Definitions of the tables that jobs read and write. Schemas are declared here and never inferred."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# GUIDs are random hex strings, which the default codec compresses poorly.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Table:
    """A named Parquet table.

    Only tables that support upserts have a ``key``. An upsert overwrites a row's values, except
    where ``combine`` maps a column to an aggregate, such as ``sum``, that merges the old and new
    values. ``sort_by`` sorts rows within each file so filters on those columns can skip row groups.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    combine: tuple[tuple[str, str], ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each column, in schema order."""
        return dict(field.split(" ", 1) for field in self.schema.split(", "))

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self.types)

    def write(self, df: DataFrame, path: str, *extra_columns: str) -> None:
        """Cast the table's columns to their declared types and write them, plus ``extra_columns``, to a new path."""
        casts = [
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in self.types.items()
        ]
        df = df.selectExpr(*casts, *extra_columns)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.sort_by)
        df.write.partitionBy(*self.partition_by).parquet(path, compression=COMPRESSION)

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read the table from ``paths``, or return an empty DataFrame if none are given."""
        if not paths:
            return self.of(spark, [])
        return spark.read.schema(self.schema).parquet(*paths).select(*self.columns)

    def stream(
        self, spark: SparkSession, source_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read Parquet files arriving in ``source_dir`` as a streaming DataFrame."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(source_dir)

    def of(self, spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
        """Create a DataFrame with this schema from a few in-memory rows, such as model scores."""
        schema = StructType.fromDDL(self.schema)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )


# Logs
LOG_LINES = Table("log_lines", "shard string, line string")
DETECTIONS = Table(
    "detections",
    "guid string, ts bigint, country string, signature string, industry string",
)
QUARANTINE = Table("quarantine", "shard string, line string, reason string")

# Host-by-family matrix, partitioned into training and test sets
HOST_INDEX = Table("host_index", "guid string, host_id bigint")
FAMILY_INDEX = Table("family_index", "family string, family_id bigint")
PAIR_COUNTS = Table(
    "pair_counts",
    "guid string, family string, n_detections bigint",
    key=("guid", "family"),
    sort_by=("guid",),
)
RATINGS = Table(
    "ratings",
    "host_id bigint, family_id bigint, n_detections bigint, is_test boolean",
    partition_by=("is_test",),
)

# Models
HOST_FACTORS = Table("host_factors", "host_id bigint, features array<double>")
FAMILY_FACTORS = Table("family_factors", "family_id bigint, features array<double>")
GRID_SCORES = Table(
    "grid_scores",
    "grid_pos int, rank int, reg_param double, max_iter int, n_test bigint, n_scored bigint, "
    "rmse double, train_rmse double, worst_errors array<double>, is_best boolean",
)
WORST_PREDICTIONS = Table(
    "worst_predictions",
    "grid_pos int, position int, host_id bigint, family_id bigint, rating double, "
    "prediction double, sq_error double",
)

# Clusters
CENTERS = Table("centers", "cluster_id bigint, center array<double>")
ASSIGNMENTS = Table(
    "assignments",
    "family_id bigint, family string, n_hosts bigint, cluster_id bigint, sq_dist double",
)
REPORT = Table(
    "report",
    "cluster_id bigint, position bigint, sse double, families array<string>, "
    "host_counts array<bigint>",
)
REPORT_LINES = Table("report_lines", "line_no bigint, line string")

# Findings
PROFILES = Table(
    "profiles",
    "cluster_id bigint, families array<string>, n_detections bigint, n_industries bigint, "
    "n_countries bigint, is_targeted boolean",
)
FINDINGS = Table(
    "findings",
    "cluster_id bigint, families array<string>, n_industries bigint, n_countries bigint, "
    "n_detections bigint, n_hosts bigint",
)
CLUSTER_DETECTIONS = Table(
    "cluster_detections",
    f"cluster_id bigint, {DETECTIONS.schema}",
    partition_by=("cluster_id",),
)

# Text output of an archived run
ARCHIVE_LINES = Table("archive_lines", "folder string, line string")
