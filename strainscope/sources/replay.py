"""Replay archived tables, unchanged, as input files for batch and streaming ingestion."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strainscope import files
from strainscope.operators.numbering import add_row_numbers
from strainscope.runtime import run_concurrently, new_scratch_path
from strainscope.sources.log_text import stream_log_lines
from strainscope.sources.report_text import write_report_lines
from strainscope.sources.tables import DETECTIONS

DEFAULT_NUM_BATCHES = 3
MIN_FILES_PER_BATCH = 4

# Gzip files aren't splittable, so each shard is written as files of at most this many lines.
MAX_LINES_PER_FILE = 250_000


def write_log_shards(log_lines: DataFrame) -> list[str]:
    """Write (shard, line) as gzipped text partitioned by shard and return the paths to load."""
    path = new_scratch_path(log_lines.sparkSession, "delivery")
    writer = log_lines.write.partitionBy("shard").option(
        "maxRecordsPerFile", MAX_LINES_PER_FILE
    )
    writer.text(path, compression="gzip")
    return [path]


def write_text_folders(
    archive_lines: DataFrame, names: Sequence[str]
) -> dict[str, str]:
    """Write the (folder, line) rows of the named folders as text and return a name-to-path mapping."""
    spark = archive_lines.sparkSession
    path = new_scratch_path(spark, "archive")
    archive_lines.filter(col("folder").isin(*names)).write.partitionBy("folder").text(
        path
    )
    partition_dirs = {name: f"{path}/folder={name}" for name in names}
    for partition_dir in partition_dirs.values():
        files.create_directory(spark, partition_dir)
    return partition_dirs


def write_report_file(report_lines: DataFrame) -> tuple[str, DataFrame]:
    """Write (line_no, line) as a report file.

    Return its path and a (line_no, cluster_id) lookup that maps each position in the file back to
    its archived line number, since archived line numbers may have gaps.
    """
    spark = report_lines.sparkSession
    path = new_scratch_path(spark, "report")
    positions, _ = run_concurrently(
        spark,
        lambda: add_row_numbers(
            report_lines.select("line_no"), ["line_no"], "cluster_id", 1
        ),
        lambda: write_report_lines(report_lines, path),
    )
    return path, positions


def _write_landing_files(
    df: DataFrame, file_format: str, n_batches: int
) -> tuple[str, int]:
    """Split rows into files in their stored order; return the directory and the file count per batch."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "arrivals")
    rows_per_file = math.ceil(df.count() / (n_batches * MIN_FILES_PER_BATCH))
    df.write.format(file_format).option("maxRecordsPerFile", rows_per_file).save(path)
    n_files = len(
        spark.read.schema(df.schema).format(file_format).load(path).inputFiles()
    )
    return path, max(1, math.ceil(n_files / n_batches))


def replay_detections(
    detections: DataFrame, n_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay stored detections as a stream of about ``n_batches`` micro-batches."""
    return DETECTIONS.stream(
        detections.sparkSession, *_write_landing_files(detections, "parquet", n_batches)
    )


def replay_log(log_lines: DataFrame, n_batches: int = DEFAULT_NUM_BATCHES) -> DataFrame:
    """Replay stored raw lines as a text file stream of about ``n_batches`` micro-batches."""
    stream_args = _write_landing_files(log_lines.select("line"), "text", n_batches)
    return stream_log_lines(log_lines.sparkSession, *stream_args)
