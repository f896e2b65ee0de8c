"""Cluster report text format: ``(sse,size,(name,hosts)<TAB>(name,hosts)...)``, one cluster per line.

The format is lossy. It has no cluster id, so the line number is used instead, and only names of
ASCII letters, digits, ``_`` and ``-`` are parsed. Pipeline stages exchange the Parquet report.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    zip_with,
)

from strainscope.operators.numbering import add_row_numbers
from strainscope.sources.text_files import read_lines
from strainscope.sources.tuple_text import format_tuple

# Patterns for a cluster member anywhere in a line, and for the declared size in the second field.
MEMBER_PATTERN = r"\(([A-Za-z0-9_-]*),[0-9]*\)"
SIZE_PATTERN = r"\A[^,]*,([0-9]{1,18}),"


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a report file, or a directory of part files in name order, as (line_no, line) numbered from 1."""
    lines = read_lines(spark, [path]).select(
        "line",
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("scan_order"),
    )
    numbered = add_row_numbers(
        lines, ["file_path", "file_block_start", "scan_order"], "line_no", 1
    )
    return numbered.select("line_no", "line")


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into (cluster_id, families, stated_size, is_complete).

    ``is_complete`` is false when the number of distinct parsed names differs from ``stated_size``.
    """
    family_names = regexp_extract_all("line", lit(MEMBER_PATTERN), 1)
    clusters = lines.select(
        col("line_no").alias("cluster_id"),
        sort_array(array_distinct(family_names)).alias("families"),
        regexp_extract("line", SIZE_PATTERN, 1).try_cast("bigint").alias("stated_size"),
    )
    return clusters.withColumn(
        "is_complete", col("stated_size").eqNullSafe(size("families"))
    )


def read_cluster_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a text report and parse it into clusters."""
    return parse_report_lines(read_report_lines(spark, path))


def write_report_lines(lines: DataFrame, path: str) -> None:
    """Write lines to one file, sorted by ``line_no``. With only one line per cluster, one partition suffices."""
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.text(path)


def write_cluster_report(report: DataFrame, path: str) -> None:
    """Write a ranked report as one text file, most compact cluster first."""
    members = zip_with(
        "families", "host_counts", lambda family, n_hosts: format_tuple(family, n_hosts)
    )
    line = format_tuple("sse", size("families"), array_join(members, "\t"))
    write_report_lines(
        report.select(col("position").alias("line_no"), line.alias("line")), path
    )
