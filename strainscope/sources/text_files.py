"""Read and write plain UTF-8 text files with one record per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "line string"


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read all lines, including blank ones, from the given files, directories or glob patterns."""
    return spark.read.schema(LINE_SCHEMA).text(list(paths), recursiveFileLookup=True)


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the ``line`` column as text. Single-file output is opt-in because it runs in one task."""
    lines = lines.select("line")
    (lines.repartition(1) if single_file else lines).write.text(path)
