"""Lightweight metadata operations on any Hadoop file system: HDFS, an object store or local disk."""

import json
from collections.abc import Iterator, Sequence
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the names matching a glob in descending order, fetching them lazily from the JVM."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return (
        statuses[index].getPath().getName() for index in reversed(range(len(statuses)))
    )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def digest(df: DataFrame) -> str:
    """Return an order-independent checksum of a DataFrame's rows, including duplicates."""
    row_hash = xxhash64(*df.columns).cast("decimal(28)")
    n_rows, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"


def fingerprint_files(spark: SparkSession, patterns: Sequence[str]) -> str:
    """Hash the path, size and modification time of all files under the patterns to detect input changes."""
    for pattern in patterns:
        fs, hadoop_path = resolve_hadoop_path(spark, pattern)
        if not fs.globStatus(hadoop_path):
            raise FileNotFoundError(pattern)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(patterns))
    )
    return digest(files_df.select("path", "length", "modificationTime"))


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file atomically."""
    write_bytes(spark, path, json.dumps(value, indent=1).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically by renaming a temporary file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")
