"""Raw detection logs: tab-separated guid, ts, country, signature and industry, without quoting.

A line is valid if it has at least five fields after trailing empty fields are dropped, and its ts
is a 64-bit integer. Extra fields are ignored, and values are not trimmed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    size,
    split,
    when,
)

from strainscope import files
from strainscope.functions.labels import normalize_country
from strainscope.sources.store import Transaction
from strainscope.sources.tables import COMPRESSION, DETECTIONS, QUARANTINE
from strainscope.sources.text_files import LINE_SCHEMA, read_lines

FIELDS = DETECTIONS.columns


class InvalidLogError(ValueError):
    """Raised when a strict load encounters an invalid line."""


def _with_shard(lines: DataFrame) -> DataFrame:
    return lines.select(col("_metadata.file_path").alias("shard"), "line")


def read_log_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given shards as (shard, line), where ``shard`` is the source file path."""
    return _with_shard(read_lines(spark, paths))


def stream_log_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream (shard, line) from text files as they arrive in a directory."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_shard(reader.text(input_dir, recursiveFileLookup=True))


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add the five typed fields, ``has_extra_fields`` and ``reason``, which is null for valid lines."""
    tokens = split(expr("trim(TRAILING '\t' FROM line)"), "\t", len(FIELDS) + 1)
    # Exploding a one-element array stops downstream filters from inlining and re-evaluating the split.
    tokenized = lines.select("*", explode(array(tokens)).alias("_fields"))
    fields = {name: get("_fields", position) for position, name in enumerate(FIELDS)}
    fields["ts"] = when(
        fields["ts"].rlike(r"\A[+-]?[0-9]+\z"), fields["ts"].try_cast("bigint")
    )
    n_fields = size("_fields")
    reason = when(n_fields < len(FIELDS), "too_few_fields").when(isnull("ts"), "bad_ts")
    derived_cols = {
        "country": normalize_country(),
        "has_extra_fields": n_fields > len(FIELDS),
        "reason": reason,
    }
    return tokenized.withColumns(fields).withColumns(derived_cols).drop("_fields")


def filter_valid_detections(parsed: DataFrame) -> DataFrame:
    """Return valid parsed lines as detections, including duplicates."""
    return parsed.filter(isnull("reason")).select(*FIELDS)


def filter_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return (shard, line, reason) for lines that failed validation, preserving the raw line."""
    return parsed.filter(isnotnull("reason")).select(*QUARANTINE.columns)


def route_parsed_lines(parsed: DataFrame) -> DataFrame:
    """Label each parsed line with its destination ``table`` and set the other table's columns to null.

    Partitioning the write by that label populates both tables in a single scan of the input.
    """
    is_valid = isnull("reason")
    return parsed.select(
        *(when(is_valid, col(name)).alias(name) for name in FIELDS),
        *(when(~is_valid, col(name)).alias(name) for name in QUARANTINE.columns),
        when(is_valid, DETECTIONS.name).otherwise(QUARANTINE.name).alias("table"),
    )


def write_log(
    out: Transaction, lines: DataFrame, strict: bool = False, append: bool = False
) -> None:
    """Write valid lines as typed detections and quarantine the rest; ``strict`` raises if any are invalid."""
    routed = route_parsed_lines(parse_log_lines(lines))
    routed.write.partitionBy("table").parquet(
        f"{out.folder}/log", compression=COMPRESSION
    )
    for table in (DETECTIONS, QUARANTINE):
        files.create_directory(
            out.spark, out.claim(table.name, f"log/table={table.name}", append)
        )
    if strict:
        invalid_row = QUARANTINE.read(out.spark, out.paths(QUARANTINE.name)[-1]).first()
        if invalid_row:
            raise InvalidLogError(
                f"{invalid_row.reason} in {invalid_row.shard}: {invalid_row.line!r}"
            )


def read_detections(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read valid detections directly from raw log shards, for inspection without ingesting them."""
    return filter_valid_detections(parse_log_lines(read_log_lines(spark, paths)))
