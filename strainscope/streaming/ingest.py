"""Streaming ingestion of raw log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from strainscope import files
from strainscope.functions.buckets import epoch_day
from strainscope.operators.prepare import normalize_family
from strainscope.runtime import spread
from strainscope.sources.log_text import (
    filter_invalid_lines,
    parse_log_lines,
    route_parsed_lines,
)
from strainscope.sources.store import Transaction, Store
from strainscope.sources.tables import DETECTIONS, QUARANTINE, Table
from strainscope.streaming.runner import create_checkpointed_writer, start_batch_commits

DAILY_DETECTIONS = Table(
    DETECTIONS.name, f"{DETECTIONS.schema}, family string, day bigint"
)


def start_log_ingest(
    lines: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of (shard, line) into day-partitioned detections and a quarantine table.

    Both are partitions of one file sink, so its metadata log commits each batch to both atomically.
    Rows are rebalanced by day first: late rows produce one file per day, and Spark splits skewed days.
    """
    files.create_directory(lines.sparkSession, f"{root}/log")
    parsed = normalize_family(route_parsed_lines(parse_log_lines(lines))).withColumn(
        "day", epoch_day()
    )
    writer = create_checkpointed_writer(
        parsed.hint("rebalance", "table", "day"), root, interval
    )
    return writer.partitionBy("table", "day").format("parquet").start(f"{root}/log")


def read_ingested(
    spark: SparkSession, root: str, table: Table = DAILY_DETECTIONS
) -> DataFrame:
    """Read the ingest job's committed detections, or its invalid lines if ``table`` is ``QUARANTINE``."""
    schema = f"{DAILY_DETECTIONS.schema}, {QUARANTINE.schema}, table string"
    df = spark.read.schema(schema).parquet(f"{root}/log")
    return df.filter(col("table") == table.name).select(*table.columns)


def get_quarantine_store(spark: SparkSession, root: str) -> Store:
    """Return the store holding ``QUARANTINE`` for a job that only receives valid detections."""
    return Store(spark, f"{root}/rejects")


def start_quarantine(
    lines: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Append invalid lines from a stream of (shard, line) to the quarantine store, exactly once."""

    def append_invalid_lines(
        out: Transaction, invalid_lines: DataFrame, batch_id: int
    ) -> None:
        out.append(QUARANTINE, spread(invalid_lines))
        out.tidy(QUARANTINE)

    store = get_quarantine_store(lines.sparkSession, root)
    return start_batch_commits(
        filter_invalid_lines(parse_log_lines(lines)),
        store.root,
        append_invalid_lines,
        interval,
    )
