"""Read and write the evidence for findings: the detections and host list of each targeted cluster."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, regexp_extract

from strainscope.runtime import get_target_parallelism
from strainscope.sources.store import Transaction, Snapshot
from strainscope.sources.tables import CLUSTER_DETECTIONS
from strainscope.sources.text_files import read_lines
from strainscope.sources.tuple_text import format_detection_line

CLUSTER_HOSTS = "cluster_hosts"
EVIDENCE_TEXT = "evidence"

# Maximum number of rows from one cluster that a single task should write.
MAX_TASK_ROWS = 1_000_000


def _repartition_by_cluster(df: DataFrame, max_cluster_rows: int) -> DataFrame:
    """Repartition by cluster to limit the file count, splitting clusters too large for one task."""
    if max_cluster_rows > MAX_TASK_ROWS:
        return df.hint("rebalance", "cluster_id")
    return df.repartition(get_target_parallelism(df.sparkSession), "cluster_id")


def write_cluster_detections(
    out: Transaction, matches: DataFrame, max_cluster_rows: int
) -> None:
    """Write all matches, including duplicates, under ``cluster_id=<id>``."""
    out.write(CLUSTER_DETECTIONS, _repartition_by_cluster(matches, max_cluster_rows))


def write_cluster_hosts(
    out: Transaction, hosts: DataFrame, max_cluster_rows: int
) -> None:
    """Write one guid per line under ``cluster_id=<id>``."""
    lines = _repartition_by_cluster(
        hosts.select("cluster_id", "guid"), max_cluster_rows
    )
    lines.write.partitionBy("cluster_id").text(out.claim(CLUSTER_HOSTS))


def read_cluster_hosts(saved: Snapshot) -> DataFrame:
    """Read the saved host lists as (cluster_id, guid)."""
    reader = saved.spark.read.schema("guid string")
    lines = reader.text(saved.paths(CLUSTER_HOSTS), recursiveFileLookup=True)
    cluster_id_expr = (
        "regexp_extract(_metadata.file_path, 'cluster_id=(-?[0-9]+)/[^/]*$')"
    )
    return lines.selectExpr(f"CAST({cluster_id_expr} AS bigint) AS cluster_id", "guid")


def write_evidence_text(
    out: Transaction, matches: DataFrame, hosts: DataFrame, single_files: bool = False
) -> None:
    """Write detections under ``cluster_id=<id>/folder=raw`` and guids under the sibling ``folder=guid``.

    With ``single_files``, each partition is written as one file, and therefore by a single task.
    """
    raw_lines = matches.select(
        "cluster_id", lit("raw").alias("folder"), format_detection_line().alias("line")
    )
    lines = raw_lines.union(hosts.select("cluster_id", lit("guid"), "guid"))
    partition_cols = ("cluster_id", "folder")
    repartitioned = (
        lines.repartition(*partition_cols)
        if single_files
        else lines.hint("rebalance", *partition_cols)
    )
    repartitioned.write.partitionBy(*partition_cols).text(out.claim(EVIDENCE_TEXT))


def read_evidence_text(saved: Snapshot) -> DataFrame:
    """Read the evidence text files as (cluster_id, folder, line)."""
    cluster_id, folder = (
        regexp_extract(
            "_metadata.file_path", "cluster_id=(-?[0-9]+)/folder=([a-z]+)/[^/]*$", group
        )
        for group in (1, 2)
    )
    lines = read_lines(saved.spark, saved.paths(EVIDENCE_TEXT))
    return lines.select(
        cluster_id.cast("bigint").alias("cluster_id"), folder.alias("folder"), "line"
    )
