"""Queries that replay stored logs through a streaming job in micro-batches and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from strainscope.queries import shared_sql as sql
from strainscope.queries.common import rename_cluster_id_to_line_no, get_output_store
from strainscope.runtime import new_scratch_path
from strainscope.sources import log_text, replay
from strainscope.sources.dataset import Dataset
from strainscope.sources.store import Snapshot
from strainscope.sources.tables import COMPRESSION, DETECTIONS, QUARANTINE
from strainscope.streaming import clusters, episodes, families, ingest, matrix, refit
from strainscope.streaming.catalog import JOBS


def _run_streaming_job(name: str, spark: SparkSession, data_dir: str) -> Snapshot:
    """Run a streaming job over the entire stored log and return its final output snapshot."""
    job = JOBS[name]
    dataset = Dataset(spark, data_dir)
    store = get_output_store(spark)
    if job.reads_lines:
        stream = replay.replay_log(dataset.log_lines)
    else:
        stream = replay.replay_detections(dataset.detections)
    job.start_on(stream, store.root, data_dir).awaitTermination()
    return store.current()


def stream_ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming log files exactly once into typed detections with family and day columns."""
    return ingest.read_ingested(
        spark, _run_streaming_job("ingest", spark, data_dir).root
    )


STREAM_INGEST_LOG_SQL = (
    f"WITH {sql.PARSED_DETECTIONS} SELECT *, {sql.DAY} AS day FROM delivered"
)


def stream_matrix_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming detections into the indexes and matrix, keeping existing ids stable."""
    return _run_streaming_job("matrix", spark, data_dir).read(matrix.LIVE_MATRIX)


def stream_cluster_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one alert per reported cluster and host, updating it on each subsequent match."""
    return rename_cluster_id_to_line_no(
        _run_streaming_job("alerts", spark, data_dir)
        .read(clusters.ALERTS)
        .drop("raised_in_batch")
    )


STREAM_CLUSTER_ALERTS_SQL = f"""
WITH {sql.MATCHES}
SELECT line_no, guid, min(ts) AS first_ts, count(*) AS n_detections FROM matches GROUP BY ALL
"""


def stream_targeted_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 4 on incoming log files, retracting a finding once its cluster is no longer targeted."""
    return rename_cluster_id_to_line_no(
        _run_streaming_job("targets", spark, data_dir).read(clusters.LIVE_FINDINGS)
    )


STREAM_TARGETED_CLUSTERS_SQL = f"""
WITH {sql.PARSED_MATCHES} SELECT line_no, n_detections, n_industries, n_countries FROM targeted
"""


def stream_family_emergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report families missing from the saved index as soon as they reach the minimum host count."""
    return _run_streaming_job("emergence", spark, data_dir).read(families.NEW_FAMILIES)


STREAM_FAMILY_EMERGENCE_SQL = f"""
WITH {sql.IDENTIFIED_DETECTIONS},
arrivals AS (
    SELECT family, min(ts) AS ts FROM seen ANTI JOIN family_index USING (family)
    WHERE ts IS NOT NULL GROUP BY family, guid
)
SELECT family, count(*) AS n_hosts, min(ts) AS first_ts, list(ts ORDER BY ts)[3] AS emerged_ts
FROM arrivals GROUP BY family HAVING n_hosts >= 3
"""


def stream_daily_family_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily detections, hosts, industries and countries per family, updating for late-arriving rows."""
    return _run_streaming_job("activity", spark, data_dir).read(families.DAILY_ACTIVITY)


STREAM_DAILY_FAMILY_ACTIVITY_SQL = f"""
WITH {sql.IDENTIFIED_DETECTIONS}
SELECT family, {sql.DAY} AS day, count(*) AS n_detections, count(DISTINCT guid) AS n_hosts,
       {sql.SPREAD}
FROM seen WHERE ts IS NOT NULL GROUP BY family, day
"""


def stream_infection_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize detections into episodes to distinguish persistent infections from reinfections."""
    return _run_streaming_job("episodes", spark, data_dir).read(episodes.EPISODES)


STREAM_INFECTION_EPISODES_SQL = f"WITH {sql.EPISODES} SELECT * FROM episodes"


def stream_score_new_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new host-family pair with the saved model to help identify anomalies."""
    return _run_streaming_job("scores", spark, data_dir).read(matrix.NEW_CELLS)


STREAM_SCORE_NEW_CELLS_SQL = f"""
WITH {sql.CELLS}
SELECT guid, family, list_dot_product(h.features, f.features) AS score
FROM cells LEFT JOIN host_index USING (guid) LEFT JOIN family_index USING (family)
LEFT JOIN host_factors h USING (host_id) LEFT JOIN family_factors f USING (family_id)
ANTI JOIN ratings USING (host_id, family_id)
"""


def stream_refit_and_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit weekly on the latest four weeks and mark campaigns as new, continued or ended at each refit.

    The loaded log is processed first, then the job is restarted to process the raw delivery.
    The delivery's invalid lines are quarantined.
    """
    dataset = Dataset(spark, data_dir)
    store = get_output_store(spark)
    landing_dir = new_scratch_path(spark, "arrivals")
    parsed_lines = log_text.parse_log_lines(dataset.log_lines)
    ingest.get_quarantine_store(spark, store.root).publish(
        QUARANTINE, log_text.filter_invalid_lines(parsed_lines)
    )
    for batch in (dataset.detections, log_text.filter_valid_detections(parsed_lines)):
        batch.write.mode("append").parquet(landing_dir, compression=COMPRESSION)
        refit.start_refits(
            DETECTIONS.stream(spark, landing_dir), store.root
        ).awaitTermination()
    return store.current().read(refit.CAMPAIGN_HISTORY)
