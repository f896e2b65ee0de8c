"""Streaming jobs produce the same tables regardless of batch boundaries or failures around a commit."""

from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from strainscope import files
from strainscope.operators.campaigns import track_campaigns
from strainscope.operators.matching import ClusterMatcher
from strainscope.queries import streams
from strainscope.queries.matrices import COUNT_PAIRS_SQL
from strainscope.sources import replay
from strainscope.sources.dataset import Dataset
from strainscope.sources.log_text import stream_log_lines
from strainscope.sources.store import Store
from strainscope.sources.tables import DETECTIONS, FAMILY_INDEX, HOST_INDEX, QUARANTINE
from strainscope.streaming import clusters, episodes, families, ingest, matrix, refit
from strainscope.streaming.catalog import JOBS
from tests.helpers import assert_rows, fetch, collect_sorted_rows

# Maps each job to its output table and the reference SQL for that table's final contents.
EXPECTED_OUTPUTS = {
    "matrix": (matrix.LIVE_MATRIX, COUNT_PAIRS_SQL),
    "scores": (matrix.NEW_CELLS, streams.STREAM_SCORE_NEW_CELLS_SQL),
    "alerts": (clusters.ALERTS, streams.STREAM_CLUSTER_ALERTS_SQL),
    "targets": (clusters.LIVE_FINDINGS, streams.STREAM_TARGETED_CLUSTERS_SQL),
    "emergence": (families.NEW_FAMILIES, streams.STREAM_FAMILY_EMERGENCE_SQL),
    "activity": (families.DAILY_ACTIVITY, streams.STREAM_DAILY_FAMILY_ACTIVITY_SQL),
    "episodes": (episodes.EPISODES, streams.STREAM_INFECTION_EPISODES_SQL),
}


@pytest.mark.parametrize("name", EXPECTED_OUTPUTS)
def test_exactly_once_output_with_failures_before_and_after_commit(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job, dataset, (table, statement) = (
        JOBS[name],
        Dataset(spark, awkward_dir),
        EXPECTED_OUTPUTS[name],
    )
    if job.reads_lines:
        stream = replay.replay_log(dataset.log_lines)
    else:
        stream = replay.replay_detections(dataset.detections)
    original_write_json = files.write_json
    failure_modes = iter(["pass", "stop before", "stop after"])

    def flaky_write_json(*args):
        failure_mode = next(failure_modes, "pass")
        if failure_mode != "stop before":
            original_write_json(*args)
        if failure_mode != "pass":
            raise InterruptedError(failure_mode)

    monkeypatch.setattr(files, "write_json", flaky_write_json)
    for failure_mode in ("stop before", "stop after"):
        with pytest.raises(StreamingQueryException, match=failure_mode):
            job.start_on(stream, str(tmp_path), awkward_dir).awaitTermination()
    job.start_on(stream, str(tmp_path), awkward_dir).awaitTermination()
    output_df = Store(spark, tmp_path).current().read(table)
    assert_rows(
        output_df.drop("host_id", "family_id", "raised_in_batch"),
        fetch(awkward_dir, statement),
    )


class BatchFeeder:
    """Feed test rows to a streaming job one micro-batch at a time, restarting the job for each batch."""

    def __init__(self, spark, folder, start, *static_args):
        self.spark = spark
        self.start = start
        self.static = static_args
        self.inbox = folder / "inbox"
        self.root = str(folder / "out")
        self.inbox.mkdir()

    def _run(self, stream):
        self.start(stream, self.root, *self.static).awaitTermination()
        return Store(self.spark, self.root).current()

    def detections(self, *records):
        batch = [(guid, ts, "TW", signature, "Bank") for guid, signature, ts in records]
        DETECTIONS.of(self.spark, batch).write.mode("append").parquet(str(self.inbox))
        return self._run(DETECTIONS.stream(self.spark, str(self.inbox)))

    def lines(self, filename, *lines):
        (self.inbox / filename).write_text("".join(f"{line}\n" for line in lines))
        return self._run(stream_log_lines(self.spark, str(self.inbox)))


@pytest.fixture
def matcher(spark):
    report = spark.createDataFrame(
        [(1, ["A_B", "C_D"])], "cluster_id bigint, families array<string>"
    )
    return ClusterMatcher(report)


def test_ingest_partitions_by_day_and_skips_replayed_batch(spark, tmp_path):
    feeder = BatchFeeder(spark, tmp_path, ingest.start_log_ingest)
    feeder.lines("first", "g1\t-1\t\tA_B_C.x\t-", "junk")
    # Clear the checkpoint's commit log so that Spark replays the batch.
    for commit_file in Path(feeder.root, "checkpoint", "commits").iterdir():
        commit_file.unlink()
    feeder.lines("second", "g2\t86400\tTW\tD\tBank")
    assert collect_sorted_rows(ingest.read_ingested(spark, feeder.root)) == [
        ("g1", -1, "XXX", "A_B_C.x", "-", "A_B", -1),
        ("g2", 86400, "TW", "D", "Bank", "D", 1),
    ]
    quarantine = ingest.read_ingested(spark, feeder.root, QUARANTINE)
    assert collect_sorted_rows(quarantine.drop("shard")) == [("junk", "too_few_fields")]
    partitions = Path(feeder.root, "log", "table=detections").iterdir()
    assert sorted(partition.name for partition in partitions) == ["day=-1", "day=1"]


def test_ingest_writes_one_file_for_late_partition_and_splits_large_partition(
    spark, tmp_path, settings
):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    feeder = BatchFeeder(spark, tmp_path, ingest.start_log_ingest)
    for shard in range(8):
        timestamps = [*range(5000), -1, -86401]
        (feeder.inbox / str(shard)).write_text(
            "".join(f"g{shard}\t{ts}\tTW\tA\tBank\n" for ts in timestamps)
        )
    feeder.lines("last")
    partitions = Path(feeder.root, "log", "table=detections").iterdir()
    n_files = {
        partition.name: len(list(partition.glob("part-*"))) for partition in partitions
    }
    assert n_files["day=0"] > 1 and min(n_files["day=-1"], n_files["day=-2"]) == 1


def test_ids_are_stable_across_batches(spark, tmp_path):
    feeder = BatchFeeder(spark, tmp_path, matrix.start_matrix_upkeep)
    feeder.detections(("m", "M", 1))
    snapshot = feeder.detections(("a", "A", None), ("m", "M", 0))
    assert collect_sorted_rows(snapshot.read(HOST_INDEX)) == [("a", 1), ("m", 0)]
    assert collect_sorted_rows(snapshot.read(FAMILY_INDEX)) == [("A", 1), ("M", 0)]
    assert collect_sorted_rows(snapshot.read(matrix.LIVE_MATRIX)) == [
        ("a", "A", 1, 1, 1),
        ("m", "M", 0, 0, 2),
    ]


def test_streamed_ids_are_unique_and_contiguous(spark, awkward_dir):
    cells = streams.stream_matrix_upsert(spark, awkward_dir).collect()
    for key_column, id_column in (("guid", "host_id"), ("family", "family_id")):
        entries = {(cell[key_column], cell[id_column]) for cell in cells}
        assert sorted(id_ for _, id_ in entries) == list(
            range(len({cell[key_column] for cell in cells}))
        )


def test_later_match_updates_existing_alert(spark, tmp_path, matcher):
    feeder = BatchFeeder(spark, tmp_path, clusters.start_cluster_alerts, matcher)
    assert collect_sorted_rows(
        feeder.detections(("g1", "A_B", 50)).read(clusters.ALERTS)
    ) == [(1, "g1", 50, 1, 0)]
    snapshot = feeder.detections(("g1", "xA_B.C_D", 7), ("g2", "C_D", None))
    assert collect_sorted_rows(snapshot.read(clusters.ALERTS)) == [
        (1, "g1", 7, 2, 0),
        (1, "g2", None, 1, 1),
    ]


def test_finding_is_retracted_when_cluster_is_no_longer_targeted(
    spark, tmp_path, matcher
):
    feeder = BatchFeeder(spark, tmp_path, clusters.start_target_watch, matcher)
    snapshot = feeder.lines("first", "g1\t1\tTW\tA_B\tBank", "junk")
    assert collect_sorted_rows(snapshot.read(clusters.LIVE_FINDINGS)) == [(1, 1, 1, 1)]
    snapshot = feeder.lines("second", "g2\t2\tJP\tC_D\tGov")
    assert collect_sorted_rows(snapshot.read(clusters.LIVE_FINDINGS)) == []
    assert collect_sorted_rows(snapshot.read(QUARANTINE).select("line")) == [("junk",)]


def test_late_event_backdates_family_emergence(spark, tmp_path):
    feeder = BatchFeeder(
        spark,
        tmp_path,
        families.start_emergence_watch,
        FAMILY_INDEX.of(spark, [("OLD", 0)]),
    )
    first_batch = [
        (guid, name, ts)
        for name in ("OLD", "NEW")
        for guid, ts in zip("abc", (10, 20, 30))
    ]
    assert collect_sorted_rows(
        feeder.detections(*first_batch).read(families.NEW_FAMILIES)
    ) == [("NEW", 3, 10, 30)]
    assert collect_sorted_rows(
        feeder.detections(("c", "NEW", 5)).read(families.NEW_FAMILIES)
    ) == [("NEW", 3, 5, 20)]


def test_late_event_merges_two_episodes(spark, tmp_path):
    feeder = BatchFeeder(spark, tmp_path, episodes.start_episode_tracking)
    snapshot = feeder.detections(*(("g", "A", ts) for ts in (0, 3600, 5401)))
    assert snapshot.read(episodes.EPISODES).count() == 3
    snapshot = feeder.detections(("g", "A", 1800))
    assert collect_sorted_rows(snapshot.read(episodes.EPISODES)) == [
        ("g", "A", 0, 3600, 3),
        ("g", "A", 5401, 5401, 1),
    ]


def compute_progress(spark, hosts_by_day, previous_progress=None):
    daily_counts = spark.createDataFrame(
        hosts_by_day.items(), "day bigint, n_hosts bigint"
    )
    return refit.compute_log_progress(
        daily_counts, refit.RefitPolicy(), previous_progress
    )


def test_clock_skew_does_not_advance_log_progress(spark):
    baseline = dict.fromkeys(range(100, 160), 20)
    single_host_days = dict.fromkeys(range(9000, 9100), 1)
    assert compute_progress(
        spark, baseline | single_host_days | {5000: 20, 0: 120}
    ) == (100, 159, 20)
    assert compute_progress(spark, {100: 20, 101: 20}) is None


def test_outbreaks_do_not_stall_log_progress(spark):
    baseline = dict.fromkeys(range(100, 200), 20)
    assert compute_progress(spark, baseline | {130: 200}) == (100, 199, 20)
    long_outbreak = dict.fromkeys(range(130, 170), 200)
    assert compute_progress(
        spark, baseline | long_outbreak, refit.Progress(100, 127, 20)
    ) == (100, 199, 20)


@pytest.mark.parametrize("rows_per_batch", [1000, 141])
def test_refits_are_independent_of_batch_size(
    spark, tmp_path, monkeypatch, rows_per_batch
):
    refits = []
    feeder = BatchFeeder(spark, tmp_path, refit.start_refits)
    monkeypatch.setattr(
        refit,
        "_refit",
        lambda txn, window, day, _: refits.append((day, window.count())),
    )
    detections = [
        (f"g{host}", "A", day * 86400) for day in range(100, 142) for host in range(10)
    ]
    for start in range(0, len(detections), rows_per_batch):
        feeder.detections(*detections[start : start + rows_per_batch])
    assert refits == [(127, 270), (134, 280), (141, 280)]


def test_campaign_continues_only_in_most_similar_cluster(spark):
    previous = spark.createDataFrame(
        [(0, list("abcde"), "old-0"), (1, list("xy"), "old-1")],
        "cluster_id bigint, families array<string>, campaign string",
    )
    report = spark.createDataFrame(
        [(1, list("abc")), (0, list("de"))], "cluster_id bigint, families array<string>"
    )
    assert collect_sorted_rows(track_campaigns(previous, report, "now")) == [
        ("now-0", "new", None, 0, list("de")),
        ("old-0", "continued", 0.6, 1, list("abc")),
        ("old-1", "ended", None, None, list("xy")),
    ]


def test_each_refit_continues_or_ends_every_active_campaign(spark, sample_dir):
    history = streams.stream_refit_and_track(spark, sample_dir).collect()
    days = sorted({row.refit_day for row in history})
    assert [day - days[0] for day in days] == [0, 7, 14]
    assert {row.status for row in history if row.refit_day == days[0]} == {"new"}
    for previous_day, current_day in pairwise(days):
        active = [
            row
            for row in history
            if row.refit_day == previous_day and row.status != "ended"
        ]
        tracked = [
            row
            for row in history
            if row.refit_day == current_day and row.status != "new"
        ]
        assert sorted(row.campaign for row in tracked) == sorted(
            row.campaign for row in active
        )
        assert {row.status for row in tracked} == {"continued", "ended"}


def test_received_detections_are_compacted_only_after_most_expire(
    spark, tmp_path, monkeypatch
):
    window_counts = []
    feeder = BatchFeeder(spark, tmp_path, refit.start_refits)
    monkeypatch.setattr(
        refit, "_refit", lambda txn, window, *_: window_counts.append(window.count())
    )
    detections = [
        (f"g{host}", "A", day * 86400) for day in range(100, 165) for host in range(10)
    ]
    snapshot = feeder.detections(*detections)
    assert window_counts == [270, *[280] * 5]
    assert len(list(Path(feeder.root).glob(f"v*/{refit.RECEIVED.name}"))) == 1
    days = [row.ts // 86400 for row in snapshot.read(refit.RECEIVED).collect()]
    assert sorted(days) == sorted([*range(134, 165)] * 10)
