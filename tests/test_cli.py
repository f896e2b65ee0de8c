"""Test that CLI commands run their jobs with the expected configuration."""

from dataclasses import replace

import pytest

from strainscope import cli
from strainscope.config import IMPLICIT_CONFIG, STANDARD_CONFIG
from strainscope.queries.logs import REPAIR_LIST
from strainscope.sources.store import Store
from strainscope.sources.tables import DETECTIONS, QUARANTINE
from strainscope.streaming.episodes import EPISODES
from strainscope.streaming.ingest import get_quarantine_store
from tests.helpers import collect_sorted_rows


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # Synthetic log: two detections of the same family and one truncated line.
    (input_dir / "shard").write_text(
        "g1\t10\tTW\tA_B.x\tBank\ng1\t20\tTW\tA_B.y\tBank\ng1\t3\n"
    )
    return str(input_dir)


def parse_run_config(*options):
    return cli.build_config(
        cli.parse_args(["run", "--root", "r", "--logs", "a", "b", *options])
    )


def test_options_override_only_specified_settings():
    assert parse_run_config() == STANDARD_CONFIG
    assert parse_run_config("--implicit", "--match", "exact") == replace(
        IMPLICIT_CONFIG, match="exact"
    )
    config = parse_run_config(
        "--counts", "--ranks", "5", "6", "--k", "9", "--seed", "0"
    )
    assert config.factors == replace(
        STANDARD_CONFIG.factors, binary=False, ranks=(5, 6), seed=0
    )
    assert config.clusters == replace(STANDARD_CONFIG.clusters, k=9, seed=0)


def test_ingest_is_idempotent(spark, inbox, tmp_path):
    for _ in range(2):
        cli.main(["ingest", "monday", "--root", str(tmp_path / "out"), "--logs", inbox])
    assert Store(spark, tmp_path / "out").current().read(DETECTIONS).count() == 2


def test_detection_stream_reads_raw_log_files(spark, inbox, tmp_path):
    cli.main(["stream", "episodes", inbox, "--root", str(tmp_path / "out")])
    assert collect_sorted_rows(
        Store(spark, tmp_path / "out").current().read(EPISODES)
    ) == [("g1", "A_B", 10, 20, 2)]
    quarantine_df = (
        get_quarantine_store(spark, tmp_path / "out").current().read(QUARANTINE)
    )
    assert collect_sorted_rows(quarantine_df.drop("shard")) == [
        ("g1\t3", "too_few_fields")
    ]
    with pytest.raises(ValueError, match="saved tables"):
        cli.main(["stream", "alerts", inbox, "--root", str(tmp_path / "alerts")])


def test_query_saves_result_and_output_tables(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        ["query", "quarantine_log_lines", "--data", awkward_dir, "--out", str(tmp_path)]
    )
    result = collect_sorted_rows(spark.read.parquet(capsys.readouterr().out.strip()))
    assert result and result == collect_sorted_rows(
        Store(spark, tmp_path).current().read(REPAIR_LIST)
    )
