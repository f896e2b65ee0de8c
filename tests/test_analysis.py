"""Test the four pipeline stages: a worked example, end-to-end invariants and resuming interrupted runs."""

from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from strainscope import cli, files
from strainscope.config import (
    GENERIC_FAMILIES,
    AnalysisConfig,
    ClusterConfig,
    FactorConfig,
    SplitConfig,
)
from strainscope.operators.factorization import NoModelError
from strainscope.plans import analysis, stages
from strainscope.queries import runs, shared_sql
from strainscope.sources import log_text, replay, tables
from strainscope.sources.evidence import CLUSTER_HOSTS, read_cluster_hosts
from tests.helpers import (
    assert_kmeans_converged,
    fetch,
    get_file_mtimes,
    collect_sorted_rows,
    total_sum_of_squares,
)

# Synthetic log data. Each host has one country and industry; each signature lists one host per detection.
HOST_LOCATIONS = {
    "g1": ("TW", "Bank"),
    "g2": ("JP", "Bank"),
    "g3": ("US", "Bank"),
    "g4": ("TW", "Gov"),
    "g5": ("", "Retail"),
    "g6": ("DE", "-"),
    "g7": ("FR", "-"),
    "g8": ("", "-"),
}
HOSTS_BY_SIGNATURE = {
    "BKDR_A.X": "g1 g1 g2",
    "BKDR_A_V2.Y": "g3",
    **dict.fromkeys(
        ["WORM_B.X", "JS_E.X", "VBS_F.X", "TROJ_GEN.R01", "HTML_G.X"], "g1 g2 g3"
    ),
    **dict.fromkeys(["ADW_C.X", "W32/D"], "g1 g4 g5"),
    "JS_EX.X": "g4 g4 g4 g5",
    "LNK_H.X": "g1 g2 g4",
    "Cryp.X": "g2 g4 g6",
    **dict.fromkeys(["OSX_I.X", "ELF_J.X"], "g6 g7 g8"),
}
# Stub factor vectors: seven well-separated clusters with varying spread.
VECTORS = {
    **{"BKDR_A": [0.0, 1.0], "WORM_B": [0.0, -1.0]},
    **{"ADW_C": [100.0, 0.5], "W32/D": [100.0, -0.5]},
    **{"JS_E": [200.0, 2.0], "VBS_F": [200.0, -2.0]},
    **{"TROJ_GEN": [300.0, 1.0], "HTML_G": [300.0, -1.0]},
    **{"JS_EX": [400.0, 1.0], "LNK_H": [400.0, -1.0]},
    **{"Cryp": [500.0, 0.0]},
    **{"OSX_I": [600.0, 1.5], "ELF_J": [600.0, -1.5]},
}
FAST_CONFIG = AnalysisConfig(
    factors=FactorConfig(ranks=(2,), reg_params=(0.1,), max_iters=(3,)),
    clusters=ClusterConfig(k=7),
)


def write_shards(output_dir):
    lines = [
        f"{guid}\t100\t{HOST_LOCATIONS[guid][0]}\t{signature}\t{HOST_LOCATIONS[guid][1]}\n"
        for signature, guids in HOSTS_BY_SIGNATURE.items()
        for guid in guids.split()
    ]
    shards = [output_dir / f"shard{n}" for n in range(3)]
    for n, shard in enumerate(shards):
        shard.write_text("".join(lines[n::3]) + "cut off\n")
    return [str(shard) for shard in shards]


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    """Run stage 1 on the synthetic log, publish the stub vectors as stage 2 output, then run stage 3."""
    base_dir = tmp_path_factory.mktemp("example")
    logs = write_shards(base_dir)
    root = str(base_dir / "run")
    ids = dict(
        collect_sorted_rows(
            analysis.build_matrix(spark, logs, root).read(tables.FAMILY_INDEX)
        )
    )
    vectors_df = tables.FAMILY_FACTORS.of(
        spark, [(ids[name], VECTORS[name]) for name in ids]
    )
    analysis.get_stage_store(spark, root, analysis.FACTORS).publish(
        tables.FAMILY_FACTORS, vectors_df
    )
    return logs, root, analysis.cluster_families(spark, root, FAST_CONFIG)


def test_example_matrix(spark, example):
    logs, root, _ = example
    matrix = analysis.build_matrix(spark, logs, root)
    pairs = collect_sorted_rows(matrix.read(tables.PAIR_COUNTS))
    assert len(pairs) == matrix.read(tables.RATINGS).count() == 38
    assert [pair for pair in pairs if pair[2] > 1] == [
        ("g1", "BKDR_A", 2),
        ("g4", "JS_EX", 3),
    ]
    assert collect_sorted_rows(matrix.read(tables.HOST_INDEX)) == [
        (guid, n) for n, guid in enumerate(HOST_LOCATIONS)
    ]
    quarantined = collect_sorted_rows(
        analysis.load_logs(spark, logs, root).read(tables.QUARANTINE)
    )
    assert quarantined == [
        (f"file:{shard}", "cut off", "too_few_fields") for shard in logs
    ]


def test_example_report_is_single_file_of_noise_free_clusters_sorted_by_sse(example):
    (report_file,) = Path(*example[2].paths(stages.REPORT_TEXT)).glob("part-*")
    assert report_file.read_text().splitlines() == [
        "(0.5,2,(ADW_C,3)\t(W32/D,3))",
        "(2.0,2,(BKDR_A,3)\t(WORM_B,3))",
        "(4.5,2,(ELF_J,3)\t(OSX_I,3))",
        "(8.0,2,(JS_E,3)\t(VBS_F,3))",
    ]


def test_example_rerun_replaces_findings_and_evidence(spark, example):
    logs, root, _ = example
    expected = [
        (["ADW_C", "W32/D"], 3, 1, 6, 3),
        (["BKDR_A", "WORM_B"], 1, 3, 7, 3),
        (["ELF_J", "OSX_I"], 1, 2, 6, 3),
    ]
    exact_snapshot = analysis.find_targeted_clusters(
        spark, logs, root, replace(FAST_CONFIG, match="exact")
    )
    exact_match_only = (["JS_E", "VBS_F"], 1, 3, 6, 3)
    assert collect_sorted_rows(
        exact_snapshot.read(tables.FINDINGS).drop("cluster_id")
    ) == [*expected, exact_match_only]

    snapshot = analysis.find_targeted_clusters(spark, logs, root)
    findings_df = snapshot.read(tables.FINDINGS)
    assert collect_sorted_rows(findings_df.drop("cluster_id")) == expected
    partition_dirs = {f"cluster_id={row.cluster_id}" for row in findings_df.collect()}
    for output in (tables.CLUSTER_DETECTIONS.name, CLUSTER_HOSTS):
        assert {
            path.name for path in Path(*snapshot.paths(output)).glob("cluster_id=*")
        } == partition_dirs
    assert snapshot.read(tables.CLUSTER_DETECTIONS).count() == 19
    assert read_cluster_hosts(snapshot).count() == 9


def test_stage_four_reads_stage_three_text_report(spark, example, tmp_path):
    logs, _, cluster_snapshot = example
    (report,) = cluster_snapshot.paths(stages.REPORT_TEXT)
    snapshot = analysis.find_targeted_clusters(
        spark, logs, str(tmp_path), report_path=report
    )
    assert collect_sorted_rows(
        snapshot.read(tables.FINDINGS).select("cluster_id", "families")
    ) == [
        (1, ["ADW_C"]),
        (2, ["BKDR_A", "WORM_B"]),
        (3, ["ELF_J", "OSX_I"]),
    ]


def test_same_size_edit_in_input_directory_triggers_recompute(spark, tmp_path):
    shard = tmp_path / "logs" / "day" / "shard"
    report = tmp_path / "report" / "part"
    for path, text in (
        (shard, "g1\t1\tTW\tA_B\tBank\ng2\t1\tTW\tC_D\tGov\n"),
        (report, "(A_B,3)(C_D,3)\n"),
    ):
        path.parent.mkdir(parents=True)
        path.write_text(text)

    def run_stage():
        logs = [f"{tmp_path}/logs"]
        root = f"{tmp_path}/run"
        snapshot = analysis.find_targeted_clusters(
            spark, logs, root, report_path=str(report.parent)
        )
        return snapshot.version, snapshot.read(tables.FINDINGS).count()

    assert run_stage() == run_stage() == (1, 1)
    shard.write_text(shard.read_text().replace("TW", "JP", 1))
    assert run_stage() == (2, 0)
    report.write_text("(A_B,3)(X_Y,3)\n")
    assert run_stage() == (3, 1)


def test_evidence_is_exported_as_one_text_file_per_partition(
    spark, example, tmp_path, capsys
):
    logs, root, _ = example
    analysis.find_targeted_clusters(spark, logs, root)
    cli.main(["evidence", str(tmp_path), "--root", root, "--single-files"])
    export_dir = Path(capsys.readouterr().out.strip())
    (members_file,) = export_dir.glob("members/part-*")
    cluster_dirs = {
        tuple(names): dirname
        for dirname, *names in map(str.split, members_file.read_text().splitlines())
    }
    cluster_dir = export_dir / "evidence" / cluster_dirs["ELF_J", "OSX_I"]
    (raw_file,), (guid_file,) = cluster_dir.glob("folder=raw/part-*"), cluster_dir.glob(
        "folder=guid/part-*"
    )
    assert (
        sorted(guid_file.read_text().split()) == ["g6", "g7", "g8"]
        and len(cluster_dirs) == 3
    )
    assert "(g8,MD_info(100,XXX,ELF_J.X,-))" in raw_file.read_text().split()


def test_stage_two_requires_only_stage_one_text_export(spark, tmp_path, capsys):
    cli.main(
        ["matrix", "--root", f"{tmp_path}/here", "--logs", *write_shards(tmp_path)]
    )
    cli.main(
        ["export", f"{tmp_path}/text", "--root", f"{tmp_path}/here", "--single-files"]
    )
    export_dir = Path(capsys.readouterr().out.strip())
    assert (
        len(list(export_dir.glob("ratings/part-*"))) == 1
        and not (export_dir / "host_factors").exists()
    )
    cli.main(["import", str(export_dir), "--root", f"{tmp_path}/there"])
    assert (
        analysis.learn_factors(spark, f"{tmp_path}/there", FAST_CONFIG)
        .read(tables.FAMILY_FACTORS)
        .count()
        > 0
    )


def test_text_exports_are_consistent_across_stages(spark, sample_dir):
    lines = defaultdict(list)
    for output, line in runs.hand_over_stages_as_text(spark, sample_dir).collect():
        lines[output].append(line[1:-1])
    hosts, families = (
        {
            id_: name
            for name, id_ in (line.rsplit(",", 1) for line in lines[f"{entity}_index"])
        }
        for entity in ("host", "family")
    )
    ratings = [line.split(",") for line in lines["ratings"]]
    sql = f"WITH {shared_sql.PARSED_DETECTIONS} SELECT guid, family, count(*) FROM delivered GROUP BY ALL"
    pairs = sorted(
        f"{guid},({family},{n})" for guid, family, n in fetch(sample_dir, sql)
    )
    assert sorted(lines["pair_counts"]) == pairs
    assert (
        sorted(f"{hosts[host]},({families[family]},{n})" for host, family, n in ratings)
        == pairs
    )
    assert sorted(lines["train"] + lines["test"]) == sorted(lines["ratings"])
    for column, output in enumerate(("host_factors", "family_factors")):
        vectors = dict(line.split(",") for line in lines[output])
        assert vectors.keys() == {line.split(",")[column] for line in lines["train"]}
    vectors_by_family = {
        families[id_]: np.array(text.split("\t"), float)
        for id_, text in vectors.items()
    }
    n_hosts = Counter(families[family] for _, family, _ in ratings)
    for sse, size, members_text in (line.split(",", 2) for line in lines["report"]):
        members = dict(
            member[1:-1].rsplit(",", 1) for member in members_text.split("\t")
        )
        assert len(members) == int(size) > 1 and all(
            n_hosts[m] == int(n) > 2 for m, n in members.items()
        )
        expected_sse = total_sum_of_squares(
            np.array([vectors_by_family[name] for name in members])
        )
        assert float(sse) == pytest.approx(expected_sse, abs=0.001 * len(members))


def test_interrupted_run_resumes_and_completed_run_is_skipped(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    logs = write_shards(tmp_path)
    root = tmp_path / "run"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages, "write_cluster_report", interrupt)
        analysis.run_analysis(spark, logs, str(root), FAST_CONFIG)
    interrupted_mtimes = get_file_mtimes(root)
    assert any(
        path.is_relative_to(root / analysis.CLUSTERS) for path in interrupted_mtimes
    )
    with pytest.raises(FileNotFoundError):
        analysis.find_targeted_clusters(spark, logs, str(root), FAST_CONFIG)

    run = analysis.run_analysis(spark, logs, str(root), FAST_CONFIG)
    completed_mtimes = get_file_mtimes(root)
    assert [stage.version for stage in run] == [1, 1, 2, 1]
    assert interrupted_mtimes.items() <= completed_mtimes.items()

    analysis.run_analysis(spark, logs, str(root), FAST_CONFIG)
    assert get_file_mtimes(root) == completed_mtimes

    analysis.build_matrix(spark, logs[:2], str(root), FAST_CONFIG)
    with pytest.raises(analysis.StaleStageError):
        analysis.cluster_families(spark, str(root), FAST_CONFIG)


def test_no_factors_are_written_when_model_selection_fails(spark, tmp_path):
    config = replace(FAST_CONFIG, split=SplitConfig(test_share=0))
    root = tmp_path / "run"
    with pytest.raises(NoModelError, match="no model"):
        analysis.run_analysis(spark, write_shards(tmp_path), str(root), config)
    assert get_file_mtimes(root / analysis.FACTORS) == {}


def test_cli_run_round_trips_through_export_and_import(spark, tmp_path, capsys):
    root = str(tmp_path / "run")
    import_root = str(tmp_path / "copy")
    small_model_args = ["--ranks", "2", "--reg-params", "0.1", "--k", "5"]
    cli.main(
        ["run", "--root", root, *small_model_args, "--logs", *write_shards(tmp_path)]
    )
    cli.main(["export", str(tmp_path / "text"), "--root", root])
    cli.main(
        ["import", capsys.readouterr().out.splitlines()[-1], "--root", import_root]
    )
    cli.main(["clusters", "--root", import_root, "--k", "5"])
    tables_by_stage = {
        analysis.MATRIX: (tables.HOST_INDEX, tables.FAMILY_INDEX, tables.RATINGS),
        analysis.FACTORS: (tables.HOST_FACTORS, tables.FAMILY_FACTORS),
        analysis.CLUSTERS: (tables.ASSIGNMENTS,),
    }
    for stage, outputs in tables_by_stage.items():
        original, imported = (
            analysis.get_stage_store(spark, r, stage).finished()
            for r in (root, import_root)
        )
        for table in outputs:
            assert collect_sorted_rows(imported.read(table)) == collect_sorted_rows(
                original.read(table)
            )


def test_build_matrix_aggregates_indexes_and_splits_ratings(spark, data_dir):
    ratings = runs.build_matrix(spark, data_dir).collect()
    sql = f"WITH {shared_sql.PARSED_DETECTIONS} SELECT guid, family, count(*) FROM delivered GROUP BY ALL"
    assert sorted((r.guid, r.family, r.n_detections) for r in ratings) == sorted(
        fetch(data_dir, sql)
    )
    for key_column, id_column in (("guid", "host_id"), ("family", "family_id")):
        entries = sorted({(row[key_column], row[id_column]) for row in ratings})
        assert [id_ for _, id_ in entries] == list(
            range(len({row[key_column] for row in ratings}))
        )
    assert (
        abs(sum(r.is_test for r in ratings) - 0.2 * len(ratings))
        <= 4 * (0.16 * len(ratings)) ** 0.5
    )


class ReferenceLog:
    """Brute-force reference that computes cluster verdicts from a data directory's valid log lines."""

    def __init__(self, data_dir):
        columns = "guid, family, signature, industry, country"
        self.lines = fetch(
            data_dir,
            f"WITH {shared_sql.PARSED_DETECTIONS} SELECT DISTINCT {columns} FROM delivered",
        )
        self.hosts = {}
        for guid, family, *_ in self.lines:
            self.hosts.setdefault(family, set()).add(guid)

    def is_noise(self, family):
        return family in GENERIC_FAMILIES or len(self.hosts[family]) < 3

    def verdict(self, families):
        if len(families) < 2 or any(map(self.is_noise, families)):
            return False, None, None, False
        matches = [
            line[3:] for line in self.lines if any(name in line[2] for name in families)
        ]
        industries = {
            "Not specified" if industry == "-" else industry for industry, _ in matches
        }
        countries = {country for _, country in matches} - {"XXX"}
        return (
            True,
            len(industries),
            len(countries),
            1 in (len(industries), len(countries)),
        )


def test_full_run_matches_reference_for_every_family(spark, data_dir):
    result = runs.logs_to_targeted_clusters(spark, data_dir).collect()
    log = ReferenceLog(data_dir)
    assert sorted(row[:3] for row in result) == sorted(
        (family, len(hosts), log.is_noise(family))
        for family, hosts in log.hosts.items()
    )
    fitted = [row for row in result if row.features is not None]
    assert len(fitted) >= 0.7 * len(result)
    assert_kmeans_converged(
        np.array([r.features for r in fitted]), [r.cluster_id for r in fitted]
    )
    for row in result:
        assert (row.cluster_id is None) == (row.features is None)
        assert row[5:] == log.verdict(
            [r.family for r in fitted if r.cluster_id == row.cluster_id]
        )


def test_implicit_run_clusters_cooccurring_families(spark, sample_dir):
    result = runs.logs_to_targets_implicit(spark, sample_dir).collect()
    log = ReferenceLog(sample_dir)
    assert sorted(name for row in result for name in row.families) == sorted(log.hosts)
    assert len(log.hosts) / 8 <= len(result) <= -(-len(log.hosts) // 4)
    assert all(row[2:] == log.verdict(row.families) for row in result)
    cluster_by_family = {
        name: row.cluster_id for row in result for name in row.families
    }
    frequent = {family: hosts for family, hosts in log.hosts.items() if len(hosts) >= 3}
    same_cluster = [
        cluster_by_family[a] == cluster_by_family[b]
        for a in frequent
        for b in frequent
        if a < b
        and len(frequent[a] & frequent[b]) >= max(3, len(frequent[a] | frequent[b]) / 2)
    ]
    assert np.mean(same_cluster) >= 0.15


def test_parsed_log_uses_zstd_compression(spark, tmp_path):
    snapshot = analysis.load_logs(spark, write_shards(tmp_path), str(tmp_path / "run"))
    parts = Path(*snapshot.paths(tables.DETECTIONS.name)).glob("part-*")
    assert {
        pq.read_metadata(part).row_group(0).column(0).compression for part in parts
    } == {"ZSTD"}


def test_log_shards_are_compressed_and_round_trip(spark):
    # Synthetic detections with occasional blank lines.
    fields = "md5(string(id % 5000)), id, 'TW', concat('JS_É.', id % 7), 'Bank'"
    line_expr = f"if(id % 100 = 0, '', concat_ws('\t', {fields})) AS line"
    lines_df = spark.range(300_000, numPartitions=1).selectExpr(
        "'shard1' AS shard", line_expr
    )
    paths = replay.write_log_shards(lines_df)
    assert (
        files.get_total_bytes(spark, *paths)
        < lines_df.selectExpr("sum(length(line))").first()[0] / 2
    )
    reloaded_df = log_text.read_log_lines(spark, paths)
    assert len(reloaded_df.inputFiles()) > 1
    assert files.digest(reloaded_df.select("line")) == files.digest(
        lines_df.select("line")
    )
