"""The command line: the analysis and its stages, loading, exchange with text runs, and queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from strainscope import files
from strainscope.config import IMPLICIT_CONFIG, STANDARD_CONFIG, AnalysisConfig
from strainscope.plans import analysis, exchange, upkeep
from strainscope.queries.catalog import all_queries
from strainscope.runtime import session_builder
from strainscope.sources import tables
from strainscope.sources.log_text import stream_log_lines
from strainscope.sources.store import Store
from strainscope.streaming.catalog import JOBS
from strainscope.streaming.runner import await_all

Args = argparse.Namespace
Settings = TypeVar("Settings")

OPTIONS: dict[str, dict[str, Any]] = {
    "--root": {"required": True, "help": "folder that holds the output"},
    "--logs": {
        "required": True,
        "nargs": "+",
        "help": "files, folders or patterns of raw logs",
    },
    "--strict": {"action": "store_true", "help": "fail on an invalid log line"},
    "--seed": {"type": int, "help": "seed of the split and of both fits"},
    "--implicit": {"action": "store_true", "help": "implicit feedback, for dense logs"},
    "--counts": {
        "action": "store_true",
        "help": "rate cells by their counts instead of 1",
    },
    "--ranks": {"type": int, "nargs": "+", "help": "vector lengths to try"},
    "--reg-params": {"type": float, "nargs": "+", "help": "regularisations to try"},
    "--parallel-fits": {
        "type": int,
        "help": "most models to fit at once; each caches the matrix",
    },
    "--k": {"type": int, "help": "most clusters to fit"},
    "--match": {
        "choices": ["substring", "exact"],
        "help": "how clusters match signatures",
    },
    "--report": {"help": "text report to use instead of stage 3's output"},
    "delivery": {
        "help": "name of the delivery; a name that is already loaded is skipped"
    },
    "folder": {"help": "folder of the run's text folders"},
    "--single-files": {
        "action": "store_true",
        "help": "one file per text folder, where that is offered",
    },
    "inbox": {"help": "folder in which raw log files arrive"},
    "job": {"choices": list(JOBS)},
    "--saved": {
        "help": "folder of saved tables, for jobs that use a report, dictionary or model"
    },
    "--files-per-batch": {"type": int, "help": "most files to take in one batch"},
    "--interval": {
        "help": "keep running, with a batch this often, such as '5 minutes'"
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--data": {"required": True, "help": "folder of input tables"},
    "--out": {
        "help": "folder for the result and all outputs; without it the first rows are shown"
    },
}
_MATRIX_OPTIONS = ("--root", "--logs", "--strict", "--seed")
_FACTOR_OPTIONS = (
    "--root",
    "--implicit",
    "--counts",
    "--ranks",
    "--reg-params",
    "--parallel-fits",
    "--seed",
)
_CLUSTER_OPTIONS = ("--root", "--implicit", "--k", "--seed")
_TARGET_OPTIONS = ("--root", "--logs", "--strict", "--match")


def _apply_overrides(config: Settings, **values: Any) -> Settings:
    overrides = {name: value for name, value in values.items() if value is not None}
    return replace(
        config,
        **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()},
    )


def build_config(args: Args) -> AnalysisConfig:
    """Return the standard or implicit-feedback config with command-line overrides applied."""
    get_arg = vars(args).get
    base = IMPLICIT_CONFIG if get_arg("implicit") else STANDARD_CONFIG
    seed = get_arg("seed")
    grid = {name: get_arg(name) for name in ("ranks", "reg_params", "parallel_fits")}
    return _apply_overrides(
        base,
        split=_apply_overrides(base.split, seed=seed),
        factors=_apply_overrides(
            base.factors, binary=not get_arg("counts"), seed=seed, **grid
        ),
        clusters=_apply_overrides(base.clusters, k=get_arg("k"), seed=seed),
        match=get_arg("match"),
        strict=get_arg("strict"),
    )


def _run(spark: SparkSession, args: Args) -> None:
    """run or resume all four stages"""
    run = analysis.run_analysis(spark, args.logs, args.root, build_config(args))
    run.targets.read(tables.FINDINGS).show()


def _run_matrix(spark: SparkSession, args: Args) -> None:
    """stage 1: build dictionaries and the split matrix"""
    analysis.build_matrix(spark, args.logs, args.root, build_config(args))


def _run_factors(spark: SparkSession, args: Args) -> None:
    """stage 2: learn host and family vectors"""
    analysis.learn_factors(spark, args.root, build_config(args)).read(
        tables.GRID_SCORES
    ).show()


def _run_clusters(spark: SparkSession, args: Args) -> None:
    """stage 3: cluster the families and write the report"""
    analysis.cluster_families(spark, args.root, build_config(args))


def _run_targets(spark: SparkSession, args: Args) -> None:
    """stage 4: find targeted clusters and save their evidence"""
    config = build_config(args)
    targets = analysis.find_targeted_clusters(
        spark, args.logs, args.root, config, args.report
    )
    targets.read(tables.FINDINGS).show()


def _run_ingest(spark: SparkSession, args: Args) -> None:
    """add a delivery of raw logs to a typed table, once"""
    upkeep.ingest_delivery(
        Store(spark, args.root), args.delivery, args.logs, args.strict
    )


def _run_import(spark: SparkSession, args: Args) -> None:
    """take over whichever text folders of a run are there, so that stage 2 or 3 can start from them"""
    paths = {name: f"{args.folder}/{name}" for name in exchange.RUN_FOLDERS}
    existing_paths = {
        name: path for name, path in paths.items() if files.exists(spark, path)
    }
    exchange.import_run(spark, existing_paths, args.root)


def _run_export(spark: SparkSession, args: Args) -> None:
    """write the output of stage 1, and of stage 2 if it has run, as text folders"""
    print(
        exchange.export_run(
            spark, args.root, Store(spark, args.folder), args.single_files
        ).folder
    )


def _run_evidence(spark: SparkSession, args: Args) -> None:
    """write the detections and hosts of stage 4's findings as readable text"""
    targets = analysis.get_stage_store(spark, args.root, analysis.TARGETS).finished()
    print(
        exchange.export_evidence(
            targets, Store(spark, args.folder), args.single_files
        ).folder
    )


def _run_stream(spark: SparkSession, args: Args) -> None:
    """run a streaming job on the raw log files that arrive in a folder"""
    lines_df = stream_log_lines(spark, args.inbox, args.files_per_batch)
    await_all(
        JOBS[args.job].start_on_lines(lines_df, args.root, args.saved, args.interval)
    )


def _run_query(spark: SparkSession, args: Args) -> None:
    """run a ready-made query on a folder of tables"""
    query = all_queries()[args.name]
    should_pass_root = args.out and "root" in inspect.signature(query).parameters
    result_df = query(
        spark, args.data, **({"root": args.out} if should_pass_root else {})
    )
    if args.out:
        with Store(spark, f"{args.out}/result").commit(fresh=True) as commit:
            result_df.write.parquet(commit.claim(args.name))
        print(*commit.paths(args.name))
    else:
        result_df.show()


COMMANDS: dict[str, tuple[Callable[[SparkSession, Args], None], Sequence[str]]] = {
    "run": (
        _run,
        _MATRIX_OPTIONS + _FACTOR_OPTIONS + _CLUSTER_OPTIONS + _TARGET_OPTIONS,
    ),
    "matrix": (_run_matrix, _MATRIX_OPTIONS),
    "factors": (_run_factors, _FACTOR_OPTIONS),
    "clusters": (_run_clusters, _CLUSTER_OPTIONS),
    "targets": (_run_targets, (*_TARGET_OPTIONS, "--report")),
    "ingest": (_run_ingest, ("delivery", "--root", "--logs", "--strict")),
    "import": (_run_import, ("folder", "--root")),
    "export": (_run_export, ("folder", "--root", "--single-files")),
    "evidence": (_run_evidence, ("folder", "--root", "--single-files")),
    "stream": (
        _run_stream,
        ("job", "inbox", "--root", "--saved", "--interval", "--files-per-batch"),
    ),
    "query": (_run_query, ("name", "--data", "--out")),
}


def parse_args(argv: Sequence[str] | None = None) -> Args:
    """Parse command-line arguments, setting ``action`` to the selected subcommand's handler."""
    parser = argparse.ArgumentParser(prog="strainscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in dict.fromkeys(options):
            subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active Spark session, creating one if needed."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("strainscope").setLevel(logging.INFO)
    args.action(session_builder().getOrCreate(), args)
