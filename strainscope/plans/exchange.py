"""Import and export runs between typed tables and the text folders used by external tools.

Imports take a mapping of folder name to path and quarantine invalid lines with a rejection reason.
An omitted folder is treated as empty.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from strainscope.config import STANDARD_CONFIG, AnalysisConfig
from strainscope.operators import matrix
from strainscope.operators.scoring import Factors
from strainscope.plans import analysis, stages
from strainscope.runtime import materialize, run_concurrently
from strainscope.sources import evidence, tuple_text
from strainscope.sources.report_text import read_cluster_report
from strainscope.sources.store import Snapshot, Store
from strainscope.sources.tables import (
    CLUSTER_DETECTIONS,
    FAMILY_FACTORS,
    FAMILY_INDEX,
    FINDINGS,
    HOST_FACTORS,
    HOST_INDEX,
    RATINGS,
    Table,
)
from strainscope.sources.text_files import read_lines, write_lines

_CELL_SCHEMA = "host_id bigint, family_id bigint, n_detections bigint"

# Each text folder is imported into the table of the same name.
INDEX_TABLES = (HOST_INDEX, FAMILY_INDEX)
CELL_TABLES = tuple(Table(name, _CELL_SCHEMA) for name in ("ratings", "train", "test"))
FACTOR_TABLES = (HOST_FACTORS, FAMILY_FACTORS)
RUN_FOLDERS = [table.name for table in (*INDEX_TABLES, *CELL_TABLES, *FACTOR_TABLES)]
SINGLE_FILE_FOLDERS = ("host_index", "family_index", "ratings", "pair_counts")

REJECTED_LINES = Table("rejected_lines", "folder string, line string, reason string")
INDEX_ENTRIES = Table(
    "index_entries",
    "folder string, name string, id bigint, n_lines bigint, is_conflict boolean",
)
IMPORTED_CLUSTERS = Table(
    "clusters",
    "cluster_id bigint, families array<string>, stated_size bigint, is_complete boolean",
)


def _union_with_folder(dfs_by_folder: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames that share a schema, prepending a ``folder`` column."""
    labelled_dfs = (
        df.select(lit(name).alias("folder"), "*") for name, df in dfs_by_folder.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def _filter_provided_tables(
    folders: Mapping[str, str], tables: Sequence[Table]
) -> list[Table]:
    return [table for table in tables if table.name in folders]


def _read_folders(
    spark: SparkSession, folders: Mapping[str, str], tables: Sequence[Table]
) -> DataFrame:
    return _union_with_folder(
        {
            t.name: read_lines(spark, [folders[t.name]])
            for t in _filter_provided_tables(folders, tables)
        }
    )


def _filter_valid_rows(parsed: DataFrame, table: Table) -> DataFrame:
    return parsed.filter(isnull("reason") & (col("folder") == table.name))


def _flag_conflicts(entries: DataFrame) -> DataFrame:
    """Add ``is_conflict`` to distinct entries, true where the name-to-id mapping is not one-to-one."""
    flagged = entries
    for column in ("name", "id"):
        key_counts = entries.groupBy("folder", column).agg(
            count("*").alias(f"{column}_uses")
        )
        duplicate_keys = materialize(key_counts.filter(col(f"{column}_uses") > 1))
        flagged = flagged.join(duplicate_keys, ["folder", column], "left")
    return flagged.withColumn(
        "is_conflict", isnotnull("name_uses") | isnotnull("id_uses")
    )


def import_indexes(store: Store, folders: Mapping[str, str]) -> Snapshot:
    """Import the host and family indexes. Conflicts are excluded and flagged in ``index_entries``."""
    parsed = tuple_text.parse_index_lines(
        _read_folders(store.spark, folders, INDEX_TABLES)
    )
    valid_lines = parsed.filter(isnull("reason"))
    with store.commit() as out:
        entry_counts = valid_lines.groupBy("folder", "name", "id").agg(
            count("*").alias("n_lines")
        )
        entries = out.save(INDEX_ENTRIES, _flag_conflicts(materialize(entry_counts)))
        outputs = {REJECTED_LINES: parsed.filter(isnotnull("reason"))}
        for table in INDEX_TABLES:
            valid_entries = entries.filter(
                (col("folder") == table.name) & ~col("is_conflict")
            )
            outputs[table] = valid_entries.select("name", "id").toDF(*table.columns)
        out.write_all(outputs)
    return out


def import_ratings(store: Store, folders: Mapping[str, str]) -> Snapshot:
    """Import the matrix and its train and test splits as three tables, one row per valid line."""
    parsed = tuple_text.parse_rating_lines(
        _read_folders(store.spark, folders, CELL_TABLES)
    )
    with store.commit() as out:
        outputs = {table: _filter_valid_rows(parsed, table) for table in CELL_TABLES}
        out.write_all({**outputs, REJECTED_LINES: parsed.filter(isnotnull("reason"))})
    return out


def check_split(imported: Snapshot) -> DataFrame:
    """Count each imported triple per table. It should occur once in ratings and once in train or test."""
    cells = _union_with_folder(
        {table.name: imported.read(table) for table in CELL_TABLES}
    )
    count_exprs = (
        count_if(col("folder") == t.name).alias(f"n_in_{t.name}") for t in CELL_TABLES
    )
    is_consistent = expr("n_in_ratings = 1 AND n_in_train + n_in_test = 1")
    cell_counts = cells.groupBy("host_id", "family_id", "n_detections").agg(
        *count_exprs
    )
    return cell_counts.withColumn("is_consistent", is_consistent)


def import_factors(store: Store, folders: Mapping[str, str]) -> Snapshot:
    """Import host and family factors. The most common length is the rank; other lengths are rejected."""
    parsed = tuple_text.parse_factor_lines(
        _read_folders(store.spark, folders, FACTOR_TABLES)
    )
    with store.commit() as out:
        parsed = materialize(parsed)
        rank_counts = (
            parsed.filter(isnull("reason"))
            .groupBy(size("features").alias("rank"))
            .count()
        )
        most_common = rank_counts.orderBy(desc("count"), desc("rank")).first()
        length_error = when(
            size("features") != (most_common.rank if most_common else 0), "wrong_length"
        )
        parsed = parsed.withColumn("reason", coalesce("reason", length_error))
        outputs = {REJECTED_LINES: parsed.filter(isnotnull("reason"))}
        for table in FACTOR_TABLES:
            outputs[table] = (
                _filter_valid_rows(parsed, table)
                .select("id", "features")
                .toDF(*table.columns)
            )
        out.write_all(outputs)
    return out


def read_imported_vectors(imported: Snapshot) -> DataFrame:
    """Return (folder, id, features) for the imported host and family factors."""
    factors_by_folder = {table.name: imported.read(table) for table in FACTOR_TABLES}
    return _union_with_folder(factors_by_folder).toDF("folder", "id", "features")


def import_report(store: Store, report_path: str) -> Snapshot:
    """Import a text report as a table of clusters and their members."""
    with store.commit() as out:
        out.write(IMPORTED_CLUSTERS, read_cluster_report(store.spark, report_path))
    return out


def _drop_conflicting_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate and drop keys with conflicting values in one shuffle. Imported values are never null."""
    value_cols = [name for name in df.columns if name not in key_cols]
    has_single_value = expr(
        " AND ".join(f"min({name}) = max({name})" for name in value_cols)
    ).alias("is_agreed")
    deduplicated = df.groupBy(*key_cols).agg(
        has_single_value, *(F.min(name).alias(name) for name in value_cols)
    )
    return deduplicated.filter("is_agreed").select(*df.columns)


def _get_consistent_cells(imported: Snapshot, folders: Mapping[str, str]) -> DataFrame:
    """Return cells that occur once in the matrix and once in the split, checking only provided folders."""
    cells = check_split(imported).withColumn("is_test", expr("n_in_test = 1"))
    if "ratings" in folders:
        cells = cells.filter("n_in_ratings = 1")
    if "train" in folders:
        cells = cells.filter("n_in_train + n_in_test = 1")
    return _drop_conflicting_keys(
        cells.select(*RATINGS.columns), "host_id", "family_id"
    )


def import_run(spark: SparkSession, folders: Mapping[str, str], root: str) -> None:
    """Import the given folders of a run and commit their valid rows as the output of stages 1 and 2.

    Stage 2 can then run under ``root`` from ``train`` and ``test`` alone, and stage 3 from
    ``family_index``, ``family_factors`` and ``ratings``. Conflicting keys, cells missing from the
    split and rejected lines remain in the staging tables under ``imported``.
    """
    if not folders.keys() & RUN_FOLDERS or ("train" in folders) != ("test" in folders):
        raise ValueError(
            f"expected some of {RUN_FOLDERS}, with train and test only together"
        )

    def import_if_provided(
        name: str, import_fn: Callable[..., Snapshot], tables: Sequence[Table]
    ) -> Snapshot | None:
        return (
            import_fn(Store(spark, f"{root}/imported/{name}"), folders)
            if _filter_provided_tables(folders, tables)
            else None
        )

    indexes, ratings, factors = run_concurrently(
        spark,
        lambda: import_if_provided("indexes", import_indexes, INDEX_TABLES),
        lambda: import_if_provided("ratings", import_ratings, CELL_TABLES),
        lambda: import_if_provided("factors", import_factors, FACTOR_TABLES),
    )
    if indexes or ratings:
        with analysis.get_stage_store(spark, root, analysis.MATRIX).commit(
            fresh=bool(ratings)
        ) as out:
            if ratings:
                out.write(RATINGS, _get_consistent_cells(ratings, folders))
            for table in _filter_provided_tables(folders, INDEX_TABLES):
                out.link(table, *indexes.paths(table.name))
    if factors:
        with analysis.get_stage_store(spark, root, analysis.FACTORS).commit(
            fresh=True
        ) as out:
            factor_tables = _filter_provided_tables(folders, FACTOR_TABLES)
            out.write_all(
                {
                    table: _drop_conflicting_keys(factors.read(table), table.columns[0])
                    for table in factor_tables
                }
            )


def _export(
    store: Store, folders: Mapping[str, DataFrame], single_files: bool = False
) -> Snapshot:
    with store.commit(fresh=True) as out:
        write_tasks = (
            partial(
                write_lines,
                lines,
                out.claim(name),
                single_files and name in SINGLE_FILE_FOLDERS,
            )
            for name, lines in folders.items()
        )
        run_concurrently(store.spark, *write_tasks)
    return out


def _format_matrix_lines(
    cells: DataFrame, host_index: DataFrame, family_index: DataFrame
) -> dict[str, DataFrame]:
    train, test = matrix.split_ratings(cells)
    pairs = matrix.decode_cells(cells, host_index, family_index)
    return {
        "host_index": tuple_text.format_index(host_index),
        "family_index": tuple_text.format_index(family_index),
        "ratings": tuple_text.format_ratings(cells),
        "train": tuple_text.format_ratings(train),
        "test": tuple_text.format_ratings(test),
        "pair_counts": tuple_text.format_pair_counts(pairs),
    }


def _format_factor_lines(model: Factors) -> dict[str, DataFrame]:
    return {
        "host_factors": tuple_text.format_factors(model.hosts, "host_id"),
        "family_factors": tuple_text.format_factors(model.families, "family_id"),
    }


def export_matrix(
    store: Store,
    cells: DataFrame,
    host_index: DataFrame,
    family_index: DataFrame,
    single_files: bool = False,
) -> Snapshot:
    """Export the indexes, matrix, train/test split and pair counts as six text folders.

    ``single_files`` writes one file per folder, except for train and test, for tools that require it.
    """
    return _export(
        store, _format_matrix_lines(cells, host_index, family_index), single_files
    )


def export_factors(store: Store, model: Factors) -> Snapshot:
    """Export host and family factors to one text folder each, at full precision."""
    return _export(store, _format_factor_lines(model))


def export_run(
    spark: SparkSession, root: str, store: Store, single_files: bool = False
) -> Snapshot:
    """Export stage 1 output, and stage 2 output if present and up to date, as text for ``import_run``."""
    matrix_snapshot = analysis.get_stage_store(spark, root, analysis.MATRIX).finished()
    folders = _format_matrix_lines(
        *map(matrix_snapshot.read, (RATINGS, HOST_INDEX, FAMILY_INDEX))
    )
    factors_snapshot = analysis.get_stage_store(spark, root, analysis.FACTORS).current()
    if factors_snapshot.version and not analysis.is_stale(
        factors_snapshot, matrix_snapshot
    ):
        folders |= _format_factor_lines(stages.read_model(factors_snapshot))
    return _export(store, folders, single_files)


def export_evidence(
    targets: Snapshot, store: Store, single_files: bool = False
) -> Snapshot:
    """Export stage 4 evidence as text for analysts, listing each cluster's families in ``members``."""
    members_line = concat_ws(
        "\t", concat(lit("cluster_id="), "cluster_id"), "families"
    ).alias("line")
    matches = targets.read(CLUSTER_DETECTIONS)
    hosts = evidence.read_cluster_hosts(targets)
    with store.commit(fresh=True) as out:
        run_concurrently(
            store.spark,
            lambda: evidence.write_evidence_text(out, matches, hosts, single_files),
            lambda: write_lines(
                targets.read(FINDINGS).select(members_line),
                out.claim("members"),
                single_files,
            ),
        )
    return out


def run_stages_via_text_exports(
    spark: SparkSession,
    log_paths: Sequence[str],
    root: str,
    config: AnalysisConfig = STANDARD_CONFIG,
    single_files: bool = False,
) -> dict[str, str]:
    """Run stages 1 to 3 under separate roots, passing each only the text folders it needs.

    Returns the paths of all exported text folders and the ``report``.
    """
    stage1_root, stage2_root, stage3_root = (
        f"{root}/stage{number}" for number in (1, 2, 3)
    )
    analysis.build_matrix(spark, log_paths, stage1_root, config)
    folders = get_export_paths(
        export_run(
            spark, stage1_root, Store(spark, f"{stage1_root}/text"), single_files
        )
    )

    import_run(spark, {name: folders[name] for name in ("train", "test")}, stage2_root)
    model = stages.read_model(analysis.learn_factors(spark, stage2_root, config))
    folders |= get_export_paths(
        export_factors(Store(spark, f"{stage2_root}/text"), model)
    )

    import_run(
        spark,
        {name: folders[name] for name in ("family_index", "family_factors", "ratings")},
        stage3_root,
    )
    (report_path,) = analysis.cluster_families(spark, stage3_root, config).paths(
        stages.REPORT_TEXT
    )
    return folders | {"report": report_path}


def get_export_paths(exported: Snapshot) -> dict[str, str]:
    """Return the path of each exported text folder, keyed by name."""
    return {name: exported.paths(name)[0] for name in exported.manifest.outputs}


def read_folder_lines(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read the given text folders as (folder, line) rows."""
    return _union_with_folder(
        {name: read_lines(spark, [path]) for name, path in folders.items()}
    )


def read_exported_lines(exported: Snapshot) -> DataFrame:
    """Read all folders of an export as (folder, line) rows."""
    return read_folder_lines(exported.spark, get_export_paths(exported))
