"""A versioned output store with atomic multi-table commits.

Each commit writes plain Parquet or text to a new version directory such as ``v00000001``, then
writes a small manifest listing each table's directories. Readers use the latest manifest, so an
interrupted job leaves the previous state intact and its partial output is never read.
Nothing is overwritten or deleted: directories not in the latest manifest remain as history, and
their retention is up to the owner. A store supports only one writer at a time.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from strainscope import files
from strainscope.runtime import run_concurrently, scratch_scope, spread
from strainscope.sources.tables import Table

MANIFEST = "_manifest.json"
_VERSION_DIGITS = 8

# Upserts are stored as change sets and merged on read. Above this limit, the newest are compacted.
MAX_CHANGE_SETS = 16


@dataclass
class Manifest:
    """Commit metadata: directories per output, the last applied sequence number per source, and job notes."""

    outputs: dict[str, list[str]] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


def _version_name(version: int) -> str:
    return f"v{version:0{_VERSION_DIGITS}d}"


def _merge_changes(table: Table, changes: DataFrame) -> DataFrame:
    """Merge change sets into one net change per key."""
    value_cols = [
        name for name in [*table.columns, "_deleted"] if name not in table.key
    ]
    agg_exprs = {name: f"max_by({name}, _version)" for name in value_cols}
    agg_exprs.update(
        {name: f"{aggregate}({name})" for name, aggregate in table.combine}
    )
    return changes.groupBy(*table.key).agg(
        *(expr(f"{agg_exprs[name]} AS {name}") for name in value_cols)
    )


@dataclass
class Snapshot:
    """A view of a store's tables as of one commit. Version 0 is the empty store."""

    spark: SparkSession
    root: str
    version: int
    manifest: Manifest

    @property
    def folder(self) -> str:
        """The directory containing the files written by this version."""
        return f"{self.root}/{_version_name(self.version)}"

    def has_applied(self, source: str, sequence: int = 0) -> bool:
        """Return whether a named delivery or a stream's micro-batch has already been applied."""
        return self.manifest.applied.get(source, -1) >= sequence

    def paths(self, name: str) -> list[str]:
        """Return an output's directories, oldest first."""
        manifest_paths = self.manifest.outputs.get(name, [])
        return [
            path if ":/" in path else f"{self.root}/{path}" for path in manifest_paths
        ]

    def read(
        self, table: Table, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read a table's current rows. ``key_filter`` selects rows by key before change sets are merged."""
        paths = self.paths(table.name)
        if not table.key or len(paths) <= 1:
            return key_filter(table.read(self.spark, *paths)).select(*table.columns)
        return (
            _merge_changes(table, key_filter(self._changes(table, paths)))
            .filter("NOT _deleted")
            .select(*table.columns)
        )

    def _changes(self, table: Table, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{table.schema}, _version int, _deleted boolean"
        )
        return reader.parquet(*paths).fillna({"_version": 0, "_deleted": False})


class Transaction(Snapshot):
    """An open transaction. It reads its own writes, which are invisible to other readers until commit."""

    def claim(self, name: str, subdir: str | None = None, append: bool = False) -> str:
        """Register a directory of this commit to replace or append to an output, and return its path."""
        existing_paths = self.manifest.outputs.get(name, []) if append else []
        new_path = f"{_version_name(self.version)}/{subdir or name}"
        self.manifest.outputs[name] = [*existing_paths, new_path]
        return f"{self.root}/{new_path}"

    def link(self, table: Table, path: str) -> None:
        """Register an external table as an output without copying it."""
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, path)
        self.manifest.outputs[table.name] = [fs.makeQualified(hadoop_path).toString()]

    def write(self, table: Table, df: DataFrame) -> None:
        """Replace a table's rows."""
        table.write(df, self.claim(table.name))

    def write_all(self, outputs: Mapping[Table, DataFrame]) -> None:
        """Replace multiple tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.write, *output) for output in outputs.items())
        )

    def save(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace a table's rows and read them back for downstream steps."""
        self.write(table, df)
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table that has no key."""
        table.write(df, self.claim(table.name, f"{table.name}_added", append=True))

    def tidy(self, table: Table) -> None:
        """Compact a table's newest directories once it has more than ``MAX_CHANGE_SETS``, to keep reads fast.

        A directory is included only once the newer ones reach its size in total. Each row is thus
        rewritten a logarithmic number of times, and small changes never rewrite a large table.
        """
        paths = self.paths(table.name)
        if len(paths) <= MAX_CHANGE_SETS:
            return
        sizes = [files.get_total_bytes(self.spark, path) for path in paths]
        start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(paths) - 2,
        )
        if start == 0:
            self.write(table, self.read(table))
            return
        del self.manifest.outputs[table.name][start:]
        path = self.claim(table.name, f"{table.name}_folded", append=True)
        if table.key:
            compacted = _merge_changes(table, self._changes(table, paths[start:]))
            table.write(compacted, path, f"{self.version} AS _version", "_deleted")
        else:
            table.write(spread(table.read(self.spark, *paths[start:])), path)

    def upsert(
        self, table: Table, df: DataFrame, delete_where: Column | None = None
    ) -> None:
        """Insert, update or delete rows by key, writing only those rows. Keys must be unique in ``df``."""
        if table.combine and delete_where is not None:
            raise ValueError(
                f"{table.name} combines its values, so its rows can't be deleted"
            )
        df = df.withColumn(
            "_deleted", lit(False) if delete_where is None else delete_where
        )
        if not self.paths(table.name):
            self.write(table, df.filter(~col("_deleted")))
            return
        path = self.claim(table.name, f"{table.name}_changes", append=True)
        table.write(df, path, f"{self.version} AS _version", "_deleted")
        self.tidy(table)


class Store:
    """A versioned table store under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._newest = 0

    def _holds(self, version: int, name: str = "") -> bool:
        return files.exists(self.spark, f"{self.root}/{_version_name(version)}/{name}")

    def _newest_begun(self) -> int:
        """Return the latest version, committed or not. List the root once, then only probe for newer versions."""
        if not self._holds(self._newest):
            version_names = files.names_descending(
                self.spark, f"{self.root}/v{'[0-9]' * _VERSION_DIGITS}"
            )
            self._newest = int(next(version_names, "v0")[1:])
        while self._holds(self._newest + 1):
            self._newest += 1
        return self._newest

    def at(self, version: int) -> Snapshot:
        """Return the snapshot of a committed version, or an empty snapshot for version 0."""
        path = f"{self.root}/{_version_name(version)}/{MANIFEST}"
        manifest = (
            Manifest(**files.read_json(self.spark, path)) if version else Manifest()
        )
        return Snapshot(self.spark, self.root, version, manifest)

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty snapshot if there is none."""
        return self.before(self._newest_begun() + 1)

    def before(self, version: int) -> Snapshot:
        """Return the last snapshot committed before ``version``, or an empty snapshot if there is none."""
        return self.at(
            next((n for n in range(version - 1, 0, -1) if self._holds(n, MANIFEST)), 0)
        )

    def finished(self) -> Snapshot:
        """Return the latest committed snapshot, raising ``FileNotFoundError`` if there is none."""
        snapshot = self.current()
        if not snapshot.version:
            raise FileNotFoundError(f"no finished output in {self.root}")
        return snapshot

    @contextmanager
    def commit(
        self, source: str | None = None, sequence: int = 0, fresh: bool = False
    ) -> Iterator[Transaction]:
        """Open a transaction and commit it on success, recording the applied ``source`` and ``sequence``.

        Tables that the block doesn't write carry over unless ``fresh`` is set. Scratch tables
        created in the block are deleted on exit, so read results from the store.
        """
        version = self._newest_begun() + 1
        manifest = Manifest() if fresh else self.before(version).manifest
        txn = Transaction(self.spark, self.root, version, manifest)
        files.create_directory(self.spark, txn.folder)
        with scratch_scope(self.spark):
            yield txn
        if source is not None:
            txn.manifest.applied[source] = sequence
        files.write_json(self.spark, f"{txn.folder}/{MANIFEST}", asdict(txn.manifest))

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace one table in its own transaction and read it back."""
        with self.commit() as txn:
            return txn.save(table, df)
