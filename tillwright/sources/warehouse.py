"""A versioned directory of Parquet tables with atomic multi-table commits.

Overwriting a directory exposes partial results to readers. Jobs therefore only write to new directories, then commit a
small manifest, ``_versions/<n>.json``, listing the active paths. Readers use the latest manifest. A job that fails
before committing has no visible effect, and committed data is never deleted.

Reads are always plain Parquet scans. Updates are copy-on-write: a job rewrites only the files with affected rows. For
large files, the unchanged rows are copied without a shuffle, unless the table defines ``sorted_by`` columns.
"""

import dataclasses
import json
import threading
import uuid
from collections.abc import Callable, Hashable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.schemas import Table
from tillwright.shop import Shop
from tillwright.sources.files import SharedPath
from tillwright.sources.scratch import create_scratch_folder, scratch_scope
from tillwright.sources.sieve import KeySet
from tillwright.sources.tables import (
    conform_to_schema,
    apply_changes,
    read_parquet,
    read_shop_tables,
    table_path,
)

# Session config for the target size of rewritten files. Files under 1/16 of it count as small and are compacted.
FILE_BYTES_CONFIG_KEY = "spark.tillwright.fileBytes"
_DEFAULT_FILE_BYTES = 2**27
_SMALL_FILES_PER_FILE = 16
# Parquet can encode a row of IDs in a byte or two, so sort tasks are capped by row count unless the data is very small.
_SORTED_ROWS_PER_TASK = 4_000_000
_SMALL_DATA_MAX_BYTES = 2**22
# Up to this many changed keys can be broadcast to find the files that contain them.
_SMALL_KEY_COUNT_THRESHOLD = 10_000

# Maps each subscriber to the warehouse root it watches and its callback for new versions.
_subscribers: dict[Hashable, tuple[str, Callable[["Snapshot"], None]]] = {}


class ConflictingInputError(ValueError):
    """An input directory contains a table that the warehouse loaded from another source and has since modified."""


@dataclass(frozen=True)
class TableManifest:
    """A table's data files and directories with their sizes, and the names of its upstream tables."""

    pieces: dict[str, int]
    derived_from: Sequence[str]


class Snapshot:
    """One version of a warehouse. ``marks`` holds the progress metadata that jobs committed with it.

    ``origins`` maps each table to the directory it was registered from, with a fingerprint of its files, and any
    directories it has been loaded from since.
    """

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        layouts: dict[str, TableManifest],
        marks: dict[str, Any],
        origins: dict,
    ):
        self.spark = spark
        self.version = version
        self.layouts = dict(layouts)
        self.marks = dict(marks)
        self.origins = dict(origins)

    def has(self, table: Table) -> bool:
        return table.name in self.layouts

    def read(self, table: Table) -> DataFrame:
        return read_parquet(self.spark, table, *self._pieces(table))

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a table that is created on first write, returning an empty DataFrame if it doesn't exist yet."""
        return (
            self.read(table)
            if self.has(table)
            else conform_to_schema(self.spark.range(1), table).limit(0)
        )

    def shop(self) -> Shop:
        """Return a point-in-time view of the tables, isolated from later writes."""
        return Shop(self._frozen().read)

    def _frozen(self) -> "Snapshot":
        return Snapshot(
            self.spark, self.version, self.layouts, self.marks, self.origins
        )

    def _pieces(self, table: Table) -> dict[str, int]:
        if not self.has(table):
            raise LookupError(
                f"The warehouse has no table {table.name} in version {self.version}."
            )
        return self.layouts[table.name].pieces


class Transaction(Snapshot):
    """The next, uncommitted version. Its writes are visible only within the transaction until it commits.

    Different tables may be written from different threads.
    """

    def __init__(self, warehouse: "Warehouse", base: Snapshot):
        super().__init__(
            base.spark, base.version + 1, base.layouts, base.marks, base.origins
        )
        self._warehouse = warehouse
        self._file_bytes = int(
            self.spark.conf.get(FILE_BYTES_CONFIG_KEY, str(_DEFAULT_FILE_BYTES))
        )

    def start_over(self, table: Table, folder: str) -> None:
        """Record ``folder`` as the new source of ``table`` and drop the tables derived from its previous data."""
        self.origins[table.name] = {
            SharedPath(self.spark, folder).absolute(): None
        } | self.origins.get(table.name, {})
        for name, manifest in list(self.layouts.items()):
            if table.name in manifest.derived_from:
                del self.layouts[name]

    def attach(self, table: Table, folder: str) -> None:
        """Register a table's existing files in ``folder`` without copying them. They are never modified."""
        path = SharedPath(self.spark, table_path(folder, table))
        self.start_over(table, folder)
        self.origins[table.name] = {
            SharedPath(self.spark, folder).absolute(): path.stamp()
        }
        self._set(table, {path.absolute(): path.size()})

    def keep_as(self, table: Table, clone: Table) -> None:
        """Create a shallow clone of ``table`` that references its current files without copying them."""
        self._set(clone, self._pieces(table))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        self._set(table, self._write(table, df))
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df``, whose keys must be new, and return the written rows. Create the table if needed."""
        paths = self._pieces(table) if self.has(table) else {}
        new_paths = self._write(table, df)
        large_paths = self._large(paths)
        if len(paths) - len(large_paths) >= _SMALL_FILES_PER_FILE:
            paths = self._rewrite(table, paths, keep=large_paths)
        self._set(table, paths | new_paths)
        return read_parquet(self.spark, table, *new_paths)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert or update rows by key. Equivalent to ``patch`` with no deletes."""
        self.patch(table, df.withColumn("removed", F.lit(False)))

    def patch(self, table: Table, changes_df: DataFrame) -> None:
        """Merge ``changes_df`` by key: delete rows flagged ``removed`` and upsert the rest. Create the table if needed.

        ``changes_df`` must have unique keys. It is read several times, so materialize it first.
        """
        if not self.has(table):
            self.replace(table, changes_df.filter("NOT removed"))
            return
        files = dict(
            file
            for path in self._pieces(table)
            for file in SharedPath(self.spark, path).data_files()
        )
        untouched = self._large(files)
        keys_df = changes_df.select(*table.key)
        if untouched and (key_count := keys_df.count()) > _SMALL_KEY_COUNT_THRESHOLD:
            # Scattered keys touch every file. Checking a sample first detects this without shuffling all the keys.
            untouched = self._untouched(
                table,
                untouched,
                KeySet(keys_df.sample(_SMALL_KEY_COUNT_THRESHOLD / key_count, seed=0)),
            )
        if untouched:
            untouched = self._untouched(
                table, untouched, KeySet(keys_df, is_stored=True)
            )
        self._set(table, self._rewrite(table, files, untouched, changes_df))

    def exchange(self, table: Table, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete rows matching the materialized ``keys_df``, then append ``df``, which is written only once."""
        self.patch(table, keys_df.withColumn("removed", F.lit(True)))
        self.append(table, df)

    def forget(self, table: Table) -> None:
        """Drop a table from this version without deleting its files."""
        del self.layouts[table.name]

    def new_folder(self, name: str) -> str:
        """Return a warehouse path unique to this write attempt."""
        return f"{self._warehouse.root}/{name}/v{self.version}-{uuid.uuid4().hex}"

    def publish(self) -> Snapshot:
        """Commit all writes atomically. Raises ``FileExistsError`` if another writer committed this version first."""
        tables = {
            name: dataclasses.asdict(manifest)
            for name, manifest in self.layouts.items()
        }
        metadata = {"tables": tables, "marks": self.marks, "origins": self.origins}
        self._warehouse.version_file(self.version).create(json.dumps(metadata).encode())
        for root, callback in list(_subscribers.values()):
            if root == self._warehouse.root:
                callback(self._frozen())
        return self._frozen()

    def _set(self, table: Table, path_sizes: dict[str, int]) -> None:
        self.layouts[table.name] = TableManifest(
            path_sizes, [source.name for source in table.derived_from]
        )

    def _large(self, path_sizes: dict[str, int]) -> dict[str, int]:
        return {
            path: size
            for path, size in path_sizes.items()
            if size * _SMALL_FILES_PER_FILE >= self._file_bytes
        }

    def _untouched(
        self, table: Table, files: dict[str, int], keys: KeySet
    ) -> dict[str, int]:
        """Return the ``files`` that contain none of the ``keys``."""
        file_keys_df = read_parquet(self.spark, table, *files).select(
            *table.key, "_metadata.file_path"
        )
        untouched = dict(files)
        for (uri,) in keys.keep(file_keys_df).select("file_path").distinct().collect():
            path = SharedPath(self.spark, unquote(uri)).absolute()
            matched_path = (
                path
                if path in files
                else next(folder for folder in files if path.startswith(f"{folder}/"))
            )
            untouched.pop(matched_path, None)
        return untouched

    def _write(self, table: Table, df: DataFrame, **options: int) -> dict[str, int]:
        folder = self.new_folder(table.name)
        conform_to_schema(df, table).write.options(**options).parquet(
            folder, compression="zstd"
        )
        return {folder: SharedPath(self.spark, folder).size()}

    def _rewrite(
        self,
        table: Table,
        path_sizes: dict[str, int],
        keep: dict[str, int],
        changes_df: DataFrame | None = None,
    ) -> dict[str, int]:
        """Rewrite the paths not in ``keep``, applying ``changes_df`` if given. Return the retained and new paths."""
        paths_to_rewrite = {
            path: size for path, size in path_sizes.items() if path not in keep
        }
        existing_df = read_parquet(self.spark, table, *paths_to_rewrite)
        total_bytes = sum(paths_to_rewrite.values())
        df = existing_df
        if changes_df is not None:
            df = apply_changes(existing_df, changes_df, table)
            total_bytes += sum(
                SharedPath(self.spark, unquote(path)).size()
                for path in changes_df.inputFiles()
            )
        num_files = -(-total_bytes // self._file_bytes)
        row_count = 0
        if num_files > 1 or total_bytes > _SMALL_DATA_MAX_BYTES:
            row_count = existing_df.count() + (
                0 if changes_df is None else changes_df.count()
            )
        num_partitions = max(num_files, -(-row_count // _SORTED_ROWS_PER_TASK))
        if num_partitions > 1 and changes_df is not None and not table.sorted_by:
            return keep | self._write(
                table, df, maxRecordsPerFile=-(-row_count // num_files)
            )
        df = (
            df.repartitionByRange(num_partitions, *table.sort_order)
            if num_partitions > 1
            else df.coalesce(1)
        )
        return keep | self._write(table, df.sortWithinPartitions(*table.sort_order))


class Warehouse:
    """Versioned tables under ``root`` or a scratch directory. Supports concurrent readers and one writer at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = SharedPath(spark, root or create_scratch_folder(spark)).absolute()
        self._turn = threading.Lock()

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty version 0 if there is none."""
        return self.at(self._newest_version())

    def at(self, version: int) -> Snapshot:
        if version == 0:
            return Snapshot(self.spark, 0, {}, {}, {})
        metadata = json.loads(self.version_file(version).read_text())
        manifests = {
            name: TableManifest(**manifest)
            for name, manifest in metadata["tables"].items()
        }
        return Snapshot(
            self.spark, version, manifests, metadata["marks"], metadata["origins"]
        )

    def draft(self, empty: bool = False) -> Transaction:
        """Begin a transaction from the current snapshot or, if ``empty``, with no tables for a full refresh."""
        base = self.current()
        return Transaction(
            self, Snapshot(self.spark, base.version, {}, {}, {}) if empty else base
        )

    @contextmanager
    def next_version(self, empty: bool = False) -> Iterator[Transaction]:
        """Yield a transaction that commits if the block succeeds. The block's scratch tables are always cleaned up.

        A lock serializes the jobs and streams that share this instance.
        """
        with self._turn, scratch_scope(self.spark):
            transaction = self.draft(empty)
            yield transaction
            transaction.publish()

    def adopt(
        self, folder: str, *tables: Table, optional: Sequence[Table] = ()
    ) -> "Warehouse":
        """Register the tables not already loaded from ``folder``, without copying their files.

        A table loaded from another source is replaced and its derived tables are dropped. If jobs have modified it,
        replacing it would lose their changes, so ``ConflictingInputError`` is raised instead.
        """
        snapshot = self.current()
        new_tables = [
            table
            for table in (*tables, *optional)
            if _has_new_input(snapshot, folder, table, table in optional)
        ]
        if new_tables:
            with self.next_version() as transaction:
                for table in new_tables:
                    transaction.attach(table, folder)
        return self

    def follow(
        self, subscriber: Hashable, callback: Callable[[Snapshot], None]
    ) -> None:
        """Call ``callback`` with each snapshot this application commits here, until ``unsubscribe(subscriber)``."""
        _subscribers[subscriber] = (self.root, callback)

    def version_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_versions/{version:010d}.json")

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, to avoid listing millions of files. Versions have no gaps."""
        latest, step = 0, 1
        while step:
            if self.version_file(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


def unsubscribe(subscriber: Hashable) -> None:
    _subscribers.pop(subscriber, None)


def open_shop(spark: SparkSession, folder: str) -> Shop:
    """Return the current tables of the warehouse in ``folder``, falling back to its unversioned tables."""
    snapshot = Warehouse(spark, folder).current()
    return snapshot.shop() if snapshot.version else read_shop_tables(spark, folder)


def _has_new_input(
    snapshot: Snapshot, folder: str, table: Table, is_optional: bool
) -> bool:
    input_path = SharedPath(snapshot.spark, table_path(folder, table))
    if not input_path.exists():
        if not snapshot.has(table) and not is_optional:
            raise FileNotFoundError(input_path.absolute())
        return False
    if not snapshot.has(table):
        return True
    origins = {
        table_path(origin, table): fingerprint
        for origin, fingerprint in snapshot.origins.get(table.name, {}).items()
    }
    if input_path.absolute() in origins and origins[input_path.absolute()] in (
        None,
        input_path.stamp(),
    ):
        return False
    if not snapshot.layouts[table.name].pieces.keys() <= origins.keys():
        raise ConflictingInputError(
            f"The warehouse has written to its {table.name}, which didn't come from {input_path.absolute()} as it is now."
            " Use a new output folder, or a data folder without that table."
        )
    return True
