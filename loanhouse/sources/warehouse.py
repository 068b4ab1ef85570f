"""Warehouse tables on plain Parquet with atomic commits.

Spark's overwrite mode deletes a folder's contents before writing, and cannot read the data it
replaces. Here each write goes to a new folder and then commits a small version file that lists the
table's folders. A job that fails or stops before the commit leaves the table unchanged.

A version also stores table properties (``marks``), such as "run date 2025-01-01 is loaded", which
are committed with the rows they describe. Jobs use them to resume without repeating or losing work.

Each table expects one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanhouse.functions.text import quoted
from loanhouse.operators.conform import align_to_schema
from loanhouse.operators.joins import lookup_join
from loanhouse.operators.merge import upsert
from loanhouse.operators.sizes import (
    UNKNOWN_BYTES,
    estimate_input_bytes,
    is_broadcastable,
)
from loanhouse.scratch import materialize, new_scratch_path, scratch_scope
from loanhouse.session import create_empty_df
from loanhouse.sources.files import NO_SUCCESS_FILE, Location
from loanhouse.sources.key_ranges import (
    KeyRange,
    compute_range_count,
    find_overlapping_ranges,
    write_ranges,
)
from loanhouse.sources.sql import select

TableProperties = Mapping[str, Any]
# Maps each data folder to its key range, or to None if it is not range-partitioned.
FolderRanges = Mapping[str, KeyRange | None]

MAX_NAME_LENGTH = 256

_DATA_FOLDER_PREFIX = "rows-"


def sanitize_table_name(name: str) -> str:
    """Convert ``name`` to a warehouse identifier: ASCII letters, digits and ``_``, no leading digit."""
    if not name:
        raise ValueError("A table needs a name")
    return re.sub(r"\A(?=[0-9])|[^A-Za-z0-9_]", "_", name)[:MAX_NAME_LENGTH]


def folder_name(name: str) -> str:
    """Return the folder for ``name``, using a subfolder if it exceeds the file name length limit."""
    sanitized = sanitize_table_name(name)
    return (
        sanitized
        if len(sanitized) < MAX_NAME_LENGTH
        else f"{sanitized[:128]}-/{sanitized[128:]}"
    )


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table's schema, data folders and properties."""

    number: int
    schema: StructType
    folders: FolderRanges = field(default_factory=dict)
    marks: TableProperties = field(default_factory=dict)


class Table:
    """A versioned table with a fixed schema. Writes resolve columns by name.

    If ``view`` is given as (database, name), a view in the session catalog exposes the current rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, view: tuple[str, str] | None = None
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self._view = view
        self._versions = self.location / "_versions"
        self._last_read: TableVersion | None = None
        self._own_folders: set[str] = set()

    def exists(self) -> bool:
        return self._versions.last_name("*.json") is not None

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the current one by default."""
        name = (
            self._versions.last_name("*.json")
            if number is None
            else _version_file_name(number)
        )
        if name is None:
            raise FileNotFoundError(f"No table at {self.location.url}")
        version = self._last_read
        if version is None or _version_file_name(version.number) != name:
            metadata = json.loads((self._versions / name).read_text())
            folders = {
                folder: bounds and KeyRange(*bounds)
                for folder, bounds in metadata["folders"].items()
            }
            schema = StructType.fromJson(metadata["schema"])
            version = self._last_read = TableVersion(
                metadata["number"], schema, folders, metadata["marks"]
            )
        return version

    @property
    def schema(self) -> StructType:
        return self.version().schema

    @property
    def marks(self) -> TableProperties:
        return self.version().marks if self.exists() else {}

    def read(self) -> DataFrame:
        current = self.version()
        return self._scan(current, current.folders)

    def create(self, schema: StructType) -> Table:
        """Create an empty table with all columns nullable. An existing table is left unchanged."""
        if not self.exists():
            self._publish(TableVersion(0, schema.toNullable()), {})
        return self

    def recreate(self, schema: StructType) -> Table:
        """Create an empty table with ``schema``, dropping any existing rows, columns and properties."""
        number = self.version().number if self.exists() else 0
        self._publish(TableVersion(number, schema.toNullable()), {})
        return self

    def overwrite(
        self,
        rows: DataFrame,
        properties: TableProperties | None = None,
        *,
        key: str | None = None,
        unless_empty: bool = False,
    ) -> bool:
        """Overwrite the table and return whether it was written. ``unless_empty`` skips empty input.

        Pass the ``key`` used by later merges to range-partition the rows for them up front.
        """
        current = self.version()
        folders = self._write_new(rows, current, key)
        if unless_empty and self._hold_no_rows(current, folders):
            return False
        self._publish(current, folders, properties)
        return True

    def append(
        self,
        rows: DataFrame,
        properties: TableProperties | None = None,
        *,
        key: str | None = None,
    ) -> None:
        """Append rows, which may be derived from this table. Missing columns are filled with nulls."""
        current = self.version()
        folders = self._write_new(rows, current, key)
        added = {} if self._hold_no_rows(current, folders) else folders
        self._publish(current, {**current.folders, **added}, properties)

    def truncate(
        self, properties: TableProperties | None = None, *, through: int | None = None
    ) -> None:
        """Remove all rows; with ``through``, keep those appended after that version."""
        current = self.version()
        dropped = current.folders if through is None else self.version(through).folders
        self._publish(current, _exclude_folders(current.folders, dropped), properties)

    def mark(self, properties: TableProperties) -> None:
        """Commit ``properties`` without changing any rows."""
        current = self.version()
        self._publish(current, current.folders, properties)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        properties: TableProperties | None = None,
        *,
        distinct_keys: bool = False,
    ) -> None:
        """Merge ``rows`` into the table using `upsert`. The input is read more than once."""
        rows = align_to_schema(rows, self.schema)
        self.revise(
            rows,
            keys,
            lambda existing_df: upsert(
                existing_df, rows, keys, distinct_keys=distinct_keys
            ),
            properties,
        )

    def replace(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        properties: TableProperties | None = None,
    ) -> None:
        """Delete all existing rows that match ``rows`` on ``keys``, and insert ``rows``."""

        def delete_and_insert(existing_df: DataFrame) -> DataFrame:
            return lookup_join(existing_df, rows, keys, "left_anti").unionByName(rows)

        self.revise(rows, keys, delete_and_insert, properties)

    def revise(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        properties: TableProperties | None = None,
    ) -> None:
        """Rewrite the folders containing ``keys`` of a materialized ``batch_df`` by applying ``merge_fn``.

        Other folders are not rewritten, so a batch of only new keys rewrites nothing. Folders whose key
        range does not overlap the batch are not read. The result is range-partitioned by the first key.
        """
        current = self.version()
        candidate_folders = self._folders_near(current, batch_df, keys[0])
        matched_folders = self._folders_holding(
            current, batch_df.select(*keys), candidate_folders
        )
        existing_df = self._scan(current, matched_folders)
        num_replaced_ranges = sum(
            current.folders[name] is not None for name in matched_folders
        )
        with scratch_scope():
            merged_df = merge_fn(existing_df)
            size_bytes = estimate_input_bytes(existing_df) + estimate_input_bytes(
                batch_df
            )
            if size_bytes >= UNKNOWN_BYTES:
                merged_df = materialize(merged_df)
                size_bytes = estimate_input_bytes(merged_df)
            folders = self._write(
                merged_df,
                current,
                keys[0],
                compute_range_count(size_bytes, num_replaced_ranges),
            )
        self._publish(
            current,
            {**_exclude_folders(current.folders, matched_folders), **folders},
            properties,
        )

    def read_near(self, batch_df: DataFrame, key: str) -> DataFrame:
        """Read only the folders whose key range may contain a ``key`` value from ``batch_df``."""
        current = self.version()
        return self._scan(current, self._folders_near(current, batch_df, key))

    def compact(self) -> None:
        """Rewrite the table to compact the many small folders left by frequent writes.

        Afterwards, `truncate` can no longer identify the rows of an earlier version.
        """
        keys = [
            key_range.key for key_range in self.version().folders.values() if key_range
        ]
        self.overwrite(self.read(), key=keys[-1] if keys else None)

    def retired_folders(self) -> list[str]:
        """List the folders not referenced by the current version, for a retention policy to delete.

        A run deletes only folders that it both wrote and replaced, and not until its next write
        or its exit. Folders from earlier runs are retained so that their readers can finish.
        """
        active_folders = self.version().folders
        all_folders = (
            folder
            for name in self.location.names()
            for folder in [
                f"{name}/{partition}"
                for partition in (self.location / name).names("*=*")
            ]
            or [name]
        )
        unreferenced = (
            self.location / folder
            for folder in all_folders
            if folder not in active_folders
        )
        return [folder.url for folder in unreferenced if folder.count()]

    def register(self) -> None:
        """Point the table's catalog view, if it has one, at the current version."""
        if self._view is None:
            return
        current, (database, name) = self.version(), map(quoted, self._view)
        if current.folders:
            root = self.location.file_system.makeQualified(
                self.location.path
            ).toString()
            path_glob = quoted(f"{root}/{{{','.join(current.folders)}}}")
            view_sql = f"SELECT {', '.join(map(quoted, current.schema.names))} FROM parquet.{path_glob}"
        else:
            view_sql = f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{current.schema.toDDL()}>) AS row) LIMIT 0"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{name} AS {view_sql}")
        # Alter the view, because replacing it would briefly leave its name unresolvable.
        self.spark.sql(f"ALTER VIEW {database}.{name} AS {view_sql}")
        # Retry if another process has committed meanwhile, so that its newer view is not reverted.
        if self.version().number != current.number:
            self.register()

    def _scan(self, version: TableVersion, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, version.schema)
        urls = [f"{self.location.url}/{folder}" for folder in sorted(folders)]
        return self.spark.read.schema(version.schema).parquet(*urls)

    def _hold_no_rows(self, current: TableVersion, new_folders: FolderRanges) -> bool:
        """Return whether ``new_folders`` are empty, deleting them if so. A key range is never empty."""
        is_empty = (
            not any(new_folders.values()) and self._scan(current, new_folders).isEmpty()
        )
        if is_empty:
            self._remove_own(new_folders)
        return is_empty

    def _folders_near(
        self, current: TableVersion, batch_df: DataFrame, key: str
    ) -> list[str]:
        ranges = {
            name: key_range
            for name, key_range in current.folders.items()
            if key_range and key_range.key == key.lower()
        }
        return [
            *_exclude_folders(current.folders, ranges),
            *find_overlapping_ranges(
                align_to_schema(batch_df, current.schema), key, ranges
            ),
        ]

    def _folders_holding(
        self, current: TableVersion, keys_df: DataFrame, folders: Sequence[str]
    ) -> list[str]:
        """Return the ``folders`` that contain a key from ``keys_df``, reading only the key columns."""
        if not folders:
            return []
        # Tag each key with a checksum instead of the long folder name. A collision only rewrites an extra folder.
        path = F.substring_index("_metadata.file_path", f"/{_DATA_FOLDER_PREFIX}", -1)
        checksum = F.crc32(
            F.concat(
                F.lit(_DATA_FOLDER_PREFIX), F.substring_index(path, "/part-", 1)
            ).cast("binary")
        )
        existing_df = self._scan(current, folders).select(
            *keys_df.columns, checksum.alias("_folder")
        )
        matched_df = lookup_join(
            existing_df, keys_df, keys_df.columns, "left_semi"
        ).select("_folder")
        if len(folders) == 1:
            return [] if matched_df.isEmpty() else list(folders)
        checksums = {value for (value,) in matched_df.distinct().collect()}
        return [name for name in folders if zlib.crc32(name.encode()) in checksums]

    def _write_new(
        self, rows: DataFrame, current: TableVersion, key: str | None
    ) -> FolderRanges:
        if key is None:
            return self._write(rows, current)
        with scratch_scope():
            # Range partitioning reads the rows twice and needs their size as Parquet.
            rows = rows if is_broadcastable(rows) else materialize(rows)
            return self._write(
                rows, current, key, compute_range_count(estimate_input_bytes(rows))
            )

    def _write(
        self,
        rows: DataFrame,
        current: TableVersion,
        key: str | None = None,
        num_ranges: int = 1,
    ) -> FolderRanges:
        rows = align_to_schema(rows, current.schema)
        name = f"{_DATA_FOLDER_PREFIX}{uuid.uuid4().hex}"
        folder = self.location / name
        try:
            if key is None:
                rows.write.options(**NO_SUCCESS_FILE).parquet(folder.url)
                new_folders = {name: None}
            else:
                partitions = write_ranges(rows, key, num_ranges, folder.url)
                new_folders = {
                    f"{name}/{partition}": key_range
                    for partition, key_range in partitions.items()
                }
        except Exception:
            folder.file_system.delete(folder.path, True)
            raise
        self._own_folders.update(new_folders)
        return new_folders

    def _publish(
        self,
        previous: TableVersion,
        folders: FolderRanges,
        properties: TableProperties | None = None,
    ) -> None:
        version = TableVersion(
            previous.number + 1,
            previous.schema,
            folders,
            {**previous.marks, **(properties or {})},
        )
        metadata = {**vars(version), "schema": version.schema.jsonValue()}
        self._versions.publish(_version_file_name(version.number), json.dumps(metadata))
        if folders is previous.folders:
            return
        self.register()
        # Retain the previous version's folders for now, as a reader may still be using them.
        self._remove_own(self._own_folders - {*folders, *previous.folders})
        for name in self._own_folders - {*folders}:
            self.location.file_system.deleteOnExit((self.location / name).path)

    def _remove_own(self, folders: Collection[str]) -> None:
        """Delete only those ``folders`` that this instance wrote."""
        for name in self._own_folders & {*folders}:
            self.location.file_system.delete((self.location / name).path, True)
            self._own_folders.remove(name)


class Warehouse:
    """A folder of tables, which may be grouped into datasets.

    If ``database`` is set, each table is also registered as a view in the session catalog so it can
    be queried by name, either in that database or in one named after the table's dataset. Every
    write to a table refreshes its view.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.database = database
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str, dataset: str | None = None) -> Table:
        parts = [name] if dataset is None else [dataset, name]
        path = "/".join([self.root, *map(folder_name, parts)])
        view = self.database and (
            sanitize_table_name(dataset or self.database),
            sanitize_table_name(name),
        )
        return self._tables.setdefault(path, Table(self.spark, path, view))

    def register(self) -> Warehouse:
        """Refresh all views. Needed for a new catalog or after a job stops mid-commit."""
        for table in self.tables():
            table.register()
        return self

    def tables(self) -> list[Table]:
        """List all tables across all datasets."""
        candidates = []
        for name in self._names():
            table = self.table(name)
            candidates += (
                [table]
                if table.exists()
                else [self.table(child, name) for child in self._names(name)]
            )
        return [table for table in candidates if table.exists()]

    def select(
        self,
        sql: str,
        parameters: Mapping[str, Any] | None = None,
        dataset: str | None = None,
    ) -> DataFrame:
        """Run ``sql`` over the tables of one dataset, with ``:name`` parameters bound as values."""
        names = [
            name for name in self._names(dataset) if self.table(name, dataset).exists()
        ]
        return select(
            self.spark,
            sql,
            parameters,
            names,
            lambda name: self.table(name, dataset).read(),
        )

    def read_together(self, *names: str) -> DataFrame:
        """Union tables with the same columns, prepending a ``target`` column with the table name."""
        dfs = (
            self.table(name).read().select(F.lit(name).alias("target"), "*")
            for name in names
        )
        return reduce(DataFrame.unionByName, dfs)

    def _names(self, dataset: str | None = None) -> list[str]:
        """List the table or dataset names under a dataset or the root, by reversing `folder_name`."""
        folder = Location(
            self.spark, f"{self.root}/{folder_name(dataset)}" if dataset else self.root
        )
        return [
            name.removesuffix("-") + suffix
            for name in folder.names("*")
            for suffix in ((folder / name).names("*") if name.endswith("-") else [""])
        ]


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"


def _exclude_folders(folders: FolderRanges, excluded: Collection[str]) -> FolderRanges:
    excluded = set(excluded)
    return {
        name: key_range for name, key_range in folders.items() if name not in excluded
    }
