"""Warehouse storage: plain Parquet tables under one root folder, with atomic multi-table commits.

A job writes its output to new folders and then writes one small commit record. For an overwrite, the record points to
the table's new folder. For an append, the staged files are moved into the table's folder after the commit; if the job
fails, the next process to open the warehouse completes the moves. This module never deletes data: `unused_folders`
lists the paths that a retention job can remove.

    <root>/commits/<number>/commit.json
    <root>/data/write=<id>/table=<name>[/<partition column>=<value>]/*.parquet
"""

import json
import threading
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index, when
from pyspark.sql.types import StructType

from tillhouse.session import run_concurrently
from tillhouse.sources import catalog
from tillhouse.sources.files import Folder, unique_name
from tillhouse.sources.scratch import scratch_folder

FILE_COLUMN = "_file"
# Tables consist largely of IDs, timestamps and names, which Snappy compresses poorly.
CODEC = "zstd"

_move_lock = threading.Lock()


class TableNotFoundError(LookupError):
    """Raised when the requested table does not exist in the warehouse."""


class ConcurrentChangeError(RuntimeError):
    """Raised when another job commits to the same table after this change began. Nothing is committed; retry the job."""


class WriteTarget(NamedTuple):
    """The destination table, columns and optional partition column for one output of a split write."""

    table: str
    columns: Sequence[str]
    partition_by: str | None = None


class Snapshot:
    """A view of the tables as of one commit. `progress` holds the metadata that jobs use to track completed work."""

    def __init__(self, warehouse: "Warehouse", commit: dict):
        self.spark = warehouse.spark
        self.folder = warehouse.folder
        self._warehouse = warehouse
        self._committed = commit["tables"]
        self.tables = dict(commit["tables"])
        self.progress = dict(commit["progress"])

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(
        self,
        name: str,
        partitions: Collection[str] | None = None,
        with_files: bool = False,
    ) -> DataFrame:
        """Read a table or selected partitions. `with_files` adds each row's table-relative path as `FILE_COLUMN`."""
        df = self._scan(name, self._folders(name), partitions, with_files)
        base = self._committed.get(name)
        latest = self._warehouse.last_commit()["tables"].get(name)
        if (
            base
            and latest
            and base != latest
            and latest["folder"] == self.tables[name]["folder"]
        ):
            raise ConcurrentChangeError(f"changed by another job: {name}")
        return df

    def partition_column(self, name: str) -> str | None:
        """Return the table's partition column, or None if it is unpartitioned."""
        return self._table(name)["partition_by"]

    def revision(self, name: str) -> str:
        """Return a version token that changes whenever the table is modified."""
        return "{folder}@{writes}".format(**self._table(name))

    def added_since(self, name: str, revision: str) -> DataFrame | None:
        """Return the committed rows appended since `revision`, or None if the table has been overwritten."""
        table, (folder, _, write_count) = self._table(name), revision.rpartition("@")
        start_prefix = _file_prefix(int(write_count) + 1)
        end_prefix = _file_prefix(table["writes"] + 1)
        is_new_file = substring_index(FILE_COLUMN, "/", -1).between(
            start_prefix, end_prefix
        )
        return (
            self.read(name, with_files=True).filter(is_new_file).drop(FILE_COLUMN)
            if folder == table["folder"]
            else None
        )

    def _table(self, name: str) -> dict:
        if name not in self:
            raise TableNotFoundError(
                f"the warehouse at {self.folder.path} has no table {name!r}"
            )
        return self.tables[name]

    def _folders(self, name: str) -> list[str]:
        return [self._table(name)["folder"]]

    def _scan(
        self,
        name: str,
        folders: list[str],
        partitions: Collection[str] | None = None,
        with_files: bool = False,
    ) -> DataFrame:
        schema = StructType.fromJson(self._table(name)["schema"])
        partition_by = self.partition_column(name)
        if partitions is not None:
            folders = [
                f"{path}/{partition_by}={value}"
                for path in folders
                for value in partitions
            ]
        if paths := [
            self.folder / path for path in folders if self.folder.exists(path)
        ]:
            reader = self.spark.read.schema(schema).options(
                **({"basePath": self.folder / "data"} if partition_by else {})
            )
            df = reader.parquet(*paths)
            file_path = substring_index(
                "_metadata.file_path", "/", -2 if partition_by else -1
            )
        else:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            df = self.spark.range(0).select(null_columns)
            file_path = lit("")
        return (
            df.select(*schema.names, file_path.alias(FILE_COLUMN))
            if with_files
            else df.select(schema.names)
        )


class ChangeSet(Snapshot):
    """Staged writes that are committed atomically. Each write returns its rows, read back from storage.

    A DataFrame returned by an append to an existing table is valid only until the change is committed.
    """

    def __init__(self, warehouse: "Warehouse", commit: dict):
        super().__init__(warehouse, commit)
        # Pending file moves, keyed by table folder. `arriving` maps each staged folder to the prefix for its file
        # names; `leaving` lists the files to move out, relative to the table folder.
        self.arriving: dict[str, dict[str, str]] = {}
        self.leaving: dict[str, list[str]] = {}

    def create(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        if not name.isidentifier():
            raise ValueError(
                f"{name!r} is no table name; use letters, digits and underscores"
            )
        folder = f"{_new_write_path()}/table={name}"
        self.tables[name] = {
            "schema": schema.jsonValue(),
            "partition_by": partition_by,
            "folder": folder,
            "writes": 0,
        }

    def drop(self, *names: str) -> None:
        """Drop the named tables and their progress entries, if they exist. Data files are not deleted."""
        for name in names:
            self.tables.pop(name, None)
            self.progress.pop(name, None)

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None, **options
    ) -> DataFrame:
        """Overwrite a table's data and schema. Old files are left in place for active readers."""
        self.create(name, rows.schema, partition_by)
        return self.append(name, rows, partition_by, **options)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite multiple tables concurrently."""
        return run_concurrently(
            self.spark,
            *(partial(self.replace, name, df) for name, df in tables.items()),
        )

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None, **options
    ) -> DataFrame:
        """Append rows by column name, creating the table if needed. Columns missing on either side read as null."""
        self._make_room(name, rows.schema, partition_by)
        write_path = _new_write_path()
        writer = rows.write.option("compression", CODEC).options(**options)
        writer.parquet(
            self.folder / f"{write_path}/table={name}", partitionBy=partition_by
        )
        return self._take_in(name, write_path)

    def append_split(
        self,
        rows: DataFrame,
        condition: Column,
        matched: WriteTarget,
        unmatched: WriteTarget,
    ) -> list[DataFrame]:
        """Append rows that satisfy `condition` to `matched` and the rest to `unmatched` in a single pass.

        The `unmatched` table must be unpartitioned.
        """
        for target in (matched, unmatched):
            self._make_room(
                target.table, rows.select(*target.columns).schema, target.partition_by
            )

        def column_or_null(target: WriteTarget, name: str) -> Column | None:
            return col(name) if name in target.columns else None

        columns = [
            (
                name
                if name in matched.columns and name in unmatched.columns
                else when(condition, column_or_null(matched, name))
                .otherwise(column_or_null(unmatched, name))
                .alias(name)
            )
            for name in dict.fromkeys([*matched.columns, *unmatched.columns])
        ]
        routed_df = rows.select(
            when(condition, matched.table).otherwise(unmatched.table).alias("table"),
            *columns,
        )
        write_path = _new_write_path()
        partition_columns = [name for name in ("table", matched.partition_by) if name]
        routed_df.write.parquet(
            self.folder / write_path, partitionBy=partition_columns, compression=CODEC
        )
        return [
            self._take_in(target.table, write_path) for target in (matched, unmatched)
        ]

    def retire(self, name: str, files: Collection[str]) -> None:
        """Mark committed files for removal from a table. Paths are relative to the table's folder."""
        self.leaving.setdefault(self._table(name)["folder"], []).extend(files)
        self.tables[name] = {
            **self.tables[name],
            "writes": self.tables[name]["writes"] + 1,
        }

    def read(
        self,
        name: str,
        partitions: Collection[str] | None = None,
        with_files: bool = False,
    ) -> DataFrame:
        """Read a table with this change's uncommitted writes and file removals applied."""
        if not (removed_files := self.leaving.get(self._table(name)["folder"])):
            return super().read(name, partitions, with_files)
        df = (
            super()
            .read(name, partitions, with_files=True)
            .filter(~col(FILE_COLUMN).isin(removed_files))
        )
        return df if with_files else df.drop(FILE_COLUMN)

    def _folders(self, name: str) -> list[str]:
        return [folder := self._table(name)["folder"], *self.arriving.get(folder, {})]

    def _make_room(
        self, name: str, schema: StructType, partition_by: str | None
    ) -> None:
        if name not in self:
            self.create(name, schema, partition_by)
        table = self.tables[name]
        if table["partition_by"] != partition_by:
            raise ValueError(
                f"{name} is partitioned by {table['partition_by']}, not by {partition_by}"
            )
        merged_schema = _merge_schemas(StructType.fromJson(table["schema"]), schema)
        self.tables[name] = {**table, "schema": merged_schema.jsonValue()}

    def _take_in(self, name: str, write_path: str) -> DataFrame:
        """Register a write and read it back. The first write becomes the table folder, so full loads move no files."""
        table = self.tables[name]
        staged_folder = f"{write_path}/table={name}"
        if table["writes"]:
            self.arriving.setdefault(table["folder"], {})[staged_folder] = _file_prefix(
                table["writes"] + 1
            )
        self.tables[name] = {**table, "writes": table["writes"] + 1} | (
            {} if table["writes"] else {"folder": staged_folder}
        )
        return self._scan(name, [staged_folder])


class Warehouse:
    """A collection of tables stored under `root`, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._known = {"number": 0, "tables": {}, "progress": {}}

    @classmethod
    def named(cls, spark: SparkSession, database: str) -> "Warehouse":
        """Open the warehouse registered as `database` in the Spark catalog."""
        if (root := catalog.get_warehouse_root(spark, database)) is None:
            raise TableNotFoundError(f"no warehouse is shared as {database!r}")
        return cls(spark, root)

    def share(self, database: str) -> None:
        """Reset `database` in the Spark catalog and register all tables in it. Later commits keep it in sync."""
        catalog.reset_database(self.spark, database, self.folder)
        catalog.update_tables(
            self.spark, database, self.folder, {}, self.snapshot().tables
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        return Snapshot(self, self.last_commit())

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def change(self) -> Iterator[ChangeSet]:
        """Yield a `ChangeSet` and commit its writes atomically if the context exits without an exception."""
        base_commit = self.last_commit()
        change = ChangeSet(self, base_commit)
        yield change
        if (change.tables, change.progress) != (
            base_commit["tables"],
            base_commit["progress"],
        ):
            while not self._try_commit(base_commit, change):
                continue
            self.last_commit()
            for staged_folder in (
                path for paths in change.arriving.values() for path in paths
            ):
                self.folder.remove_if_hollow(staged_folder.rpartition("/")[0])
            for database in catalog.list_databases(self.spark, self.folder):
                catalog.update_tables(
                    self.spark,
                    database,
                    self.folder,
                    base_commit["tables"],
                    change.tables,
                )

    def last_commit(self) -> dict:
        """Return the latest commit record after completing its pending file moves.

        Uses binary search to avoid listing all commits.
        """

        def is_missing(commit_number: int) -> bool:
            return not self.folder.exists(_commit_dir(commit_number))

        commit, step = self._known, 1
        while not is_missing(commit["number"] + step):
            step *= 2
        if step > 1:
            latest_number = (
                bisect_left(
                    range(commit["number"] + step),
                    True,
                    commit["number"] + 1,
                    key=is_missing,
                )
                - 1
            )
            commit = json.loads(
                self.folder.read_text(f"{_commit_dir(latest_number)}/commit.json")
            )
            self._finish_moves(commit)
            self._known = commit
        return commit

    def unused_folders(self) -> list[str]:
        """List the paths of superseded or uncommitted writes. Running jobs may still commit or read them."""
        active_folders = {table["folder"] for table in self.snapshot().tables.values()}
        table_folders = (
            folder
            for write_path in self.folder.subfolders("data")
            for folder in self.folder.subfolders(write_path)
        )
        orphan_folders = (
            folder for folder in table_folders if folder not in active_folders
        )
        return [
            self.folder / leaf
            for folder in orphan_folders
            for leaf in self.folder.subfolders(folder) or [folder]
        ]

    def _try_commit(self, base_commit: dict, change: ChangeSet) -> bool:
        latest_commit = self.last_commit()
        merged = {
            key: _three_way_merge(
                base_commit[key], getattr(change, key), latest_commit[key]
            )
            for key in ("tables", "progress")
        }
        moves = {
            "arriving": change.arriving,
            "leaving": change.leaving,
            "retire_to": _new_write_path(),
        }
        commit_json = json.dumps(
            {"number": latest_commit["number"] + 1, **merged, **moves}
        )
        return self.folder.claim(
            _commit_dir(latest_commit["number"] + 1), "commit.json", commit_json
        )

    def _finish_moves(self, commit: dict) -> None:
        marker = f"{_commit_dir(commit['number'])}/moved"
        with _move_lock:
            if not (commit["arriving"] or commit["leaving"]) or self.folder.exists(
                marker
            ):
                return
            for table_folder, files in commit["leaving"].items():
                archive_folder = (
                    f"{commit['retire_to']}/{table_folder.rpartition('/')[2]}"
                )
                self.folder.move_remaining(
                    {
                        f"{table_folder}/{file}": f"{archive_folder}/{file}"
                        for file in files
                    }
                )
            for table_folder, staged_writes in commit["arriving"].items():
                for staged_folder, prefix in staged_writes.items():
                    files = (
                        file.rpartition("/")
                        for file in self.folder.data_files(staged_folder)
                    )
                    self.folder.move_remaining(
                        {
                            f"{staged_folder}/{partition}/{name}": f"{table_folder}/{partition}/{prefix}{name}"
                            for partition, _, name in files
                        }
                    )
            self.folder.make_folder(marker)


def scratch_warehouse(spark: SparkSession, **tables: DataFrame) -> Warehouse:
    """Create a temporary warehouse seeded with `tables`. It lasts until the `scratch_scope` or application ends."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    with warehouse.change() as change:
        change.replace_all(tables)
    return warehouse


def _new_write_path() -> str:
    return f"data/write={unique_name('w')}"


def _commit_dir(commit_number: int) -> str:
    return f"commits/{commit_number:09d}"


def _file_prefix(write_number: int) -> str:
    return f"{write_number:09d}-"


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    for field in incoming:
        if (
            field.name in existing.names
            and field.dataType != existing[field.name].dataType
        ):
            raise TypeError(
                f"cannot append {field.simpleString()} to {existing[field.name].simpleString()}"
            )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in existing.names)]
    )


def _three_way_merge(base: dict, updated: dict, latest: dict) -> dict:
    """Apply the changes from `base` to `updated` on top of `latest`. Fail if another job changed the same entry."""
    changed_keys = {
        name
        for name in base.keys() | updated.keys()
        if base.get(name) != updated.get(name)
    }
    if conflicts := sorted(
        name for name in changed_keys if latest.get(name) != base.get(name)
    ):
        raise ConcurrentChangeError(f"changed by another job: {', '.join(conflicts)}")
    unchanged_entries = {
        name: entry for name, entry in latest.items() if name not in changed_keys
    }
    return unchanged_entries | {
        name: entry for name, entry in updated.items() if name in changed_keys
    }
