"""Atomic, multi-table commits for job outputs.

Spark's overwrite mode deletes the old output before the new one exists, and covers only one folder.
Jobs therefore write to new folders, then add a small commit file that lists the current ones:

    <root>/<table>/release=<id>/[year=2024/month=3/]part-*.parquet
    <root>/_commits/00000007.json

A job that fails before creating the commit file has no visible effect. Nothing is deleted here;
`Store.superseded` lists what a retention policy may remove. A root supports one writer at a time.

CSV and JSON are for external consumers that do not read the commit log. After a commit, such a
table is moved to `<root>/<table>` itself, so that path contains only the current rows.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywash.actions import run_concurrently
from tallywash.functions.columns import all_of
from tallywash.operators.bloom import build_bloom_filter, split_by_membership
from tallywash.operators.joins import null_safe_join
from tallywash.operators.partitions import cluster_by_keys, sortable_scans
from tallywash.sources import csv_files, files
from tallywash.sources.scratch import checkpoint

# The values of a table's partition columns, each an integer or null.
Partition = tuple[int | None, ...]

FILE_FORMATS = ("parquet", "csv", "json")

# Tombstone column of an `Upsert`: true if the key's rows should be deleted rather than replaced.
REMOVED_COLUMN = "_removed"
# Compaction merges upserts into the base table once they reach this fraction of its row count.
REWRITE_FRACTION = 0.05
# Compaction reclusters rows from files below this size. Rows from larger files are not shuffled.
SMALL_FILE_BYTES = 1 << 20

_VERSION_COLUMN = "_version"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Write:
    """Rows to write to one table, in one of `FILE_FORMATS`, partitioned by `partition_by`.

    `check` receives the rows read back from the new files and can raise to abort the commit.
    A table with a `key` supports `Upsert`, and is range-partitioned by that key when replaced.
    The `expected_rows` estimate keeps each range small enough to sort in memory.
    """

    rows: DataFrame
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    check: Callable[[DataFrame], None] | None = None
    key: Sequence[str] = ()
    expected_rows: int = field(default=0, kw_only=True)

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"cannot publish {self.file_format}, only {', '.join(FILE_FORMATS)}"
            )


class Append(Write):
    """Append rows to a table."""


@dataclass(frozen=True)
class Replace(Write):
    """Overwrite a whole table, or just the partitions listed in `only`."""

    only: Collection[Partition] | None = None


@dataclass(frozen=True, kw_only=True)
class AppendStaged(Append):
    """Append staged rows by moving their `folder`, from `Store.draft_folder`, into the table."""

    folder: str


class Upsert(Write):
    """Insert, update or delete by key. Expects one row per key, with `REMOVED_COLUMN` last.

    Existing files are not modified. Upserts are merged on read until compaction applies them.
    """


class _Compact(Write):
    """Replace a table's appended folders with a compacted copy of their rows."""


class _CompactUpserts(Upsert):
    """Replace all pending upserts with the latest upsert for each key."""


@dataclass(frozen=True, kw_only=True)
class _Rewrite(Replace):
    """Rewrite the partitions affected by pending upserts, and clear those upserts.

    The output combines `rows` with `settled`, which comes from files already clustered by key.
    """

    settled: DataFrame


@dataclass(frozen=True)
class _CommitEntry:
    """Metadata for one table in a commit.

    `appended` is the subset of `folders` not yet compacted, and `upserts` lists separate folders of
    pending upserts. For keyed tables, `rows` counts the rows written by `Replace` operations.
    """

    schema: dict
    file_format: str
    partition_by: list[str]
    key: list[str] = field(default_factory=list)
    handed_over: bool = False
    folders: list[str] = field(default_factory=list)
    appended: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    rows: int = field(default=0, compare=False)

    def folders_of(self, partitions: Collection[Partition]) -> list[str]:
        partition_paths = {
            "/".join(
                f"{column}={_NULL_PARTITION if value is None else value}"
                for column, value in zip(self.partition_by, partition, strict=True)
            )
            for partition in partitions
        }
        return [
            folder
            for folder in self.folders
            if folder.partition("/")[2] in partition_paths
        ]

    def without(self, folders: Collection[str]) -> Self:
        excluded = set(folders)
        return replace(
            self,
            folders=[folder for folder in self.folders if folder not in excluded],
            appended=[folder for folder in self.appended if folder not in excluded],
            upserts=[folder for folder in self.upserts if folder not in excluded],
        )


class Store:
    """A snapshot of the tables under `root`, taken on opening and updated by its own commits.

    `notes` holds small metadata values committed with the tables, such as a job's report.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = 0
        self.notes: dict[str, Any] = {}
        self._entries: dict[str, _CommitEntry] = {}
        if latest_file := files.find_last_matching(
            spark, f"{self.root}/_commits", "*.json"
        ):
            self.version = int(latest_file.removesuffix(".json"))
            commit = json.loads(files.read_text(spark, self._commit_path(self.version)))
            self.notes = commit["notes"]
            self._entries = {
                table: _CommitEntry(**entry)
                for table, entry in commit["tables"].items()
            }

    def __contains__(self, table: str) -> bool:
        return table in self._entries

    @property
    def tables(self) -> list[str]:
        """The names of the committed tables."""
        return list(self._entries)

    def folders(
        self, table: str, partitions: Collection[Partition] | None = None
    ) -> list[str]:
        """Return the data folders of the table or the given partitions, excluding upserts."""
        folders = self._current(table, partitions)
        return self._paths(table, self._entries[table], folders)

    def read(
        self, table: str, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the table or the given partitions with the committed schema, applying upserts."""
        folders = self._current(table, partitions)
        entry = self._entries[table]
        base_rows = self._load(table, entry, folders)
        if not entry.upserts:
            return base_rows
        upserted = self._fresh(table)
        if partitions is not None:
            predicates = (
                all_of(
                    F.col(name).eqNullSafe(value)
                    for name, value in zip(entry.partition_by, values)
                )
                for values in partitions
            )
            upserted = upserted.filter(
                F.array_contains(F.array(F.lit(False), *predicates), True)
            )
        return null_safe_join(
            base_rows, self._upserts(table), entry.key, "left_anti"
        ).union(upserted)

    def get(self, table: str) -> DataFrame | None:
        """Read the table, or return None if it has never been committed."""
        return self.read(table) if table in self else None

    def commit(
        self, writes: Mapping[str, Write], notes: Mapping[str, Any] | None = None
    ) -> None:
        """Write the tables concurrently, then commit them and the notes atomically."""
        version = self.version + 1
        release = f"release=v{version}-{uuid4().hex[:12]}"
        writers = (
            partial(self._write, table, write, release)
            for table, write in writes.items()
        )
        entries = self._entries | dict(
            zip(writes, run_concurrently(self.spark, writers), strict=True)
        )
        notes = self.notes | dict(notes or {})

        tables = {table: asdict(entry) for table, entry in entries.items()}
        content = json.dumps({"tables": tables, "notes": notes})
        files.create_text(self.spark, self._commit_path(version), content)
        self.version, self._entries, self.notes = version, entries, notes
        for table in writes:
            if entries[table].handed_over:
                self._hand_over(table, release)

    def draft_folder(self) -> str:
        """Return a unique path to stage several tables' files in one pass for `AppendStaged`."""
        return f"{self.root}/_drafts/{uuid4().hex}"

    def compact(
        self, min_folders: int, rewrite_share: float = REWRITE_FRACTION
    ) -> None:
        """Compact the tables to speed up reads without changing their contents.

        Appends and upserts are merged into well-sized files once they span `min_folders` folders.
        Upserts are merged into the base table once they reach `rewrite_share` of its row count, so
        the amortized cost is proportional to the number of changed rows.
        """
        writes: dict[str, Write] = {}
        max_rows = 0
        for table, entry in self._entries.items():
            layout = {
                name: getattr(entry, name)
                for name in ("partition_by", "file_format", "key")
            }
            upsert_count = self._upserts(table).count() if entry.upserts else 0
            if entry.upserts and upsert_count >= rewrite_share * entry.rows:
                stale_keys, affected_partitions = self._changes(table)
                folders = self._current(table, affected_partitions)
                max_rows = max(max_rows, self._load(table, entry, folders).count())
                clustered, to_shuffle, shuffle_count = self._staying(
                    table, folders, stale_keys
                )
                rows = to_shuffle.union(self._fresh(table))
                writes[table] = _Rewrite(
                    rows,
                    only=affected_partitions,
                    settled=clustered,
                    expected_rows=shuffle_count + upsert_count,
                    **layout,
                )
            elif len(entry.upserts) >= min_folders:
                writes[table] = _CompactUpserts(self._latest_upserts(table), **layout)
            elif len(entry.appended) >= min_folders:
                rows = self._load(table, entry, entry.appended)
                writes[table] = _Compact(
                    rows.hint("rebalance", *entry.partition_by), **layout
                )
        if writes:
            with sortable_scans(self.spark, max_rows):
                self.commit(writes)

    def superseded(self) -> list[str]:
        """List folders orphaned by old commits and failed runs. Call only if no job is writing."""
        staging_folders = files.list_matching(self.spark, self.root, "_drafts/*")
        orphaned = [f"{self.root}/{folder}" for folder in staging_folders]
        for table, entry in self._entries.items():
            base_path = self._home(table, entry)
            existing = self._written(table, entry, "release=*")
            existing += files.list_matching(self.spark, base_path, "_upserts/*")
            orphaned += [
                f"{base_path}/{folder}"
                for folder in set(existing) - {*entry.folders, *entry.upserts}
            ]
        return sorted(orphaned)

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}.json"

    def _home(self, table: str, entry: _CommitEntry) -> str:
        """Return the base path for the table's releases."""
        return (
            f"{self.root}/_releases/{table}"
            if entry.handed_over
            else f"{self.root}/{table}"
        )

    def _paths(
        self, table: str, entry: _CommitEntry, folders: Collection[str]
    ) -> list[str]:
        paths = [f"{self._home(table, entry)}/{folder}" for folder in folders]
        if entry.handed_over and not files.exists(self.spark, paths[0]):
            return [f"{self.root}/{table}"]
        return paths

    def _hand_over(self, table: str, release: str) -> None:
        """Move a release to `<root>/<table>`, keeping the previous one as a superseded folder."""
        staged_path = f"{self._home(table, self._entries[table])}/{release}"
        target_path = f"{self.root}/{table}"
        if files.exists(self.spark, target_path):
            files.rename(self.spark, target_path, f"{staged_path}-predecessor")
        files.rename(self.spark, staged_path, target_path)

    def _current(
        self, table: str, partitions: Collection[Partition] | None
    ) -> list[str]:
        if table not in self:
            raise LookupError(f"{self.root} has no table {table!r}, only {self.tables}")
        entry = self._entries[table]
        return entry.folders if partitions is None else entry.folders_of(partitions)

    def _written(
        self, table: str, entry: _CommitEntry, release_pattern: str
    ) -> list[str]:
        """List the table's folders in storage whose release matches `release_pattern`."""
        pattern = "/".join(
            [release_pattern, *(f"{name}=*" for name in entry.partition_by)]
        )
        return files.list_matching(self.spark, self._home(table, entry), pattern)

    def _load(self, table: str, entry: _CommitEntry, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(entry.schema)
        if not folders:
            null_cols = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        options = csv_files.read_options() if entry.file_format == "csv" else {}
        if entry.partition_by:
            options["basePath"] = self._home(table, entry)
        reader = (
            self.spark.read.format(entry.file_format).schema(schema).options(**options)
        )
        return reader.load(self._paths(table, entry, folders)).select(schema.names)

    def _upserts(self, table: str) -> DataFrame:
        entry = self._entries[table]
        schema = (
            StructType.fromJson(entry.schema)
            .add(REMOVED_COLUMN, "boolean")
            .add(_VERSION_COLUMN, "integer")
        )
        return self.spark.read.schema(schema).parquet(
            *self._paths(table, entry, entry.upserts)
        )

    def _latest_upserts(self, table: str) -> DataFrame:
        latest = F.max_by(F.struct("*"), _VERSION_COLUMN).alias("latest")
        by_key = self._upserts(table).groupBy(*self._entries[table].key)
        return by_key.agg(latest).select("latest.*").drop(_VERSION_COLUMN)

    def _fresh(self, table: str) -> DataFrame:
        """Return the latest upserted row for each key, excluding tombstones."""
        return (
            self._latest_upserts(table)
            .filter(~F.col(REMOVED_COLUMN))
            .drop(REMOVED_COLUMN)
        )

    def _changes(self, table: str) -> tuple[DataFrame, list[Partition] | None]:
        """Return the stored keys that upserts update or delete, and all affected partitions."""
        entry = self._entries[table]
        upserts = self._upserts(table)
        partition_and_key_cols = list(dict.fromkeys([*entry.partition_by, *entry.key]))

        def find_stale_keys(folders: list[str]) -> DataFrame:
            stored_keys = self._load(table, entry, folders).select(
                partition_and_key_cols
            )
            return checkpoint(
                null_safe_join(stored_keys, upserts, entry.key, "left_semi")
            )

        def collect_partitions(df: DataFrame) -> list[Partition]:
            return [
                tuple(row) for row in df.select(entry.partition_by).distinct().collect()
            ]

        if entry.partition_by and set(entry.partition_by) <= set(entry.key):
            affected_partitions = collect_partitions(upserts)
            return (
                find_stale_keys(entry.folders_of(affected_partitions)),
                affected_partitions,
            )
        stale_keys = find_stale_keys(entry.folders)
        incoming_keys = upserts.filter(~F.col(REMOVED_COLUMN)).select(
            partition_and_key_cols
        )
        return stale_keys, (
            collect_partitions(incoming_keys.union(stale_keys))
            if entry.partition_by
            else None
        )

    def _staying(
        self, table: str, folders: list[str], stale_keys: DataFrame
    ) -> tuple[DataFrame, DataFrame, int]:
        """Split the rows not in `stale_keys` into those already clustered and those to shuffle.

        Also returns an estimated count of the rows to shuffle. A Bloom filter restricts the
        anti-join to possible matches and rows from small files.
        """
        entry = self._entries[table]
        stored = self._load(table, entry, folders)
        key_hash = F.xxhash64(*entry.key)
        if not folders:
            return stored, stored, 0
        is_small_file = F.col("_metadata.file_size") < SMALL_FILE_BYTES
        small_file_rows = stored.filter(is_small_file)
        large_file_rows = stored.filter(~is_small_file)
        candidates, clustered = split_by_membership(
            large_file_rows, key_hash, build_bloom_filter(stale_keys, key_hash)
        )
        to_shuffle = null_safe_join(
            candidates.union(small_file_rows), stale_keys, entry.key, "left_anti"
        )
        return clustered, to_shuffle, small_file_rows.count()

    def _write(self, table: str, write: Write, release: str) -> _CommitEntry:
        """Write one table's rows to a new folder and return its updated commit entry."""
        entry, rows = self._kept(table, write), write.rows
        base_path = self._home(table, entry)
        if isinstance(write, Upsert):
            folder = f"_upserts/{release}"
            rows.withColumn(_VERSION_COLUMN, F.lit(self.version + 1)).write.parquet(
                f"{base_path}/{folder}"
            )
            return replace(entry, upserts=[*entry.upserts, folder])

        if not isinstance(write, AppendStaged):
            if entry.key and not isinstance(write, Append):
                sort_cols = [*entry.partition_by, *entry.key]
                rows = cluster_by_keys(rows, sort_cols, write.expected_rows)
                if isinstance(write, _Rewrite):
                    rows = write.settled.union(rows).sortWithinPartitions(*sort_cols)
            options = csv_files.write_options() if entry.file_format == "csv" else {}
            writer = rows.write.partitionBy(*entry.partition_by).options(**options)
            writer.save(f"{base_path}/{release}", entry.file_format)
        elif files.exists(self.spark, write.folder):
            files.rename(self.spark, write.folder, f"{base_path}/{release}")
        new_folders = self._written(table, entry, release)
        if write.check:
            write.check(self._load(table, entry, new_folders))
        if entry.key and isinstance(write, Replace):
            entry = replace(
                entry, rows=entry.rows + self._load(table, entry, new_folders).count()
            )
        appended = (
            entry.appended + new_folders
            if isinstance(write, Append)
            else entry.appended
        )
        return replace(entry, folders=entry.folders + new_folders, appended=appended)

    def _kept(self, table: str, write: Write) -> _CommitEntry:
        """Return the table's commit entry without the folders that `write` supersedes."""
        schema = write.rows.drop(REMOVED_COLUMN).schema.toNullable().jsonValue()
        empty_entry = _CommitEntry(
            schema, write.file_format, list(write.partition_by), list(write.key)
        )
        entry = self._entries.get(table, empty_entry)
        if isinstance(write, Replace) and write.only is None:
            is_export = write.file_format != "parquet" and not write.partition_by
            return replace(empty_entry, handed_over=is_export)
        if entry.without(entry.folders + entry.upserts) != empty_entry:
            raise ValueError(
                f"the new rows of {table} differ in schema, format or layout"
            )
        if isinstance(write, _Rewrite | _CompactUpserts):
            entry = entry.without(entry.upserts)
        if isinstance(write, Replace):
            replaced_folders = entry.folders_of(write.only)
            replaced_count = (
                self._load(table, entry, replaced_folders).count() if entry.key else 0
            )
            return replace(
                entry.without(replaced_folders), rows=entry.rows - replaced_count
            )
        return entry.without(entry.appended) if isinstance(write, _Compact) else entry
