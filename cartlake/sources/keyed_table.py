"""Merge-on-read upserts and deletes on plain Parquet.

Overwriting partitions in place would rewrite a full day of data for one late event, and could lose that day in a
crash. Instead, each commit writes only its changed rows to a new folder, and readers select the latest row per
key. Commits are atomic: a folder is visible only once its commit marker is written. Recent commits are compacted
periodically to limit the number of folders. A table supports one writer at a time; a commit fails if it detects
a concurrent commit from another writer.
"""

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from cartlake import files
from cartlake.operators.ranking import get_latest_per_key
from cartlake.scratch import materialize
from cartlake.sources.batch_folders import empty_dataframe


class _CommitFolder(NamedTuple):
    """A folder with the net changes of commits ``first`` to ``last``; ``batch`` is the last commit's source batch."""

    first: int
    last: int
    batch: str

    @property
    def name(self) -> str:
        return f"commits={self.first:09d}-{self.last:09d}-{self.batch}"


_FOLDER_NAME_PATTERN = re.compile(r"commits=(\d+)-(\d+)-(.*)")
_COMMITTED = "_COMMITTED"


@dataclass
class KeyedTable:
    """A table with one row per combination of ``keys``, compared with null-safe equality.

    The row version with the greatest ``newest_by`` value is current, with ties broken by the latest commit.
    ``counters`` are instead summed over all versions, so they can be incremented without reading the table.
    ``partition_by`` defines derived columns for partition pruning, and ``sort_by`` sorts rows within partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    counters: Sequence[str] = ()
    partition_by: Mapping[str, Column] = field(default_factory=dict)
    sort_by: Sequence[str] = ()
    merge_every: int = 16
    _written_here: set[_CommitFolder] = field(
        default_factory=set, init=False, repr=False
    )

    def exists(self) -> bool:
        return bool(self._folders())

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the current rows.

        ``predicate`` is pushed down to the file scan and may reference partition columns. If it matches a row version,
        it must also match all newer versions, which is true of any predicate on the key.
        """
        folders = _get_active_folders(self._folders())
        return self._current(self._scan(folders, predicate), folders)

    def fetch(self, lookup_df: DataFrame, predicate: Column | None = None) -> DataFrame:
        """Return current rows matching ``lookup_df``, materialized for reuse. The lookup columns must be immutable."""
        folders = _get_active_folders(self._folders())
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        # Materialize first so Spark can broadcast a small batch, or apply skew join handling to a large one.
        lookup_df = materialize(lookup_df.distinct())
        versions = self._scan(folders, predicate).join(
            lookup_df, lookup_df.columns, "left_semi"
        )
        return materialize(self._current(versions, folders))

    def versions(self) -> DataFrame:
        """Return all stored row versions with their ``commit`` number and ``deleted`` flag."""
        return self._scan(_get_active_folders(self._folders()))

    def upsert(self, df: DataFrame, batch_name: str = "") -> None:
        """Upsert ``df``, which must have one row per key. Rows with the optional ``deleted`` flag set are tombstones.

        Each ``batch_name`` is committed only once, so a stream can safely replay an interrupted batch.
        """
        if not self._has_batch(batch_name):
            self._merge_recent()
            self._commit(df, batch_name, replacing=False)

    def update(
        self, before_df: DataFrame, after_df: DataFrame, batch_name: str = ""
    ) -> None:
        """Diff the stored rows in ``before_df`` against ``after_df`` and commit only the changes."""
        columns = self._columns()

        def to_key_value(df: DataFrame, alias: str) -> DataFrame:
            return df.select(
                struct(*self.keys).alias("key"), struct(*columns).alias(alias)
            )

        changes_df = to_key_value(after_df, "after").join(
            to_key_value(before_df, "before"), "key", "full"
        )
        changes_df = changes_df.filter(~col("after").eqNullSafe(col("before")))
        row = coalesce("after", "before")
        is_deleted = col("after").isNull().alias("deleted")
        self.upsert(
            changes_df.select(*(row[name].alias(name) for name in columns), is_deleted),
            batch_name,
        )

    def replace(self, df: DataFrame, batch_name: str = "") -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        if not self._has_batch(batch_name):
            self._remove_own_superseded()
            self._commit(df, batch_name, replacing=True)

    def compact(self) -> None:
        """Compact all commits into one folder."""
        self._merge(_get_active_folders(self._folders()))

    def superseded(self) -> list[str]:
        """List folders that are no longer read. A writer deletes only its own, so those from earlier runs remain."""
        folders = self._folders()
        return [
            self._path_of(folder)
            for folder in sorted(set(folders) - set(_get_active_folders(folders)))
        ]

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def _path_of(self, folder: _CommitFolder) -> str:
        return f"{self.path}/{folder.name}"

    def _folders(self) -> list[_CommitFolder]:
        matches = map(
            _FOLDER_NAME_PATTERN.fullmatch,
            files.list_marked_subfolders(self.spark, self.path, _COMMITTED),
        )
        return [
            _CommitFolder(int(match[1]), int(match[2]), match[3])
            for match in matches
            if match
        ]

    def _has_batch(self, batch_name: str) -> bool:
        return any(folder.batch == batch_name for folder in self._folders())

    def _next_commit(self) -> int:
        return max((folder.last + 1 for folder in self._folders()), default=0)

    def _scan(
        self, folders: Sequence[_CommitFolder], predicate: Column | None = None
    ) -> DataFrame:
        empty_df = empty_dataframe(
            self.spark, f"{self.schema}, commit bigint, deleted boolean"
        ).withColumns({**self.partition_by})
        if not folders:
            return empty_df
        reader = self.spark.read.schema(empty_df.schema).option("basePath", self.path)
        versions = reader.parquet(*map(self._path_of, folders))
        return versions if predicate is None else versions.filter(predicate)

    def _newest(self, versions: DataFrame) -> DataFrame:
        # A key has at most one row per folder, so map-side aggregation would not reduce the shuffle.
        versions = versions.select(*self._columns(), "commit", "deleted").repartition(
            *self.keys
        )
        return get_latest_per_key(
            versions, self.keys, [*self.newest_by, "commit"], self.counters
        )

    def _current(
        self, versions: DataFrame, folders: Sequence[_CommitFolder]
    ) -> DataFrame:
        """Return the latest row per key, dropping tombstones. A single folder has unique keys, so needs no shuffle."""
        latest_df = self._newest(versions) if len(folders) > 1 else versions
        return latest_df.filter(~col("deleted")).select(*self._columns())

    def _write(self, df: DataFrame, folder: _CommitFolder) -> None:
        typed_columns = [
            col(column.name).cast(column.dataType)
            for column in StructType.fromDDL(self.schema)
        ]
        is_deleted = col("deleted") if "deleted" in df.columns else lit(False)
        df = df.select(
            *typed_columns,
            lit(folder.last).cast("bigint").alias("commit"),
            is_deleted.alias("deleted"),
        )
        df = df.withColumns({**self.partition_by})
        if self.partition_by and (self.sort_by or folder.first < folder.last):
            df = repartition_for_write(df, list(self.partition_by), self.sort_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*self.partition_by).parquet(self._path_of(folder))
        self._written_here.add(folder)

    def _commit(self, df: DataFrame, batch_name: str, replacing: bool) -> None:
        commit_number = self._next_commit()
        folder = _CommitFolder(
            0 if replacing else commit_number,
            commit_number,
            batch_name or uuid.uuid4().hex,
        )
        self._write(df, folder)
        if self._next_commit() != commit_number:
            raise RuntimeError(
                f"Another job has written to {self.path} meanwhile; this commit was not applied."
            )
        files.create_marker(self.spark, self._path_of(folder), _COMMITTED)

    def _merge_recent(self) -> None:
        """Compact the latest folders while enough span equally many commits, so a row is rewritten O(log n) times."""
        while True:
            recent_folders = _get_active_folders(self._folders())[-self.merge_every :]
            if (
                len(recent_folders) < max(self.merge_every, 2)
                or len({folder.last - folder.first for folder in recent_folders}) > 1
            ):
                return
            self._merge(recent_folders)

    def _merge(self, folders: Sequence[_CommitFolder]) -> None:
        if len(folders) < 2:
            return
        merged_df = self._newest(self._scan(folders))
        if folders[0].first == 0:
            merged_df = merged_df.filter(~col("deleted"))
        if folders[-1].first == folders[-1].last:
            self._remove_own_superseded()
        merged_folder = folders[-1]._replace(first=folders[0].first)
        self._write(merged_df, merged_folder)
        files.create_marker(self.spark, self._path_of(merged_folder), _COMMITTED)

    def _remove_own_superseded(self) -> None:
        """Delete this writer's superseded folders. Deferred until more are superseded, so readers have time to finish."""
        for folder in self._written_here - set(_get_active_folders(self._folders())):
            fs, hadoop_path = files.resolve_hadoop_path(
                self.spark, self._path_of(folder)
            )
            fs.delete(hadoop_path, True)
            self._written_here.remove(folder)


def repartition_for_write(
    df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str]
) -> DataFrame:
    """Rebalance and sort by the partition columns, so that tasks do not each write a file to every partition."""
    return df.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *sort_by
    )


def get_keyed_tables(owner: object) -> list[KeyedTable]:
    """Return the `KeyedTable` attributes of a store or live view."""
    return [
        attribute
        for attribute in vars(owner).values()
        if isinstance(attribute, KeyedTable)
    ]


def _get_active_folders(folders: Sequence[_CommitFolder]) -> list[_CommitFolder]:
    """Return the folders whose commit range is not contained in another folder's, oldest first."""
    active_folders: list[_CommitFolder] = []
    for folder in sorted(folders, key=lambda folder: (folder.first, -folder.last)):
        if not active_folders or folder.last > active_folders[-1].last:
            active_folders.append(folder)
    return active_folders
