"""Parquet tables with exactly-once append, overwrite and upsert.

Plain Parquet has no MERGE, and overwriting in place deletes the old data before the new data
is durable. Each write therefore goes to its own partition directory, `commit=<number>`, which
is published by a single rename once complete. A metadata file in the latest directory lists
the table's active commits. Failed writes are never visible, replayed micro-batches are skipped,
and the cost of an upsert scales with its changes rather than the table size. Plain Parquet
files in the table's root directory are treated as commit 0.

A table supports one writer at a time. Like streaming checkpoints, it requires a file system
with atomic renames.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    regexp_extract,
)
from pyspark.sql.types import LongType, StructType

from nearpast.functions.arrival import INGEST_TIME
from nearpast.functions.fields import quoted
from nearpast.functions.times import instant
from nearpast.plans.lineage import persisted
from nearpast.plans.lookups import lookup_join
from nearpast.session import PARQUET_SETTINGS, default_settings
from nearpast.sources.files import HadoopDirectory

COMMIT = "commit"
DELETED = "_deleted"
SEQUENCE = "sequence"
_COMMIT_METADATA_FILE = "_commit.json"
_DATA_FILE_GLOB = "[!_.]*.parquet"
_SOURCE_FILE = "file_of_origin"
_IS_MERGED = "_is_merged"


class MicroBatchId(NamedTuple):
    """Identifies a micro-batch of a streaming query; stable across retries."""

    query: str
    number: int


@dataclass
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    key: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    commits: list[int] = field(default_factory=list)
    merges: list[int] = field(default_factory=list)
    # [commit, cutoff] pairs: rows in earlier commits ingested before the cutoff have expired.
    expiries: list[list[int]] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Table:
    """An appendable table, such as a topic.

    Args:
        partition_by: columns to partition each commit by.

    Attributes:
        key: key columns; empty unless the table is written as a `KeyedTable`.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._removable: set[int] = set()
        self._version = _TableVersion(partition_by=list(partition_by))
        if commit_dirs := self._folder.names(f"{COMMIT}=*"):
            self._version = _TableVersion(
                **json.loads(
                    self._folder.read_text(f"{commit_dirs[-1]}/{_COMMIT_METADATA_FILE}")
                )
            )
        elif self._folder.names(_DATA_FILE_GLOB):
            self._version.commits = [0]
        self.key = self._version.key

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self._folder.path

    @property
    def version(self) -> int:
        """The latest commit number, or 0 before the first commit."""
        return self._version.number

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self.version > 0

    @property
    def notes(self) -> Mapping:
        """Small custom metadata values that the writer stored with the data."""
        return self._version.notes

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self.log().drop(COMMIT)

    def log(self) -> DataFrame:
        """Return the rows as written, each with its `commit` number."""
        return self._scan(self._version.commits)

    def last_written(self) -> DataFrame:
        """Return the rows of the latest commit."""
        return self._scan([self.version]).drop(COMMIT)

    def stream(self, **options: object) -> DataFrame:
        """Return a stream of the current rows and all future appends."""
        df = self._stream(self._schema(), options).where(self._is_unexpired())
        return df.where(~col(COMMIT).isin(self._superseded())).drop(COMMIT)

    def has(self, batch_id: MicroBatchId | None) -> bool:
        """Return whether a micro-batch has already been committed."""
        return (
            batch_id is not None
            and self._version.batches.get(batch_id.query, -1) >= batch_id.number
        )

    def append(
        self,
        df: DataFrame,
        batch_id: MicroBatchId | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Append rows, unless `batch_id` has already been committed."""
        if not self.has(batch_id):
            self._commit(
                df,
                self._version.commits,
                batch_id,
                notes={**self.notes, **(notes or {})},
            )

    def replace(self, df: DataFrame, batch_id: MicroBatchId | None = None) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        if not self.has(batch_id):
            self._commit(df, [], batch_id)

    def expire(self, before: int) -> None:
        """Delete rows ingested before a cutoff, given in epoch microseconds.

        Files written by this instance are rewritten immediately and keep their names, because
        streams track files by name. Expired rows in other files are filtered out on read, and
        `leftovers` lists those files once they have no current rows.
        """
        is_expired = col(INGEST_TIME) < instant(before)
        affected_commits = (
            self.log().where(is_expired).agg(collect_set(COMMIT)).first()[0]
        )
        if not affected_commits:
            return
        to_rewrite = (
            []
            if self._version.partition_by
            else sorted(self._removable.intersection(affected_commits))
        )
        retained_df = self._scan(to_rewrite or affected_commits, with_file=True).where(
            ~is_expired if to_rewrite else "false"
        )
        expiries = [expiry for expiry in self._version.expiries if expiry[1] > before]
        expiries.append([self.version + 1, before])
        base_commits = [
            commit for commit in self._version.commits if commit not in to_rewrite
        ]
        self._commit(
            retained_df.drop(COMMIT).repartition(_SOURCE_FILE),
            base_commits,
            expiries=expiries,
        )
        self.vacuum()

    def leftovers(self) -> list[str]:
        """List the data files with no current rows, for the table's owner to delete."""
        df = self._scan(self._version.commits, with_file=True)
        active_files = {
            name for (name,) in df.select(_SOURCE_FILE).distinct().toLocalIterator()
        }
        reader = self.spark.read.schema(self._schema()).option(
            "recursiveFileLookup", True
        )
        all_paths = reader.parquet(self.path).inputFiles()
        return sorted(
            path for path in all_paths if path.rpartition("/")[2] not in active_files
        )

    def vacuum(self) -> None:
        """Delete superseded commits, but only those written by this instance."""
        for commit in self._removable.intersection(self._superseded()):
            self._folder.remove(_commit_dir_name(commit))
            self._removable.remove(commit)

    def _superseded(self) -> list[int]:
        return sorted(set(range(self.version)) - set(self._version.commits))

    def _schema(self) -> StructType:
        if self.exists:
            return StructType.fromJson(self._version.schema)
        if not self._version.commits:
            raise FileNotFoundError(
                f"{self.path} is no folder of commits or of Parquet files"
            )
        return self.spark.read.parquet(self._folder.child(_DATA_FILE_GLOB)).schema

    def _scan(self, commits: Sequence[int], with_file: bool = False) -> DataFrame:
        schema = self._schema().add(COMMIT, LongType())
        columns = [
            *map(quoted, schema.names),
            *[f"_metadata.file_name AS {_SOURCE_FILE}"] * with_file,
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        commit_paths = (
            self._folder.child(_commit_dir_name(commit)) for commit in commits if commit
        )
        df = reader.parquet(*commit_paths).selectExpr(*columns)
        if 0 in commits and self._folder.names(_DATA_FILE_GLOB):
            root_files_df = reader.parquet(
                self._folder.child(_DATA_FILE_GLOB)
            ).selectExpr(*columns)
            df = df.union(root_files_df.withColumn(COMMIT, lit(0)))
        return df.where(self._is_unexpired())

    def _stream(self, schema: StructType, options: Mapping) -> DataFrame:
        if self._version.partition_by:
            raise ValueError(f"{self.path} has partitions; use read()")
        reader = self.spark.readStream.schema(schema).options(**options)
        df = reader.options(recursiveFileLookup=True, fileNameOnly=True).parquet(
            self.path
        )
        commit = regexp_extract("_metadata.file_path", rf"/{COMMIT}=(\d+)/[^/]+$", 1)
        return df.withColumn(COMMIT, coalesce(commit.try_cast("long"), lit(0)))

    def _is_unexpired(self) -> Column:
        condition = lit(True)
        for commit, cutoff in self._version.expiries:
            condition &= (col(COMMIT) >= commit) | (col(INGEST_TIME) >= instant(cutoff))
        return condition

    def _holds_other_data(self) -> bool:
        table_entries = self._folder.names(f"{{{_DATA_FILE_GLOB},{COMMIT}=*}}")
        return self._folder.is_file() or self._folder.names("[!_.]*") != table_entries

    def _commit(
        self,
        df: DataFrame,
        base_commits: Sequence[int],
        batch_id: MicroBatchId | None = None,
        **metadata_updates,
    ) -> None:
        old_version = self._version
        if COMMIT in df.columns:
            raise ValueError(f"the column name {COMMIT!r} is reserved")
        if not self.exists and self._holds_other_data():
            raise ValueError(
                f"{self.path} holds data that a write would hide; write to a copy"
            )
        schema = df.drop(_SOURCE_FILE).schema
        new_version = replace(
            old_version,
            number=old_version.number + 1,
            schema=(
                _evolve_schema(self._schema(), schema) if base_commits else schema
            ).jsonValue(),
            key=self.key,
            commits=[*base_commits, old_version.number + 1],
            batches={**old_version.batches, **dict([batch_id] if batch_id else [])},
            **metadata_updates,
        )
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        file_cols = [_SOURCE_FILE] * (_SOURCE_FILE in df.columns)
        with default_settings(df.sparkSession, PARQUET_SETTINGS):
            df.write.partitionBy(*new_version.partition_by, *file_cols).parquet(
                self._folder.child(staging_dir)
            )
        for subdir in (
            self._folder.names(f"{staging_dir}/{_SOURCE_FILE}=*") if file_cols else ()
        ):
            (file,) = self._folder.names(f"{staging_dir}/{subdir}/{_DATA_FILE_GLOB}")
            self._folder.publish(
                f"{staging_dir}/{subdir}/{file}",
                f"{staging_dir}/{subdir.partition('=')[2]}",
            )
            self._folder.remove(f"{staging_dir}/{subdir}")
        self._folder.write_text(
            f"{staging_dir}/{_COMMIT_METADATA_FILE}", json.dumps(asdict(new_version))
        )
        self._folder.publish(staging_dir, _commit_dir_name(new_version.number))
        self._removable.add(new_version.number)
        self._version = new_version


class KeyedTable(Table):
    """A merge-on-read table in which new rows replace all earlier rows with the same key.

    With one row per key, a write is an upsert; with several, it overwrites that key's group.
    Null is a valid key. Commits are compacted once their count exceeds `max_commits`, which
    keeps reads cheap. The original commits are retained as the table's changelog.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        *,
        max_commits: int = 24,
    ) -> None:
        super().__init__(spark, path)
        self.key = list(key)
        self._max_commits = max_commits

    def read(self, among: Column | None = None) -> DataFrame:
        """Return the table's current rows, optionally filtered by the predicate `among`.

        The predicate is applied before older versions are dropped, so the scan can skip
        files. Once it is true for a key, it must therefore be true for all later versions.
        """
        return self._merged(self._version.commits, among)

    def stream(self, **options: object) -> DataFrame:
        """Stream the full changelog: each change once, with its `sequence` and `_deleted` flag.

        Changes may arrive out of order. For each key, the highest sequence number is current.
        """
        flag_schema = StructType.fromDDL(f"{DELETED} boolean, {_IS_MERGED} boolean")
        df = self._stream(_evolve_schema(self._schema(), flag_schema), options).where(
            isnull(_IS_MERGED)
        )
        changelog_cols = {SEQUENCE: col(COMMIT), DELETED: col(DELETED).eqNullSafe(True)}
        return df.withColumns(changelog_cols).drop(COMMIT, _IS_MERGED)

    def append(
        self,
        df: DataFrame,
        batch_id: MicroBatchId | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Upsert rows by key, unless `batch_id` has already been committed."""
        if not self.has(batch_id):
            super().append(df, batch_id, notes)
            self._limit_commits()

    def upsert(
        self,
        df: DataFrame,
        batch_id: MicroBatchId | None = None,
        deleted: Column | None = None,
    ) -> None:
        """Upsert rows by key; a row matching `deleted` deletes its key instead."""
        self.append(
            df if deleted is None else df.withColumn(DELETED, deleted), batch_id
        )

    def replace(self, df: DataFrame, batch_id: MicroBatchId | None = None) -> None:
        """Overwrite the table with `df`, adding changelog tombstones for the removed keys."""
        if not self.exists:
            super().replace(df, batch_id)
            return
        existing_df = self.read()
        common_cols = [
            name
            for name, _ in set(existing_df.dtypes) & set(df.dtypes)
            if name[0] != "_"
        ]
        with persisted(df):
            deleted_df = lookup_join(
                existing_df, df.select(*self.key), self.key, "left_anti"
            )
            deleted_df = deleted_df.select(
                *map(quoted, {*self.key, *common_cols}), lit(True).alias(DELETED)
            )
            super().replace(
                df.unionByName(deleted_df, allowMissingColumns=True), batch_id
            )

    def delete(self, condition: Column) -> None:
        """Delete every key that has a row matching `condition`."""
        self.upsert(self.read().where(condition), deleted=lit(True))

    def expire(self, before: int) -> None:
        """Delete every key that has a row ingested before the cutoff."""
        self.delete(col(INGEST_TIME) < instant(before))

    def leftovers(self) -> list[str]:
        """List the directories of superseded compactions, for the table's owner to delete."""
        commit_dirs = map(_commit_dir_name, self._superseded())
        return [
            self._folder.child(name)
            for name in commit_dirs
            if self._folder.exists(name)
        ]

    def _superseded(self) -> list[int]:
        return [
            commit
            for commit in self._version.merges
            if commit not in self._version.commits
        ]

    def _scan(self, commits: Sequence[int], with_file: bool = False) -> DataFrame:
        return super()._scan(commits, with_file).drop(_IS_MERGED)

    def _merged(self, commits: Sequence[int], among: Column | None = None) -> DataFrame:
        among = lit(True) if among is None else among
        df = self._scan(commits).where(among)
        if len(commits) > 1:
            # The oldest commit is usually the largest and supersedes nothing, so don't aggregate it.
            updates_df = self._scan(commits[1:]).where(among)
            latest_commits_df = updates_df.groupBy(*self.key).agg(
                F.max(COMMIT).alias("_newest")
            )
            is_superseded = col(COMMIT) < col("_newest")
            df = lookup_join(
                df, latest_commits_df, self.key, "left_anti", also=is_superseded
            )
        if commits == self._version.commits and DELETED in df.columns:
            df = df.where(~coalesce(DELETED, lit(False))).drop(DELETED)
        return df.drop(COMMIT)

    def _limit_commits(self) -> None:
        """Compact recent commits, skipping older ones larger than all later commits combined."""
        commits = self._version.commits
        if len(commits) > self._max_commits:
            self.vacuum()
            sizes = [
                self._folder.size(_commit_dir_name(n) if n else ".") for n in commits
            ]
            candidate_starts = (
                i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])
            )
            start = next(candidate_starts, len(sizes) - 2)
            compacted_df = self._merged(commits[start:]).withColumn(
                _IS_MERGED, lit(True)
            )
            self._commit(
                compacted_df,
                commits[:start],
                merges=[*self._version.merges, self.version + 1],
            )


def _commit_dir_name(number: int) -> str:
    return f"{COMMIT}={number:09d}"


def _evolve_schema(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema, raising if a column's type changes."""
    for name in set(incoming.names) & set(existing.names):
        old_type, new_type = (
            schema[name].dataType.simpleString() for schema in (existing, incoming)
        )
        if old_type != new_type:
            raise ValueError(f"{name!r} is stored as {old_type}, not as {new_type}")
    return StructType(
        [
            *existing,
            *(column for column in incoming if column.name not in existing.names),
        ]
    )
