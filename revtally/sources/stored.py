"""Output tables stored as plain file directories, readable by any tool and updated via commits.

Spark's overwrite mode clears its target before writing, so a job that fails midway loses the
table. Instead, data is first written to a hidden staging directory. A commit file then records the
added and removed files, and only after that are they moved. The next reader or writer to open the
table completes any moves left pending by an interrupted job::

    ledger/event_month=2024-01-01/part-....parquet
    ledger/_commits/00000002.json
    ledger/_staged/...       uncommitted writes
    ledger/_superseded/...   replaced files from earlier runs

A run deletes only files that it wrote itself. Files replaced from earlier runs are archived where
readers ignore them; ``unused_folders`` lists those locations. Concurrent writers are not supported.
"""

import json
import logging
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Mapping
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field
from math import ceil
from posixpath import dirname
from threading import Lock
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from revtally.session import unless_set
from revtally.sources.files import Folder, TemporaryFolder

_log = logging.getLogger(__name__)

_COMMITS = "_commits"
_STAGED = "_staged"
_SUPERSEDED = "_superseded"
_DATA_PREFIX = "part-"

# Compaction thresholds: the small-file cutoff, and the target file size for unpartitioned tables.
_SMALL_FILE_BYTES = 8 * 2**20
_COMBINED_FILE_BYTES = 16 * 2**20

# Concurrent writers let a task keep one file open per partition, avoiding a sort and spill. The
# setting must not change during a write, so partitioned writes are serialized with a lock.
_PARTITIONED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "40"}
_partitioned_write_lock = Lock()

# Paths of the active data files written by this run.
_own_files: set[str] = set()


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the read and write options needed to round-trip its files."""

    name: str
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)


PARQUET = FileFormat("parquet", {"compression": "zstd"})


@dataclass(frozen=True)
class Commit:
    """A commit log entry listing the files added from ``staged_in`` and the files removed.

    ``progress`` is the writer's input offset, such as a streaming batch id. It is committed
    together with the data, so a restarted writer can skip input that is already in the table.
    """

    number: int
    schema: dict
    partition_by: str | None
    progress: int | None
    staged_in: str
    added: list[str]
    removed: list[str]


class StoredTable:
    """A file-based table at ``path``, optionally partitioned by a non-null date or integer."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.partition_by = partition_by
        self._format = file_format
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def latest(self) -> Commit | None:
        """Return the latest commit after completing its file moves, or None if there is none."""

        def is_commit_missing(number: int) -> bool:
            return not self._folder.holds(_commit_file_name(number))

        # Commit numbers are contiguous from 1, so exponential search avoids listing the whole log.
        upper_bound = 1
        while not is_commit_missing(upper_bound):
            upper_bound *= 2
        number = bisect_left(range(1, upper_bound), True, key=is_commit_missing)
        if not number:
            return None
        commit = Commit(**json.loads(self._folder.read_text(_commit_file_name(number))))
        self._move_files(commit)
        return commit

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._folder.holds(_commit_file_name(1))

    def has_reached(self, progress: int) -> bool:
        """Return whether the writer's input is already committed up to offset ``progress``."""
        commit = self.latest()
        return (
            commit is not None
            and commit.progress is not None
            and commit.progress >= progress
        )

    def files(self, partitions: Collection[object] | None = None) -> list[str]:
        """List active data files relative to the table root, optionally filtered by partition."""
        self.latest()
        return self._data_files(self._folder, partitions)

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read all or selected partitions. The result is valid until its files are replaced."""
        commit = self._current()
        if partitions is None:
            return self._scan(commit, [""])
        return self._scan(commit, self._partition_folders(self._folder, partitions))

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read a subset of ``files()``."""
        return self._scan(self._current(), files)

    def read_added(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        return self.read_files(self._current().added)

    def replace(self, df: DataFrame, progress: int | None = None) -> Self:
        """Overwrite the table with ``df``."""
        return self._publish(df, None, progress)

    def append(self, df: DataFrame, progress: int | None = None) -> Self:
        """Append ``df`` to the table, creating the table if needed."""
        return self._publish(df, [], progress)

    def replace_files(
        self,
        df: DataFrame,
        files: list[str],
        progress: int | None = None,
        kept: DataFrame | None = None,
    ) -> Self:
        """Replace a subset of ``files()`` with ``df``, leaving the other files unchanged.

        ``kept`` holds the rows to retain, scanned from the replaced files. They are already
        clustered by partition, so they are written back without a shuffle.
        """
        return self._publish(df, files, progress, kept)

    def advance(self, progress: int) -> None:
        """Commit the writer's offset without changing any data."""
        last = self._current()
        self._commit(
            Commit(
                last.number + 1, last.schema, last.partition_by, progress, "", [], []
            )
        )

    def compact(self) -> Self:
        """Compact small files, preserving the committed offset.

        Large files are not rewritten. Only small files that share a partition are shuffled.
        """
        progress = self._current().progress
        file_sizes = {name: self._folder.size(name) for name in self.files()}
        small_files = [
            name for name, size in file_sizes.items() if size < _SMALL_FILE_BYTES
        ]
        if not small_files:
            return self
        if not self.partition_by:
            num_files = max(
                ceil(
                    sum(file_sizes[name] for name in small_files) / _COMBINED_FILE_BYTES
                ),
                1,
            )
            return self.replace_files(
                self.read_files(small_files).coalesce(num_files), small_files, progress
            )
        files_per_partition = Counter(map(dirname, small_files))
        files_to_merge = [
            name for name in small_files if files_per_partition[dirname(name)] > 1
        ]
        retained_df = self.read_files(
            [name for name in small_files if files_per_partition[dirname(name)] == 1]
        )
        return self.replace_files(
            self.read_files(files_to_merge), small_files, progress, kept=retained_df
        )

    def unused_folders(self) -> list[str]:
        """List directories of superseded or orphaned files. Call only while no job is writing."""
        self.latest()
        non_empty_dirs = [
            name for name in (_STAGED, _SUPERSEDED) if self._folder.names(name)
        ]
        return [f"{self.path}/{name}" for name in non_empty_dirs]

    def _current(self) -> Commit:
        commit = self.latest()
        if commit is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        return commit

    def _partition_folders(
        self, folder: Folder, wanted: Collection[object] | None
    ) -> list[str]:
        names = [
            name for name in folder.names() if name.startswith(f"{self.partition_by}=")
        ]
        if wanted is None:
            return names
        return sorted(
            {f"{self.partition_by}={value}" for value in wanted}.intersection(names)
        )

    def _data_files(
        self, folder: Folder, partitions: Collection[object] | None
    ) -> list[str]:
        parents = [
            "",
            *(f"{name}/" for name in self._partition_folders(folder, partitions)),
        ]
        entries = (
            (parent, name) for parent in parents for name in folder.names(parent)
        )
        return [
            parent + name for parent, name in entries if name.startswith(_DATA_PREFIX)
        ]

    def _scan(self, commit: Commit, names: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        options = {"basePath": self.path, "pathGlobFilter": f"{_DATA_PREFIX}*"}
        return (
            self.spark.read.format(self._format.name)
            .options(**options, **self._format.read_options)
            .schema(schema)
            .load([f"{self.path}/{name}" for name in names])
            .select(*schema.names)
        )

    def _publish(
        self,
        df: DataFrame,
        removed: list[str] | None,
        progress: int | None,
        kept: DataFrame | None = None,
    ) -> Self:
        """Stage and commit ``df``, replacing the ``removed`` files, or all files if None."""
        previous = self.latest()
        self._check_fits(previous, df, is_whole=removed is None)
        with ExitStack() as failure_cleanup:
            staging_dir = failure_cleanup.enter_context(
                TemporaryFolder(self.spark, f"{self.path}/{_STAGED}")
            )
            commit = Commit(
                number=previous.number + 1 if previous else 1,
                schema=df.schema.jsonValue(),
                partition_by=self.partition_by,
                progress=progress,
                staged_in=staging_dir.path.removeprefix(f"{self.path}/"),
                removed=self.files() if removed is None else removed,
                added=self._write(df, kept, staging_dir),
            )
            # Defer cleanup: from here on, a commit may reference the staged files even on failure.
            post_commit_cleanup = failure_cleanup.pop_all()
        self._commit(commit)
        post_commit_cleanup.close()
        return self

    def _commit(self, commit: Commit) -> None:
        temp_file = f"{_COMMITS}/_draft-{uuid4().hex}"
        self._folder.write_text(temp_file, json.dumps(asdict(commit)))
        self._folder.rename(temp_file, _commit_file_name(commit.number))
        _own_files.update(f"{self.path}/{name}" for name in commit.added)
        self._move_files(commit)
        _log.info("stored version %d of %s", commit.number, self.path)

    def _check_fits(
        self, previous: Commit | None, df: DataFrame, is_whole: bool
    ) -> None:
        if previous is None:
            if self.files():
                raise FileExistsError(
                    f"{self.path} holds data that was not stored as a table"
                )
        elif previous.partition_by != self.partition_by:
            raise ValueError(
                f"the table at {self.path} is divided by {previous.partition_by}"
            )
        elif not is_whole and _schema_signature(df.schema) != _schema_signature(
            StructType.fromJson(previous.schema)
        ):
            raise ValueError(
                f"the rows don't have the columns of the table at {self.path}"
            )

    def _write(
        self, df: DataFrame, kept: DataFrame | None, staging_dir: Folder
    ) -> list[str]:
        if self.partition_by:
            # Rebalancing produces few files per partition while still splitting skewed partitions.
            df = df.hint("rebalance", self.partition_by)
        if kept is not None:
            df = df.unionByName(kept)
        with ExitStack() as stack:
            writer = df.write
            if self.partition_by:
                stack.enter_context(_partitioned_write_lock)
                stack.enter_context(
                    unless_set(df.sparkSession, _PARTITIONED_WRITE_SETTINGS)
                )
                writer = writer.partitionBy(self.partition_by)
            writer.save(
                staging_dir.path, self._format.name, **self._format.write_options
            )
        return self._data_files(staging_dir, None)

    def _move_files(self, commit: Commit) -> None:
        """Apply a commit's file changes. File names are unique, so every step is idempotent."""
        done_marker = f"{_commit_file_name(commit.number)}.done"
        if self._folder.holds(done_marker):
            return
        for name in commit.removed:
            if (path := f"{self.path}/{name}") in _own_files:
                self._folder.delete_file(name)
                _own_files.discard(path)
            elif self._folder.holds(name):
                self._folder.move(name, f"{_SUPERSEDED}/{name}.superseded")
        for name in commit.added:
            self._folder.move(f"{commit.staged_in}/{name}", name)
        self._folder.touch(done_marker)


def _commit_file_name(number: int) -> str:
    return f"{_COMMITS}/{number:08d}.json"


def _schema_signature(schema: StructType) -> list[tuple[str, str]]:
    return [(column.name, column.dataType.simpleString()) for column in schema]
