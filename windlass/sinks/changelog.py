"""A keyed merge-on-read table on plain Parquet that upserts by appending changed rows."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from windlass.operators.versions import get_latest_rows
from windlass.storage import Folder, read_folders, store

VERSION = "version"

_COMMIT_MARKERS_DIR = "_commits"
# Withdrawn commits' markers move to this directory. Legacy logs add a marker with this suffix.
_WITHDRAWN, _RETIRED = "_withdrawn", ".retired"
# A note is a single-row commit stored in its marker file. A journal is a commit of compacted notes.
_NOTE, _JOURNAL = ".note", "-journal"
_JOURNALS_PER_MERGE = 16


class ChangeLog:
    """An append-only log of commits, deduplicated on read to the latest row per key.

    Each commit is a directory of full rows, at most one per key. Upserts are therefore idempotent,
    and their cost depends on the number of changed rows rather than on the table size. A commit is
    visible only once its marker file exists, so readers never see a partial or failed write.

    The latest row is the greatest by ``newest_by``, with ties going to the most recent commit. If
    ``sorted_by`` is given, commits are sorted by those columns so that a filter on the first one
    can skip files and pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema.toNullable()
        self.keys = tuple(keys)
        self._versioned = StructType([*self.schema, StructField(VERSION, LongType())])
        self._newest_by = (*newest_by, VERSION)
        self._sorted_by = tuple(sorted_by)
        self._folder = Folder(spark, path)
        self._arrow_schema = to_arrow_schema(self._versioned)
        self._notes: dict[str, pa.Table] = {}
        self._last_version = 0

    def commits(self) -> list[str]:
        """Return the names of the active commits, oldest first.

        Writers delete their notes when compacting them, so notes are read eagerly here and the
        listing is retried until two consecutive listings are consistent.
        """
        markers = self._folder.names(_COMMIT_MARKERS_DIR)
        while True:
            retired = {
                name.removesuffix(_RETIRED)
                for name in markers
                if name.endswith(_RETIRED)
            }
            active = [
                name for name in markers if name.removesuffix(_RETIRED) not in retired
            ]
            notes = {name: self._read_note(name) for name in filter(is_note, active)}
            prev_markers, markers = markers, self._folder.names(_COMMIT_MARKERS_DIR)
            if set(prev_markers) <= set(markers) and all(
                map(is_note, {*markers} - {*prev_markers})
            ):
                self._notes = notes
                self._last_version = max(
                    [self._last_version, *map(_parse_commit_version, prev_markers)]
                )
                return active

    def history(self, commits: Collection[str] | None = None) -> DataFrame:
        """Return all committed rows with their ``version``, as a snapshot that ignores later commits."""
        commits = self.commits() if commits is None else commits
        commit_paths = [
            self._folder.child(name) for name in commits if not is_note(name)
        ]
        df = read_folders(self.spark, self._versioned, commit_paths)
        note_rows = self.noted_rows(filter(is_note, commits))
        return (
            df.union(self.spark.createDataFrame(note_rows, self._versioned))
            if note_rows
            else df
        )

    def note(self, row: Mapping[str, object]) -> str:
        """Commit one row without a Spark job, at a version above any seen by :meth:`commits`."""
        self._last_version += 1
        name = f"{self._last_version:012d}-{uuid.uuid4().hex}{_NOTE}"
        table = pa.Table.from_pylist(
            [{**row, VERSION: self._last_version}], self._arrow_schema
        )
        if not self._notes:
            self._folder.create(_COMMIT_MARKERS_DIR)
        self._folder.publish_bytes(
            f"{_COMMIT_MARKERS_DIR}/{name}", _to_parquet_bytes(table)
        )
        self._notes[name] = table
        return name

    def noted_rows(self, notes: Iterable[str]) -> pa.Table:
        return pa.concat_tables(
            [self._arrow_schema.empty_table(), *map(self._notes.get, notes)]
        )

    def discard_note(self, own_note: str) -> None:
        self._folder.remove_own(f"{_COMMIT_MARKERS_DIR}/{own_note}")
        del self._notes[own_note]

    def fold_notes(self, own_notes: Sequence[str]) -> str:
        """Compact this writer's notes into one journal, preserving all rows and versions."""
        name = (
            f"{_parse_commit_version(own_notes[-1]):012d}-{uuid.uuid4().hex}{_JOURNAL}"
        )
        table = self.noted_rows(own_notes).combine_chunks()
        self._folder.create(name)
        self._folder.publish_bytes(f"{name}/notes.parquet", _to_parquet_bytes(table))
        self._folder.publish_bytes(f"{_COMMIT_MARKERS_DIR}/{name}", b"")
        for note in own_notes:
            self.discard_note(note)
        return name

    def merge_journals(self) -> None:
        """Merge small journals once enough accumulate, preserving their full history.

        Journals are immutable, so this is safe with concurrent writers.
        """
        journals = list(filter(_is_journal, self.commits()))
        if (
            len(journals) >= _JOURNALS_PER_MERGE
            and len(small_journals := self._small(journals)) > 1
        ):
            self._publish(
                self.history(small_journals).distinct(), self._next_version(), _JOURNAL
            )
            for commit in small_journals:
                self.withdraw(commit)

    def read(
        self,
        key_filter: Column | None = None,
        commits: Collection[str] | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the latest row for each key. ``key_filter`` is pushed down to the scan.

        Deduplication compares full rows, so a later ``select`` cannot prune columns. Pass
        ``columns`` to read only those columns plus the keys and ``newest_by``.
        """
        commits = self.commits() if commits is None else commits
        return self.newest(key_filter, commits, columns).drop(VERSION)

    def newest(
        self,
        key_filter: Column | None,
        commits: Collection[str],
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but include the ``version`` column."""
        df = self.history(commits)
        df = df if key_filter is None else df.where(key_filter)
        if columns is not None:
            df = df.select(*dict.fromkeys([*self.keys, *columns, *self._newest_by]))
        has_unique_keys = len(commits) < 2 and not any(map(_is_journal, commits))
        return (
            df if has_unique_keys else get_latest_rows(df, self.keys, self._newest_by)
        )

    def commit(self, df: DataFrame) -> str:
        """Commit changed rows and return the commit name. Missing columns are filled with null."""
        version = self._next_version()
        return self._publish(df.withColumn(VERSION, F.lit(version)), version)

    def withdraw(self, commit: str) -> None:
        """Deactivate a commit, keeping its data files for in-flight readers."""
        self._folder.create(_WITHDRAWN)
        self._folder.try_move(
            f"{_COMMIT_MARKERS_DIR}/{commit}", f"{_WITHDRAWN}/{commit}"
        )

    def compact(self) -> None:
        """Compact all commits into one."""
        self._fold(self.commits())

    def compact_small(self, at_least: int) -> None:
        """Compact small commits to keep reads fast, once the commit count reaches ``at_least``.

        A commit larger than all smaller ones combined is skipped. This limits write amplification:
        the bulk of the table is rewritten only when the accumulated changes match it in size.
        """
        commits = self.commits()
        if len(commits) >= at_least:
            self._fold(self._small(commits))

    def _small(self, commits: Collection[str]) -> list[str]:
        sizes = {
            commit: 0 if is_note(commit) else self._folder.size(commit)
            for commit in commits
        }
        candidates = sorted(commits, key=sizes.get)
        while candidates and sizes[candidates[-1]] > sum(
            sizes[commit] for commit in candidates[:-1]
        ):
            candidates.pop()
        return candidates

    def _read_note(self, name: str) -> pa.Table | None:
        """Read a note, or return None if it was deleted after being listed."""
        if name in self._notes:
            return self._notes[name]
        if (
            content := self._folder.read_if_present(f"{_COMMIT_MARKERS_DIR}/{name}")
        ) is None:
            return None
        rows = pq.ParquetFile(pa.BufferReader(content)).read().to_pylist()
        return pa.Table.from_pylist(rows, self._arrow_schema)

    def _fold(self, commits: Collection[str]) -> None:
        """Compact the given commits into one. Rows keep their versions, so any subset is safe."""
        if len(commits) > 1:
            self._publish(self.newest(None, commits), self._next_version())
            for commit in commits:
                self.withdraw(commit)

    def _next_version(self) -> int:
        return 1 + max(
            map(_parse_commit_version, self._folder.names(_COMMIT_MARKERS_DIR)),
            default=0,
        )

    def _publish(self, df: DataFrame, version: int, suffix: str = "") -> str:
        name = f"{version:012d}-{uuid.uuid4().hex}{suffix}"
        df = df.to(self._versioned)
        if self._sorted_by:
            df = df.repartitionByRange(*self._sorted_by).sortWithinPartitions(
                *self._sorted_by
            )
        store(df, self._folder.child(name))
        self._folder.write_text(f"{_COMMIT_MARKERS_DIR}/{name}")
        return name


def is_note(commit: str) -> bool:
    return commit.endswith(_NOTE)


def _is_journal(commit: str) -> bool:
    return commit.endswith(_JOURNAL)


def _to_parquet_bytes(table: pa.Table) -> bytes:
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer)
    return buffer.getvalue().to_pybytes()


def _parse_commit_version(commit: str) -> int:
    return int(commit.partition("-")[0])
