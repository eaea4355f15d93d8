"""Atomic commits across multiple Parquet tables."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property
from itertools import accumulate, dropwhile, islice, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from logsilt.session import create_empty_df, in_parallel, write_table
from logsilt.storage import Folder

# Commit markers are grouped into subfolders so that a job can find the latest without listing the full history.
_MARKERS_PER_SHELF = 1_000

# A snapshot is taken after this many commits. It excludes the most recent ones, because a concurrent
# job's commit may still appear among them.
_COMMITS_PER_SNAPSHOT = 16
_UNSETTLED_COMMITS = 4
_SNAPSHOT = "snapshot"

# For tables with no merge function, a folder is no longer compacted once it covers this many commits.
_SETTLED_COMMITS = 4_096

MergeFunction = Callable[["Ledger", DataFrame], DataFrame]


class ConcurrentCommitError(RuntimeError):
    """Raised when another job has overwritten a table since this job read it."""


class LedgerEntry(NamedTuple):
    """A single commit parsed from its marker, or several commits compacted into one folder by a snapshot."""

    number: int
    name: str
    tables: list[str]
    n_commits: int = 1


class _Snapshot(NamedTuple):
    """State as of commit ``number``: all folders of compacted tables, newest first, and the latest of each other."""

    number: int
    folders: dict[str, list[LedgerEntry]]


_EMPTY_ENTRY = LedgerEntry(-1, "", [])


class Ledger:
    """A view of a job's metadata tables as of the time this object was created.

    A commit writes each table to a new folder, then creates one empty marker file whose name lists them.
    Readers only follow markers, so a job that fails mid-write commits nothing. This avoids the need for
    atomic renames, which object stores do not support. Each row includes its commit's ``entry_no``.

    Snapshots keep read cost flat as history grows. They compact similarly sized folders of the tables in
    ``merged``, applying the table's merge function, if any, to reduce the row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        schemas: Mapping[str, str],
        merged: Mapping[str, MergeFunction | None] | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._schemas = schemas
        self._merged = merged or {}
        self._shelves = dict.fromkeys(
            sorted((path for path, _ in folder.entries("committed")), reverse=True)
        )
        self._next_number = next(self._newest_first(), _EMPTY_ENTRY).number + 1
        self._read_latest = set()

    def last_commit(self, table: str) -> LedgerEntry:
        """Return the latest commit that wrote ``table``, or an entry numbered -1 if there is none."""
        return next(self._holding(table), _EMPTY_ENTRY)

    def has(self, table: str, commits: int = 1) -> bool:
        """Return whether at least the given number of commits have written ``table``."""
        return any(
            total >= commits
            for total in accumulate(entry.n_commits for entry in self._holding(table))
        )

    def latest(self, table: str) -> DataFrame:
        """Read the latest version of a table that each commit overwrites."""
        self._read_latest.add(table)
        return self._read(table, islice(self._holding(table), 1))

    def history(self, table: str) -> DataFrame:
        """Read all committed rows of an append-only table."""
        return self._read(table, self._holding(table))

    def commit(self, **tables: DataFrame) -> None:
        """Write all ``tables`` and make them visible atomically."""
        name = self._new_name()
        entry_no = lit(self._next_number)
        in_parallel(
            self._spark,
            lambda t: self._write(t, name, tables[t].withColumn("entry_no", entry_no)),
            tables,
        )
        current = self.check_current(*tables)
        current._seal(name, tables)
        if len(current._since_snapshot) >= _COMMITS_PER_SNAPSHOT + _UNSETTLED_COMMITS:
            self._reopened()._take_snapshot()

    def check_current(self, *tables: str) -> "Ledger":
        """Return a refreshed ledger, raising if another job overwrote any of ``tables`` since this job read it."""
        current = self._reopened()
        for table in self._read_latest.intersection(tables):
            if current.last_commit(table) != self.last_commit(table):
                raise ConcurrentCommitError(
                    f"another job has committed {table} in {self._folder.uri}"
                )
        return current

    def write_note(self, name: str, text: str) -> None:
        """Persist a small value outside any commit, for use in crash recovery."""
        with self._folder.create(f"notes/{name}") as stream:
            stream.write(text.encode())

    def read_note(self, name: str) -> str | None:
        if not self._folder.exists(f"notes/{name}"):
            return None
        with self._folder.open(f"notes/{name}") as stream:
            return stream.read().decode()

    def _reopened(self) -> "Ledger":
        return type(self)(self._spark, self._folder, self._schemas, self._merged)

    def _new_name(self) -> str:
        return f"{self._next_number:010d}-{uuid.uuid4().hex[:12]}"

    def _seal(self, name: str, tables: Iterable[str]) -> None:
        """Write the commit marker, numbered at write time so that a slow job's commit follows every snapshot."""
        number = self._next_number
        self._folder.touch(
            f"committed/{number // _MARKERS_PER_SHELF:010d}/{number:010d}-{'.'.join([name, *tables])}"
        )

    def _newest_first(self) -> Iterator[LedgerEntry]:
        for marker_dir in self._shelves:
            if self._shelves[marker_dir] is None:
                markers = (
                    info.base_name for _, info in self._folder.entries(marker_dir)
                )
                self._shelves[marker_dir] = sorted(
                    map(_parse_commit_marker, markers), reverse=True
                )
            yield from self._shelves[marker_dir]

    @cached_property
    def _snapshot(self) -> _Snapshot:
        entry = next(
            (entry for entry in self._newest_first() if _SNAPSHOT in entry.tables), None
        )
        if entry is None:
            return _Snapshot(-1, {})
        number, folders = json.loads(self.read_note(f"{_SNAPSHOT}-{entry.name}"))
        return _Snapshot(
            number,
            {
                table: [LedgerEntry(*fields) for fields in entries]
                for table, entries in folders.items()
            },
        )

    @cached_property
    def _since_snapshot(self) -> list[LedgerEntry]:
        return list(
            takewhile(
                lambda entry: entry.number > self._snapshot.number, self._newest_first()
            )
        )

    def _holding(self, table: str) -> Iterator[LedgerEntry]:
        """Yield the entries that contain ``table``, newest first.

        Pre-snapshot markers are listed only when reading the full history of an uncompacted table.
        """
        yield from (entry for entry in self._since_snapshot if table in entry.tables)
        snapshot_entries = self._snapshot.folders.get(table, [])
        yield from snapshot_entries
        if snapshot_entries and table not in self._merged:
            older_entries = dropwhile(
                lambda entry: entry >= snapshot_entries[-1], self._newest_first()
            )
            yield from (entry for entry in older_entries if table in entry.tables)

    def _take_snapshot(self) -> None:
        name = self._new_name()
        number = self._next_number - 1 - _UNSETTLED_COMMITS

        def compact_table(table: str) -> list[LedgerEntry]:
            pending = [
                entry
                for entry in self._since_snapshot
                if table in entry.tables and entry.number <= number
            ]
            existing = list(self._snapshot.folders.get(table, []))
            if table not in self._merged:
                return (pending + existing)[:1]
            merge_fn = self._merged[table]
            n_commits = len(pending)
            while (
                existing
                and existing[0].n_commits < 2 * n_commits
                and (merge_fn or existing[0].n_commits < _SETTLED_COMMITS)
            ):
                n_commits += existing[0].n_commits
                pending.append(existing.pop(0))
            if len(pending) < 2:
                return pending + existing
            rows = self._read(table, pending)
            self._write(
                table,
                name,
                merge_fn(self, rows) if merge_fn else rows.hint("rebalance"),
            )
            return [LedgerEntry(pending[0].number, name, [table], n_commits), *existing]

        folders = dict(
            zip(self._schemas, in_parallel(self._spark, compact_table, self._schemas))
        )
        self.write_note(f"{_SNAPSHOT}-{name}", json.dumps(_Snapshot(number, folders)))
        self._reopened()._seal(name, [_SNAPSHOT])

    def _schema(self, table: str) -> StructType:
        return StructType.fromDDL(f"{self._schemas[table]}, entry_no bigint")

    def _write(self, table: str, name: str, rows: DataFrame) -> None:
        columns = [
            col(field.name).cast(field.dataType) for field in self._schema(table)
        ]
        write_table(rows.select(*columns), self._folder.uri_of(f"{table}/{name}"))

    def _read(self, table: str, entries: Iterable[LedgerEntry]) -> DataFrame:
        schema = self._schema(table)
        folders = [self._folder.uri_of(f"{table}/{entry.name}") for entry in entries]
        return (
            self._spark.read.schema(schema).parquet(*folders)
            if folders
            else create_empty_df(self._spark, schema)
        )


def _parse_commit_marker(marker: str) -> LedgerEntry:
    prefix, *tables = marker.split(".")
    parts = prefix.split("-")
    return LedgerEntry(int(parts[0]), "-".join(parts[-2:]), tables)
