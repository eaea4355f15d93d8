"""A consumer group's archived files under a root directory, and the ledger that tracks which are committed."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    max_by,
    split_part,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from logsilt.functions.paths import (
    strip_leading_segments,
    folder_segments,
    parent_of,
    unescape_level,
)
from logsilt.model import (
    GROUP_SHARD_KEYS,
    LOG_SCHEMA,
    MESSAGE_KEYS,
    SHARD_KEYS,
    SHARD_SCHEMA,
)
from logsilt.operators.error_budget import TALLY_SCHEMA
from logsilt.operators.listing import filter_data_files
from logsilt.operators.offsets import (
    RUNS_SCHEMA,
    get_committed_offsets,
    merge_offset_runs,
    drop_group_offsets,
)
from logsilt.operators.side_tables import SideTable
from logsilt.session import for_each_row, spread
from logsilt.sinks.file_format import FileFormat
from logsilt.sinks.ledger import Ledger
from logsilt.sinks.table_formats import ParquetFiles
from logsilt.sources.objects import list_objects
from logsilt.storage import Folder

_LEDGER_SCHEMAS = {
    # settled_count is a shard's low watermark: no lower offset can still arrive. It lags committed_count
    # only when messages arrive out of order, in which case their offsets are tracked in "seen".
    "offsets": f"consumer_group string, {SHARD_SCHEMA}, committed_count bigint, settled_count bigint",
    "seen": RUNS_SCHEMA,
    "resets": SHARD_SCHEMA,
    "commits": f"consumer_group string, {SHARD_SCHEMA}, generation bigint, batch_offset bigint, next_offset bigint, "
    "n_written bigint, n_quarantined bigint, n_filtered bigint, committed_at timestamp",
    "files": f"path string, {SHARD_SCHEMA}, segments array<string>, generation bigint, batch_offset bigint, "
    "n_messages bigint, n_bytes bigint, job string",
    "retired": "path string, replaced_by string, kept_at string",
    "moved": "kept_at string",
    "quarantine": f"{LOG_SCHEMA}, generation bigint, error string",
    "released": f"{SHARD_SCHEMA}, msg_offset bigint",
    "scores": f"{SHARD_SCHEMA}, {TALLY_SCHEMA}",
    "set_aside": "path string",
}
_APPEND_ONLY_TABLES = (
    "resets",
    "commits",
    "files",
    "retired",
    "moved",
    "quarantine",
    "released",
    "set_aside",
)

# Top-level folders that do not correspond to a topic.
_INTERNAL_FOLDERS = ("_ledger", "_progress", "_retired", "_spool", "_staging")


class Archive:
    """A consumer group's archived files under ``root``, along with its offsets and quarantined messages."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: FileFormat | None = None,
        group: str = "default",
    ):
        self.spark, self.group = spark, group
        self.root = Folder.of(spark, root)
        self.format = file_format or ParquetFiles()

    def ledger(self) -> Ledger:
        merge_fns = dict.fromkeys(_APPEND_ONLY_TABLES) | {
            "seen": lambda ledger, seen_df: merge_offset_runs(
                filter_seen_since_reset(ledger, seen_df)
            )
        }
        return Ledger(
            self.spark, self.root.child("_ledger"), _LEDGER_SCHEMAS, merge_fns
        )

    def offsets(self) -> DataFrame:
        """Return the offset table: ``committed_count`` per consumer group and shard."""
        return (
            self.ledger().latest("offsets").select(*GROUP_SHARD_KEYS, "committed_count")
        )

    def counts(self) -> DataFrame:
        """Return the offset table filtered to this consumer group."""
        return self.offsets().where(col("consumer_group") == self.group)

    def commits(self) -> DataFrame:
        """Return one row per committed batch, with its offsets and its written, quarantined and filtered counts."""
        return self.ledger().history("commits").drop("entry_no")

    def files(self) -> DataFrame:
        """Return one row per committed file that has not been retired."""
        active_df = _get_latest_active_rows(self.ledger(), "files", "retired", ["path"])
        return active_df.withColumn("folder", array_join("segments", "/"))

    def retired_files(self) -> DataFrame:
        """Return the retired files. Each stays at a hidden ``kept_at`` path until the storage owner deletes it."""
        return _get_latest_active_rows(self.ledger(), "retired", "files", ["path"])

    def set_aside_files(self) -> DataFrame:
        """Return the legacy files that could not be read during migration into this archive."""
        return self.ledger().history("set_aside").select("path").distinct()

    def quarantine(self) -> DataFrame:
        """Return the rejected messages not yet recovered by a replay, each with its ``error``."""
        return _get_latest_active_rows(
            self.ledger(), "quarantine", "released", MESSAGE_KEYS
        )

    def listing(self) -> DataFrame:
        """List the objects in storage, committed or not. Paths are prefixed with the root folder's name."""
        objects_df = list_objects(self.spark, self.root.parent(), below=self.root.name)
        path = col("path")
        return objects_df.where(
            ~split_part(path, lit("/"), lit(2)).isin(*_INTERNAL_FOLDERS)
        )

    def found_files(self) -> DataFrame:
        """Discover data files by listing the root instead of reading the ledger, in the format of ``files``."""
        listed_df = filter_data_files(self.listing()).withColumn(
            "path", strip_leading_segments(col("path"), 1)
        )
        return listed_df.withColumns(
            {
                "topic": unescape_level(col("topic")),
                "segments": folder_segments("folder"),
            }
        )

    def read(
        self, record_type: StructType | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the records of the committed files, optionally pruning ``files`` with the ``where`` predicate."""
        return self.read_files(
            self.files() if where is None else self.files().where(where), record_type
        )

    def read_files(
        self, files: DataFrame, record_type: StructType | None = None
    ) -> DataFrame:
        """Read the records of a subset of ``files`` or ``found_files``. No other file is opened."""
        return self.format.read(files, self.root, record_type)

    def publish(
        self,
        rows: DataFrame,
        files: SideTable,
        on: Sequence[str],
        order: Sequence[str] = (),
    ) -> None:
        """Join ``rows`` to ``files`` by the ``on`` keys and write each file's rows to its ``path`` in offset order.

        Each file needs a unique ``file_no``. Files become part of the archive only once a commit lists them.
        """
        order = order or [
            name for name in ("msg_offset", "element_no") if name in rows.columns
        ]
        for assigned_df, target_files_df in self.format.deal(rows, files, on):
            self.format.write(assigned_df, target_files_df, self.root, [*order, *on])

    def move_retired(self) -> None:
        """Move retired files out of the data folders to hide them from tables and directory listings.

        Every job that retires files calls this last. Rerunning it completes the moves of a failed job.
        """
        ledger, root = self.ledger(), self.root

        def move_file(path: str, kept_at: str) -> None:
            (store, source), (_, target) = root.locate(path), root.locate(kept_at)
            if store.exists(source) and not store.exists(target):
                store.move(source, target)

        pending = (
            self.retired_files()
            .where("kept_at IS NOT NULL")
            .join(ledger.history("moved"), "kept_at", "anti")
        )
        pending = SideTable(pending.select("path", "kept_at"))
        if not pending.is_empty:
            for_each_row(spread(pending.rows), move_file)
            ledger.commit(moved=pending.rows)

    def import_offsets(self, commits_df: DataFrame, **other_tables: DataFrame) -> None:
        """Import another archiver's offsets and commit them with any other tables. Offsets never decrease."""
        ledger = self.ledger()
        imported_df = get_committed_offsets(commits_df).withColumn(
            "settled_count", col("committed_count")
        )
        ledger.commit(offsets=advance_offsets(ledger, imported_df), **other_tables)

    def reset(self, topic: str, partition_no: int | None = None) -> None:
        """Reset this group's offsets for a topic or a single shard so that the next run reprocesses it."""
        ledger = self.ledger()
        offsets_df = ledger.latest("offsets")
        remaining_df = drop_group_offsets(offsets_df, self.group, topic, partition_no)
        ledger.commit(offsets=remaining_df, resets=offsets_df.exceptAll(remaining_df))


def advance_offsets(ledger: Ledger, updates_df: DataFrame) -> DataFrame:
    """Return the offset table merged with ``updates_df``, keeping the highest counts per group and shard."""
    combined_df = ledger.latest("offsets").unionByName(
        updates_df, allowMissingColumns=True
    )
    return combined_df.groupBy(*GROUP_SHARD_KEYS).agg(
        *(F.max(name).alias(name) for name in ("committed_count", "settled_count"))
    )


def filter_seen_since_reset(ledger: Ledger, seen_df: DataFrame) -> DataFrame:
    """Keep only the seen offsets recorded after their shard's latest reset."""
    resets_df = (
        ledger.history("resets")
        .groupBy(*SHARD_KEYS)
        .agg(F.max("entry_no").alias("reset_no"))
    )
    return (
        seen_df.join(resets_df, list(SHARD_KEYS), "left")
        .where("entry_no > coalesce(reset_no, -1)")
        .drop("reset_no")
    )


def build_retired_rows(
    files: DataFrame, replaced_by: Column | None = None
) -> DataFrame:
    """Build the rows that retire ``files`` on commit. A file in another store is retained under its own folder."""
    path = col("path")
    retired_dir = lit(f"_retired/{uuid.uuid4().hex[:12]}")
    external_path = concat_ws(
        "/", parent_of(path), retired_dir, substring_index(path, "/", -1)
    )
    kept_at = when(path.contains("://"), external_path).otherwise(
        concat_ws("/", retired_dir, path)
    )
    return files.select(
        path, lit(replaced_by).alias("replaced_by"), kept_at.alias("kept_at")
    )


def _get_latest_active_rows(
    ledger: Ledger, table: str, tombstone_table: str, keys: Sequence[str]
) -> DataFrame:
    """Return the latest row per key in ``table``, excluding keys that have since been added to ``tombstone_table``."""
    rows = ledger.history(table)
    value_cols = [name for name in rows.columns if name not in (*keys, "entry_no")]
    if ledger.has(table, commits=2):
        rows = rows.groupBy(*keys).agg(
            max_by(struct("entry_no", *value_cols), "entry_no").alias("newest")
        )
        rows = rows.select(*keys, "newest.*")
    tombstones_df = (
        ledger.history(tombstone_table)
        .groupBy(*keys)
        .agg(F.max("entry_no").alias("cancelled_no"))
    )
    active_df = rows.join(tombstones_df, list(keys), "left").where(
        "entry_no > coalesce(cancelled_no, -1)"
    )
    return active_df.select(*keys, *value_cols)
