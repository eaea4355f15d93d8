"""Rebuild parts of an archive while its consumer group keeps running. None of these jobs advances or rewinds offsets.

New files are written to a hidden staging folder and moved into the data folders only once all are complete.
A single commit then adds them and retires the files they replace, which are moved to ``_retired`` and retained.
Readers that bypass the ledger see both sets only between these steps. Rerunning a failed job completes it.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    struct,
    substring_index,
    to_json,
    xxhash64,
)

from logsilt.functions.basics import div, binary_or_empty
from logsilt.functions.paths import (
    strip_leading_segments,
    file_name,
    folder_segments,
    unescape_level,
)
from logsilt.jobs.file_plan import FilePlan
from logsilt.jobs.spec import ArchiveSpec
from logsilt.model import LOG_COLUMNS, LOG_SCHEMA, MESSAGE_KEYS, SHARD_KEYS
from logsilt.operators.audits import deduplicate_with_counts
from logsilt.operators.messages import split_rejects
from logsilt.operators.offsets import get_committed_offsets, filter_committed
from logsilt.operators.side_tables import SideTable
from logsilt.session import (
    cached,
    create_empty_df,
    for_each_row,
    spread,
    temporary_checkpoints,
    union_all,
)
from logsilt.sinks.archive import Archive, build_retired_rows
from logsilt.storage import Scratch


class VerificationFailed(RuntimeError):
    """The rebuilt files do not contain the expected records, so no files were retired."""


def records_to_messages(records: DataFrame) -> DataFrame:
    """Convert stored records back to log messages, keeping the first per offset. Columns not stored are null."""
    records = _with_origin(records).withColumn("topic", col("origin.topic"))
    deduplicated = deduplicate_with_counts(
        records, MESSAGE_KEYS, *_content_columns(records)
    )
    return union_all(
        [create_empty_df(records.sparkSession, LOG_SCHEMA), deduplicated]
    ).select(*LOG_COLUMNS)


def restore_files(archive: Archive, records: DataFrame) -> DataFrame:
    """Write one root's records to their original files, defects included, and return the files without committing."""
    rows = _with_origin(records).withColumn(
        "path", strip_leading_segments(col("path"), 1)
    )
    by_file = rows.groupBy(
        "path", "origin", "partition_no", "generation", "batch_offset"
    )
    files = _to_ledger_entries(
        by_file.agg(count("*").alias("n_messages"), _total_bytes()), "restore"
    )
    archive.publish(rows, files, on=["path"], order=["record_no"])
    return files.rows


def restore(archive: Archive, records: DataFrame) -> None:
    """Write one root's records with ``restore_files`` and commit the resulting files."""
    with temporary_checkpoints():
        archive.ledger().commit(files=restore_files(archive, records))


def adopt_existing_files(archive: Archive, commits: DataFrame) -> None:
    """Register the files that another archiver wrote under the root, and resume from its ``commits``.

    A file was never committed if it starts at or above its shard's committed count, or if the shard has
    none. Such files are retired and their messages will be consumed again. No file is opened or rewritten.
    """
    if not archive.ledger().has("offsets"):
        group_commits = commits.where(col("consumer_group") == archive.group)
        with temporary_checkpoints():
            counts = SideTable(get_committed_offsets(group_commits, archive.group))
            existing_files = SideTable(
                counts.join_to(archive.found_files(), SHARD_KEYS, salt_by="path"),
                costly=True,
            ).rows
            is_committed = expr("batch_offset < coalesce(committed_count, 0)")
            metadata = {
                "n_messages": lit(None),
                "n_bytes": col("size_bytes"),
                "job": lit("adoption"),
            }
            adopted = existing_files.where(is_committed).withColumns(metadata)
            uncommitted = existing_files.where(~is_committed)
            archive.import_offsets(
                group_commits, files=adopted, retired=build_retired_rows(uncommitted)
            )
    archive.move_retired()


def backfill(
    archive: Archive,
    backup: DataFrame,
    spec: ArchiveSpec,
    folders: Sequence[str],
    now_ms: int,
) -> None:
    """Rebuild the given ``folders`` of every topic from the messages in a raw ``backup``.

    Only offsets committed by the archive's consumer group are processed; later ones belong to its live job.
    ``spec`` must use a separate generation. The new files are verified before any existing file is modified.
    Quarantined messages that the route now accepts are released, so that a replay cannot duplicate them.
    """
    _check_generation_inactive(archive, spec.generation)
    ledger = archive.ledger()
    old_files = archive.files().where(col("folder").isin(*folders))
    with temporary_checkpoints():
        routed = spec.routed(
            filter_committed(backup, SideTable(archive.counts())), now_ms
        )
        tables = [
            split_rejects(table)[0].where(array_join("segments", "/").isin(*folders))
            for table in routed
        ]
        with cached(*tables):
            plan = FilePlan(archive, replace(spec, limits=None), tables, now_ms)
            files = plan.files("backfill")
            with _stage_files(archive, files) as staging_path:
                plan.publish(staging_path)
                for table in plan.tables:
                    _verify_stored_checksums(
                        archive,
                        *(
                            df.withColumn("path", staging_path)
                            for df in (plan.placed(table), files)
                        ),
                    )
            rebuilt_keys = union_all(table.select(*MESSAGE_KEYS) for table in tables)
            ledger.commit(
                files=files,
                retired=build_retired_rows(old_files.join(files, "path", "anti")),
                released=archive.quarantine().join(
                    rebuilt_keys, list(MESSAGE_KEYS), "semi"
                ),
            )
    archive.move_retired()


def check_backup_covers(archive: Archive, backup: Archive) -> None:
    """Raise if the backup's consumer group lags the archive's in any shard, since a backfill would lose messages."""
    backup_counts = backup.counts().withColumnRenamed("committed_count", "backed_up")
    joined = archive.counts().join(backup_counts, list(SHARD_KEYS), "left")
    if lagging := joined.where("committed_count > coalesce(backed_up, 0)").first():
        raise ValueError(
            f"the backup has not caught up in partition {lagging.partition_no} of {lagging.topic}"
        )


def replay_quarantine(archive: Archive, spec: ArchiveSpec, now_ms: int) -> None:
    """Reprocess quarantined messages with a corrected route and move the recovered ones into the archive."""
    ledger = archive.ledger()
    with temporary_checkpoints():
        # Quarantined messages have already been transformed.
        routed = replace(spec, transform=None).routed(
            archive.quarantine().select(*LOG_COLUMNS), now_ms
        )
        tables = [split_rejects(table)[0] for table in routed]
        with cached(*tables):
            plan = FilePlan(archive, replace(spec, limits=None), tables, now_ms)
            if plan.is_empty:
                return
            plan.check_names()
            plan.publish()
            ledger.commit(
                files=plan.files("replay"),
                released=union_all(table.select(*MESSAGE_KEYS) for table in tables),
            )


def compact(
    archive: Archive,
    records: DataFrame,
    generation: int,
    offsets_per_file: int | None = None,
) -> DataFrame:
    """Compact one root's ``records`` into one file per shard and folder, deduplicating by offset.

    Each new file takes the minimum batch offset of the files it replaces, so offsets can still be located
    by file name. With ``offsets_per_file``, only batches that start in the same range of that size are
    merged, which spreads a hot shard across files and tasks. Returns each new ``path`` with the number
    of files replaced (``n_old_files``) and duplicates removed (``n_dropped``).
    """
    _check_generation_inactive(archive, generation)
    ledger = archive.ledger()
    file_keys = [*SHARD_KEYS, "folder", "offset_range"]
    offset_range = (
        div(col("batch_offset"), offsets_per_file) if offsets_per_file else lit(0)
    )
    records = _with_origin(records).withColumn("offset_range", offset_range)
    deduplicated = deduplicate_with_counts(
        records, [*file_keys, "msg_offset"], *_content_columns(records)
    )
    old_files = records.select(
        *file_keys,
        "origin",
        "batch_offset",
        strip_leading_segments(col("path"), 1).alias("old_path"),
    ).distinct()
    old_files = SideTable(old_files, costly=True).rows
    with cached(deduplicated):
        merged = (
            union_all([deduplicated, old_files])
            .groupBy(*file_keys)
            .agg(
                lit(generation).alias("generation"),
                F.min("origin").alias("origin"),
                F.min("batch_offset").alias("batch_offset"),
                count("old_path").alias("n_old_files"),
                count("msg_offset").alias("n_messages"),
                expr("sum(n_copies - 1)").alias("n_dropped"),
                _total_bytes(),
            )
        )
        # Reuse the folder name as is: re-deriving an already truncated name would not reproduce it.
        path = concat(
            concat_ws("/", "topic", "folder", file_name()), lit(archive.format.suffix)
        )
        files = _to_ledger_entries(
            merged.withColumns({"place": struct(*file_keys), "path": path}),
            "compaction",
        )
        with _stage_files(archive, files.rows) as staging_path:
            archive.publish(
                deduplicated.withColumn("place", struct(*file_keys)),
                files.with_column("path", staging_path),
                on=["place"],
            )
    old_paths = old_files.select(struct(*file_keys).alias("place"), "old_path")
    path_mapping = files.join_to(old_paths, ["place"], salt_by="old_path").where(
        "old_path != path"
    )
    replaced = path_mapping.selectExpr("old_path AS path", "path AS new_path")
    ledger.commit(
        files=files.rows, retired=build_retired_rows(replaced, col("new_path"))
    )
    archive.move_retired()
    return files.rows.select("path", "n_old_files", "n_dropped")


def _content_columns(records: DataFrame) -> list[str]:
    return [
        name
        for name in LOG_COLUMNS
        if name in records.columns and name not in MESSAGE_KEYS
    ]


def _total_bytes() -> Column:
    return F.sum(octet_length("payload")).alias("n_bytes")


def _with_origin(records: DataFrame) -> DataFrame:
    """Add ``origin``, the unescaped topic and folder segments, if missing. A listing provides only the path names."""
    derived_origin = struct(
        unescape_level(col("topic")).alias("topic"),
        folder_segments("folder").alias("segments"),
    )
    return (
        records
        if "origin" in records.columns
        else records.withColumn("origin", derived_origin)
    )


def _to_ledger_entries(files: DataFrame, job: str) -> SideTable:
    """Convert file rows with an ``origin`` column to ledger entries."""
    ledger_cols = {
        "topic": col("origin.topic"),
        "segments": col("origin.segments"),
        "job": lit(job),
    }
    return SideTable(
        files.withColumns(ledger_cols).withColumn(
            "file_no", monotonically_increasing_id()
        ),
        costly=True,
    )


def _check_generation_inactive(archive: Archive, generation: int) -> None:
    if not archive.commits().where(col("generation") == generation).isEmpty():
        raise ValueError(
            f"the group itself archives under generation {generation}; choose another"
        )


@contextmanager
def _stage_files(archive: Archive, files: DataFrame) -> Iterator[Column]:
    """Yield the staging path for each ``path`` in ``files``, and move the staged files into place on success.

    Staged files may only overwrite files committed by the same ``job`` type, as happens on a rerun.
    """
    root, path = archive.root, col("path")
    committed = archive.files().select(path, col("job").alias("owner"))
    if conflict := files.join(committed, "path").where("NOT owner <=> job").first():
        raise ValueError(
            f"another job has committed {conflict.path}; choose another generation"
        )

    def promote_file(source: str, target: str) -> None:
        store, name = root.locate(target)
        if root.exists(source) or not store.exists(name):
            root.move(source, target)

    with Scratch(root, "_staging") as staging_dir:
        staging_path = concat_ws(
            "/", lit(staging_dir.path), md5(path), substring_index(path, "/", -1)
        )
        yield staging_path
        for_each_row(spread(files.select(staging_path, path)), promote_file)


def _verify_stored_checksums(
    archive: Archive, rows: DataFrame, files: DataFrame
) -> None:
    """Read back the files written for ``rows`` and verify a checksum of each file's records."""
    record_type = rows.schema["record"].dataType if "record" in rows.columns else None
    stored = archive.format.read(
        files.join(rows.select("path").distinct(), "path"), archive.root, record_type
    )
    content_hash = xxhash64(
        to_json("record") if record_type else binary_or_empty("payload")
    ).alias("content")
    expected = rows.select(
        "path", content_hash, *{"msg_offset", "element_no"} & set(rows.columns)
    ).distinct()
    signed_hashes = union_all(
        [
            expected.withColumn("sign", lit(1)),
            stored.select("path", content_hash, lit(-1).alias("sign")),
        ]
    )
    checksum_diffs = signed_hashes.groupBy("path").agg(
        F.sum(col("sign") * col("content").cast("decimal(20,0)")).alias("balance")
    )
    if mismatch := checksum_diffs.where("balance != 0").first():
        raise VerificationFailed(f"{mismatch.path} differs from the backup")
