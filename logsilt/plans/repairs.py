"""Repair and maintenance jobs for existing archives."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    substring_index,
)

from logsilt.functions.basics import payload_size
from logsilt.functions.paths import file_name, unescape_level
from logsilt.jobs import maintenance
from logsilt.jobs.ingest import ingest
from logsilt.jobs.spec import ArchiveSpec
from logsilt.model import HEADERS_TYPE, MESSAGE_KEYS, SHARD_KEYS
from logsilt.operators.event_time import TIME_FIELD, time_from_iso, time_from_regex
from logsilt.operators.listing import FOLDER_COLUMNS, filter_data_files, markers
from logsilt.operators.messages import chain_steps
from logsilt.operators.offsets import get_committed_offsets, n_offsets, offset_sets
from logsilt.operators.reconcile import merge_log_into_backup
from logsilt.operators.routing import partition_by_time
from logsilt.operators.side_tables import SideTable
from logsilt.plans import SNAPSHOT_MS
from logsilt.plans.common import (
    run_batch_archive,
    route_json_by_day,
    create_archive,
    payload_md5,
    read_stored_and_quarantined,
)
from logsilt.session import cached, checkpoint_to_table
from logsilt.sinks.archive import Archive
from logsilt.sinks.table_formats import ParquetFiles
from logsilt.sources.tables import read_log, read_table

CORRUPTED_DAYS = ("dt=2024-10-30", "dt=2024-10-31", "dt=2024-11-01")
FORM_TIMESTAMP_PATTERN = r"(?s)\Aid=(?>.*?&timestamp=)(\d++)(?:&|\z)"


def backfill_from_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the daily archive, then use the raw backup to backfill the partitions corrupted by a parser bug."""
    records = read_table(spark, data_dir, "archive_records")
    archive = create_archive(spark, group="daily")
    maintenance.restore(archive, filter_data_files(records, "daily"))
    archive.import_offsets(
        read_table(spark, data_dir, "offset_commits").where("consumer_group = 'daily'")
    )

    backup_df = maintenance.records_to_messages(filter_data_files(records, "backup"))
    maintenance.backfill(
        archive,
        backup_df,
        ArchiveSpec(route_json_by_day, generation=3),
        CORRUPTED_DAYS,
        SNAPSHOT_MS,
    )
    return _summarize_listed_records(archive)


def take_over_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adopt a crashed archiver's daily files and resume ingesting its topics from where it stopped."""
    archive = create_archive(spark, group="daily")
    maintenance.restore_files(
        archive,
        filter_data_files(read_table(spark, data_dir, "archive_records"), "daily"),
    )

    maintenance.adopt_existing_files(
        archive, read_table(spark, data_dir, "offset_commits")
    )
    paths = archive.files().select("path").union(archive.retired_files().select("path"))
    topics = SideTable(
        paths.select(
            unescape_level(substring_index("path", "/", 1)).alias("topic")
        ).distinct()
    )
    log = topics.join_to(
        read_log(spark, data_dir), ["topic"], "semi", salt_by="msg_offset"
    )
    ingest(archive, log, ArchiveSpec(route_json_by_day, generation=3), SNAPSHOT_MS)
    return _summarize_listed_records(archive, n_bytes=payload_size())


def repair_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the retained log into the backup: insert missing messages, replace corrupted ones and deduplicate."""
    backup_df = filter_data_files(
        read_table(spark, data_dir, "archive_records"), "backup"
    )
    committed_offsets = get_committed_offsets(
        read_table(spark, data_dir, "offset_commits"), "backup"
    )
    merged_df = merge_log_into_backup(
        read_table(spark, data_dir, "json_log"), backup_df, committed_offsets
    )
    with cached(merged_df):
        repaired_archive = run_batch_archive(
            merged_df.withColumn("headers", lit(None).cast(HEADERS_TYPE))
        )
        actions = checkpoint_to_table(
            merged_df.select(*MESSAGE_KEYS, "action", "dropped_copies")
        )
    return (
        repaired_archive.read()
        .select(*MESSAGE_KEYS, payload_md5())
        .join(actions, list(MESSAGE_KEYS))
    )


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files in each finalized daily partition into one Parquet file per shard."""
    daily_df = filter_data_files(
        read_table(spark, data_dir, "archive_records"), "daily"
    )
    finalized = SideTable(
        markers(read_table(spark, data_dir, "archive_listing")).where("root = 'daily'")
    )
    archive = create_archive(spark, ParquetFiles(), group="daily")
    stats = maintenance.compact(
        archive,
        finalized.join_to(daily_df, FOLDER_COLUMNS, "semi", salt_by="msg_offset"),
        generation=3,
    )

    output_path = concat(
        concat_ws("/", lit("daily"), "topic", "folder", file_name()),
        lit(archive.format.suffix),
    )
    by_file = archive.read().groupBy("path", output_path.alias("name"))
    file_totals = by_file.agg(
        count("*").alias("n_records"), F.sum(payload_size()).alias("n_bytes")
    )
    return file_totals.join(stats, "path").selectExpr(
        "name AS path", "n_old_files", "n_dropped", "n_records", "n_bytes"
    )


def lenient_time(log: DataFrame) -> DataFrame:
    """Parse the time field as ISO 8601, falling back to the epoch timestamp in a form-encoded payload."""
    iso_df = time_from_iso(log, TIME_FIELD).withColumnRenamed("event_ms", "iso_ms")
    form_df = time_from_regex(iso_df, FORM_TIMESTAMP_PATTERN)
    return form_df.withColumn("event_ms", coalesce("iso_ms", "event_ms")).drop("error")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the JSON log, then replay its quarantined messages through a corrected parser."""
    archive = run_batch_archive(read_log(spark, data_dir), route=route_json_by_day)
    replay_spec = ArchiveSpec(
        chain_steps(lenient_time, partition_by_time), generation=2
    )
    maintenance.replay_quarantine(archive, replay_spec, SNAPSHOT_MS)
    return (
        read_stored_and_quarantined(archive)
        .groupBy("topic", "folder")
        .agg(
            count("*").alias("n_messages"),
            count_if(col("generation") == replay_spec.generation).alias("n_recovered"),
        )
    )


def _summarize_listed_records(archive: Archive, **sum_cols: Column) -> DataFrame:
    """Summarize the records visible through a directory listing, per shard, folder and generation."""
    keys = [*SHARD_KEYS, "folder", "generation"]
    sums = {name: F.sum(column) for name, column in sum_cols.items()}
    offset_sets_df = offset_sets(
        archive.read_files(archive.found_files()), keys, **sums
    )
    return offset_sets_df.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_records"),
        n_offsets().alias("n_offsets"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )
