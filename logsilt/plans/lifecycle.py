"""Plans covering the archiver lifecycle (stop, resume, upgrade and reset) and batching strategies."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, lit

from logsilt.functions.basics import payload_size
from logsilt.functions.paths import file_name
from logsilt.jobs.ingest import ingest
from logsilt.jobs.spec import ArchiveSpec
from logsilt.model import GROUP_SHARD_KEYS, HOUR_MS, SHARD_KEYS
from logsilt.operators.audits import audit_ledger
from logsilt.operators.batching import BatchLimits
from logsilt.operators.event_time import time_from_iso
from logsilt.operators.flush import FlushPolicy
from logsilt.operators.messages import chain_steps
from logsilt.operators.routing import partition_by_time
from logsilt.operators.traffic import summarize_offsets
from logsilt.plans import SNAPSHOT_MS
from logsilt.plans.common import (
    run_batch_archive,
    run_groups_until_caught_up,
    read_committed_log,
    route_json_by_day,
    create_archive,
    build_source_config,
)
from logsilt.plans.routed import drop_heartbeats_and_hash_keys
from logsilt.session import union_all
from logsilt.sinks.archive import Archive
from logsilt.sources.tables import read_log, read_table, stream_table
from logsilt.streaming.archiver import StreamArchiver


def deterministic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive with batch boundaries that depend only on the log, so that replays produce identical files."""
    limits = BatchLimits(max_bytes=100_000, max_span_ms=36 * HOUR_MS)
    records = run_batch_archive(
        read_log(spark, data_dir), route=route_json_by_day, limits=limits
    ).read()
    return summarize_offsets(
        records.withColumn("path", concat_ws("/", "topic", "folder", file_name())),
        ["path"],
    )


def size_age_rolling_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming archiver that flushes each shard at 200 MB or after one hour, then shut it down.

    Returns one row per published file, including files flushed at shutdown.
    """
    archive = create_archive(spark)
    policy = FlushPolicy(max_bytes=200_000_000, max_age_seconds=3_600)
    spec = ArchiveSpec(route=route_json_by_day, flush=policy, publish_on_stop=True)
    StreamArchiver(archive, spec).run(
        stream_table(spark, data_dir, "json_log", max_bytes=None)
    )
    return summarize_offsets(
        archive.read(),
        ["path", *SHARD_KEYS, "folder", "batch_offset"],
        n_bytes=F.sum(payload_size()),
    )


def resume_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a lagging consumer group from its committed offsets, processing each shard's backlog as one batch."""
    archive = create_archive(spark, group="reload")
    archive.import_offsets(
        read_table(spark, data_dir, "offset_commits").where("consumer_group = 'reload'")
    )
    previous_offsets = archive.offsets()
    single_batch_spec = ArchiveSpec(
        route_json_by_day, batch_offsets=None, batch_bytes=None
    )
    ingest(archive, read_log(spark, data_dir), single_batch_spec, SNAPSHOT_MS)
    file_counts = archive.files().groupBy(*SHARD_KEYS).agg(count("*").alias("n_files"))
    offset_changes = _summarize_offset_changes(archive, previous_offsets).drop(
        "consumer_group"
    )
    return offset_changes.join(file_counts, list(SHARD_KEYS), "left").fillna(
        0, ["n_files"]
    )


def reset_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a consumer group's offsets for one topic and one shard, then re-ingest them under a new generation."""
    archive = create_archive(spark, group="daily")
    archive.import_offsets(read_table(spark, data_dir, "offset_commits"))
    previous_offsets = archive.offsets()
    archive.reset("web.visits")
    archive.reset("app.events", partition_no=0)
    ingest(
        archive,
        read_log(spark, data_dir),
        ArchiveSpec(route_json_by_day, generation=3),
        SNAPSHOT_MS,
    )
    return _summarize_offset_changes(archive, previous_offsets).where(
        "new_count IS NOT NULL"
    )


def generation_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade an archive to a new generation with a different timestamp parser, resuming from committed offsets."""
    archive = create_archive(spark)
    ingest(
        archive,
        read_committed_log(spark, data_dir, "reload"),
        ArchiveSpec(route_json_by_day, generation=1),
        SNAPSHOT_MS,
    )
    upgraded_spec = ArchiveSpec(
        chain_steps(partial(time_from_iso, field="time"), partition_by_time),
        generation=2,
    )
    ingest(archive, read_log(spark, data_dir), upgraded_spec, SNAPSHOT_MS)
    return summarize_offsets(archive.read(), ["generation", *SHARD_KEYS, "folder"])


def two_group_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a raw backup group and a parsed group from a shared config, each with its own root folder."""
    group_configs = {
        "backup": {"route": [{"step": "partition_by_offset"}]},
        "partition": {
            "route": [{"step": "time_from_json"}, {"step": "partition_by_time"}]
        },
    }
    shared_config = {
        "source": build_source_config(data_dir),
        "subscription": {"exclude": r"test\..*"},
        "publish_on_stop": True,
    }
    groups = run_groups_until_caught_up(spark, group_configs, **shared_config)

    def summarize_archive(archive: Archive) -> DataFrame:
        folders = (
            archive.files()
            .select(lit(archive.group).alias("consumer_group"), *SHARD_KEYS, "folder")
            .distinct()
        )
        return (
            union_all([archive.commits(), folders])
            .groupBy(*GROUP_SHARD_KEYS)
            .agg(
                F.sum("n_written").alias("n_written"),
                F.sum("n_quarantined").alias("n_quarantined"),
                count("folder").alias("n_folders"),
                F.max("next_offset").alias("next_offset"),
            )
        )

    return union_all(summarize_archive(group.archive) for group in groups)


def archive_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive with a filtering transform, then reconcile the stored records against the commits for each shard."""
    archive = run_batch_archive(
        read_log(spark, data_dir),
        route=route_json_by_day,
        transform=drop_heartbeats_and_hash_keys,
    )
    counter_columns = ("n_written", "n_quarantined", "n_filtered", "n_records")
    commits_and_audits = union_all(
        [archive.commits(), audit_ledger(archive.read(), archive.files())]
    )
    return commits_and_audits.groupBy(*SHARD_KEYS).agg(
        F.max("next_offset").alias("committed_count"),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counter_columns),
        (count_if(~col("passed")) == 0).alias("passed"),
    )


def _summarize_offset_changes(
    archive: Archive, previous_offsets: DataFrame
) -> DataFrame:
    offsets_and_commits = [
        previous_offsets.withColumnRenamed("committed_count", "old_count"),
        archive.offsets(),
        archive.commits(),
    ]
    return (
        union_all(offsets_and_commits)
        .groupBy(*GROUP_SHARD_KEYS)
        .agg(
            F.max("old_count").alias("old_count"),
            F.max("committed_count").alias("new_count"),
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("n_written", "n_quarantined")
            ),
        )
    )
