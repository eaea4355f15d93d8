"""Helpers shared across plans."""

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, md5

from logsilt.functions.paths import HOURS
from logsilt.jobs.ingest import ingest
from logsilt.jobs.spec import ArchiveSpec
from logsilt.model import MESSAGE_KEYS
from logsilt.operators.event_time import time_from_json
from logsilt.operators.messages import chain_steps
from logsilt.operators.offsets import get_committed_offsets, filter_committed
from logsilt.operators.routing import partition_by_time
from logsilt.operators.side_tables import SideTable
from logsilt.plans import SNAPSHOT_MS
from logsilt.session import new_checkpoint_path, in_parallel, union_all
from logsilt.settings import Group, load_groups
from logsilt.sinks.archive import Archive
from logsilt.sinks.file_format import FileFormat
from logsilt.sources.schemas import SchemaRegistry
from logsilt.sources.tables import read_table, stream_table
from logsilt.streaming.archiver import StreamArchiver
from logsilt.streaming.service import ArchiverService

partition_by_hour = partial(partition_by_time, layout=HOURS)
route_json_by_day = chain_steps(time_from_json, partition_by_time)
route_json_by_hour = chain_steps(time_from_json, partition_by_hour)


def create_archive(
    spark: SparkSession, file_format: FileFormat | None = None, group: str = "default"
) -> Archive:
    """Create an empty archive in a new folder."""
    return Archive(
        spark, f"{new_checkpoint_path(spark, 'archive')}/{group}", file_format, group
    )


def run_batch_archive(
    log: DataFrame, file_format: FileFormat | None = None, **spec_kwargs
) -> Archive:
    """Ingest the entire log into a new archive in a single run, using the given ``ArchiveSpec`` settings."""
    archive = create_archive(log.sparkSession, file_format)
    ingest(archive, log, ArchiveSpec(**spec_kwargs), SNAPSHOT_MS)
    return archive


def run_streaming_archive(
    spark: SparkSession, data_dir: str, log_name: str, **spec_kwargs
) -> Archive:
    """Stream a log table into a new archive until the stream has caught up."""
    archive = create_archive(spark)
    StreamArchiver(archive, ArchiveSpec(**spec_kwargs), in_order=False).run(
        stream_table(spark, data_dir, log_name)
    )
    return archive


def run_groups_until_caught_up(
    spark: SparkSession, groups: Mapping[str, Mapping], **shared_config
) -> list[Group]:
    """Start the configured consumer groups under a new root folder and run them until they have caught up."""
    consumer_groups = load_groups(
        spark,
        {
            "root": new_checkpoint_path(spark, "archive"),
            "groups": groups,
            **shared_config,
        },
    )
    ArchiverService(consumer_groups).run()
    return consumer_groups


def build_source_config(data_dir: str, log_name: str = "json_log") -> dict[str, str]:
    """Build the ``source`` config for a log table."""
    return {"location": f"{data_dir}/{log_name}.parquet"}


def load_registry(
    spark: SparkSession, data_dir: str, schema_format: str
) -> SchemaRegistry:
    """Load the schema registry for the given format."""
    return SchemaRegistry(read_table(spark, data_dir, "payload_schemas"), schema_format)


def run_per_log(
    spark: SparkSession, log_names: Collection[str], job: Callable[[str], DataFrame]
) -> DataFrame:
    """Run a job on each log in parallel and union the results, with the log name in a leading ``source`` column."""
    return union_all(
        in_parallel(
            spark,
            lambda log_name: job(log_name).select(lit(log_name).alias("source"), "*"),
            log_names,
        )
    )


def read_committed_log(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    """Read the JSON log messages that a consumer group has committed."""
    committed_offsets = get_committed_offsets(
        read_table(spark, data_dir, "offset_commits"), group
    )
    return filter_committed(
        read_table(spark, data_dir, "json_log"), SideTable(committed_offsets)
    )


def read_stored_and_quarantined(archive: Archive) -> DataFrame:
    """Read all records in an archive, setting ``folder`` to ``quarantine`` for rejected messages."""
    return union_all(
        [archive.read(), archive.quarantine().withColumn("folder", lit("quarantine"))]
    )


def payload_md5() -> Column:
    """Return an MD5 checksum column for verifying payload integrity."""
    return md5("payload").alias("payload_md5")


def read_payload_digests(archive: Archive) -> DataFrame:
    """Read the key columns, folder and payload checksum of each archived message."""
    return archive.read().select(*MESSAGE_KEYS, "folder", payload_md5())
