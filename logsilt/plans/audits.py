"""Archive audits: internal consistency checks, and reconciliation against the log and across consumer groups."""

from pyspark.sql import DataFrame, SparkSession

from logsilt.operators import audits, reconcile
from logsilt.operators.event_time import time_from_json
from logsilt.operators.listing import filter_data_files
from logsilt.operators.offsets import get_committed_offsets
from logsilt.plans.common import route_json_by_day
from logsilt.sources.tables import read_table


def verify_archive(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    expected_total: int | None = None,
) -> DataFrame:
    """Check each shard for batch count mismatches, duplicate offsets and missing offsets."""
    return audits.verify(_read_archive_records(spark, data_dir), topic, expected_total)


def audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each batch's record count matches the offset difference to the next batch."""
    return audits.audit_counts(_read_archive_records(spark, data_dir))


def audit_offset_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit only the batches covering offsets 10 million to 20 million, for example after an incident."""
    return audits.audit_offset_range(
        _read_archive_records(spark, data_dir), start=10_000_000, end=20_000_000
    )


def audit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate offsets and the files that contain them."""
    return audits.audit_duplicates(_read_archive_records(spark, data_dir))


def audit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges and the files before and after each gap."""
    return audits.audit_gaps(_read_archive_records(spark, data_dir))


def misrouted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily files affected by a parser bug by recomputing each record's partition folder."""
    return audits.misrouted_records(
        _read_archive_records(spark, data_dir), "daily", route_json_by_day
    )


def reconcile_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily archive with the backup, distinguishing lost messages from skipped ones."""
    commits = read_table(spark, data_dir, "offset_commits")
    return reconcile.reconcile_groups(
        _read_archive_records(spark, data_dir),
        commits,
        "backup",
        "daily",
        time_from_json,
    )


def reconcile_log_with_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each committed message still in the log appears in the backup exactly once and unchanged."""
    committed_offsets = get_committed_offsets(
        read_table(spark, data_dir, "offset_commits"), "backup"
    )
    backup_records = filter_data_files(_read_archive_records(spark, data_dir), "backup")
    return reconcile.reconcile_log(
        read_table(spark, data_dir, "json_log"), backup_records, committed_offsets
    )


def _read_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_records")
