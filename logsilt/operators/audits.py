"""Consistency checks for archived records. Failed checks are reported as rows, never as exceptions.

``records`` has one row per stored record with its ``path``, ``record_no``, ``msg_offset`` and
``payload``. Rows whose path is not a data file are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    sort_array,
    split_part,
    struct,
    when,
)

from logsilt.functions.basics import payload_digest
from logsilt.functions.paths import escaped_path, extension_of, file_name
from logsilt.model import ROOT_SHARD_KEYS, SHARD_KEYS
from logsilt.operators.listing import filter_data_files
from logsilt.operators.messages import Step
from logsilt.operators.scans import forward_fill
from logsilt.operators.side_tables import SideTable

_ROOT_OFFSET_KEYS = (*ROOT_SHARD_KEYS, "msg_offset")


def to_audit_records(archived: DataFrame, root: str) -> DataFrame:
    """Convert ``Archive.read`` output to audit records: one row per message, with its canonical file path."""
    messages = (
        archived.where("element_no = 0")
        if "element_no" in archived.columns
        else archived
    )
    folder = escaped_path(array_prepend("segments", col("topic")))
    path = concat(
        lit(f"{root}/"), folder, lit("/"), file_name(), extension_of(col("path"))
    )
    record_no = col("record_no" if "record_no" in archived.columns else "msg_offset")
    content_columns = [
        name
        for name in ("msg_offset", "msg_key", "payload", "broker_ts", "headers")
        if name in archived.columns
    ]
    origin = struct("topic", "segments").alias("origin")
    return messages.select(
        path.alias("path"), record_no.alias("record_no"), origin, *content_columns
    )


def deduplicate_with_counts(
    records: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Deduplicate on ``keys``, keeping ``columns`` of the first row by path and record number, and add ``n_copies``."""
    sortable_record = struct(*dict.fromkeys(("path", "record_no", *columns)))
    grouped = records.groupBy(*keys).agg(
        F.min(sortable_record).alias("_first"), count("*").alias("n_copies")
    )
    return grouped.select(*keys, *(f"_first.{name}" for name in columns), "n_copies")


def audit_counts(records: DataFrame) -> DataFrame:
    """Check that each batch's record count, across all its files, equals the offset difference to the next batch."""
    files = filter_data_files(records.groupBy("path").count())
    batches = files.groupBy(*ROOT_SHARD_KEYS, "batch_offset").agg(
        count("*").alias("n_files"), F.sum("count").alias("n_records")
    )
    offset = col("batch_offset")
    actual = col("n_records")
    expected = col("expected")
    with_next_batch = forward_fill(
        batches, ROOT_SHARD_KEYS, -offset, {"next_batch": offset}
    )
    verdict = (
        when(actual < expected, "short")
        .when(actual > expected, "surplus")
        .when(actual == expected, "ok")
    )
    return with_next_batch.withColumn("expected", col("next_batch") - offset).select(
        *ROOT_SHARD_KEYS,
        offset,
        "n_files",
        actual,
        expected,
        verdict.otherwise("last").alias("verdict"),
    )


def audit_ledger(archived: DataFrame, files: DataFrame) -> DataFrame:
    """Check that each committed file still contains as many records as were written to it.

    Unlike ``audit_counts``, this has no false positives from compacted topics or filtered and quarantined messages.
    """
    messages = (
        archived.where("ifnull(element_no, 0) = 0")
        if "element_no" in archived.columns
        else archived
    )
    actual_counts = messages.groupBy("path").agg(count("*").alias("n_records"))
    joined = files.join(actual_counts, "path", "left").fillna(0, ["n_records"])
    # The original record count of an adopted file is unknown, so it always passes.
    passed = expr("n_records = coalesce(n_messages, n_records)")
    return joined.select(
        "path", *SHARD_KEYS, "n_messages", "n_records", passed.alias("passed")
    )


def covering_files(files: DataFrame, start: int, end: int) -> DataFrame:
    """Prune one archive's files, by file name, to those that may contain offsets in ``[start, end)``."""
    offset = col("batch_offset")
    first_batches = SideTable(
        files.where(offset <= start)
        .groupBy(*SHARD_KEYS)
        .agg(F.max(offset).alias("first_batch"))
    )
    candidates = first_batches.join_to(
        files.where(offset < end), SHARD_KEYS, salt_by="path"
    )
    return candidates.where("batch_offset >= coalesce(first_batch, 0)").drop(
        "first_batch"
    )


def audit_offset_range(records: DataFrame, start: int, end: int) -> DataFrame:
    """Aggregate ``audit_counts`` per shard over the batches that overlap the offset range ``[start, end)``."""
    offset = col("batch_offset")
    next_batch = offset + col("expected")
    overlapping = audit_counts(records).where(
        (offset < end) & (next_batch.isNull() | (next_batch > start))
    )
    return overlapping.groupBy(*ROOT_SHARD_KEYS).agg(
        F.min(offset).alias("first_batch"),
        F.max(offset).alias("last_batch"),
        count("*").alias("n_batches"),
        F.sum("n_records").alias("n_records"),
        count_if(_has_count_mismatch() & (next_batch < end)).alias("bad_batches"),
    )


def audit_duplicates(records: DataFrame) -> DataFrame:
    """Report duplicate offsets within each root, the files containing them, and whether their payloads match."""
    by_offset = (
        filter_data_files(records)
        .withColumn("digest", payload_digest())
        .groupBy(*_ROOT_OFFSET_KEYS)
    )
    return by_offset.agg(
        count("*").alias("n_copies"),
        sort_array(collect_set("path")).alias("paths"),
        (F.min("digest") == F.max("digest")).alias("payloads_agree"),
    ).where("n_copies > 1")


def audit_gaps(records: DataFrame) -> DataFrame:
    """Report missing offset ranges within each shard, with the files before and after each gap."""
    offset = col("msg_offset")
    previous = col("previous")
    distinct_offsets = (
        filter_data_files(records)
        .groupBy(*_ROOT_OFFSET_KEYS)
        .agg(F.min("path").alias("path"))
    )
    with_previous = forward_fill(
        distinct_offsets,
        ROOT_SHARD_KEYS,
        offset,
        {"previous": offset, "path_before": col("path")},
    )
    return with_previous.where(offset - previous > 1).select(
        *ROOT_SHARD_KEYS,
        (previous + 1).alias("gap_start"),
        (offset - 1).alias("gap_end"),
        (offset - previous - 1).alias("n_missing"),
        "path_before",
        col("path").alias("path_after"),
    )


def verify(
    records: DataFrame, topic: str | None = None, expected_total: int | None = None
) -> DataFrame:
    """Audit each root and shard; ``passed`` means no batch count mismatches, duplicates or gaps.

    Checks all topics unless ``topic`` is given. If ``expected_total`` is given and differs from the
    number of records checked, every shard fails.
    """
    if topic is not None:
        records = records.where(split_part("path", lit("/"), lit(2)) == topic)
    data_records = filter_data_files(records)
    batches_by_shard = audit_counts(records).groupBy(*ROOT_SHARD_KEYS)
    batch_stats = batches_by_shard.agg(
        F.sum("n_files").alias("n_files"),
        count("*").alias("n_batches"),
        F.sum("n_records").alias("n_records"),
        count_if(_has_count_mismatch()).alias("bad_batches"),
    )
    offsets_by_shard = (
        data_records.groupBy(*_ROOT_OFFSET_KEYS).count().groupBy(*ROOT_SHARD_KEYS)
    )
    offset_stats = offsets_by_shard.agg(
        expr("count_if(count > 1)").alias("doubled_offsets"),
        expr("max(msg_offset) - min(msg_offset) - (count(*) - 1)").alias(
            "missing_offsets"
        ),
    )
    shard_stats = batch_stats.join(offset_stats, list(ROOT_SHARD_KEYS))
    total_matches = True
    if expected_total is not None:
        shard_stats = SideTable(shard_stats, costly=True).rows
        total_matches = shard_stats.agg(F.sum("n_records")).first()[0] == expected_total
    is_consistent = expr("greatest(bad_batches, doubled_offsets, missing_offsets) = 0")
    return shard_stats.withColumn("passed", is_consistent & lit(total_matches))


def misrouted_records(records: DataFrame, root: str, route: Step) -> DataFrame:
    """Rerun routing on a root's records and report the files that contain rejected or misrouted records."""
    is_rejected = isnotnull("error")
    expected_folder = escaped_path(col("segments"))
    routed = route(filter_data_files(records, root)).withColumn(
        "belongs", when(~is_rejected, expected_folder)
    )
    is_misrouted = col("belongs") != col("folder")
    files = routed.groupBy("path").agg(
        count("*").alias("n_records"),
        count_if(is_misrouted).alias("n_misrouted"),
        count_if(is_rejected).alias("n_unparsable"),
        F.min(when(is_misrouted | is_rejected, col("msg_offset"))).alias(
            "first_bad_offset"
        ),
        sort_array(collect_set(when(is_misrouted, col("belongs")))).alias(
            "right_folders"
        ),
    )
    return files.where("first_bad_offset IS NOT NULL")


def _has_count_mismatch() -> Column:
    return col("n_records") != col("expected")
