"""Offset-level reconciliation of a log, its raw backup and its parsed archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    first,
    greatest,
    lit,
    struct,
)

from logsilt.functions.basics import binary_or_empty, payload_digest
from logsilt.model import MESSAGE_KEYS, SHARD_KEYS
from logsilt.operators.audits import deduplicate_with_counts
from logsilt.operators.listing import filter_data_files
from logsilt.operators.messages import Step, select_per_message
from logsilt.operators.offsets import (
    get_committed_offsets,
    filter_committed,
    with_is_committed,
)
from logsilt.operators.side_tables import SideTable

_CONTENT_COLUMNS = ("msg_key", "payload", "broker_ts")


def reconcile_groups(
    records: DataFrame,
    commits: DataFrame,
    backup_group: str,
    parsed_group: str,
    parse: Step,
) -> DataFrame:
    """Return discrepancies between two consumer groups' archives, for offsets that both have committed.

    An offset found only in the backup is reported as ``skipped`` if ``parse`` rejects it, otherwise ``lost``.
    An offset found only in the parsed archive is reported as ``no_backup``, and a payload mismatch as ``differs``.
    """
    offsets_by_shard = get_committed_offsets(
        commits.where(col("consumer_group").isin(backup_group, parsed_group))
    ).groupBy(*SHARD_KEYS)
    min_offsets = offsets_by_shard.agg(
        F.min("committed_count").alias("committed_count"), count("*").alias("n_groups")
    )
    common_offsets = SideTable(min_offsets.where("n_groups = 2"))

    def get_committed_records(root: str) -> DataFrame:
        return filter_committed(
            filter_data_files(records, root), common_offsets
        ).withColumn("digest", payload_digest())

    backup_records = deduplicate_with_counts(
        parse(get_committed_records(backup_group)),
        MESSAGE_KEYS,
        "path",
        "digest",
        "error",
    ).alias("kept")
    parsed_records = deduplicate_with_counts(
        get_committed_records(parsed_group), MESSAGE_KEYS, "path", "digest"
    ).alias("routed")
    finding = expr(
        """CASE WHEN routed.path IS NULL THEN if(kept.error IS NULL, 'lost', 'skipped')
                WHEN kept.path IS NULL THEN 'no_backup'
                WHEN kept.digest != routed.digest THEN 'differs' END"""
    )
    compared = backup_records.join(parsed_records, list(MESSAGE_KEYS), "full").select(
        *MESSAGE_KEYS,
        finding.alias("finding"),
        col("kept.path").alias(f"{backup_group}_path"),
        col("routed.path").alias(f"{parsed_group}_path"),
    )
    return compared.where("finding IS NOT NULL")


def reconcile_log(
    log: DataFrame, backup_records: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Count pending, lost, altered, duplicated and intact messages per shard of the backed-up topics."""
    messages = with_is_committed(
        _filter_backed_up_topics(log, backup_records), SideTable(committed_offsets)
    )
    source_digests = select_per_message(
        messages, is_committed=col("is_committed"), digest=payload_digest()
    )
    backup_by_message = backup_records.withColumn("digest", payload_digest()).groupBy(
        *MESSAGE_KEYS
    )
    backup_stats = backup_by_message.agg(
        count("*").alias("n_copies"),
        F.min("digest").alias("least"),
        F.max("digest").alias("greatest"),
    )
    state = expr("""CASE WHEN NOT is_committed THEN 'pending'
                WHEN n_copies IS NULL THEN 'lost'
                WHEN least != digest OR greatest != digest THEN 'altered'
                WHEN n_copies > 1 THEN 'doubled'
                ELSE 'intact' END""")
    states = ("pending", "lost", "altered", "doubled", "intact")
    classified = source_digests.join(
        backup_stats, list(MESSAGE_KEYS), "left"
    ).withColumn("state", state)
    return classified.groupBy(*SHARD_KEYS).agg(
        *(count_if(col("state") == name).alias(f"n_{name}") for name in states),
        expr("min(msg_offset) FILTER (WHERE state NOT IN ('pending', 'intact'))").alias(
            "first_fault"
        ),
    )


def merge_log_into_backup(
    log: DataFrame, backup_records: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Upsert the log's committed messages into the backup records, returning one record per offset.

    The ``action`` column shows whether a record was ``inserted`` from the log, ``replaced`` by it or ``kept``.
    """
    source = filter_committed(
        _filter_backed_up_topics(log, backup_records), SideTable(committed_offsets)
    )
    content_columns = [
        binary_or_empty(name).alias(name) if name == "payload" else name
        for name in _CONTENT_COLUMNS
    ]
    combined = source.select(
        *MESSAGE_KEYS, struct(*content_columns).alias("sent")
    ).unionByName(
        backup_records.select(
            *MESSAGE_KEYS, struct("path", "record_no", *content_columns).alias("stored")
        ),
        allowMissingColumns=True,
    )
    merged = combined.groupBy(*MESSAGE_KEYS).agg(
        first("sent", ignorenulls=True).alias("sent"),
        F.min("stored").alias("stored"),
        greatest(count("stored") - 1, lit(0)).alias("dropped_copies"),
    )
    action = "if(stored IS NULL, 'inserted', if(sent.payload != stored.payload, 'replaced', 'kept'))"
    return merged.withColumn("action", expr(action)).selectExpr(
        *MESSAGE_KEYS,
        *(
            f"if(action = 'kept', stored.{name}, sent.{name}) AS {name}"
            for name in _CONTENT_COLUMNS
        ),
        "action",
        "dropped_copies",
    )


def _filter_backed_up_topics(log: DataFrame, backup_records: DataFrame) -> DataFrame:
    return SideTable(backup_records.select("topic").distinct()).join_to(
        log, ["topic"], "semi", salt_by="msg_offset"
    )
