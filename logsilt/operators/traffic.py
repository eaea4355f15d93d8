"""Log traffic statistics. Redelivered messages are counted once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    isnull,
    lit,
    percentile_approx,
    unix_millis,
    when,
)

from logsilt.functions.basics import payload_size
from logsilt.functions.binary import framed_schema_id
from logsilt.functions.times import floor_to
from logsilt.model import DAY_MS, HOUR_MS, MESSAGE_KEYS, SHARD_KEYS
from logsilt.operators.messages import select_per_message


def compute_traffic_stats(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Compute message, redelivery and error counts, valid payload sizes and published file totals per topic."""
    valid_size = when(isnull("error"), payload_size()).alias("size")
    messages_by_topic = (
        parsed.groupBy(*MESSAGE_KEYS, valid_size).count().groupBy("topic")
    )
    message_stats = messages_by_topic.agg(
        count("*").alias("n_messages"),
        expr("sum(count - 1)").alias("n_redelivered"),
        count_if(isnull("size")).alias("n_errors"),
        F.sum("size").alias("n_bytes"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
        avg("size").alias("mean_size"),
    )
    file_stats = files.groupBy("topic").agg(
        count("*").alias("n_files"), F.sum("size_bytes").alias("file_bytes")
    )
    counter_columns = [
        "n_messages",
        "n_redelivered",
        "n_errors",
        "n_bytes",
        "n_files",
        "file_bytes",
    ]
    return message_stats.join(file_stats, "topic", "full").fillna(0, counter_columns)


def compute_size_percentiles(
    log: DataFrame, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute the message count, maximum payload size and requested size percentiles per topic."""
    sizes_by_topic = select_per_message(log, size=payload_size()).groupBy("topic")
    return sizes_by_topic.agg(
        count("*").alias("n_messages"),
        F.max("size").alias("max_size"),
        *_approx_percentiles("size", percentiles),
    )


def compute_lateness_percentiles(
    events: DataFrame, percentiles: Mapping[str, float], delay_ms: int = HOUR_MS
) -> DataFrame:
    """Compute event-to-broker latency percentiles per topic, and count events that arrived after their day closed.

    Only includes messages with a valid, nonzero event time and a broker timestamp in milliseconds.
    """
    event_ms = col("event_ms")
    broker_ms = unix_millis("broker_ts")
    valid_events = events.where(
        isnull("error") & (event_ms != 0) & (broker_ms >= 10**12)
    )
    cutoff_ms = floor_to(event_ms, DAY_MS) + DAY_MS + delay_ms
    messages = select_per_message(
        valid_events, lateness=broker_ms - event_ms, after_close=broker_ms > cutoff_ms
    )
    return messages.groupBy("topic").agg(
        count("*").alias("n_messages"),
        count_if("after_close").alias("n_after_close"),
        *_approx_percentiles("lateness", percentiles),
    )


def compute_hourly_counters(parsed: DataFrame) -> DataFrame:
    """Compute message and error counts, and total and maximum valid payload size, per topic and broker hour."""
    hour_ms = floor_to(coalesce(unix_millis("broker_ts"), lit(0)), HOUR_MS)
    messages = select_per_message(
        parsed, hour_ms=hour_ms, size=when(isnull("error"), payload_size())
    )
    return messages.groupBy("topic", "hour_ms").agg(
        count("*").alias("n_messages"),
        count_if(isnull("size")).alias("n_errors"),
        coalesce(F.sum("size"), lit(0)).alias("n_bytes"),
        F.max("size").alias("max_size"),
    )


def compute_schema_usage(framed_log: DataFrame, schemas: DataFrame) -> DataFrame:
    """Summarize usage per topic and schema ID, with the schema's version in the topic's subject if registered."""
    messages = select_per_message(
        framed_log,
        schema_id=framed_schema_id(col("payload")),
        seen_ms=unix_millis("broker_ts"),
    )
    by_shard_and_schema = messages.where("schema_id IS NOT NULL").groupBy(
        *SHARD_KEYS, "schema_id"
    )
    shard_usage = by_shard_and_schema.agg(
        count("*").alias("n"), F.max("seen_ms").alias("seen_ms")
    )
    usage = shard_usage.groupBy("topic", "schema_id").agg(
        F.sum("n").alias("n_messages"),
        count("*").alias("n_shards"),
        F.max("seen_ms").alias("last_seen_ms"),
    )
    versions = schemas.where("schema_format = 'avro'").selectExpr(
        "subject",
        "schema_id",
        "version",
        "version = max(version) OVER (PARTITION BY subject) AS is_latest",
    )
    with_subjects = usage.withColumn("subject", concat("topic", lit("-value")))
    with_versions = with_subjects.join(versions, ["subject", "schema_id"], "left")
    return with_versions.fillna(False, ["is_latest"]).select(
        "topic",
        "schema_id",
        "version",
        "is_latest",
        "n_messages",
        "n_shards",
        "last_seen_ms",
    )


def summarize_offsets(
    records: DataFrame,
    keys: Sequence[str],
    count_as: str = "n_messages",
    **extra_aggs: Column,
) -> DataFrame:
    """Compute the record count, minimum and maximum offset, and any extra aggregates per key."""
    return records.groupBy(*keys).agg(
        count("*").alias(count_as),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        *(value.alias(name) for name, value in extra_aggs.items()),
    )


def summarize_folders(records: DataFrame, count_as: str = "n_messages") -> DataFrame:
    """Compute the record count, offset range and total payload bytes per shard and folder."""
    return summarize_offsets(
        records, [*SHARD_KEYS, "folder"], count_as, n_bytes=F.sum(payload_size())
    )


def _approx_percentiles(column: str, percentiles: Mapping[str, float]) -> list[Column]:
    """Return approximate percentiles from a single mergeable sketch, with a relative rank error of 0.0001."""
    values = percentile_approx(column, list(percentiles.values()), 10_000)
    return [values[index].alias(name) for index, name in enumerate(percentiles)]
