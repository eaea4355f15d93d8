"""Dry runs that preview a subscription, timestamp parser, layout or batch limit without archiving anything."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnull,
    lit,
    when,
)

from logsilt.functions.basics import payload_size
from logsilt.functions.paths import DAYS, TimeLayout
from logsilt.model import HOUR_MS, MESSAGE_KEYS, SHARD_KEYS
from logsilt.operators import batching, event_time, routing
from logsilt.operators.batching import BatchLimits
from logsilt.operators.messages import (
    Subscription,
    parse_json,
    select_per_message,
    split_rejects,
)
from logsilt.operators.traffic import summarize_offsets
from logsilt.plans import SNAPSHOT_MS
from logsilt.plans.routed import LOCAL_TIME_FIELDS
from logsilt.session import in_parallel
from logsilt.sources.tables import read_log, read_table

SUBSCRIPTIONS = {
    "filter": Subscription(include=r"app\.events|web\..*"),
    "blacklist": Subscription(exclude=r"test\..*|.*\.retry"),
    "list": Subscription(
        include=r"app\..*", topics=["billing.charges", "webhooks", "no.such.topic"]
    ),
}


def select_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic for the topics matched by each subscription: a pattern, a blacklist and an explicit list."""
    by_shard = select_per_message(
        read_table(spark, data_dir, "json_log"), size=payload_size()
    ).groupBy(*SHARD_KEYS)
    by_topic = by_shard.agg(count("*").alias("n"), F.sum("size").alias("size")).groupBy(
        "topic"
    )
    totals = by_topic.agg(
        count("*").alias("n_shards"),
        F.sum("n").alias("n_messages"),
        F.sum("size").alias("n_bytes"),
    )
    matches = array(
        *(
            when(subscription.keeps(), name)
            for name, subscription in SUBSCRIPTIONS.items()
        )
    )
    return totals.select(explode(array_compact(matches)).alias("subscription"), "*")


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarantine reasons and their offset ranges per shard, for troubleshooting before a replay."""
    rejected_df = split_rejects(event_time.time_from_json(read_log(spark, data_dir)))[1]
    return summarize_offsets(
        select_per_message(rejected_df, reason=col("error")), [*SHARD_KEYS, "reason"]
    )


def nested_json_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time in ``meta.created``, read once as a nested path and once as a plain name."""
    log = parse_json(read_log(spark, data_dir), ["meta", "meta.created"])
    nested_df = event_time.time_from_json(
        log, "meta.created", separator="."
    ).withColumnRenamed("event_ms", "nested_ms")
    combined_df = event_time.time_from_json(nested_df, "meta.created")
    return select_per_message(
        combined_df, nested_ms=col("nested_ms"), flat_ms=col("event_ms")
    )


def thrift_i32_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract event time from Thrift field 5 (i32) without requiring the full schema."""
    log = read_table(spark, data_dir, "thrift_log")
    return _select_event_time_and_day(
        event_time.time_from_thrift(log, field_id=5, field_type="i32", unit="s")
    )


def protobuf_first_field_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract event time from the first field of binary Protobuf messages without a schema."""
    log = read_table(spark, data_dir, "proto_log").where("topic != 'trips.partner'")
    return _select_event_time_and_day(event_time.time_from_first_varint(log))


def zoned_minute_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview custom-prefixed minute partitions in New York time. The repeated DST hour reuses the same partitions."""
    layout = TimeLayout(
        "minute", "America/New_York", ["day=", "h=", "m="], ["yyyy/MM/dd", "HH", "mm"]
    )
    valid_df = event_time.time_from_json(read_log(spark, data_dir)).where(
        "error IS NULL"
    )
    event_ms = col("event_ms")
    by_folder = select_per_message(valid_df, event_ms=event_ms).groupBy(
        "topic", layout.folder(event_ms).alias("folder")
    )
    return by_folder.agg(
        count("*").alias("n_messages"),
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"),
    )


def tenant_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's partition values in a multi-tenant layout: tenant, event type, date and channel."""
    routed_df = (
        read_log(spark, data_dir)
        .withColumn("clock_ms", lit(SNAPSHOT_MS))
        .transform(
            parse_json, ["data", "type", "legacy_type", "context", *LOCAL_TIME_FIELDS]
        )
        .transform(event_time.time_from_first_of, LOCAL_TIME_FIELDS)
        .transform(routing.partition_by_tenant, "data.tenant", ["type", "legacy_type"])
        .transform(routing.partition_by_time, TimeLayout(prefixes=[""]))
        .transform(routing.partition_by_channel, ["context.channel"])
    )
    levels = when(isnull("error"), col("segments"))
    return select_per_message(
        routed_df,
        tenant=levels[0],
        event_type=levels[1],
        event_date=levels[2],
        channel=levels[3],
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message to a deterministic batch by size limit and, separately, by time span limit."""
    log = read_table(spark, data_dir, "json_log")
    strategies = {
        "size": (log, BatchLimits(max_bytes=10_000)),
        "span": (
            log.where(batching.has_broker_time()),
            BatchLimits(max_span_ms=HOUR_MS),
        ),
    }

    def apply_strategy(name: str) -> DataFrame:
        messages, limits = strategies[name]
        batched_df = batching.assign_batches(
            batching.batch_items(messages).distinct(), limits
        )
        return batched_df.selectExpr(
            *MESSAGE_KEYS, f"first_offset AS {name}_batch", f"closed AS {name}_closed"
        )

    by_size, by_span = in_parallel(spark, apply_strategy, strategies)
    return by_size.join(by_span, list(MESSAGE_KEYS), "left")


def _select_event_time_and_day(df: DataFrame) -> DataFrame:
    return select_per_message(df, event_ms=col("event_ms")).withColumn(
        "folder", DAYS.folder(col("event_ms"))
    )
