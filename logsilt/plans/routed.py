"""Plans that archive raw messages, partitioned by their content."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    sha2,
    unhex,
    when,
)

from logsilt.functions import json_values as J
from logsilt.functions.basics import lower_hex, payload_size
from logsilt.functions.paths import TimeLayout, offset_folder
from logsilt.model import MESSAGE_KEYS, SHARD_KEYS
from logsilt.operators import event_time, routing
from logsilt.operators.messages import chain_steps, parse_json
from logsilt.operators.naming import DestinationConfig, PathTemplate
from logsilt.operators.routing import partition_by_time
from logsilt.operators.traffic import summarize_folders, summarize_offsets
from logsilt.plans.common import (
    run_batch_archive,
    route_json_by_day,
    route_json_by_hour,
    read_stored_and_quarantined,
    read_payload_digests,
    run_streaming_archive,
)
from logsilt.session import union_all
from logsilt.sinks.raw_formats import TextFiles
from logsilt.sinks.table_formats import ParquetFiles
from logsilt.sources.tables import read_log, read_table

LOCAL_TIME_FIELDS = ("text_time", "synced")
LOCAL_DATES = TimeLayout(zone="Asia/Kolkata", prefixes=[""])
TYPE_PREFIXES = {
    "session_summary": "summary",
    "day_summary": "summary",
    "purchase": "money",
    "refund": "money",
}
ACCESS_LINE_PATTERN = "^[^ ]+ [^ ]+ ([^ ]+) .*$"


def json_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the JSON log as Parquet partitioned by event date, and summarize stored and quarantined messages."""
    archive = run_batch_archive(
        read_log(spark, data_dir), ParquetFiles(), route=route_json_by_day
    )
    return summarize_folders(read_stored_and_quarantined(archive))


def json_hourly_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON log into hourly partitions. Late messages go to a new file in their event-time partition."""
    return read_payload_digests(
        run_streaming_archive(spark, data_dir, "json_log", route=route_json_by_hour)
    )


def thrift_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the Thrift log into daily partitions using the timestamp in field 1."""
    route = chain_steps(event_time.time_from_thrift, partition_by_time)
    return read_payload_digests(
        run_streaming_archive(spark, data_dir, "thrift_log", route=route)
    )


def msgpack_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the MessagePack log into daily partitions using each map's timestamp entry."""
    route = chain_steps(event_time.time_from_msgpack, partition_by_time)
    return read_payload_digests(
        run_batch_archive(read_table(spark, data_dir, "msgpack_log"), route=route)
    )


def iso_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the JSON log, partitioned by the UTC date of a required ISO 8601 field."""
    parse_event_time = partial(event_time.time_from_iso, field="time")
    archive = run_batch_archive(
        read_log(spark, data_dir),
        route=chain_steps(parse_event_time, partition_by_time),
    )
    return parse_event_time(archive.read()).select(*MESSAGE_KEYS, "event_ms", "folder")


def date_pattern_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamps with a custom datetime pattern and archive into year, month and day partitions."""
    layout = TimeLayout(prefixes=[""], formats=["'yr='yyyy'/mo='MM'/dy='dd"])
    route = chain_steps(
        partial(
            event_time.time_from_pattern,
            field="text_time",
            pattern="yyyy-MM-dd HH:mm:ss",
        ),
        partial(partition_by_time, layout=layout, undated="dt=1970-01-01"),
    )
    return summarize_folders(
        run_batch_archive(read_log(spark, data_dir), route=route).read()
    )


def access_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive access logs as gzipped text, partitioned by day using the epoch timestamp in the third field."""
    route = chain_steps(
        partial(event_time.time_from_regex, pattern=ACCESS_LINE_PATTERN),
        partition_by_time,
    )
    lines = run_batch_archive(
        read_table(spark, data_dir, "text_log"),
        TextFiles(compression="gzip"),
        route=route,
    ).read()
    by_folder = lines.groupBy(*SHARD_KEYS, "folder")
    return by_folder.agg(
        F.sum(payload_size() + 1).alias("n_bytes"), count("*").alias("n_lines")
    )


def split_by_type_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the JSON log, partitioned by message type and then by day. Types may contain any characters."""
    route = chain_steps(
        partial(parse_json, fields=["type", event_time.TIME_FIELD]),
        partial(event_time.time_from_json, required=True),
        partial(routing.partition_by_field, field="type"),
        partition_by_time,
    )
    archived_df = run_batch_archive(read_log(spark, data_dir), route=route).read()
    return archived_df.selectExpr(
        *MESSAGE_KEYS, "segments[0] AS event_type", "segments[1] AS folder"
    )


def mapped_prefix_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every message, partitioned by a prefix mapped from its type and by local date."""
    route = chain_steps(
        partial(parse_json, fields=["type", *LOCAL_TIME_FIELDS]),
        partial(event_time.time_from_first_of, fields=LOCAL_TIME_FIELDS),
        partial(
            routing.partition_by_mapping,
            field="type",
            mapping=TYPE_PREFIXES,
            default="raw",
        ),
        partial(partition_by_time, layout=LOCAL_DATES, undated="raw/1970-01-01"),
    )
    return (
        run_batch_archive(read_log(spark, data_dir), route=route)
        .read()
        .select(*MESSAGE_KEYS, "folder")
    )


def channel_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every message, partitioned by sanitized channel name (from either of two paths) and local date."""
    route = chain_steps(
        partial(parse_json, fields=["context", "dimensions", *LOCAL_TIME_FIELDS]),
        partial(event_time.time_from_first_of, fields=LOCAL_TIME_FIELDS),
        partial(
            routing.partition_by_channel,
            paths=["context.channel", "dimensions.channel"],
        ),
        partial(partition_by_time, layout=LOCAL_DATES, undated="1970-01-01"),
    )
    return (
        run_batch_archive(read_log(spark, data_dir), route=route)
        .read()
        .select(*MESSAGE_KEYS, "folder")
    )


def templated_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive by day with a custom path template, switching to a new storage root at a cutover date."""
    template = PathTemplate(
        "{topic}/{partition}/{currentDate}-{kafkaPartition}-{fmOffset}"
    )
    destinations = DestinationConfig(
        "lake1", cutover=date(2024, 11, 1), after_cutover="lake2", spread=True
    )
    archive = run_batch_archive(
        read_log(spark, data_dir),
        route=route_json_by_day,
        template=template,
        destinations=destinations,
    )
    return summarize_offsets(archive.read(), ["path"])


def by_status_class(log: DataFrame) -> DataFrame:
    """Partition access log lines by HTTP status class, then by offset, as an example of a custom router."""
    digit = regexp_extract(
        col("payload").cast("string"), r'\A[^"]*"[^"]*" (\d)\d\d ', 1
    )
    status = concat(lit("status="), nullif(digit, lit("")), lit("xx"))
    return routing.partition_by_levels(
        log, array(status, offset_folder()), "no status follows the request"
    )


def custom_router_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the text log with a custom router, quarantining lines that cannot be routed."""
    return read_payload_digests(
        run_batch_archive(
            read_table(spark, data_dir, "text_log"), route=by_status_class
        )
    )


def drop_heartbeats_and_hash_keys(log: DataFrame) -> DataFrame:
    """Drop heartbeats and empty payloads, and hash keys. Also parse the time field to avoid reparsing in the route."""
    parsed_df = parse_json(
        log.where(payload_size() > 0), ["type", event_time.TIME_FIELD]
    )
    filtered_df = parsed_df.where(
        ~J.string(J.field(col("json"), "type")).eqNullSafe("heartbeat")
    )
    return filtered_df.withColumn(
        "msg_key", when(octet_length("msg_key") > 0, unhex(sha2("msg_key", 256)))
    )


def transformed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive with a custom transform and report whether each message was written, quarantined or filtered."""
    log = read_log(spark, data_dir)
    archive = run_batch_archive(
        log, route=route_json_by_day, transform=drop_heartbeats_and_hash_keys
    )
    key_hex = lower_hex("msg_key").alias("key_hex")
    written_df = archive.read().select(
        *MESSAGE_KEYS, lit("written").alias("outcome"), "folder", key_hex
    )
    outcomes = union_all(
        [
            written_df,
            archive.quarantine().select(
                *MESSAGE_KEYS, lit("quarantined").alias("outcome")
            ),
        ]
    )
    return (
        log.select(*MESSAGE_KEYS)
        .distinct()
        .join(outcomes, list(MESSAGE_KEYS), "left")
        .fillna("filtered", ["outcome"])
    )
