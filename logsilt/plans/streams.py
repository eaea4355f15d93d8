"""Tables maintained by streaming queries. Each plan processes all available data and returns its table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, transform, unix_millis

from logsilt.functions.basics import lower_hex, payload_size
from logsilt.model import HOUR_MS, MESSAGE_KEYS
from logsilt.operators.batching import BatchLimits
from logsilt.plans import SNAPSHOT_MS
from logsilt.plans.common import payload_md5, run_per_log
from logsilt.plans.monitoring import SCORE_LIMITS
from logsilt.session import new_checkpoint_path
from logsilt.sources.tables import LOGS, stream_table
from logsilt.streaming.messages import MessageTable, TrafficTable
from logsilt.streaming.offsets import LagTable, OffsetTable
from logsilt.streaming.shards import BatchTable, ErrorBudgetTable


def read_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every log in size-limited micro-batches and return deduplicated messages with a common schema."""

    def consume_log(log: str) -> DataFrame:
        return MessageTable(spark, new_checkpoint_path(spark, log)).catch_up(
            stream_table(spark, data_dir, log)
        )

    headers = transform(
        "headers",
        lambda h: concat_ws("", h.header_key, lit("="), lower_hex(h.header_value)),
    )
    return run_per_log(spark, LOGS, consume_log).select(
        "source",
        *MESSAGE_KEYS,
        lower_hex("msg_key").alias("key_hex"),
        payload_size().alias("n_bytes"),
        payload_md5(),
        unix_millis("broker_ts").alias("broker_ms"),
        headers.alias("header_list"),
    )


def stream_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stream's closed deterministic batches. Open batches persist across micro-batches and restarts."""
    table = BatchTable(
        spark,
        new_checkpoint_path(spark, "batches"),
        BatchLimits(max_bytes=10_000, max_span_ms=36 * HOUR_MS),
    )
    return table.catch_up(stream_table(spark, data_dir, "json_log", max_bytes=None))


def stream_error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each shard of a stream halts because its parse failures exceed an error budget."""
    table = ErrorBudgetTable(spark, new_checkpoint_path(spark, "budgets"), SCORE_LIMITS)
    return table.catch_up(stream_table(spark, data_dir, "json_log", max_bytes=None))


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, parse errors and bytes per topic in hourly windows."""
    return TrafficTable(spark, new_checkpoint_path(spark, "traffic")).catch_up(
        stream_table(spark, data_dir, "json_log")
    )


def stream_offset_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the commit stream into a table of current committed offsets."""
    return OffsetTable(spark, new_checkpoint_path(spark, "offsets")).catch_up(
        stream_table(spark, data_dir, "offset_commits")
    )


def stream_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each consumer group's offset lag and stalled shards from the log and commit streams."""
    table = LagTable(
        spark, new_checkpoint_path(spark, "lag"), clock=lambda: SNAPSHOT_MS
    )
    return table.catch_up(
        stream_table(spark, data_dir, "json_log"),
        stream_table(spark, data_dir, "offset_commits"),
    )
