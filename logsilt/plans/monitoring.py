"""Monitoring reports on log traffic and consumer group lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, min_by, unix_millis

from logsilt.functions.basics import payload_size
from logsilt.functions.times import floor_to
from logsilt.model import DAY_MS, GROUP_SHARD_KEYS, SHARD_KEYS
from logsilt.operators import error_budget as budget
from logsilt.operators import flush, offsets, progress, traffic
from logsilt.operators.event_time import time_from_json
from logsilt.operators.listing import filter_data_files
from logsilt.operators.messages import Subscription, select_per_message, select_topics
from logsilt.operators.side_tables import SideTable
from logsilt.plans import SNAPSHOT_MS
from logsilt.plans.common import run_per_log
from logsilt.session import new_checkpoint_path
from logsilt.sources.schemas import SchemaRegistry
from logsilt.sources.tables import LOGS, read_log, read_table

SCORE_LIMITS = (50, budget.FATAL_SCORE)


def progress_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag in offsets and seconds per consumer group and shard, and write a metrics table for export."""
    log = select_topics(
        read_table(spark, data_dir, "json_log"), Subscription(exclude=r".*\.retry")
    )
    progress_df = progress.compute_shard_progress(
        log, read_table(spark, data_dir, "offset_commits")
    )
    metrics = progress.compute_lag_metrics(
        progress_df, SNAPSHOT_MS, untimed_groups=["backup"]
    )
    location = new_checkpoint_path(spark, "metrics")
    metrics.write.parquet(location)
    return spark.read.schema(metrics.schema).parquet(location)


def lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's hourly lag over the last week to show when it fell behind."""
    log = read_table(spark, data_dir, "json_log")
    commits = read_table(spark, data_dir, "offset_commits")
    return progress.compute_lag_history(log, commits, SNAPSHOT_MS, n_ticks=7 * 24)


def start_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's starting offsets and report where retention has expired unread messages."""
    log = read_table(spark, data_dir, "json_log")
    commits = read_table(spark, data_dir, "offset_commits")
    return offsets.compute_start_positions(log, commits)


def due_for_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which shards of the ``daily`` and ``reload`` groups must flush their uncommitted messages now."""
    groups = ["daily", "reload"]
    committed_offsets = SideTable(
        offsets.get_committed_offsets(read_table(spark, data_dir, "offset_commits"))
    )
    log = read_log(spark, data_dir).withColumn("consumer_group", explode(lit(groups)))
    joined_df = committed_offsets.join_to(log, GROUP_SHARD_KEYS, salt_by="msg_offset")
    uncommitted_df = joined_df.where("msg_offset >= coalesce(committed_count, 0)")
    pending_df = select_per_message(
        time_from_json(uncommitted_df).where("error IS NULL"),
        consumer_group=col("consumer_group"),
        day=floor_to(col("event_ms"), DAY_MS),
        size=payload_size(),
        arrived_ms=coalesce(unix_millis("broker_ts"), lit(SNAPSHOT_MS)),
    )
    open_files = pending_df.groupBy(*GROUP_SHARD_KEYS, "day").agg(
        F.sum("size").alias("n_bytes"),
        min_by("arrived_ms", "msg_offset").alias("created_ms"),
    )
    policy = flush.FlushPolicy(
        max_bytes=10_000,
        max_age_seconds=3_600,
        max_open_files=100,
        mark_topics=r"billing\..*",
    )
    return flush.evaluate_flush_policy(open_files, policy, SNAPSHOT_MS)


def error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shard's decaying parse error score and the offsets where the archiver would warn or stop."""
    scores = budget.error_scores(time_from_json(read_log(spark, data_dir)))
    return budget.error_budget(scores, SCORE_LIMITS).selectExpr(
        *SHARD_KEYS,
        "score_limit",
        "last.n_failed AS n_failures",
        "peak_score",
        "last.score AS final_score",
        "first_over.msg_offset AS first_over_offset",
        "n_over",
    )


def traffic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages read, parse errors, bytes written, message sizes and daily files published per topic."""
    files = filter_data_files(read_table(spark, data_dir, "archive_listing"), "daily")
    return traffic.compute_traffic_stats(
        time_from_json(read_log(spark, data_dir)), files
    )


def message_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message size percentiles per topic, for alerting and tuning batch limits."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return run_per_log(
        spark,
        LOGS,
        lambda log: traffic.compute_size_percentiles(
            read_table(spark, data_dir, log), percentiles
        ),
    )


def lateness_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event-to-broker latency percentiles to check whether a one-hour finalization delay is enough."""
    timestamped_df = time_from_json(read_log(spark, data_dir))
    return traffic.compute_lateness_percentiles(
        timestamped_df, {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    )


def schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Avro schema versions that producers still use, including unregistered schema IDs."""
    schemas = read_table(spark, data_dir, "payload_schemas")
    framed_df = SchemaRegistry(schemas, "avro").framed_topics(
        read_table(spark, data_dir, "avro_log")
    )
    return traffic.compute_schema_usage(framed_df, schemas)
