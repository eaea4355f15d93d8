"""Detect time partitions that are complete and will receive no more messages."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from logsilt.functions.paths import PERIOD_MS, TimeLayout
from logsilt.functions.times import floor_to, zone_offset_ms
from logsilt.model import HOUR_MS


def completion_watermark(
    progress: DataFrame, now_ms: int, delay_ms: int = HOUR_MS
) -> DataFrame:
    """Return, per consumer group and topic, the time up to which the archive is complete and the slowest shard.

    A shard's progress is the timestamp of its last committed message. The shard is idle, and treated as
    caught up to ``now_ms``, if its latest message has that same timestamp and is older than ``delay_ms``.
    Unlike a streaming watermark, this one tracks the slowest shard and never drops messages.
    """
    committed_ms = col("committed_ms")
    is_idle = (committed_ms == col("newest_ms")) & (now_ms - committed_ms > delay_ms)
    slowest_shard = F.min(
        struct(
            when(is_idle, now_ms).otherwise(committed_ms).alias("reached_ms"),
            "partition_no",
        )
    )
    timestamped = progress.where("committed_ms IS NOT NULL AND newest_ms IS NOT NULL")
    return timestamped.groupBy("consumer_group", "topic").agg(
        count("*").alias("n_shards"),
        count_if(is_idle).alias("n_idle"),
        (slowest_shard["reached_ms"] - delay_ms).alias("watermark_ms"),
        slowest_shard["partition_no"].alias("slowest_partition"),
    )


def lookback_periods(
    watermarks: DataFrame, layout: TimeLayout, lookback: int = 10
) -> DataFrame:
    """List the ``lookback`` periods before each topic's watermark, each with its ``folder`` and ``step`` number.

    Only periods that have ended are listed, including the day and hour parents of leaf partitions.
    They are numbered latest first, with parents before their children.
    """
    if lookback < 1:
        raise ValueError("the lookback is at least one period")
    watermark = col("watermark_ms")
    # Just before daylight saving time ends, the partitions of the repeated hour are not complete yet.
    utc_offset_ms = least(
        zone_offset_ms(watermark, layout.zone),
        zone_offset_ms(watermark + HOUR_MS, layout.zone),
    )
    periods_back = explode(sequence(lit(0), lit(lookback - 1)))
    steps = watermarks.select(
        "topic",
        (watermark + utc_offset_ms).alias("local_ms"),
        periods_back.alias("back"),
    )

    def build_period(granularity: str) -> Column:
        period_ms = lit(PERIOD_MS[granularity]).cast("bigint")
        end_ms = floor_to(col("local_ms"), period_ms) - col("back") * period_ms
        folder = replace(layout, granularity=granularity, zone="UTC").folder(
            end_ms - period_ms
        )
        return struct(
            end_ms.alias("end"), period_ms.alias("length"), folder.alias("folder")
        )

    periods = steps.select(
        "topic", inline(array(*map(build_period, list(PERIOD_MS)[: layout.depth])))
    )
    step = row_number().over(
        Window.partitionBy("topic").orderBy(desc("end"), desc("length"))
    )
    is_leaf = col("length") == PERIOD_MS[layout.granularity]
    ranked = periods.select(
        "topic", "folder", step.alias("step"), is_leaf.alias("is_leaf")
    )
    return ranked.where(col("step") <= lookback)


def completed_partitions(periods: DataFrame) -> DataFrame:
    """Return the lookback partitions that are ``present`` and precede the first ``marked`` one in ``step`` order.

    ``mark_order`` ranks them within each topic: oldest first, with children before their parents.
    """
    topic_window = Window.partitionBy("topic")
    existing = periods.where("present").withColumn(
        "marked", bool_or("marked").over(topic_window.orderBy("step"))
    )
    mark_order = row_number().over(topic_window.orderBy(desc("step"))).cast("bigint")
    return (
        existing.where("NOT marked")
        .withColumn("mark_order", mark_order)
        .drop("step", "present", "marked")
    )
