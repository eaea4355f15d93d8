"""Compute consumer group progress and lag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    get,
    isnull,
    lead,
    lit,
    sequence,
    sort_array,
    unix_millis,
    when,
)

from logsilt.functions.basics import div, evaluate_once, payload_size
from logsilt.model import GROUP_SHARD_KEYS, HOUR_MS, MESSAGE_KEYS, SECOND_MS, SHARD_KEYS
from logsilt.operators.event_time import time_from_json
from logsilt.operators.messages import Step, select_per_message
from logsilt.operators.offsets import get_committed_offsets
from logsilt.operators.side_tables import SideTable

_GROUP_TOPIC_KEYS = ("consumer_group", "topic")
_MAX_PUSHDOWN_OFFSETS = 10_000


def compute_shard_progress(
    log: DataFrame, commits: DataFrame, extract_event_time: Step = time_from_json
) -> DataFrame:
    """Return the offset and event time of the last committed and the latest message per group and shard.

    The time is null if ``extract_event_time`` rejects the message. Shards whose committed message is not
    in the log are omitted. Only these two messages are parsed for each group and shard.
    """
    latest_offsets = log.groupBy(*SHARD_KEYS).agg(F.max("msg_offset").alias("newest"))
    shard_offsets = get_committed_offsets(commits).join(
        latest_offsets, list(SHARD_KEYS)
    )
    lookups = shard_offsets.select(
        *GROUP_SHARD_KEYS,
        expr("stack(2, 'committed', committed_count - 1, 'newest', newest)"),
    )
    lookups = SideTable(lookups.toDF(*GROUP_SHARD_KEYS, "role", "msg_offset"))
    offsets = [
        str(row[0])
        for row in lookups.rows.select("msg_offset").take(_MAX_PUSHDOWN_OFFSETS + 1)
    ]
    if 0 < len(offsets) <= _MAX_PUSHDOWN_OFFSETS:
        # Unlike the join, an IN predicate is pushed down to the scan, which can then skip row groups.
        log = log.where(f"msg_offset IN ({', '.join(offsets)})")
    matched_messages = lookups.join_to(log, MESSAGE_KEYS, "inner")
    values = {"offset": col("msg_offset"), "ms": when(isnull("error"), col("event_ms"))}
    aggregates = [
        F.max(when(col("role") == role, value)).alias(f"{role}_{name}")
        for role in ("committed", "newest")
        for name, value in values.items()
    ]
    return (
        extract_event_time(matched_messages)
        .groupBy(*GROUP_SHARD_KEYS)
        .agg(*aggregates)
        .where("committed_offset IS NOT NULL")
    )


def compute_lag_metrics(
    progress: DataFrame, now_ms: int, untimed_groups: Sequence[str] = ()
) -> DataFrame:
    """Convert ``compute_shard_progress`` output to ``lag.offsets`` and ``lag.seconds`` metrics, which can be negative.

    ``untimed_groups`` do not read payloads, so their lag in seconds is always 0.
    """
    is_untimed = col("consumer_group").isin(list(untimed_groups))
    lag_seconds = when(is_untimed, 0).otherwise(
        div(col("newest_ms") - col("committed_ms"), SECOND_MS)
    )
    lag_offsets = col("newest_offset") - col("committed_offset")
    metrics = create_map(
        lit("lag.offsets"), lag_offsets, lit("lag.seconds"), lag_seconds
    )
    return progress.where(lag_seconds.isNotNull()).select(
        *GROUP_SHARD_KEYS,
        explode(metrics).alias("metric", "metric_value"),
        lit(now_ms // SECOND_MS).cast("bigint").alias("reported_at"),
    )


def compute_lag_history(
    log: DataFrame,
    commits: DataFrame,
    now_ms: int,
    n_ticks: int,
    tick_ms: int = HOUR_MS,
) -> DataFrame:
    """Compute the backlog per group and topic at each of the ``n_ticks`` ticks ending at ``now_ms``.

    A message is in the backlog from the first tick after it reaches the broker until the first tick at
    which the group's committed offset exceeds its offset. Aggregating these two events avoids a range
    join between messages and ticks.
    """
    first_tick_ms = now_ms - (n_ticks - 1) * tick_ms

    def ceil_to_tick(time_column: str) -> Column:
        elapsed_ms = unix_millis(time_column) - first_tick_ms
        return when(elapsed_ms <= 0, 0).otherwise(
            div(elapsed_ms + tick_ms - 1, tick_ms)
        )

    subscriptions = SideTable(commits.select(*_GROUP_TOPIC_KEYS).distinct())
    arrivals = select_per_message(
        log, arrives=ceil_to_tick("broker_ts"), size=payload_size()
    ).where(col("arrives") < n_ticks)
    commits_with_tick = commits.withColumn("tick", ceil_to_tick("committed_at")).where(
        col("tick") < n_ticks
    )
    group_arrivals = subscriptions.join_to(
        arrivals, ["topic"], "inner", salt_by="msg_offset"
    )
    backlog_intervals = _with_commit_tick(group_arrivals, commits_with_tick, n_ticks)

    deltas = backlog_intervals.where("arrives < leaves").selectExpr(
        *GROUP_SHARD_KEYS,
        "stack(2, arrives, 1, size, leaves, -1, -size) AS (tick, n, bytes)",
    )
    tick_deltas = deltas.groupBy(*GROUP_SHARD_KEYS, "tick").agg(
        F.sum("n").alias("n"), F.sum("bytes").alias("bytes")
    )
    tick_window = Window.partitionBy(*GROUP_SHARD_KEYS).orderBy("tick")
    running_totals = tick_deltas.withColumns(
        {
            "n": F.sum("n").over(tick_window),
            "bytes": F.sum("bytes").over(tick_window),
            "until": lead("tick").over(tick_window) - 1,
        }
    )
    zero_baseline = subscriptions.rows.selectExpr(
        "*", "0 AS tick", f"{n_ticks - 1} AS until", "0 AS n", "0 AS bytes"
    )
    backlog_ranges = running_totals.where("n > 0").unionByName(
        zero_baseline, allowMissingColumns=True
    )
    backlog_by_tick = backlog_ranges.withColumn(
        "tick", explode(sequence("tick", "until"))
    )
    return backlog_by_tick.groupBy(
        *_GROUP_TOPIC_KEYS, (first_tick_ms + col("tick") * tick_ms).alias("tick_ms")
    ).agg(
        F.sum("n").alias("n_waiting"),
        F.sum("bytes").alias("waiting_bytes"),
        F.max("n").alias("worst_shard_waiting"),
    )


def _with_commit_tick(
    messages: DataFrame, commits: DataFrame, n_ticks: int
) -> DataFrame:
    """Add ``leaves``: the first tick whose committed offset exceeds the message offset, or ``n_ticks`` if none does."""
    tick_offsets = commits.groupBy(*GROUP_SHARD_KEYS, "tick").agg(
        F.max("next_offset").alias("count")
    )
    running_max_offsets = tick_offsets.withColumn(
        "count",
        F.max("count").over(Window.partitionBy(*GROUP_SHARD_KEYS).orderBy("tick")),
    )
    commit_history = running_max_offsets.groupBy(*GROUP_SHARD_KEYS).agg(
        sort_array(collect_list("tick")).alias("ticks"),
        sort_array(collect_list("count")).alias("counts"),
    )
    joined_df = SideTable(commit_history, row_weight=n_ticks // 8 + 1).join_to(
        messages, GROUP_SHARD_KEYS, salt_by="msg_offset"
    )
    # Binary search for the number of committed offsets at or below the message offset, one step per projection.
    joined_df = joined_df.withColumn("passed", lit(0))
    for bit in reversed(range(n_ticks.bit_length())):
        probe_expr = f"passed + {1 << bit}"
        joined_df = joined_df.withColumn(
            "passed",
            expr(
                f"if(get(counts, {probe_expr} - 1) <= msg_offset, {probe_expr}, passed)"
            ),
        )
    return joined_df.withColumn(
        "leaves", evaluate_once(coalesce(get("ticks", "passed"), lit(n_ticks)))
    )
