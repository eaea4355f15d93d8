"""Decide when to flush a shard's pending messages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from logsilt.functions.basics import div, regexp_full_match
from logsilt.model import GROUP_SHARD_KEYS, MINUTE_MS, SECOND_MS
from logsilt.operators.side_tables import SideTable


@dataclass(frozen=True)
class FlushPolicy:
    """Size and age thresholds that trigger a flush of a shard's pending files.

    Age is measured from the creation of the newest file if ``age_of_youngest`` is set, otherwise the
    oldest. All shards of a group are due when it has more than ``max_open_files`` pending files, and
    topics matching ``mark_topics`` are due during minute ``minute_mark`` of every hour.
    """

    max_bytes: int = 200_000_000
    max_age_seconds: int = 3_600
    age_of_youngest: bool = True
    max_open_files: int | None = None
    mark_topics: str | None = None
    minute_mark: int = 0

    def __post_init__(self):
        if (
            self.max_bytes < 1
            or self.max_age_seconds < 1
            or not 0 <= self.minute_mark < 60
        ):
            raise ValueError(
                "flush limits must be positive, and the minute mark from 0 to 59"
            )


def evaluate_flush_policy(
    open_files: DataFrame, policy: FlushPolicy, now_ms: int
) -> DataFrame:
    """Evaluate each flush condition per group and shard, and set ``due`` if any is met.

    ``open_files`` has one row per pending file, with its group, shard, ``n_bytes`` and ``created_ms``.
    """
    created_ms = F.max("created_ms") if policy.age_of_youngest else F.min("created_ms")
    shards = open_files.groupBy(*GROUP_SHARD_KEYS).agg(
        F.sum("n_bytes").alias("n_bytes"),
        count("*").alias("n_files"),
        (now_ms // SECOND_MS - div(created_ms, SECOND_MS)).alias("age_seconds"),
    )
    by_files = by_mark = lit(False)
    if policy.max_open_files is not None:
        shards = SideTable(shards).rows
        group_totals = shards.groupBy("consumer_group").agg(
            F.sum("n_files").alias("_group_files")
        )
        shards = shards.join(group_totals, "consumer_group")
        by_files = col("_group_files") > policy.max_open_files
    if policy.mark_topics and now_ms // MINUTE_MS % 60 == policy.minute_mark:
        by_mark = regexp_full_match(col("topic"), policy.mark_topics)
    conditions = {
        "by_size": col("n_bytes") >= policy.max_bytes,
        "by_age": col("age_seconds") >= policy.max_age_seconds,
        "by_files": by_files,
        "by_mark": by_mark,
    }
    return (
        shards.withColumns(conditions)
        .withColumn("due", expr(" OR ".join(conditions)))
        .drop("_group_files")
    )
