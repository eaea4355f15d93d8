"""Streaming jobs over offset commits. Spark's aggregation state holds one row per consumer group and shard."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, unix_millis, when

from logsilt.model import GROUP_SHARD_KEYS, HOUR_MS, SHARD_KEYS, SHARD_SCHEMA
from logsilt.session import wall_clock_ms
from logsilt.sinks.ledger import Ledger
from logsilt.streaming.tables import StreamTable, upsert

_POSITIONS_SCHEMA = f"consumer_group string, {SHARD_SCHEMA}, committed_count bigint, reached_ms bigint, last_commit_ms bigint"


class OffsetTable(StreamTable):
    """Committed count per consumer group and shard, with the time it was first reached and the last commit time."""

    schemas = {"offsets": _POSITIONS_SCHEMA}
    output_mode = "update"

    def prepare(self, commits: DataFrame) -> DataFrame:
        return _aggregate_positions(commits)

    def merge(self, batch: DataFrame, ledger: Ledger) -> dict[str, DataFrame]:
        return {"offsets": upsert(ledger.latest("offsets"), batch, GROUP_SHARD_KEYS)}

    def read(self) -> DataFrame:
        return self.ledger().latest("offsets")


class LagTable(StreamTable):
    """Consumer lag in offsets, computed from the log and commits. A lagging group that stops advancing is ``stalled``."""

    schemas = {
        "lag": f"consumer_group string, {SHARD_SCHEMA}, newest_offset bigint, committed_count bigint, "
        "lag_offsets bigint, reached_ms bigint"
    }
    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        stall_ms: int = 2 * HOUR_MS,
        clock: Callable[[], int] = wall_clock_ms,
    ):
        super().__init__(spark, location)
        self._stall_ms, self._clock = stall_ms, clock

    def prepare(self, log: DataFrame, commits: DataFrame) -> DataFrame:
        # Treat the log end offset as a position with a null group, so a single aggregation covers both streams.
        end_offsets = log.select(
            *SHARD_KEYS, (col("msg_offset") + 1).alias("next_offset")
        )
        return _aggregate_positions(
            commits.unionByName(end_offsets, allowMissingColumns=True)
        )

    def merge(self, batch: DataFrame, ledger: Ledger) -> dict[str, DataFrame]:
        log_end_offset = F.max(
            when(isnull("consumer_group"), col("committed_count"))
        ).over(Window.partitionBy(*SHARD_KEYS))
        group_positions = batch.withColumn("newest_offset", log_end_offset - 1).dropna(
            subset=["consumer_group", "newest_offset"]
        )
        return {
            "lag": group_positions.withColumn(
                "lag_offsets", expr("newest_offset + 1 - committed_count")
            )
        }

    def read(self) -> DataFrame:
        """Return the latest lag. ``stalled`` is computed on read because a stalled group sends nothing to update its row."""
        is_stalled = (col("lag_offsets") > 0) & (
            self._clock() - col("reached_ms") > self._stall_ms
        )
        return (
            self.ledger()
            .latest("lag")
            .withColumn("stalled", is_stalled)
            .drop("reached_ms")
        )


def _aggregate_positions(commits: DataFrame) -> DataFrame:
    commit_ms = unix_millis("committed_at")
    first_commit_at_max_offset = F.max(
        struct("next_offset", (-commit_ms).alias("negated_ms"))
    )
    return commits.groupBy(*GROUP_SHARD_KEYS).agg(
        first_commit_at_max_offset["next_offset"].alias("committed_count"),
        (-first_commit_at_max_offset["negated_ms"]).alias("reached_ms"),
        F.max(commit_ms).alias("last_commit_ms"),
    )
