"""Stateful streaming jobs keyed by shard. Messages must arrive in offset order, apart from redeliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from logsilt.model import MESSAGE_KEYS, SHARD_KEYS, SHARD_SCHEMA
from logsilt.operators.batching import (
    BatchLimits,
    assign_batches,
    batch_items,
    has_broker_time,
)
from logsilt.operators.error_budget import (
    FATAL_SCORE,
    TALLY_COLUMNS,
    TALLY_SCHEMA,
    error_budget,
    error_scores,
)
from logsilt.operators.event_time import time_from_json
from logsilt.operators.messages import Step
from logsilt.operators.offsets import filter_uncommitted
from logsilt.operators.side_tables import SideTable
from logsilt.session import checkpoint_to_table
from logsilt.sinks.ledger import Ledger
from logsilt.streaming.tables import StreamTable, upsert

_BATCH_SCHEMA = f"{SHARD_SCHEMA}, first_offset bigint, last_offset bigint, n_messages bigint, n_bytes bigint"


class BatchTable(StreamTable):
    """Track the closed batches of a stream. Each shard's open batch is carried into the next micro-batch as one row."""

    schemas = {
        "batches": f"{_BATCH_SCHEMA}, closed_by string",
        "last_batches": f"{_BATCH_SCHEMA}, min_ms bigint, max_ms bigint, closed boolean",
    }
    merged = {"batches": None}

    def __init__(self, spark: SparkSession, location: str, limits: BatchLimits):
        super().__init__(spark, location)
        self._limits = limits

    def prepare(self, log_df: DataFrame) -> DataFrame:
        return batch_items(
            log_df.where(has_broker_time()) if self._limits.max_span_ms else log_df
        )

    def merge(self, micro_batch_df: DataFrame, ledger: Ledger) -> dict[str, DataFrame]:
        previous_df = ledger.latest("last_batches").drop("entry_no")
        new_df = (
            _filter_after_last_offset(micro_batch_df, previous_df)
            .distinct()
            .withColumn("n_messages", lit(1))
        )
        open_df = (
            previous_df.where("NOT closed")
            .withColumnRenamed("first_offset", "msg_offset")
            .drop("closed")
        )
        items_df = new_df.withColumn("last_offset", col("msg_offset")).unionByName(
            open_df
        )
        batches_df = checkpoint_to_table(
            assign_batches(items_df, self._limits)
            .groupBy(*SHARD_KEYS, "first_offset", "closed")
            .agg(
                F.max("last_offset").alias("last_offset"),
                F.sum("n_messages").alias("n_messages"),
                F.sum("n_bytes").alias("n_bytes"),
                F.min("min_ms").alias("min_ms"),
                F.max("max_ms").alias("max_ms"),
            )
        )
        latest_df = (
            batches_df.unionByName(previous_df)
            .groupBy(*SHARD_KEYS)
            .agg(max_by(struct("*"), "last_offset").alias("batch"))
        )
        closed_by = when(
            col("n_bytes") >= lit(self._limits.max_bytes), "size"
        ).otherwise("span")
        closed_df = batches_df.where("closed").withColumn("closed_by", closed_by)
        return {"batches": closed_df, "last_batches": latest_df.select("batch.*")}

    def read(self) -> DataFrame:
        return self.ledger().history("batches")


class ErrorBudgetTable(StreamTable):
    """Track error tallies per shard and limit. Each shard halts independently at the first message over the limit."""

    schemas = {
        "budgets": f"{SHARD_SCHEMA}, score_limit bigint, halted_at bigint, {TALLY_SCHEMA}",
        "tallies": f"{SHARD_SCHEMA}, last_offset bigint, {TALLY_SCHEMA}",
    }

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        limits: Sequence[int] = (FATAL_SCORE,),
        parse: Step = time_from_json,
    ):
        super().__init__(spark, location)
        self._limits, self._parse = limits, parse

    def prepare(self, log_df: DataFrame) -> DataFrame:
        return self._parse(log_df).select(*MESSAGE_KEYS, "error")

    def merge(self, micro_batch_df: DataFrame, ledger: Ledger) -> dict[str, DataFrame]:
        tallies_df = ledger.latest("tallies")
        budgets_df = ledger.latest("budgets")
        budget_keys = [*SHARD_KEYS, "score_limit"]
        scored_df = SideTable(
            error_budget(
                error_scores(
                    _filter_after_last_offset(micro_batch_df, tallies_df),
                    start=tallies_df,
                ),
                self._limits,
            )
        ).rows
        budget_updates_df = scored_df.join(
            budgets_df.where("halted_at IS NOT NULL"), budget_keys, "anti"
        ).selectExpr(
            *budget_keys,
            "first_over.msg_offset AS halted_at",
            *(
                f"coalesce(first_over.{name}, last.{name}) AS {name}"
                for name in TALLY_COLUMNS
            ),
        )
        tally_updates_df = (
            scored_df.select(*SHARD_KEYS, "last.*")
            .withColumnRenamed("msg_offset", "last_offset")
            .distinct()
        )
        return {
            "budgets": upsert(budgets_df, budget_updates_df, budget_keys),
            "tallies": upsert(tallies_df, tally_updates_df, SHARD_KEYS),
        }

    def read(self) -> DataFrame:
        return self.ledger().latest("budgets")


def _filter_after_last_offset(
    micro_batch_df: DataFrame, state_df: DataFrame
) -> DataFrame:
    """Drop redelivered messages by keeping only the rows after each shard's ``last_offset``."""
    return filter_uncommitted(
        micro_batch_df,
        SideTable(
            state_df.selectExpr(*SHARD_KEYS, "last_offset + 1 AS committed_count")
        ),
    )
