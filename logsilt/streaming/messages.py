"""Streaming jobs that deduplicate messages, even when duplicates arrive out of order or arbitrarily late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsilt.model import LOG_SCHEMA, MESSAGE_KEYS
from logsilt.operators.event_time import time_from_json
from logsilt.operators.messages import Step
from logsilt.operators.offsets import (
    RUNS_SCHEMA,
    encode_offset_runs,
    merge_offset_runs,
    offset_sets,
    filter_unseen_offsets,
)
from logsilt.operators.traffic import compute_hourly_counters
from logsilt.sinks.ledger import Ledger
from logsilt.sources.tables import fill_nulls_with_empty, repartition_if_small
from logsilt.streaming.tables import StreamTable

# Seen offsets are run-length encoded; a streaming dropDuplicates without a watermark would keep a state row per offset.
_MERGE_FUNCTIONS = {"seen": lambda _, seen_runs: merge_offset_runs(seen_runs)}


class MessageTable(StreamTable):
    """Deduplicated log messages, with null keys, payloads and headers replaced by empty values."""

    schemas = {"messages": LOG_SCHEMA, "seen": RUNS_SCHEMA}
    merged = _MERGE_FUNCTIONS
    rereads_batch = True

    def prepare(self, log: DataFrame) -> DataFrame:
        return fill_nulls_with_empty(log)

    def merge(self, batch: DataFrame, ledger: Ledger) -> dict[str, DataFrame]:
        new_messages = _drop_redeliveries(batch, ledger)
        return {
            "messages": new_messages.dropDuplicates(list(MESSAGE_KEYS)),
            "seen": encode_offset_runs(offset_sets(new_messages)),
        }

    def read(self) -> DataFrame:
        return self.ledger().history("messages")


class TrafficTable(StreamTable):
    """Hourly counters per topic. Windows never close, so late messages still update the hour they belong to."""

    schemas = {
        "hours": "topic string, hour_ms bigint, n_messages bigint, n_errors bigint, n_bytes bigint, max_size bigint",
        "seen": RUNS_SCHEMA,
    }
    merged = _MERGE_FUNCTIONS
    rereads_batch = True

    def __init__(
        self, spark: SparkSession, location: str, parse: Step = time_from_json
    ):
        super().__init__(spark, location)
        self._parse = parse

    def prepare(self, log: DataFrame) -> DataFrame:
        return log.select(*MESSAGE_KEYS, "payload", "broker_ts")

    def merge(self, batch: DataFrame, ledger: Ledger) -> dict[str, DataFrame]:
        new_messages = _drop_redeliveries(repartition_if_small(batch), ledger)
        combined_counters = compute_hourly_counters(
            self._parse(new_messages)
        ).unionByName(ledger.latest("hours").drop("entry_no"))
        hourly_totals = combined_counters.groupBy("topic", "hour_ms").agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_messages", "n_errors", "n_bytes")
            ),
            F.max("max_size").alias("max_size"),
        )
        return {
            "hours": hourly_totals,
            "seen": encode_offset_runs(offset_sets(new_messages)),
        }

    def read(self) -> DataFrame:
        return self.ledger().latest("hours")


def _drop_redeliveries(batch: DataFrame, ledger: Ledger) -> DataFrame:
    return (
        filter_unseen_offsets(batch, ledger.history("seen"))
        if ledger.has("seen")
        else batch
    )
