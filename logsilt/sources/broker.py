"""Kafka log source. Requires Spark's Kafka connector on the classpath."""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis, when

from logsilt.model import HEADERS_TYPE, LOG_SCHEMA, SHARD_KEYS
from logsilt.operators.messages import Subscription
from logsilt.session import create_empty_df, union_all

_SHARDS_PER_READ = 50_000


@dataclass(frozen=True)
class BrokerConfig:
    """Connection and read settings for a Kafka cluster.

    ``start`` applies when there are no saved offsets, and ``max_offsets`` caps each micro-batch.
    ``client`` holds Kafka consumer properties, such as ``security.protocol`` or ``ssl.*``.
    """

    servers: str
    start: str = "earliest"
    max_offsets: int | None = None
    client: Mapping[str, str] = field(default_factory=dict, repr=False)
    offsets_per_task: int = 400_000

    in_order = True

    def __post_init__(self):
        if self.start not in ("earliest", "latest"):
            raise ValueError(
                "a broker is read from the earliest or from the latest offsets"
            )

    def stream(
        self, spark: SparkSession, subscription: Subscription, resuming: bool = False
    ) -> DataFrame:
        return kafka_records_to_log(
            spark.readStream.format("kafka")
            .options(**self.stream_options(subscription, resuming))
            .load()
        )

    def read_from(self, committed_counts: DataFrame) -> DataFrame:
        """Read each shard from its last committed message (inclusive), for computing lag and watermarks."""
        spark = committed_counts.sparkSession
        tail_dfs = (
            kafka_records_to_log(spark.read.format("kafka").options(**options).load())
            for options in self.tail_options(committed_counts)
        )
        return union_all([create_empty_df(spark, LOG_SCHEMA), *tail_dfs])

    def stream_options(
        self, subscription: Subscription, resuming: bool = False
    ) -> dict[str, str]:
        """Build the streaming read options, passing topic patterns through so new topics are discovered at runtime.

        A group that is ``resuming`` from stored offsets never skips to the latest offsets.
        """
        if subscription.topics:
            topic_options = {"subscribe": ",".join(subscription.topics)}
        elif subscription.exclude:
            topic_options = {"subscribePattern": f"(?!(?:{subscription.exclude})$).*"}
        else:
            topic_options = {"subscribePattern": subscription.include or ".*"}
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.max_offsets)} if self.max_offsets else {}
        )
        return (
            self._connection()
            | topic_options
            | rate_limit
            | {"startingOffsets": "earliest" if resuming else self.start}
        )

    def tail_options(self, committed_counts: DataFrame) -> Iterator[dict[str, str]]:
        """Yield batch read options. Shards are chunked because the connector takes them as a single JSON option."""
        for shards in batched(
            committed_counts.select(*SHARD_KEYS, "committed_count").toLocalIterator(),
            _SHARDS_PER_READ,
        ):
            starting_offsets = defaultdict(dict)
            for topic, partition_no, count in shards:
                starting_offsets[topic][partition_no] = max(count - 1, 0)
            assignment = json.dumps(
                {
                    topic: sorted(partitions)
                    for topic, partitions in starting_offsets.items()
                }
            )
            read_options = {
                "assign": assignment,
                "startingOffsets": json.dumps(starting_offsets),
                "failOnDataLoss": "false",
            }
            yield self._connection() | read_options

    def _connection(self) -> dict[str, str]:
        return {f"kafka.{name}": str(value) for name, value in self.client.items()} | {
            "kafka.bootstrap.servers": self.servers,
            "maxRecordsPerPartition": str(self.offsets_per_task),
            "includeHeaders": "true",
        }


def kafka_records_to_log(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka connector to the log schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
        # Kafka returns -1 for a message without a timestamp.
        when(unix_millis("timestamp") != -1, col("timestamp")).alias("broker_ts"),
        col("headers").cast(HEADERS_TYPE).alias("headers"),
    )
