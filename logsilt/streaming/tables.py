"""Tables updated incrementally from a stream. Micro-batch processing is idempotent."""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import StreamingQuery

from logsilt.session import cached, temporary_checkpoints
from logsilt.sinks.ledger import MergeFunction, Ledger
from logsilt.storage import Folder
from logsilt.streaming.queries import start_query


class StreamTable:
    """A result table stored in a folder along with the state and checkpoint of its streaming query.

    State that grows with the log is stored in tables and joined, so no shard has to fit in a single task.
    """

    schemas: Mapping[str, str]
    merged: Mapping[str, MergeFunction | None] = {}
    output_mode = "append"
    rereads_batch = False

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder.of(spark, location)

    def start(
        self, *streams: DataFrame, trigger_seconds: float | None = None
    ) -> StreamingQuery:
        """Start the query that updates the table. Without ``trigger_seconds``, it processes the available data and stops."""

        def process_batch(micro_batch_df: DataFrame) -> None:
            ledger = self.ledger()
            with temporary_checkpoints(), (
                cached(micro_batch_df) if self.rereads_batch else nullcontext()
            ):
                ledger.commit(**self.merge(micro_batch_df, ledger))

        checkpoint_uri = self._folder.uri_of("progress")
        return start_query(
            self.prepare(*streams),
            process_batch,
            checkpoint_uri,
            trigger_seconds,
            self.output_mode,
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the updated table."""
        self.start(*streams).awaitTermination()
        return self.read().drop("entry_no")

    def ledger(self) -> Ledger:
        return Ledger(self.spark, self._folder, self.schemas, self.merged)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, keeping only the data that ``merge`` needs."""
        raise NotImplementedError

    def merge(self, micro_batch_df: DataFrame, ledger: Ledger) -> dict[str, DataFrame]:
        """Return the tables to commit for one micro-batch."""
        raise NotImplementedError

    def read(self) -> DataFrame:
        raise NotImplementedError


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge ``updates_df`` into ``target_df``, replacing rows with matching keys and inserting the rest."""
    value_columns = [name for name in updates_df.columns if name not in keys]
    combined_df = updates_df.withColumn("_is_new", lit(1)).unionByName(
        target_df.select(*keys, *value_columns, lit(0).alias("_is_new"))
    )
    return combined_df.groupBy(*keys).agg(
        *(max_by(name, "_is_new").alias(name) for name in value_columns)
    )
