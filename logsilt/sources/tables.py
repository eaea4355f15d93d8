"""Batch and streaming readers for logs and metadata tables stored as Parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce
from pyspark.sql.types import StructType

from logsilt.functions.basics import binary_or_empty
from logsilt.model import (
    CONTENT_SCHEMA,
    LISTING_SCHEMA,
    LOG_SCHEMA,
    MESSAGE_KEYS,
    SHARD_SCHEMA,
)
from logsilt.operators.messages import Subscription, select_topics

BINARY_LOGS = ("avro_log", "proto_log", "thrift_log", "msgpack_log")
LOGS = ("json_log", "text_log", *BINARY_LOGS)

# Tables in a data directory, each stored as NAME.parquet.
TABLE_SCHEMAS = {
    **dict.fromkeys([*LOGS, "thrift_compact_log"], LOG_SCHEMA),
    "payload_schemas": "schema_id bigint, subject string, version bigint, schema_format string, definition string",
    "offset_commits": f"consumer_group string, {SHARD_SCHEMA}, next_offset bigint, committed_at timestamp",
    "archive_listing": LISTING_SCHEMA,
    "archive_records": f"path string, record_no bigint, {CONTENT_SCHEMA}",
    "legacy_files": "path string, content binary",
}

MAX_BYTES_PER_TRIGGER = 64 * 2**30

_COMPATIBLE_TYPES = {"int": "bigint", "timestamp_ntz": "timestamp"}


@dataclass(frozen=True)
class ParquetLogSource:
    """A Parquet-backed log that a consumer group can read instead of a broker.

    Set ``in_order`` if files are added in offset order; all new files are then read in one micro-batch.
    """

    location: str
    in_order: bool = False
    max_bytes: int = MAX_BYTES_PER_TRIGGER

    def stream(
        self, spark: SparkSession, subscription: Subscription, resuming: bool = False
    ) -> DataFrame:
        log = stream_validated_parquet(
            spark, self.location, max_bytes=None if self.in_order else self.max_bytes
        )
        return select_topics(log, subscription)

    def read_from(self, committed_counts: DataFrame) -> DataFrame:
        return read_validated_parquet(committed_counts.sparkSession, self.location)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory."""
    return read_validated_parquet(
        spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name]
    )


def read_log(spark: SparkSession, data_dir: str, name: str = "json_log") -> DataFrame:
    """Read a log from a data directory, repartitioning it if needed to parallelize payload parsing."""
    return repartition_if_small(read_table(spark, data_dir, name))


def repartition_if_small(log: DataFrame) -> DataFrame:
    """Repartition a log with too few splits to keep the cores busy. Larger logs are returned without a shuffle."""
    cores = log.sparkSession.sparkContext.defaultParallelism
    return (
        log
        if 2 * log.rdd.getNumPartitions() > cores
        else log.repartition(cores, *MESSAGE_KEYS)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes: int | None = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read a table from a data directory as a stream."""
    return stream_validated_parquet(
        spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name], max_bytes
    )


def read_validated_parquet(
    spark: SparkSession, location: str, schema: str = LOG_SCHEMA
) -> DataFrame:
    """Read a Parquet file or directory, checking that every column in ``schema`` exists with a compatible type."""
    return spark.read.schema(_validate_schema(spark, location, schema)).parquet(
        location
    )


def stream_validated_parquet(
    spark: SparkSession,
    location: str,
    schema: str = LOG_SCHEMA,
    max_bytes: int | None = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Like ``read_validated_parquet``, but stream existing and new files, up to ``max_bytes`` per trigger.

    File order is not guaranteed. Jobs that need each shard in offset order should pass ``max_bytes=None``
    so that all existing files arrive in the same micro-batch.
    """
    # By default Spark ignores a new file whose modification time is more than a week old.
    reader = spark.readStream.schema(_validate_schema(spark, location, schema)).option(
        "maxFileAge", "36500d"
    )
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # The file stream source only accepts a single file if it is given as a glob pattern.
    parent, slash, name = location.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def fill_nulls_with_empty(log: DataFrame) -> DataFrame:
    """Replace null keys, payloads and headers with empty values."""
    return log.withColumns(
        {
            "msg_key": binary_or_empty("msg_key"),
            "payload": binary_or_empty("payload"),
            "headers": coalesce("headers", array()),
        }
    )


def _validate_schema(spark: SparkSession, location: str, schema: str) -> StructType:
    expected_schema = StructType.fromDDL(schema)
    actual_types = dict(spark.read.parquet(location).dtypes)
    for column in expected_schema:
        actual_type = actual_types.get(column.name)
        expected_type = column.dataType.simpleString()
        if actual_type is None:
            raise ValueError(f"{location} lacks the column {column.name}")
        if expected_type not in (actual_type, _COMPATIBLE_TYPES.get(actual_type)):
            raise ValueError(
                f"column {column.name} of {location} is {actual_type}, not {expected_type}"
            )
    return expected_schema
