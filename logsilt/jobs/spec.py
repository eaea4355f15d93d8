"""Configuration for how an archiver processes messages."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, isnotnull, lit, size, when
from pyspark.sql.types import StructType

from logsilt.functions.basics import payload_size
from logsilt.model import LOG_COLUMNS, LOG_SCHEMA
from logsilt.operators.batching import BatchLimits, has_broker_time
from logsilt.operators.decoding import ANY_TOPIC, route_schemas
from logsilt.operators.flush import FlushPolicy
from logsilt.operators.messages import Step, Subscription, flag, transform_log
from logsilt.operators.naming import DestinationConfig, PathTemplate, with_file_path
from logsilt.operators.routing import partition_by_offset
from logsilt.session import create_empty_df, union_all, wall_clock_ms


@dataclass(frozen=True)
class ArchiveSpec:
    """Settings for one archiver. The defaults produce a raw backup partitioned by offset.

    route: adds ``segments`` and ``error``, plus ``record`` to store typed rows. A mapping gives each
        topic its own route, with ``*`` as the fallback. Only its decoding steps may drop messages.
    transform: rewrites or drops messages before routing. Dropped offsets still count as consumed.
    subscription: the topics to consume.
    generation: prefixes every file name, to keep files from incompatible releases separate.
    batch_offsets: a run starts a new batch at each multiple of this value, which splits a hot shard across
        tasks. If neither this nor ``batch_bytes`` is set, each shard has a single batch per run.
    batch_bytes: a batch is split after each multiple of this many payload bytes, which bounds file size.
        A flush policy with a lower size limit takes precedence.
    limits: close batches based only on the log instead, deferring each shard's trailing open batch.
    flush: when streaming, buffer messages until this policy triggers a flush of their shard.
    publish_on_stop: publish messages still buffered by ``flush`` when a stream shuts down gracefully.
    error_limit: fail a run, before it publishes anything, if a shard's error score exceeds this value.
    template, destinations: custom file names and output locations.
    """

    route: Step | Mapping[str, Step] = partition_by_offset
    transform: Step | None = None
    subscription: Subscription = Subscription()
    generation: int = 1
    batch_offsets: int | None = 400_000
    batch_bytes: int | None = 256 * 2**20
    limits: BatchLimits | None = None
    flush: FlushPolicy | None = None
    publish_on_stop: bool = False
    error_limit: int | None = None
    template: PathTemplate | None = None
    destinations: DestinationConfig | None = None

    def __post_init__(self):
        if self.generation < 0:
            raise ValueError("the generation cannot be negative")
        if self.batch_offsets is not None and (
            self.batch_offsets < 1 or self.batch_offsets % 64
        ):
            raise ValueError("batch_offsets must be a positive multiple of 64")
        if self.batch_bytes is not None and self.batch_bytes < 1:
            raise ValueError("batch_bytes must be positive")
        if self.limits and (self.flush or self.publish_on_stop):
            raise ValueError(
                "batches that depend only on the log cannot be published by age or on stopping"
            )

    @property
    def byte_bound(self) -> int | None:
        """The payload size in bytes at which batches are split, or ``None`` if unbounded or ``limits`` is set."""
        bounds = (
            []
            if self.limits
            else [self.batch_bytes, self.flush and self.flush.max_bytes]
        )
        return min(filter(None, bounds), default=None)

    def check_order(self, in_order: bool) -> None:
        """Raise if ``flush`` or ``limits`` is set and the source is not ``in_order``."""
        if (self.flush or self.limits) and not in_order:
            raise ValueError(
                "a flush policy or batch limits need each shard's messages in offset order"
            )

    def routed(self, messages: DataFrame, clock_ms: int) -> list[DataFrame]:
        """Transform and route messages, returning one table per route with each row's folder or error."""
        tables = self._by_route(transform_log(messages, self.transform), clock_ms)
        return [self._checked(table) for table in tables.values()]

    def timed(self, messages: DataFrame) -> DataFrame:
        """Add the route's ``event_ms`` and ``error`` to messages. ``event_ms`` is 0 if it extracts no event time."""
        with_defaults = messages.withColumns(
            {"event_ms": lit(0).cast("bigint"), "error": lit(None).cast("string")}
        )
        return union_all(
            table.select(*with_defaults.columns)
            for table in self._by_route(with_defaults, wall_clock_ms()).values()
        )

    def record_types(self, spark: SparkSession) -> dict[str, StructType | None]:
        """Return the record schema of each topic's route, or ``None`` for routes that store raw messages."""
        tables = self._by_route(create_empty_df(spark, LOG_SCHEMA), clock_ms=0)
        return {
            topic: t.schema["record"].dataType if "record" in t.columns else None
            for topic, t in tables.items()
        }

    def only_labels(self, spark: SparkSession) -> bool:
        """Return whether routing only adds folders and errors, without decoding or dropping messages."""
        if self.transform or isinstance(self.route, Mapping):
            return False
        return self.record_types(spark)[ANY_TOPIC] is None

    def named(
        self, files: DataFrame, extension: Column | str, clock_ms: int
    ) -> DataFrame:
        """Add ``generation`` and ``path`` to files identified by shard, ``segments`` and batch offset."""
        with_metadata = files.withColumns(
            {"generation": lit(self.generation), "clock_ms": lit(clock_ms)}
        )
        return with_file_path(
            with_metadata, extension, self.template, self.destinations
        )

    def _by_route(self, messages: DataFrame, clock_ms: int) -> dict[str, DataFrame]:
        with_clock = messages.withColumn("clock_ms", lit(clock_ms).cast("bigint"))
        return route_schemas(
            with_clock,
            self.route if isinstance(self.route, Mapping) else {ANY_TOPIC: self.route},
        )

    def _checked(self, table: DataFrame) -> DataFrame:
        if "segments" not in table.columns:
            raise ValueError("the route has no step that chooses a folder")
        table = flag(
            table,
            coalesce(size("segments") < 1, lit(True)),
            "the router gave no folder",
        )
        if self.limits and self.limits.max_span_ms:
            table = flag(
                table, ~has_broker_time(), "a time-span limit needs the broker's time"
            )
        if self.destinations:
            is_missing_date = self.destinations.moved(
                array_join("segments", "/")
            ).isNull()
            table = flag(
                table,
                is_missing_date,
                "the folder has no date to compare with the cutover",
            )
        record_cols = [
            name for name in ("element_no", "record") if name in table.columns
        ]
        with_size = table.select(
            *LOG_COLUMNS,
            *record_cols,
            "segments",
            "error",
            payload_size().alias("n_bytes"),
        )
        # After decoding, only quarantined rows need the raw payload.
        return (
            with_size.withColumn("payload", when(isnotnull("error"), with_size.payload))
            if "record" in record_cols
            else with_size
        )
