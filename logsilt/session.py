"""Spark session utilities, including the shared directory for checkpoints and scratch output."""

import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from logsilt.storage import Folder, Scratch

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression takes longer than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every micro-batch uses the same few hundred generated classes; these two settings avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_checkpoint_scope: ContextVar[ExitStack | None] = ContextVar(
    "checkpoint_scope", default=None
)
_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_overrides_lock = threading.Lock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect results."""
    return (
        SparkSession.builder.appName("logsilt")
        .config(map=DEFAULT_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="logsilt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/logsilt/{name}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Like ``new_checkpoint_path``, but deleted when the enclosing ``temporary_checkpoints`` block, if any, exits."""
    if scope := _checkpoint_scope.get():
        scratch = scope.enter_context(
            Scratch(Folder.of(spark, get_checkpoint_dir(spark)), "logsilt")
        )
        return f"{scratch.uri}/{name}"
    return new_checkpoint_path(spark, name)


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. With concurrent overrides, the last thread to exit restores it."""
    with _overrides_lock:
        ref_count, original_value = _overrides.get((spark, setting)) or (
            0,
            spark.conf.get(setting),
        )
        _overrides[spark, setting] = ref_count + 1, original_value
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original_value = _overrides.pop((spark, setting))
            if ref_count > 1:
                _overrides[spark, setting] = ref_count - 1, original_value
            else:
                spark.conf.set(setting, original_value)


def write_table(df: DataFrame, location: str) -> None:
    """Write Parquet to a new directory without a ``_SUCCESS`` marker, since the caller tracks completion."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        location
    )


def checkpoint_to_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared checkpoint directory so that it survives executor loss."""
    location = new_scratch_path(df.sparkSession, "checkpoint")
    write_table(df, location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """Delete checkpoints created in this block on exit, so that streaming jobs do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_checkpoint_scope.reset, _checkpoint_scope.set(scope))
        yield


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Cache ``frames`` within the context. Lineage is preserved, so lost cache blocks are recomputed."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .limit(0)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
    )


def prevent_auto_broadcast(df: DataFrame) -> DataFrame:
    """Prevent auto-broadcast of rows loaded inside tasks, whose size Spark underestimates from the list of paths."""
    spark = df.sparkSession
    return df.unionByName(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), df.schema)
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def in_parallel(spark: SparkSession, action: Callable, items: Collection) -> list:
    """Run one Spark action per item concurrently and return the results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism. Use for small rows that represent expensive file operations."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def for_each_partition(
    df: DataFrame, action: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Run ``action`` on each partition's Arrow batches. Tasks may be retried, so it must be idempotent."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        action(batches)
        return iter(())

    df.mapInArrow(process_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()


def for_each_row(df: DataFrame, action: Callable) -> None:
    """Run ``action(*row)`` on each row via ``for_each_partition``. Intended for file metadata tables."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> None:
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                action(*row)

    for_each_partition(
        df.toDF(*(f"argument{n}" for n in range(len(df.columns)))), process_partition
    )


def wall_clock_ms() -> int:
    """Return the current time in epoch milliseconds."""
    return time.time_ns() // 1_000_000
