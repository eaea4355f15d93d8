"""Distributed file listing for file systems and object stores."""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis

from logsilt.session import prevent_auto_broadcast, spread
from logsilt.storage import Folder

_LISTING_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "size_bytes": pa.int64(), "modified_ms": pa.int64()}
)


def list_objects(
    spark: SparkSession, store: Folder, below: str = "", fan_out_levels: int = 3
) -> DataFrame:
    """List all files in ``store``, or in its subdirectory ``below``, as ``path``, ``size_bytes``, ``modified_at``.

    Unlike Spark's file sources, this includes marker files and empty files. Directories at depth
    ``fan_out_levels`` (root, topic, day) are discovered first, then listed in parallel across executors.
    """

    def list_top_levels(path: str) -> Iterator[tuple]:
        for entry_path, info in store.entries(path):
            if info.is_file or entry_path.count("/") + 1 >= fan_out_levels:
                yield entry_path, info
            else:
                yield from list_top_levels(entry_path)

    def list_files_recursively(path: str) -> Iterator[tuple]:
        return (
            (entry_path, info)
            for entry_path, info in store.entries(path, recursive=True)
            if info.is_file
        )

    def expand_directories(entries: DataFrame, list_entries) -> DataFrame:
        def expand_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(batch["size_bytes"].is_valid()).cast(
                    _LISTING_ARROW_SCHEMA
                )
                directories = batch.filter(batch["size_bytes"].is_null())[
                    "path"
                ].to_pylist()
                rows = (
                    (p, info.size, (info.mtime_ns or 0) // 10**6)
                    for path in directories
                    for p, info in list_entries(path)
                )
                yield from (
                    pa.record_batch(list(zip(*chunk)), schema=_LISTING_ARROW_SCHEMA)
                    for chunk in batched(rows, 10_000)
                )

        return entries.mapInArrow(expand_partition, entries.schema)

    null_bigint = lit(None).cast("bigint")
    root_entry = (
        spark.range(1, numPartitions=1)
        .select(lit(below), null_bigint, null_bigint)
        .toDF(*_LISTING_ARROW_SCHEMA.names)
    )
    files = expand_directories(
        spread(expand_directories(root_entry, list_top_levels)), list_files_recursively
    )
    return prevent_auto_broadcast(
        files.select(
            "path", "size_bytes", timestamp_millis("modified_ms").alias("modified_at")
        )
    )
