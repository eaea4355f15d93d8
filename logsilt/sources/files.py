"""Read archive files listed in a DataFrame, using Spark file sources or, for small files and other formats, task-side I/O."""

import math
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    regexp_replace,
    replace,
    row_number,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from logsilt.operators.side_tables import SideTable
from logsilt.session import (
    checkpoint_to_table,
    prevent_auto_broadcast,
    overridden,
    union_all,
)
from logsilt.storage import Folder

CORRUPT_RECORD_NO = -1

_CHUNK_BYTES = 8 * 2**20
_RECORD_OVERHEAD_BYTES = 200
_PIECE_OVERHEAD_BYTES = 8_000
_PIECE_ROWS = 2_048
_SMALL_FILE_BYTES = 2**20
_MAX_BUFFERED_CHUNKS = 8
_TASK_LIMITS = {
    "n_messages": 400_000,
    "n_bytes": 128 * 2**20,
    "size_bytes": 128 * 2**20,
}
_FILES_PER_TASK = 10_000

# File-level ledger columns that are not copied to individual records.
_FILE_TOTALS = ("n_messages", "n_bytes", "job")


class CorruptFileError(Exception):
    """Raised when a file cannot be fully parsed. Storage failures do not count as corruption; Spark retries those."""


def estimate_task_count(files: DataFrame) -> int:
    """Estimate the tasks needed to read or write ``files`` from their count and size, balanced across cores."""
    estimate_exprs = [
        F.sum(metric) / limit
        for metric, limit in _TASK_LIMITS.items()
        if metric in files.columns
    ]
    n_files, *task_estimates = files.agg(count("*"), *estimate_exprs).first()
    cores = files.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        max([n_files / _FILES_PER_TASK, *filter(None, task_estimates)]) / cores
    )
    return max(cores, min(n_files, tasks_per_core * cores))


def load_exact_files(
    spark: SparkSession, reader: DataFrameReader, uris: Iterable[str]
) -> DataFrame:
    """Load only the given files, ignoring anything else in their directories."""
    patterns = [re.sub(r"[][{}*?\\]", r"\\\g<0>", uri) for uri in uris]
    # By default Spark launches one task per file just to get its size.
    cores = str(spark.sparkContext.defaultParallelism)
    with overridden(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    ):
        return reader.option("recursiveFileLookup", True).load(patterns)


def scan_files(
    files: DataFrame, root: Folder, reader: DataFrameReader, *content: Column | str
) -> DataFrame:
    """Scan files with a Spark file source, returning one row per record with its file's columns and ``content``."""
    # Spark file sources report file paths as percent-encoded URIs.
    uri = col("_metadata.file_path")
    decoded_uri = when(
        uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)
    columns = (decoded_uri.alias("_uri"), *content)
    return load_with_file_columns(
        files,
        root,
        lambda uris: load_exact_files(files.sparkSession, reader, uris).select(
            *columns
        ),
    )


def are_small_files(files: DataFrame) -> bool:
    """Return whether the average file is so small that a file source would spend longer opening it than reading it."""
    avg_sizes = [
        avg(metric) for metric in ("n_bytes", "size_bytes") if metric in files.columns
    ]
    return bool(
        avg_sizes and files.agg(coalesce(*avg_sizes) < _SMALL_FILE_BYTES).first()[0]
    )


def read_small_parquet(
    files: DataFrame, root: Folder, content: StructType
) -> DataFrame:
    """Like ``scan_files``, but open Parquet files inside tasks to avoid collecting their paths to the driver.

    As with Spark's reader, zero-byte files yield no records and missing columns are null.
    """
    schema = to_arrow_schema(content)
    column_names = set(content.names)

    def read_file_batches(path: str) -> Iterator[pa.RecordBatch]:
        store, name = root.locate(path)
        with store.open(name) as stream:
            if not stream.raw.size():
                return
            try:
                parquet_file = pq.ParquetFile(
                    stream.raw, coerce_int96_timestamp_unit="us"
                )
                columns = [
                    column
                    for column in parquet_file.schema_arrow.names
                    if column.lower() in column_names
                ]
                for piece in parquet_file.iter_batches(
                    _PIECE_ROWS, columns=columns, use_threads=False
                ):
                    yield (
                        piece
                        if piece.schema.equals(schema)
                        else _conform_to_schema(piece, schema)
                    )
            except ValueError as error:
                raise CorruptFileError(f"{path}: {error}") from error

    def estimate_size(piece: pa.RecordBatch) -> int:
        return (
            piece.get_total_buffer_size()
            + _PIECE_OVERHEAD_BYTES
            + len(piece) * _RECORD_OVERHEAD_BYTES
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = enumerate(batch["path"].to_pylist())
            for group, _ in by_size(
                ((index, piece), estimate_size(piece))
                for index, path in paths
                for piece in read_file_batches(path)
            ):
                file_indices, record_batches = zip(*group)
                file_metadata = batch.take(
                    np.repeat(file_indices, list(map(len, record_batches)))
                )
                records = pa.concat_batches(record_batches)
                yield pa.record_batch(
                    [*file_metadata.columns, *records.columns],
                    names=[*file_metadata.column_names, *schema.names],
                )

    partitioned_files = files.drop(*_FILE_TOTALS).repartition(
        estimate_task_count(files)
    )
    return prevent_auto_broadcast(
        partitioned_files.mapInArrow(
            read_partition, StructType([*partitioned_files.schema, *content])
        )
    )


def load_with_file_columns(
    files: DataFrame, root: Folder, load: Callable[[list[str]], DataFrame]
) -> DataFrame:
    """Call ``load`` on the URIs of ``files`` and replace each row's ``_uri`` with its file's columns.

    The paths are collected to the driver because Spark plans scans from a driver-side file index.
    """
    file_table = SideTable(files.drop(*_FILE_TOTALS))
    path = col("path")
    records = load(
        [
            root.uri_of(name)
            for name in file_table.rows.select(path).toArrow()["path"].to_pylist()
        ]
    )
    # Readers format the scheme and authority differently, so join on the URI path only.
    records = records.withColumn(
        "_uri", coalesce(_strip_scheme_and_authority(col("_uri")), lit(""))
    )
    expected_path = when(
        path.contains("://"), _strip_scheme_and_authority(path)
    ).otherwise(concat(lit(f"{root.path}/"), path))
    files_by_uri = file_table.with_column(
        "_uri", regexp_replace(expected_path, "/+", "/")
    )
    return files_by_uri.join_to(records, ["_uri"], "inner").drop("_uri")


def probe_files(
    files: DataFrame,
    root: Folder,
    probe: Callable[[BinaryIO], bool],
    report_damage: bool,
) -> DataFrame:
    """Add each file's ``probe`` result as ``_finding``. Corrupt files fail the job, or get null with ``report_damage``."""

    def probe_file(path: str) -> bool | None:
        store, name = root.locate(path)
        with store.open(name) as stream:
            try:
                return probe(stream)
            except (ValueError, RecursionError) as error:
                if report_damage:
                    return None
                raise CorruptFileError(f"{path}: {error}") from error

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "_finding",
                pa.array(map(probe_file, batch["path"].to_pylist()), pa.bool_()),
            )

    partitioned_files = files.drop(*_FILE_TOTALS).repartition(
        estimate_task_count(files)
    )
    return checkpoint_to_table(
        partitioned_files.mapInArrow(
            probe_partition,
            StructType(list(partitioned_files.schema)).add("_finding", "boolean"),
        )
    )


def with_record_numbers(records: DataFrame, probed_files: DataFrame) -> DataFrame:
    """Convert each record's file position (``_place``) to a ``record_no``, and add one row per corrupt file."""
    record_no = (
        row_number().over(Window.partitionBy("path").orderBy("_place")).cast("bigint")
        - 1
    )
    corrupt_files = probed_files.where("_finding IS NULL").withColumn(
        "record_no", lit(CORRUPT_RECORD_NO)
    )
    return union_all([records.withColumn("record_no", record_no), corrupt_files]).drop(
        "_finding", "_place"
    )


def read_in_tasks(
    files: DataFrame,
    root: Folder,
    record_type: StructType,
    parse_records: Callable[[str, BinaryIO], Iterable[tuple]],
    report_damage: bool = False,
) -> DataFrame:
    """Read files inside tasks, returning one row per record with its file's columns, ``record_no`` and its fields.

    Files are streamed in chunks regardless of size. A file that cannot be fully parsed fails the job,
    or with ``report_damage`` yields a single row whose ``record_no`` is ``CORRUPT_RECORD_NO``.
    """
    chunk_type = ArrayType(
        StructType([StructField("record_no", LongType()), *record_type])
    )
    arrow_type = to_arrow_type(chunk_type)
    corrupt_row = (CORRUPT_RECORD_NO, *[None] * len(record_type))

    def read_chunks(path: str) -> Iterator[tuple[list, int]]:
        store, name = root.locate(path)
        with store.open(name) as stream:
            numbered_records = (
                (record_no, *record)
                for record_no, record in enumerate(parse_records(path, stream))
            )
            try:
                yield from by_size(
                    (record, len(record[-1]) + _RECORD_OVERHEAD_BYTES)
                    for record in numbered_records
                )
            except (ValueError, RecursionError) as error:
                raise CorruptFileError(f"{path}: {error}") from error

    def read_validated_chunks(path: str) -> Iterable[tuple[list, int]]:
        chunk_iter = read_chunks(path)
        try:
            buffered_chunks = list(islice(chunk_iter, _MAX_BUFFERED_CHUNKS))
            deque(chunk_iter, maxlen=0)
        except CorruptFileError:
            return [([corrupt_row], _RECORD_OVERHEAD_BYTES)]
        return (
            buffered_chunks
            if len(buffered_chunks) < _MAX_BUFFERED_CHUNKS
            else read_chunks(path)
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_reader = read_validated_chunks if report_damage else read_chunks
        for batch in batches:
            paths = enumerate(batch["path"].to_pylist())
            for group, _ in by_size(
                ((index, chunk), size)
                for index, path in paths
                for chunk, size in chunk_reader(path)
            ):
                file_indices, records = zip(*group)
                yield batch.take(list(file_indices)).append_column(
                    "records", pa.array(records, arrow_type)
                )

    partitioned_files = files.drop(*_FILE_TOTALS).repartition(
        estimate_task_count(files)
    )
    chunks = partitioned_files.mapInArrow(
        read_partition,
        StructType([*partitioned_files.schema, StructField("records", chunk_type)]),
    )
    return prevent_auto_broadcast(
        chunks.select(*partitioned_files.columns, inline("records"))
    )


def with_rebuilt_offsets(records: DataFrame) -> DataFrame:
    """Derive ``msg_offset`` from the base offset in the file name. Only valid for files with consecutive offsets."""
    return records.withColumn(
        "msg_offset",
        when(col("record_no") != CORRUPT_RECORD_NO, expr("batch_offset + record_no")),
    )


def by_size(
    items: Iterable[tuple[object, int]], limit: int | None = None
) -> Iterator[tuple[list, int]]:
    """Group (item, size) pairs, yielding each group once it reaches ``limit`` bytes (default ``_CHUNK_BYTES``)."""
    group, total_bytes = [], 0
    for item, size in items:
        group.append(item)
        total_bytes += size
        if total_bytes >= (limit or _CHUNK_BYTES):
            yield group, total_bytes
            group, total_bytes = [], 0
    if group:
        yield group, total_bytes


def _conform_to_schema(piece: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    columns_by_name = {
        name.lower(): column for name, column in zip(piece.column_names, piece.columns)
    }
    columns = [
        columns_by_name.get(field.name, pa.nulls(len(piece), field.type)).cast(
            field.type
        )
        for field in schema
    ]
    return pa.record_batch(columns, schema=schema)


def _strip_scheme_and_authority(uri: Column) -> Column:
    return regexp_replace(uri, r"\A[^:]*:(?://[^/]*)?", "")
