"""Base class and shared write helpers for archive file formats."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import StructType

from logsilt.operators.side_tables import SideTable
from logsilt.session import for_each_row, spread
from logsilt.sources.files import estimate_task_count
from logsilt.storage import Folder


class FileFormat(ABC):
    """Base class for the file format of an ``Archive``."""

    @property
    @abstractmethod
    def suffix(self) -> Column | str:
        """The file name suffix: the configured extension, defaulting to that of the format or the topic's codec."""

    def deal(
        self, df: DataFrame, files: SideTable, join_keys: Sequence[str]
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Assign rows to files by ``join_keys`` and yield the rows and files for each ``write`` call."""
        # A generator stops Catalyst from optimizing away constant keys and then splitting files in a later shuffle.
        keyed_df = df.select(
            *(name for name in df.columns if name not in join_keys),
            inline(array(struct(*join_keys))),
        )
        # Payloads are shuffled only here: the join, sort and deduplication all reuse this partitioning.
        partitioned_df = keyed_df.repartition(
            estimate_task_count(files.rows), *join_keys
        )
        yield files.select(*dict.fromkeys([*join_keys, "file_no", "path"])).join_to(
            partitioned_df, join_keys, "inner"
        ), files.rows

    @abstractmethod
    def write(
        self, df: DataFrame, files_df: DataFrame, root: Folder, sort_cols: Sequence[str]
    ) -> None:
        """Write each file in ``files_df``, overwriting any existing file with the same name.

        Both DataFrames have ``file_no`` and ``path`` columns, and all rows of a file must be in one partition.
        """

    @abstractmethod
    def read(
        self, files_df: DataFrame, root: Folder, record_type: StructType | None = None
    ) -> DataFrame:
        """Return one row per record, with the columns of ``files_df`` and the stored message or typed ``record``."""


def sort_and_deduplicate(
    df: DataFrame, sort_cols: Sequence[str], *data_cols: Column
) -> DataFrame:
    """Select the keys, ``path`` and ``data_cols``, then deduplicate and sort each file's rows by ``sort_cols``."""
    keys = ["file_no", *sort_cols]
    return (
        df.select(*dict.fromkeys([*keys, "path"]), *data_cols)
        .dropDuplicates(keys)
        .sortWithinPartitions(*keys)
    )


def write_in_tasks(
    sorted_df: DataFrame,
    files_df: DataFrame,
    root: Folder,
    schema: pa.Schema,
    write_file: Callable,
    staging_dir: str = "",
) -> None:
    """Call ``write_file(path, stream, batches)`` on the executors with the ``schema`` columns of each file's rows.

    Rows must be ordered by ``sort_and_deduplicate``. If ``staging_dir`` is set, a killed task leaves no
    partial files in the data folders.
    """

    def split_by_path(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in filter(len, batches):
            paths = batch["path"]
            rows = batch.select(schema.names).cast(schema)
            boundaries = (
                np.flatnonzero(
                    pc.not_equal(paths[1:], paths[:-1]).to_numpy(zero_copy_only=False)
                )
                + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield paths[start].as_py(), rows[start:end]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_files = 0
        temp_path = staging_dir and f"{staging_dir}/{uuid.uuid4().hex}/draft"
        for path, parts in groupby(split_by_path(batches), key=lambda part: part[0]):
            store, target = root.locate(temp_path or path)
            with store.create(target) as stream:
                write_file(path, stream, (rows for _, rows in parts))
            if temp_path:
                root.move(temp_path, path)
            n_files += 1
        yield pa.record_batch({"n_files": [n_files]})

    file_counts_df = sorted_df.select("path", *schema.names).mapInArrow(
        write_partition, "n_files bigint"
    )
    n_written = file_counts_df.agg(F.sum("n_files")).first()[0] or 0
    n_planned = files_df.count()
    if n_written != n_planned:
        raise OSError(
            f"expected to write {n_planned} files below {root.uri}, wrote {n_written}"
        )


def publish_staged(
    files_df: DataFrame, root: Folder, list_staged_paths: Callable[[int], list[str]]
) -> None:
    """Move each staged file to its final ``path`` on the executors, skipping any moved by an earlier attempt."""

    def publish_file(file_no: int, path: str) -> None:
        staged_paths, (store, target) = list_staged_paths(file_no), root.locate(path)
        if len(staged_paths) == 1:
            root.move(staged_paths[0], path)
        elif staged_paths or not store.exists(target):
            raise OSError(
                f"expected one staged file for {path}, found {len(staged_paths)}"
            )

    for_each_row(spread(files_df.select("file_no", "path")), publish_file)
