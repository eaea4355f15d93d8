"""Parquet, ORC and Avro formats backed by Spark's built-in data sources.

Spark chooses its own file names, so output is written to a staging folder and then moved to its
final archive path by the executors. A file contains either raw messages or, after decoding, the
fields of each ``record`` along with ``_partition``, ``_offset`` and ``_element``.

For a Spark data source, opening a file costs far more than processing a few hundred rows, and an
archive has one file per shard, batch and folder. Tasks therefore use Arrow to stream raw messages
to Parquet and to read small raw message files back.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import BinaryIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    expr,
    from_json,
    lit,
    map_values,
    struct,
    to_json,
    unix_millis,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, TimestampType
from pyspark.sql.pandas.types import to_arrow_schema

from logsilt.functions.basics import binary_or_empty, quoted
from logsilt.model import CONTENT_SCHEMA, HEADERS_TYPE
from logsilt.session import checkpoint_to_table
from logsilt.sinks.file_format import (
    FileFormat,
    sort_and_deduplicate,
    publish_staged,
    write_in_tasks,
)
from logsilt.sources.avro import AVRO_SOURCE
from logsilt.sources.files import (
    are_small_files,
    by_size,
    read_small_parquet,
    scan_files,
)
from logsilt.storage import Folder, Scratch

MESSAGE_COLUMNS = f"partition_no bigint, {CONTENT_SCHEMA}, headers {HEADERS_TYPE}"

# Parquet codec names that Arrow and Spark interpret the same way.
_ARROW_CODECS = (None, "none", "snappy", "gzip", "zstd")


class TableFiles(FileFormat):
    """A format backed by a Spark data ``source``, so its folders can be used as table partitions."""

    source: str
    extension: str
    own_columns = "_partition bigint, _offset bigint, _element bigint"

    @property
    def suffix(self) -> str:
        return self.extension

    def write(
        self, df: DataFrame, files_df: DataFrame, root: Folder, sort_cols: Sequence[str]
    ) -> None:
        row_struct = struct(
            *(
                self._typed_columns(df)
                if "record" in df.columns
                else _build_message_columns(df)
            )
        )
        sorted_df = sort_and_deduplicate(
            df, sort_cols, row_struct.alias("_row")
        ).selectExpr("file_no AS _file", "_row.*")
        with Scratch(root, "_staging") as staging:
            writer = sorted_df.write.format(self.source).options(
                **self._options(), maxRecordsPerFile=0
            )
            # The staging folder has no readers, so files can safely be published at task commit instead of job commit.
            writer = writer.option("mapreduce.fileoutputcommitter.algorithm.version", 2)
            writer.partitionBy("_file").mode("append").save(staging.uri)
            staging_dir = staging.path

            def list_staged_paths(file_no: int) -> list[str]:
                entries = root.entries(f"{staging_dir}/_file={file_no}")
                return [
                    path for path, info in entries if info.base_name.startswith("part-")
                ]

            publish_staged(files_df, root, list_staged_paths)

    def stored_type(self, record_type: StructType | None = None) -> StructType:
        """Return the file schema for ``record_type``, or for raw messages if it is None."""
        if record_type is None:
            return StructType.fromDDL(MESSAGE_COLUMNS)
        return StructType(
            [*StructType.fromDDL(self.own_columns), *record_type]
        ).toNullable()

    def read(
        self, files_df: DataFrame, root: Folder, record_type: StructType | None = None
    ) -> DataFrame:
        schema = self.stored_type(record_type)
        reader = files_df.sparkSession.read.format(self.source).schema(schema)
        if record_type is None:
            return scan_files(
                files_df,
                root,
                reader,
                *(name for name in schema.names if name != "partition_no"),
            )
        record = self._record(record_type).alias("record")
        row_number = self._row_number().alias("_row")
        records_df = scan_files(
            files_df, root, reader, "_offset", "_element", row_number, record
        )
        # Files from other tools store no offsets, so derive them from the file name and row index where possible.
        offset = expr("coalesce(_offset, batch_offset + _row)")
        element = expr("coalesce(_element, 0)")
        metadata_cols = {"msg_offset": offset, "element_no": element}
        return records_df.withColumns(metadata_cols).drop("_offset", "_element", "_row")

    def _options(self) -> dict[str, object]:
        raise NotImplementedError

    def _typed_columns(self, df: DataFrame) -> list[Column]:
        element = (
            col("element_no") if "element_no" in df.columns else lit(0).cast("bigint")
        )
        metadata_cols = (
            df.partition_no.alias("_partition"),
            df.msg_offset.alias("_offset"),
            element.alias("_element"),
        )
        return [*metadata_cols, col("record.*")]

    def _record(self, record_type: StructType) -> Column:
        return struct(*map(quoted, record_type.names))

    def _row_number(self) -> Column:
        return lit(None).cast("bigint")


@dataclass(frozen=True)
class ParquetFiles(TableFiles):
    """Parquet format with the standard writer tuning options.

    ``validation`` and codecs other than Snappy, gzip and Zstandard need Spark's writer, which costs more per file.
    """

    compression: str | None = "snappy"
    row_group_bytes: int = 128 * 2**20
    page_bytes: int = 2**20
    dictionaries: bool = True
    validation: bool = False
    extension: str = ".parquet"

    source = "parquet"

    def write(
        self, df: DataFrame, files_df: DataFrame, root: Folder, sort_cols: Sequence[str]
    ) -> None:
        if (
            "record" in df.columns
            or self.validation
            or self.compression not in _ARROW_CODECS
        ):
            super().write(df, files_df, root, sort_cols)
            return
        schema = to_arrow_schema(self.stored_type())
        group_bytes = self.row_group_bytes
        options = {
            "compression": self.compression or "none",
            "data_page_size": self.page_bytes,
            "use_dictionary": self.dictionaries,
            "store_schema": False,
        }

        def write_file(
            path: str, stream: BinaryIO, batches: Iterable[pa.RecordBatch]
        ) -> None:
            with pq.ParquetWriter(stream, schema, **options) as writer:
                for buffered, n_bytes in by_size(
                    ((batch, batch.nbytes) for batch in batches), group_bytes
                ):
                    table, n_groups = pa.Table.from_batches(buffered), max(
                        n_bytes // group_bytes, 1
                    )
                    writer.write_table(table, row_group_size=-(-len(table) // n_groups))

        sorted_df = sort_and_deduplicate(
            df, sort_cols, struct(*_build_message_columns(df)).alias("_row")
        )
        with Scratch(root, "_staging") as staging:
            write_in_tasks(
                sorted_df.select("path", "_row.*"),
                files_df,
                root,
                schema,
                write_file,
                staging.path,
            )

    def read(
        self, files_df: DataFrame, root: Folder, record_type: StructType | None = None
    ) -> DataFrame:
        if record_type is None:
            files_df = checkpoint_to_table(files_df)
            if are_small_files(files_df):
                data_fields = [
                    field
                    for field in self.stored_type()
                    if field.name != "partition_no"
                ]
                return read_small_parquet(files_df, root, StructType(data_fields))
        return super().read(files_df, root, record_type)

    def _options(self) -> dict[str, object]:
        return {
            "compression": self.compression or "none",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.enable.dictionary": self.dictionaries,
            "parquet.validation": self.validation,
        }

    def _row_number(self) -> Column:
        return col("_metadata.row_index")


@dataclass(frozen=True)
class OrcFiles(TableFiles):
    """ORC format. Gzip maps to ORC's zlib codec, and unsupported codecs fall back to no compression.

    ORC shifts timestamps in the last second of 1969 forward by one second, and producers do send -1 for
    unknown timestamps. The rare affected records are therefore also stored as JSON in ``_exact``.
    """

    compression: str | None = "zlib"
    extension: str = ".orc"

    source = "orc"
    own_columns = f"{TableFiles.own_columns}, _exact string"

    def _options(self) -> dict[str, object]:
        codec = "zlib" if self.compression == "gzip" else self.compression
        return {
            "compression": (
                codec if codec in ("zlib", "snappy", "lz4", "zstd") else "none"
            )
        }

    def _typed_columns(self, df: DataFrame) -> list[Column]:
        record_json = to_json(
            "record",
            {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
        )
        json_fallback = when(
            _is_in_last_second_before_epoch(
                col("record"), df.schema["record"].dataType
            ),
            record_json,
        )
        return [*super()._typed_columns(df), json_fallback.alias("_exact")]

    def _record(self, record_type: StructType) -> Column:
        return coalesce(from_json("_exact", record_type), super()._record(record_type))


@dataclass(frozen=True)
class AvroFiles(TableFiles):
    """Avro container format. Unsupported codecs fall back to no compression."""

    compression: str | None = "deflate"
    extension: str = ".avro"

    source = AVRO_SOURCE

    def _options(self) -> dict[str, object]:
        is_supported = self.compression in (
            "deflate",
            "snappy",
            "bzip2",
            "xz",
            "zstandard",
        )
        return {"compression": self.compression if is_supported else "uncompressed"}


def _build_message_columns(df: DataFrame) -> list[Column | str]:
    headers = (
        coalesce("headers", array())
        if "headers" in df.columns
        else array().cast(HEADERS_TYPE)
    )
    data_cols = (
        binary_or_empty("msg_key").alias("msg_key"),
        binary_or_empty("payload").alias("payload"),
        "broker_ts",
    )
    return ["partition_no", "msg_offset", *data_cols, headers.alias("headers")]


def _is_in_last_second_before_epoch(value: Column, data_type: DataType) -> Column:
    if "timestamp" not in data_type.simpleString():
        return lit(False)
    if isinstance(data_type, StructType):
        return reduce(
            or_,
            (
                _is_in_last_second_before_epoch(value[field.name], field.dataType)
                for field in data_type
            ),
        )
    if isinstance(data_type, MapType):
        return _is_in_last_second_before_epoch(
            map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        return exists(
            value,
            lambda element: _is_in_last_second_before_epoch(
                element, data_type.elementType
            ),
        )
    return (
        unix_millis(value).between(-999, -1)
        if isinstance(data_type, TimestampType)
        else lit(False)
    )
