"""Distributed reading and writing of WARC records (ISO 28500) as DataFrame rows."""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from logsilt.llm.batches import SLICE_BYTES, Batches, slice_batches
from logsilt.llm.tables import stored
from logsilt.session import for_each_row, prevent_auto_broadcast
from logsilt.storage import Folder, Scratch

FILE_BYTES = 1 << 30

Headers = list[tuple[str, str]]


class Record(NamedTuple):
    """A WARC record: its headers, with order and duplicates preserved, and its content block."""

    headers: Headers
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Record":
        """Parse the record at the start of ``data``. Raises ``ValueError`` if it is invalid or truncated."""
        header_bytes, separator, body = data.partition(b"\r\n\r\n")
        if not separator:
            raise ValueError("not a WARC record")
        headers, length = _parse_record_header(header_bytes)
        if len(body) < length:
            raise ValueError("the record is cut off")
        return cls(headers, body[:length])

    def serialized(self) -> bytes:
        fields = "".join(
            f"{name}: {value}\r\n"
            for name, value in self.headers
            if name.lower() != "content-length"
        )
        return b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
            fields.encode(),
            len(self.block),
            self.block,
        )


def parse_headers(lines: Iterable[bytes]) -> Headers:
    """Parse WARC or HTTP ``name: value`` header lines. An indented line continues the previous value."""
    headers = []
    for raw_line in lines:
        line = raw_line.decode(errors="replace")
        name, colon, value = line.partition(":")
        if headers and line.startswith((" ", "\t")):
            headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
        elif colon:
            headers.append((name.strip(), value.strip()))
    return headers


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_warc(
    spark: SparkSession, location: str, pattern: str = "*.{warc,warc.gz}"
) -> DataFrame:
    """Read all matching files under ``location`` into ``file``, ``record_no``, ``record`` and ``error`` columns.

    Files are streamed and may be plain or gzipped. A corrupt or truncated file yields the complete
    records before the failure, followed by a row with an ``error`` and a null record.
    """
    schema = pa.schema(
        {
            "file": pa.string(),
            "record_no": pa.int64(),
            "record": pa.binary(),
            "error": pa.string(),
        }
    )

    def read_partition(batches: Batches) -> Batches:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            parent, _, name = uri.rpartition("/")
            rows, buffered_bytes = [], 0
            with Folder(parent).open(name) as stream:
                for record_no, (record, error) in enumerate(_iter_records(stream)):
                    rows.append(
                        {
                            "file": uri,
                            "record_no": record_no,
                            "record": record,
                            "error": error,
                        }
                    )
                    buffered_bytes += len(record or b"")
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.load(
        location, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    ).select("path")
    return prevent_auto_broadcast(
        files.mapInArrow(
            read_partition, "file string, record_no bigint, record binary, error string"
        )
    )


def write_warc(
    records: DataFrame, location: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write each ``record`` as one gzip member of a file with its ``extension``, in a new or empty folder.

    Returns the remaining columns plus the record's ``place`` (``file``, ``offset``, ``length``), which is
    null for a null record and replaces any existing column of that name. There is no shuffle: each task
    rolls its own files at ``file_bytes``. Only files from successful task attempts are moved into ``location``.
    """
    spark = records.sparkSession
    folder = Folder.of(spark, location)
    if any(not path.startswith("_") for path, _ in folder.entries()):
        raise FileExistsError(f"{location} is not empty")
    position_type = "struct<file string, offset bigint, length bigint>"
    rows = records.drop("place").select(
        struct("*").dropFields("record").alias("row"), "record", "extension"
    )
    schema = rows.select(
        "row", lit(None).cast(position_type).alias("place"), lit("").alias("attempt")
    ).schema
    with Scratch(folder, "_staging") as staging:
        staging_path = staging.path

        def write_partition(batches: Batches) -> Batches:
            attempt = f"{staging_path}/{uuid.uuid4().hex}"
            with _RollingFileWriter(
                folder.child(attempt), TaskContext.get().partitionId(), file_bytes
            ) as writer:
                for batch in slice_batches(batches, "record"):
                    positions = map(
                        writer.append,
                        batch["record"].to_pylist(),
                        batch["extension"].to_pylist(),
                    )
                    positions = pa.array(
                        positions,
                        pa.struct(
                            {"file": pa.string(), "offset": "int64", "length": "int64"}
                        ),
                    )
                    yield pa.record_batch(
                        {
                            "row": batch["row"],
                            "place": positions,
                            "attempt": [attempt] * len(batch),
                        }
                    )

        def commit_file(attempt: str, file: str) -> None:
            if not folder.exists(file):
                folder.move(f"{attempt}/{file}", file)

        index = stored(rows.mapInArrow(write_partition, schema))
        for_each_row(
            index.select("attempt", "place.file").dropna().distinct(), commit_file
        )
    return index.select("row.*", "place")


class _RollingFileWriter(ExitStack):
    """Per-task writer that keeps one file open per extension and rolls it at a size limit."""

    def __init__(self, folder: Folder, partition_id: int, file_bytes: int):
        super().__init__()
        self._folder = folder
        self._task = partition_id
        self._file_bytes = file_bytes
        self._open: dict[str, tuple[int, ExitStack, BinaryIO]] = {}

    def append(
        self, record: bytes | None, extension: str | None
    ) -> tuple[str, int, int] | None:
        if record is None:
            return None
        extension = extension or "warc"
        file_no, exit_stack, stream = self._open.get(extension) or self._begin(
            extension, 0
        )
        if stream.tell() >= self._file_bytes:
            exit_stack.close()
            file_no, exit_stack, stream = self._begin(extension, file_no + 1)
        return (
            self._name(extension, file_no),
            stream.tell(),
            stream.write(zlib.compress(record, 3, wbits=31)),
        )

    def _begin(self, extension: str, file_no: int) -> tuple[int, ExitStack, BinaryIO]:
        exit_stack = self.enter_context(ExitStack())
        stream = exit_stack.enter_context(
            self._folder.create(self._name(extension, file_no))
        )
        self._open[extension] = file_no, exit_stack, stream
        return self._open[extension]

    def _name(self, extension: str, file_no: int) -> str:
        return f"{self._task:05d}-{file_no:04d}.{extension}.gz"


def _parse_record_header(header_bytes: bytes) -> tuple[Headers, int]:
    if not header_bytes.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    headers = parse_headers(header_bytes.splitlines()[1:])
    length = headers_to_dict(headers).get("content-length", "")
    if not length.isdecimal():
        raise ValueError("the record has no valid Content-Length")
    return headers, int(length)


def _iter_records(stream: BinaryIO) -> Iterator[tuple[bytes | None, str | None]]:
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("not a WARC record")
            chunks = [line]
            while chunks[-1].strip():
                chunks.append(stream.readline())
            _, remaining_bytes = _parse_record_header(b"".join(chunks))
            while remaining_bytes and (
                chunk := stream.read(min(remaining_bytes, 1 << 24))
            ):
                chunks.append(chunk)
                remaining_bytes -= len(chunk)
            if remaining_bytes:
                raise ValueError("the record is cut off")
            yield b"".join([*chunks, b"\r\n\r\n"]), None
    except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
        yield None, str(error)
