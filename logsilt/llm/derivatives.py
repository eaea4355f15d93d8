"""Derive metadata (WAT) and plain-text conversion (WET) records from WARC response records."""

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logsilt.functions.basics import map_lookup
from logsilt.llm.batches import Batches, slice_batches
from logsilt.llm.pages import Response
from logsilt.llm.warc import FILE_BYTES, Record, headers_to_dict, digest, write_warc

_DERIVED_SCHEMA = (
    "warc_type string, record_id string, refers_to string, concurrent_to string, target_uri string, "
    "warc_date string, block_digest string, source_block_digest string, source_payload_digest string, "
    "digests_match boolean, content string, error string, record binary"
)

# The WARC header fields of a derived record and the columns that populate them.
_HEADER_FIELDS = (
    ("WARC-Type", "warc_type"),
    ("WARC-Record-ID", "record_id"),
    ("WARC-Date", "warc_date"),
    ("WARC-Target-URI", "target_uri"),
    ("WARC-Refers-To", "refers_to"),
    ("WARC-Concurrent-To", "concurrent_to"),
    ("WARC-Block-Digest", "block_digest"),
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_EXTENSIONS = {"metadata": "wat", "conversion": "wet"}


def derive_records(records: DataFrame) -> DataFrame:
    """Return a ``metadata`` row and a ``conversion`` row for each response in the binary column ``record``.

    Both rows reference the response by id and keep its URI and date. The metadata row's ``content`` is JSON
    with all the response's WARC and HTTP headers, digests, title and links, and its ``concurrent_to`` is the
    conversion's id. The conversion row's ``content`` is the plain text. ``record`` is the serialized derived
    record. Its id is derived from the response id, so reruns and duplicate rows produce identical records.

    Source digests are kept as declared, or computed if missing; ``digests_match`` reports whether they are
    valid. A response without an id gets one based on its content hash. No conversion is emitted if the response
    is neither HTML nor plain text, or if its payload is unreadable; the latter sets the metadata row's ``error``.
    A null or malformed record produces one row with only ``error`` set. Other record types are skipped.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_DERIVED_SCHEMA))

    def derive_partition(batches: Batches) -> Batches:
        for chunk in slice_batches(batches, "record"):
            rows = [
                row
                for data in chunk["record"].to_pylist()
                for row in _derive_from_record(data or b"")
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return records.select("record").mapInArrow(derive_partition, _DERIVED_SCHEMA)


def build_derivatives(
    records: DataFrame, location: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write the output of ``derive_records`` to ``.wat.gz`` and ``.wet.gz`` files in a new folder.

    Returns the derived rows with ``record`` replaced by its ``file``, ``offset`` and ``length``.
    """
    derived = derive_records(records).withColumn(
        "extension", map_lookup(col("warc_type"), _EXTENSIONS)
    )
    return (
        write_warc(derived, location, file_bytes)
        .select("*", "place.*")
        .drop("extension", "place")
    )


def _derive_from_record(data: bytes) -> Iterator[dict]:
    try:
        source = Record.parse(data)
    except ValueError as exc:
        yield {"error": str(exc)}
        return
    headers = headers_to_dict(source.headers)
    if headers.get("warc-type", "").lower() != "response":
        return
    response = Response("", [], source.block)
    page = None
    error = None
    try:
        response = Response.parse(source.block)
        page = response.page()
    except ValueError as exc:
        error = str(exc)

    block_digest, block_matches = _checked(
        headers.get("warc-block-digest"), source.block
    )
    payload_digest, payload_matches = _checked(
        headers.get("warc-payload-digest"), response.payload
    )
    base_fields = {
        "refers_to": headers.get("warc-record-id") or _record_id(digest(data)),
        "target_uri": headers.get("warc-target-uri"),
        "warc_date": headers.get("warc-date"),
        "source_block_digest": block_digest,
        "source_payload_digest": payload_digest,
        "digests_match": block_matches and payload_matches,
    }
    metadata = {
        "warc_headers": source.headers,
        "http": {"status_line": response.status_line, "headers": response.headers},
        "digests": {
            "block": block_digest,
            "payload": payload_digest,
            "match": base_fields["digests_match"],
        },
        "payload_length": len(response.payload),
        "title": page and page.title,
        "links": page.links if page else [],
        "error": error,
    }
    conversion = page and _row("conversion", page.text, base_fields)
    metadata_fields = {
        "concurrent_to": conversion and conversion["record_id"],
        "error": error,
    }
    yield _row("metadata", json.dumps(metadata), base_fields | metadata_fields)
    if conversion:
        yield conversion


def _row(warc_type: str, content: str, fields: dict) -> dict:
    block = content.encode(errors="replace")
    record_id = _record_id(f"{warc_type} of {fields['refers_to']}")
    row = fields | {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": digest(block),
        "content": block,
    }
    headers = [
        (header, row[column]) for header, column in _HEADER_FIELDS if row.get(column)
    ]
    return row | {
        "record": Record(
            [*headers, ("Content-Type", _CONTENT_TYPES[warc_type])], block
        ).serialized()
    }


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _checked(declared: str | None, data: bytes) -> tuple[str, bool]:
    """Return the declared digest (computed if missing) and whether it matches ``data``. Accepts base32 or hex."""
    if not declared:
        return digest(data), True
    label, _, value = declared.lower().partition(":")
    algorithm = label.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return declared, False
    actual = hashlib.new(algorithm, data).digest()
    return declared, value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")
