"""Validate Avro records and container files before passing them to Spark's Avro reader.

Spark does all the decoding, but it fails on the first corrupt record and does not detect truncated
files. These validators scan the bytes first, without deserializing the records.
"""

import bz2
import json
import lzma
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa

from logsilt.wire.compression import unpacked, unsnappy
from logsilt.wire.cursor import Cursor

MAGIC = b"Obj\x01"

# Advances the cursor past one value, raising ``ValueError`` if it is invalid.
Validator = Callable[[Cursor], object]

# Fixed-width types, named types and allowed type promotions, from the Avro specification.
_FIXED_WIDTHS = {"null": 0, "boolean": 1, "float": 4, "double": 8}
_NAMED_TYPES = ("record", "enum", "fixed")
_TYPE_PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}
_BLOCK_CODECS = {
    b"null": bytes,
    b"deflate": lambda data: zlib.decompress(data, wbits=-15),
    b"bzip2": bz2.decompress,
    b"xz": lzma.decompress,
    b"snappy": lambda data: unsnappy(data[:-4]),
    b"zstandard": lambda data: pa.input_stream(
        pa.py_buffer(data), compression="zstd"
    ).read(),
}


def build_record_validator(
    writer_schema: str, reader_schema: str, any_name: bool = False
) -> Validator:
    """Build a validator for records written with ``writer_schema`` and read with ``reader_schema``."""
    try:
        writer, reader = (
            _expand_schema(json.loads(text), {}, "")
            for text in (writer_schema, reader_schema)
        )
        return _build_validator(
            writer,
            reader | {"short_name": writer["short_name"]} if any_name else reader,
        )
    except (KeyError, TypeError, AttributeError) as error:
        raise ValueError(f"the schema is malformed or recursive: {error}") from error


def check_container(stream: BinaryIO, reader_schema: str) -> bool:
    """Return True if the entire container file is readable; otherwise raise ``ValueError`` with the reason."""
    cursor = Cursor(stream)
    _require(cursor.take(4) == MAGIC, "not an Avro container file")
    header = {_read_bytes(cursor): _read_bytes(cursor) for _ in _iter_items(cursor)}
    sync_marker = cursor.take(16)
    codec = header.get(b"avro.codec", b"null")
    _require(codec in _BLOCK_CODECS, "no codec of Avro's")
    validate_record = build_record_validator(
        header.get(b"avro.schema", b"").decode(), reader_schema, any_name=True
    )
    while first_byte := cursor.take_or_end(1):
        record_count = cursor.zigzag(first_byte)
        compressed = _read_bytes(cursor)
        _require(
            record_count >= 0 and cursor.take(16) == sync_marker,
            "a block without its sync marker",
        )
        block = Cursor(unpacked(_BLOCK_CODECS[codec], compressed))
        for _ in range(record_count):
            validate_record(block)
        _require(not block.read(1), "bytes after a block's records")
    return True


def _expand_schema(schema, named_types: dict, namespace: str) -> dict:
    """Normalize every type in a schema to a dictionary and inline references to named types."""

    def qualify(name: str) -> str:
        return name if "." in name else f"{namespace}.{name}"

    if isinstance(schema, list):
        return {
            "type": "union",
            "branches": [
                _expand_schema(branch, named_types, namespace) for branch in schema
            ],
        }
    if isinstance(schema, str):
        return (
            {"type": schema}
            if schema in _FIXED_WIDTHS | _TYPE_PROMOTIONS
            else named_types.get(qualify(schema)) or named_types[f".{schema}"]
        )
    avro_type, schema = schema["type"], dict(schema)
    if avro_type in _NAMED_TYPES:
        namespace = (
            schema["name"].rpartition(".")[0]
            or schema.get("namespace", namespace)
            or ""
        )
        schema["names"] = [
            qualify(name) for name in (schema["name"], *schema.get("aliases", ()))
        ]
        schema["short_name"] = schema["name"].rpartition(".")[2]
        schema["fields"] = [
            f | {"type": _expand_schema(f["type"], named_types, namespace)}
            for f in schema.get("fields", ())
        ]
        named_types[schema["names"][0]] = schema
    elif avro_type in ("array", "map"):
        schema["items"] = _expand_schema(
            schema["items" if avro_type == "array" else "values"],
            named_types,
            namespace,
        )
    else:
        schema |= _expand_schema(avro_type, named_types, namespace)
    return schema


def _build_validator(writer: dict, reader: dict) -> Validator:
    writer_type = writer["type"]
    if writer_type == "union":
        return _build_union_validator(
            [_build_validator(branch, reader) for branch in writer["branches"]]
        )
    if reader["type"] == "union":
        matches = [
            branch
            for branch in reader["branches"]
            if _schemas_match(writer, branch, in_union=True)
        ]
        return (
            _build_validator(
                writer, min(matches, key=lambda branch: branch["type"] != writer_type)
            )
            if matches
            else _raise_unresolvable
        )
    if not _schemas_match(writer, reader):
        return _raise_unresolvable
    if writer_type == "record":
        return _build_fields_validator(writer, reader)
    if writer_type == "enum":
        resolvable = (
            name in reader["symbols"] or "default" in reader
            for name in writer["symbols"]
        )
        return _build_union_validator(
            [
                _chain_validators([]) if is_resolvable else _raise_unresolvable
                for is_resolvable in resolvable
            ]
        )
    if writer_type in ("array", "map"):
        item_validator = _build_validator(writer["items"], reader["items"])
        return _build_collection_validator(
            item_validator
            if writer_type == "array"
            else _chain_validators([_read_bytes, item_validator])
        )
    width = writer.get("size", _FIXED_WIDTHS.get(writer_type))
    read_value = (
        {"int": _read_int, "long": Cursor.zigzag}.get(writer_type, _read_bytes)
        if width is None
        else lambda cursor: cursor.take(width)
    )
    if reader.get("logicalType") == "decimal":
        return lambda cursor: _validate_decimal(read_value(cursor), reader["precision"])
    if reader.get("logicalType", "").endswith("timestamp-millis"):
        return lambda cursor: _require(
            abs(read_value(cursor)) * 1_000 < 2**63, "a time is out of range"
        )
    return read_value


def _schemas_match(writer: dict, reader: dict, in_union: bool = False) -> bool:
    writer_type = writer["type"]
    if writer_type != reader["type"] or writer_type not in _NAMED_TYPES:
        return reader["type"] in (writer_type, *_TYPE_PROMOTIONS.get(writer_type, ()))
    short_name_matches = writer["short_name"] == reader["short_name"] and not in_union
    return (short_name_matches or writer["names"][0] in reader["names"]) and writer.get(
        "size"
    ) == reader.get("size")


def _build_fields_validator(writer: dict, reader: dict) -> Validator:
    reader_fields = {field["name"]: field for field in reader["fields"]}
    if writer["names"][0] in reader["names"]:
        reader_fields |= {
            alias: field
            for field in reader["fields"]
            for alias in field.get("aliases", ())
        }
    target_fields = [
        reader_fields.get(field["name"], field) for field in writer["fields"]
    ]
    if any(
        "default" not in field and field not in target_fields
        for field in reader["fields"]
    ):
        return _raise_unresolvable
    return _chain_validators(
        [
            _build_validator(field["type"], target["type"])
            for field, target in zip(writer["fields"], target_fields)
        ]
    )


def _chain_validators(validators: list[Validator]) -> Validator:
    def validate_all(cursor: Cursor) -> None:
        for validator in validators:
            validator(cursor)

    return validate_all


def _build_union_validator(validators: list[Validator]) -> Validator:
    def validate_branch(cursor: Cursor) -> None:
        branch_index = _read_int(cursor)
        _require(
            0 <= branch_index < len(validators), "a branch or symbol is out of range"
        )
        validators[branch_index](cursor)

    return validate_branch


def _build_collection_validator(item_validator: Validator) -> Validator:
    def validate_items(cursor: Cursor) -> None:
        for _ in _iter_items(cursor):
            item_validator(cursor)

    return validate_items


def _iter_items(cursor: Cursor) -> Iterator[int]:
    """Yield once per array or map item, consuming block headers along the way."""
    while count := cursor.zigzag():
        block_end = cursor.zigzag() + cursor.tell() if count < 0 else None
        _require(abs(count) < 2**30, "a block is too long")
        yield from range(abs(count))
        _require(
            block_end in (None, cursor.tell()), "a block has another size than it says"
        )


def _read_int(cursor: Cursor) -> int:
    start, value = cursor.tell(), cursor.zigzag()
    _require(
        -(2**31) <= value < 2**31 and cursor.tell() - start <= 5,
        "an int is out of range",
    )
    return value


def _read_bytes(cursor: Cursor) -> bytes:
    return cursor.take(cursor.zigzag())


def _validate_decimal(unscaled_bytes: bytes, precision: int) -> None:
    _require(
        bool(unscaled_bytes)
        and abs(int.from_bytes(unscaled_bytes, signed=True)) < 10**precision,
        "a decimal is out of range",
    )


def _raise_unresolvable(_: Cursor) -> None:
    raise ValueError("the writer's schema does not resolve to the reader's")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)
