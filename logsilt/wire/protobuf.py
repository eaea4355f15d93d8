"""Decode Protobuf messages into Python objects using the optional ``protobuf`` package."""

import re
from collections.abc import Callable, Iterator

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

try:
    from google.protobuf import (
        descriptor_pb2,
        descriptor_pool,
        json_format,
        message_factory,
        timestamp_pb2,
    )
except ImportError:
    descriptor_pb2 = descriptor_pool = json_format = message_factory = timestamp_pb2 = (
        None
    )

# Protobuf scalar types mapped to Spark types. Unsigned types use the next wider Spark type.
_SCALAR_TYPES = {
    "double": DoubleType(),
    "float": FloatType(),
    "bool": BooleanType(),
    "string": StringType(),
    "bytes": BinaryType(),
    **dict.fromkeys(("int32", "sint32", "sfixed32"), IntegerType()),
    **dict.fromkeys(("int64", "sint64", "sfixed64", "uint32", "fixed32"), LongType()),
    **dict.fromkeys(("uint64", "fixed64"), DecimalType(20, 0)),
}
_STATEMENT_PATTERN = re.compile(r"\s*([^;{}]*?)\s*([;{}])")
_FIELD_PATTERN = re.compile(
    r"(?:(required|optional|repeated)\s+)?([\w.]+)\s+(\w+)\s*=\s*(\d+)\s*(?:\[.*\])?",
    re.DOTALL,
)


def compile_source(source: str) -> bytes:
    """Compile ``.proto`` source into a serialized descriptor set. Supports messages, enums and timestamps.

    For other features (maps, oneofs, other imports), use ``protoc --descriptor_set_out``.
    """
    _require_protobuf()
    descriptor_set = descriptor_pb2.FileDescriptorSet()
    timestamp_pb2.DESCRIPTOR.CopyToProto(descriptor_set.file.add())
    file_proto = descriptor_set.file.add(
        name="declared.proto", dependency=[descriptor_set.file[0].name]
    )
    statements = iter(
        _STATEMENT_PATTERN.findall(re.sub(r"(?s)/\*.*?\*/|//[^\n]*", " ", source))
    )
    _parse_declarations(statements, file_proto, file_proto.message_type, file_proto)
    return descriptor_set.SerializeToString()


def build_message_decoder(
    descriptors: bytes, name: str, accept_json: bool = False
) -> tuple[StructType, Callable]:
    """Return the Spark schema and a decoder for the named message in a descriptor set.

    If ``accept_json`` is set, try parsing each payload as Protobuf JSON first. Unknown fields are ignored,
    missing optional fields become null, and enums are decoded to their names.
    """
    _require_protobuf()
    pool = descriptor_pool.DescriptorPool()
    files = descriptor_pb2.FileDescriptorSet.FromString(descriptors).file
    for file in files:
        pool.Add(file)
    packages = [
        file.package
        for file in files
        if file.package and name in (m.name for m in file.message_type)
    ]
    descriptor = pool.FindMessageTypeByName(
        f"{packages[-1]}.{name}" if packages else name
    )
    message_class = message_factory.GetMessageClass(descriptor)
    schema, convert = _build_message_converter(descriptor)

    def parse(payload: bytes):
        if accept_json:
            try:
                return json_format.Parse(
                    payload.decode(), message_class(), ignore_unknown_fields=True
                )
            except (json_format.ParseError, ValueError):
                pass
        return message_class.FromString(payload)

    def decode(payload: bytes) -> dict:
        message = parse(payload)
        if not message.IsInitialized():
            raise ValueError(
                f"required field {message.FindInitializationErrors()[0]} is missing"
            )
        return convert(message)

    return schema, decode


def _require_protobuf() -> None:
    if descriptor_pb2 is None:
        raise ImportError("decoding Protobuf topics needs the protobuf package")


def _parse_declarations(
    statements: Iterator[tuple[str, str]], scope, messages, file_proto
) -> None:
    """Parse declarations up to the closing brace and add them to a file or message descriptor."""
    for statement, delimiter in statements:
        keyword, name = (*re.findall(r"[\w.]+", statement), "", "")[:2]
        if delimiter == "}":
            return
        if keyword == "message" and delimiter == "{":
            message = messages.add(name=name)
            _parse_declarations(statements, message, message.nested_type, file_proto)
        elif keyword == "enum" and delimiter == "{":
            enum = scope.enum_type.add(name=name)
            for entry, _ in iter(statements.__next__, ("", "}")):
                if match := re.match(r"(\w+)\s*=\s*(-?\w+)", entry):
                    enum.value.add(name=match[1], number=int(match[2], 0))
        elif keyword in ("syntax", "package") and scope is file_proto:
            setattr(file_proto, keyword, name)
        elif keyword not in ("", "import", "option", "reserved"):
            _parse_field(statement, scope, file_proto)


def _parse_field(statement: str, message, file_proto) -> None:
    if not (match := _FIELD_PATTERN.fullmatch(statement)):
        raise ValueError(f"{statement!r} needs a descriptor set compiled by protoc")
    label, proto_type, name, number = match.groups()
    type_kwargs = (
        {"type": f"TYPE_{proto_type.upper()}"}
        if proto_type in _SCALAR_TYPES
        else {"type_name": proto_type}
    )
    field = message.field.add(
        name=name,
        number=int(number),
        label=f"LABEL_{(label or 'optional').upper()}",
        **type_kwargs,
    )
    if label == "optional" and file_proto.syntax == "proto3":
        field.proto3_optional, field.oneof_index = True, len(message.oneof_decl)
        message.oneof_decl.add(name=f"_{name}")


def _build_message_converter(descriptor) -> tuple[DataType, Callable]:
    if descriptor.full_name == "google.protobuf.Timestamp":
        return TimestampType(), _to_microseconds
    fields = [
        (field.name, field.has_presence, *_build_field_converter(field))
        for field in descriptor.fields
    ]

    def convert(message) -> dict:
        return {
            name: (
                None
                if has_presence and not message.HasField(name)
                else convert_value(getattr(message, name))
            )
            for name, has_presence, _, convert_value in fields
        }

    return (
        StructType([StructField(name, data_type) for name, _, data_type, _ in fields]),
        convert,
    )


def _build_field_converter(field) -> tuple[DataType, Callable]:
    if field.message_type and field.message_type.GetOptions().map_entry:
        (key_type, convert_key), (value_type, convert_value) = map(
            _single, field.message_type.fields
        )
        return MapType(key_type, value_type), lambda items: [
            (convert_key(key), convert_value(items[key])) for key in sorted(items)
        ]
    value_type, convert_value = _single(field)
    return (
        (ArrayType(value_type), lambda items: list(map(convert_value, items)))
        if field.is_repeated
        else (value_type, convert_value)
    )


def _single(field) -> tuple[DataType, Callable]:
    if field.message_type:
        return _build_message_converter(field.message_type)
    if field.enum_type:
        return (
            StringType(),
            {
                value.number: value.name for value in reversed(field.enum_type.values)
            }.get,
        )
    proto_type = (
        descriptor_pb2.FieldDescriptorProto.Type.Name(field.type)
        .removeprefix("TYPE_")
        .lower()
    )
    if proto_type == "string":
        return StringType(), lambda text: (
            text.decode(errors="replace") if isinstance(text, bytes) else text
        )
    return _SCALAR_TYPES[proto_type], lambda value: value


def _to_microseconds(timestamp) -> int:
    """Convert to epoch microseconds, clamped to about +/-146,000 years so out-of-range values do not fail the message."""
    return max(
        -(2**62), min(timestamp.seconds * 1_000_000 + timestamp.nanos // 1_000, 2**62)
    )
