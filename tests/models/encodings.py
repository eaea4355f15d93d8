"""Reference decoders for the test tables' binary payloads and files. Each returns None for malformed input."""

import gzip
import json
import struct
import zlib
from collections import deque
from functools import wraps

from tests.models.terms import (
    JsonNumber,
    parse_iso_time,
    parse_json_object,
    require,
    text,
)


def or_none(decode):
    @wraps(decode)
    def wrapper(*args):
        try:
            return decode(*args)
        except (ValueError, LookupError, TypeError, EOFError, OSError, zlib.error):
            return None

    return wrapper


def pop(data, num_bytes):
    require(0 <= num_bytes <= len(data))
    return bytes(data.popleft() for _ in range(num_bytes))


def read_int(data, num_bytes, signed=True):
    return int.from_bytes(pop(data, num_bytes), signed=signed)


def read_varint(data):
    varint_bytes = [data.popleft()]
    while varint_bytes[-1] > 127:
        varint_bytes.append(data.popleft())
    require(len(varint_bytes) <= 10)
    return sum(byte % 128 * 128**i for i, byte in enumerate(varint_bytes)) % 2**64


def unzigzag(number):
    return -(number + 1) // 2 if number % 2 else number // 2


def read_thrift_value(data, type_id):
    if type_id == 11:
        return pop(data, read_int(data, 4))
    if type_id == 12:
        return list(thrift_fields(data))
    if type_id in (13, 14, 15):
        elem_types = pop(data, 2 if type_id == 13 else 1)
        count = read_int(data, 4)
        require(count >= 0)
        return elem_types, [
            read_thrift_value(data, elem_type)
            for _ in range(count)
            for elem_type in elem_types
        ]
    return read_int(data, {2: 1, 3: 1, 4: 8, 6: 2, 8: 4, 10: 8}[type_id])


def thrift_fields(data):
    while type_id := data.popleft():
        yield read_int(data, 2), type_id, read_thrift_value(data, type_id)


@or_none
def thrift_field(payload, wanted_id, wanted_kind):
    fields = thrift_fields(deque(payload))
    return next(
        (
            value if type_id == wanted_kind else None
            for field_id, type_id, value in fields
            if field_id == wanted_id
        ),
        None,
    )


# Thrift binary protocol type IDs, indexed by compact protocol type ID.
COMPACT_TO_BINARY_TYPES = [None, 2, 2, 3, 6, 8, 10, 4, 11, 15, 14, 13, 12]


def read_compact_value(data, type_id):
    if type_id in (6, 8, 10):
        require((number := read_varint(data)) < 2 ** {6: 16, 8: 32, 10: 64}[type_id])
        return unzigzag(number)
    if type_id == 12:
        return list(compact_fields(data))
    if type_id == 13:
        count = read_varint(data)
        compact_types = divmod(data.popleft(), 16) if count else ()
    elif type_id in (14, 15):
        count, *compact_types = divmod(data.popleft(), 16)
        count = read_varint(data) if count == 15 else count
    else:
        return pop(
            data, read_varint(data) if type_id == 11 else {2: 1, 3: 1, 4: 8}[type_id]
        )
    elem_types = [
        COMPACT_TO_BINARY_TYPES[compact_type] for compact_type in compact_types if count
    ]
    return bytes(elem_types), [
        read_compact_value(data, elem_type)
        for _ in range(count)
        for elem_type in elem_types
    ]


def compact_fields(data):
    field_id = 0
    while header := data.popleft():
        field_id = (
            field_id + header // 16 if header >= 16 else unzigzag(read_varint(data))
        )
        type_id = COMPACT_TO_BINARY_TYPES[header % 16]
        yield field_id, type_id, (
            None if type_id == 2 else read_compact_value(data, type_id)
        )


@or_none
def service_call(payload, fields=thrift_fields):
    field_values = {
        (field_id, type_id): value
        for field_id, type_id, value in fields(deque(payload))
    }
    elem_types, latencies = field_values.get((6, 15), (b"", None))
    return {
        "timestamp": field_values[1, 10],
        "service_name": field_values[2, 11].decode(errors="replace"),
        "detail": (
            field_values[3, 11].decode(errors="replace")
            if (3, 11) in field_values
            else None
        ),
        "outcome": {0: "OK", 1: "RETRIED", 2: "FAILED"}.get(field_values.get((4, 8))),
        "started": field_values.get((5, 8)),
        "latencies": latencies if elem_types == b"\x08" or not latencies else None,
    }


def read_msgpack_value(data):
    code = data.popleft()
    if code <= 0x7F or code >= 0xE0:
        return struct.unpack("b", bytes([code]))[0]
    if code <= 0x8F or code in (0xDE, 0xDF):
        count = (
            code - 0x80 if code <= 0x8F else read_int(data, 2 ** (code - 0xDD), False)
        )
        return dict(
            (read_msgpack_value(data), read_msgpack_value(data)) for _ in range(count)
        )
    if code <= 0x9F or code in (0xDC, 0xDD):
        count = (
            code - 0x90 if code <= 0x9F else read_int(data, 2 ** (code - 0xDB), False)
        )
        return [read_msgpack_value(data) for _ in range(count)]
    if code <= 0xBF or code >= 0xD9:
        length = (
            code - 0xA0 if code <= 0xBF else read_int(data, 2 ** (code - 0xD9), False)
        )
        return pop(data, length).decode(errors="replace")
    if 0xC4 <= code <= 0xC6:
        return pop(data, read_int(data, 2 ** (code - 0xC4), False))
    if code in (0xCA, 0xCB):
        return (
            struct.unpack(">f", pop(data, 4))[0]
            if code == 0xCA
            else struct.unpack(">d", pop(data, 8))[0]
        )
    if 0xCC <= code <= 0xD3:
        return read_int(data, 2 ** (code % 4), signed=code >= 0xD0)
    return {0xC0: None, 0xC2: False, 0xC3: True}[code]


@or_none
def msgpack_map(payload):
    value = read_msgpack_value(deque(payload))
    return value if isinstance(value, dict) else None


def read_avro_value(data, schema):
    if isinstance(schema, list):
        require((branch := read_avro_value(data, "long")) >= 0)
        return read_avro_value(data, schema[branch])
    avro_type = schema["type"] if isinstance(schema, dict) else schema
    if avro_type in ("int", "long"):
        return unzigzag(read_varint(data))
    if avro_type in ("string", "bytes"):
        raw = pop(data, read_avro_value(data, "long"))
        return raw.decode(errors="replace") if avro_type == "string" else raw
    if avro_type == "record":
        return {
            field["name"]: read_avro_value(data, field["type"])
            for field in schema["fields"]
        }
    if avro_type == "enum":
        return dict(enumerate(schema["symbols"]))[read_avro_value(data, "long")]
    if avro_type in ("array", "map"):
        items = []
        while count := read_avro_value(data, "long"):
            if count < 0:
                read_avro_value(data, "long")
            for _ in range(abs(count)):
                key = read_avro_value(data, "string") if avro_type == "map" else None
                items.append(
                    (
                        key,
                        read_avro_value(data, schema.get("items") or schema["values"]),
                    )
                )
        return dict(items) if avro_type == "map" else [item for _, item in items]
    if avro_type == "double":
        return struct.unpack("<d", pop(data, 8))[0]
    return data.popleft() == 1 if avro_type == "boolean" else None


@or_none
def bare_avro(payload, schema):
    return read_avro_value(deque(payload), json.loads(schema.definition))


@or_none
def framed_avro(payload, schemas, reader):
    data = deque(payload)
    require(data.popleft() == 0 and reader)
    writer_schema = json.loads(
        {s.schema_id: s for s in schemas}[read_int(data, 4, False)].definition
    )
    reader_schema = json.loads(reader.definition)
    record = read_avro_value(data, writer_schema)
    require(reader_schema["name"] == writer_schema["name"])
    return {
        f["name"]: record[f["name"]] if f["name"] in record else f["default"]
        for f in reader_schema["fields"]
    }


@or_none
def avro_file(content):
    data, records = deque(content), []
    require(pop(data, 4) == b"Obj\x01")
    header = read_avro_value(data, {"type": "map", "values": "bytes"})
    sync_marker = pop(data, 16)
    while data:
        count, block = read_avro_value(data, "long"), read_avro_value(data, "bytes")
        block = deque(
            zlib.decompress(block, -15)
            if header.get("avro.codec") == b"deflate"
            else block
        )
        records += [
            read_avro_value(block, json.loads(header["avro.schema"]))
            for _ in range(count)
        ]
        require(pop(data, 16) == sync_marker)
    return records


def parse_proto_fields(payload):
    data, fields = deque(payload), {}
    while data:
        field_number, wire_type = divmod(read_varint(data), 8)
        require(field_number > 0)
        value = (
            read_varint(data)
            if wire_type == 0
            else pop(
                data, read_varint(data) if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )
        )
        fields.setdefault((field_number, wire_type), []).append(value)
    return fields


def to_signed_int64(number):
    return number - 2**64 if number >= 2**63 else number


TRIP_MODES = {0: "WALK", 1: "BIKE", 2: "VAN"}


@or_none
def binary_trip(payload):
    def get_last_value(fields, key, convert):
        return convert(fields[key][-1]) if key in fields else None

    def decode_string(raw):
        return raw.decode(errors="replace")

    trip = parse_proto_fields(payload)
    audit = parse_proto_fields(b"".join(trip.get((6, 2), [])))
    recorded = parse_proto_fields(b"".join(audit.get((1, 2), [])))
    recorded_ms = (
        to_signed_int64(recorded.get((1, 0), [0])[-1]) * 1000
        + to_signed_int64(recorded.get((2, 0), [0])[-1]) // 10**6
    )
    return {
        "timestamp": trip[1, 0][-1],
        "trip_id": get_last_value(trip, (2, 2), decode_string),
        "climb_m": get_last_value(trip, (3, 0), unzigzag),
        "distance_km": get_last_value(
            trip, (4, 1), lambda raw: struct.unpack("<d", raw)[0]
        ),
        "stops": [decode_string(stop) for stop in trip.get((5, 2), [])],
        "recorded_ms": recorded_ms if (1, 2) in audit else None,
        "origin": get_last_value(audit, (2, 2), decode_string),
        "mode": get_last_value(trip, (7, 0), TRIP_MODES.get),
    }


@or_none
def json_trip(payload):
    require((trip := parse_json_object(payload)) is not None)

    def get_field(convert, *names, source=trip):
        return next(
            (convert(source[name]) for name in names if source.get(name) is not None),
            None,
        )

    def require_type(expected_type):
        return lambda value: require(isinstance(value, expected_type)) or value

    def parse_mode(value):
        return (
            TRIP_MODES[int(value.text)]
            if isinstance(value, JsonNumber)
            else value if value in TRIP_MODES.values() else None
        )

    audit = get_field(require_type(dict), "audit") or {}
    require(0 <= int(text(trip["timestamp"])) < 2**64)
    return {
        "timestamp": int(text(trip["timestamp"])),
        "trip_id": get_field(require_type(str), "trip_id", "tripId"),
        "climb_m": get_field(lambda value: int(text(value)), "climb_m", "climbM"),
        "distance_km": get_field(
            lambda value: float(text(value)), "distance_km", "distanceKm"
        ),
        "stops": [
            require_type(str)(stop)
            for stop in get_field(require_type(list), "stops") or []
        ],
        "recorded_ms": get_field(
            lambda value: require_type(int)(parse_iso_time(value)),
            "recorded",
            source=audit,
        ),
        "mode": get_field(parse_mode, "mode"),
    }


@or_none
def second_varint(payload):
    data = deque(payload)
    read_varint(data)
    return to_signed_int64(read_varint(data))


@or_none
def sequence_file(content):
    """Decode a Hadoop SequenceFile into (offset, key, broker time, payload) records."""

    def read_vint(source):
        first_byte = read_int(source, 1)
        return (
            first_byte
            if first_byte >= -112
            else read_int(source, -112 - first_byte, False)
        )

    data, pairs = deque(content), []
    require(pop(data, 4) == b"SEQ\x06")
    key_class, _, (is_compressed, _) = (
        pop(data, read_vint(data)),
        pop(data, read_vint(data)),
        pop(data, 2),
    )
    if is_compressed:
        pop(data, read_vint(data))
    pop(data, 4 + 16)
    while data:
        if (length := read_int(data, 4)) != -1:
            key = pop(data, read_int(data, 4))
            pairs.append((key, pop(data, length - len(key))))
            continue
        pop(data, 16)
        if is_compressed:
            count = read_vint(data)
            key_lengths, keys, value_lengths, values = (
                deque(zlib.decompress(pop(data, read_vint(data)))) for _ in range(4)
            )
            pairs += [
                (
                    pop(keys, read_vint(key_lengths)),
                    pop(values, read_vint(value_lengths)),
                )
                for _ in range(count)
            ]
    decoded_pairs = [
        (
            {1: int.from_bytes(key)} if b"Long" in key_class else msgpack_map(key[4:]),
            value,
        )
        for key, value in pairs
    ]
    return [
        (key[1], key.get(2, b""), key.get(3), value[4:]) for key, value in decoded_pairs
    ]


@or_none
def text_file(content, extension):
    decompressed = gzip.decompress(content) if extension == ".gz" else content
    *records, trailing_bytes = decompressed.split(
        b"\x1e" if extension == ".rs" else b"\n"
    )
    require(not trailing_bytes)
    return records
