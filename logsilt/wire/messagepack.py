"""Decode a MessagePack value into Python objects."""

from logsilt.wire.cursor import Cursor

# Type bytes from the MessagePack specification, with the struct format of the number or length that follows.
_CONSTANTS = {0xC0: None, 0xC2: False, 0xC3: True}
_NUMBER_FORMATS = dict(
    enumerate((">f", ">d", ">B", ">H", ">I", ">Q", ">b", ">h", ">i", ">q"), start=0xCA)
)
_LENGTH_PREFIXED_TYPES = {
    0xC4: ("bytes", ">B"),
    0xC5: ("bytes", ">H"),
    0xC6: ("bytes", ">I"),
    0xC7: ("extension", ">B"),
    0xC8: ("extension", ">H"),
    0xC9: ("extension", ">I"),
    0xD9: ("string", ">B"),
    0xDA: ("string", ">H"),
    0xDB: ("string", ">I"),
    0xDC: ("array", ">H"),
    0xDD: ("array", ">I"),
    0xDE: ("map", ">H"),
    0xDF: ("map", ">I"),
}


def unpack_map(payload: bytes) -> dict:
    """Decode the complete map at the start of ``payload``, ignoring any trailing bytes."""
    value = _value(Cursor(payload))
    if not isinstance(value, dict):
        raise ValueError("not a map")
    return value


def _value(cursor: Cursor):
    type_byte = cursor.take(1)[0]
    if type_byte < 0x80 or type_byte >= 0xE0:
        return type_byte - 2 * (type_byte & 0x80)
    if type_byte in _NUMBER_FORMATS:
        return cursor.number(_NUMBER_FORMATS[type_byte])
    if type_byte in _CONSTANTS:
        return _CONSTANTS[type_byte]
    value_type, size = _read_type_and_size(cursor, type_byte)
    if value_type == "string":
        return cursor.take(size).decode(errors="replace")
    if value_type == "array":
        return [_value(cursor) for _ in range(size)]
    if value_type == "map":
        pairs = [(_value(cursor), _value(cursor)) for _ in range(size)]
        return {key: value for key, value in pairs if not isinstance(key, (list, dict))}
    return cursor.take(size + (value_type == "extension"))


def _read_type_and_size(cursor: Cursor, type_byte: int) -> tuple[str, int]:
    if type_byte < 0xA0:
        return "map" if type_byte < 0x90 else "array", type_byte & 0x0F
    if type_byte < 0xC0:
        return "string", type_byte & 0x1F
    if 0xD4 <= type_byte <= 0xD8:
        return "extension", 1 << (type_byte - 0xD4)
    if type_byte not in _LENGTH_PREFIXED_TYPES:
        raise ValueError("unknown type byte")
    value_type, length_format = _LENGTH_PREFIXED_TYPES[type_byte]
    return value_type, cursor.number(length_format)
