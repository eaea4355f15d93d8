"""Spark expressions that read and write fixed binary layouts without an external decoder."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    reverse,
    shiftleft,
    substring,
    unhex,
    when,
)

from logsilt.functions.basics import bind

FRAME_HEADER_BYTES = 5

_HEX_VARINT = "(?:[89A-F].){0,9}[0-7]."


def read_big_endian(data: Column, start: int, width: int) -> Column:
    """Read a big-endian integer of ``width`` bytes at 1-based position ``start``. Eight-byte values are signed."""
    if width <= 4:
        return conv(F.hex(substring(data, start, width)), 16, 10).try_cast("bigint")
    return shiftleft(read_big_endian(data, start, width - 4), 32).bitwiseOR(
        read_big_endian(data, start + width - 4, 4)
    )


def to_big_endian(number: Column, width: int) -> Column:
    """Encode an integer as ``width`` big-endian bytes."""
    return unhex(lpad(F.hex(number), 2 * width, "0"))


def framed_schema_id(payload: Column) -> Column:
    """Extract the schema id from a payload in Schema Registry wire format: a zero magic byte, then a four-byte id."""
    is_framed = (octet_length(payload) >= FRAME_HEADER_BYTES) & (
        substring(payload, 1, 1) == lit(b"\x00")
    )
    return when(is_framed, read_big_endian(payload, 2, 4))


def read_second_varint(payload: Column) -> Column:
    """Decode a payload's second varint as a signed int64; null unless the first two each end within ten bytes."""
    varint_hex = regexp_extract(
        F.hex(substring(payload, 1, 20)), rf"\A{_HEX_VARINT}({_HEX_VARINT})", 1
    )

    def decode_varint(varint: Column) -> Column:
        big_endian_bytes = reverse(regexp_extract_all(varint, lit(".."), 0))
        decoded = aggregate(
            big_endian_bytes,
            lit(0).cast("bigint"),
            lambda acc, byte: shiftleft(acc, 7).bitwiseOR(
                conv(byte, 16, 10).cast("bigint") % 128
            ),
        )
        return when(varint != "", decoded)

    return bind(varint_hex, decode_varint)


def encode_msgpack_map(offset: Column, key: Column, broker_ms: Column) -> Column:
    """Encode the MessagePack map {1: offset, 2: key, 3: broker timestamp}, omitting an empty key or null timestamp."""
    has_key = coalesce(octet_length(key) > 0, lit(False))
    has_timestamp = broker_ms.isNotNull()
    # 0x80 + n starts a map of n entries; 0xD3 tags an int64, and 0xC6 binary data with a 32-bit length prefix.
    return concat(
        to_big_endian(0x81 + has_key.cast("int") + has_timestamp.cast("int"), 1),
        lit(b"\x01\xd3"),
        to_big_endian(offset, 8),
        when(
            has_key, concat(lit(b"\x02\xc6"), to_big_endian(octet_length(key), 4), key)
        ).otherwise(lit(b"")),
        when(
            has_timestamp, concat(lit(b"\x03\xd3"), to_big_endian(broker_ms, 8))
        ).otherwise(lit(b"")),
    )
