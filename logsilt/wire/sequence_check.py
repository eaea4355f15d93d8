"""Detect corrupt or truncated SequenceFiles that Hadoop's reader would fail on or silently read only in part."""

from typing import BinaryIO

from logsilt.wire.cursor import Cursor

_LONG = b"org.apache.hadoop.io.LongWritable"
_BYTES = b"org.apache.hadoop.io.BytesWritable"
_SYNC_ESCAPE = b"\xff" * 4


def has_long_keys(stream: BinaryIO, full_scan: bool) -> bool:
    """Return whether the keys are LongWritable rather than BytesWritable. Raise ``ValueError`` for an invalid archive file.

    If ``full_scan`` is set, also check every record or block for truncation, without decoding it.
    """
    cursor = Cursor(stream)
    if cursor.take(4) != b"SEQ\x06":
        raise ValueError("not a SequenceFile")
    key_class, value_class, (compressed, block_compressed) = (
        _read_bytes(cursor),
        _read_bytes(cursor),
        cursor.take(2),
    )
    if key_class not in (_LONG, _BYTES) or value_class != _BYTES:
        raise ValueError("unsupported key or value class")
    if compressed:
        _read_bytes(cursor)
    for _ in range(2 * cursor.number(">i")):
        _read_bytes(cursor)
    sync_marker = cursor.take(16)
    while full_scan and (length_bytes := cursor.take_or_end(4)):
        if length_bytes != _SYNC_ESCAPE and not block_compressed:
            cursor.take(4 + int.from_bytes(length_bytes))
        elif length_bytes + cursor.take(16) != _SYNC_ESCAPE + sync_marker:
            raise ValueError("wrong sync marker")
        elif block_compressed:
            _read_length(cursor)
            for _ in range(4):
                _read_bytes(cursor)
    return key_class == _LONG


def _read_length(cursor: Cursor) -> int:
    first_byte = cursor.take(1)[0]
    return (
        first_byte
        if first_byte < 0x80
        else int.from_bytes(cursor.take(0x90 - first_byte))
    )


def _read_bytes(cursor: Cursor) -> bytes:
    return cursor.take(_read_length(cursor))
