"""Sequential reader for binary data. Corrupt input raises ``ValueError``."""

import io
import struct
from typing import BinaryIO

_CHUNK_BYTES = 1 << 24


class Cursor:
    """A read cursor over a byte payload or an open file."""

    def __init__(self, source: bytes | BinaryIO):
        stream = io.BytesIO(source) if isinstance(source, bytes) else source
        self.read, self.tell = stream.read, stream.tell

    def take(self, count: int) -> bytes:
        """Read exactly ``count`` bytes."""
        if count > _CHUNK_BYTES:
            # Read in chunks so that a corrupt length hits EOF instead of exhausting memory.
            return b"".join(
                self.take(min(_CHUNK_BYTES, count - offset))
                for offset in range(0, count, _CHUNK_BYTES)
            )
        if count < 0:
            raise ValueError("negative length")
        data = self.read(count)
        if len(data) < count:
            raise ValueError("cut off")
        return data

    def take_or_end(self, count: int) -> bytes:
        """Read exactly ``count`` bytes, or return empty bytes if already at EOF."""
        data = self.read(count)
        if 0 < len(data) < count:
            raise ValueError("cut off")
        return data

    def number(self, layout: str) -> int | float:
        """Read one number using the ``struct`` format string ``layout``."""
        return struct.unpack(layout, self.take(struct.calcsize(layout)))[0]

    def varint(self, first_byte: bytes = b"") -> int:
        """Read an unsigned base-128 varint. Pass ``first_byte`` if it has already been consumed."""
        value = 0
        for shift in range(0, 70, 7):
            byte = (first_byte or self.take(1))[0]
            first_byte = b""
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value & 0xFFFF_FFFF_FFFF_FFFF
        raise ValueError("number of over ten bytes")

    def zigzag(self, first_byte: bytes = b"") -> int:
        """Read a zigzag-encoded signed varint."""
        value = self.varint(first_byte)
        return (value >> 1) ^ -(value & 1)
