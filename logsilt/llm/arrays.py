"""NumPy building blocks for work inside tasks.

Ragged data is one flat array and its ``offsets``: segment ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from logsilt.storage import Folder


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For every element of segments with these lengths, the number of its segment."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sum of each segment, 0 for an empty one. The last offset is ``len(values)``."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = offsets[:-1] < offsets[1:]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that are equal in all columns."""
    begins = np.zeros(len(columns[0]) + 1, bool)
    begins[[0, -1]] = True
    for column in columns:
        begins[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def radix_argsort(*columns: np.ndarray) -> np.ndarray:
    """The stable order of rows by columns of non-negative integers.

    This is a radix sort whose digits are packed above the row numbers, because NumPy sorts plain
    values many times faster than it sorts indices.
    """
    places = np.arange(len(columns[0]), dtype=np.uint64)
    place_bits = len(places).bit_length()
    order = None
    for digit in _radix_digits(columns, 64 - place_bits):
        keys = digit if order is None else digit[order]
        keys <<= place_bits
        keys |= places
        keys.sort()
        keys &= (1 << place_bits) - 1
        order = keys.view(np.int64) if order is None else order[keys.view(np.int64)]
    return order


def distinct_rows(
    columns: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The distinct rows in sorted order, the order that sorts all rows, and the runs of equal rows in it."""
    order = radix_argsort(*columns)
    columns = [column[order] for column in columns]
    runs = run_offsets(*columns)
    return [column[runs[:-1]] for column in columns], order, runs


def _radix_digits(columns: tuple[np.ndarray, ...], width: int) -> Iterator[np.ndarray]:
    """The columns' bits in digits of ``width``, least significant first. Bits above ``width`` mean nothing."""
    digit = np.zeros(len(columns[0]), np.uint64)
    used = 0
    for column in reversed(columns):
        rest = column.astype(np.uint64)
        bits = int(column.max(initial=0)).bit_length()
        while used + bits > width:
            yield digit | rest << used
            rest >>= width - used
            digit = np.zeros_like(digit)
            bits = bits - (width - used)
            used = 0
        rest <<= used
        digit |= rest
        used += bits
    yield digit


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the constants of SplitMix64."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_int_view(data: bytes | np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """A view of the little-endian integer that starts at each byte, for as long as a whole one fits."""
    size = memoryview(data).nbytes - np.dtype(dtype).itemsize + 1
    return np.ndarray((size,), dtype, data, strides=(1,))


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative integers at seven bits to the byte, and the offsets of their bytes."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    at = offsets[:-1]
    while len(values):
        more = values > 127
        data[at] = values.astype(np.uint8) | more.view(np.uint8) << 7
        longer = np.flatnonzero(more)
        values, at = values[longer] >> 7, at[longer] + 1
    return data, offsets


def from_varints(data: np.ndarray) -> np.ndarray:
    at = np.flatnonzero(data < 128)
    values = data[at].astype(np.int64)
    at -= 1
    longer = np.flatnonzero(data[at] > 127)
    at = at[longer]
    while len(longer):
        values[longer] = values[longer] << 7 | data[at] & 127
        more = np.flatnonzero(data[at - 1] > 127)
        longer, at = longer[more], at[more] - 1
    return values


def binary_column(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The memory of each segment as one binary value."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * flat.itemsize),
        pa.py_buffer(flat.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and their offsets. A null has no bytes."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"")
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def varint_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each segment of non-negative integers as one compact binary value."""
    data, byte_offsets = to_varints(values)
    return binary_column(data, byte_offsets[offsets])


def column_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The integers of all values of a ``varint_column``, end to end."""
    return from_varints(column_bytes(column)[0])


def write_arrays(folder: Folder, path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Store named flat arrays as one uncompressed Arrow file, which appears whole or not at all."""
    row = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(flat)], flat)
            for name, flat in arrays.items()
        }
    )
    with folder.create(path) as stream, pa.ipc.new_file(stream, row.schema) as writer:
        writer.write_batch(row)


def mmap_arrays(folder: Folder, path: str) -> dict[str, np.ndarray]:
    """The arrays of such a file: memory-mapped on a mounted file system, and else read into memory."""
    if folder.uri.startswith(("file:", "/")):
        source = pa.memory_map(f"{folder.path}/{path}")
    else:
        with folder.open(path) as stream:
            source = pa.py_buffer(stream.read())
    row = pa.ipc.open_file(source).get_batch(0)
    return {name: row[name].values.to_numpy() for name in row.schema.names}
