"""Split a task's stream of Arrow batches by size or by key to keep memory usage bounded."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logsilt.llm.arrays import lengths_to_offsets, run_offsets

Batches = Iterator[pa.RecordBatch]

# Small enough for the arrays derived from one slice to fit in the CPU cache.
SLICE_BYTES = 1 << 18
_ROW_BYTES = 16


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Batches:
    """Split batches into slices with at most ``max_bytes`` of ``column``. An oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def groups(batches: Batches, key_column: str) -> Iterator[tuple[int, Batches]]:
    """Yield each key with a stream of its rows. The input must be sorted by the integer ``key_column``."""

    def split_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key_column].to_numpy()
            for start, end in pairwise(run_offsets(keys).tolist()):
                yield int(keys[start]), batch.slice(start, end - start)

    for key, keyed_slices in groupby(split_by_key(), itemgetter(0)):
        yield key, map(itemgetter(1), keyed_slices)
