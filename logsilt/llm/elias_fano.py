"""Elias-Fano sequences and an n-gram trie built on them (Pibiri and Venturini, 2017).

Both are stored as named flat arrays and support vectorized lookups.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from logsilt.llm.arrays import lengths_to_offsets, run_offsets, sliding_int_view

Arrays = Mapping[str, np.ndarray]


class EliasFano:
    """A non-decreasing sequence of n integers up to u, encoded in about ``2 + log2(u / n)`` bits each.

    The low bits of the values are bit-packed. The high bits are unary-coded: each possible high part
    is a 0, followed by a 1 for each value that has it. The low bits are searched without unpacking. The
    positions of the 0s and 1s are not stored, but rebuilt in a single pass when the sequence is loaded.
    """

    def __init__(self, arrays: Arrays, name: str):
        self._width, self._top = arrays[f"{name}.shape"].tolist()
        self._low = sliding_int_view(arrays[f"{name}.low"])
        unary = np.unpackbits(arrays[f"{name}.high"]).view(bool)
        self._ones = np.flatnonzero(unary)
        self._zeros = np.flatnonzero(~unary)

    @staticmethod
    def encode(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
        indices = np.arange(len(values))
        width = min(max((int(values[-1]) // len(values)).bit_length() - 1, 0), 56)
        low_parts = (values & (1 << width) - 1).view(np.uint64)
        word_indices = indices * width >> 6
        shift = (indices * width & 63).view(np.uint64)
        low = np.zeros(word_indices[-1] + 3, "<u8")
        np.add.at(low, word_indices, low_parts << shift)
        np.add.at(low, word_indices + 1, low_parts >> 1 >> 63 - shift)
        max_high = int(values[-1]) >> width
        unary = np.zeros(len(values) + max_high + 3, bool)
        unary[(values >> width) + indices + 1] = True
        return {
            f"{name}.shape": np.array([width, max_high]),
            f"{name}.low": low,
            f"{name}.high": np.packbits(unary),
        }

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._ones[indices] - indices - 1 << self._width | self._low_bits(
            indices
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        high = np.minimum(targets >> self._width, self._top + 1)
        low = targets & (1 << self._width) - 1
        start = self._zeros[high] - high
        end = self._zeros[high + 1] - high - 1
        # Binary search the values that share each target's high bits until one candidate remains.
        pending = np.flatnonzero(end - start > 1)
        pos = start[pending]
        size = end[pending] - start[pending]
        target_low = low[pending]
        while len(pending):
            half = size >> 1
            pos += half * (self._low_bits(pos + half - 1) < target_low)
            start[pending], size = pos, size - half
            active = np.flatnonzero(size > 1)
            pending = pending[active]
            pos = pos[active]
            size = size[active]
            target_low = target_low[active]
        start += (start < end) & (self._low_bits(start) < low)
        return start, (start < end) & (self._low_bits(start) == low)

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._low[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )


class Trie:
    """A trie over rows of word ids, with two Elias-Fano sequences per level.

    ``pointers`` holds the offset of each parent node's first child. ``words`` holds each node's word id
    added to a base, the last value of the previous sibling group, which keeps the whole level monotonic.
    A child is looked up by adding its id to that base and running a successor search.
    """

    def __init__(self, arrays: Arrays, depth: int):
        self._levels = [
            (EliasFano(arrays, f"pointers{n}"), EliasFano(arrays, f"words{n}"))
            for n in range(depth)
        ]

    @staticmethod
    def encode(columns: Sequence[np.ndarray]) -> dict[str, np.ndarray]:
        """Encode sorted rows as trie arrays. Each level has one node per distinct prefix, numbered in order."""
        arrays = {}
        parent_offsets = np.array([0, len(columns[0])])
        for level, column in enumerate(columns):
            node_offsets = run_offsets(*columns[: level + 1])
            pointers = node_offsets.searchsorted(parent_offsets)
            increments = column[node_offsets[:-1]] + 1
            bases = lengths_to_offsets(increments[pointers[1:] - 1])[:-1]
            arrays |= EliasFano.encode(pointers, f"pointers{level}")
            arrays |= EliasFano.encode(
                np.r_[0, np.repeat(bases, np.diff(pointers)) + increments],
                f"words{level}",
            )
            parent_offsets = node_offsets
        return arrays

    def walk(
        self, columns: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the matching row indices and their nodes at each level. Sorted input avoids duplicate lookups."""
        rows = np.arange(len(columns[0]))
        nodes = np.zeros(len(columns[0]), np.int64)
        for (pointers, words), column in zip(self._levels, columns):
            word_ids = column[rows]
            query_offsets = run_offsets(nodes, word_ids)
            word_ids = word_ids[query_offsets[:-1]]
            parents = nodes[query_offsets[:-1]]
            parent_offsets = run_offsets(parents)
            parents = parents[parent_offsets[:-1]]
            group_sizes = np.diff(parent_offsets)
            positions, found = words.successor(
                np.repeat(words[pointers[parents]], group_sizes) + word_ids + 1
            )
            found &= positions <= np.repeat(pointers[parents + 1], group_sizes)
            run_lengths = np.diff(query_offsets)
            rows = rows[np.repeat(found, run_lengths)]
            nodes = np.repeat(positions[found] - 1, run_lengths[found])
            yield rows, nodes
