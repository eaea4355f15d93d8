"""A run-length index (Gagie, Navarro and Prezza, 2018) over the texts of a single task."""

import numpy as np

from logsilt.llm.arrays import (
    lengths_to_offsets,
    run_offsets,
    sliding_int_view,
    radix_argsort,
)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of non-negative ``symbols`` by prefix doubling."""
    ranks, step = symbols.astype(np.int64) + 1, 1
    while True:
        keys = ranks * (ranks.max() + 1)
        keys[:-step] += ranks[step:]
        order = radix_argsort(keys)
        keys = keys[order]
        is_new_rank = np.ones(len(keys), bool)
        np.not_equal(keys[1:], keys[:-1], out=is_new_rank[1:])
        if is_new_rank.all():
            return order
        ranks[order], step = np.cumsum(is_new_rank), step * 2


class RunLengthIndex:
    """A run-length encoded Burrows-Wheeler transform (BWT), with the suffix array sampled only at run boundaries.

    Additional copies of a passage lengthen runs without adding any, so repetitive texts have a small index.
    The samples give the longest common prefix (LCP) of each run's boundary rows with their neighbours
    after one LF-mapping step.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._offsets = offsets
        symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        self.run_rows = run_offsets(bwt)
        self.run_symbols = bwt[self.run_rows[:-1]]
        self.first_samples, self.last_samples = (
            suffixes[self.run_rows[:-1]],
            suffixes[self.run_rows[1:] - 1],
        )
        self._end_rows = radix_argsort(suffixes[: len(offsets) - 1])

        # LF mapping keeps each run contiguous and orders the runs by symbol.
        order = radix_argsort(self.run_symbols)
        self._steps, self._above, self._below = np.zeros((3, len(order)), np.int64)
        self._steps[order] = (
            lengths_to_offsets(np.diff(self.run_rows)[order])[:-1]
            - self.run_rows[order]
        )
        prev_runs, next_runs = order[:-1], order[1:]
        same_symbol = (self.run_symbols[prev_runs] == self.run_symbols[next_runs]) & (
            self.run_symbols[prev_runs] > 0
        )
        prev_runs = prev_runs[same_symbol]
        next_runs = next_runs[same_symbol]
        lcp = _common_prefix_lengths(
            symbols, self.last_samples[prev_runs] - 1, self.first_samples[next_runs] - 1
        )
        self._below[prev_runs] = self._above[next_runs] = lcp

    def matching_statistics(self, n_texts: int) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte of the first ``n_texts`` texts.

        The texts are streamed backwards through the index in lockstep. Within a run, the LCPs with the
        rows above and below grow by one; at a run boundary they are reset from the samples.
        """
        lengths = np.diff(self._offsets[: n_texts + 1])
        text_order = radix_argsort(lengths)
        rows = self._end_rows[text_order]
        positions = self._offsets[text_order + 1]
        lcp_above, lcp_below = np.zeros((2, n_texts), np.int64)
        match_lengths = np.zeros(self._offsets[n_texts], np.int64)
        for suffix_length, n_finished in enumerate(
            np.bincount(lengths)[:-1].tolist(), start=1
        ):
            if n_finished:
                rows = rows[n_finished:]
                positions = positions[n_finished:]
                lcp_above = lcp_above[n_finished:]
                lcp_below = lcp_below[n_finished:]
            next_runs = self.run_rows.searchsorted(rows, "right")
            runs = next_runs - 1
            lcp_above = np.where(
                rows == self.run_rows[runs], self._above[runs], lcp_above + 1
            )
            lcp_below = np.where(
                rows + 1 == self.run_rows[next_runs], self._below[runs], lcp_below + 1
            )
            rows += self._steps[runs]
            positions -= 1
            match_lengths[positions] = np.minimum(
                np.maximum(lcp_above, lcp_below), suffix_length
            )
        return match_lengths


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length, in 16-bit symbols, for each pair of distinct suffix positions."""
    packed_symbols = sliding_int_view(symbols.astype("<u2").tobytes() + b"\xff" * 8)[
        ::2
    ]
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    while len(active_pairs):
        diff_bits = packed_symbols[left] ^ packed_symbols[right]
        lengths[active_pairs] += np.bitwise_count(~diff_bits & diff_bits - 1) >> 4
        equal_idx = np.flatnonzero(diff_bits == 0)
        active_pairs = active_pairs[equal_idx]
        left = left[equal_idx] + 4
        right = right[equal_idx] + 4
    return lengths
