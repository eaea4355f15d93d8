"""Vectorized word tokenization and shingle hashing for a text column."""

import numpy as np
import pyarrow as pa

from logsilt.llm.arrays import (
    column_bytes,
    mix,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    sliding_int_view,
)

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


# Tables for ``bytes.translate`` that lowercase A-Z and replace word separators with spaces.
WHITESPACE_SPLIT_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class Words:
    """Texts tokenized into lowercase words. The words of text ``i`` start at index ``offsets[i]``."""

    def __init__(
        self, texts: pa.Array, translation_table: bytes = WHITESPACE_SPLIT_TABLE
    ):
        data, byte_offsets = column_bytes(texts)
        normalized = (
            np.insert(data, byte_offsets[:-1], _SPACE)
            .tobytes()
            .translate(translation_table)
            + b" " * 8
        )
        self._data = np.frombuffer(normalized, np.uint8)
        self._inside = self._data != _SPACE
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self._starts = boundaries[::2]
        self._lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(
            self._starts, byte_offsets + np.arange(len(byte_offsets))
        )

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and each text's offset into those bytes."""
        keep_mask = self._inside[1:] | self._inside[:-1]
        return (
            self._data[1:][keep_mask],
            lengths_to_offsets(self._lengths + 1)[self.offsets],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = sliding_int_view(self._data)
        hashes = chunks[self._starts] & _LOW_BYTE_MASKS[np.minimum(self._lengths, 8)]
        hashes += self._lengths.astype(np.uint64) * _HASH_MULTIPLIER
        long_words = np.flatnonzero(self._lengths > 8)
        n_tail_chunks = (self._lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_chunks)
        chunk_offsets = concat_ranges(1, n_tail_chunks) * 8
        tail_chunks = (
            chunks[self._starts[word_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[
                np.minimum(self._lengths[word_indices] - chunk_offsets, 8)
            ]
        )
        hashes[long_words] += segment_sums(
            mix(tail_chunks + chunk_offsets.astype(np.uint64) * _HASH_MULTIPLIER),
            lengths_to_offsets(n_tail_chunks),
            np.uint64,
        )
        return mix(hashes)


def shingle_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``shingle_size``-word shingles, and each text's offset into them."""
    shingle_counts = np.maximum(np.diff(offsets) - shingle_size + 1, 0)
    rolling_hashes = word_hashes.copy()
    for shift in range(1, shingle_size):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes[:-shift] += word_hashes[shift:]
    return mix(
        rolling_hashes[concat_ranges(offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)
