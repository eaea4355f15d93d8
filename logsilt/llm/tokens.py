"""Tokenize text columns with a ``tokenizers`` vocabulary, caching the encoding of each distinct word."""

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from logsilt.llm.arrays import (
    binary_column,
    column_bytes,
    lengths_to_offsets,
    concat_ranges,
)

_WORDS_PER_CALL = 1024
_REMEMBERED_BYTES = 1 << 24

# Byte classes. An ``_UNSURE`` byte could be the last byte of a non-ASCII whitespace character.
_LETTER, _MARK, _SPACE, _NEWLINE, _OTHER, _UNSURE = range(6)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_BEFORE_WIDE_SPACE_ENDS = (0x80, 0x81, 0x9A, 0xC2)


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)`` from a tokenizer's JSON definition.

    A plain byte-level BPE never merges across the word boundaries of its split pattern. For such a
    tokenizer, texts are split at boundaries detectable from the raw bytes, and only distinct parts are
    encoded. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(tokenizer_json)
        self._by_word = _is_plain_byte_level(settings)
        self._kinds = _build_byte_class_table(
            "".join(token["content"] for token in settings["added_tokens"]).encode()
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. A null text has no tokens."""
        if not self._by_word:
            encoded = [
                self._tokenizer.encode(text or "", add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(
                chain.from_iterable(encoded), np.uint32
            ), lengths_to_offsets([len(ids) for ids in encoded])
        data, text_offsets = column_bytes(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = binary_column(data, word_offsets).dictionary_encode()
        cache_idx = self._learn(words.dictionary)[words.indices.to_numpy()]
        starts = self._id_offsets[cache_idx]
        lengths = self._id_offsets[cache_idx + 1] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split texts into words.

        Splits fall at text boundaries, at the start of whitespace, between a letter and a following
        ``_MARK`` byte, and between a lone newline and a following word.
        """
        byte_classes = np.frombuffer(bytearray(data).translate(self._kinds), np.uint8)
        multibyte_idx = np.flatnonzero(data[:-1] > 127)
        multibyte_idx = (
            multibyte_idx[np.isin(data[multibyte_idx], _BEFORE_WIDE_SPACE_ENDS)] + 1
        )
        byte_classes[multibyte_idx[data[multibyte_idx] > 127]] = _UNSURE
        prev_class = byte_classes[:-1]
        next_class = byte_classes[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ((prev_class <= _MARK) | (prev_class == _OTHER)) & (
            (next_class == _SPACE) | (next_class == _NEWLINE)
        )
        is_boundary[1:-1] |= (
            is_boundary[:-2] & (prev_class == _NEWLINE) & (next_class == _LETTER)
        )
        is_boundary[1:-1] |= (prev_class == _LETTER) & (next_class == _MARK)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached ``words``, which must be distinct, and return each word's cache index."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        input_idx = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        word_strings = new_words.cast(pa.string()).to_numpy(zero_copy_only=False)
        word_batches = (
            word_strings[start : start + _WORDS_PER_CALL].tolist()
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        encoded = (
            self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            ).ids
            for batch in word_batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), column_bytes(new_words)[1][1:]
        )
        self._id_offsets = np.concatenate([self._id_offsets, len(self._ids) + ends])
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), np.concatenate([self._ids, ids])
        return cache_idx

    def _forget(self) -> None:
        self._words, self._ids, self._id_offsets = (
            pa.array([], pa.binary()),
            np.zeros(0, np.uint32),
            lengths_to_offsets([]),
        )


def _is_plain_byte_level(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    added_tokens = settings["added_tokens"]
    return (
        settings["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and all(re.fullmatch(r"[!-~]+", token["content"]) for token in added_tokens)
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )


def _build_byte_class_table(added_token_bytes: bytes) -> bytes:
    """Build the byte class lookup table. Bytes of added tokens are never ``_MARK``, so those tokens are not split."""

    def classify_byte(byte: int) -> int:
        if byte > 127:
            return _OTHER
        if chr(byte).isalpha():
            return _LETTER
        if byte <= 32:
            return {ord(" "): _SPACE, ord("\n"): _NEWLINE}.get(byte, _UNSURE)
        return _OTHER if byte in added_token_bytes else _MARK

    return bytes(map(classify_byte, range(256)))
