import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logsilt.llm import plans, tokens
from logsilt.llm.packing import BestFit, pack, token_pieces
from logsilt.llm.tokens import TextEncoder
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    read_sample_rows,
    count_row_occurrences,
    write_tables,
)

WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000"
FRAGMENTS = [*WHITESPACE_CHARS, *"'.,|<7sté…à日😀", "  ", "'ll", "The", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(plans.default_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(plans.default_tokenizer()).read_text())


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def sequences(rows, packer=BestFit()):
    """Return the piece lengths per sequence, asserting that pieces are contiguous and multi-piece sequences fit all capacities."""
    lengths_by_sequence = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(lengths_by_sequence[row.sequence_id])
        lengths_by_sequence[row.sequence_id].append(row.length)
    for lengths in lengths_by_sequence.values():
        assert len(lengths) == 1 or all(
            (sum(lengths), len(lengths), sum(n * n for n in lengths)) <= packer.capacity
        )
    return list(lengths_by_sequence.values())


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        max_size=6,
    )
)
def test_encoding_by_word_equals_encoding_whole_texts(encoder, tokenizer, texts):
    assert encode_texts(encoder, texts) == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_token_ids_match_reference_with_cache_eviction_and_alternate_tokenizer(
    encoder, tokenizer, monkeypatch
):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 0)
    alternate_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    for text_encoder, reference in (
        (encoder, tokenizer),
        (encoder, tokenizer),
        (TextEncoder(alternate_json), Tokenizer.from_str(alternate_json)),
    ):
        assert encode_texts(text_encoder, ["Some words, again", None]) == [
            reference.encode("Some words, again", add_special_tokens=False).ids,
            [],
        ]


def test_pieces_cover_every_token_once_and_sequences_are_nearly_full(
    spark, tokenizer, sample_dir, tmp_path
):
    boundary_rows = [(n, " a" * n) for n in (2_046, 2_047, 2_048, 4_095)]
    rows = [*make_edge_case_rows(), *boundary_rows, *read_sample_rows(sample_dir)]
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        lengths = [(len(ids) - 1) % 2_048 + 1] + [2_048] * ((len(ids) - 1) // 2_048)
        for piece, (start, end) in enumerate(pairwise(accumulate(lengths, initial=0))):
            expected[doc_id, piece, start, end - start, zlib.crc32(ids[start:end])] += 1
    result_df = plans.packed_sequences(
        *write_tables(spark, tmp_path, documents=make_df(spark, rows))
    )
    assert (
        count_row_occurrences(
            result_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    packed = sequences(result_df.collect())
    assert len(packed) <= 1.01 * sum(map(sum, packed)) / 2_048


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_respects_capacity_limits_across_pools(spark, rule):
    rng = random.Random(0)
    packer = BestFit(100, 4, 3_000, weights=(1, 1, 1), rule=rule)
    rows = [
        (7, rng.choice([1, 2, 20, 30, 45, 60, 100]), "old", n) for n in range(2_000)
    ]
    result_rows = pack(
        spark.createDataFrame(rows, "doc_id long, length int, offset string, pool int"),
        packer,
        300,
    ).collect()
    assert sorted(row.pool for row in result_rows) == list(range(2_000))
    packed = sequences(result_rows, packer)
    assert max(map(len, packed)) == 4 and [60] in packed and len(packed) < 1_000


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_weights_determine_placement_among_feasible_sequences(rule):
    lengths = np.array([80, 30, 30, 10])
    assert BestFit(100, 4, weights=(1, 0, 0), rule=rule).place(lengths)[0].tolist() == [
        0,
        1,
        1,
        0,
    ]
    assert BestFit(100, 4, weights=(0, 1, 0), rule=rule).place(lengths)[0].tolist() == [
        0,
        1,
        1,
        1,
    ]


def test_handles_empty_input(spark):
    assert (
        pack(token_pieces(make_df(spark, []), plans.default_tokenizer())).count() == 0
    )
