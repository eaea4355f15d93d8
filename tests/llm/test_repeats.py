import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logsilt.llm import plans
from logsilt.llm.arrays import lengths_to_offsets
from logsilt.llm.repeats import remove_repeated_substrings
from logsilt.llm.run_index import RunLengthIndex
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    count_row_occurrences,
    encode_utf8,
)


def brute_force_remove_repeats(rows, length):
    texts = [encode_utf8(text) for _, text in rows]
    counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                removal_mask[i : i + length] = b"x" * length
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def build_run_length_index(texts):
    return RunLengthIndex(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets([len(text) for text in texts]),
    )


def corpus():
    passage = generate_text("passage", 200).encode("ascii", "ignore").decode()
    page = generate_text("page", 1_500)
    threshold_rows = [
        (20 + n, f"<{n}{passage[300 * (n // 2) :][: 199 + n // 2]}{n}>")
        for n in range(6)
    ]
    edited_rows = [
        (30 + n, f"{page[: 900 * n]}#{page[900 * n + n :]}") for n in range(9)
    ]
    boilerplate_rows = [
        (
            100 + n,
            f"{generate_text(n, 30)} {passage[900 : 1_000 + 5 * n]} {generate_text(f'{n}', 30)}",
        )
        for n in range(40)
    ]
    text_to_split = generate_text("halves", 60)
    boundary_rows = [
        (50, text_to_split[:150]),
        (51, text_to_split[150:300]),
        (52, text_to_split[:300]),
        (53, "é" * 100),
        (54, "ü" * 101),
    ]
    return [
        *make_edge_case_rows(),
        *threshold_rows,
        *edited_rows,
        *boilerplate_rows,
        *boundary_rows,
        (55, f"{generate_text(55, 50)} - {generate_text(55, 50)}"),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=25).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_equal_longest_repeat_lengths(texts):
    substring_counts = Counter(
        text[a:b]
        for text in texts
        for a in range(len(text))
        for b in range(a + 1, len(text) + 1)
    )
    expected = [
        sum(substring_counts[text[a:b]] > 1 for b in range(a + 1, len(text) + 1))
        for text in texts
        for a in range(len(text))
    ]
    assert (
        build_run_length_index(texts).matching_statistics(len(texts)).tolist()
        == expected
    )


def test_duplicate_texts_add_no_runs_to_index():
    text = encode_utf8(generate_text("runs", 300))
    assert (
        len(build_run_length_index([text] * 50).run_symbols)
        == len(build_run_length_index([text]).run_symbols)
        < len(text)
    )


@pytest.mark.parametrize(("length", "crowd"), [(200, 128), (200, 3), (23, 5), (5, 128)])
def test_removed_spans_match_brute_force(spark, length, crowd):
    rows = (
        corpus()
        if length == 200
        else [(doc_id, text and text[:300]) for doc_id, text in corpus()]
    )
    actual = remove_repeated_substrings(make_df(spark, rows), length, crowd).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    )
    assert actual == Counter(brute_force_remove_repeats(rows, length))


def test_sample_digests_match_brute_force(spark, sample_dir):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_remove_repeats(
            read_sample_rows(sample_dir), 200
        )
    )
    assert (
        count_row_occurrences(plans.repeated_substrings(spark, sample_dir)) == expected
    )


def test_handles_empty_input_and_text_without_repeats(spark):
    assert remove_repeated_substrings(make_df(spark, [])).count() == 0
    assert remove_repeated_substrings(make_df(spark, [(1, "short")])).collect() == [
        (1, 5, [], b"short")
    ]
