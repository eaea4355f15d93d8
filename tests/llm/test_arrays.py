from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from logsilt.llm.arrays import (
    from_varints,
    mmap_arrays,
    radix_argsort,
    to_varints,
    write_arrays,
)
from logsilt.llm.batches import groups, slice_batches
from logsilt.llm.words import Words, shingle_hashes
from logsilt.storage import Folder

no_deadline = settings(deadline=None)
numbers = st.integers(0, 3) | st.integers(0, 2**63 - 1)


@no_deadline
@given(st.lists(st.tuples(numbers, numbers, numbers)))
def test_radix_argsort_is_stable(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert radix_argsort(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@no_deadline
@given(st.lists(numbers))
def test_varints_round_trip(values):
    assert from_varints(to_varints(np.array(values, np.int64))[0]).tolist() == values


@no_deadline
@given(st.lists(st.none() | st.text("aAbé \n\t\x00", max_size=40)))
def test_tokens_and_shingle_hashes_match_whitespace_split(texts):
    expected = [(text or "").encode().lower().split() for text in texts]
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    data, offsets = words.spaced()
    assert [
        data[start:end].tobytes().split(b" ")[:-1] for start, end in pairwise(offsets)
    ] == expected
    bigrams = [bigram for tokens in expected for bigram in zip(tokens, tokens[1:])]
    hashes = shingle_hashes(words.hashes(), words.offsets, 2)[0].tolist()
    assert len(hashes) == len(bigrams)
    assert len(set(zip(bigrams, hashes))) == len(set(bigrams)) == len(set(hashes))


def test_slices_are_bounded_and_groups_span_batches():
    batch = pa.record_batch(
        {"key": [1, 1, 2, 2], "text": ["a" * 40, None, "b" * 500, "c"]}
    )
    assert [len(part) for part in slice_batches([batch], max_bytes=100)] == [2, 1, 1]
    grouped = groups(iter([batch[:1], batch[1:3], batch[:0], batch[3:]]), "key")
    assert [(key, sum(map(len, parts))) for key, parts in grouped] == [(1, 2), (2, 2)]


def test_mmap_arrays_is_zero_copy(tmp_path):
    folder = Folder(f"file:{tmp_path}")
    write_arrays(
        folder, "arrays", {"many": np.arange(100_000), "none": np.zeros(0, np.uint8)}
    )
    allocated_before = pa.total_allocated_bytes()
    arrays = mmap_arrays(folder, "arrays")
    assert pa.total_allocated_bytes() - allocated_before < 10_000
    assert (
        arrays["many"][-1] == 99_999
        and not arrays["many"].flags.owndata
        and len(arrays["none"]) == 0
    )
