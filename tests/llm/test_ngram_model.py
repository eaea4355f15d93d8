import math
import zlib
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logsilt.llm import plans
from logsilt.llm.elias_fano import EliasFano, Trie
from logsilt.llm.ngram_model import NgramModel
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    encode_utf8,
)

numbers = st.integers(0, 40) | st.integers(0, 2**45)
grams = st.tuples(*[st.integers(0, 3) | st.just(10**9)] * 3)


class ReferenceNgramModel:
    """Dictionary-based reference for NgramModel's smoothing, optionally quantising log10 values to steps of 0.05."""

    def __init__(self, texts, order, quantised=True):
        self.order, self.quantised = order, quantised
        sequences = [[None, *encode_utf8(text).lower().split(), b""] for text in texts]
        self.words = Counter(word for tokens in sequences for word in tokens[1:])
        self.total = self.words.total()
        self.grams = Counter(
            tuple(tokens[i : i + n])
            for tokens in sequences
            for n in range(2, order + 1)
            for i in range(len(tokens) - n + 1)
        )
        self.contexts = Counter()
        for ngram, count in self.grams.items():
            self.contexts[ngram[:-1]] += count

    def rounded(self, prob):
        return (
            10 ** (0.05 * round(math.log10(prob) / 0.05))
            if prob and self.quantised
            else prob
        )

    def chance(self, context, word):
        if not context:
            return (self.words[word] + 1) / (self.total + len(self.words) + 1)
        count = self.contexts[context]
        lower_order_prob = self.chance(context[1:], word)
        if not count:
            return lower_order_prob
        prior = 2 * count**0.75
        backoff = (
            prior / (count + prior)
            if len(context) == 1
            else self.rounded(prior / (count + prior))
        )
        return (
            self.rounded(self.grams[*context, word] / (count + prior))
            + backoff * lower_order_prob
        )

    def figures(self, text):
        tokens = [None, *encode_utf8(text).lower().split(), b""]
        contexts = (
            tuple(tokens[max(i - self.order + 1, 0) : i]) for i in range(1, len(tokens))
        )
        score = sum(
            math.log10(min(self.chance(context, word), 1))
            for context, word in zip(contexts, tokens[1:])
        )
        base_score = sum(math.log10(self.chance((), word)) for word in tokens[1:])
        return (
            len(tokens) - 1,
            sum(word in self.words for word in tokens[1:]),
            base_score,
            score,
        )


def assert_close(actual, expected):
    def sort_rows(rows):
        return sorted(map(tuple, rows), key=lambda row: (str(row[0]), *row[1:]))

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row[0] == expected_row[0] and actual_row[1:] == pytest.approx(
            expected_row[1:], rel=1e-9
        )


@settings(deadline=None)
@given(st.lists(numbers, min_size=1, max_size=300).map(sorted), st.lists(numbers))
def test_elias_fano_supports_random_access_and_successor_queries(values, extra_targets):
    sequence = EliasFano(EliasFano.encode(np.array(values), "x"), "x")
    targets = values + extra_targets
    assert sequence[np.arange(len(values))].tolist() == values
    indices, found = sequence.successor(np.array(targets))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert found.tolist() == [target in values for target in targets]


def test_elias_fano_size_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 100_000 << 10, 100_000))
    assert (
        sum(array.nbytes for array in EliasFano.encode(values, "x").values())
        * 8
        / len(values)
        < 12.1
    )


@settings(deadline=None)
@given(st.sets(grams, min_size=1).map(sorted), st.lists(grams, min_size=1))
def test_trie_matches_exactly_the_stored_prefixes(rows, queries):
    trie = Trie(Trie.encode(list(np.array(rows).T)), 3)
    for depth, (matched_indices, nodes) in enumerate(
        trie.walk(list(np.array(queries).T)), start=1
    ):
        prefixes = sorted({row[:depth] for row in rows})
        expected = {
            i: prefixes.index(row[:depth])
            for i, row in enumerate(queries)
            if row[:depth] in prefixes
        }
        assert dict(zip(matched_indices.tolist(), nodes.tolist())) == expected


@pytest.mark.parametrize("order", [2, 4])
def test_scores_match_brute_force_across_shards_and_chunks(spark, order, tmp_path):
    train_rows = [
        *make_edge_case_rows(),
        *((100 + n, f"of the {generate_text(n % 20, 40)} of the") for n in range(60)),
    ]
    eval_rows = [
        *train_rows[:25],
        (200, generate_text("unseen", 300)),
        (201, "never heard of the zebra"),
    ]
    NgramModel.train(
        make_df(spark, train_rows),
        order,
        str(tmp_path / "model"),
        shard_tokens=3_000,
        chunk_bytes=2_000,
    )
    actual = (
        NgramModel(spark, str(tmp_path / "model"))
        .score(make_df(spark, eval_rows), chunk_bytes=1_000)
        .collect()
    )
    reference = ReferenceNgramModel([text for _, text in train_rows], order)
    assert_close(
        actual, [(doc_id, *reference.figures(text)) for doc_id, text in eval_rows]
    )


def test_sample_scores_match_brute_force(spark, sample_dir):
    rows = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 7 == 2, text)
        for doc_id, text in read_sample_rows(sample_dir)
    ]
    reference = ReferenceNgramModel(
        [text for _, held_out, text in rows if not held_out], 3
    )
    result_df = plans.trigram_scores(spark, sample_dir)
    result_df = result_df.select(
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    assert_close(
        result_df.collect(),
        [
            (doc_id, held_out, reference.total, *reference.figures(text))
            for doc_id, held_out, text in rows
        ],
    )


def test_smoothed_probabilities_sum_to_one():
    reference = ReferenceNgramModel(["a b c a b", "b c", "a b a"], 3, quantised=False)
    for context in [(None,), (None, b"a"), (b"a", b"b"), (b"c", b"b"), (b"x", b"y")]:
        assert sum(
            reference.chance(context, word) for word in [*reference.words, b"unknown"]
        ) == pytest.approx(1)


def test_handles_empty_training_and_scoring_input(spark):
    model = NgramModel.train(make_df(spark, []))
    assert model.score(make_df(spark, [(1, "a b")])).collect() == [(1, 3, 0, 0.0, 0.0)]
    assert model.score(make_df(spark, [])).count() == 0
