import math
from collections import Counter

import numpy as np
import pytest

from logsilt.llm import plans
from logsilt.llm.importance import resample, target_sample
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    count_row_occurrences,
)


def features(text):
    words = text.lower().split()
    return [*words, *zip(words, words[1:])]


def test_weights_are_likelihood_ratios(spark):
    raw = ["The cat sat", "the dog sat down", "buy now buy now", "the cat ran " * 400]
    target = ["the cat sat down"]
    raw_counts, target_counts = (
        Counter(ngram for text in texts for ngram in features(text))
        for texts in (raw, target)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 0.01) / (raw_counts.total() + 0.01 * 2**16)
        prior = len(raw_counts) + 1
        return math.log(
            (target_counts[ngram] + prior * raw_prob)
            / (target_counts.total() + prior)
            / raw_prob
        )

    result_df = resample(
        make_df(spark, list(enumerate(raw))),
        make_df(spark, list(enumerate(target))),
        0.5,
    )
    weights = [row.log_weight for row in result_df.orderBy("doc_id").collect()]
    expected = [
        sum(map(log_ratio, ngrams)) / len(ngrams) * 512 for ngrams in map(features, raw)
    ]
    assert weights == pytest.approx(expected, rel=1e-5)


def test_noise_is_gumbel_distributed_and_deterministic_per_seed(spark):
    docs_df = make_df(spark, [(n, "same text") for n in range(4_000)])
    empty_df = make_df(spark, [])
    result_df = resample(docs_df, empty_df, 0.25, seed=1)
    noise = np.array([row.sampling_key - row.log_weight for row in result_df.collect()])
    assert (noise.mean(), noise.std()) == pytest.approx(
        (np.euler_gamma, math.pi / math.sqrt(6)), abs=0.07
    )
    assert count_row_occurrences(result_df) == count_row_occurrences(
        resample(docs_df.repartition(5), empty_df, 0.25, seed=1)
    )
    assert count_row_occurrences(
        result_df, "doc_id", "selected"
    ) != count_row_occurrences(
        resample(docs_df, empty_df, 0.25, seed=2), "doc_id", "selected"
    )


def test_selects_exact_top_k_by_sampling_key_for_edge_case_rows(strained):
    rows = make_edge_case_rows()
    result = resample(
        make_df(strained, rows),
        make_df(strained, [(1, generate_text(1, 500)), (2, None)]),
        0.4,
    )
    result = result.orderBy("rank").collect()
    assert [row.rank for row in result] == list(range(len(rows)))
    assert [row.selected for row in result] == [
        n < round(0.4 * len(rows)) for n in range(len(rows))
    ]
    keys = [row.sampling_key for row in result]
    assert keys == sorted(keys[:-4], reverse=True) + [None] * 4


def test_rarely_selects_held_out_low_quality_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "labels", ("doc_id", "quality")))
    docs_df, labels_df = (
        plans.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels")
    )
    target_df = target_sample(
        docs_df, labels_df.where("quality = 1 AND doc_id % 2 = 0")
    )
    selected = dict(
        resample(docs_df, target_df, 0.85).select("doc_id", "selected").collect()
    )
    assert (
        np.mean(
            [
                selected[doc_id]
                for doc_id, is_high_quality in labels.items()
                if doc_id % 2 and is_high_quality
            ]
        )
        > 0.9
    )
    assert (
        np.mean(
            [
                selected[doc_id]
                for doc_id, is_high_quality in labels.items()
                if not is_high_quality
            ]
        )
        < 0.15
    )


def test_limits_target_sample_size_and_handles_empty_input(spark):
    docs_df = make_df(spark, [(n, "text") for n in range(50)])
    assert target_sample(docs_df, docs_df.union(docs_df), max_ids=7).count() == 7
    assert resample(make_df(spark, []), docs_df, 0.5).count() == 0
