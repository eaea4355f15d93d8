"""Quality-based data selection with importance resampling (DSIR; Xie et al., 2023).

Fits two bag-of-n-grams models over hashed unigrams and bigrams, one on the target texts and one on the
raw corpus. A document's importance weight is its likelihood ratio, computed over the full text and
normalized to a fixed passage length. Adding Gumbel noise to the log weights and taking the top k samples k
documents without replacement, in proportion to their weights.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_last,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from logsilt.llm.batches import Batches, slice_batches
from logsilt.llm.features import (
    Features,
    count_features,
    feature_counts,
    sum_feature_weights,
)
from logsilt.llm.tables import Workspace, document_key, with_global_row_index, stored
from logsilt.llm.words import Words, shingle_hashes

MAX_TARGET_IDS = 200_000
_BUCKET_BITS = 16

# Normalize weights to a passage of about 256 words. Raw sums would rank texts mostly by length.
_PASSAGE_NGRAMS = 512


def resample(
    docs: DataFrame, target: DataFrame, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample ``fraction`` of the documents, rounded to a whole number, to match the ``target`` distribution.

    Returns one row per document: ``doc_id``, ``log_weight``, ``sampling_key`` (log weight plus noise), ``rank``
    (zero-based) and ``selected``. The noise is derived from the id, text and ``seed``, so the sample is
    deterministic. A text without words has a null weight and ranks last. Ties go to the smaller id, and
    duplicate rows get consecutive ranks. Sampling is uniform if ``target`` is empty.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("share must be between 0 and 1")
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(
        log_ratios(target, docs)
    )

    def compute_log_weights(batches: Batches) -> Batches:
        for chunk in slice_batches(batches):
            features = word_grams(chunk["text"])
            n_ngrams = feature_counts(features)
            n_passages = np.maximum(n_ngrams, 1) / _PASSAGE_NGRAMS
            log_weights = pa.array(
                sum_feature_weights(features, broadcast_ratios.value) / n_passages,
                mask=n_ngrams == 0,
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "noise": chunk["noise"],
                    "log_weight": log_weights,
                }
            )

    texts = docs.select(
        col("doc_id").cast("bigint"), "text", _gumbel_noise(seed).alias("noise")
    )
    weighted = texts.mapInArrow(
        compute_log_weights, "doc_id bigint, noise double, log_weight double"
    )
    with Workspace(docs.sparkSession) as workspace:
        sampling_key = (col("log_weight") + col("noise")).alias("sampling_key")
        keyed = workspace.store(weighted.select("doc_id", "log_weight", sampling_key))
        ranked = with_global_row_index(
            keyed,
            [desc_nulls_last("sampling_key"), asc_nulls_last("doc_id")],
            "rank",
            workspace,
        )
        return stored(
            ranked.withColumn("selected", col("rank") < round(fraction * keyed.count()))
        )


def target_sample(
    docs: DataFrame, target_ids: DataFrame, max_ids: int = MAX_TARGET_IDS
) -> DataFrame:
    """Return the documents for up to ``max_ids`` ids sampled by hash from ``target_ids``. No text is shuffled."""
    sampled_ids = (
        target_ids.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(max_ids)
    )
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi")


def log_ratios(target: DataFrame, raw: DataFrame) -> np.ndarray:
    """Return each bucket's log probability ratio of the target model to the raw model (256 KB in total).

    The target model is smoothed toward the raw model, so a small target set has little effect on rare n-grams.
    """
    texts = target.select(lit("target").alias("label"), "text").union(
        raw.select(lit("raw"), "text")
    )
    counts = count_features(texts, word_grams, _BUCKET_BITS)
    n_buckets = 1 << _BUCKET_BITS
    target_counts, raw_counts = (
        counts.get(label, np.zeros(n_buckets)) for label in ("target", "raw")
    )
    raw_model = (raw_counts + 0.01) / (raw_counts + 0.01).sum()
    prior_strength = np.count_nonzero(raw_counts) + 1
    target_model = (target_counts + prior_strength * raw_model) / (
        target_counts.sum() + prior_strength
    )
    return np.log(target_model / raw_model).astype(np.float32)


def word_grams(texts: pa.Array) -> Features:
    """Hash word unigrams and bigrams into buckets. Punctuation is kept because it separates prose from junk."""
    words = Words(texts)
    word_hashes = words.hashes()
    ngrams = [
        (word_hashes, words.offsets),
        shingle_hashes(word_hashes, words.offsets, 2),
    ]
    return [
        ((hashes >> 64 - _BUCKET_BITS).view(np.int64), offsets)
        for hashes, offsets in ngrams
    ]


def _gumbel_noise(seed: int) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(document_key(), lit(seed)), 12) + 0.5
    ) / float(1 << 52)
    return -log(-log(uniform))
