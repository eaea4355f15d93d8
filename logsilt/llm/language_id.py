"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. Each bit splits the languages into two classes and has its own
linear classifier over hashed byte n-grams. Loss-weighted decoding (Escalera, Pujol and Radeva, 2008)
selects the codeword with the lowest loss, which corrects a few misclassified bits. A small margin over
the runner-up flags the text as ambiguous.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    posexplode_outer,
    when,
)

from logsilt.llm.arrays import mix, sliding_int_view
from logsilt.llm.batches import slice_batches
from logsilt.llm.features import (
    Features,
    count_features,
    feature_counts,
    sum_feature_weights,
)
from logsilt.llm.words import PUNCTUATION_SPLIT_TABLE, Words

UNDETERMINED = "und"
MIN_SCORE = 0.1

_NGRAM_SIZES = (2, 3, 4)
_BUCKET_BITS = 18

# Pseudo-count added to each text's n-gram count when averaging outputs, so very short texts get low confidence.
_NEUTRAL_NGRAMS = 16


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC language classifier.

    ``codewords`` (+1 or -1) and ``reliability`` have shape (languages, bits); ``weights`` has shape
    (bits, buckets).
    """

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: Broadcast

    @classmethod
    def train(cls, docs: DataFrame) -> "LanguageModel":
        """Train on all documents with a non-null ``lang`` and at least one letter in ``text``.

        The first pass counts n-grams per language to derive each bit's classifier. The second measures
        each bit's accuracy per language. The counts take 2 MB per language and the broadcast weights
        1 MB per bit, regardless of the number of documents. Rows are not deduplicated.
        """
        examples = docs.select(
            col("lang").alias("label"), _null_if_no_letters(col("text")).alias("text")
        ).dropna()
        counts = count_features(examples, _byte_ngrams, _BUCKET_BITS)
        languages = sorted(counts)
        codewords = make_codewords(len(languages))
        weights = _bit_weights(
            [counts.pop(language) for language in languages], codewords
        )
        weights = docs.sparkSession.sparkContext.broadcast(weights)
        return cls(
            languages,
            codewords,
            _bit_reliability(examples, languages, codewords, weights),
            weights,
        )

    def classify(self, text: Column, min_score: float = MIN_SCORE) -> Column:
        """Predict the language of ``text`` as a struct of ``lang_pred``, ``score`` and ``ambiguous``.

        ``score`` is the relative margin between the lowest loss and the runner-up's. A text is ambiguous
        if its score is below ``min_score``. Ties go to the first language by name. Null texts, texts
        without letters, and all texts if the model has no languages, get ``und``, score 0 and are ambiguous.
        """
        labels = np.array([*self.languages, UNDETERMINED], object)

        @arrow_udf("lang_pred string, score double, ambiguous boolean")
        def predict_language(texts: pa.Array) -> pa.Array:
            best_idx, score = self.decode(_bit_outputs(texts, self.weights.value))
            null_mask = texts.is_null().to_numpy(zero_copy_only=False)
            best_idx[null_mask], score[null_mask] = -1, 0
            fields = [
                pa.array(labels[best_idx], pa.string()),
                pa.array(score),
                pa.array(score < min_score),
            ]
            return pa.StructArray.from_arrays(
                fields, ["lang_pred", "score", "ambiguous"]
            )

        return predict_language(_null_if_no_letters(text))

    def decode(self, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest codeword's index and the score for each row of bit outputs, using exponential loss."""
        if len(self.languages) < 2:
            return np.zeros(len(outputs), np.int64), np.full(
                len(outputs), float(len(self.languages))
            )
        pos_w = self.reliability * (self.codewords > 0)
        neg_w = self.reliability * (self.codewords < 0)
        losses = np.einsum("tb,lb->tl", np.exp(-outputs), pos_w) + np.einsum(
            "tb,lb->tl", np.exp(outputs), neg_w
        )
        lowest_losses = np.partition(losses, 1, axis=1)
        return losses.argmin(axis=1), 1 - lowest_losses[:, 0] / lowest_losses[:, 1]


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return one row per document with ``doc_id`` and the fields of ``LanguageModel.classify``."""
    return docs.select(
        "doc_id", model.classify(col("text"), min_score).alias("found")
    ).select("doc_id", "found.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop rows whose language is ambiguous. If the model has no languages, drop only texts without letters."""
    if not model.languages:
        return docs.where(_null_if_no_letters(col("text")).isNotNull())
    return docs.where(~model.classify(col("text"), min_score)["ambiguous"])


def make_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to six languages; for more, pick the best-separated pseudo-random dense code."""
    if n_languages <= 6:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return np.where(splits >> np.arange(n_languages)[:, None] & 1, 1, -1)
    shape = (64, n_languages, 8 * n_languages.bit_length())
    random_keys = mix(np.arange(np.prod(shape), dtype=np.uint64)).reshape(shape)
    candidates = np.where(random_keys.argsort(axis=1) < n_languages // 2, 1, -1)
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _null_if_no_letters(text: Column) -> Column:
    return when(text.rlike(r"\p{L}"), text)


def _byte_ngrams(texts: pa.Array) -> Features:
    data, offsets = Words(texts, PUNCTUATION_SPLIT_TABLE).spaced()
    windows = sliding_int_view(data.tobytes() + bytes(3), "<u4").copy()
    for remaining in range(1, 4):
        windows[offsets[1:][np.diff(offsets) >= remaining] - remaining] &= (
            1 << 8 * remaining
        ) - 1
    hashes_by_size = (
        ((windows & (1 << 8 * size) - 1) + size) * np.uint32(0x9E3779B1)
        for size in _NGRAM_SIZES
    )
    return [
        ((hashes >> 32 - _BUCKET_BITS).astype(np.intp), offsets)
        for hashes in hashes_by_size
    ]


def _bit_weights(counts: list[np.ndarray], codewords: np.ndarray) -> np.ndarray:
    """Compute the n-gram log-odds between each bit's two classes, weighting all languages equally.

    The log-odds are shifted and scaled so that the languages nearest the decision boundary on either
    side average +1 and -1. N-grams not seen in any language get zero weight.
    """
    weights = np.zeros((codewords.shape[1], 1 << _BUCKET_BITS), np.float32)
    if not len(weights):
        return weights
    profiles = np.stack(
        [(histogram / histogram.sum()).astype(np.float32) for histogram in counts]
    )
    background = profiles.mean(axis=0)
    smoothing = 0.02 * background + 1e-7
    for bit, mask in enumerate(codewords.T > 0):
        log_odds = np.log(profiles[mask].mean(axis=0) + smoothing) - np.log(
            profiles[~mask].mean(axis=0) + smoothing
        )
        mean_log_odds = profiles @ log_odds
        upper = mean_log_odds[mask].min()
        lower = mean_log_odds[~mask].max()
        weights[bit] = (
            (log_odds - (upper + lower) / 2)
            / max((upper - lower) / 2, 0.01)
            * (background > 0)
        )
    return weights


def _bit_outputs(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Compute the classifier outputs as an array of shape (texts, bits)."""
    outputs = np.zeros((len(texts), len(weights)))
    offset = 0
    for batch in slice_batches(pa.table({"text": texts}).to_batches()):
        features = _byte_ngrams(batch["text"])
        ngram_counts = feature_counts(features) + _NEUTRAL_NGRAMS
        for bit, bit_weights in enumerate(weights):
            outputs[offset : offset + len(batch), bit] = (
                sum_feature_weights(features, bit_weights) / ngram_counts
            )
        offset += len(batch)
    return outputs.clip(-2, 2)


def _bit_reliability(
    examples: DataFrame, languages: list[str], codewords: np.ndarray, weights: Broadcast
) -> np.ndarray:
    """Compute each bit's accuracy on each language's examples, normalized to sum to 1 per language."""

    @arrow_udf("array<boolean>")
    def predict_bits(texts: pa.Array) -> pa.Array:
        bits = _bit_outputs(texts, weights.value) > 0
        return pa.ListArray.from_arrays(
            np.arange(len(bits) + 1, dtype=np.int32) * bits.shape[1], bits.ravel()
        )

    bits_df = examples.select("label", predict_bits("text").alias("bits"))
    bits_df = bits_df.select("label", posexplode_outer("bits").alias("bit", "is_set"))
    rates_df = bits_df.groupBy("label", "bit").agg(
        (count_if("is_set") + 1) / (count("*") + 2)
    )
    positive_rates = np.zeros(codewords.shape)
    language_index = {language: i for i, language in enumerate(languages)}
    for language, bit, rate in rates_df.collect() if codewords.size else ():
        positive_rates[language_index[language], bit] = rate
    accuracy = np.where(codewords > 0, positive_rates, 1 - positive_rates)
    return accuracy / accuracy.sum(axis=1, keepdims=True)
