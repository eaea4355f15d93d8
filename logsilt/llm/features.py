"""Count hashed n-gram features over a corpus and score texts with per-feature weights."""

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logsilt.llm.arrays import binary_column, column_bytes, segment_sums
from logsilt.llm.batches import Batches, slice_batches

# One pair per n-gram length: the hash bucket of every n-gram in a batch of texts, and the per-text offsets.
Features = list[tuple[np.ndarray, np.ndarray]]
Featurizer = Callable[[pa.Array], Features]

_HISTOGRAM_PARTS = 64


def count_features(
    texts: DataFrame, featurize: Featurizer, bucket_bits: int
) -> dict[str, np.ndarray]:
    """Count the n-grams of the ``text`` column per hash bucket, returning one histogram per ``label``.

    Each task pre-aggregates its rows into one histogram per label, split into parts that separate tasks
    merge. A dominant label therefore causes no skew, and the result size is independent of the row count.
    """
    n_buckets = 1 << bucket_bits
    part_offsets = np.linspace(0, n_buckets, _HISTOGRAM_PARTS + 1, dtype=np.int64)

    def build_histograms(batches: Batches) -> Batches:
        histograms = defaultdict(lambda: np.zeros(n_buckets, np.int64))
        for chunk in slice_batches(batches):
            labels = chunk["label"].dictionary_encode()
            for label_index, label in enumerate(labels.dictionary.to_pylist()):
                for bucket_ids, _ in featurize(
                    chunk["text"].filter(labels.indices.to_numpy() == label_index)
                ):
                    np.add.at(histograms[label], bucket_ids, 1)
        for label, histogram in histograms.items():
            parts = binary_column(histogram, part_offsets)
            yield pa.record_batch(
                {
                    "label": [label] * _HISTOGRAM_PARTS,
                    "part": np.arange(_HISTOGRAM_PARTS),
                    "counts": parts,
                }
            )

    def merge_counts(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        total = 0
        for batch in batches:
            total = total + column_bytes(batch["counts"])[0].view(np.int64).reshape(
                len(batch), -1
            ).sum(axis=0)
        yield pa.record_batch(
            {
                "label": [key[0].as_py()],
                "part": [key[1].as_py()],
                "counts": [total.tobytes()],
            }
        )

    schema = "label string, part bigint, counts binary"
    merged = (
        texts.select("label", "text")
        .mapInArrow(build_histograms, schema)
        .groupBy("label", "part")
        .applyInArrow(merge_counts, schema)
    )
    totals = defaultdict(lambda: np.zeros(n_buckets, np.int64))
    for label, part, counts in merged.collect():
        totals[label][part_offsets[part] : part_offsets[part + 1]] = np.frombuffer(
            counts, np.int64
        )
    return dict(totals)


def sum_feature_weights(features: Features, weights: np.ndarray) -> np.ndarray:
    """Sum the bucket weights of each text's n-grams."""
    return sum(
        segment_sums(weights.take(bucket_ids), offsets)
        for bucket_ids, offsets in features
    )


def feature_counts(features: Features) -> np.ndarray:
    """Return the number of n-grams in each text."""
    return sum(np.diff(offsets) for _, offsets in features)
