"""An unpruned word n-gram language model, stored as Elias-Fano tries and queried without a broadcast.

N-grams are hash-partitioned on their first two words, which spreads a frequent word across all shards.
Each shard is one memory-mapped file. During scoring, each chunk of documents looks up its distinct
n-grams in their shards and receives one byte per quantized probability and back-off weight.

Smoothing uses Dirichlet interpolation (MacKay and Peto, 1995). With h' denoting the context h without its
first word, ``P(w | h) = (c(h w) + m(h) P(w | h')) / (c(h) + m(h))``, recursing down to add-one smoothed
unigrams. The prior mass ``m(h) = 2 c(h) ** 0.75`` follows the typical growth in distinct successors.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsilt.llm.arrays import (
    binary_column,
    column_bytes,
    column_varints,
    distinct_rows,
    mmap_arrays,
    mix,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    radix_argsort,
    varint_column,
    write_arrays,
)
from logsilt.llm.batches import Batches, groups, slice_batches
from logsilt.llm.elias_fano import Trie
from logsilt.llm.tables import Workspace, stored
from logsilt.llm.vocabulary import (
    CHUNK_BYTES,
    WordCounts,
    build_vocabulary,
    chunked,
    with_word_ids,
)
from logsilt.session import new_checkpoint_path
from logsilt.storage import Folder

SHARD_TOKENS = 1 << 20

_COUNT_BATCH_SIZE = 1 << 23
_LOOKUP_BATCH_SIZE = 1 << 20
_SHARDS_PER_TASK = 4

# Maps each one-byte code to its probability: evenly spaced in log space, with 0 for an unseen n-gram.
_LOG_STEP = 0.05
_UNSEEN_CODE = 255
_CODE_VALUES = np.append(10 ** (-_LOG_STEP * np.arange(_UNSEEN_CODE)), 0)


class NgramModel:
    """A model stored in a folder as a ``vocabulary`` table, one file per shard in ``tries``, and ``model.json``."""

    def __init__(self, spark: SparkSession, location: str):
        folder = Folder.of(spark, location)
        with folder.open("model.json") as stream:
            metadata = json.load(stream)
        self.location = location
        self._vocabulary = spark.read.parquet(folder.uri_of("vocabulary"))
        self._shards = _ShardProcessor(
            folder.child("tries"), WordCounts.of(self._vocabulary), **metadata
        )

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 3,
        location: str | None = None,
        shard_tokens: int = SHARD_TOKENS,
        chunk_bytes: int = CHUNK_BYTES,
    ) -> "NgramModel":
        """Count all n-grams up to ``order`` and write the model to a new folder.

        ``location`` defaults to a new path in the shared checkpoint directory. One shard is created per
        ``shard_tokens`` tokens. Neither ``shard_tokens`` nor ``chunk_bytes`` affects scores. Rows are not
        deduplicated. A model trained on no documents assigns probability 1 to every token.
        """
        if order < 2:
            raise ValueError("order must be at least 2")
        spark = docs.sparkSession
        folder = Folder.of(spark, location or new_checkpoint_path(spark, "ngram-model"))
        with Workspace(spark) as workspace:
            with Workspace(spark) as vocab_ws:
                chunks = chunked(docs, chunk_bytes, vocab_ws)
                vocabulary = build_vocabulary(chunks, folder.uri_of("vocabulary"))
                counts = WordCounts.of(vocabulary)
                chunks = workspace.store(
                    with_word_ids(chunks, vocabulary, counts.distinct, vocab_ws)
                )
            metadata = {"order": order, "n_shards": counts.total // shard_tokens + 1}
            shards = _ShardProcessor(folder.child("tries"), counts, **metadata)
            n_tasks = shards.n_shards // _SHARDS_PER_TASK + 1
            blocks = (
                shards.deal(chunks)
                .drop("chunk")
                .repartitionById(n_tasks, F.col("shard").cast("int"))
            )
            workspace.store(
                blocks.sortWithinPartitions("shard").mapInArrow(
                    shards.build, "shard bigint"
                )
            )
        with folder.create("model.json") as stream:
            stream.write(json.dumps(metadata).encode())
        return cls(spark, folder.uri)

    @property
    def train_tokens(self) -> int:
        return self._shards.counts.total

    def score(self, docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
        """Return one row per document with ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended; a null
        or empty text has only that token. ``n_known`` counts the tokens seen in training. ``score`` is the
        text's log10 probability under the model, and ``base_score`` is its log10 probability under the
        add-one smoothed unigram model.
        """
        spark, shards = docs.sparkSession, self._shards
        with Workspace(spark) as workspace:
            with Workspace(spark) as vocab_ws:
                chunks = chunked(docs, chunk_bytes, vocab_ws)
                chunks = workspace.store(
                    with_word_ids(
                        chunks, self._vocabulary, shards.counts.distinct, vocab_ws
                    )
                )
            # Any task can open any shard, so lookups for a skewed shard can be split across tasks.
            lookups = (
                shards.deal(chunks)
                .drop("counts")
                .hint("rebalance", "shard")
                .sortWithinPartitions("shard")
            )
            results = workspace.store(
                lookups.mapInArrow(
                    shards.answer, "chunk bigint, shard bigint, codes binary"
                )
            )
            cogrouped = chunks.groupBy("chunk").cogroup(results.groupBy("chunk"))
            schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
            return stored(
                cogrouped.applyInArrow(
                    lambda chunk, codes: shards.interpolate(chunk, codes), schema
                )
            )


@dataclass(frozen=True)
class _ShardProcessor:
    """Executor-side shard operations. A block holds one chunk's distinct n-grams for one shard."""

    folder: Folder
    counts: WordCounts
    order: int
    n_shards: int

    def deal(self, chunks: DataFrame) -> DataFrame:
        """Partition each chunk's n-grams into per-shard blocks, with varint-encoded ``grams`` and ``counts``."""

        def to_blocks(batches: Batches) -> Batches:
            for chunk in slice_batches(batches, "tokens", max_bytes=0):
                shards, ngrams, counts, _ = self._distinct_grams(
                    column_varints(chunk["tokens"]), _lengths(chunk)
                )
                block_offsets = run_offsets(shards)
                yield pa.record_batch(
                    {
                        "chunk": np.full(
                            len(block_offsets) - 1, chunk["chunk"][0].as_py()
                        ),
                        "shard": shards[block_offsets[:-1]],
                        "size": np.diff(block_offsets),
                        "grams": varint_column(
                            np.column_stack(ngrams).ravel(), block_offsets * self.order
                        ),
                        "counts": varint_column(counts, block_offsets),
                    }
                )

        return chunks.mapInArrow(
            to_blocks,
            "chunk bigint, shard bigint, size bigint, grams binary, counts binary",
        )

    def build(self, batches: Batches) -> Batches:
        """Incrementally aggregate each shard's blocks and write its trie. Task retries are idempotent."""
        for shard, shard_batches in groups(batches, "shard"):
            ngrams, counts = [np.zeros(0, np.int64)] * self.order, np.zeros(0, np.int64)
            for blocks in slice_batches(shard_batches, "grams", _COUNT_BATCH_SIZE):
                ngrams = [
                    np.concatenate(pair) for pair in zip(ngrams, self._grams_of(blocks))
                ]
                counts = np.concatenate([counts, column_varints(blocks["counts"])])
                ngrams, sort_idx, offsets = distinct_rows(ngrams)
                counts = segment_sums(counts[sort_idx], offsets, np.int64)
            write_arrays(
                self.folder,
                str(shard),
                Trie.encode(ngrams) | self._smoothed(ngrams, counts),
            )
            yield pa.record_batch({"shard": [shard]})

    def answer(self, batches: Batches) -> Batches:
        """Look up the probability and back-off codes for each n-gram and its prefixes of at least two words."""
        for shard, shard_batches in groups(batches, "shard"):
            arrays = (
                mmap_arrays(self.folder, str(shard))
                if self.folder.exists(str(shard))
                else None
            )
            trie = arrays and Trie(arrays, self.order)
            for blocks in slice_batches(shard_batches, "grams", _LOOKUP_BATCH_SIZE):
                ngrams = self._grams_of(blocks)
                sort_idx = radix_argsort(*ngrams[:2])
                codes = np.tile(
                    np.array([_UNSEEN_CODE, 0], np.uint8),
                    (len(sort_idx), self.order - 1),
                )[:, :-1]
                for level, (rows, nodes) in enumerate(
                    trie.walk([col[sort_idx] for col in ngrams]) if trie else ()
                ):
                    if level > 0:
                        codes[sort_idx[rows], 2 * level - 2] = arrays[f"shares{level}"][
                            nodes
                        ]
                    if 0 < level < self.order - 1:
                        codes[sort_idx[rows], 2 * level - 1] = arrays[
                            f"backoffs{level}"
                        ][nodes]
                packed = binary_column(
                    codes.ravel(),
                    lengths_to_offsets(blocks["size"].to_numpy()) * codes.shape[1],
                )
                yield pa.record_batch(
                    {
                        "chunk": blocks["chunk"],
                        "shard": blocks["shard"],
                        "codes": packed,
                    }
                )

    def interpolate(self, chunk: pa.Table, results: pa.Table) -> pa.Table:
        """Score a chunk's documents. Lookup results follow the n-gram order produced by ``deal``."""
        tokens = column_varints(chunk["tokens"])
        lengths = _lengths(chunk)
        *_, freqs, sort_idx = self._distinct_grams(tokens, lengths)
        result_idx = np.empty_like(sort_idx)
        result_idx[sort_idx] = segment_ids(freqs)
        codes = (
            column_bytes(results.sort_by("shard")["codes"])[0]
            .reshape(len(freqs), -1)
            .take(result_idx, axis=0)
        )

        counts = self.counts[tokens]
        positions = concat_ranges(0, lengths)
        unigram_probs = probs = (counts + 1) / (
            self.counts.total + self.counts.distinct + 1
        )
        for level in range(1, self.order):
            backoff = (
                _backoff_weights(np.roll(counts, 1))
                if level == 1
                else _CODE_VALUES[codes[:, 2 * level - 3]]
            )
            discounted_probs = _CODE_VALUES[codes[:, 2 * level - 2]]
            interpolated = (
                np.roll(discounted_probs, level - 1)
                + np.roll(backoff, level - 1) * probs
            )
            probs = np.where(positions >= level - 1, interpolated, probs)
        offsets = lengths_to_offsets(lengths)
        return pa.table(
            {
                "doc_id": chunk["doc_ids"][0].values,
                "n_tokens": lengths,
                "n_known": segment_sums(counts > 0, offsets, np.int64),
                "base_score": segment_sums(np.log10(unigram_probs), offsets),
                "score": segment_sums(np.log10(np.minimum(probs, 1)), offsets),
            }
        )

    def _distinct_grams(self, tokens: np.ndarray, lengths: np.ndarray) -> tuple:
        """Return the shards, word IDs and counts of a chunk's distinct n-grams, plus the sort indices.

        The indices sort token positions into the same order as the n-grams. Each position's n-gram starts
        one token earlier. The end-of-text token also serves as each text's start token and padding.
        """
        pos = np.arange(len(tokens))
        end_pos = np.repeat(np.cumsum(lengths) - 1, lengths)
        ngrams = [
            np.roll(tokens, 1),
            tokens,
            *(tokens[np.minimum(pos + n, end_pos)] for n in range(1, self.order - 1)),
        ]
        shards = (
            mix((ngrams[0] << 32 ^ ngrams[1]).view(np.uint64)) % self.n_shards
        ).view(np.int64)
        (shards, *ngrams), sort_idx, offsets = distinct_rows([shards, *ngrams])
        return shards, ngrams, np.diff(offsets), sort_idx

    def _grams_of(self, blocks: pa.RecordBatch) -> list[np.ndarray]:
        return list(column_varints(blocks["grams"]).reshape(-1, self.order).T)

    def _smoothed(
        self, ngrams: Sequence[np.ndarray], counts: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the quantized discounted probability and back-off weight of each trie node."""
        arrays = {}
        context_counts = self.counts[ngrams[0]]
        for level in range(1, self.order):
            offsets = run_offsets(*ngrams[: level + 1])
            node_counts = segment_sums(counts, offsets, np.int64)
            totals = context_counts[offsets[:-1]]
            arrays[f"shares{level}"] = _quantize_probabilities(
                (1 - _backoff_weights(totals)) * node_counts / totals
            )
            if level < self.order - 1:
                arrays[f"backoffs{level}"] = _quantize_probabilities(
                    _backoff_weights(node_counts)
                )
                context_counts = np.repeat(node_counts, np.diff(offsets))
        return arrays


def _backoff_weights(context_counts: np.ndarray) -> np.ndarray:
    """Compute ``m / (c + m)``, the weight each context gives to the next lower-order model."""
    return 2 / (np.sqrt(np.sqrt(context_counts)) + 2)


def _quantize_probabilities(probs: np.ndarray) -> np.ndarray:
    return (
        np.rint(np.log10(probs) / -_LOG_STEP).clip(0, _UNSEEN_CODE - 1).astype(np.uint8)
    )


def _lengths(chunk: pa.Table | pa.RecordBatch) -> np.ndarray:
    return chunk["lengths"][0].values.to_numpy()
