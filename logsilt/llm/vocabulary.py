"""Encode a corpus as word ids, keeping the vocabulary in a distributed table regardless of its size.

Documents are processed in chunks of a few megabytes, and words are represented as 64-bit hashes. Each chunk
packs its distinct words into one block per vocabulary shard. A frequent word is therefore shuffled once per
chunk rather than once per occurrence, and Spark handles one row per block rather than one per word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from logsilt.llm import arrays
from logsilt.llm.batches import Batches, groups, slice_batches
from logsilt.llm.tables import Workspace, with_global_row_index, row_number, stored
from logsilt.llm.words import Words

CHUNK_BYTES = 6 << 20

_SHARD_WORDS = 1 << 20
_END_MARKER = 0
_NO_CHUNK = -1

_CHUNK_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>, tokens binary"
_BLOCK_SCHEMA = "chunk bigint, shard bigint, words binary, numbers binary"


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded counts by word id. Ids are ordered by count, so one entry per distinct count is enough.

    N tokens have fewer than ``sqrt(2 N)`` distinct counts.
    """

    counts: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "WordCounts":
        histogram = (
            vocabulary.groupBy("n").count().toArrow().sort_by([("n", "descending")])
        )
        return cls(histogram["n"].to_numpy(), histogram["count"].to_numpy())

    @property
    def total(self) -> int:
        return int(self.counts @ self.n_words)

    @property
    def distinct(self) -> int:
        return int(self.n_words.sum())

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        """Return the counts for ``ids``. The out-of-vocabulary id, which equals ``distinct``, has count 0."""
        return np.append(self.counts, 0)[
            np.cumsum(self.n_words).searchsorted(ids, "right")
        ]


def chunked(docs: DataFrame, chunk_bytes: int, workspace: Workspace) -> DataFrame:
    """Return one row per ``chunk`` with its documents' ids, lengths and tokens (indices into the chunk's ``words``).

    A document's tokens are its lowercased words followed by an end marker.
    """

    def build_chunks(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_bytes=chunk_bytes):
            word_batches = [
                Words(sub_batch["text"]) for sub_batch in slice_batches([batch])
            ]
            hashes = np.concatenate(
                [
                    np.insert(words.hashes(), words.offsets[1:], _END_MARKER)
                    for words in word_batches
                ]
            )
            tokens = pa.array(hashes).dictionary_encode()
            local_ids = tokens.indices.to_numpy()
            yield pa.record_batch(
                {
                    "doc_ids": _single_list_row(batch["doc_id"]),
                    "lengths": _single_list_row(
                        np.concatenate(
                            [np.diff(words.offsets) + 1 for words in word_batches]
                        )
                    ),
                    "tokens": _single_varint_row(local_ids),
                    "n_words": [len(tokens.dictionary)],
                    "words": [tokens.dictionary.to_numpy().tobytes()],
                    "counts": _single_varint_row(np.bincount(local_ids)),
                }
            )

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    chunks = texts.mapInArrow(
        build_chunks, f"{_CHUNK_SCHEMA}, n_words bigint, words binary, counts binary"
    )
    return workspace.store(chunks.withColumn("chunk", row_number()))


def build_vocabulary(chunks: DataFrame, location: str) -> DataFrame:
    """Write a table of every ``word`` with its count ``n`` and its ``id``, assigned in descending frequency order."""

    def sum_word_counts(batches: Batches) -> Batches:
        for _, shard_batches in groups(batches, "shard"):
            words = np.zeros(0, np.uint64)
            counts = np.zeros(0, np.int64)
            for blocks in shard_batches:
                counts = np.concatenate(
                    [counts, arrays.column_varints(blocks["numbers"])]
                )
                (words,), order, runs = arrays.distinct_rows(
                    [np.concatenate([words, _read_word_hashes(blocks)])]
                )
                counts = arrays.segment_sums(counts[order], runs, np.int64)
            yield pa.record_batch({"word": words.view(np.int64), "n": counts})

    n_shards = _n_shards(chunks)
    blocks = _shard_chunks(chunks, n_shards).repartitionById(
        n_shards, col("shard").cast("int")
    )
    with Workspace(chunks.sparkSession) as workspace:
        word_counts = workspace.store(
            blocks.sortWithinPartitions("shard").mapInArrow(
                sum_word_counts, "word bigint, n bigint"
            )
        )
        return stored(
            with_global_row_index(
                word_counts, [desc("n"), asc("word")], "id", workspace
            ),
            location,
        )


def with_word_ids(
    chunks: DataFrame, vocabulary: DataFrame, vocab_size: int, workspace: Workspace
) -> DataFrame:
    """Replace each chunk's ``tokens`` with vocabulary ids. Out-of-vocabulary words get the id ``vocab_size``."""
    n_shards = _n_shards(chunks, vocab_size)

    def shard_vocabulary(batches: Batches) -> Batches:
        for batch in batches:
            yield _build_shard_blocks(
                _NO_CHUNK,
                batch["word"].to_numpy().view(np.uint64),
                batch["id"].to_numpy(),
                n_shards,
            )

    def look_up_ids(batches: Batches) -> Batches:
        for _, shard_batches in groups(batches, "shard"):
            vocab_hashes = np.zeros(0, np.uint64)
            ids = np.array([vocab_size])
            for blocks in shard_batches:
                n_vocab_blocks = np.count_nonzero(
                    blocks["chunk"].to_numpy() == _NO_CHUNK
                )
                vocab_blocks = blocks[:n_vocab_blocks]
                probe_blocks = blocks[n_vocab_blocks:]
                vocab_hashes = np.concatenate(
                    [_read_word_hashes(vocab_blocks), vocab_hashes]
                )
                ids = np.concatenate(
                    [arrays.column_varints(vocab_blocks["numbers"]), ids]
                )
                positions = (
                    pc.index_in(_read_word_hashes(probe_blocks), pa.array(vocab_hashes))
                    .fill_null(-1)
                    .to_numpy()
                )
                encoded_ids = arrays.varint_column(
                    ids[positions],
                    arrays.column_bytes(probe_blocks["words"])[1]
                    // vocab_hashes.itemsize,
                )
                yield probe_blocks.select(["chunk", "shard"]).append_column(
                    "ids", encoded_ids
                )

    def remap_tokens(chunk: pa.Table, id_blocks: pa.Table) -> pa.Table:
        ids = np.empty(chunk["n_words"][0].as_py(), np.int64)
        ids[arrays.radix_argsort(_read_word_hashes(chunk) % n_shards)] = (
            arrays.column_varints(id_blocks.sort_by("shard")["ids"])
        )
        tokens = _single_varint_row(ids[arrays.column_varints(chunk["tokens"])])
        return chunk.select(["chunk", "doc_ids", "lengths"]).append_column(
            "tokens", tokens
        )

    all_blocks = (
        vocabulary.select("word", "id")
        .mapInArrow(shard_vocabulary, _BLOCK_SCHEMA)
        .union(_shard_chunks(chunks, n_shards))
    )
    partitioned_blocks = all_blocks.repartitionById(
        n_shards, col("shard").cast("int")
    ).sortWithinPartitions("shard", "chunk")
    lookup_results = workspace.store(
        partitioned_blocks.mapInArrow(
            look_up_ids, "chunk bigint, shard bigint, ids binary"
        )
    )
    cogrouped = (
        chunks.drop("counts").groupBy("chunk").cogroup(lookup_results.groupBy("chunk"))
    )
    return cogrouped.applyInArrow(remap_tokens, f"chunk bigint, {_CHUNK_SCHEMA}")


def _n_shards(chunks: DataFrame, n_extra_words: int = 0) -> int:
    return (
        (chunks.agg(F.sum("n_words")).first()[0] or 0) + n_extra_words
    ) // _SHARD_WORDS + 1


def _shard_chunks(chunks: DataFrame, n_shards: int) -> DataFrame:
    def split_by_shard(batches: Batches) -> Batches:
        for chunk in slice_batches(batches, "words", max_bytes=0):
            yield _build_shard_blocks(
                chunk["chunk"][0].as_py(),
                _read_word_hashes(chunk),
                arrays.column_varints(chunk["counts"]),
                n_shards,
            )

    return chunks.select("chunk", "words", "counts").mapInArrow(
        split_by_shard, _BLOCK_SCHEMA
    )


def _build_shard_blocks(
    chunk_id: int, word_hashes: np.ndarray, values: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Pack word hashes and their values (counts or ids) into one row per shard."""
    shards = (word_hashes % n_shards).view(np.int64)
    order = arrays.radix_argsort(shards)
    offsets = arrays.run_offsets(shards[order])
    return pa.record_batch(
        {
            "chunk": np.full(len(offsets) - 1, chunk_id),
            "shard": shards[order[offsets[:-1]]],
            "words": arrays.binary_column(word_hashes[order], offsets),
            "numbers": arrays.varint_column(values[order], offsets),
        }
    )


def _read_word_hashes(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return arrays.column_bytes(batch["words"])[0].view(np.uint64)


def _single_varint_row(values: np.ndarray) -> pa.Array:
    return arrays.varint_column(values, np.array([0, len(values)]))


def _single_list_row(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
