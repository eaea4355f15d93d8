"""Detect test set contamination in documents using size-partitioned MinHash containment search.

A short test item has near-zero Jaccard similarity to a long document that contains it. Items are therefore
partitioned by shingle count, as in LSH Ensemble (Zhu et al., 2016), and documents are split into windows
sized to each partition's upper bound. A contained item's MinHash value is then likely to match that of some
window, wherever the shared shingles occur. Pairs with enough matching values are verified on exact shingles.

Executors index the items in blocks of bounded size, which scan tasks load one at a time.
Documents are read once and never shuffled.
"""

import math
import uuid
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct
from pyspark.sql.types import StructType

from logsilt.llm.arrays import (
    column_bytes,
    mmap_arrays,
    mix,
    segment_ids,
    concat_ranges,
    run_offsets,
    radix_argsort,
    write_arrays,
)
from logsilt.llm.batches import Batches, slice_batches
from logsilt.llm.tables import document_key, stored
from logsilt.llm.words import PUNCTUATION_SPLIT_TABLE, Words, shingle_hashes
from logsilt.operators.side_tables import SideTable
from logsilt.session import new_scratch_path
from logsilt.storage import Folder

BLOCK_BYTES = 1 << 21

# False negative rate for an item whose containment is exactly at the threshold.
_MISS_RATE = 1e-6
_MATCH_SCHEMA = "item_id bigint, shared_shingles bigint, item_shingles bigint"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each pair of document and item (``item_id``, ``text``) with containment of at least ``threshold``.

    The output columns are ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and their ratio
    ``containment``, all based on distinct shingles. Tokenization ignores ASCII case and punctuation. An
    item shorter than one shingle must appear in full. Texts that are null, empty or have no words never match.
    Duplicate documents and items produce duplicate rows, and null ids are preserved.
    """
    matches = _scan_documents(
        docs, items, _Search(shingle_words, threshold), block_bytes
    )
    containment = (col("shared_shingles") / col("item_shingles")).alias("containment")
    return matches.select(
        "key.doc_id", "item_id", "shared_shingles", "item_shingles", containment
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the documents that ``find_contamination`` matches to any item, preserving all input columns."""
    matches = stored(
        _scan_documents(docs, items, _Search(shingle_words, threshold), BLOCK_BYTES)
        .select("key")
        .distinct()
    )
    keyed_docs = docs.select(struct("*").alias("row"), document_key().alias("key"))
    return SideTable(matches).join_to(keyed_docs, ["key"], "left_anti").select("row.*")


def _scan_documents(
    docs: DataFrame, items: DataFrame, search: "_Search", block_bytes: int
) -> DataFrame:
    spark = docs.sparkSession
    index_folder = Folder.of(spark, new_scratch_path(spark, "item-index"))

    def write_index_blocks(batches: Batches) -> Batches:
        for chunk in slice_batches(batches, max_bytes=block_bytes):
            block_name = uuid.uuid4().hex
            write_arrays(index_folder, block_name, search.index(chunk))
            yield pa.record_batch({"block": [block_name]})

    items = items.select(col("item_id").cast("bigint"), col("text").cast("binary"))
    item_bytes = items.agg(F.sum(length("text"))).first()[0] or 0
    index_blocks = items.repartition(item_bytes // block_bytes + 1).mapInArrow(
        write_index_blocks, "block string"
    )
    block_names = [row["block"] for row in index_blocks.collect()]

    def scan_partition(batches: Batches) -> Batches:
        for batch in batches:
            for block_name in block_names:
                block = mmap_arrays(index_folder, block_name)
                for chunk in slice_batches([batch]):
                    if matches := list(search.leaks(chunk["text"], block)):
                        doc_indices, *match_columns = (
                            pa.array(column, pa.int64()) for column in zip(*matches)
                        )
                        yield pa.record_batch(
                            [chunk["key"].take(doc_indices), *match_columns],
                            schema.names,
                        )

    texts = docs.select(document_key().alias("key"), col("text").cast("binary"))
    schema = StructType([texts.schema["key"], *StructType.fromDDL(_MATCH_SCHEMA)])
    return texts.mapInArrow(scan_partition, schema)


class _Search:
    """Builds an inverted MinHash index over a block of items and searches texts against it.

    A partition is defined by a shingle width and a window size: its items' shingle count rounded up to
    a power of two. A posting key packs the partition index, the hash function index and the MinHash value.
    """

    def __init__(self, shingle_words: int, threshold: float):
        if not 0.01 <= threshold <= 1:
            raise ValueError("threshold must be between 0.01 and 1")
        self._shingle_words = shingle_words
        self._threshold = threshold
        # Use 1.5x the hash functions needed for a single match, so that partitions can require several.
        n_hashes = math.ceil(1.5 * math.log(_MISS_RATE) / math.log(1 - threshold / 3))
        self._factors = (
            mix(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )

    def index(self, items: pa.RecordBatch) -> dict[str, np.ndarray]:
        words = Words(items["text"], PUNCTUATION_SPLIT_TABLE)
        hashes = words.hashes()
        hash_indices = np.arange(len(self._factors))
        non_empty_items = np.flatnonzero(np.diff(words.offsets))
        partitions = {}
        keys = np.empty((len(non_empty_items), len(hash_indices)), np.int64)
        for row, item_index in enumerate(non_empty_items):
            item_hashes = hashes[
                words.offsets[item_index] : words.offsets[item_index + 1]
            ]
            width = min(self._shingle_words, len(item_hashes))
            shingles = np.unique(
                shingle_hashes(item_hashes, np.array([0, len(item_hashes)]), width)[0]
            ).astype(np.uint32)
            partition = partitions.setdefault(
                (width, 1 << (len(shingles) - 1).bit_length()), len(partitions)
            )
            keys[row] = _posting_keys(
                partition, hash_indices, (shingles[:, None] * self._factors).min(axis=0)
            )
        order = radix_argsort(keys.ravel())
        key_filter = np.zeros(16 << max(keys.size.bit_length(), 12), np.uint8)
        key_filter[keys.ravel() & len(key_filter) - 1] = 1
        texts, text_offsets = column_bytes(items["text"])
        return {
            "partitions": np.array(list(partitions), np.int64).ravel(),
            "keys": keys.ravel()[order],
            "items": non_empty_items[order // len(hash_indices)],
            "present": key_filter,
            "ids": items["item_id"].fill_null(0).to_numpy(),
            "has_id": items["item_id"].is_valid().cast(pa.uint8()).to_numpy(),
            "texts": texts,
            "text_offsets": text_offsets,
        }

    def leaks(
        self, texts: pa.Array, block: dict[str, np.ndarray]
    ) -> Iterator[tuple[int, int | None, int, int]]:
        """Yield (text index, item id, shared shingle count, item shingle count) for each verified match."""
        for doc_index, width, candidates in self._candidates(texts, block):
            doc_shingles = _exact_shingles(texts[doc_index].as_py(), width)
            for item in candidates:
                start, end = block["text_offsets"][item : item + 2]
                item_shingles = _exact_shingles(
                    block["texts"][start:end].tobytes(), width
                )
                n_shared = len(item_shingles & doc_shingles)
                if n_shared / len(item_shingles) >= self._threshold:
                    yield doc_index, (
                        int(block["ids"][item]) if block["has_id"][item] else None
                    ), n_shared, len(item_shingles)

    def _candidates(
        self, texts: pa.Array, block: dict[str, np.ndarray]
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        words = Words(texts, PUNCTUATION_SPLIT_TABLE)
        hashes = words.hashes()
        partitions = block["partitions"].reshape(-1, 2).tolist()
        shingles_by_width = {
            width: shingle_hashes(hashes, words.offsets, width)
            for width in dict(partitions)
        }
        for partition, (width, window_size) in enumerate(partitions):
            signatures, window_docs = self._window_signatures(
                *shingles_by_width[width], window_size
            )
            filter_hits = np.flatnonzero(
                block["present"].view(bool).take(signatures & len(block["present"]) - 1)
            )
            hash_indices, window_indices = np.unravel_index(
                filter_hits, signatures.shape
            )
            keys = _posting_keys(
                partition, hash_indices, signatures[hash_indices, window_indices]
            )
            starts = np.searchsorted(block["keys"], keys)
            is_indexed = block["keys"].take(starts, mode="clip") == keys
            # Deduplicate hits so that a value shared by several windows of a text counts as one vote.
            hit_docs, starts = np.divmod(
                np.unique((window_docs[window_indices] << 32 | starts)[is_indexed]),
                1 << 32,
            )
            posting_counts = (
                np.searchsorted(block["keys"], block["keys"][starts], "right") - starts
            )
            min_votes = self._votes_needed(window_size)
            for start, end in pairwise(run_offsets(hit_docs)):
                hit_items = block["items"][
                    concat_ranges(starts[start:end], posting_counts[start:end])
                ]
                candidates, votes = np.unique(hit_items, return_counts=True)
                if votes.max() >= min_votes:
                    yield int(hit_docs[start]), width, candidates[votes >= min_votes]

    def _window_signatures(
        self, shingles: np.ndarray, offsets: np.ndarray, window_size: int
    ) -> tuple[np.ndarray, ...]:
        """Return MinHash values indexed by (hash function, window), and the text index of each window."""
        n_windows = -(-np.diff(offsets) // window_size)
        window_docs = segment_ids(n_windows)
        positions = (
            offsets[window_docs]
            + concat_ranges(0, n_windows) * window_size
            + np.arange(window_size)[:, None]
        )
        window_shingles = shingles.astype(np.uint32)[
            np.minimum(positions, offsets[window_docs + 1] - 1)
        ]
        return (
            np.stack(
                [(window_shingles * factor).min(axis=0) for factor in self._factors]
            ),
            window_docs,
        )

    def _votes_needed(self, window_size: int) -> int:
        """Return the most MinHash matches a partition can require without exceeding the false negative rate."""
        min_shingles = window_size // 2 + 1
        n = len(self._factors)
        match_prob = self._threshold * min_shingles / (min_shingles + window_size - 1)
        binomial_pmf = (
            math.comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
            for k in range(n + 1)
        )
        return max(
            1,
            next(
                votes
                for votes, miss_prob in enumerate(accumulate(binomial_pmf))
                if miss_prob > _MISS_RATE
            ),
        )


def _posting_keys(
    partition: int, hash_indices: np.ndarray, minhashes: np.ndarray
) -> np.ndarray:
    return (partition << 16 | hash_indices) << 32 | minhashes


def _exact_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.translate(PUNCTUATION_SPLIT_TABLE).split()
    return set(zip(*(words[n:] for n in range(width))))
