"""Pack tokenized documents into training sequences using best-fit vector bin packing.

Each sequence has three capacity limits: tokens, documents and attention cost. With attention restricted
to each piece, that cost is the sum of the squared piece lengths. Pieces are assigned in descending order
of length, each to the best-fitting sequence with enough remaining capacity in all three dimensions.
"""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod, struct, xxhash64

from logsilt.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from logsilt.llm.batches import Batches, slice_batches
from logsilt.llm.tables import row_number, stored
from logsilt.llm.tokens import TextEncoder

POOL_PIECES = 20_000
_TOKENIZE_BATCH_SIZE = 1 << 22


@dataclass(frozen=True)
class BestFit:
    """Sequence capacity limits and the heuristic for choosing among candidate sequences.

    ``max_attention`` defaults to the cost of one piece that fills a sequence. ``weights`` scale tokens,
    documents and attention, each normalized by its capacity. The ``norm`` rule selects the sequence with
    the smallest residual norm after placement; ``dot`` selects the one whose load has the largest dot
    product with the piece.
    """

    max_tokens: int = 2048
    max_documents: int = 256
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"

    def __post_init__(self):
        if self.rule not in ("norm", "dot") or self.capacity.min() < 1:
            raise ValueError(
                "the rule must be 'norm' or 'dot', and capacities must be positive"
            )

    @property
    def capacity(self) -> np.ndarray:
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return np.array([self.max_tokens, self.max_documents, attention])

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign pieces to sequences in the given order and return their sequence IDs and token offsets.

        A sequence's ID is the index of its first piece.
        """
        capacity = self.capacity[:, None]
        scale = (np.array(self.weights) / self.capacity) ** 2
        residual = np.empty((3, len(lengths)), np.int64)
        open_ids = np.empty(len(lengths), np.int64)
        n_open = 0
        seq_ids = np.empty_like(open_ids)
        offsets = np.empty_like(open_ids)
        for piece, length in enumerate(lengths.tolist()):
            demand = np.array([[length], [1], [length * length]])
            candidates = np.flatnonzero((residual[:, :n_open] >= demand).all(axis=0))
            if not len(candidates):
                best, n_open = n_open, n_open + 1
                residual[:, best], open_ids[best] = capacity[:, 0], piece
            elif self.rule == "norm":
                best = candidates[
                    (
                        scale
                        @ np.square(
                            residual.take(candidates, axis=1) - demand, dtype=float
                        )
                    ).argmin()
                ]
            else:
                best = candidates[
                    (
                        scale
                        * demand[:, 0]
                        @ (capacity - residual.take(candidates, axis=1))
                    ).argmax()
                ]
            seq_ids[piece], offsets[piece] = (
                open_ids[best],
                self.max_tokens - residual[0, best],
            )
            residual[:, best] -= demand[:, 0]
            if residual[:, best].min() <= 0:
                n_open -= 1
                residual[:, best], open_ids[best] = (
                    residual[:, n_open],
                    open_ids[n_open],
                )
        return seq_ids, offsets


def token_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces if it exceeds ``max_tokens``.

    Only a document's first piece can be shorter than ``max_tokens``. The output columns are ``doc_id``,
    ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (binary, as
    little-endian unsigned 32-bit integers). A null or empty text yields one piece containing only
    ``end_id``. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_and_split(batches: Batches) -> Batches:
        encoder = None
        for batch in slice_batches(batches, max_bytes=_TOKENIZE_BATCH_SIZE):
            encoder = encoder or TextEncoder(tokenizer_json.value)
            ids, offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // max_tokens)
            doc_idx = segment_ids(n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            ends = (
                doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_tokens
            )
            lengths = np.minimum(ends, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": binary_column(
                        np.insert(ids, offsets[1:], end_id).astype("<u4"),
                        lengths_to_offsets(lengths),
                    ),
                }
            )

    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(
    pieces: DataFrame, fit: BestFit = BestFit(), pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, with no gaps within a sequence.

    ``pieces`` must have ``doc_id`` and ``length``. Other columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are replaced.

    A piece that reaches a capacity limit by itself gets its own sequence and is not shuffled. The rest
    are hash-partitioned into pools of about ``pool_pieces``, regardless of their IDs and lengths, and the
    pools are packed in parallel. Pools hold only the columns needed for placement, so their memory use
    does not depend on the other columns. Ties in length are broken by ``doc_id``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = stored(pieces.select(struct("*").alias("row"), row_number().alias("row_no")))
    length = col("row.length").cast("bigint")
    is_full = (length >= fit.max_tokens) | (length * length >= int(fit.capacity[2]))
    partial_df = rows.where(~is_full)
    n_pools = partial_df.count() // pool_pieces + 1

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("row_no", "ascending")]
        )
        seq_ids, offsets = fit.place(pool["length"].to_numpy())
        return pa.table(
            {
                "row_no": pool["row_no"],
                "sequence_id": pool["row_no"].take(seq_ids),
                "offset": offsets,
            }
        )

    pool_id = pmod(xxhash64("row_no"), lit(n_pools)).alias("pool")
    pools = partial_df.select(
        "row_no", length.alias("length"), "row.doc_id", pool_id
    ).repartition(n_pools, "pool")
    assignments = pools.groupBy("pool").applyInArrow(
        pack_pool, "row_no bigint, sequence_id bigint, offset bigint"
    )
    full_df = rows.where(is_full).withColumns(
        {"sequence_id": col("row_no"), "offset": lit(0).cast("bigint")}
    )
    return full_df.unionByName(partial_df.join(stored(assignments), "row_no")).select(
        "row.*", "sequence_id", "offset"
    )
