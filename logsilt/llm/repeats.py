"""Remove long repeated substrings from a corpus using run-length indexes.

The corpus is too large to index in one task, so it is partitioned such that equal windows (substrings of
the minimum length) are always co-located:

1. A window's anchor is the hash of a content-defined substring (a minimizer). Equal windows have equal
   anchors, so windows whose anchor occurs once are unique and can be skipped.
2. Each repeated anchor is assigned a partition key, ``home``: one of the text blocks where it occurs. The
   windows of a duplicated passage mostly share that key and are shuffled as one contiguous piece.
3. Tasks build run-length indexes over complete ``home`` groups, stream the pieces' matching statistics,
   and mark the long matches. Identical pieces are shuffled once and indexed at most twice.

Hot anchors would skew their partitions. The distinct pieces around them go through a second pass with
whole windows as anchors, so that each ``home`` group contains only substrings of its own block.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    least,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from logsilt.functions.basics import div
from logsilt.llm.arrays import (
    binary_column,
    column_bytes,
    mix,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    sliding_int_view,
)
from logsilt.llm.batches import Batches, groups, slice_batches
from logsilt.llm.run_index import RunLengthIndex
from logsilt.llm.tables import Workspace, document_key, stored, text_or_empty

CROWDED_ANCHOR_THRESHOLD = 128

_STRETCH_WINDOWS = 4096
_PIECE_WINDOWS = 1792
_INDEX_BYTES = 1 << 19
_ANCHOR_BATCH_SIZE = 1 << 16


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 200,
    skew_threshold: int = CROWDED_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one text. Matches never cross
    text boundaries. Returns one row per document: ``doc_id``, ``n_bytes``, the maximal removed ``spans``
    (``start``, ``end``) and the ``kept`` bytes, which are binary because a span can split a character.
    Null text is treated as empty, and duplicate rows count as repeats of each other. Anchors that occur
    more than ``skew_threshold`` times have their windows partitioned individually; the threshold does
    not affect the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    with Workspace(docs.sparkSession) as workspace:
        anchor_length = min(min_length, max(8, min_length * 2 // 5))
        repeated_spans = _find_repeated_spans(
            texts.withColumn("copies", lit(1)),
            min_length,
            anchor_length,
            skew_threshold,
            workspace,
        )
        spans = stored(
            repeated_spans.groupBy("key").agg(
                sort_array(collect_set(struct("start", "end"))).alias("spans")
            )
        )
    texts_with_spans = texts.join(spans, "key", "left").select(
        col("key.doc_id").cast("bigint"), "text", "spans"
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"
    return texts_with_spans.toDF("doc_id", "text", "spans").mapInArrow(
        _remove_spans, schema
    )


def _find_repeated_spans(
    texts: DataFrame,
    min_length: int,
    anchor_length: int,
    skew_threshold: int,
    workspace: Workspace,
) -> DataFrame:
    """Find spans (``key``, ``start``, ``end``) covering repeated windows in texts (``key``, ``text``, ``copies``)."""
    can_refine = anchor_length < min_length
    segments = texts.mapInArrow(
        partial(_segment_by_anchor, min_length=min_length, anchor_length=anchor_length),
        _schema_with_key(
            texts, "start int, windows int, anchor bigint, occurrences int"
        ),
    )
    block_hash = F.hash("key", div(col("start"), _STRETCH_WINDOWS))
    anchors = segments.groupBy("anchor").agg(
        F.sum("occurrences").alias("n"), F.min(block_hash).alias("home")
    )
    partition_key = (
        when(col("n") <= skew_threshold, col("home")) if can_refine else col("home")
    )
    anchor_partitions = workspace.store(
        anchors.where(col("n") > 1).select("anchor", partition_key.alias("home"))
    )
    route = sort_array(collect_set(struct("start", "windows", "home"))).alias("route")
    routes = workspace.store(
        segments.join(anchor_partitions, "anchor").groupBy("key").agg(route)
    )
    pieces = texts.join(routes, "key").mapInArrow(
        partial(_split_into_pieces, min_length=min_length),
        _schema_with_key(texts, "origin bigint, home int, text binary, copies int"),
    )
    pieces = workspace.store(pieces.withColumn("digest", unhex(sha2("text", 256))))

    partitioned_pieces = (
        _deduplicate_pieces(pieces.where(col("home").isNotNull()))
        .repartition("home")
        .sortWithinPartitions("home")
    )
    matches = partitioned_pieces.mapInArrow(
        partial(_find_long_matches, min_length=min_length),
        "key binary, start bigint, end bigint",
    )
    skewed_pieces = pieces.where(col("home").isNull())
    if can_refine and not skewed_pieces.isEmpty():
        distinct_pieces = workspace.store(
            _deduplicate_pieces(skewed_pieces).drop("home")
        )
        matches = matches.union(
            _find_repeated_spans(
                distinct_pieces, min_length, min_length, skew_threshold, workspace
            )
        )
    matched_pieces = pieces.join(
        workspace.store(matches.withColumnRenamed("key", "digest")), "digest"
    )
    return matched_pieces.select(
        "key",
        *((col("origin") + col(bound)).alias(bound) for bound in ("start", "end"))
    )


def _schema_with_key(texts: DataFrame, columns_ddl: str) -> StructType:
    return StructType(
        [texts.schema["key"], *StructType.fromDDL(columns_ddl)]
    ).toNullable()


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    copies = least(F.sum("copies"), lit(2)).cast("int").alias("copies")
    return pieces.groupBy(col("digest").alias("key"), "home").agg(
        F.first("text").alias("text"), copies
    )


def _segment_by_anchor(
    batches: Batches, min_length: int, anchor_length: int
) -> Batches:
    """Yield runs of consecutive windows that share an anchor, with its occurrence count capped at 2."""
    for batch in slice_batches(batches, max_bytes=_ANCHOR_BATCH_SIZE):
        data, offsets = column_bytes(batch["text"])
        n_windows = np.maximum(np.diff(offsets) - min_length + 1, 0)
        if not n_windows.any():
            continue
        byte_ngrams = sliding_int_view(data.tobytes() + bytes(7)) & np.uint64(
            (1 << 8 * min(anchor_length, 8)) - 1
        )
        minimizers = _minimizer_positions(byte_ngrams, min_length - anchor_length + 1)

        n_blocks = -(-n_windows // _STRETCH_WINDOWS)
        block_starts = (
            np.repeat(offsets[:-1], n_blocks)
            + concat_ranges(0, n_blocks) * _STRETCH_WINDOWS
        )
        boundaries = np.unique(
            np.concatenate(
                [run_offsets(minimizers), block_starts, offsets[:-1] + n_windows]
            )
        )
        text_idx = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1
        starts = boundaries[:-1] - offsets[text_idx]
        in_bounds = starts < n_windows[text_idx]
        text_idx = text_idx[in_bounds]
        starts = starts[in_bounds]
        window_counts = np.diff(boundaries)[in_bounds]

        positions = minimizers[offsets[text_idx] + starts].astype(np.int64)
        anchors = np.zeros(len(text_idx), np.uint64)
        for byte_offset in [*range(0, anchor_length - 8, 8), max(anchor_length - 8, 0)]:
            anchors = mix(anchors + byte_ngrams[positions + byte_offset])
        # Periodic text selects the same anchor at successive positions; collapse them into one row.
        runs = run_offsets(text_idx, starts // _STRETCH_WINDOWS, anchors)
        run_starts = runs[:-1]
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_idx[run_starts]),
                "start": starts[run_starts].astype(np.int32),
                "windows": np.add.reduceat(window_counts, run_starts).astype(np.int32),
                "anchor": anchors[run_starts].view(np.int64),
                "occurrences": np.minimum(
                    np.diff(runs) * batch["copies"].to_numpy()[text_idx[run_starts]], 2
                ).astype(np.int32),
            }
        )


def _minimizer_positions(byte_ngrams: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window of ``window_size`` n-grams."""
    sort_keys = byte_ngrams * np.uint64(0x9E3779B97F4A7C15)
    sort_keys &= np.uint64(0xFFFFFFFF00000000)
    sort_keys |= np.arange(len(byte_ngrams), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        covered = covered + step
    return sort_keys.astype(np.uint32)


def _split_into_pieces(batches: Batches, min_length: int) -> Batches:
    """Split each run of windows with the same ``home`` into bounded-length pieces that share no window.

    Segments with a null ``home`` are not merged, so that near-duplicate texts still yield identical pieces.
    """
    for batch in slice_batches(batches, max_bytes=_INDEX_BYTES):
        data, offsets = column_bytes(batch["text"])
        text_idx = segment_ids(batch["route"].value_lengths().to_numpy())
        segments = batch["route"].flatten()
        starts = segments.field("start").to_numpy()
        partition_keys = segments.field("home").to_numpy(zero_copy_only=False)
        ends = starts + segments.field("windows").to_numpy()
        continues_run = (
            (text_idx[1:] == text_idx[:-1])
            & (starts[1:] == ends[:-1])
            & (partition_keys[1:] == partition_keys[:-1])
        )
        first = np.flatnonzero(np.r_[True, ~continues_run])
        last = np.flatnonzero(np.r_[~continues_run, True])

        n_pieces = -(-(ends[last] - starts[first]) // _PIECE_WINDOWS)
        first = np.repeat(first, n_pieces)
        last = np.repeat(last, n_pieces)
        piece_starts = starts[first] + concat_ranges(0, n_pieces) * _PIECE_WINDOWS
        lengths = np.minimum(ends[last] - piece_starts, _PIECE_WINDOWS) + min_length - 1
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_idx[first]),
                "origin": piece_starts,
                "home": segments.field("home").take(first),
                "text": binary_column(
                    data[
                        concat_ranges(offsets[text_idx[first]] + piece_starts, lengths)
                    ],
                    lengths_to_offsets(lengths),
                ),
                "copies": batch["copies"].take(text_idx[first]),
            }
        )


def _find_long_matches(batches: Batches, min_length: int) -> Batches:
    """Yield the spans of each piece covered by matches of at least ``min_length`` bytes."""
    for pieces in _rebatch_for_index(batches):
        duplicate_texts = pieces["text"].filter(pieces["copies"].to_numpy() > 1)
        data, offsets = column_bytes(
            pa.concat_arrays([pieces["text"], duplicate_texts])
        )
        is_long = (
            RunLengthIndex(data, offsets).matching_statistics(len(pieces)) >= min_length
        )
        piece_idx = segment_ids(np.diff(offsets[: len(pieces) + 1]))
        runs = run_offsets(is_long, piece_idx)
        is_match_run = is_long[runs[:-1]]
        starts = runs[:-1][is_match_run]
        ends = runs[1:][is_match_run] + min_length - 1
        piece_starts = offsets[piece_idx[starts]]
        yield pa.record_batch(
            {
                "key": pieces["key"].take(piece_idx[starts]),
                "start": starts - piece_starts,
                "end": ends - piece_starts,
            }
        )


def _rebatch_for_index(batches: Batches) -> Batches:
    """Combine pieces into batches sized for one index, without splitting a ``home`` group."""
    buffer, buffered_bytes = [], 0
    for _, group_batches in groups(batches, "home"):
        for batch in group_batches:
            buffer.append(batch)
            buffered_bytes += batch["text"].nbytes
        if buffered_bytes >= _INDEX_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _remove_spans(batches: Batches) -> Batches:
    """Merge each text's sorted spans where they overlap or are adjacent, and keep the bytes outside them."""
    for batch in slice_batches(batches, max_bytes=_INDEX_BYTES):
        data, offsets = column_bytes(batch["text"])
        text_idx = segment_ids(batch["spans"].value_lengths().fill_null(0).to_numpy())
        spans = batch["spans"].flatten()
        starts = spans.field("start").to_numpy() + offsets[text_idx]
        running_max_end = np.maximum.accumulate(
            spans.field("end").to_numpy() + offsets[text_idx]
        )
        group_ids = np.cumsum(starts > np.roll(running_max_end, 1))
        runs = run_offsets(text_idx, group_ids)
        text_idx = text_idx[runs[:-1]]
        starts = starts[runs[:-1]]
        ends = running_max_end[runs[1:] - 1]

        boundaries = np.r_[0, np.column_stack([starts, ends]).ravel(), len(data)]
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
        merged = pa.StructArray.from_arrays(
            [starts - offsets[text_idx], ends - offsets[text_idx]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), merged
                ),
                "kept": binary_column(
                    data[keep_mask],
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )
