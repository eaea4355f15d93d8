"""Near-duplicate clustering of 64-bit SimHash fingerprints using meet-in-the-middle Hamming ball hashing.

Two fingerprints within the Hamming radius share a variant halfway between them. Each distinct fingerprint
therefore emits its variants within half the radius, and only fingerprints that share a variant are
compared. Duplicates have the same fingerprint and emit once, so each variant's group is bounded by the
size of one Hamming ball.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct

from logsilt.llm.arrays import (
    binary_column,
    column_bytes,
    mix,
    run_offsets,
    radix_argsort,
)
from logsilt.llm.batches import Batches, slice_batches
from logsilt.llm.components import component_roots
from logsilt.llm.tables import Workspace, document_key, id_sort_key, stored
from logsilt.operators.side_tables import SideTable

_HASH_SEED = 42
_VARIANTS_AT_ONCE = 1 << 20

# A variant and the index of the bit-flip mask that recovers its fingerprint.
_VARIANT = np.dtype([("value", "<u8"), ("flip", "<u2")])


def near_duplicate_clusters(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest id in the connected component formed by linking fingerprints that differ
    in at most ``max_distance`` bits (0 to 6); it is null only if every id in the component is null. A text
    with fewer than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    members = _cluster_members(docs, shingle_words, max_distance)
    return members.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster, and only one copy if that row is duplicated."""
    members = _cluster_members(docs, shingle_words, max_distance).where(col("size") > 1)
    key_counts = members.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    duplicate_keys = SideTable(
        key_counts.where(~col("stays") | (col("count") > 1)).drop("count")
    )
    keyed_rows = docs.select(struct("*").alias("row"), document_key().alias("key"))
    deduplicated = duplicate_keys.join_to(keyed_rows, ["key"], "left_anti")
    repeated_canonical_keys = duplicate_keys.where("stays")
    if not repeated_canonical_keys.is_empty:
        deduplicated = deduplicated.unionByName(
            repeated_canonical_keys.join_to(
                keyed_rows, ["key"], "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def hamming_ball_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``high``, ``low``) that connect all distinct ``fingerprint`` values within ``max_distance``.

    An odd distance has no midpoint, so one side must flip one extra bit. More than half of the differing
    bits are set in one of the two fingerprints. The longer step therefore only needs to clear bits,
    which saves three quarters of the variants at distance 3 without losing an edge.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be between 0 and 6")
    inner_masks = [
        mask for bits in range(max_distance // 2 + 1) for mask in _bit_flip_masks(bits)
    ]
    outer_masks = _bit_flip_masks(max_distance // 2 + 1) if max_distance % 2 else []
    flip_masks = np.array(inner_masks + outer_masks, np.uint64)
    n_inner = len(inner_masks)
    expected_variants = n_inner + (len(outer_masks) >> max_distance // 2 + 1)
    n_buckets = fingerprints.count() * expected_variants // _VARIANTS_AT_ONCE + 1

    def emit_variants(batches: Batches) -> Batches:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for chunk in np.array_split(
                values, len(values) * len(flip_masks) // _VARIANTS_AT_ONCE + 1
            ):
                should_emit = chunk[:, None] & flip_masks == flip_masks
                should_emit[:, :n_inner] = True
                source_idx, flip_idx = np.nonzero(should_emit)
                variants = np.empty(len(flip_idx), _VARIANT)
                variants["value"], variants["flip"] = (
                    chunk[source_idx] ^ flip_masks[flip_idx],
                    flip_idx,
                )
                buckets = (mix(variants["value"]) % n_buckets).view(np.int64)
                order = radix_argsort(buckets)
                offsets = run_offsets(buckets[order])
                packed = binary_column(variants.take(order), offsets)
                yield pa.record_batch(
                    {
                        "bucket": buckets[order[offsets[:-1]]].astype(np.int32),
                        "variants": packed,
                    }
                )

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        variants = column_bytes(bucket["variants"])[0].view(_VARIANT)
        variants = variants.take(radix_argsort(variants["value"], variants["flip"]))
        members = variants["value"] ^ flip_masks[variants["flip"]]
        offsets = run_offsets(variants["value"])
        # A member within half the radius of a variant is in range of all other members, so a star graph suffices.
        nearest = np.repeat(members[offsets[:-1]], np.diff(offsets))
        is_edge = (members != nearest) & (
            np.bitwise_count(members ^ nearest) <= max_distance
        )
        src = members[is_edge].view(np.int64)
        dst = nearest[is_edge].view(np.int64)
        return pa.table({"high": np.maximum(src, dst), "low": np.minimum(src, dst)})

    # Fingerprints are small but expensive to process, so scale the partition count with the number of variants.
    n_partitions = n_buckets // 8 + 1
    variants = (
        fingerprints.select("fingerprint")
        .repartition(n_partitions)
        .mapInArrow(emit_variants, "bucket int, variants binary")
    )
    # Each partition gets only a few buckets, so hash partitioning would cause skew.
    return (
        variants.repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_bucket_edges, "high bigint, low bigint")
    )


def _bit_flip_masks(bits: int) -> list[int]:
    return [
        sum(1 << position for position in positions)
        for positions in combinations(range(64), bits)
    ]


def _cluster_members(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's ``key`` and ``fingerprint``, with its cluster's canonical key (``first``) and ``size``."""

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            fingerprints = [
                fingerprint(text or b"", shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
            )

    texts = docs.select(document_key().alias("key"), col("text").cast("binary"))
    doc_fingerprints = stored(
        texts.mapInArrow(
            compute_fingerprints, texts.select("key").schema.add("fingerprint", "long")
        )
    )
    canonical_key = min_by(
        "first", id_sort_key(col("first.doc_id"), col("first.text_hash"))
    ).alias("first")
    with Workspace(docs.sparkSession) as workspace:
        by_fingerprint = doc_fingerprints.withColumnRenamed("key", "first").groupBy(
            "fingerprint"
        )
        distinct_fingerprints = workspace.store(
            by_fingerprint.agg(canonical_key, count("*").alias("size"))
        )
        roots = component_roots(
            hamming_ball_edges(distinct_fingerprints, max_distance), workspace
        ).withColumnRenamed("node", "fingerprint")
        with_roots = distinct_fingerprints.join(
            roots, "fingerprint", "left"
        ).withColumn("root", coalesce("root", "fingerprint"))
        with_roots = workspace.store(with_roots)
        cluster_stats = workspace.store(
            with_roots.groupBy("root").agg(canonical_key, F.sum("size").alias("size"))
        )
        clusters = stored(
            with_roots.select("fingerprint", "root")
            .join(cluster_stats, "root")
            .drop("root")
        )
    return doc_fingerprints.join(clusters, "fingerprint")
