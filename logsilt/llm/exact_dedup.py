"""Two-pass exact deduplication with a Bloom filter, using only built-in DataFrame functions.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. The
first pass builds a Bloom filter of the digests that may occur more than once. The second pass shuffles and
compares only the rows that match the filter; all others are guaranteed unique and skip the shuffle.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    min_by,
    pmod,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)

from logsilt.functions.basics import lower_hex, evaluate_once
from logsilt.llm.tables import id_sort_key, row_number, stored, text_or_empty

# Maximum size of the broadcast filter in 64-bit words. Keeps false positives rare for up to about 20 million
# duplicated texts. A more saturated filter shuffles more rows but does not change the result.
FILTER_WORDS = 1 << 22
_IRREGULAR_WHITESPACE = 4  # Number of Bloom filter bit positions per digest.

# Matches runs of whitespace, except single spaces, which are already normalized.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def exact_duplicate_groups(
    docs: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Each duplicate group keeps the row with the smallest id, and only one row if several share that id.
    Null and empty texts are treated as equal. ``keep_id`` is null only if every id in the group is null.
    """
    digests = stored(
        docs.select(
            "doc_id", _text_digest().alias("digest"), row_number().alias("row_no")
        )
    )
    unique, candidates = _split_duplicate_candidates(
        digests,
        _build_duplicate_bloom_filter(digests, digests.count(), filter_words),
        filter_words,
    )
    canonical_row = min_by(
        struct("doc_id", "row_no"), id_sort_key(col("doc_id"), col("row_no"))
    )
    groups = stored(
        candidates.groupBy("digest").agg(
            canonical_row.alias("first"), count("*").alias("group_size")
        )
    )
    singletons = unique.withColumns(
        {"first": struct("doc_id", "row_no"), "group_size": lit(1).cast("bigint")}
    )
    return singletons.unionByName(candidates.join(groups, "digest")).select(
        "doc_id",
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("row_no") == col("first.row_no")).alias("kept"),
        lower_hex("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Return the full rows that ``exact_duplicate_groups`` keeps.

    Each task shuffles at most one row per duplicated text.
    """
    rows = docs.select(
        struct("*").alias("row"), evaluate_once(_text_digest()).alias("digest")
    )
    unique, candidates = _split_duplicate_candidates(
        rows,
        _build_duplicate_bloom_filter(rows, docs.count(), filter_words),
        filter_words,
    )
    canonical_row = min_by(
        "row", id_sort_key(col("row.doc_id"), xxhash64(col("row").cast("string")))
    )
    return unique.unionByName(
        candidates.groupBy("digest").agg(canonical_row.alias("row"))
    ).select("row.*")


def _text_digest() -> Column:
    return unhex(sha2(regexp_replace(text_or_empty(), _UNEVEN_SPACE, " "), 256))


def _bloom_word_index(n_words: int) -> Column:
    return pmod(xxhash64("digest"), lit(n_words))


def _bloom_bit_mask() -> Column:
    """Return the mask of bits that a digest sets in its Bloom filter word."""
    digest_hash = F.hash("digest")
    one = lit(1).cast("bigint")
    positions = (
        shiftright(digest_hash, 6 * n).bitwiseAND(63)
        for n in range(_IRREGULAR_WHITESPACE)
    )
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in positions),
    )


def _build_duplicate_bloom_filter(
    digests: DataFrame, n_rows: int, filter_words: int
) -> DataFrame:
    """Return the non-zero words (``word``, ``bits``) of a blocked Bloom filter containing every duplicated digest.

    All digests are inserted into a distributed filter with at least one word per row.
    Bits that may have been set more than once are kept and folded into ``filter_words`` words.
    """
    n_words = filter_words * (n_rows // filter_words + 1)
    masks = digests.select(
        _bloom_word_index(n_words).alias("word"), _bloom_bit_mask().alias("mask")
    )
    word_stats = masks.groupBy("word").agg(
        bit_or("mask").alias("ever"),
        bit_xor("mask").alias("odd"),
        F.sum(bit_count("mask")).alias("times"),
    )
    # Parity distinguishes bits set twice from bits set once. If the total shows that some bit was set
    # three or more times, any set bit in the word may belong to a duplicate.
    even_bits = col("ever").bitwiseXOR(col("odd"))
    at_most_twice = col("times") == bit_count("odd") + 2 * bit_count(even_bits)
    repeated_bits = word_stats.select(
        "word", when(at_most_twice, even_bits).otherwise(col("ever")).alias("bits")
    )
    by_filter_word = repeated_bits.where(col("bits") != 0).groupBy(
        (col("word") % filter_words).alias("word")
    )
    return stored(by_filter_word.agg(bit_or("bits").alias("bits")))


def _split_duplicate_candidates(
    df: DataFrame, bloom_filter: DataFrame, filter_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` by digest into guaranteed unique rows and duplicate candidates."""
    joined = df.withColumn("word", _bloom_word_index(filter_words)).join(
        broadcast(bloom_filter), "word", "left"
    )
    is_candidate = (
        coalesce("bits", lit(0)).bitwiseAND(_bloom_bit_mask()) == _bloom_bit_mask()
    )
    return joined.where(~is_candidate).select(df.columns), joined.where(
        is_candidate
    ).select(df.columns)
