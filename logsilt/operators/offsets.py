"""Committed offsets and offset bitmaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    sequence,
    shiftright,
    when,
)

from logsilt.model import GROUP_SHARD_KEYS, SHARD_KEYS, SHARD_SCHEMA
from logsilt.operators.side_tables import SideTable
from logsilt.session import checkpoint_to_table, union_all

# Run-length encoded offset bitmaps: ``n_words`` consecutive 64-bit words, each with the same ``bits``.
RUNS_SCHEMA = f"{SHARD_SCHEMA}, word bigint, n_words bigint, bits bigint"

_BLOCK_KEYS = (*SHARD_KEYS, "block")
_BLOCK_BITS = 14


def get_committed_offsets(commits: DataFrame, group: str | None = None) -> DataFrame:
    """Return ``committed_count`` per group and shard, using the highest commit so that it never decreases.

    If ``group`` is given, return only its shards and drop the group column.
    """
    if group is not None:
        return get_committed_offsets(
            commits.where(col("consumer_group") == group)
        ).drop("consumer_group")
    return commits.groupBy(*GROUP_SHARD_KEYS).agg(
        F.max("next_offset").alias("committed_count")
    )


def drop_group_offsets(
    offsets: DataFrame, group: str, topic: str, partition_no: int | None = None
) -> DataFrame:
    """Drop a group's offsets for a topic, or one of its shards, so that the group reprocesses it."""
    matches_group_topic = (col("consumer_group") == group) & (col("topic") == topic)
    return offsets.where(
        ~(
            matches_group_topic
            if partition_no is None
            else matches_group_topic & (col("partition_no") == partition_no)
        )
    )


def with_is_committed(log: DataFrame, committed_offsets: SideTable) -> DataFrame:
    """Add ``is_committed``, which is true if the shard has a committed offset and the message is below it."""
    joined_df = committed_offsets.join_to(log, SHARD_KEYS, salt_by="msg_offset")
    is_committed = coalesce(col("msg_offset") < col("committed_count"), lit(False))
    return joined_df.select(*log.columns, is_committed.alias("is_committed"))


def filter_uncommitted(log: DataFrame, committed_offsets: SideTable) -> DataFrame:
    """Keep rows at or above their shard's committed offset, and all rows of shards with no commit."""
    return (
        log
        if committed_offsets.is_empty
        else with_is_committed(log, committed_offsets)
        .where("NOT is_committed")
        .drop("is_committed")
    )


def filter_committed(log: DataFrame, committed_offsets: SideTable) -> DataFrame:
    """Keep rows below their shard's committed offset. Shards with no commit are excluded."""
    return (
        with_is_committed(log, committed_offsets)
        .where("is_committed")
        .drop("is_committed")
    )


def offset_word_index() -> Column:
    """Return the index of the 64-bit bitmap word that contains the message's offset."""
    return shiftright("msg_offset", 6)


def offset_sets(
    df: DataFrame, keys: Sequence[str] = SHARD_KEYS, **more: Column
) -> DataFrame:
    """Aggregate offsets into bitmaps, where ``bits`` marks the offsets present in each 64-offset ``word``.

    This allows distinct offsets to be counted and stored while shuffling only one row per 64 offsets.
    """
    return df.groupBy(*keys, offset_word_index().alias("word")).agg(
        bit_or(expr("shiftleft(1L, int(msg_offset % 64))")).alias("bits"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count("*").alias("n_rows"),
        *(aggregate.alias(name) for name, aggregate in more.items()),
    )


def n_offsets() -> Column:
    """Count the distinct offsets in a group of ``offset_sets`` rows."""
    return F.sum(bit_count("bits"))


def encode_offset_runs(bitmaps: DataFrame) -> DataFrame:
    """Convert ``offset_sets`` rows to the run-length storage format, with one run per word."""
    return bitmaps.select(
        *SHARD_KEYS, "word", lit(1).cast("bigint").alias("n_words"), "bits"
    )


def merge_offset_runs(seen_runs: DataFrame) -> DataFrame:
    """Compact offset runs into fewer rows. A shard without gaps needs about one row per million offsets."""
    is_full = col("bits") == -1
    latest_entry_no = F.max("entry_no").alias("entry_no")
    merged_words = (
        seen_runs.where(~is_full)
        .groupBy(*SHARD_KEYS, "word")
        .agg(bit_or("bits").alias("bits"), latest_entry_no)
    )
    words = _with_block(
        merged_words.withColumn("n_words", lit(1)).unionByName(
            _with_run_length(seen_runs.where(is_full))
        )
    )
    word_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("word")
    prev_full_run_end = lag(when(is_full, col("word") + col("n_words"))).over(
        word_window
    )
    flagged_words = words.withColumn(
        "begins", ~(is_full & prev_full_run_end.eqNullSafe(col("word")))
    )
    run_id = count_if("begins").over(
        word_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    runs = flagged_words.withColumn("run", run_id).groupBy(*_BLOCK_KEYS, "run", "bits")
    return runs.agg(
        F.min("word").alias("word"), F.sum("n_words").alias("n_words"), latest_entry_no
    )


def filter_unseen_offsets(log: DataFrame, seen_runs: DataFrame) -> DataFrame:
    """Keep rows whose offsets are not in ``seen_runs``, regardless of arrival order."""
    keyed_df = log.withColumn("word", offset_word_index())
    word_ranges = SideTable(
        _with_block(keyed_df)
        .groupBy(*_BLOCK_KEYS)
        .agg(F.min("word").alias("low"), F.max("word").alias("high"))
    )
    first_word = greatest("word", "low")
    last_word = least(col("word") + col("n_words") - 1, "high")
    overlapping_runs = word_ranges.join_to(
        _with_block(_with_run_length(seen_runs)), _BLOCK_KEYS, "inner"
    ).where(first_word <= last_word)
    exploded_words = overlapping_runs.select(
        *SHARD_KEYS, "bits", explode(sequence(first_word, last_word)).alias("word")
    )
    seen_words = SideTable(
        exploded_words.groupBy(*SHARD_KEYS, "word").agg(bit_or("bits").alias("bits"))
    )
    joined_df = seen_words.join_to(keyed_df, [*SHARD_KEYS, "word"])
    return joined_df.where(
        "bits IS NULL OR getbit(bits, int(msg_offset % 64)) = 0"
    ).select(*log.columns)


def compute_start_positions(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the start offset per group and shard under the ``earliest`` and ``latest`` reset policies.

    A group resumes from its committed offset if that is still in the log's range. The reset policy applies
    if the group is ``new``, or its offset is ``expired`` (removed by retention) or ``ahead`` of the log.
    """
    words = checkpoint_to_table(offset_sets(log))
    offset_ranges = words.groupBy(*SHARD_KEYS).agg(
        F.min("first_offset").alias("low"),
        (F.max("last_offset") + 1).alias("end"),
        n_offsets().alias("n_messages"),
    )
    # The output covers every group and shard, so this cross join is no larger than the result.
    group_shards = offset_ranges.crossJoin(commits.select("consumer_group").distinct())
    shards = group_shards.join(
        _with_uncommitted_count(get_committed_offsets(commits), words),
        list(GROUP_SHARD_KEYS),
        "left",
    )
    committed = col("committed_count")
    log_start = col("low")
    log_end = col("end")
    can_resume = committed.between(log_start, log_end)
    is_earliest = col("policy") == "earliest"
    state = (
        when(can_resume, "resume")
        .when(committed < log_start, "expired")
        .when(committed > log_end, "ahead")
        .otherwise("new")
    )
    return shards.withColumn("policy", explode(lit(["earliest", "latest"]))).select(
        *GROUP_SHARD_KEYS,
        "policy",
        state.alias("state"),
        when(can_resume, committed)
        .when(is_earliest, log_start)
        .otherwise(log_end)
        .alias("start_offset"),
        when(can_resume, col("n_uncommitted"))
        .when(is_earliest, col("n_messages"))
        .otherwise(0)
        .alias("n_pending"),
        when(committed < log_start, log_start - committed)
        .otherwise(0)
        .alias("lost_offsets"),
    )


def _with_uncommitted_count(
    committed_offsets: DataFrame, words: DataFrame
) -> DataFrame:
    """Count the offsets in ``words`` at or above each committed offset, using running totals within and across blocks."""
    commit_positions = committed_offsets.withColumn(
        "word", shiftright("committed_count", 6)
    )
    combined_df = _with_block(
        union_all([words.select(*SHARD_KEYS, "word", "bits"), commit_positions])
    )
    word_desc_window = Window.partitionBy(*_BLOCK_KEYS).orderBy(desc("word"))
    current_word_bits = F.max("bits").over(word_desc_window.rangeBetween(0, 0))
    committed_bits = current_word_bits.bitwiseAND(
        expr("~shiftleft(-1L, int(committed_count & 63))")
    )
    uncommitted_in_block = coalesce(
        n_offsets().over(word_desc_window), lit(0)
    ) - coalesce(bit_count(committed_bits), lit(0))
    later_blocks_window = (
        Window.partitionBy(*SHARD_KEYS)
        .orderBy(desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = (
        combined_df.groupBy(*_BLOCK_KEYS)
        .agg(n_offsets().alias("n"))
        .withColumn("beyond", F.sum("n").over(later_blocks_window))
    )
    joined_df = (
        combined_df.withColumn("in_block", uncommitted_in_block)
        .where("bits IS NULL")
        .join(block_totals, list(_BLOCK_KEYS))
    )
    return joined_df.selectExpr(
        *GROUP_SHARD_KEYS,
        "committed_count",
        "in_block + coalesce(beyond, 0) AS n_uncommitted",
    )


def _with_block(words: DataFrame) -> DataFrame:
    """Add ``block``, which limits how much data a task sorts. Runs never cross block boundaries."""
    return words.withColumn("block", shiftright("word", _BLOCK_BITS))


def _with_run_length(runs: DataFrame) -> DataFrame:
    """Default ``n_words`` to 1 for legacy ledgers, which predate run merging and store single words."""
    return runs.fillna(1, ["n_words"])
