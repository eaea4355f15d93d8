"""Distinguish sustained message failures from sporadic ones.

Each shard has an error score. A failed message adds 1, and a successful one multiplies it by a decay factor.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
)

from logsilt.model import MESSAGE_KEYS, SHARD_KEYS
from logsilt.operators.messages import select_per_message
from logsilt.operators.scans import BLOCK_KEYS, Fold, get_block_bits, fold_blocks
from logsilt.session import checkpoint_to_table

DECAY = 0.999
FATAL_SCORE = 1000
TALLY_COLUMNS = ("n_parsed", "n_failed", "score")
TALLY_SCHEMA = "n_parsed bigint, n_failed bigint, score double"


def error_scores(
    parsed: DataFrame, decay: float = DECAY, start: DataFrame | None = None
) -> DataFrame:
    """Compute each shard's running ``n_parsed``, ``n_failed`` and ``score`` after every message.

    A message counts as failed if it has an ``error``. ``start`` holds the totals from earlier messages.
    """
    if not 0 < decay < 1:
        raise ValueError("the decay must lie between 0 and 1")
    # The closed form of the score within a block contains decay^-n, so cap the block size to avoid overflow.
    block_bits = min(
        get_block_bits(parsed), max(0, int(math.log2(-200 / math.log10(decay))))
    )
    outcomes = checkpoint_to_table(
        select_per_message(parsed, failed=isnotnull("error"))
    )
    block_tallies = _tallies_within_blocks(
        outcomes.withColumn("block", shiftright("msg_offset", block_bits)), decay
    )

    tally = array(*(col(name).cast("double") for name in TALLY_COLUMNS))
    summaries = block_tallies.groupBy(*BLOCK_KEYS).agg(
        *(max_by(name, "msg_offset").alias(name) for name in TALLY_COLUMNS)
    )
    if start is not None:
        summaries = summaries.unionByName(
            start.select(*SHARD_KEYS, lit(-1).alias("block"), *TALLY_COLUMNS)
        )

    def merge_tallies(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        return earlier * (1, 1, decay ** later[0]) + later

    states = fold_blocks(
        summaries.withColumn("summary", tally),
        Fold(np.zeros(3), merge_tallies, merge_tallies),
    )
    prior_tally = col("before")
    return block_tallies.join(states, list(BLOCK_KEYS)).select(
        *MESSAGE_KEYS,
        (prior_tally[0].cast("bigint") + col("n_parsed")).alias("n_parsed"),
        (prior_tally[1].cast("bigint") + col("n_failed")).alias("n_failed"),
        (prior_tally[2] * F.pow(lit(decay), "n_parsed") + col("score")).alias("score"),
    )


def error_budget(scores: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return, per shard and ``score_limit``, the peak score, the number of messages with a score above the
    limit, and the running totals at the first such message (``first_over``) and the shard's ``last`` message.
    """
    is_over_limit = col("score") > col("score_limit")
    offset = col("msg_offset")
    fields = ("msg_offset", *TALLY_COLUMNS)
    return (
        scores.withColumn(
            "score_limit", explode(lit(list(limits)).cast("array<bigint>"))
        )
        .groupBy(*SHARD_KEYS, "score_limit")
        .agg(
            F.max("score").alias("peak_score"),
            count_if(is_over_limit).alias("n_over"),
            struct(
                *(
                    min_by(name, when(is_over_limit, offset)).alias(name)
                    for name in fields
                )
            ).alias("first_over"),
            struct(*(max_by(name, offset).alias(name) for name in fields)).alias(
                "last"
            ),
        )
    )


def _tallies_within_blocks(outcomes: DataFrame, decay: float) -> DataFrame:
    running_window = (
        Window.partitionBy(*BLOCK_KEYS)
        .orderBy("msg_offset")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    failed = col("failed")
    cumulative_decay = F.pow(lit(decay), "n_parsed")
    tallies = outcomes.withColumns(
        {
            "n_parsed": count_if(~failed).over(running_window),
            "n_failed": count_if(failed).over(running_window),
        }
    ).withColumn(
        "score",
        cumulative_decay
        * F.sum(when(failed, 1 / cumulative_decay).otherwise(0.0)).over(running_window),
    )

    def at_last_success(name: str):
        return coalesce(
            last(when(~failed, col(name)), ignorenulls=True).over(running_window),
            lit(0),
        )

    # Add failures since the last success as an integer to avoid rounding error: 50 in a row score exactly 50.
    return tallies.withColumn(
        "score",
        at_last_success("score") + (col("n_failed") - at_last_success("n_failed")),
    )
