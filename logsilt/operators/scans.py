"""Order-dependent operations on arbitrarily large shards.

A window partitioned only by shard would process a skewed shard in a single task. These operators split
shards into offset blocks, process the blocks in parallel, and propagate only summaries between blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    max_by,
    shiftright,
    size,
    struct,
    when,
)

from logsilt.model import SHARD_KEYS, SHARD_SCHEMA
from logsilt.session import checkpoint_to_table

BLOCK_KEYS = (*SHARD_KEYS, "block")
BLOCK_BITS_SETTING = "spark.logsilt.blockBits"
FOLD_VALUES_SETTING = "spark.logsilt.foldValues"

_DEFAULT_BLOCK_BITS = 18
_DEFAULT_MAX_FOLD_VALUES = 2**24
_FAN_IN_BITS = 3


def get_block_bits(df: DataFrame) -> int:
    """Return the base-2 logarithm of the number of offsets per block."""
    return int(df.sparkSession.conf.get(BLOCK_BITS_SETTING, str(_DEFAULT_BLOCK_BITS)))


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    values: Mapping[str, Column],
    inclusive: bool = False,
) -> DataFrame:
    """Forward-fill the last non-null ``values`` from preceding rows, grouped by ``keys`` and ordered by ``position``.

    If ``inclusive`` is true, the current position is included; otherwise positions must be distinct.
    Negate the position to fill backward.
    """
    block_keys = [*keys, "_block"]
    with_blocks = checkpoint_to_table(df).withColumn(
        "_block", shiftright(position, get_block_bits(df))
    )
    block_last_values = with_blocks.groupBy(*block_keys).agg(
        *(
            max_by(value, when(value.isNotNull(), position)).alias(name)
            for name, value in values.items()
        )
    )
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_values = struct(
        *(
            last(name, ignorenulls=True).over(preceding_blocks_window).alias(name)
            for name in values
        )
    )

    block_window = Window.partitionBy(*block_keys).orderBy(position)
    fill_window = (
        block_window
        if inclusive
        else block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    filled_columns = {
        name: coalesce(
            last(value, ignorenulls=True).over(fill_window), col("_carried")[name]
        )
        for name, value in values.items()
    }
    joined = with_blocks.join(
        block_last_values.select(*block_keys, carried_values.alias("_carried")),
        block_keys,
    )
    return joined.withColumns(filled_columns).drop("_block", "_carried")


@dataclass(frozen=True)
class Fold:
    """An ordered, stateful aggregation over a shard. States and block summaries are flat numeric arrays.

    ``advance(state, summary)`` returns the state after a block. ``combine(summary, summary)`` merges
    the summaries of two adjacent blocks.
    """

    start: np.ndarray
    advance: Callable[[np.ndarray, np.ndarray], np.ndarray]
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray]


def fold_blocks(summaries: DataFrame, fold: Fold) -> DataFrame:
    """Run a prefix scan over ``summary``, returning the state ``before`` each block and its shard's ``final`` state.

    If a shard's summaries are too large for one task, adjacent blocks are recursively merged into
    parent blocks, and the parent states are then propagated back to their children.
    """
    summaries = checkpoint_to_table(summaries.select(*BLOCK_KEYS, "summary"))
    array_type = summaries.schema["summary"].dataType.simpleString()
    states_schema = (
        f"{SHARD_SCHEMA}, block bigint, before {array_type}, final {array_type}"
    )

    def sort_blocks(blocks: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
        ordered = blocks.sort_by("block")
        return ordered.select(list(BLOCK_KEYS)), [
            summary.values.to_numpy() for summary in ordered["summary"]
        ]

    def compute_states(
        blocks: pa.Table, initial_state: np.ndarray, final_state: np.ndarray | None
    ) -> pa.Table:
        keys, block_summaries = sort_blocks(blocks)
        *start_states, end_state = accumulate(
            block_summaries, fold.advance, initial=initial_state
        )
        final_states = [end_state if final_state is None else final_state] * len(
            start_states
        )
        return keys.append_column("before", pa.array(start_states)).append_column(
            "final", pa.array(final_states)
        )

    def scan_shard(blocks: pa.Table) -> pa.Table:
        return compute_states(blocks, fold.start, None)

    def merge_summaries(blocks: pa.Table) -> pa.Table:
        summary = reduce(fold.combine, sort_blocks(blocks)[1])
        return (
            blocks.select([*SHARD_KEYS, "parent"])
            .slice(0, 1)
            .append_column("summary", pa.array([summary]))
        )

    def propagate_parent_state(blocks: pa.Table, parent: pa.Table) -> pa.Table:
        return compute_states(
            blocks, *(parent[name][0].values.to_numpy() for name in ("before", "final"))
        )

    if not _exceeds_task_limit(summaries):
        return summaries.groupBy(*SHARD_KEYS).applyInArrow(scan_shard, states_schema)
    blocks_by_parent = summaries.withColumn(
        "parent", shiftright("block", _FAN_IN_BITS)
    ).groupBy(*SHARD_KEYS, "parent")
    parent_summaries = blocks_by_parent.applyInArrow(
        merge_summaries, f"{SHARD_SCHEMA}, parent bigint, summary {array_type}"
    )
    parent_states = fold_blocks(
        parent_summaries.withColumnRenamed("parent", "block"), fold
    )
    return blocks_by_parent.cogroup(parent_states.groupBy(*BLOCK_KEYS)).applyInArrow(
        propagate_parent_state, states_schema
    )


def _exceeds_task_limit(summaries: DataFrame) -> bool:
    max_values = int(
        summaries.sparkSession.conf.get(
            FOLD_VALUES_SETTING, str(_DEFAULT_MAX_FOLD_VALUES)
        )
    )
    shard_sizes = summaries.groupBy(*SHARD_KEYS).agg(
        F.sum(size("summary")).alias("n_values"), count("*").alias("n_blocks")
    )
    return not shard_sizes.where(
        (col("n_values") > max_values) & (col("n_blocks") > 2**_FAN_IN_BITS)
    ).isEmpty()
