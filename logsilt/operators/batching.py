"""Split shards into batches with deterministic boundaries that depend only on the log.

A batch closes after the message that brings it to a size or time-span limit, and the next batch starts
empty. Each boundary therefore depends on the previous one and cannot be found with a running sum. To run
in parallel, each block of offsets precomputes its end state for every position at which a batch carried
over from earlier blocks could close. A prefix scan over these summaries gives each block its start state.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, shiftright, unix_millis, when
from pyspark.sql.types import StructType

from logsilt.functions.basics import payload_size
from logsilt.model import MESSAGE_KEYS, SHARD_SCHEMA
from logsilt.operators.scans import BLOCK_KEYS, Fold, get_block_bits, fold_blocks
from logsilt.session import checkpoint_to_table

# A run of consecutive messages is encoded as five integers: total bytes, min and max timestamp, first
# offset, and the offset that closed the previous batch. An offset of -1 means there is none.
_BYTES, _LOW, _HIGH, _FIRST, _AFTER = range(5)
_UNREACHABLE_BOUND = 2**60
_EMPTY_RUN = np.array([0, _UNREACHABLE_BOUND, -_UNREACHABLE_BOUND, -1, -1])


@dataclass(frozen=True)
class BatchLimits:
    """Thresholds that close a batch: ``max_bytes`` of payload or a broker timestamp span of ``max_span_ms``."""

    max_bytes: int | None = None
    max_span_ms: int | None = None

    def __post_init__(self):
        configured_limits = [
            limit for limit in (self.max_bytes, self.max_span_ms) if limit is not None
        ]
        if not configured_limits or min(configured_limits) < 1:
            raise ValueError(
                "batch limits need a positive max_bytes, max_span_ms or both"
            )


def has_broker_time() -> Column:
    """Return whether a message has a valid broker timestamp, which the span limit requires."""
    return coalesce(unix_millis("broker_ts") > 0, lit(False))


def batch_items(log: DataFrame) -> DataFrame:
    """Select the columns that ``assign_batches`` needs. Redelivered messages produce identical rows."""
    broker_ms = when(has_broker_time(), unix_millis("broker_ts"))
    return log.select(
        *MESSAGE_KEYS,
        payload_size().alias("n_bytes"),
        broker_ms.alias("min_ms"),
        broker_ms.alias("max_ms"),
    )


def assign_batches(items: DataFrame, limits: BatchLimits) -> DataFrame:
    """Assign each item to a batch, adding the batch's ``first_offset``, ``previous_close`` and ``closed`` flag.

    Items must have distinct offsets, ``n_bytes``, and the nullable timestamps ``min_ms`` and ``max_ms``.
    """
    with_block = checkpoint_to_table(items).withColumn(
        "block", shiftright("msg_offset", get_block_bits(items))
    )
    label_schema = StructType.fromDDL(
        "first_offset bigint, previous_close bigint, closed boolean"
    )

    def summarize_block(rows: pa.Table) -> pa.Table:
        return (
            rows.select(list(BLOCK_KEYS))
            .slice(0, 1)
            .append_column("summary", pa.array([_Block(rows, limits).summary()]))
        )

    def label_block(rows: pa.Table, states: pa.Table) -> pa.Table:
        return _Block(rows, limits).labelled(
            *(states[name][0].values.to_numpy() for name in ("before", "final"))
        )

    by_block = with_block.select(
        *MESSAGE_KEYS, "block", "n_bytes", "min_ms", "max_ms"
    ).groupBy(*BLOCK_KEYS)
    summaries = by_block.applyInArrow(
        summarize_block, f"{SHARD_SCHEMA}, block bigint, summary array<bigint>"
    )
    states = fold_blocks(
        summaries,
        Fold(
            _EMPTY_RUN,
            partial(_advance_open_runs, limits),
            partial(_merge_summaries, limits),
        ),
    )
    cogrouped = with_block.groupBy(*BLOCK_KEYS).cogroup(states.groupBy(*BLOCK_KEYS))
    return cogrouped.applyInArrow(
        label_block, StructType(with_block.schema.fields + label_schema.fields)
    ).drop("block")


class _Block:
    """The items of one block and, for each item, the index at which a batch starting there would close."""

    def __init__(self, rows: pa.Table, limits: BatchLimits):
        self.rows = rows.sort_by("msg_offset")
        self.limits = limits
        self.offsets = self.rows["msg_offset"].to_numpy()
        self.low = self.rows["min_ms"].fill_null(_UNREACHABLE_BOUND).to_numpy()
        self.high = self.rows["max_ms"].fill_null(-_UNREACHABLE_BOUND).to_numpy()
        sizes = self.rows["n_bytes"].to_numpy() * (limits.max_bytes is not None)
        self.totals = np.cumsum(sizes)
        # ``heads[i]`` is the prefix run from the start of the block through item i.
        running_min = np.minimum.accumulate(self.low)
        running_max = np.maximum.accumulate(self.high)
        self.heads = np.column_stack(
            np.broadcast_arrays(
                self.totals, running_min, running_max, self.offsets[0], -1
            )
        )

        close_indices = np.searchsorted(
            self.totals, self.totals - sizes + (limits.max_bytes or _UNREACHABLE_BOUND)
        )
        if max_span_ms := limits.max_span_ms:
            by_later_time = _first_index_at_least(self.high, self.low + max_span_ms)
            by_earlier_time = _first_index_at_least(-self.low, max_span_ms - self.high)
            by_span = np.minimum(by_later_time, by_earlier_time)
            close_indices = np.minimum(
                close_indices, _reverse_accumulate(np.minimum, by_span)
            )
        self.closer = np.append(close_indices, len(close_indices))

    def summary(self) -> np.ndarray:
        """Pack the whole block's run with the prefix run and open tail run for each possible first close."""
        n_items = len(self.offsets)
        last_close = np.where(
            self.closer[1:] < n_items, self.closer[1:], np.arange(n_items)
        )
        while not np.array_equal(next_close := last_close[last_close], last_close):
            last_close = next_close
        # A carried-over batch closes no later than a new one would, and only on an item that changes the prefix run.
        reachable_prefixes = self.heads[: self.closer[0] + 1]
        close_indices = np.flatnonzero(
            np.append(
                True, (reachable_prefixes[1:] != reachable_prefixes[:-1]).any(axis=1)
            )
        )
        close_indices = close_indices[
            np.append(np.diff(last_close[close_indices]) != 0, True)
        ]
        last_indices = last_close[close_indices]
        tails = np.column_stack(
            [
                self.totals[-1] - self.totals[last_indices],
                _reverse_accumulate(
                    np.minimum, np.append(self.low, _UNREACHABLE_BOUND)
                )[last_indices + 1],
                _reverse_accumulate(
                    np.maximum, np.append(self.high, -_UNREACHABLE_BOUND)
                )[last_indices + 1],
                np.append(self.offsets, -1)[last_indices + 1],
                self.offsets[last_indices],
            ]
        )
        return _pack_summary(self.heads[-1], self.heads[close_indices], tails)

    def labelled(self, incoming_run: np.ndarray, final_run: np.ndarray) -> pa.Table:
        """Label the items with their batches, given the open runs at the block's start and the shard's end."""
        close_indices = []
        index = _first_closing_index(self.limits, self.heads, incoming_run)
        while index < len(self.offsets):
            close_indices.append(index)
            index = self.closer[index + 1]
        close_indices = np.array(close_indices, dtype=np.int64)
        batch_indices = np.searchsorted(close_indices, np.arange(len(self.offsets)))
        first_offsets = np.append(
            _merge_runs(incoming_run, self.heads[0])[_FIRST],
            np.append(self.offsets, -1)[close_indices + 1],
        )
        previous_close = np.append(incoming_run[_AFTER], self.offsets[close_indices])[
            batch_indices
        ]
        return (
            self.rows.append_column(
                "first_offset", pa.array(first_offsets[batch_indices])
            )
            .append_column(
                "previous_close", pa.array(previous_close, mask=previous_close < 0)
            )
            .append_column("closed", pa.array(self.offsets <= final_run[_AFTER]))
        )


def _advance_open_runs(
    limits: BatchLimits, open_runs: np.ndarray, summary: np.ndarray
) -> np.ndarray:
    """Map each run that is open before a block to the run left open after it."""
    block_run, prefixes, tails = _unpack_summary(summary)
    close_indices = _first_closing_index(limits, prefixes, open_runs)
    return np.where(
        (close_indices < len(prefixes))[..., None],
        tails.take(close_indices, axis=0, mode="clip"),
        _merge_runs(open_runs, block_run),
    )


def _merge_summaries(
    limits: BatchLimits, earlier: np.ndarray, later: np.ndarray
) -> np.ndarray:
    """Merge the summaries of two adjacent blocks. The result holds at most one batch's worth of prefixes."""
    (block_run, prefixes, tails), (later_run, later_prefixes, later_tails) = (
        _unpack_summary(earlier),
        _unpack_summary(later),
    )
    prefixes = np.vstack([prefixes, _merge_runs(block_run, later_prefixes)])
    tails = np.vstack([_advance_open_runs(limits, tails, later), later_tails])
    n_reachable = _first_closing_index(limits, prefixes, _EMPTY_RUN) + 1
    return _pack_summary(
        _merge_runs(block_run, later_run), prefixes[:n_reachable], tails[:n_reachable]
    )


def _first_closing_index(
    limits: BatchLimits, prefixes: np.ndarray, open_runs: np.ndarray
) -> np.ndarray:
    """Return the index of the first prefix that brings each open run to a limit, or ``len(prefixes)`` if none does."""
    max_bytes = limits.max_bytes or _UNREACHABLE_BOUND
    max_span_ms = limits.max_span_ms or _UNREACHABLE_BOUND
    by_size = np.searchsorted(prefixes[:, _BYTES], max_bytes - open_runs[..., _BYTES])
    by_later_time = np.searchsorted(
        prefixes[:, _HIGH], open_runs[..., _LOW] + max_span_ms
    )
    by_earlier_time = np.searchsorted(
        -prefixes[:, _LOW], max_span_ms - open_runs[..., _HIGH]
    )
    by_prefix_span = np.searchsorted(
        prefixes[:, _HIGH] - prefixes[:, _LOW], max_span_ms
    )
    return np.minimum(
        np.minimum(by_size, by_prefix_span), np.minimum(by_later_time, by_earlier_time)
    )


def _merge_runs(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    fields = (
        earlier[..., _BYTES] + later[..., _BYTES],
        np.minimum(earlier[..., _LOW], later[..., _LOW]),
        np.maximum(earlier[..., _HIGH], later[..., _HIGH]),
        np.where(earlier[..., _FIRST] < 0, later[..., _FIRST], earlier[..., _FIRST]),
        earlier[..., _AFTER],
    )
    return np.stack(np.broadcast_arrays(*fields), axis=-1)


def _pack_summary(
    block_run: np.ndarray, prefixes: np.ndarray, tails: np.ndarray
) -> np.ndarray:
    return np.vstack([block_run, prefixes, tails]).ravel()


def _unpack_summary(summary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    runs = summary.reshape(-1, 5)
    return runs[0], *np.split(runs[1:], 2)


def _reverse_accumulate(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
    return ufunc.accumulate(values[::-1])[::-1]


def _first_index_at_least(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """For each i, return the smallest j >= i with ``values[j] >= targets[i]``, or ``len(values)`` if there is none."""
    sparse_table = [np.append(values, np.iinfo(np.int64).max)]
    while (width := 1 << (len(sparse_table) - 1)) < len(values):
        sparse_table.append(
            np.maximum(
                sparse_table[-1],
                np.pad(sparse_table[-1][width:], (0, width), mode="edge"),
            )
        )
    indices = np.arange(len(values))
    for level in reversed(range(len(sparse_table))):
        indices += (sparse_table[level][indices] < targets) * (1 << level)
    return indices
