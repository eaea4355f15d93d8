"""Buffer routed messages in durable storage until their shard is due to be flushed.

Micro-batches are acknowledged long before their messages are published, so pending messages are stored
as Parquet alongside the archive rather than on the executors.
"""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from logsilt.jobs.ingest import IngestRun
from logsilt.jobs.spec import ArchiveSpec
from logsilt.model import SHARD_KEYS, SHARD_SCHEMA
from logsilt.operators.flush import evaluate_flush_policy
from logsilt.operators.messages import select_topics, split_rejects
from logsilt.operators.offsets import offset_sets, filter_uncommitted
from logsilt.operators.side_tables import SideTable
from logsilt.session import (
    cached,
    in_parallel,
    temporary_checkpoints,
    union_all,
    write_table,
)
from logsilt.sinks.archive import Archive
from logsilt.sinks.ledger import Ledger
from logsilt.storage import Scratch

# The offset sets of all messages in a delivery, followed by its routed DataFrames.
Parts = list[DataFrame]

# One row per delivery and pending file. A row with null segments records the delivery's consumed offsets.
_PENDING_SCHEMA = f"delivery string, {SHARD_SCHEMA}, segments array<string>, n_bytes bigint, created_ms bigint, msg_offset bigint"

# With batch limits, every pending delivery is reread on each publish, so compact them once there are this many.
_DELIVERIES_PER_MERGE = 8


class Spool:
    """Buffer deliveries received in offset order and publish them according to the spec's flush policy or batch limits."""

    def __init__(self, archive: Archive, spec: ArchiveSpec):
        self._archive = archive
        self._spec = spec
        self._spark = archive.spark
        self._folder = archive.root.child(f"_spool/{spec.generation}")
        self._own_deliveries: dict[str, Scratch] = {}

    def receive(self, log_df: DataFrame, now_ms: int) -> None:
        """Route a delivery, publish the shards that are now due, and spool only the remaining messages."""
        ledger, run = self._ledger(), self._run(now_ms)
        backlog_df = run.unconsumed(ledger.latest("pending"))
        end_offsets_df = backlog_df.groupBy(*SHARD_KEYS).agg(
            (F.max("msg_offset") + 1).alias("committed_count")
        )
        new_df = filter_uncommitted(
            run.unconsumed(select_topics(log_df, self._spec.subscription)),
            SideTable(end_offsets_df),
        )
        labels_only = self._spec.only_labels(self._spark)
        with temporary_checkpoints(), nullcontext() if labels_only else cached(log_df):
            routed_dfs = self._spec.routed(new_df, run.clock_ms)
            parts = [offset_sets(routed_dfs[0] if labels_only else new_df), *routed_dfs]
            with cached(*reversed(parts)):
                if parts[0].count():
                    ledger.commit(
                        pending=self._publish_or_keep(run, parts, backlog_df, now_ms)
                    )
        self._remove_published_deliveries(self._run(now_ms))

    def flush(self, now_ms: int, force: bool = False) -> None:
        """Publish the shards that are due, or all shards with pending data if ``force`` is set."""
        run = self._run(now_ms)
        with temporary_checkpoints():
            pending = SideTable(run.unconsumed(self._ledger().latest("pending")))
            if not pending.is_empty:
                self._publish(
                    run, pending.rows if force else self._due(pending.rows, now_ms), {}
                )
                self._remove_published_deliveries(self._run(now_ms))

    def leftovers(self, now_ms: int) -> list[str]:
        """Return the URIs of orphaned deliveries. Call this only while the consumer group is stopped.

        An archiver deletes only the deliveries it wrote, so the storage owner must clean up those from earlier runs.
        """
        pending_deliveries = self._needed(self._run(now_ms))
        return [
            self._folder.uri_of(path)
            for path, _ in self._folder.entries("deliveries")
            if path not in pending_deliveries
        ]

    def _publish_or_keep(
        self, run: IngestRun, parts: Parts, backlog_df: DataFrame, now_ms: int
    ) -> DataFrame:
        """Publish due shards, write the rest of ``parts`` as a new delivery, and return the updated pending rows."""
        delivery = Scratch(self._folder, "deliveries")
        self._own_deliveries[delivery.path] = delivery
        pending_df = SideTable(
            union_all([backlog_df, _build_pending_rows(parts, delivery.path, now_ms)])
        ).rows
        self._publish(run, self._due(pending_df, now_ms), {delivery.path: parts})
        run = self._run(now_ms)
        pending_df, remaining_parts = run.unconsumed(
            pending_df
        ), _filter_uncommitted_parts(parts, run)
        if (
            self._spec.limits
            and len(pending_deliveries := _list_pending_deliveries(pending_df))
            >= _DELIVERIES_PER_MERGE
        ):
            remaining_parts = self._gathered(
                run, pending_deliveries, {delivery.path: parts}
            )
            pending_df = _build_pending_rows(remaining_parts, delivery.path, now_ms)
        in_parallel(
            self._spark,
            lambda i: write_table(remaining_parts[i], f"{delivery.uri}/{i}"),
            range(len(remaining_parts)),
        )
        return pending_df

    def _publish(
        self, run: IngestRun, due_df: DataFrame, unwritten: Mapping[str, Parts]
    ) -> None:
        if deliveries := _list_pending_deliveries(due_df):
            due_shards = SideTable(due_df.select(*SHARD_KEYS).distinct())
            offsets_df, *routed_dfs = self._gathered(run, deliveries, unwritten)
            due_routed_dfs = [
                due_shards.join_to(df, SHARD_KEYS, "semi", salt_by="msg_offset")
                for df in routed_dfs
            ]
            run.store(
                due_shards.join_to(offsets_df, SHARD_KEYS, "semi", salt_by="word"),
                due_routed_dfs,
            )

    def _gathered(
        self, run: IngestRun, deliveries: Sequence[str], unwritten: Mapping[str, Parts]
    ) -> Parts:
        """Union the given deliveries part by part and return their uncommitted rows."""
        sources = [unwritten[name] for name in deliveries if name in unwritten]
        if stored := [name for name in deliveries if name not in unwritten]:
            sources.append(self._read(stored))
        return _filter_uncommitted_parts(
            [union_all(part_dfs) for part_dfs in zip(*sources)], run
        )

    def _needed(self, run: IngestRun) -> set[str]:
        return set(
            _list_pending_deliveries(run.unconsumed(self._ledger().latest("pending")))
        )

    def _due(self, pending_df: DataFrame, now_ms: int) -> DataFrame:
        """Return the pending rows of due shards. With batch limits, return all rows, as any shard may have closed a batch."""
        if self._spec.flush is None:
            return pending_df
        totals_df = pending_df.groupBy(*SHARD_KEYS, "segments").agg(
            lit(self._archive.group).alias("consumer_group"),
            F.sum("n_bytes").alias("n_bytes"),
            F.min("created_ms").alias("created_ms"),
        )
        # A shard whose messages were all rejected or dropped has no file, but the age limit still applies to its offsets.
        files_df = totals_df.where("segments IS NOT NULL")
        candidates_df = files_df.unionByName(
            totals_df.join(files_df, list(SHARD_KEYS), "anti")
        )
        return pending_df.join(
            evaluate_flush_policy(candidates_df, self._spec.flush, now_ms).where("due"),
            list(SHARD_KEYS),
            "semi",
        )

    def _remove_published_deliveries(self, run: IngestRun) -> None:
        for path in set(self._own_deliveries) - self._needed(run):
            self._own_deliveries.pop(path).remove()

    def _run(self, now_ms: int) -> IngestRun:
        return IngestRun(self._archive, self._spec, now_ms)

    def _ledger(self) -> Ledger:
        return Ledger(self._spark, self._folder, {"pending": _PENDING_SCHEMA})

    def _read(self, deliveries: Sequence[str]) -> Parts:
        part_indices = range(len(list(self._folder.entries(deliveries[0]))))
        return [
            self._spark.read.parquet(
                *(self._folder.uri_of(f"{d}/{i}") for d in deliveries)
            )
            for i in part_indices
        ]


def _list_pending_deliveries(pending_df: DataFrame) -> list[str]:
    """Collect the distinct delivery names. There is at most one per micro-batch since the oldest pending message."""
    return [row.delivery for row in pending_df.select("delivery").distinct().collect()]


def _build_pending_rows(parts: Parts, delivery: str, now_ms: int) -> DataFrame:
    offsets_df, *routed_dfs = parts
    valid_dfs = (split_rejects(df)[0] for df in routed_dfs)
    size_dfs = (
        df.select(*SHARD_KEYS, "segments", "msg_offset", col("n_bytes").alias("size"))
        for df in valid_dfs
    )
    combined_df = union_all(
        [
            offsets_df.select(*SHARD_KEYS, col("last_offset").alias("msg_offset")),
            *size_dfs,
        ]
    )
    return combined_df.groupBy(*SHARD_KEYS, "segments").agg(
        lit(delivery).alias("delivery"),
        coalesce(F.sum("size"), lit(0)).alias("n_bytes"),
        lit(now_ms).alias("created_ms"),
        F.max("msg_offset").alias("msg_offset"),
    )


def _filter_uncommitted_parts(parts: Parts, run: IngestRun) -> Parts:
    offsets_df, *routed_dfs = parts
    uncommitted_df = run.counts.join_to(offsets_df, SHARD_KEYS, salt_by="word").where(
        "last_offset >= coalesce(committed_count, 0)"
    )
    start_offset_sql = "greatest(first_offset, committed_count)"
    trimmed_columns = {
        "bits": expr(f"bits & shiftleft(-1L, int({start_offset_sql} % 64))"),
        "first_offset": expr(start_offset_sql),
    }
    return [
        uncommitted_df.withColumns(trimmed_columns).drop("committed_count"),
        *map(run.unconsumed, routed_dfs),
    ]
