"""Archive a log with exactly-once semantics.

A run reads its consumer group's offsets, writes all newer messages to files, and only then commits the
files, quarantine and offsets atomically. File names are derived from the run's starting offsets, so a
retry after a crash overwrites the same files with the same records or a superset of them.
"""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_millis, when

from logsilt.jobs.file_plan import FilePlan
from logsilt.jobs.spec import ArchiveSpec
from logsilt.model import LOG_COLUMNS, MESSAGE_KEYS, SHARD_KEYS
from logsilt.operators.error_budget import error_budget, error_scores
from logsilt.operators.messages import select_topics, split_rejects
from logsilt.operators.offsets import (
    encode_offset_runs,
    offset_sets,
    filter_uncommitted,
    filter_unseen_offsets,
)
from logsilt.operators.side_tables import SideTable
from logsilt.session import cached, temporary_checkpoints, union_all, wall_clock_ms
from logsilt.sinks.archive import Archive, advance_offsets, filter_seen_since_reset


class ErrorBudgetExceeded(RuntimeError):
    """A shard has so many failed messages that the route is more likely at fault than the data."""


def ingest(
    archive: Archive,
    log: DataFrame,
    spec: ArchiveSpec,
    now_ms: int | None = None,
    in_order: bool = True,
) -> None:
    """Archive the messages in ``log`` that the archive's consumer group has not consumed yet.

    ``in_order`` assumes that later runs contain no offsets below those of earlier runs, except for
    redeliveries. If it is false, the archive tracks consumed offsets in a bitmap, one bit per offset.

    ``log`` is read twice, so it must not grow between reads. File sources meet this requirement.
    """
    IngestRun(
        archive, spec, wall_clock_ms() if now_ms is None else now_ms, in_order
    ).take(log)


class IngestRun:
    """A single attempt to advance a consumer group's offsets. A retry reuses the unfinished attempt's timestamp."""

    def __init__(
        self, archive: Archive, spec: ArchiveSpec, now_ms: int, in_order: bool = True
    ):
        spec.check_order(in_order)
        self._archive = archive
        self._spec = spec
        self._in_order = in_order
        self._ledger = archive.ledger()
        self._clock_note = (
            f"clock-{self._ledger.last_commit('commits').number + 1:010d}"
        )
        self.clock_ms = int(self._ledger.read_note(self._clock_note) or now_ms)
        group_offsets = self._ledger.latest("offsets").where(
            col("consumer_group") == archive.group
        )
        count = col("committed_count" if in_order else "settled_count")
        self.counts = SideTable(
            group_offsets.where(count.isNotNull()).select(
                *SHARD_KEYS, count.alias("committed_count")
            )
        )

    def take(self, log: DataFrame, read_once: bool = False) -> None:
        """Route and store the new messages in ``log``.

        Set ``read_once`` if a second read would refetch everything from the source. The log is then
        cached, unless the routed table, which is cached anyway, can be reused in its place.
        """
        spec = self._spec
        reuse_routed = (
            read_once and not self._has_seen() and spec.only_labels(log.sparkSession)
        )
        with temporary_checkpoints(), (
            cached(log) if read_once and not reuse_routed else nullcontext()
        ):
            new_messages = self.unconsumed(select_topics(log, spec.subscription))
            tables = spec.routed(new_messages, self.clock_ms)
            self.store(offset_sets(tables[0] if reuse_routed else new_messages), tables)

    def unconsumed(self, log: DataFrame) -> DataFrame:
        uncommitted = filter_uncommitted(log, self.counts)
        return (
            filter_unseen_offsets(
                uncommitted,
                filter_seen_since_reset(self._ledger, self._ledger.history("seen")),
            )
            if self._has_seen()
            else uncommitted
        )

    def store(self, consumed: DataFrame, tables: Sequence[DataFrame]) -> None:
        """Publish the routed ``tables``, then commit the corresponding ``offset_sets`` in ``consumed``."""
        # Out-of-order runs all start from the same settled count, so it cannot be used to name their batches.
        start_offsets = self.counts if self._in_order else None
        with temporary_checkpoints(), cached(*tables):
            plan = FilePlan(
                self._archive,
                self._spec,
                tables,
                self.clock_ms,
                consumed,
                start_offsets,
            )
            if plan.is_empty:
                return
            outcomes = union_all(
                table.select(*LOG_COLUMNS, "error") for table in plan.tables
            )
            state = {} if self._in_order else {"seen": encode_offset_runs(consumed)}
            if self._spec.error_limit is not None:
                state["scores"] = self._scores_within_budget(outcomes)
            if (
                self._spec.template
                or "resets" in self._ledger.last_commit("offsets").tables
            ):
                plan.check_names()

            self._ledger.check_current("offsets")
            self._ledger.write_note(self._clock_note, str(self.clock_ms))
            plan.publish()
            self._commit(plan, split_rejects(outcomes)[1], state)

    def _has_seen(self) -> bool:
        return not self._in_order and self._ledger.has("seen")

    def _commit(
        self, plan: FilePlan, rejected: DataFrame, state: dict[str, DataFrame]
    ) -> None:
        next_offset = col("next_offset")
        commits = plan.batches().withColumns(
            {
                "consumer_group": lit(self._archive.group),
                "committed_at": timestamp_millis(lit(self.clock_ms)),
                "committed_count": next_offset,
                "settled_count": when(lit(self._in_order), next_offset),
            }
        )
        self._ledger.commit(
            files=plan.files(),
            quarantine=rejected.dropDuplicates(list(MESSAGE_KEYS)).withColumn(
                "generation", lit(self._spec.generation)
            ),
            commits=commits,
            offsets=advance_offsets(self._ledger, commits),
            **state,
        )

    def _scores_within_budget(self, outcomes: DataFrame) -> DataFrame:
        previous_scores = self._ledger.latest("scores")
        budget = SideTable(
            error_budget(
                error_scores(outcomes, start=previous_scores), [self._spec.error_limit]
            )
        ).rows
        if violation := budget.where("n_over > 0").first():
            raise ErrorBudgetExceeded(
                f"partition {violation.partition_no} of {violation.topic} fails too often at offset {violation.first_over.msg_offset}"
            )
        return union_all(
            [
                budget.select(*SHARD_KEYS, "last.*"),
                previous_scores.join(budget, list(SHARD_KEYS), "anti"),
            ]
        )
