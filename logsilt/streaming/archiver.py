"""Long-running streaming archiver."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from logsilt.functions.basics import payload_size
from logsilt.jobs.ingest import IngestRun
from logsilt.jobs.spec import ArchiveSpec
from logsilt.session import wall_clock_ms
from logsilt.sinks.archive import Archive
from logsilt.sources.tables import repartition_if_small
from logsilt.streaming.queries import start_query
from logsilt.streaming.spool import Spool


class StreamArchiver:
    """Archives a stream with exactly-once semantics, regardless of micro-batch boundaries or restarts.

    Each micro-batch is published immediately unless the spec has a flush policy or batch limits. Brokers
    deliver in offset order; pass ``in_order=False`` for a rate-limited file source. Per-batch row and
    byte counts are exposed to streaming listeners through the ``intake`` observed metrics.
    """

    def __init__(
        self,
        archive: Archive,
        spec: ArchiveSpec,
        in_order: bool = True,
        clock: Callable[[], int] = wall_clock_ms,
    ):
        spec.check_order(in_order)
        self._archive = archive
        self._spec = spec
        self._in_order = in_order
        self._clock = clock
        self._spool = Spool(archive, spec) if spec.flush or spec.limits else None
        self._busy = threading.Lock()
        self._stopping = threading.Event()
        self.query: StreamingQuery | None = None

    def run(self, stream: DataFrame, trigger_seconds: float | None = None) -> None:
        """Archive until ``stop`` is called or, without ``trigger_seconds``, until all available data is processed."""
        # A new generation rereads the source from a fresh checkpoint; the archive's own offsets prevent duplicates.
        checkpoint_uri = self._archive.root.uri_of(f"_progress/{self._spec.generation}")
        observed_stream = stream.observe(
            "intake", count("*").alias("n_rows"), F.sum(payload_size()).alias("n_bytes")
        )
        self.query = query = start_query(
            observed_stream, self._take, checkpoint_uri, trigger_seconds
        )
        try:
            if trigger_seconds is None:
                query.awaitTermination()
            while query.isActive and not self._stopping.wait(trigger_seconds):
                # Spark runs no micro-batches while the source is idle, but pending files can still reach their age limit.
                self._flush(query)
        finally:
            self._await_micro_batch()
            query.stop()
        if error := query.exception():
            raise error
        self._flush(query, force=self._spec.publish_on_stop)

    def stop(self) -> None:
        """Request a graceful shutdown of ``run``. Safe to call from any thread or signal handler."""
        self._stopping.set()

    def _await_micro_batch(self) -> None:
        with self._busy:
            return

    def _take(self, batch: DataFrame) -> None:
        batch = repartition_if_small(batch)
        with self._busy:
            if self._spool is None:
                IngestRun(
                    self._archive, self._spec, self._clock(), self._in_order
                ).take(batch, read_once=True)
            else:
                self._spool.receive(batch, self._clock())

    def _flush(self, query: StreamingQuery, force: bool = False) -> None:
        # After a crash, the interrupted micro-batch must be replayed first so that it overwrites any partial output.
        if self._spec.flush and query.lastProgress is not None:
            with self._busy:
                self._spool.flush(self._clock(), force)
