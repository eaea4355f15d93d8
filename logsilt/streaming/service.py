"""Run multiple consumer groups in one Spark application."""

import logging
import threading
from collections.abc import Sequence

from logsilt.session import in_parallel
from logsilt.settings import Group
from logsilt.streaming.archiver import StreamArchiver

_log = logging.getLogger(__name__)


class ArchiverService:
    """Runs consumer groups concurrently. Each has its own stream, root and offsets, so none blocks another."""

    def __init__(self, groups: Sequence[Group]):
        self._groups = {group.archive.group: group for group in groups}
        self._archivers = {
            name: StreamArchiver(group.archive, group.spec, group.source.in_order)
            for name, group in self._groups.items()
        }
        self._ended = {name: threading.Event() for name in self._groups}

    def run(self, trigger_seconds: float | None = None) -> None:
        """Run until every group has stopped or, without ``trigger_seconds``, until each has caught up."""

        def run_group(name: str) -> None:
            group = self._groups[name]
            try:
                resuming = group.archive.ledger().has("offsets")
                stream = group.source.stream(
                    group.archive.spark, group.spec.subscription, resuming
                )
                self._archivers[name].run(stream, trigger_seconds)
            except Exception:
                _log.exception("group %s has failed; the others go on", name)
                raise
            finally:
                self._ended[name].set()

        in_parallel(
            next(iter(self._groups.values())).archive.spark, run_group, self._groups
        )

    def catch_up(self) -> None:
        """Block until every group has processed all available data. Call from a different thread than ``run``."""
        for name, archiver in self._archivers.items():
            while archiver.query is None:
                if self._ended[name].wait(0.1):
                    raise RuntimeError(f"group {name} did not start")
            archiver.query.processAllAvailable()

    def stop(self, *group_names: str) -> None:
        """Gracefully stop the named groups, or all groups if none are given."""
        for name in group_names or self._archivers:
            self._archivers[name].stop()
