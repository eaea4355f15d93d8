"""Fault injection helpers that crash jobs at specific points."""

import sys
from contextlib import contextmanager
from unittest.mock import patch

from pyspark import TaskContext, cloudpickle
from pyspark.sql.functions import col

from logsilt.session import for_each_row
from logsilt.sinks.archive import Archive
from logsilt.sinks.ledger import Ledger
from logsilt.storage import Folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SimulatedCrash(Exception):
    pass


class FlakyFolder(Folder):
    """A folder that fails each task's first attempt right after the task creates or moves its first file."""

    @contextmanager
    def create(self, path):
        with super().create(path) as stream:
            yield stream
        self._die_on_first_attempt()

    def move(self, source, target):
        super().move(source, target)
        self._die_on_first_attempt()

    def _die_on_first_attempt(self):
        task_context = TaskContext.get()
        if task_context and task_context.attemptNumber() == 0:
            self.touch("_died")
            raise OSError("executor lost")


def inject_crash(crash_point):
    """Return a patch that crashes jobs before or while ``publishing``, before or after ``committing``, or while ``retiring``."""
    if crash_point == "while retiring":
        return patch("logsilt.sinks.archive.for_each_row", _crash_while_retiring)
    original_publish = Archive.publish
    original_seal = Ledger._seal

    def crash_on_publish(archive, rows, files, *args, **kwargs):
        if crash_point == "while publishing":
            original_publish(
                archive,
                rows,
                files.where(col("path") == files.rows.first().path),
                *args,
                **kwargs
            )
        raise SimulatedCrash

    def crash_on_commit(*args):
        if crash_point == "after committing":
            original_seal(*args)
        raise SimulatedCrash

    if crash_point.endswith("committing"):
        return patch.object(Ledger, "_seal", crash_on_commit)
    return patch.object(Archive, "publish", crash_on_publish)


def _crash_while_retiring(files, action):
    for_each_row(files.limit(1), action)
    raise SimulatedCrash
