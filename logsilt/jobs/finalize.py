"""Mark time partitions as complete so that downstream jobs can read them."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, split
from pyspark.sql.types import StructType

from logsilt.functions.basics import map_lookup
from logsilt.functions.paths import (
    DAYS,
    SUCCESS_MARKER,
    TimeLayout,
    escape_level,
    escaped_path,
)
from logsilt.model import HOUR_MS
from logsilt.operators.completion import (
    completed_partitions,
    completion_watermark,
    lookback_periods,
)
from logsilt.operators.event_time import time_from_json
from logsilt.operators.listing import get_folder_states
from logsilt.operators.messages import Step
from logsilt.operators.naming import DestinationConfig
from logsilt.operators.progress import compute_shard_progress
from logsilt.session import checkpoint_to_table, for_each_row, spread
from logsilt.sinks.catalog import Tables, add_partitions
from logsilt.storage import Folder


class RegistrationFailed(RuntimeError):
    """The catalog rejected a partition. Its topic was finalized up to that partition, and all other topics in full."""


@dataclass(frozen=True)
class Finalizer:
    """Registers the completed partitions under a consumer group's root and writes their success markers.

    ``layout``, ``timed`` and ``destinations`` must match the group's archive settings. A partition is
    complete ``delay_ms`` after every shard has passed its end time. Only the last ``lookback`` periods
    are checked, so the cost does not grow with the size of the archive.
    """

    layout: TimeLayout = DAYS
    timed: Step = time_from_json
    tables: Tables | None = None
    destinations: DestinationConfig | None = None
    lookback: int = 10
    delay_ms: int = HOUR_MS

    def run(
        self,
        log: DataFrame,
        commits: DataFrame,
        group: str,
        root: Folder,
        now_ms: int,
        listing: DataFrame | None = None,
    ) -> DataFrame:
        """Finalize partitions and return each marked folder with its ``mark_order`` and ``registered`` flag.

        Folders and markers in an inventory ``listing`` are considered in addition to those under ``root``.
        """
        progress = compute_shard_progress(
            log, commits.where(col("consumer_group") == group), self.timed
        )
        folder_states = None if listing is None else get_folder_states(listing, group)
        return self.up_to(
            completion_watermark(progress, now_ms, self.delay_ms), root, folder_states
        )

    def up_to(
        self,
        watermarks: DataFrame,
        root: Folder,
        folder_states: DataFrame | None = None,
    ) -> DataFrame:
        """Like ``run``, but finalize the periods that end by the given ``watermark_ms`` of each ``topic``."""
        candidates = _with_folder_status(
            self._with_path(lookback_periods(watermarks, self.layout, self.lookback)),
            root,
        )
        if folder_states is not None:
            listed = folder_states.withColumnRenamed("marked", "listed_marker")
            status_exprs = {
                "present": "present OR listed_marker IS NOT NULL",
                "marked": "marked OR listed_marker IS TRUE",
            }
            candidates = candidates.join(
                listed, ["topic", "folder"], "left"
            ).withColumns({k: expr(v) for k, v in status_exprs.items()})
        return self.mark(checkpoint_to_table(completed_partitions(candidates)), root)

    def mark(self, completed: DataFrame, root: Folder) -> DataFrame:
        """Register the leaf partitions in the catalog, then write success markers, oldest first.

        The next run stops scanning at the newest marker. To keep it from skipping an unfinalized partition,
        markers are written in order, and none are written for a topic from its first failed registration onward.
        """
        failures = (
            add_partitions(completed.where("is_leaf"), root.uri, self.tables)
            if self.tables
            else {}
        )
        if failures:
            first_failure = map_lookup(col("topic"), failures)
            completed = completed.where(
                first_failure.isNull() | (col("mark_order") < first_failure)
            )
        ordered = completed.repartition("topic").sortWithinPartitions(
            "topic", "mark_order"
        )
        for_each_row(
            ordered.select(concat("path", lit(f"/{SUCCESS_MARKER}"))),
            partial(_touch, root),
        )
        if failures:
            raise RegistrationFailed(
                f"the catalog refused a folder of {', '.join(sorted(failures))}"
            )
        is_registered = col("is_leaf") & lit(self.tables is not None)
        return completed.select(
            "topic", "folder", "mark_order", is_registered.alias("registered")
        )

    def _with_path(self, folders: DataFrame) -> DataFrame:
        topic = escape_level(col("topic"))
        folder = escaped_path(split("folder", "/"))
        prefix = [self.destinations.root(topic, folder)] if self.destinations else []
        return folders.withColumn("path", concat_ws("/", *prefix, topic, folder))


def _exists(root: Folder, path: str) -> bool:
    store, name = root.locate(path)
    return store.exists(name)


def _touch(root: Folder, path: str) -> None:
    store, name = root.locate(path)
    store.touch(name)


def _with_folder_status(folders: DataFrame, root: Folder) -> DataFrame:
    """Add flags for whether each ``path`` exists in storage (``present``) and has a success marker (``marked``)."""

    def check_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["path"].to_pylist()
            present = [_exists(root, path) for path in paths]
            marked = [
                exists and _exists(root, f"{path}/{SUCCESS_MARKER}")
                for path, exists in zip(paths, present)
            ]
            yield batch.append_column("present", pa.array(present)).append_column(
                "marked", pa.array(marked)
            )

    schema = StructType(
        [*folders.schema, *StructType.fromDDL("present boolean, marked boolean")]
    )
    return spread(folders).mapInArrow(check_paths, schema)
