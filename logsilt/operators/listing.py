"""Derive archive state from an object listing. Paths have the form ``root/topic/folder.../name``."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    length,
    regexp_like,
    substr,
    substring_index,
    unix_millis,
    when,
)

from logsilt.functions.basics import div, map_lookup, evaluate_once, regexp_full_match
from logsilt.functions.paths import (
    SUCCESS_MARKER,
    strip_leading_segments,
    parent_of,
    with_ancestors,
)
from logsilt.model import ROOT_SHARD_KEYS, SECOND_MS
from logsilt.operators.offsets import get_committed_offsets
from logsilt.operators.side_tables import SideTable

FOLDER_COLUMNS = ("root", "topic", "folder")
FILE_COLUMNS = (
    *FOLDER_COLUMNS,
    "generation",
    "partition_no",
    "batch_offset",
    "extension",
)

_DATA_PATH_PATTERN = r"(?:[^/]++/){3,}+\d++_\d++_\d++(?:_[^./]*+)?(?:\.[^./]*+)?"
_TIME_FOLDER_PATTERNS = {
    "day": r"dt=\d{4}-\d\d-\d\d",
    "hour": r"dt=\d{4}-\d\d-\d\d/hr=\d\d",
    "minute": r"dt=\d{4}-\d\d-\d\d/hr=\d\d/min=\d\d",
}


def with_file_columns(df: DataFrame) -> DataFrame:
    """Add ``is_data`` and the columns parsed from ``path``, which are null for non-data files."""
    path = col("path")
    name = col("_name")
    numbers = col("_numbers")
    stem = substring_index(name, ".", 1)
    tokens = (
        substring_index(substring_index(stem, "_", position), "_", -1)
        for position in (1, 2, 3)
    )
    name_df = df.withColumn(
        "_name",
        when(
            regexp_full_match(path, _DATA_PATH_PATTERN), substring_index(path, "/", -1)
        ),
    )
    parsed_df = name_df.withColumn(
        "_numbers",
        evaluate_once(array(*(token.try_cast("bigint") for token in tokens))),
    )
    is_data = numbers[0].isNotNull() & numbers[1].isNotNull() & numbers[2].isNotNull()
    parts = (
        *_parse_folder_columns(path),
        numbers[0],
        numbers[1],
        numbers[2],
        substr(name, length(stem) + 1),
    )
    file_columns = (
        when(is_data, part).alias(column) for part, column in zip(parts, FILE_COLUMNS)
    )
    return parsed_df.select(*df.columns, is_data.alias("is_data"), *file_columns)


def filter_data_files(df: DataFrame, *roots: str) -> DataFrame:
    """Return data files with their parsed path columns, restricted to ``roots`` if any are given."""
    if roots:
        df = df.where(_is_under_roots(roots))
    return with_file_columns(df).where("is_data").drop("is_data")


def markers(listing: DataFrame) -> DataFrame:
    """Return the folders that have a success marker, with its modification time as ``marked_at``."""
    marker_files = listing.where(
        col("path").endswith(f"/{SUCCESS_MARKER}")
        & col("path").rlike(r"\A(?:[^/]+/){3,}[^/]+\z")
    )
    return marker_files.select(
        *_parse_folder_columns(col("path")), col("modified_at").alias("marked_at")
    )


def get_folder_states(listing: DataFrame, root: str) -> DataFrame:
    """Return every folder under ``root`` that contains an object at any depth, and whether it is ``marked``."""
    path = col("path")
    _, topic, parent_folder = _parse_folder_columns(path)
    by_parent = listing.where(_is_under_roots([root])).groupBy(
        topic, parent_folder.alias("own")
    )
    parent_states = by_parent.agg(
        bool_or(path.endswith(f"/{SUCCESS_MARKER}")).alias("holds_marker")
    )
    folders = parent_states.withColumn("folder", explode(with_ancestors(col("own"))))
    return folders.groupBy("topic", "folder").agg(
        expr("bool_or(holds_marker AND folder = own)").alias("marked")
    )


def is_leaf(granularities: Mapping[str, str]) -> Column:
    """Check whether ``folder`` matches the granularity (day, hour or minute) configured for its ``root``."""
    patterns = {
        root: rf"\A{_TIME_FOLDER_PATTERNS[granularity]}\z"
        for root, granularity in granularities.items()
    }
    return regexp_like("folder", map_lookup(col("root"), patterns))


def find_folders_with_late_files(listing: DataFrame) -> DataFrame:
    """Find folders with files, at any depth, newer than their success marker. Downstream jobs must be rerun."""
    files = filter_data_files(listing).withColumn(
        "folder", explode(with_ancestors(col("folder")))
    )
    files_with_markers = SideTable(markers(listing)).join_to(
        files, FOLDER_COLUMNS, "inner", salt_by="path"
    )
    is_late = col("modified_at") > col("marked_at")
    delay_ms = unix_millis("modified_at") - unix_millis("marked_at")
    folder_stats = files_with_markers.groupBy(*FOLDER_COLUMNS).agg(
        count("*").alias("n_files"),
        count_if(is_late).alias("n_late"),
        F.sum(when(is_late, col("size_bytes"))).alias("late_bytes"),
        div(F.max(delay_ms), SECOND_MS).alias("max_delay_seconds"),
    )
    return folder_stats.where("n_late > 0")


def find_unmarked_folders(
    listing: DataFrame, granularities: Mapping[str, str]
) -> DataFrame:
    """Find unmarked leaf folders that contain data and precede a marked folder.

    Finalization stops at the marked folder, so it never reaches them.
    """
    files = filter_data_files(listing, *granularities).select(
        *FOLDER_COLUMNS, "size_bytes"
    )
    objects = files.unionByName(markers(listing), allowMissingColumns=True)
    folders = objects.groupBy(*FOLDER_COLUMNS).agg(
        count("size_bytes").alias("n_files"),
        F.sum("size_bytes").alias("n_bytes"),
        (count("marked_at") > 0).alias("marked"),
    )
    # Window partitions stay small: a topic has at most one leaf folder per period, regardless of traffic.
    newest_first_window = Window.partitionBy("root", "topic").orderBy(desc("folder"))
    leaf_folders = folders.where(is_leaf(granularities))
    next_marked_df = leaf_folders.withColumn(
        "next_marked",
        F.min(when(col("marked"), col("folder"))).over(newest_first_window),
    )
    return next_marked_df.where("NOT marked AND next_marked IS NOT NULL").drop("marked")


def find_uncommitted_files(
    listing: DataFrame, commits: DataFrame, now_ms: int
) -> DataFrame:
    """Find files that were published but never committed by the consumer group whose name matches their root."""
    committed_offsets = SideTable(
        get_committed_offsets(commits).withColumnRenamed("consumer_group", "root")
    )
    files = committed_offsets.join_to(
        filter_data_files(listing), ROOT_SHARD_KEYS, salt_by="path"
    )
    return files.where(
        "committed_count IS NULL OR batch_offset >= committed_count"
    ).select(
        "path",
        "batch_offset",
        "committed_count",
        "size_bytes",
        div(now_ms - unix_millis("modified_at"), SECOND_MS).alias("age_seconds"),
    )


def _is_under_roots(roots: Iterable[str]) -> Column:
    return reduce(or_, (col("path").startswith(f"{root}/") for root in roots))


def _parse_folder_columns(path: Column) -> tuple[Column, Column, Column]:
    return (
        substring_index(path, "/", 1).alias("root"),
        substring_index(substring_index(path, "/", 2), "/", -1).alias("topic"),
        strip_leading_segments(parent_of(path), 2).alias("folder"),
    )
