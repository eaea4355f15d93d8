"""Build archive file paths and resolve their destinations."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    md5,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from logsilt.functions.basics import map_lookup, regexp_full_match
from logsilt.functions.paths import escape_level, escaped_path, file_name, padded_offset
from logsilt.functions.times import DATE_REGEX, format_ms
from logsilt.storage import normalize_uri


@dataclass(frozen=True)
class PathTemplate:
    """A file path template, such as ``{topic}/{partition}/{currentDate}_{fmOffset}``.

    Time placeholders use the run's clock, and ``{randomHex}`` is a hash of the default file name, so
    retries produce the same paths. ``constants`` supplies values for custom placeholders.
    """

    template: str
    constants: Mapping[str, str] = field(default_factory=dict)

    def fill(self, topic: Column, folder: Column, clock_ms: Column) -> Column:
        # Supported placeholders. {partition} is only the first segment of the folder.
        values = {
            "topic": topic,
            "partition": substring_index(folder, "/", 1),
            "generation": col("generation").cast("string"),
            "kafkaPartition": col("partition_no").cast("string"),
            "fmOffset": padded_offset(col("batch_offset")),
            "randomHex": deterministic_hex(topic, folder),
            "currentTimestamp": clock_ms.cast("string"),
            "currentDate": format_ms(clock_ms, "yyyyMMdd"),
            "currentTime": format_ms(clock_ms, "HH-mm"),
        } | {name: lit(value) for name, value in self.constants.items()}
        parts = re.split(r"\{([^{}]*)\}", self.template)
        if unknown := set(parts[1::2]) - set(values):
            raise ValueError(
                f"unknown placeholders in the path template: {', '.join(sorted(unknown))}"
            )
        return concat(
            *(
                values[part] if index % 2 else lit(part)
                for index, part in enumerate(parts)
            )
        )


@dataclass(frozen=True)
class DestinationConfig:
    """Per-topic output destinations, with ``default`` as the fallback.

    A destination is a folder under the archive root or the URI of another store, and may contain a
    ``{topic}`` placeholder. Files dated on or after ``cutover`` go to ``after_cutover`` instead. With
    ``spread``, a hash of the topic and folder is inserted directly under the root or URI to distribute
    keys across object store partitions.
    """

    default: str
    by_topic: Mapping[str, str] = field(default_factory=dict)
    cutover: date | None = None
    after_cutover: str | None = None
    spread: bool = False

    def __post_init__(self):
        if (self.cutover is None) != (self.after_cutover is None):
            raise ValueError("a cutover needs both its date and its destination")

    def moved(self, folder: Column) -> Column:
        """Check whether a folder is dated on or after the cutover.

        The result is null if a cutover is set but the folder has no valid ``dt=<date>`` segment.
        """
        if self.cutover is None:
            return lit(False)
        dates = transform(
            split(folder, "/"),
            lambda segment: when(
                regexp_full_match(segment, f"dt={DATE_REGEX}"),
                substring(segment, 4, 10).try_cast("date"),
            ),
        )
        return get(array_compact(dates), 0) >= lit(self.cutover)

    def root(self, topic: Column, folder: Column) -> Column:
        """Return the destination for a topic's folder, or null if ``moved`` is null."""
        topic_override = map_lookup(
            topic, {name: normalize_uri(uri) for name, uri in self.by_topic.items()}
        )
        candidates = array(
            coalesce(topic_override, lit(normalize_uri(self.default))),
            lit(normalize_uri(self.after_cutover or "")),
        )
        destination = replace(
            get(candidates, self.moved(folder).cast("int")), lit("{topic}"), topic
        )
        if not self.spread:
            return destination
        prefix = hash_prefix(topic, folder)
        slash = lit("/")
        external_root = when(
            destination.contains("://"), concat(destination, slash, prefix)
        )
        return external_root.otherwise(concat(prefix, slash, destination))


def hash_prefix(topic: Column, folder: Column) -> Column:
    """Return a four-digit hex hash shared by all files in a topic's folder."""
    return substring(md5(concat(topic, lit("/"), folder)), 1, 4)


def deterministic_hex(topic: Column, folder: Column) -> Column:
    """Return a four-digit hex hash per file that is stable across runs."""
    return substring(md5(concat_ws("/", topic, folder, file_name())), 1, 4)


def with_file_path(
    df: DataFrame,
    extension: Column | str,
    template: PathTemplate | None = None,
    destinations: DestinationConfig | None = None,
) -> DataFrame:
    """Add ``path``, a root-relative path or URI built from the file's shard, ``segments``, generation and batch."""
    escaped_df = df.withColumns(
        {"_topic": escape_level(col("topic")), "_folder": escaped_path(col("segments"))}
    )
    topic, folder = col("_topic"), col("_folder")
    stem = (
        template.fill(topic, folder, col("clock_ms"))
        if template
        else concat_ws("/", topic, folder, file_name())
    )
    path = concat(stem, lit(extension))
    if destinations:
        path = concat(destinations.root(topic, folder), lit("/"), path)
    return escaped_df.withColumn("path", path).drop("_topic", "_folder")


def find_path_collisions(files: DataFrame, path_column: str = "path") -> DataFrame:
    """Find paths shared by multiple files, which would overwrite each other."""
    return files.groupBy(path_column).count().where("count > 1").drop("count")
