"""Archive paths: ``topic/folder.../generation_partition_batchoffset[extension]``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    split,
    substr,
    substring,
    substring_index,
    transform,
    try_url_decode,
    url_encode,
    when,
)

from logsilt.functions.basics import regexp_full_match
from logsilt.functions.times import format_ms
from logsilt.model import DAY_MS, HOUR_MS, MINUTE_MS

SUCCESS_MARKER = "_SUCCESS"
OFFSETS_PER_FOLDER = 10_000_000
PERIOD_MS = {"day": DAY_MS, "hour": HOUR_MS, "minute": MINUTE_MS}

_MAX_SEGMENT_LENGTH = 200
_SAFE_SEGMENT_PATTERN = rf"[A-Za-z0-9=$-][\w.=$-]{{0,{_MAX_SEGMENT_LENGTH - 1}}}(?<!_)"


@dataclass(frozen=True)
class TimeLayout:
    """Time partitioning layout, with a prefix and date pattern for each of the day, hour and minute levels."""

    granularity: str = "day"
    zone: str = "UTC"
    prefixes: Sequence[str] = ("dt=", "hr=", "min=")
    formats: Sequence[str] = ("yyyy-MM-dd", "HH", "mm")

    def __post_init__(self):
        if self.granularity not in PERIOD_MS:
            raise ValueError(f"granularity must be one of {', '.join(PERIOD_MS)}")
        if min(len(self.prefixes), len(self.formats)) < self.depth:
            raise ValueError(
                f"{self.granularity} folders need {self.depth} prefixes and formats"
            )

    @property
    def depth(self) -> int:
        return list(PERIOD_MS).index(self.granularity) + 1

    def folder(self, timestamp_ms: Column) -> Column:
        """The folder that holds an instant, as ``dt=2024-11-01/hr=02``."""
        segments = [
            concat(
                lit(f"/{prefix}" if level else prefix),
                format_ms(timestamp_ms, pattern, self.zone),
            )
            for level, prefix, pattern in zip(
                range(self.depth), self.prefixes, self.formats
            )
        ]
        return concat(*segments)


DAYS, HOURS, MINUTES = (TimeLayout(granularity) for granularity in PERIOD_MS)


def offset_folder(
    bucket_size: int = OFFSETS_PER_FOLDER, prefix: str = "offset="
) -> Column:
    """Return a message's offset-based partition folder, e.g. ``offset=10000000``."""
    offset = col("msg_offset")
    return concat(lit(prefix), (offset - offset % bucket_size).cast("string"))


def padded_offset(offset: Column) -> Column:
    """Zero-pad an offset to 20 digits so that names sort in numeric order."""
    return lpad(offset.cast("string"), 20, "0")


def file_name() -> Column:
    """Build a file name, without extension, from ``generation``, ``partition_no`` and ``batch_offset``."""
    return concat_ws(
        "_", "generation", "partition_no", padded_offset(col("batch_offset"))
    )


def escape_level(level: Column) -> Column:
    """Escape a string as a single non-hidden path segment. Distinct inputs produce distinct segments.

    Safe names are unchanged. Others are percent-encoded, including any ``_`` or ``.`` that would hide
    a folder from Hadoop readers. Names too long for a file system are truncated and given a hash suffix.
    """
    encoded = url_encode(level)
    for old, new in (("+", "%20"), ("*", "%2A"), ("%3D", "="), ("%24", "$")):
        encoded = replace(encoded, lit(old), lit(new))
    encoded = regexp_replace(regexp_replace(encoded, r"\A_|_\z", "%5F"), r"\A\.", "%2E")
    return (
        when(regexp_full_match(level, _SAFE_SEGMENT_PATTERN), level)
        .when(length(encoded).between(1, _MAX_SEGMENT_LENGTH), encoded)
        .otherwise(
            concat(
                substring(encoded, 1, _MAX_SEGMENT_LENGTH // 2),
                lit("~"),
                sha2(level, 256),
            )
        )
    )


def unescape_level(name: Column) -> Column:
    """Decode a path segment produced by ``escape_level``. Truncated names cannot be recovered."""
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)


def escaped_path(segments: Column) -> Column:
    """Escape an array of segments and join them into a path."""
    return array_join(transform(segments, escape_level), "/")


def folder_segments(folder: Column | str) -> Column:
    """Split a folder path into an array of unescaped segments."""
    return transform(split(folder, "/"), unescape_level)


def extension_of(path: Column) -> Column:
    """Return the last file extension including the dot, or an empty string if there is none."""
    return regexp_extract(path, r"\.[^./]*\z", 0)


def parent_of(path: Column) -> Column:
    """Return the path without its last segment."""
    return left(path, length(path) - length(substring_index(path, "/", -1)) - 1)


def strip_leading_segments(path: Column, depth: int) -> Column:
    """Return the path without its first ``depth`` segments."""
    return substr(path, length(substring_index(path, "/", depth)) + 2)


def with_ancestors(folder: Column) -> Column:
    """Return a folder and its ancestors, e.g. ``[a, a/b]`` for ``a/b``."""
    return transform(
        split(folder, "/"),
        lambda _, i: call_function("substring_index", folder, lit("/"), i + 1),
    )
