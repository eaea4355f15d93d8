"""Operators that assign each message to a partition folder.

Each operator appends path segments to ``segments``, so step order determines folder nesting.
Segments can contain arbitrary text; they are escaped when the file path is built.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from logsilt.functions import json_values as J
from logsilt.functions.basics import map_lookup, evaluate_once
from logsilt.functions.paths import DAYS, OFFSETS_PER_FOLDER, TimeLayout, offset_folder
from logsilt.model import LOG_COLUMNS
from logsilt.operators.decoding import attempt
from logsilt.operators.messages import NOT_JSON_OBJECT_ERROR, flag, parse_json

_INVALID_FOLDER_NAMES = ("", ".", "..")


def partition_by_levels(
    df: DataFrame, levels: Column, reason: Column | str = "the router gave no folder"
) -> DataFrame:
    """Append the path segments in the ``levels`` array. Reject the message if the array or any element is null."""
    with_levels = df.withColumn("_levels", evaluate_once(levels))
    validated = flag(with_levels, _contains_null(col("_levels")), reason)
    segments = (
        concat("segments", "_levels") if "segments" in df.columns else col("_levels")
    )
    return validated.withColumn("segments", segments).drop("_levels")


def partition_by_function(
    df: DataFrame, router: Callable[[dict], Sequence[str]]
) -> DataFrame:
    """Append the path segments that ``router`` returns for a message's columns. Reject the message if it raises."""
    routing_result = attempt(
        struct(*LOG_COLUMNS),
        ArrayType(StringType()),
        lambda: lambda message: list(map(str, router(message))),
    )
    routed = df.withColumn("_routed", evaluate_once(routing_result))
    return partition_by_levels(routed, col("_routed.value"), col("_routed.error")).drop(
        "_routed"
    )


def partition_by_time(
    df: DataFrame, layout: TimeLayout = DAYS, undated: str | None = None
) -> DataFrame:
    """Partition by ``event_ms``. If it is null, use ``undated`` as the full folder path, or reject if that is unset."""
    levels = split(layout.folder(col("event_ms")), "/")
    if undated is None:
        return partition_by_levels(df, levels, "the message has no usable time")
    if "segments" in df.columns:
        df = df.withColumn(
            "segments", when(isnull("event_ms"), array()).otherwise(col("segments"))
        )
    return partition_by_levels(df, coalesce(levels, lit(undated.split("/"))))


def partition_by_offset(
    log: DataFrame, size: int = OFFSETS_PER_FOLDER, prefix: str = "offset="
) -> DataFrame:
    """Partition into ranges of ``size`` offsets. This layout suits backups because it never reads the payload."""
    if size < 1:
        raise ValueError("a folder holds at least one offset")
    return partition_by_levels(log, array(offset_folder(size, prefix)))


def partition_by_arrival(log: DataFrame, layout: TimeLayout = DAYS) -> DataFrame:
    """Partition by the run's processing time (``clock_ms``), which is stable across retries."""
    return partition_by_levels(log, split(layout.folder(col("clock_ms")), "/"))


def partition_by_field(log: DataFrame, field: str, prefix: str = "") -> DataFrame:
    """Partition by a top-level JSON field. Reject the message if it is missing or gives an invalid folder name."""
    parsed = flag(parse_json(log, [field]), isnull("json"), NOT_JSON_OBJECT_ERROR)
    return _partition_by_name(
        parsed, concat(lit(prefix), _extract_json_text(field)), field
    )


def partition_by_column(
    df: DataFrame, column: str, prefix: str | None = None
) -> DataFrame:
    """Partition by a decoded column, as ``name=value`` or with a custom ``prefix``. Reject null values."""
    folder_prefix = f"{column.rpartition('.')[2]}=" if prefix is None else prefix
    return _partition_by_name(
        df, concat(lit(folder_prefix), col(column).cast("string")), column
    )


def partition_by_mapping(
    df: DataFrame, field: str, mapping: Mapping[str, str], default: str | None = None
) -> DataFrame:
    """Look up a JSON field's text in ``mapping`` and append that prefix, falling back to ``default`` if set.

    If the field is missing, ``event_ms`` is also set to null so that the message goes to the undated folder.
    """
    value = _extract_json_text(field)
    prefix = coalesce(map_lookup(value, mapping), lit(default))
    parsed = parse_json(df, [field]).withColumn(
        "event_ms", when(value.isNotNull(), col("event_ms"))
    )
    return partition_by_levels(parsed, coalesce(split(prefix, "/"), array()))


def partition_by_channel(
    log: DataFrame, paths: Sequence[str], fallback: str = "others"
) -> DataFrame:
    """Partition by the first non-null text value at the dotted JSON ``paths``, with unsupported characters removed."""
    parsed, channel = _coalesce_json_text(log, paths)
    sanitized = parsed.withColumn(
        "_channel", evaluate_once(regexp_replace(channel, "[^a-zA-Z0-9._$-]", ""))
    )
    level = when(
        ~col("_channel").isin(*_INVALID_FOLDER_NAMES), col("_channel")
    ).otherwise(fallback)
    return partition_by_levels(sanitized, array(level)).drop("_channel")


def partition_by_tenant(
    log: DataFrame, tenant_path: str, type_paths: Sequence[str]
) -> DataFrame:
    """Partition by tenant, then by message type (the first non-null text value at ``type_paths``)."""
    parsed, _ = _coalesce_json_text(log, [tenant_path, *type_paths])
    by_tenant = _partition_by_name(
        *_coalesce_json_text(parsed, [tenant_path]), "the tenant"
    )
    return _partition_by_name(*_coalesce_json_text(by_tenant, type_paths), "the type")


def _contains_null(levels: Column) -> Column:
    # A higher-order function here would disable whole-stage codegen for the entire projection.
    return levels.isNull() | (array_join(levels, "") != array_join(levels, "", "?"))


def _extract_json_text(field: str) -> Column:
    return J.text(J.field(col("json"), field))


def _coalesce_json_text(
    log: DataFrame, dotted_paths: Sequence[str]
) -> tuple[DataFrame, Column]:
    paths = [dotted_path.split(".") for dotted_path in dotted_paths]
    nodes = array(
        *(J.get_at_path(J.field(col("json"), first), rest) for first, *rest in paths)
    )
    return parse_json(log, [path[0] for path in paths]), get(
        array_compact(transform(nodes, J.text)), 0
    )


def _partition_by_name(df: DataFrame, name: Column, source: str) -> DataFrame:
    validated_levels = transform(
        array(name), lambda level: when(~level.isin(*_INVALID_FOLDER_NAMES), level)
    )
    return partition_by_levels(df, validated_levels, f"{source} gives no folder name")
