"""Extract the event time of each message.

Each operator adds ``event_ms`` and sets ``error`` on rejected messages. A missing time that is not
``required`` defaults to 0, so the message is routed to 1970-01-01 rather than dropped. An *epoch* is an
integer Unix timestamp whose unit is inferred from its magnitude unless ``unit`` is given.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    shiftleft,
    shiftright,
    substring,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    LongType,
    StringType,
    TimestampType,
)

from logsilt.functions import json_values as J
from logsilt.functions.basics import evaluate_once, binary_or_empty
from logsilt.functions.binary import read_big_endian, read_second_varint
from logsilt.functions.times import (
    TIMESTAMP_FORMAT,
    epoch_ms,
    iso_ms,
    parse_time_prefix_ms,
    parse_signed_long,
    truncate_to_long,
    valid_epoch_ms_or_null,
)
from logsilt.operators.decoding import attempt
from logsilt.operators.messages import (
    NOT_JSON_OBJECT_ERROR,
    flag,
    parse_json,
    get_parsed_fields,
)
from logsilt.wire.messagepack import unpack_map
from logsilt.wire.thrift import I32, I64, PROTOCOLS, first_field

TIME_FIELD = "@timestamp"


def time_from_json(
    log: DataFrame,
    field: str = TIME_FIELD,
    separator: str | None = None,
    required: bool = False,
    unit: str | None = None,
) -> DataFrame:
    """Extract the epoch from a JSON number or numeric string, parsed as the nearest double.

    ``field`` is treated as a nested path only if ``separator`` is given.
    """
    node_df = _with_json_node(log, field, separator)
    return _with_event_time_from_epoch(
        node_df,
        truncate_to_long(J.numeric_text(col("_node"))),
        unit,
        _is_allowed_null("_node", required),
    )


def time_from_iso(
    log: DataFrame, field: str, separator: str | None = None, required: bool = True
) -> DataFrame:
    """Parse an ISO 8601 time from a JSON field. If not ``required``, invalid values also default to 0."""
    node_df = _with_json_node(log, field, separator).withColumn(
        "_node", J.string(col("_node"))
    )
    ms = iso_ms(col("_node"))
    return _with_event_time(node_df, ms if required else coalesce(ms, lit(0)))


def time_from_iso_column(
    df: DataFrame, column: str, required: bool = True
) -> DataFrame:
    """Parse an ISO 8601 time from a decoded column, such as ``record.read_at``."""
    return _with_event_time(
        df, when(_is_allowed_null(column, required), 0).otherwise(iso_ms(col(column)))
    )


def time_from_pattern(
    log: DataFrame,
    field: str,
    pattern: str = TIMESTAMP_FORMAT,
    zone: str = "UTC",
    separator: str | None = None,
) -> DataFrame:
    """Parse the time at the start of a JSON string using a datetime pattern.

    Only payloads that are not JSON objects are rejected. If the time is missing or invalid, ``event_ms``
    is null and ``partition_by_time`` routes the message to its ``undated`` folder.
    """
    node_df = _with_json_node(log, field, separator)
    return node_df.withColumn(
        "event_ms",
        evaluate_once(parse_time_prefix_ms(J.text(col("_node")), pattern, zone)),
    ).drop("_node")


def time_from_first_of(
    log: DataFrame,
    fields: Sequence[str],
    pattern: str = TIMESTAMP_FORMAT,
    zone: str = "UTC",
) -> DataFrame:
    """Extract the time from the first of the JSON ``fields`` present, falling back to the run's ``clock_ms``.

    Numbers are read as milliseconds, and strings must start with ``pattern``. No message is rejected:
    without a valid time, ``event_ms`` is null and ``partition_by_time`` uses its ``undated`` folder.
    """
    json, node = col("json"), col("_node")
    node_df = parse_json(log, fields).withColumn(
        "_node", coalesce(*(J.field(json, name) for name in fields))
    )
    ms = (
        when(json.isNotNull() & node.isNull(), col("clock_ms"))
        .when(J.is_number(node), valid_epoch_ms_or_null(truncate_to_long(node)))
        .otherwise(parse_time_prefix_ms(J.string(node), pattern, zone))
    )
    return node_df.withColumn("event_ms", evaluate_once(ms)).drop("_node")


def time_from_regex(log: DataFrame, pattern: str, unit: str | None = None) -> DataFrame:
    """Extract the epoch from capture group 1 of a regex. Newline is the only line terminator."""
    node_df = log.withColumn(
        "_node",
        evaluate_once(
            regexp_extract(col("payload").cast("string"), f"(?d){pattern}", 1)
        ),
    )
    return _with_event_time_from_epoch(node_df, parse_signed_long(col("_node")), unit)


def time_from_column(
    df: DataFrame, column: str, required: bool = False, unit: str | None = None
) -> DataFrame:
    """Extract the time from a decoded timestamp or epoch column, such as ``record.audit.recorded``."""
    value = col(column)
    data_type = df.select(column).schema[0].dataType
    if isinstance(data_type, TimestampType):
        return _with_event_time(
            df,
            when(_is_allowed_null(column, required), 0).otherwise(
                valid_epoch_ms_or_null(unix_millis(value))
            ),
        )
    epoch = (
        value.try_cast("bigint")
        if isinstance(data_type, (IntegralType, DecimalType))
        else truncate_to_long(value)
    )
    return _with_event_time_from_epoch(
        df, epoch, unit, _is_allowed_null(column, required)
    )


def time_from_broker(log: DataFrame) -> DataFrame:
    """Read the broker timestamp as an epoch, inferring the unit to correct for producers that sent seconds."""
    return _with_event_time_from_epoch(
        log, unix_millis("broker_ts"), None, isnull("broker_ts")
    )


def time_from_thrift(
    log: DataFrame,
    field_id: int = 1,
    field_type: str = "i64",
    protocol: str = "binary",
    unit: str | None = None,
) -> DataFrame:
    """Extract the ``i32`` or ``i64`` epoch from the first Thrift field with ``field_id``. No schema is needed."""
    if field_type not in ("i32", "i64") or protocol not in PROTOCOLS:
        raise ValueError(
            f"a Thrift time is an i32 or i64, in one of the protocols {', '.join(PROTOCOLS)}"
        )
    payload = binary_or_empty("payload")
    type_id, width = (I32, 4) if field_type == "i32" else (I64, 8)
    # Fast path: read a leading binary-protocol field natively. Only other payloads are scanned in Python.
    is_first_field = lit(protocol == "binary") & (
        substring(payload, 1, 3) == lit(bytes([type_id]) + field_id.to_bytes(2))
    )
    padding_bits = 64 - 8 * width
    native_value = shiftright(
        shiftleft(read_big_endian(payload, 4, width), padding_bits), padding_bits
    )
    fallback_result = attempt(
        when(~is_first_field, payload),
        LongType(),
        lambda: lambda data: first_field(data, field_id, type_id, protocol),
    )
    epoch = when(
        is_first_field & (octet_length(payload) >= 3 + width), native_value
    ).otherwise(col("_node.value"))
    return _with_event_time_from_epoch(
        _with_parse_result(log, fallback_result), epoch, unit
    )


def time_from_msgpack(
    log: DataFrame, field: str = TIME_FIELD, unit: str | None = None
) -> DataFrame:
    """Extract the epoch from a MessagePack map entry holding an integer, a float or a string of digits."""

    def extract_epoch_string(payload: bytes) -> str | None:
        value = unpack_map(payload).get(field)
        return (
            str(int(value))
            if type(value) in (int, float)
            else value if isinstance(value, str) else None
        )

    node_df = _with_parse_result(
        log,
        attempt(binary_or_empty("payload"), StringType(), lambda: extract_epoch_string),
    )
    return _with_event_time_from_epoch(
        node_df, parse_signed_long(col("_node.value")), unit
    )


def time_from_first_varint(log: DataFrame, unit: str | None = None) -> DataFrame:
    """Extract the epoch from the first Protobuf field, regardless of field number. No schema is needed."""
    return _with_event_time_from_epoch(log, read_second_varint(col("payload")), unit)


def _with_json_node(log: DataFrame, field: str, separator: str | None) -> DataFrame:
    root_key, *nested_keys = field.split(separator) if separator else [field]
    payload, node = col("payload"), col("_node")
    if nested_keys or root_key in get_parsed_fields(log):
        parsed_df = parse_json(log, [root_key])
        members = col("json")
        member = J.field(members, root_key)
    else:
        # Numbers and strings parse to the same time, so JSON type detection can be skipped.
        first_pass_df = log.withColumn(
            "_node", evaluate_once(J.parse_unmarked(payload, root_key))
        )
        parsed_df = first_pass_df.withColumn(
            "_node", evaluate_once(J.validate_parsed(node, payload))
        )
        members = node
        member = J.to_string_node(members[root_key])
    # A path through a non-object is invalid rather than missing. An array is never a valid time, so it is the sentinel.
    invalid_node = lit("[]")
    validated_df = flag(parsed_df, members.isNull(), NOT_JSON_OBJECT_ERROR)
    node_df = validated_df.withColumn(
        "_node", when(members.isNull(), invalid_node).otherwise(member)
    )
    for key in nested_keys:
        node_df = node_df.withColumn(
            "_node",
            when(~J.is_object(node), invalid_node).otherwise(
                J.get_at_path(node, [key])
            ),
        )
    return node_df


def _with_parse_result(log: DataFrame, parse_result: Column) -> DataFrame:
    return flag(
        log.withColumn("_node", evaluate_once(parse_result)),
        isnotnull("_node.error"),
        col("_node.error"),
    )


def _is_allowed_null(column: str, required: bool) -> Column:
    return lit(False) if required else isnull(column)


def _with_event_time_from_epoch(
    df: DataFrame,
    epoch: Column,
    unit: str | None,
    default_to_zero: Column | None = None,
) -> DataFrame:
    epoch_df = df.withColumn(
        "_epoch",
        epoch if default_to_zero is None else when(default_to_zero, 0).otherwise(epoch),
    )
    return _with_event_time(epoch_df, epoch_ms(col("_epoch"), unit))


def _with_event_time(df: DataFrame, ms: Column) -> DataFrame:
    event_time_df = df.withColumn("event_ms", evaluate_once(ms)).drop("_node", "_epoch")
    return flag(
        event_time_df,
        isnull("event_ms"),
        "the time is missing, malformed or outside the years 1 to 9999",
    )
