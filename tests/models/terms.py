"""Row-by-row reference helpers for tables, timestamps, JSON and archive paths."""

import hashlib
import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from types import SimpleNamespace
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
BINARY_LOGS = ("avro_log", "proto_log", "thrift_log", "msgpack_log")
LOGS = ("json_log", "text_log", *BINARY_LOGS)
JSON_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def to_epoch_ms(timestamp):
    return (
        None
        if timestamp is None
        else (timestamp - UNIX_EPOCH) // timedelta(milliseconds=1)
    )


NOW_MS = to_epoch_ms(datetime(2024, 11, 5, 6, tzinfo=UTC))


class Tables:
    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.rows = cache(self._rows)

    def _rows(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        ]

    def messages(self, log="json_log"):
        """Return deduplicated messages, sorted by offset within each shard."""
        distinct = {
            (row.topic, row.partition_no, row.msg_offset): row for row in self.rows(log)
        }
        for key, row in distinct.items():
            row.id, row.shard, row.broker_ms = key, key[:2], to_epoch_ms(row.broker_ts)
            row.payload, row.msg_key = row.payload or b"", row.msg_key or b""
        return [distinct[key] for key in sorted(distinct)]

    def shards(self):
        return group_by(self.messages(), lambda m: m.shard)

    def counts(self, group):
        commits = group_by(
            (c for c in self.rows("offset_commits") if c.consumer_group == group),
            shard_of,
        )
        return {
            shard: max(c.next_offset for c in rows) for shard, rows in commits.items()
        }

    def groups(self):
        return sorted({c.consumer_group for c in self.rows("offset_commits")})

    def files(self, root=None, table="archive_listing"):
        """Return the table's rows that have a data file path, with the parsed path components added."""
        file_rows = (
            SimpleNamespace(**vars(row), **parts)
            for row in self.rows(table)
            if (parts := path_parts(row.path))
        )
        return [row for row in file_rows if root in (None, row.root)]

    def records(self, root=None):
        """Return archived records sorted by path and record number, so the first copy precedes its duplicates."""
        return sorted(
            self.files(root, "archive_records"),
            key=lambda r: (r.path.encode(), r.record_no),
        )

    def markers(self):
        entries = ((row.path.split("/"), row) for row in self.rows("archive_listing"))
        success_markers = (
            (p, row)
            for p, row in entries
            if p[-1] == "_SUCCESS" and len(p) > 3 and all(p)
        )
        return {(p[0], p[1], "/".join(p[2:-1])): row for p, row in success_markers}

    def schemas(self, schema_format):
        matching = (
            schema
            for schema in self.rows("payload_schemas")
            if schema.schema_format == schema_format
        )
        return sorted(matching, key=lambda schema: schema.version)

    def latest(self, schema_format):
        return {schema.subject: schema for schema in self.schemas(schema_format)}


def shard_of(row):
    return row.topic, row.partition_no


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def md5(data):
    return hashlib.md5(data).hexdigest()


def span(rows):
    """Return the row count, minimum offset and maximum offset."""
    return len(rows), min(r.msg_offset for r in rows), max(r.msg_offset for r in rows)


def size(rows):
    return sum(len(row.payload) for row in rows)


@cache
def path_parts(path):
    segments = path.split("/")
    match = re.fullmatch(r"([0-9]+)_([0-9]+)_([0-9]+)(_[^.]*)?(\.[^.]*)?", segments[-1])
    if (
        len(segments) < 4
        or not all(segments)
        or not match
        or max(map(int, match.groups()[:3])) >= 2**63
    ):
        return None
    return {
        "root": segments[0],
        "topic": segments[1],
        "folder": "/".join(segments[2:-1]),
        "generation": int(match[1]),
        "partition_no": int(match[2]),
        "batch_offset": int(match[3]),
        "extension": match[5] or "",
        "shard": (segments[1], int(match[2])),
    }


def valid_timestamp_or_none(ms):
    return (
        ms
        if to_epoch_ms(datetime.min.replace(tzinfo=UTC))
        <= ms
        <= to_epoch_ms(datetime.max.replace(tzinfo=UTC))
        else None
    )


def normalize_epoch_ms(epoch):
    if epoch is None or not -(2**63) <= epoch < 2**63:
        return None
    for threshold, units_per_ms in ((10**18, 10**6), (10**15, 10**3), (10**12, 1)):
        if epoch >= threshold:
            return valid_timestamp_or_none(epoch // units_per_ms)
    return valid_timestamp_or_none(epoch * 1000)


def format_timestamp(ms, layout, zone="UTC"):
    local_time = (UNIX_EPOCH + timedelta(milliseconds=ms)).astimezone(ZoneInfo(zone))
    return local_time.strftime(layout.replace("%Y", f"{local_time.year:04d}"))


def day_folder(ms):
    return None if ms is None else format_timestamp(ms, "dt=%Y-%m-%d")


def hour_folder(ms, zone="UTC"):
    return None if ms is None else format_timestamp(ms, "dt=%Y-%m-%d/hr=%H", zone)


def offset_folder(message):
    return f"offset={message.msg_offset // 10**7 * 10**7}"


class JsonNumber:
    """A JSON number that preserves its source text."""

    def __init__(self, text):
        self.text = text


def _reject_json_constant(name):
    raise ValueError(name)


@cache
def parsed(payload):
    try:
        return json.loads(
            payload.decode(),
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        return None


def parse_json_object(payload):
    return parsed(payload) if isinstance(parsed(payload), dict) else None


def at(value, *path):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def text(value):
    if isinstance(value, bool):
        return str(value).lower()
    return (
        value.text
        if isinstance(value, JsonNumber)
        else value if isinstance(value, str) else None
    )


def parse_exact_number(literal):
    """Parse a JSON number as an exact Decimal, mapping very large magnitudes to 10**50 and very small ones to 0."""
    magnitude = abs(float(literal))
    return (
        Decimal(literal)
        if 1e-50 < magnitude < 1e50
        else Decimal(10**50 if magnitude > 1 else 0)
    )


def parse_json_epoch(value):
    if value is None:
        return 0
    if not re.fullmatch(JSON_NUMBER_PATTERN, text(value) or "") or math.isinf(
        float(text(value))
    ):
        return None
    return normalize_epoch_ms(int(float(text(value))))


def get_event_time(message):
    """Return the event time in epoch milliseconds, or None if the message is unparsable."""
    record = parse_json_object(message.payload)
    return None if record is None else parse_json_epoch(record.get("@timestamp"))


def parse_iso_time(value):
    pattern = r"(\d{4}-\d\d-\d\d)(T\d\d:\d\d:\d\d(?:\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?"
    if not isinstance(value, str) or not (
        match := re.fullmatch(pattern, value, re.ASCII)
    ):
        return None
    try:
        return to_epoch_ms(
            datetime.fromisoformat(
                match[1] + (match[2] or "T00:00:00") + (match[3] or "Z")
            )
        )
    except ValueError:
        return None


def text_time(value):
    has_date_and_time = isinstance(value, str) and len(value) >= 19 and value[10] == " "
    return parse_iso_time(f"{value[:10]}T{value[11:19]}") if has_date_and_time else None


def get_time_with_fallback(record):
    if record is None:
        return None
    value = next(
        (
            record[name]
            for name in ("text_time", "synced")
            if record.get(name) is not None
        ),
        JsonNumber(str(NOW_MS)),
    )
    return (
        valid_timestamp_or_none(int(parse_exact_number(value.text)))
        if isinstance(value, JsonNumber)
        else text_time(value)
    )


def sanitize_channel_name(value):
    cleaned = re.sub(r"[^a-zA-Z0-9._$-]", "", value or "")
    return "others" if cleaned in ("", ".", "..") else cleaned


def split_type_definition(definition):
    """Split a type into its name and arguments, e.g. ``map<string,int>`` into ``("map", ["string", "int"])``."""
    type_name, _, args_text = definition.replace(" ", "").partition("<")
    type_args, depth = [""], 0
    for character in args_text[:-1]:
        depth += (character in "<(") - (character in ">)")
        if character == "," and depth == 0:
            type_args.append("")
        else:
            type_args[-1] += character
    return type_name, type_args


def require(condition):
    if not condition:
        raise ValueError("does not fit")


def cast_value(value, definition):
    type_name, type_args = split_type_definition(definition)
    if value is None:
        return None
    if type_name == "struct":
        require(isinstance(value, dict))
        return {
            name: cast_value(value.get(name), dtype)
            for name, dtype in (arg.split(":", 1) for arg in type_args)
        }
    if type_name == "map":
        require(isinstance(value, dict))
        return {key: cast_value(item, type_args[1]) for key, item in value.items()}
    if type_name == "array":
        require(isinstance(value, list))
        return [cast_value(item, type_args[0]) for item in value]
    require(text(value) is not None)
    if type_name == "uniontype":
        compatible_types = {
            bool: ["boolean"],
            str: ["string"],
            JsonNumber: ["int", "bigint", "double"],
        }[type(value)]
        require(
            tags := [
                tag
                for tag, member_type in enumerate(type_args)
                if member_type in compatible_types
            ]
        )
        return tags[0], cast_value(value, type_args[tags[0]])
    return cast_primitive(value, type_name)


def cast_primitive(value, type_name):
    literal = text(value)
    if type_name in ("string", "boolean"):
        return literal if type_name == "string" else literal.lower() == "true"
    if type_name in ("int", "bigint"):
        require(isinstance(value, JsonNumber) or re.fullmatch("-?[0-9]+", literal))
        number = int(parse_exact_number(literal))
        limit = 2 ** (31 if type_name == "int" else 63)
        require(-limit <= number < limit)
        return number
    if type_name == "binary":
        require(isinstance(value, str) and re.fullmatch("([0-9a-fA-F]{2})*", value))
        return bytes.fromhex(value)
    if type_name == "timestamp":
        if isinstance(value, bool):
            return None
        require(
            isinstance(value, JsonNumber) or re.fullmatch(r".{10}[ T][0-9:.]+Z?", value)
        )
        ms = (
            valid_timestamp_or_none(int(parse_exact_number(literal)))
            if isinstance(value, JsonNumber)
            else parse_iso_time(value.replace(" ", "T"))
        )
        require(ms is not None)
        return ms
    require(re.fullmatch(JSON_NUMBER_PATTERN, literal))
    if type_name == "double":
        return float(literal)
    precision, scale = map(int, re.findall(r"\d+", type_name))
    require(
        abs(parse_exact_number(literal))
        < 10 ** (precision - scale) - Decimal("0.5").scaleb(-scale)
    )
    return parse_exact_number(literal).quantize(
        Decimal(1).scaleb(-scale), ROUND_HALF_UP
    )


def parse_typed_rows(message, definition):
    """Parse the payload into typed rows, or return None if it does not match the schema."""
    value = parsed(message.payload)
    objects = value if isinstance(value, list) else [value]
    try:
        require(all(isinstance(item, dict) for item in objects))
        return [cast_value(item, definition) for item in objects]
    except ValueError:
        return None


def cut(messages, max_bytes=math.inf, max_span=math.inf):
    """Split a shard's messages into batches by size or time span, yielding (messages, is_closed)."""
    batch = []
    total_bytes = 0
    min_ms = math.inf
    max_ms = -math.inf
    for message in messages:
        batch.append(message)
        total_bytes = total_bytes + len(message.payload)
        ms = message.broker_ms or 0
        min_ms, max_ms = min(min_ms, ms), max(max_ms, ms)
        if total_bytes >= max_bytes or max_ms - min_ms >= max_span:
            yield batch, True
            batch = []
            total_bytes = 0
            min_ms = math.inf
            max_ms = -math.inf
    if batch:
        yield batch, False


def filter_with_broker_time(messages):
    return [m for m in messages if (m.broker_ms or 0) > 0]


def iter_error_scores(messages):
    """Yield each message with the cumulative failure count and the error score after processing it."""
    score, failures = 0.0, 0
    for message in messages:
        failed = get_event_time(message) is None
        score = score + 1 if failed else score * 0.999
        failures = failures + failed
        yield message, failures, score
