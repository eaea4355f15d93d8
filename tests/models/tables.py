"""Reference models that compute the expected output of the decoding plans, dry runs and legacy file readers."""

import json
import re
from types import SimpleNamespace

from tests.models import encodings
from tests.models.archives import PAST_DAYS, event_day, summary
from tests.models.terms import (
    HOUR_MS,
    at,
    sanitize_channel_name,
    format_timestamp,
    cut,
    day_folder,
    normalize_epoch_ms,
    get_event_time,
    group_by,
    hour_folder,
    valid_timestamp_or_none,
    parse_iso_time,
    parse_json_epoch,
    parse_json_object,
    md5,
    size,
    span,
    split_type_definition,
    text,
    get_time_with_fallback,
    parse_typed_rows,
    filter_with_broker_time,
)


def explode_typed_rows(t, definition):
    return [
        ((*m.id, n), row)
        for m in t.messages()
        for n, row in enumerate(parse_typed_rows(m, definition) or [])
    ]


def json_orc_archive(t):
    definition = (
        "struct<id:string,user:bigint,ok:boolean,score:double,amount:decimal(12,2),digest:binary,seen:timestamp,"
        "tags:array<string>,context:struct<channel:string>>"
    )
    for key, row in explode_typed_rows(t, definition):
        digest = None if row["digest"] is None else row["digest"].hex()
        overrides = {"digest": digest, "context": at(row, "context", "channel")}
        yield *key, *(row | overrides).values()


def json_tables_by_topic(t):
    schemas = t.latest("orc")
    for topic, messages in group_by(t.messages(), lambda m: m.topic).items():
        schema = schemas.get(topic) or schemas["*"]
        parsed_messages = [parse_typed_rows(m, schema.definition) for m in messages]
        rows = [row for message_rows in parsed_messages for row in message_rows or []]
        for column in (
            field.partition(":")[0]
            for field in split_type_definition(schema.definition)[1]
        ):
            non_null_count = sum(row[column] is not None for row in rows)
            yield topic, column, schema.schema_id, len(
                rows
            ), non_null_count, parsed_messages.count(None)


def orc_rows_as_json(t):
    definition = "struct<id:string,user:bigint,ok:boolean,context:struct<channel:string>,ref:uniontype<bigint,string>>"
    for key, row in explode_typed_rows(t, definition):
        yield *key, json.dumps(
            row | {"ref": row["ref"] and row["ref"][1]},
            ensure_ascii=False,
            separators=(",", ":"),
        )


def json_map_and_union(t):
    for key, row in explode_typed_rows(
        t, "struct<counts:map<string,int>,ref:uniontype<bigint,string>>"
    ):
        map_keys = (
            None if row["counts"] is None else sorted(row["counts"], key=str.encode)
        )
        tag, value = row["ref"] or (None, None)
        map_values = map_keys and [row["counts"][map_key] for map_key in map_keys]
        yield *key, map_keys, map_values, tag, value if tag == 0 else None, (
            value if tag == 1 else None
        )


def get_framed_messages(t):
    return [
        m
        for m in t.messages("avro_log")
        if m.payload and m.topic not in t.latest("avro")
    ]


def iter_dated_orders(t):
    for m in get_framed_messages(t):
        order = encodings.framed_avro(
            m.payload, t.schemas("avro"), t.latest("avro").get(f"{m.topic}-value")
        )
        if order and (
            folder := day_folder(normalize_epoch_ms(order["timestamp"] or 0))
        ):
            yield SimpleNamespace(**vars(m), order=order, folder=folder)


def avro_parquet_archive(t):
    for m in iter_dated_orders(t):
        fields = map(
            m.order.get,
            ("order_id", "status", "quantity", "region", "coupon", "currency"),
        )
        lines = m.order.get("lines")
        totals = (
            (None, None)
            if lines is None
            else (len(lines), sum(line["cents"] for line in lines))
        )
        yield *m.id, int.from_bytes(m.payload[1:5]), m.folder, *fields, *totals


def avro_live_schema_archive(t):
    schemas = {schema.schema_id: schema for schema in t.schemas("avro")}
    for m in get_framed_messages(t):
        schema_id = int.from_bytes(m.payload[1:5])
        order = encodings.framed_avro(
            m.payload, schemas.values(), schemas.get(schema_id)
        )
        if order and (
            folder := day_folder(normalize_epoch_ms(order.get("timestamp") or 0))
        ):
            fields = map(
                order.get,
                ("order_id", "status", "quantity", "region", "coupon", "currency"),
            )
            yield *m.id, schema_id, folder, *fields, (
                len(order["lines"]) if "lines" in order else None
            )


def avro_split_archive(t):
    for key, rows in group_by(
        iter_dated_orders(t), lambda m: (*m.shard, m.order["region"], m.folder)
    ).items():
        if key[2] is not None:
            yield *key, *span(rows), sum(m.order["quantity"] for m in rows)


def avro_pinned_schema(t):
    pinned_schemas = {
        schema.subject: schema for schema in t.schemas("avro") if schema.version == 2
    }
    for m in get_framed_messages(t):
        order = encodings.framed_avro(
            m.payload, t.schemas("avro"), pinned_schemas.get(f"{m.topic}-value")
        )
        fields = ("order_id", "timestamp", "status", "quantity", "coupon", "currency")
        yield *m.id, bool(order), *map((order or {}).get, fields)


def schema_version_usage(t):
    framed_messages = (
        m for m in get_framed_messages(t) if len(m.payload) >= 5 and m.payload[0] == 0
    )
    for (topic, schema_id), rows in group_by(
        framed_messages, lambda m: (m.topic, int.from_bytes(m.payload[1:5]))
    ).items():
        versions = {
            s.schema_id: s.version
            for s in t.schemas("avro")
            if s.subject == f"{topic}-value"
        }
        is_latest = schema_id in versions and versions[schema_id] == max(
            versions.values()
        )
        last_seen = max(
            (m.broker_ms for m in rows if m.broker_ms is not None), default=None
        )
        yield topic, schema_id, versions.get(schema_id), is_latest, len(rows), len(
            {m.shard for m in rows}
        ), last_seen


def bare_avro_archive(t):
    schemas = t.latest("avro")
    for m in t.messages("avro_log"):
        reading = m.topic in schemas and encodings.bare_avro(
            m.payload, schemas[m.topic]
        )
        if reading and (ms := parse_iso_time(reading["read_at"])) is not None:
            yield *m.id, day_folder(ms), ms, reading["meter"], reading["kwh"], reading[
                "estimated"
            ]


def build_trip_row(message, trip, ms, audit_field):
    return (
        *message.id,
        day_folder(ms),
        ms,
        *map(
            trip.get,
            ("trip_id", "climb_m", "distance_km", "stops", audit_field, "mode"),
        ),
    )


def protobuf_parquet_archive(t):
    for m in t.messages("proto_log"):
        trip = m.topic != "trips.partner" and encodings.binary_trip(m.payload)
        if (
            trip
            and (ms := valid_timestamp_or_none(trip["recorded_ms"] or 0)) is not None
        ):
            yield build_trip_row(m, trip, ms, "origin")


def json_protobuf_archive(t):
    for m in t.messages("proto_log"):
        trip = m.topic == "trips.partner" and (
            encodings.json_trip(m.payload) or encodings.binary_trip(m.payload)
        )
        if trip and (ms := normalize_epoch_ms(trip["timestamp"])) is not None:
            yield build_trip_row(m, trip, ms, "recorded_ms")


def thrift_parquet_archive(t):
    for m in t.messages("thrift_log"):
        call = encodings.service_call(m.payload)
        if call and (ms := normalize_epoch_ms(call.pop("timestamp"))) is not None:
            yield *m.id, hour_folder(ms), ms, *call.values()


def thrift_compact_archive(t):
    for m in t.messages("thrift_compact_log"):
        call = encodings.service_call(m.payload, encodings.compact_fields)
        if call and (ms := normalize_epoch_ms(call.pop("timestamp"))) is not None:
            yield *m.id, day_folder(ms), ms, *call.values()


def typed_catalog_tables(t):
    schemas, archived_rows = t.latest("orc"), []
    for m in filter(event_day, t.messages()):
        definition = (schemas.get(m.topic) or schemas["*"]).definition
        nested_columns = {
            field.partition(":")[0]
            for field in split_type_definition(definition)[1]
            if "<" in field
        }
        archived_rows += [
            (("orc", m.topic, event_day(m)), nested_columns, row)
            for row in parse_typed_rows(m, definition) or []
        ]
    for group in ("parquet", "avro"):
        archived_rows += [
            ((group, m.topic, m.folder), {"lines"}, m.order)
            for m in iter_dated_orders(t)
        ]
    for (group, topic, folder), rows in group_by(
        archived_rows, lambda row: row[0]
    ).items():
        _, nested_columns, first_row = rows[0]
        for column in first_row if folder in PAST_DAYS else ():
            values = [row[column] for *_, row in rows if row[column] is not None]
            yield group, topic, folder[3:], column, len(rows), len(values), (
                None if column in nested_columns else len(set(values))
            )


def msgpack_to_table(t):
    field_types = {
        "device": [str],
        "battery": [int],
        "charging": [bool],
        "celsius": [float, int],
        "note": [str],
    }
    for m in t.messages("msgpack_log"):
        record = encodings.msgpack_map(m.payload)
        is_valid = record is not None and all(
            type(record.get(name)) in (*field_types[name], type(None))
            for name in field_types
        )
        is_valid = is_valid and (record.get("battery") or 0) < 2**63
        yield *m.id, is_valid, *(
            record.get(name) if is_valid else None for name in field_types
        )


def select_topics(t):
    for topic, rows in group_by(t.messages(), lambda m: m.topic).items():
        matches = {
            "filter": re.fullmatch(r"app\.events|web\..*", topic),
            "blacklist": not re.fullmatch(r"test\..*|.*\.retry", topic),
            "list": topic in ("billing.charges", "webhooks"),
        }
        yield from (
            (selector, topic, len({m.shard for m in rows}), len(rows), size(rows))
            for selector in matches
            if matches[selector]
        )


def nested_json_time(t):
    for m in t.messages():
        if (record := parse_json_object(m.payload)) is None:
            yield *m.id, None, None
        else:
            nested_ms = (
                parse_json_epoch(at(record, "meta", "created"))
                if isinstance(record.get("meta"), dict | None)
                else None
            )
            yield *m.id, nested_ms, parse_json_epoch(record.get("meta.created"))


def thrift_i32_time(t):
    for m in t.messages("thrift_log"):
        seconds = encodings.thrift_field(m.payload, 5, 8)
        yield *m.id, seconds and seconds * 1000, day_folder(seconds and seconds * 1000)


def protobuf_first_field_time(t):
    for m in t.messages("proto_log"):
        if m.topic != "trips.partner":
            ms = normalize_epoch_ms(encodings.second_varint(m.payload))
            yield *m.id, ms, day_folder(ms)


def zoned_minute_folders(t):
    event_times = ((m.topic, get_event_time(m)) for m in t.messages() if event_day(m))
    folders = group_by(
        event_times,
        lambda row: (
            row[0],
            format_timestamp(row[1], "day=%Y/%m/%d/h=%H/m=%M", "America/New_York"),
        ),
    )
    return [
        (*key, len(rows), min(rows)[1], max(rows)[1]) for key, rows in folders.items()
    ]


def tenant_folders(t):
    for m in t.messages():
        record = parse_json_object(m.payload)
        tenant = text(at(record, "data", "tenant"))
        event_type = text(at(record, "type"))
        ms = get_time_with_fallback(record)
        event_type = (
            text(at(record, "legacy_type")) if event_type is None else event_type
        )
        if ms is None or {tenant, event_type} & {None, "", ".", ".."}:
            yield *m.id, None, None, None, None
        else:
            yield *m.id, tenant, event_type, format_timestamp(
                ms, "%Y-%m-%d"
            ), sanitize_channel_name(text(at(record, "context", "channel")))


def assign_batches(t):
    def label_messages(batches):
        return {
            m.id: (batch[0].msg_offset, is_closed)
            for batch, is_closed in batches
            for m in batch
        }

    for messages in t.shards().values():
        by_size = label_messages(cut(messages, max_bytes=10_000))
        by_span = label_messages(
            cut(filter_with_broker_time(messages), max_span=HOUR_MS)
        )
        yield from (
            (*m.id, *by_size[m.id], *by_span.get(m.id, (None, None))) for m in messages
        )


def iter_legacy_records(t, *extensions):
    """Yield (file, records) for each legacy file with one of the given extensions.

    ``records`` is a list of (offset, key, broker time, payload) tuples, or None if the file is corrupt.
    """
    for file in sorted(t.files(table="legacy_files"), key=lambda f: f.path):
        if file.extension == ".seq" and ".seq" in extensions:
            yield file, encodings.sequence_file(file.content)
        elif file.extension in extensions:
            lines = encodings.text_file(file.content, file.extension)
            yield file, lines and [
                (file.batch_offset + n, b"", None, line) for n, line in enumerate(lines)
            ]


def build_numbered_rows(file, records, num_columns, columns):
    if records is None:
        return [(file.path, -1, *[None] * num_columns)]
    return [(file.path, n, *columns(n, record)) for n, record in enumerate(records)]


def read_sequence_files(t):
    for file, records in iter_legacy_records(t, ".seq"):
        yield from build_numbered_rows(
            file, records, 4, lambda _, r: (r[0], r[1].hex(), r[2], md5(r[3]))
        )


def read_text_files(t):
    for file, records in iter_legacy_records(t, ".log", ".gz", ".rs"):
        yield from build_numbered_rows(
            file, records, 3, lambda _, r: (r[0], len(r[3]), md5(r[3]))
        )


def read_avro_files(t):
    for file in t.files(table="legacy_files"):
        if file.extension == ".avro":
            start = file.batch_offset
            readings = encodings.avro_file(file.content)
            yield from build_numbered_rows(
                file,
                readings,
                5,
                lambda n, reading, start=start: (start + n, *reading.values()),
            )


def migrate_legacy_archive(t):
    deduplicated = {}
    for file, records in iter_legacy_records(t, ".seq", ".log", ".gz", ".rs"):
        for offset, _, _, payload in records or []:
            deduplicated.setdefault(
                (file.shard, offset),
                SimpleNamespace(shard=file.shard, msg_offset=offset, payload=payload),
            )
    return summary(deduplicated.values(), lambda m: event_day(m) or "quarantine")
