"""Reference models that compute the expected output of the archiving plans."""

import hashlib
import math
import re
import zlib

from tests.models import encodings
from tests.models.terms import (
    BINARY_LOGS,
    DAY_MS,
    HOUR_MS,
    LOGS,
    NOW_MS,
    at,
    sanitize_channel_name,
    format_timestamp,
    cut,
    day_folder,
    normalize_epoch_ms,
    get_event_time,
    group_by,
    hour_folder,
    parse_iso_time,
    parse_json_object,
    md5,
    offset_folder,
    size,
    span,
    text,
    text_time,
    get_time_with_fallback,
    filter_with_broker_time,
)

PAST_DAYS = [day_folder(NOW_MS - n * DAY_MS) for n in range(1, 11)]


def group_by_folder(messages, folder_fn):
    """Group messages by shard and output folder, dropping those with no folder."""
    return [
        item
        for item in group_by(messages, lambda m: (*m.shard, folder_fn(m))).items()
        if item[0][-1] is not None
    ]


def summary(messages, folder_fn):
    return [
        (*key, *span(rows), size(rows))
        for key, rows in group_by_folder(messages, folder_fn)
    ]


def get_payload_digests(messages, folder_fn):
    return [
        (*m.id, folder, md5(m.payload)) for m in messages if (folder := folder_fn(m))
    ]


def event_day(message):
    return day_folder(get_event_time(message))


def iso_day(message):
    return day_folder(parse_iso_time(at(parse_json_object(message.payload), "time")))


def format_local_date(ms):
    return format_timestamp(ms, "%Y-%m-%d", "Asia/Kolkata")


def backup_archive(t):
    return [
        (log, *row) for log in LOGS for row in summary(t.messages(log), offset_folder)
    ]


def broker_time_archive(t):
    for log in BINARY_LOGS:
        yield from (
            (log, *row)
            for row in summary(
                t.messages(log),
                lambda m: day_folder(normalize_epoch_ms(m.broker_ms or 0)),
            )
        )


def keyed_sequence_archive(t):
    return [(*m.id, m.msg_key.hex(), m.broker_ms, md5(m.payload)) for m in t.messages()]


def mixed_codec_archive(t):
    codecs = {
        "app.": "lz4",
        "web.": "snappy",
        "ads.": "deflate",
        "billing.": "bzip2",
        "": "gzip",
    }
    for key, rows in group_by_folder(t.messages(), offset_folder):
        codec = next(codecs[prefix] for prefix in codecs if key[0].startswith(prefix))
        payloads = [m.payload for m in rows]
        for file_format, records in (
            ("sequence", payloads),
            ("text", b"\n".join(payloads).split(b"\n")),
        ):
            yield file_format, *key, codec, len(records), sum(map(len, records)), sum(
                map(zlib.crc32, records)
            )


def separate_stores_archive(t):
    for (topic, folder), rows in group_by(
        filter(event_day, t.messages()), lambda m: (m.topic, event_day(m))
    ).items():
        store = f"lake1-{topic}" if folder < "dt=2024-11-01" else "lake2"
        is_finalized = folder in PAST_DAYS
        yield store, topic, folder, len(rows), size(rows), is_finalized, len(
            rows
        ) * is_finalized


def delimited_text_archive(t):
    for name, delimiter in (("newline", b"\n"), ("separator", b"\x1e"), ("none", b"")):
        for key, rows in group_by_folder(t.messages(), offset_folder):
            content = b"".join(m.payload + delimiter for m in rows)
            yield name, *key, len(rows), len(content), (
                content.count(delimiter) if delimiter else None
            )


def arrival_offset_archive(t):
    committed_offsets = t.counts("reload")

    def get_folder(m):
        hour = (
            "dt=2024-11-04/hr=23"
            if m.msg_offset < committed_offsets.get(m.shard, 0)
            else "dt=2024-11-05/hr=06"
        )
        return f"{hour}/{offset_folder(m)}"

    return [
        (*key, *span(rows)) for key, rows in group_by_folder(t.messages(), get_folder)
    ]


def json_daily_archive(t):
    return summary(t.messages(), lambda m: event_day(m) or "quarantine")


def json_hourly_archive(t):
    return get_payload_digests(t.messages(), lambda m: hour_folder(get_event_time(m)))


def thrift_daily_archive(t):
    return get_payload_digests(
        t.messages("thrift_log"),
        lambda m: day_folder(
            normalize_epoch_ms(encodings.thrift_field(m.payload, 1, 10))
        ),
    )


def msgpack_daily_archive(t):
    def get_folder(m):
        value = at(encodings.msgpack_map(m.payload), "@timestamp")
        is_number = type(value) in (int, float) and math.isfinite(value)
        is_int_string = isinstance(value, str) and re.fullmatch("[+-]?[0-9]+", value)
        return (
            day_folder(normalize_epoch_ms(int(value)))
            if is_number or is_int_string
            else None
        )

    return get_payload_digests(t.messages("msgpack_log"), get_folder)


def iso_daily_archive(t):
    return [
        (*m.id, parse_iso_time(parse_json_object(m.payload)["time"]), iso_day(m))
        for m in t.messages()
        if iso_day(m)
    ]


def date_pattern_archive(t):
    def get_folder(m):
        ms = text_time(parse_json_object(m.payload).get("text_time"))
        return (
            "dt=1970-01-01" if ms is None else format_timestamp(ms, "yr=%Y/mo=%m/dy=%d")
        )

    return summary(
        (m for m in t.messages() if parse_json_object(m.payload) is not None),
        get_folder,
    )


def access_log_archive(t):
    def get_folder(m):
        match = re.search(rb"^[^ ]+ [^ ]+ ([^ ]+) .*$", m.payload)
        return (
            day_folder(normalize_epoch_ms(int(match[1])))
            if match and re.fullmatch(rb"[+-]?[0-9]+", match[1])
            else None
        )

    for key, rows in group_by_folder(t.messages("text_log"), get_folder):
        content = b"".join(m.payload + b"\n" for m in rows)
        yield *key, len(content), content.count(b"\n")


def split_by_type_archive(t):
    for m in t.messages():
        event_type = text(at(parse_json_object(m.payload), "type"))
        if (
            event_day(m)
            and at(parse_json_object(m.payload), "@timestamp") is not None
            and event_type not in (None, "", ".", "..")
        ):
            yield *m.id, event_type, event_day(m)


def mapped_prefix_archive(t):
    prefixes = {
        "session_summary": "summary",
        "day_summary": "summary",
        "purchase": "money",
        "refund": "money",
    }
    for m in t.messages():
        event_type = text(at(parse_json_object(m.payload), "type"))
        ms = get_time_with_fallback(parse_json_object(m.payload))
        yield *m.id, (
            "raw/1970-01-01"
            if None in (event_type, ms)
            else f"{prefixes.get(event_type, 'raw')}/{format_local_date(ms)}"
        )


def channel_archive(t):
    for m in t.messages():
        record = parse_json_object(m.payload)
        channel = text(at(record, "context", "channel"))
        ms = get_time_with_fallback(record)
        channel_name = sanitize_channel_name(
            text(at(record, "dimensions", "channel")) if channel is None else channel
        )
        yield *m.id, (
            "1970-01-01" if ms is None else f"{channel_name}/{format_local_date(ms)}"
        )


def custom_router_archive(t):
    def get_folder(m):
        parts = m.payload.split(b'"', 2)
        if len(parts) == 3 and re.match(rb" [0-9]{3} ", parts[2]):
            return f"status={chr(parts[2][1])}xx/{offset_folder(m)}"
        return None

    return get_payload_digests(t.messages("text_log"), get_folder)


def transformed_archive(t):
    for m in t.messages():
        if not m.payload or at(parse_json_object(m.payload), "type") == "heartbeat":
            yield *m.id, "filtered", None, None
        elif event_day(m):
            yield *m.id, "written", event_day(m), (
                hashlib.sha256(m.msg_key).hexdigest() if m.msg_key else ""
            )
        else:
            yield *m.id, "quarantined", None, None


def deterministic_archive(t):
    for messages in t.shards().values():
        batch_offset = messages[0].msg_offset
        for batch, is_closed in cut(
            filter(event_day, filter_with_broker_time(messages)), 100_000, 36 * HOUR_MS
        ):
            for (topic, partition_no, folder), rows in group_by_folder(
                batch if is_closed else [], event_day
            ):
                yield f"{topic}/{folder}/1_{partition_no}_{batch_offset:020d}", *span(
                    rows
                )
            batch_offset = batch[-1].msg_offset + 1


def iter_daily_files(t):
    """Yield (topic/day directory, partition number, batch offset, messages) for each output file."""
    for batch in group_by(
        t.messages(), lambda m: (m.shard, m.msg_offset // 400_000)
    ).values():
        for (topic, partition_no, folder), rows in group_by_folder(batch, event_day):
            yield f"{re.sub('^_', '%5F', topic)}/{folder}", partition_no, batch[
                0
            ].msg_offset, rows


def size_age_rolling_archive(t):
    for directory, partition_no, batch_offset, rows in iter_daily_files(t):
        path = f"{directory}/1_{partition_no}_{batch_offset:020d}.parquet"
        yield path, *rows[0].shard, event_day(rows[0]), batch_offset, *span(rows), size(
            rows
        )


def templated_archive(t):
    for directory, partition_no, batch_offset, rows in iter_daily_files(t):
        lake = "lake2" if event_day(rows[0]) >= "dt=2024-11-01" else "lake1"
        yield f"{md5(directory.encode())[:4]}/{lake}/{directory}/20241105-{partition_no}-{batch_offset:020d}.parquet", *span(
            rows
        )


def archive_accounts(t):
    for shard, rows in group_by(transformed_archive(t), lambda row: row[:2]).items():
        counts = [
            sum(row[3] == outcome for row in rows)
            for outcome in ("written", "quarantined", "filtered")
        ]
        yield *shard, rows[-1][2] + 1, *counts, counts[0], True


def reject_reasons(t):
    reasons = (
        "the time is missing, malformed or outside the years 1 to 9999",
        "payload is no JSON object",
    )
    rejected = (m for m in t.messages() if not event_day(m))
    return [
        (*key, *span(rows))
        for key, rows in group_by_folder(
            rejected, lambda m: reasons[parse_json_object(m.payload) is None]
        )
    ]


def simulate_consume(messages, start, committed_offset):
    """Simulate consuming a shard from offset ``start``.

    Return (new committed offset, written count, quarantined count, day folder of each message).
    """
    days = [event_day(m) for m in messages if m.msg_offset >= (start or 0)]
    return (
        messages[-1].msg_offset + 1 if days else committed_offset,
        len(days) - days.count(None),
        days.count(None),
        days,
    )


def resume_archive(t):
    committed_offsets = t.counts("reload")
    shards = t.shards()
    for shard in committed_offsets | shards:
        *result, days = simulate_consume(
            shards.get(shard, []),
            committed_offsets.get(shard),
            committed_offsets.get(shard),
        )
        yield *shard, committed_offsets.get(shard), *result, len(set(days) - {None})


def reset_and_reload(t):
    for group in set(t.groups()) - {"daily"}:
        yield from (
            (group, *shard, offset, offset, 0, 0)
            for shard, offset in t.counts(group).items()
        )
    committed_offsets = t.counts("daily")
    shards = t.shards()
    for shard in committed_offsets | shards:
        resume_offset = (
            None
            if shard[0] == "web.visits" or shard == ("app.events", 0)
            else committed_offsets.get(shard)
        )
        *result, _ = simulate_consume(
            shards.get(shard, []), resume_offset, resume_offset
        )
        if result[0] is not None:
            yield "daily", *shard, committed_offsets.get(shard), *result


def generation_upgrade(t):
    committed_offsets = t.counts("reload")
    generations = group_by(
        t.messages(),
        lambda m: 1 if m.msg_offset < committed_offsets.get(m.shard, 0) else 2,
    )
    for generation, messages in generations.items():
        folders = group_by_folder(messages, event_day if generation == 1 else iso_day)
        yield from ((generation, *key, *span(rows)) for key, rows in folders)


def two_group_archive(t):
    for shard, messages in t.shards().items():
        if not shard[0].startswith("test."):
            end_offset, written, quarantined, days = simulate_consume(messages, 0, None)
            yield "backup", *shard, len(messages), 0, len(
                set(map(offset_folder, messages))
            ), end_offset
            yield "partition", *shard, written, quarantined, len(
                set(days) - {None}
            ), end_offset


def quarantine_replay(t):
    def recover_event_day(m):
        raw_timestamp = m.payload.partition(b"&timestamp=")[2].partition(b"&")[0]
        if m.payload.startswith(b"id=") and raw_timestamp.isdigit():
            return day_folder(normalize_epoch_ms(int(raw_timestamp)))
        return day_folder(
            parse_iso_time(at(parse_json_object(m.payload), "@timestamp"))
        )

    folders = group_by(
        t.messages(),
        lambda m: (m.topic, event_day(m) or recover_event_day(m) or "quarantine"),
    )
    for key, rows in folders.items():
        yield *key, len(rows), (
            0 if key[1] == "quarantine" else sum(not event_day(m) for m in rows)
        )
