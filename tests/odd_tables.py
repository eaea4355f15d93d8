"""Generate small edge-case tables. All data, including the deliberately corrupted rows, is synthetic."""

import gzip
import random
import struct
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.models.terms import (
    BINARY_LOGS,
    DAY_MS,
    HOUR_MS,
    NOW_MS,
    UNIX_EPOCH,
    format_timestamp,
)

START = NOW_MS - 7 * DAY_MS
SHARDS = {
    ("app.events", 0): (9_999_900, 330),
    ("app.events", 1): (2**32 - 20, 60),
    ("billing.charges", 7): (0, 90),
    ("device.status", 0): (19_999_990, 90),
    ("web.visits", 2): (5, 30),
    ("_private", 0): (3, 12),
    ("test.scratch", 0): (1, 5),
    ("app.events.retry", 0): (2**62, 5),
}

# Whitespace-separated JSON literals that occasionally replace each field's normal value.
EDGE_CASE_VALUES = {
    "@timestamp": '''null true "" {} [] -1 -0.9 1e30 1e999 999999999999999 253402300799 253402300800 -62135500000
        9223372036854775807 1730500000123456789 "1730500000123456" 1.7305E12 "1730500000.5" "+1730500000" "017"
        "2024-11-01T03:04:05Z" "0x10" "NaN" "1730500000d"''',
    "time": '''null 5 "2024-11-01" "2024-11-01+13:45" "2024-11-01-23:59" "2024-02-30" "2024-11-01T24:00:00" "10:11:12"
        "2024-11-01T23:59:59.999999999999-01:00" "1969-12-31T23:59:59.9995Z" "2024-11-01T10:11" "0000-01-01"
        "2024-11-01T10:11:12Z\\n" "0099-03-04" "2024-10-06T02:15:00"''',
    "text_time": '''null true {} 0 -1.5 1e30 "1730500000000" "2024-02-30\\u002010:00:00" "2024-11-01\\u002023:59:599"
        "2024-10-06\\u002002:15:00\\n+09" "2024-11-01\\u002024:00:00" "2024-11-1\\u002001:02:03"
        "0000-01-01\\u002000:00:00"''',
    "type": f'''null {{}} [] true 1.50 -0 2E3 "" "." ".." "..." "_x" ".x" "a/b" "a%2Fb" "a+b" "a\\u0020b" "k=v" "*"
        "{{a}}" "heartbeat" "purchase" "Purchase" "day_summary" "x._COPYING_" "検索"
        "{"長" * 90}" "{"長" * 91}" "a\\"b\\\\" "\\u0000"
        "a:b" "~"''',
    "context": '''null "web" [] {} {"channel":null} {"channel":1.10} {"channel":"_a"} {"channel":".b"} {"channel":"é.."}
        {"channel":"a","channel":"b"} {"channel":{}} "{\\"channel\\":\\"x\\"}"
        {"channel":"\\u001f\\\\u001F\\t\\u007f"} ""''',
    "meta": '''null 1 "" [] {} {"created":null} {"created":"1730500000"} {"created":[]} "{\\"created\\":1}"''',
    "meta.created": '''null 1730500000 "soon"''',
    "data": """null {"tenant":1.0} {"tenant":".."} {"tenant":"a/b"} {"tenant":false}""",
    "legacy_type": """"old" "" 7""",
    "dimensions": """{"channel":"kiosk\\u00202"} {"channel":""}""",
    "id": '''null 1.0 1e2 false "" "\\"" "\\\\" "\\u0022\\u0020" "🛰"''',
    "user": """null "007" "-0" -0.5 1.5e3 1e-999 9007199254740993 9007199254740993.9 9223372036854775807
        -9223372036854775808.9 9223372036854775808 "1.0" "+1" 1e999999999 1e-999999999""",
    "ok": '''null "tRuE" "yes" 1 [] "true\\u0020"''',
    "score": """null 1e-320 "2.5E3" 3 -1e999 "Infinity" "1.5f" true""",
    "amount": """null 0.005 -0.005 "1.004999999999999999999" 1.004999999999999999999 9999999999.994 9999999999.995
        1e2 1e-99""",
    "digest": """null "" "aBcD" "abc" 12""",
    "seen": '''null true 0 1730500000123.9 "2024-10-06\\u002002:15:00" "2024-11-01T10:11:12.123456789Z"
        "2024-11-01" 1e30
        "1960-01-02T03:04:05.678" -1 -1500 "2024-02-30T00:00:00"''',
    "tags": '''null [] [null,1.50,true,"","a\\"b"] [[]] "x" ""''',
    "counts": '''null {} {"b":1,"B":"2","é":null,"b":3,"":4.9} {"a":"x","a":1} {"a":2147483648} [] ""''',
    "ref": """null 12 "12" 1.9 "" true 1e30 {}""",
}
EDGE_CASE_PAYLOADS = [
    *(None, b"", b" ", b"null", b"7", b'"x"', b"{}", b"{},{}", b"{}{}"),
    *(b"[]", b"[null]", b"[{},1]", b'[{},""]', b"[[{}]]"),
    *(
        b"{} x",
        b"{}]",
        b"[{}],[{}]",
        b"{'a':1}",
        b'{"a":NaN}',
        b'{"a":01}',
        b'{"a":1,}',
        b"{1.5:2}",
        b'{"a":"\t"}',
    ),
    *(b'{"a":"\\q"}', b'{"id":"x\\q,"b":1}', b'{"a":"b\\1.5}', b'{"a":[1'),
    *(b'{"a":"\xff"}', b"\xef\xbb\xbf{}", b"\x1e\r\n"),
    *(
        b'\n {"@timestamp":"x",\r\n"@timestamp":1730500000}\n',
        b'{"\\u0040timestamp":1730500000}',
        b'{"@Timestamp":1}',
    ),
    *(
        b'],"values":[{"@timestamp":1730419200}',
        b'],"values":[{},{"@timestamp":1730419200}',
        b'{}],"x":[1',
    ),
    *(
        b'{},{"payload mark":"1"}]}',
        b' [{"id":"a"}, {"id":"b","user":2}]',
        b"id=1&timestamp=1730500000",
    ),
    *(b"id=\n&timestamp=1730500000000&x", b"id=1&timestamp=x&timestamp=1"),
    *(b"id=1&timestamp=1\n", b"id=&timestamp=" + b"9" * 19),
]
EDGE_CASE_LINES = [
    *(None, b"", b"a b 1730500000 c\n", b"a b 1730500000 c\n\n"),
    *(b"a\nb c +1730500000 \r\xc2\x85\xe2\x80\xa8", b"a  b 1 c"),
    *(
        b'\xef\xbb\xbfa \xe9 -1 "\xf0\n" 503 ',
        b"a b 1730500000",
        b"a b \xd9\xa1 c",
        b'a b 99999999999999999999 "" 20 ',
    ),
]
# A trip with a valid timestamp, but with audit.recorded set to 300,000,000,000 seconds.
FAR_FUTURE_TRIP = bytes.fromhex("08 80b490b906  32 09 0a07 08 80f092cbdd08")
EDGE_CASE_PATHS = """_SUCCESS daily/_SUCCESS daily/app.events/_SUCCESS daily/app.events/1_0_0 daily//dt=2024-10-31/1_0_0
    /daily/app.events/dt=2024-10-31/1_0_0 other/t/a/b/01_002_3_x.y other/t/a/1_2_3.tar.gz other/t/a/1_2_3. other/t/a/1_2
    other/t/a/1_2_9223372036854775808 other/t/dt=2024-02-30/dt=2024-11-01/1_2_3 other/t/xdt=2024-11-01/1_2_3
    other/t/é%2F/1_2_3_ other/t/a/.1_2_3.crc other/t/a/x_SUCCESS other/t/a/_SUCCESS other/t/ab/1_2_3""".split()


def write_edge_case_tables(output_dir, sample_dir):
    rng = random.Random(7)
    log = list(_generate_json_log(rng))
    records = list(_generate_records(rng, log))
    tables = {
        "json_log": log,
        "text_log": [
            _make_message(rng, ("edge.access", 0), n, line, START)
            for n, line in enumerate(EDGE_CASE_LINES)
        ],
        **{
            name: list(
                _generate_corrupted_messages(rng, _read_sample_table(sample_dir, name))
            )
            for name in BINARY_LOGS
        },
        "payload_schemas": _read_sample_table(sample_dir, "payload_schemas"),
        "offset_commits": list(_commits(rng, log)),
        "archive_records": records,
        "archive_listing": list(_generate_listing(rng, log, records)),
        "legacy_files": list(
            _generate_legacy_files(rng, _read_sample_table(sample_dir, "legacy_files"))
        ),
        "thrift_compact_log": list(
            _generate_corrupted_messages(
                rng, _read_sample_table(sample_dir, "thrift_compact_log")
            )
        ),
    }
    for topic in ("trips.partner", "trips.own"):
        tables["proto_log"].append(
            _make_message(rng, (topic, 99), 0, FAR_FUTURE_TRIP, START)
        )
    for name, rows in tables.items():
        if name.endswith(("_log", "_commits")):
            rows = rows + rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        table = pa.Table.from_pylist(
            rows, pq.read_schema(f"{sample_dir}/{name}.parquet")
        )
        (output_dir / f"{name}.parquet").mkdir()
        for part, half in enumerate((table[: len(rows) // 2], table[len(rows) // 2 :])):
            pq.write_table(
                half, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )


def _read_sample_table(sample_dir, name):
    return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


def _to_datetime(ms):
    return None if ms is None else UNIX_EPOCH + timedelta(milliseconds=ms)


def _make_message(rng, shard, offset, payload, ms):
    headers = [
        None,
        [],
        [
            {"header_key": "k", "header_value": None},
            {"header_key": None, "header_value": b"\xff"},
        ],
    ]
    return {
        "topic": shard[0],
        "partition_no": shard[1],
        "msg_offset": offset,
        "msg_key": rng.choice([None, b"", b"key", b"\x00\xff" * 200]),
        "payload": payload,
        "broker_ts": _to_datetime(
            rng.choice(
                [ms] * 40 + [None, 0, -1500, ms // 1000, ms - 2 * DAY_MS, 9 * 10**11]
            )
        ),
        "headers": rng.choice(headers),
        "ms": ms,
    }


def _generate_json_log(rng):
    edge_cases = [
        {name: value}
        for name, values in EDGE_CASE_VALUES.items()
        for value in values.split()
    ] * 2 + EDGE_CASE_PAYLOADS
    rng.shuffle(edge_cases)
    for shard, (offset, count) in SHARDS.items():
        for n in range(count):
            ms = START + (n + 1) * (7 * DAY_MS - 2 * HOUR_MS) // count
            fields = {
                "id": f'"m{n}"',
                "@timestamp": ms - rng.choice([0, 5, HOUR_MS, 0, 0, 0, 3 * DAY_MS]),
                "time": format_timestamp(ms, '"%Y-%m-%dT%H:%M:%SZ"'),
                rng.choice(["text_time", "synced", "note"]): format_timestamp(
                    ms, '"%Y-%m-%d %H:%M:%S"'
                ),
                "type": '"refund"',
                "data": '{"tenant":"t"}',
                "filler": f'"{"x" * rng.choice([1, 200, 900, 900, 11_000])}"',
            }
            in_failure_burst = shard == ("app.events", 0) and 20 <= n < 75
            edge_case = (
                edge_cases.pop()
                if edge_cases and (75 if count > 300 else 0) <= n < count - 4
                else {}
            )
            json_body = isinstance(edge_case, dict) and ",".join(
                f'"{name}":{value}' for name, value in (fields | edge_case).items()
            )
            payload = (
                b"?"
                if in_failure_burst
                else f"{{{json_body}}}".encode() if json_body else edge_case
            )
            yield _make_message(rng, shard, offset, payload, ms)
            offset += rng.choice([1] * 12 + [2, 70])


def _generate_corrupted_messages(rng, rows):
    for row in {
        (r["topic"], r["partition_no"], r["msg_offset"]): r
        for r in rng.sample(rows, 150)
    }.values():
        payload = row["payload"] or b""
        truncated = payload[: rng.randrange(len(payload) + 1)]
        with_other_schema_id = (
            b"\x00"
            + struct.pack(">I", rng.choice([11, 21, 270, 301, 2**32 - 1]))
            + payload[5:]
        )
        corrupted = [
            None,
            truncated,
            truncated,
            payload + b"\xff",
            *[with_other_schema_id] * row["topic"].startswith("orders"),
        ]
        yield row | {"payload": rng.choice([payload] * 6 + corrupted)}


def _commits(rng, log):
    for group in ("backup", "daily", "hourly", "minutely", "reload"):
        commits = [
            (("gone", 0), 9, START - DAY_MS),
            (("web.visits", 2), 1, START),
            (("web.visits", 9), 4, NOW_MS + 1),
        ]
        for shard in [*list(SHARDS)[:4], *list(SHARDS)[5:]]:
            messages = [m for m in log if (m["topic"], m["partition_no"]) == shard]
            consumed = messages[
                : (
                    len(messages) // 2
                    if group == "reload"
                    else len(messages) - rng.randrange(3)
                )
            ]
            for m in [consumed[-1], *rng.choices(consumed, k=6)]:
                offset_overshoot = 99 * (shard[0] == "test.scratch")
                ms = rng.choice([m["ms"], m["ms"] // HOUR_MS * HOUR_MS, NOW_MS])
                commits.append((shard, m["msg_offset"] + 1 + offset_overshoot, ms))
        for (topic, partition_no), next_offset, ms in commits:
            yield {
                "consumer_group": group,
                "topic": topic,
                "partition_no": partition_no,
                "next_offset": next_offset,
            } | {"committed_at": _to_datetime(ms)}


def _file(rng, root, m, folder):
    batch_offset = (
        m["msg_offset"]
        // (16 if root == "backup" else 24)
        * (16 if root == "backup" else 24)
    )
    suffix = rng.choice([""] * 9 + ["_retry.gz"])
    return f"{root}/{m['topic']}/{folder}/{rng.choice([1] * 9 + [2])}_{m['partition_no']}_{batch_offset:020d}{suffix}"


def _generate_records(rng, log):
    record_counts = {}
    for m in log:
        folders = {
            "backup": f"offset={m['msg_offset'] // 10**7 * 10**7}",
            "daily": format_timestamp(m["ms"], "dt=%Y-%m-%d"),
        }
        for root, folder in folders.items() if m["topic"] != "device.status" else []:
            for _ in range(rng.choice([1] * 12 + [0, 2, 3])):
                path = rng.choice(
                    [_file(rng, root, m, folder)] * 60 + [f"{root}/stray"]
                )
                record_counts[path] = record_counts.get(path, 0) + 1
                payload = rng.choice([m["payload"] or b""] * 15 + [b"{}"])
                yield m | {
                    "path": path,
                    "record_no": record_counts[path] - 1,
                    "payload": payload,
                }


def _generate_listing(rng, log, records):
    mtimes = dict.fromkeys(EDGE_CASE_PATHS, NOW_MS) | {
        record["path"]: record["ms"] for record in records
    }
    layouts = {
        "daily": "dt=%Y-%m-%d",
        "hourly": "dt=%Y-%m-%d/hr=%H",
        "minutely": "dt=%Y-%m-%d/hr=%H/min=%M",
    }
    for m in log:
        for depth, (root, layout) in enumerate(layouts.items(), start=1):
            mtimes[_file(rng, root, m, format_timestamp(m["ms"], layout))] = m["ms"]
            if (
                m["ms"] < NOW_MS - 4 * DAY_MS // depth**2
                and rng.random() < 0.04 * depth
            ):
                folder = format_timestamp(
                    m["ms"], rng.choice(list(layouts.values())[:depth])
                )
                mtimes[f"{root}/{m['topic']}/{folder}/_SUCCESS"] = m["ms"]
    mtimes[
        f"daily/_private/{format_timestamp(START + DAY_MS, 'dt=%Y-%m-%d')}/_SUCCESS"
    ] = START
    for path, ms in mtimes.items():
        modified_at = _to_datetime(ms + rng.choice([0, 1, 1999]))
        yield {
            "path": path,
            "size_bytes": rng.randrange(500),
            "modified_at": modified_at,
        }


def _generate_legacy_files(rng, files):
    for file in rng.sample(files, 40):
        content = file["content"]
        corrupted = [content[:-1], content[: len(content) // 2], content + b"x"]
        yield file | {"content": rng.choice([content] * 4 + corrupted)}
    gzipped = {".gz": gzip.compress(b"{}\n") * 2, "_e.gz": gzip.compress(b"")}
    contents = gzipped | {".log": b"\n\r\n\xff\n{}\n", ".txt": b"x\n"}
    yield from (
        {"path": f"legacy/_old/a b/%41/1_0_7{suffix}", "content": content}
        for suffix, content in contents.items()
    )
    yield {"path": "legacy/stray.seq", "content": b""}
