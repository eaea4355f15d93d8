"""Tests for declared schemas and binary encodings not covered by the sample tables."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from logsilt.operators import decoding
from logsilt.operators.event_time import time_from_json
from logsilt.sinks.table_formats import AvroFiles
from logsilt.sources.avro import read_avro_containers
from logsilt.storage import Folder
from logsilt.wire.messagepack import unpack_map
from logsilt.wire.protobuf import compile_source
from tests.logs import in_order, make_log_df, message, make_df

IDL = """
typedef i64 Millis  // a comment
enum Level { LOW, HIGH = 5, TOP }
struct Inner { 1: bool flag }
struct Outer {
  1: required Millis at;
  2: Level level = Level.LOW,
  3: optional map<string, list<i16>> series
  4: optional Inner inner
  20: double ratio
}
"""
OUTER = {
    "at": -2,
    "level": "TOP",
    "series": [("k", [3])],
    "inner": {"flag": True},
    "ratio": 0.5,
}
OUTER_BYTES = {
    "binary": bytes.fromhex(
        "0a0001 fffffffffffffffe  080002 00000006  0d0003 0b0f00000001 000000016b 0600000001 0003"
        "0c0004 02000101 00  040014 3fe0000000000000  00"
    ),
    "compact": bytes.fromhex(
        "1603  150c  1b 0189 016b 1406  1c 11 00  0728 000000000000e03f  00"
    ),
}


def record(name, **fields):
    field_defs = [
        {"name": key, **(spec if isinstance(spec, dict) else {"type": spec})}
        for key, spec in fields.items()
    ]
    return json.dumps({"type": "record", "name": name, "fields": field_defs})


def frame_payload(schema_id, body):
    return b"\x00" + schema_id.to_bytes(4) + body


def decode_with_reader_schema(spark, bodies, writer_schema, reader_schema):
    log_df = make_log_df(spark, *(frame_payload(7, body) for body in bodies))
    return decoding.versioned_avro_to_table(log_df, {7: writer_schema}, reader_schema)


def test_msgpack_values():
    payload = bytes.fromhex(
        "de0006 01ff a161 92c2c0 a162 c40100 a163 d50102ff a164 ca3fc00000 90 d9026869"
    )
    assert unpack_map(payload) == {
        1: -1,
        "a": [False, None],
        "b": b"\x00",
        "c": b"\x01\x02\xff",
        "d": 1.5,
    }


def test_random_bytes_that_pass_avro_validation_do_not_crash_reader(spark):
    array_type = {"type": "array", "items": ["null", "string"]}
    map_type = {"type": "map", "values": "boolean"}
    writer_schema = record(
        "R", a={"type": array_type}, b="int", c={"type": map_type}, d=["null", "long"]
    )
    rng = random.Random(0)
    bodies = [
        bytes(rng.choices([0, 0, 0, 1, 2, 2, 3, 4, 0x80, 0xFF], k=rng.randrange(25)))
        for _ in range(20_000)
    ]
    for reader_schema in (writer_schema, record("R", b="long", d="double")):
        results = in_order(
            decode_with_reader_schema(spark, bodies, writer_schema, reader_schema),
            "payload",
            "record IS NULL",
            "error IS NULL",
        )
        assert [
            payload[5:] for payload, failed, passed in results if failed != passed
        ] == bodies
        assert sum(passed for *_, passed in results) > 100


def test_avro_resolution_promotes_renames_drops_and_defaults(spark):
    color_enum = {"type": "enum", "name": "Color", "symbols": ["RED", "NEW"]}
    writer_schema = record("R", old="int", gone="string", color={"type": color_enum})
    reader_schema = record(
        "R",
        color={"type": color_enum | {"symbols": ["OTHER", "RED"], "default": "OTHER"}},
        new={"type": ["null", "string", "double"], "aliases": ["old"]},
        added={"type": {"type": "map", "values": "bytes"}, "default": {"k": "\u00ff"}},
    )
    expected = ("OTHER", (None, -3.0), {"k": b"\xff"})
    assert in_order(
        decode_with_reader_schema(
            spark, [b"\x05\x02x\x02"], writer_schema, reader_schema
        ),
        "record",
    ) == [expected]


@pytest.mark.parametrize(
    "reader",
    [record("Other", a="long"), record("R", a="int"), record("R", a="long", b="long")],
)
def test_incompatible_avro_schemas_report_resolution_error(spark, reader):
    assert (
        "resolve"
        in decode_with_reader_schema(spark, [b"\x02"], record("R", a="long"), reader)
        .first()
        .error
    )


def test_avro_logical_types(spark):
    def make_logical_field(base_type, logical_type, **attrs):
        return {"type": {"type": base_type, "logicalType": logical_type, **attrs}}

    schema = record(
        "R",
        d=make_logical_field("int", "date"),
        t=make_logical_field("long", "timestamp-millis"),
        n=make_logical_field("bytes", "decimal", precision=3, scale=2),
    )
    timestamp_overflow = b"\x02" + b"\xfe" * 8 + b"\x7f\x02\x00"
    decimal_overflow = b"\x02\x02\x04\x7f\xff"
    decoded_df = decoding.avro_to_table(
        make_log_df(spark, b"\x02\x0a\x02\xff", timestamp_overflow, decimal_overflow),
        schema,
    )
    expected = [
        (date(1970, 1, 2), 5, Decimal("-0.01")),
        (None, None, None),
        (None, None, None),
    ]
    assert (
        in_order(decoded_df, "record.d", "unix_millis(record.t)", "record.n")
        == expected
    )


@pytest.mark.parametrize(
    "codec", ["uncompressed", "deflate", "snappy", "bzip2", "xz", "zstandard"]
)
def test_reads_avro_files_written_by_spark(spark, tmp_path, codec):
    source_df = spark.range(20_000, numPartitions=1).selectExpr(
        "id", "array(string(id)) AS words"
    )
    source_df.write.format(AvroFiles.source).options(
        compression=codec, recordName="R"
    ).save(str(tmp_path / "out"))
    reader_schema = record(
        "Other", id="long", words={"type": {"type": "array", "items": "string"}}
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    file_name = next(tmp_path.glob("out/part-*")).name
    files_df = make_df(
        small_split_session, [(file_name, 0)], "path string, batch_offset bigint"
    )
    records_df = read_avro_containers(
        files_df, Folder.of(spark, str(tmp_path / "out")), reader_schema
    )
    assert in_order(records_df, "record") == [(n, [str(n)]) for n in range(20_000)]


def test_proto3_defaults_and_presence(spark):
    source = """syntax = "proto3"; /* a comment */
        message M { message N { uint64 big = 1; } enum E { A = 0; B = 1; }
                    int32 plain = 1; optional int32 given = 2; repeated N items = 3 [packed = false]; E e = 4; }"""
    payloads = (
        b"",
        b"\x10\x00\x1a\x0b\x08" + b"\xff" * 9 + b"\x01\x20\x01",
        b"\x1a\x05",
    )
    decoded_df = decoding.protobuf_to_table(
        make_log_df(spark, *payloads), compile_source(source), "M"
    )
    assert in_order(decoded_df, "record") == [
        (0, None, [], "A"),
        (0, 0, [(2**64 - 1,)], "B"),
        None,
    ]


def test_unsupported_proto_syntax_requires_compiled_descriptors():
    with pytest.raises(ValueError, match="protoc"):
        compile_source("message M { oneof choice { int32 a = 1; } }")


def test_custom_decoder_output_is_validated_against_schema(spark):
    payloads = (
        {"n": 1, "l": [1.5, 2], "other": {}},
        {"n": True},
        {"n": 2**31},
        {"l": ["x"]},
        "null",
        "[]",
        "{",
        None,
    )
    decoded_df = decoding.binary_to_table(
        make_log_df(spark, *payloads), "n int, l array<double>", json.loads
    )
    assert in_order(decoded_df, "record", "error IS NULL") == [
        ((1, [1.5, 2.0]), True),
        *[(None, False)] * 7,
    ]
