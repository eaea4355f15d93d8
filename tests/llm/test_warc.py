"""Tests for WARC processing. All records are synthetic, including the corrupt ones."""

import base64
import gzip
import hashlib
import json
import time

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from logsilt.llm.derivatives import build_derivatives, derive_records
from logsilt.llm.pages import Page
from logsilt.llm.warc import Record, read_warc, write_warc

SAMPLE_HTML = (
    '<!DOCTYPE html><html><head><TITLE> Caf&eacute;\n menu </TITLE><script>var t="</p><a href=no>";</script></head>'
    '<body><!-- <p>hidden --><h1>Soup</h1><p>1 < 2 &amp; <b>bo</b>ld<br><a title="x>y" href="/a?b&amp;c">gré</a>'
    "<img src=p.png></body></html>"
)
EXPECTED_TEXT = "Café menu\nSoup\n1 < 2 & bold\ngré"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(
    name,
    payload=SAMPLE_HTML.encode(),
    http_headers="Content-Type: text/html",
    kind="response",
    more="",
):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Date: 2024-01-02T03:04:05Z\r\n"
        f"warc-target-uri: http://example.com/{name}\r\n{more}Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def make_records_df(spark, records):
    return spark.createDataFrame(
        [(data, "x", "y") for data in records],
        "record binary, content string, error string",
    )


def test_files_round_trip_with_links_headers_and_digests(spark, tmp_path):
    extra_headers = f"WARC-Payload-Digest: {sha1(SAMPLE_HTML.encode())}\r\nX-Note: one\r\n two\r\nX-Note: three\r\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a b.warc.gz").write_bytes(
        b"".join(gzip.compress(record(n, more=extra_headers)) for n in range(20))
    )
    (tmp_path / "in/c.warc").write_bytes(
        record("asked", kind="request") + record(20, more=extra_headers)
    )
    index = build_derivatives(
        read_warc(spark, str(tmp_path / "in")), str(tmp_path / "out"), 2_000
    ).collect()

    written = {}
    for row in index:
        data = gzip.decompress(
            (tmp_path / "out" / row.file).read_bytes()[row.offset :][: row.length]
        )
        headers, block = Record.parse(data)
        assert (
            dict(headers)["WARC-Block-Digest"] == row.block_digest == sha1(block)
            and row.digests_match
        )
        assert row.file.endswith(
            {"metadata": ".wat.gz", "conversion": ".wet.gz"}[row.warc_type]
        )
        written[dict(headers)["WARC-Refers-To"], dict(headers)["WARC-Type"]] = (
            dict(headers),
            block,
            data,
        )
    for n in range(21):
        (wat_headers, metadata_json, _), (wet_headers, text, _) = (
            written[f"<urn:{n}>", "metadata"],
            written[f"<urn:{n}>", "conversion"],
        )
        assert (
            text.decode() == EXPECTED_TEXT
            and wat_headers["WARC-Concurrent-To"] == wet_headers["WARC-Record-ID"]
        )
        assert (wet_headers["WARC-Target-URI"], wet_headers["WARC-Date"]) == (
            f"http://example.com/{n}",
            "2024-01-02T03:04:05Z",
        )
        metadata = json.loads(metadata_json)
        assert [
            value for name, value in metadata["warc_headers"] if name == "X-Note"
        ] == ["one two", "three"]
        assert metadata["http"]["headers"] == [["Content-Type", "text/html"]]
        assert metadata["digests"]["payload"] == sha1(SAMPLE_HTML.encode())
        assert metadata["links"] == [
            {"element": "a", "url": "/a?b&c"},
            {"element": "img", "url": "p.png"},
        ]
    reloaded_rows = read_warc(spark, str(tmp_path / "out"), "*.gz").collect()
    assert sorted(row.record for row in reloaded_rows) == sorted(
        data for *_, data in written.values()
    )
    assert (
        len(index) == len({row.record_id for row in index}) == 42
        and len({row.file for row in index}) > 4
    )


def test_handles_http_encodings_charsets_and_edge_case_records(spark):
    compressed = gzip.compress(SAMPLE_HTML.encode())
    chunked = b"5\r\n%s\r\n%x;note\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    records = [
        record(
            "chunked", chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
        ),
        record(
            "joined",
            b"face\nof it",
            "Transfer-Encoding: chunked\r\nContent-Type: text/plain",
        ),
        record(
            "latin",
            SAMPLE_HTML.encode("latin-1"),
            "Content-Type: text/html; charset=ISO-8859-1",
        ),
        record("unknown", b"a\xffb", "Content-Type: text/plain; charset=nothing"),
        record("empty", b""),
        record("long", b"<p>word " * 200_000),
        record("image", b"\x89PNG", "Content-Type: image/png"),
        record("broken", b"junk", "Content-Encoding: gzip"),
        *[record("altered", more=f"WARC-Block-Digest: {sha1(b'other')}\r\n")] * 2,
    ]
    rows = derive_records(
        make_records_df(
            spark, [*records, None, b"", b"junk\r\n\r\n", record("cut")[:-20]]
        )
    ).collect()
    texts = {
        row.refers_to[5:-1]: row.content
        for row in rows
        if row.warc_type == "conversion"
    }
    expected = {
        "joined": "face\nof it",
        "unknown": "a�b",
        "empty": "",
        "long": "\n".join(["word"] * 200_000),
    }
    assert texts == expected | dict.fromkeys(
        ["chunked", "latin", "altered"], EXPECTED_TEXT
    )
    assert sum(row.warc_type == "metadata" for row in rows) == len(records)
    assert sorted(str(row.refers_to) for row in rows if row.error) == [
        "<urn:broken>",
        *["None"] * 4,
    ]
    mismatches = [row for row in rows if row.digests_match is False]
    assert (
        len(mismatches) == 4
        and len(set(mismatches)) == 2
        and mismatches[0].source_block_digest == sha1(b"other")
    )


@pytest.mark.parametrize(
    "fragment", ["<", "<a ", "<!--", "<script>", '<a b="', "<a =", "<title "]
)
def test_parses_unclosed_markup_in_linear_time(fragment):
    start_time = time.process_time()
    Page.of_html(fragment * 200_000)
    assert time.process_time() - start_time < 5


def test_corrupt_files_yield_complete_records_and_an_error_row(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(record(1) + record(2)[:-30])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(record(1)) + gzip.compress(record(2))[:-30]
    )
    (tmp_path / "other.warc").write_bytes(b"something else")
    rows = read_warc(spark, str(tmp_path)).collect()
    assert [row.record for row in rows if not row.error] == [record(1)] * 2
    assert sorted(row.record_no for row in rows if row.error) == [0, 1, 1]


def test_failed_task_attempt_leaves_no_orphan_files(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    records_df = make_records_df(spark, [record(n) for n in range(9)]).withColumn(
        "extension", lit("warc")
    )
    index = write_warc(
        records_df.mapInArrow(fail_first_attempt, records_df.schema),
        str(tmp_path),
        file_bytes=1,
    ).collect()
    files_on_disk = [path.name for path in tmp_path.rglob("*") if path.is_file()]
    assert sorted(files_on_disk) == sorted(row.place.file for row in index)
    with pytest.raises(FileExistsError):
        write_warc(records_df, str(tmp_path))


def test_handles_empty_input(spark, tmp_path):
    assert build_derivatives(make_records_df(spark, []), str(tmp_path)).count() == 0
