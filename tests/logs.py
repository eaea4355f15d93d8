"""Test helpers for building small logs and inspecting archives."""

import json
import uuid
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logsilt.model import LOG_SCHEMA
from tests.models.terms import DAY_MS, HOUR_MS, NOW_MS, UNIX_EPOCH


def message(
    offset, payload=None, topic="t", partition_no=0, broker_ms=NOW_MS, key=None
):
    """Build a log row. Dict and list payloads are serialised as JSON, and strings are encoded as UTF-8."""
    payload = json.dumps(payload) if isinstance(payload, dict | list) else payload
    return {
        "topic": topic,
        "partition_no": partition_no,
        "msg_offset": offset,
        "msg_key": key,
        "payload": payload.encode() if isinstance(payload, str) else payload,
        "broker_ts": (
            None
            if broker_ms is None
            else UNIX_EPOCH + timedelta(milliseconds=broker_ms)
        ),
    }


def events(offsets, **columns):
    """Build JSON messages three hours apart, starting five days before the snapshot. Every seventh is unparsable."""
    timestamps = (
        (offset, NOW_MS - 5 * DAY_MS + offset * 3 * HOUR_MS) for offset in offsets
    )
    return [
        message(
            n,
            "?" if n % 7 == 3 else {"@timestamp": ms, "n": n},
            broker_ms=ms,
            **columns,
        )
        for n, ms in timestamps
    ]


def filter_parsable_offsets(offsets):
    return [offset for offset in offsets if offset % 7 != 3]


def make_df(spark, rows, schema=LOG_SCHEMA):
    """Create a DataFrame from rows given as dicts or tuples."""
    column_names = StructType.fromDDL(schema).names
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]
    return spark.createDataFrame(_to_arrow_table(row_dicts, schema))


def make_log_df(spark, *payloads):
    return make_df(
        spark, [message(offset, payload) for offset, payload in enumerate(payloads)]
    )


def in_order(df, *columns):
    """Collect the given columns in offset order, as scalars for one column or tuples for several."""
    rows = sorted(
        df.selectExpr("msg_offset AS _order", *columns).collect(),
        key=lambda row: row[0],
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def write_input_file(input_dir, rows, schema=LOG_SCHEMA):
    """Write a Parquet file atomically, since a streaming query may be watching the directory."""
    input_dir.mkdir(exist_ok=True)
    temp_path = input_dir / f".{uuid.uuid4().hex}"
    pq.write_table(_to_arrow_table(rows, schema), temp_path)
    temp_path.rename(input_dir / f"{temp_path.name[1:]}.parquet")


def read_visible_files(archive):
    """Return the contents, keyed by relative path, of every file visible to a reader that does not use the ledger."""
    root = Path(archive.root.path)
    paths = (path.relative_to(root) for path in root.rglob("*") if path.is_file())
    return {
        str(p): (root / p).read_bytes()
        for p in paths
        if not any(part[0] in "._" for part in p.parts)
    }


def committed_paths(archive):
    return {row.path for row in archive.files().select("path").collect()}


def get_stored_offsets(archive):
    return in_order(archive.read(), "msg_offset")


def get_committed_counts(archive):
    return {
        (row.topic, row.partition_no): row.committed_count
        for row in archive.offsets().collect()
    }


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
