"""Tests for file format compatibility with other readers and writers."""

import bz2
import gzip
import random

import pyarrow as pa
import pyarrow.orc
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from logsilt.jobs.ingest import ingest
from logsilt.jobs.migrate import unpack_files
from logsilt.jobs.spec import ArchiveSpec
from logsilt.operators.listing import filter_data_files
from logsilt.sinks.archive import Archive
from logsilt.sinks.table_formats import ParquetFiles
from logsilt.sources import files as file_source
from logsilt.sources.objects import list_objects
from logsilt.storage import Folder
from tests.logs import in_order, message, make_df

NAME = "t/offset=0/1_0_00000000000000000000"
# Synthetic binary data, including payloads larger than a block.
PAYLOADS = [
    b"",
    b"\xff\x00\r\n",
    *(random.Random(n).randbytes(400_000) for n in range(4)),
    b"x" * 200,
]


def written(spark, root_dir, file_format, log_df, **spec_kwargs):
    archive = Archive(spark, str(root_dir), file_format)
    ingest(archive, log_df, ArchiveSpec(**spec_kwargs))
    return archive


def read_data_files(spark, root_dir, file_format, record_type=None):
    store = Folder.of(spark, str(root_dir))
    return file_format.read(
        filter_data_files(list_objects(spark, store)), store, record_type
    )


def write_data_file(root_dir, name, content):
    (root_dir / "root/t/f").mkdir(parents=True, exist_ok=True)
    (root_dir / "root/t/f" / name).write_bytes(content)
    return root_dir / "root/t/f" / name


def test_task_count_scales_with_total_bytes(spark):
    files_df = spark.range(1_000_000).selectExpr(
        "1L AS n_messages", "134217728L AS n_bytes"
    )
    assert (
        file_source.estimate_task_count(files_df),
        file_source.estimate_task_count(files_df.limit(0)),
    ) == (1_000_000, 2)


def test_task_count_scales_with_file_count_and_uses_all_cores(spark):
    tiny_files_df = spark.range(1_000_000).selectExpr("1L AS n_messages")
    uneven_files_df = spark.range(900).selectExpr("1000L AS n_messages")
    assert (
        file_source.estimate_task_count(tiny_files_df),
        file_source.estimate_task_count(uneven_files_df),
    ) == (100, 4)


def test_parquet_write_options_are_applied(spark, tmp_path):
    file_format = ParquetFiles(
        "gzip", row_group_bytes=20_000, page_bytes=2_000, dictionaries=False
    )
    rows = [message(n, random.Random(n).randbytes(200)) for n in reversed(range(1_000))]
    written(spark, tmp_path, file_format, make_df(spark, rows))
    parquet_file = pq.ParquetFile(tmp_path / f"{NAME}.parquet")
    column = parquet_file.metadata.row_group(0).column(0)
    assert (
        parquet_file.num_row_groups > 3,
        column.compression,
        column.has_dictionary_page,
    ) == (True, "GZIP", False)
    assert parquet_file.read()["msg_offset"].to_pylist() == list(range(1_000))
    assert not list((tmp_path / "_staging").iterdir())


def test_listing_includes_markers_and_empty_files_at_every_depth(spark, tmp_path):
    file_sizes = {"top": 1, "a/_SUCCESS": 0, "a/b/c": 2, "a/b/d/e/f/.hidden": 3}
    for path, size in file_sizes.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(bytes(size))
    listing_df = list_objects(spark, Folder.of(spark, str(tmp_path)))
    assert sorted(listing_df.drop("modified_at").collect()) == sorted(
        file_sizes.items()
    )


def test_failed_write_leaves_no_partial_files(tmp_path):
    with pytest.raises(ZeroDivisionError), Folder(str(tmp_path)).create(
        "file"
    ) as stream:
        stream.write(b"%d" % (1 // 0))
    assert not list(tmp_path.iterdir())


def test_rejects_path_traversal(tmp_path):
    with pytest.raises(ValueError, match="outside"):
        Folder(str(tmp_path / "store")).touch("a/../../escaped")


def test_parquet_written_directly_by_tasks_is_readable_by_spark(strained, tmp_path):
    headers = [{"header_key": "k", "header_value": None}]
    rows = [
        message(0, None, broker_ms=None),
        message(1, b"\xff", key=b"k", broker_ms=-1) | {"headers": headers},
        *(message(n, "v", broker_ms=-(10**13)) for n in range(2, 20)),
    ]
    archive = written(strained, tmp_path, ParquetFiles(), make_df(strained, rows * 2))
    spark_read_df = strained.read.parquet(archive.root.uri_of(f"{NAME}.parquet"))
    assert spark_read_df.schema == archive.format.stored_type()
    expected = [
        (b"", b"", None, []),
        (b"k", b"\xff", -1, [("k", None)]),
        *[(b"", b"v", -(10**13), [])] * 18,
    ]
    for stored_df in (spark_read_df, archive.read()):
        assert (
            in_order(
                stored_df, "msg_key", "payload", "unix_millis(broker_ts)", "headers"
            )
            == expected
        )
    assert pq.read_metadata(tmp_path / f"{NAME}.parquet").created_by.startswith(
        "parquet-cpp"
    )
    assert not list((tmp_path / "_staging").iterdir())


def test_write_fails_when_file_rows_span_two_tasks(spark, tmp_path):
    df = make_df(spark, [message(n, "v") for n in range(20)]).selectExpr(
        "*", "0 AS file_no", "'f' AS path"
    )
    repartitioned_df = df.repartition(2, "msg_offset")
    with pytest.raises(OSError, match="expected to write 1 files"):
        ParquetFiles().write(
            repartitioned_df, df.limit(1), Folder(str(tmp_path)), ["msg_offset"]
        )


def test_small_parquet_reads_skip_file_index_and_match_spark_reader(
    spark, tmp_path, monkeypatch
):
    rows = [
        message(0, "a", broker_ms=-(10**13)),
        message(1) | {"headers": [{"header_key": "k"}]},
    ]
    make_df(spark, rows).coalesce(1).write.parquet(str(tmp_path / "out"))
    root_dir = tmp_path / "a b+%20"
    write_data_file(
        root_dir, "1_0_0.parquet", next((tmp_path / "out").glob("part-*")).read_bytes()
    )
    arrow_table = pa.table(
        {"Payload": [b"c"] * 5_000, "msg_offset": pa.array(range(2, 5_002), pa.int32())}
    )
    pq.write_table(
        arrow_table,
        write_data_file(root_dir, "1_0_2.parquet", b""),
        row_group_size=3_000,
    )
    pq.write_table(arrow_table[:0], write_data_file(root_dir, "1_0_6000.parquet", b""))
    write_data_file(root_dir, "1_0_7000.parquet", b"")
    direct_read_df = read_data_files(spark, root_dir, ParquetFiles())
    assert not [uri for uri in direct_read_df.inputFiles() if "/root/t/f/" in uri]
    monkeypatch.setattr(file_source, "_SMALL_FILE_BYTES", 0)
    spark_read_df = read_data_files(spark, root_dir, ParquetFiles())
    assert [uri for uri in spark_read_df.inputFiles() if "/root/t/f/" in uri]
    columns = [*spark_read_df.drop("broker_ts").columns, "unix_micros(broker_ts)"]
    assert sorted(direct_read_df.dtypes) == sorted(spark_read_df.dtypes)
    assert in_order(direct_read_df, *columns) == in_order(spark_read_df, *columns)


def test_files_from_single_partition_are_unpacked_on_all_cores(spark, tmp_path):
    class FolderPerTask(Folder):
        def create(self, path):
            return super().create(f"{TaskContext.get().partitionId()}/{path}")

    contents_df = spark.range(20, numPartitions=1).selectExpr(
        "string(id) AS path", "binary(string(id)) AS content"
    )
    unpack_files(contents_df, FolderPerTask(str(tmp_path)))
    assert {path.name: path.read_text() for path in tmp_path.glob("*/*")} == {
        str(n): str(n) for n in range(20)
    }
    assert len(list(tmp_path.iterdir())) == spark.sparkContext.defaultParallelism
