"""Plans for reading and migrating legacy archive files. A corrupt file produces one row with record number -1."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from logsilt.functions.basics import lower_hex
from logsilt.jobs.migrate import (
    SEQUENCE_EXTENSIONS,
    TEXT_EXTENSIONS,
    migrate,
    read_by_extension,
    unpack_files,
)
from logsilt.jobs.spec import ArchiveSpec
from logsilt.operators.listing import filter_data_files
from logsilt.operators.traffic import summarize_folders
from logsilt.plans.common import (
    route_json_by_day,
    create_archive,
    payload_md5,
    read_stored_and_quarantined,
)
from logsilt.session import checkpoint_to_table, new_checkpoint_path
from logsilt.sinks.table_formats import ParquetFiles
from logsilt.sources.avro import read_avro_containers
from logsilt.sources.objects import list_objects
from logsilt.sources.tables import read_table
from logsilt.storage import Folder

_METER_READING_FIELDS = {
    "meter": "string",
    "read_at": "string",
    "kwh": "double",
    "estimated": "boolean",
}


def read_sequence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read SequenceFiles in either key format into a DataFrame."""
    records = read_by_extension(
        *_create_legacy_store(spark, data_dir, SEQUENCE_EXTENSIONS), SEQUENCE_EXTENSIONS
    )
    key_hex = lower_hex("msg_key").alias("key_hex")
    return records.select(
        "path", "record_no", "msg_offset", key_hex, "broker_ms", payload_md5()
    )


def read_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delimited text files, deriving each offset from the file name and record position."""
    records = read_by_extension(
        *_create_legacy_store(spark, data_dir, TEXT_EXTENSIONS), TEXT_EXTENSIONS
    )
    n_bytes = octet_length("payload").cast("bigint").alias("n_bytes")
    return records.select("path", "record_no", "msg_offset", n_bytes, payload_md5())


def read_avro_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read meter readings from Avro container files, deriving offsets from the file names."""
    fields = [
        {"name": name, "type": ["null", avro_type], "default": None}
        for name, avro_type in _METER_READING_FIELDS.items()
    ]
    reader_schema = json.dumps({"type": "record", "name": "Reading", "fields": fields})
    records = read_avro_containers(
        *_create_legacy_store(spark, data_dir, [".avro"]), reader_schema
    )
    return records.select("path", "record_no", "msg_offset", "record.*")


def migrate_legacy_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate offset-partitioned SequenceFiles and text files to a single Parquet archive partitioned by day."""
    formats = SEQUENCE_EXTENSIONS | TEXT_EXTENSIONS
    archive = create_archive(spark, ParquetFiles())
    migrate(
        archive,
        read_by_extension(*_create_legacy_store(spark, data_dir, formats), formats),
        ArchiveSpec(route_json_by_day),
    )
    return summarize_folders(read_stored_and_quarantined(archive), count_as="n_records")


def _create_legacy_store(
    spark: SparkSession, data_dir: str, extensions: Iterable[str]
) -> tuple[DataFrame, Folder]:
    """Unpack legacy files with the given extensions into a new folder. Return the data file listing and the folder."""
    store = Folder.of(spark, new_checkpoint_path(spark, "legacy"))
    legacy_files = filter_data_files(read_table(spark, data_dir, "legacy_files"))
    unpack_files(legacy_files.where(col("extension").isin(*extensions)), store)
    return checkpoint_to_table(filter_data_files(list_objects(spark, store))), store
