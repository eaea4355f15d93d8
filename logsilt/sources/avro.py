"""Decode Avro payloads and files on the JVM using Spark's bundled Avro reader.

The reader only accepts container files, so tasks group payloads by writer schema and stage them unmodified,
along with the other message fields, as container files in shared scratch storage. No shuffle is required.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, suppress
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    isnull,
    monotonically_increasing_id,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from logsilt.functions.basics import evaluate_once, binary_or_empty, quoted
from logsilt.session import create_empty_df, new_scratch_path, union_all
from logsilt.sources.files import (
    load_exact_files,
    with_record_numbers,
    probe_files,
    scan_files,
    with_rebuilt_offsets,
)
from logsilt.storage import Folder
from logsilt.wire.avro_check import MAGIC, check_container, build_record_validator
from logsilt.wire.cursor import Cursor

# The class ships with Spark; only its short name needs the Avro connector.
AVRO_SOURCE = "org.apache.spark.sql.avro.AvroFileFormat"

_REJECTED = -1

# Avro numeric types in promotion order: each can be widened to any later type.
_NUMERIC_TYPES = [IntegerType(), LongType(), FloatType(), DoubleType()]


def decode_avro(
    log_df: DataFrame,
    schema_id_col: Column,
    header_size: int,
    writer_schemas: Mapping[int, str],
    reader_schema: str | None,
) -> DataFrame:
    """Decode each payload into a ``record`` column, or report the decoding error in ``_failure``.

    Each record starts after ``header_size`` bytes, and ``schema_id_col`` identifies its schema in
    ``writer_schemas``. Records are resolved against ``reader_schema``. If none is given, the writer schemas
    are merged and missing fields are null; a schema whose field types conflict with an earlier one is rejected.
    Payloads are staged eagerly, so ``log_df`` can be a micro-batch but not a streaming DataFrame.
    """
    spark = log_df.sparkSession
    reader_schemas = (
        dict.fromkeys(writer_schemas, reader_schema)
        if reader_schema
        else writer_schemas
    )
    record_type, compatible_schemas = _find_common_type(
        spark, [reader_schema] if reader_schema else writer_schemas.values()
    )
    schema_pairs = {
        schema_id: (writer_schemas[schema_id], schema)
        for schema_id, schema in reader_schemas.items()
        if schema in compatible_schemas
    }
    timestamp_cols = [
        field.name for field in log_df.schema if field.dataType == TimestampType()
    ]
    micros_df = log_df.withColumns({name: unix_micros(name) for name in timestamp_cols})
    metadata_schema = micros_df.drop("payload").schema
    serialized_df = micros_df.select(
        schema_id_col.cast("bigint"),
        to_json(
            struct(
                *map(quoted, metadata_schema.names),
                isnull("payload").alias("_no_payload"),
            )
        ).cast("binary"),
        binary_or_empty("payload"),
    )
    uris_by_schema = defaultdict(list)
    for schema_id, uri in _write_staging_containers(
        serialized_df.toDF("schema_id", "message", "payload"), header_size, schema_pairs
    ):
        uris_by_schema[reader_schemas.get(schema_id)].append(uri)

    decoded_schema = StructType.fromDDL(
        "message string, payload binary, _failure string"
    ).add("record", record_type)
    staged_dfs = (
        load_exact_files(
            spark, _build_reader(spark, _build_staging_schema(schema)), uris
        )
        for schema, uris in uris_by_schema.items()
    )
    message = from_json(
        "message",
        StructType(list(metadata_schema)).add("_no_payload", "boolean"),
        {"mode": "FAILFAST"},
    )
    decoded_df = union_all(
        [create_empty_df(spark, decoded_schema), *staged_dfs]
    ).withColumn("message", evaluate_once(message))
    payload = when(~col("message._no_payload"), col("payload")).alias("payload")
    restored_df = decoded_df.select("message.*", payload, "record", "_failure").select(
        *log_df.columns, "record", "_failure"
    )
    return restored_df.withColumns(
        {name: timestamp_micros(name) for name in timestamp_cols}
    )


def read_avro_containers(
    files_df: DataFrame, root: Folder, reader_schema: str
) -> DataFrame:
    """Read Avro container files from any writer into one numbered ``record`` per row, reporting corrupt files."""
    probed_df = probe_files(
        files_df,
        root,
        partial(check_container, reader_schema=reader_schema),
        report_damage=True,
    )
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("_place")
    reader = _build_reader(files_df.sparkSession, reader_schema)
    records_df = scan_files(
        probed_df.where("_finding"), root, reader, struct("*").alias("record"), position
    )
    return with_rebuilt_offsets(with_record_numbers(records_df, probed_df))


def _build_reader(spark: SparkSession, schema: str) -> DataFrameReader:
    return spark.read.format(AVRO_SOURCE).options(
        avroSchema=schema, datetimeRebaseMode="CORRECTED"
    )


def _build_staging_schema(schema: str | None) -> str:
    """Build the Avro schema of a staged message, with a ``record`` field or, if there is no schema, ``_failure``."""
    result_field = (
        {"name": "record", "type": json.loads(schema)}
        if schema
        else {"name": "_failure", "type": "string"}
    )
    fields = [
        {"name": "message", "type": "string"},
        {"name": "payload", "type": "bytes"},
        result_field,
    ]
    return json.dumps({"type": "record", "name": "StagedMessage", "fields": fields})


def _write_staging_containers(
    df: DataFrame, header_size: int, schema_pairs: Mapping[int, tuple[str, str]]
) -> list[tuple[int, str]]:
    """Write one container per task and writer schema. Return the schema IDs and URIs from successful attempts."""
    staging_dir = Folder.of(df.sparkSession, new_scratch_path(df.sparkSession, "avro"))

    def stage_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id = uuid.uuid4()
        validators = {}
        streams = {}

        def validate_payload(
            schema_id: int | None, payload: bytes
        ) -> tuple[int, bytes]:
            try:
                if schema_id not in schema_pairs:
                    raise ValueError(
                        "wrong framing"
                        if schema_id is None
                        else f"no usable schema has id {schema_id}"
                    )
                if schema_id not in validators:
                    validators[schema_id] = build_record_validator(
                        *schema_pairs[schema_id]
                    )
                validators[schema_id](cursor := Cursor(payload[header_size:]))
            except ValueError as error:
                return _REJECTED, _encode_bytes(str(error).encode())
            return schema_id, payload[header_size : header_size + cursor.tell()]

        with ExitStack() as open_files:
            for batch in batches:
                blocks = defaultdict(list)
                for schema_id, message, payload in zip(
                    *(column.to_pylist() for column in batch.columns)
                ):
                    container_id, result_bytes = validate_payload(schema_id, payload)
                    blocks[container_id].append(
                        _encode_bytes(message) + _encode_bytes(payload) + result_bytes
                    )
                for container_id, records in blocks.items():
                    if container_id not in streams:
                        streams[container_id] = open_files.enter_context(
                            staging_dir.create(f"{attempt_id}-{container_id}")
                        )
                        writer_schema = (
                            None
                            if container_id == _REJECTED
                            else schema_pairs[container_id][0]
                        )
                        streams[container_id].write(
                            _encode_header(_build_staging_schema(writer_schema))
                            + attempt_id.bytes
                        )
                    streams[container_id].write(
                        _encode_length(len(records))
                        + _encode_bytes(b"".join(records))
                        + attempt_id.bytes
                    )
        for container_id in streams:
            yield pa.record_batch(
                {
                    "schema_id": [container_id],
                    "uri": [staging_dir.uri_of(f"{attempt_id}-{container_id}")],
                }
            )

    return df.mapInArrow(stage_partition, "schema_id bigint, uri string").collect()


def _encode_header(schema: str) -> bytes:
    return (
        MAGIC
        + _encode_length(1)
        + _encode_bytes(b"avro.schema")
        + _encode_bytes(schema.encode())
        + _encode_length(0)
    )


def _encode_bytes(data: bytes) -> bytes:
    return _encode_length(len(data)) + data


def _encode_length(length: int) -> bytes:
    """Encode a non-negative length as an Avro zigzag varint."""
    encoded, remaining = bytearray(), 2 * length
    while remaining > 0x7F:
        encoded.append(remaining & 0x7F | 0x80)
        remaining >>= 7
    encoded.append(remaining)
    return bytes(encoded)


def _find_common_type(
    spark: SparkSession, schemas: Iterable[str]
) -> tuple[StructType, set[str]]:
    """Merge Avro schemas into one Spark type, and return it with the set of compatible schemas."""
    common_type = StructType()
    compatible_schemas = set()
    for schema in schemas:
        with suppress(ValueError):
            build_record_validator(schema, schema)
            common_type = _widen_type(
                common_type, _build_reader(spark, schema).load([]).schema
            )
            compatible_schemas.add(schema)
    if not compatible_schemas:
        raise ValueError(
            "there is no usable Avro schema; recursive ones are not supported"
        )
    return common_type, compatible_schemas


def _widen_type(left: DataType, right: DataType) -> DataType:
    if isinstance(left, StructType) and isinstance(right, StructType):
        field_types = {field.name: field.dataType for field in left}
        field_types |= {
            field.name: _widen_type(
                field_types.get(field.name, field.dataType), field.dataType
            )
            for field in right
        }
        return StructType(
            [StructField(name, data_type) for name, data_type in field_types.items()]
        )
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return ArrayType(_widen_type(left.elementType, right.elementType))
    if left in _NUMERIC_TYPES and right in _NUMERIC_TYPES:
        return max(left, right, key=_NUMERIC_TYPES.index)
    if left != right:
        raise ValueError(
            f"a field is both {left.simpleString()} and {right.simpleString()}"
        )
    return left
