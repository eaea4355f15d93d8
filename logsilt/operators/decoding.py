"""Logs as typed tables.

Each operator keeps the log's columns and adds ``record``, the decoded payload, and ``error``, the
reason why there is none. One message's failure never affects another.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_type

from logsilt.functions import json_values as J
from logsilt.functions.basics import evaluate_once, binary_or_empty, payload_size
from logsilt.functions.binary import FRAME_HEADER_BYTES, framed_schema_id
from logsilt.functions.json_types import assembled, converted_members, fit_members
from logsilt.operators.messages import Step, flag
from logsilt.sources.avro import decode_avro
from logsilt.sources.schemas import ANY_TOPIC, SchemaRegistry
from logsilt.sources.tables import TABLE_SCHEMAS, read_validated_parquet
from logsilt.wire.protobuf import build_message_decoder
from logsilt.wire.thrift import struct_decoder

Decoder = Callable[[bytes], object]

_CONVERSION_ERRORS = (ValueError, TypeError, OverflowError)


def json_to_table(log: DataFrame, record_type: StructType) -> DataFrame:
    """Type JSON payloads: one row for an object, one per ``element_no`` for an array of objects.

    Any other payload, or one value that does not fit its declared type, gives a single error row.
    """
    payload = col("payload")
    objects = col("_fitted")
    names = record_type.names
    valued = [
        field.name
        for field in record_type
        if isinstance(field.dataType, (NumericType, TimestampType))
    ]
    spelled = [name for name in names if name not in valued]
    exact = [name for name in valued if record_type[name].dataType != DoubleType()]
    # Nearly every payload is one object. Plain columns type it in generated code, which lambdas never get.
    single = col("_single")
    of_single = array(assembled(single, col("_converted"), record_type))
    of_several = transform(objects, lambda members: fit_members(members, record_type))
    fitted = (
        log.withColumn("_fitted", evaluate_once(J.parse_objects(payload, names)))
        .withColumn("_fitted", J.validate_parsed(objects, payload, in_array=True))
        .withColumn(
            "_fitted",
            J.preserve_number_literals(
                objects, payload, names, spelled, exact, in_array=True
            ),
        )
        .withColumn("_single", evaluate_once(when(size(objects) == 1, objects[0])))
        .withColumn("_converted", converted_members(single, record_type))
        .withColumn(
            "_fitted", when(single.isNotNull(), of_single).otherwise(of_several)
        )
        .withColumn("_fitted", evaluate_once(objects))
        .drop("_single", "_converted")
    )
    checked = flag(
        fitted, isnull("_fitted"), "payload is no JSON object or array of objects"
    )
    checked = flag(
        checked,
        array_contains("_fitted.fits", False),
        "a value does not fit its declared type",
    )
    records = when(isnull("error"), col("_fitted.value")).otherwise(
        array(lit(None).cast(record_type))
    )
    rows = checked.select("*", posexplode(records).alias("element_no", "record"))
    return rows.withColumn("element_no", col("element_no").cast("bigint")).drop(
        "_fitted"
    )


def avro_to_table(log: DataFrame, schema: str) -> DataFrame:
    """Decode bare Avro records that all have one schema."""
    return _flag_failures(decode_avro(log, lit(0), 0, {0: schema}, schema))


def versioned_avro_to_table(
    log: DataFrame,
    schemas: Mapping[int, str] | str,
    reader_schema: str | None = None,
    subjects: str | None = None,
    id_field: str | None = None,
) -> DataFrame:
    """Decode registry-framed Avro. Null and empty payloads are tombstones and give no row.

    ``schemas`` are definitions by id, or the location of a schema table, of which ``subjects`` is a
    pattern for those to use. The table is read anew for every micro-batch, so that a producer's upgrade
    needs no restart. Records are resolved to ``reader_schema``; without one, each keeps the fields of
    the schema it names, and those of the others are null. ``id_field`` adds that schema's id to it.
    """
    log = log.where(payload_size() > 0)
    writer_id = framed_schema_id(col("payload"))
    if isinstance(schemas, str):
        registry = SchemaRegistry(
            read_validated_parquet(
                log.sparkSession, schemas, TABLE_SCHEMAS["payload_schemas"]
            ),
            "avro",
            subjects,
        )
        schemas = registry.definitions(
            log.select(writer_id.alias("schema_id")) if reader_schema else None
        )
    decoded = _flag_failures(
        decode_avro(log, writer_id, FRAME_HEADER_BYTES, schemas, reader_schema)
    )
    return (
        decoded.withColumn("record", col("record").withField(id_field, writer_id))
        if id_field
        else decoded
    )


def protobuf_to_table(
    log: DataFrame, descriptors: bytes, message: str, accept_json: bool = False
) -> DataFrame:
    """Decode Protobuf messages by a descriptor set; with ``accept_json``, in their JSON form too."""
    record_type, _ = build_message_decoder(descriptors, message)
    return _decode(
        log,
        record_type,
        lambda: build_message_decoder(descriptors, message, accept_json)[1],
    )


def thrift_to_table(
    log: DataFrame, idl: str, struct: str, protocol: str = "binary"
) -> DataFrame:
    """Decode Thrift structs by their source text."""
    record_type, decode = struct_decoder(idl, struct, protocol)
    return _decode(log, record_type, lambda: decode)


def binary_to_table(
    log: DataFrame, schema: str | StructType, decoder: Decoder
) -> DataFrame:
    """Decode any encoding with the caller's function from bytes to a dictionary.

    Entries that ``schema`` does not name are ignored. One of another type fails its message.
    """
    record_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    conform = _make_type_validator(record_type)
    return _decode(log, record_type, lambda: lambda payload: conform(decoder(payload)))


def route_schemas(log: DataFrame, by_topic: Mapping[str, Step]) -> dict[str, DataFrame]:
    """Split a mixed log into one table per entry of ``by_topic``; ``*`` takes all topics without their own.

    Fails at once if a topic has no entry.
    """
    if ANY_TOPIC not in by_topic and (
        stray := log.where(topic_filter(ANY_TOPIC, by_topic)).select("topic").first()
    ):
        raise ValueError(f"topic {stray.topic} has no schema")
    return {
        entry: step(log.where(topic_filter(entry, by_topic)))
        for entry, step in by_topic.items()
    }


def topic_filter(entry: str, entries: Iterable[str]) -> Column:
    """Whether a row's topic falls to ``entry``: by its name, or to ``*`` if no other entry names it."""
    named = [name for name in entries if name != ANY_TOPIC]
    return ~col("topic").isin(named) if entry == ANY_TOPIC else col("topic") == entry


def attempt(
    argument: Column, value_type: DataType, make_function: Callable[[], Callable]
) -> Column:
    """Apply a Python function in Arrow batches, giving ``struct<value, error>``; null stays null.

    ``make_function`` runs once per task, so the function itself need not be picklable.
    """
    outcome_type = StructType(
        [StructField("value", value_type), StructField("error", StringType())]
    )
    arrow_type = to_arrow_type(outcome_type)

    @arrow_udf(outcome_type)
    def attempted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = make_function()

        def outcome(item) -> tuple:
            try:
                return None if item is None else function(item), None
            except MemoryError:
                raise
            except Exception as error:
                return None, str(error) or type(error).__name__

        def representable(found: tuple) -> tuple:
            try:
                pa.array([found], arrow_type)
            except _CONVERSION_ERRORS as error:
                return None, f"a value does not fit its column: {error}"
            return found

        for batch in batches:
            outcomes = [outcome(item) for item in batch.to_pylist()]
            try:
                yield pa.array(outcomes, arrow_type)
            except _CONVERSION_ERRORS:
                yield pa.array(list(map(representable, outcomes)), arrow_type)

    return attempted(argument)


def _flag_failures(decoded: DataFrame) -> DataFrame:
    return flag(decoded, isnotnull("_failure"), col("_failure")).drop("_failure")


def _decode(
    log: DataFrame, record_type: StructType, make_decoder: Callable[[], Decoder]
) -> DataFrame:
    decoded = log.withColumn(
        "_decoded",
        evaluate_once(attempt(binary_or_empty("payload"), record_type, make_decoder)),
    )
    reason = coalesce("_decoded.error", lit("the decoder gave no record"))
    checked = flag(decoded, isnull("_decoded.value"), reason)
    return checked.withColumn("record", col("_decoded.value")).drop("_decoded")


def _make_type_validator(kind: DataType) -> Callable:
    """A function that passes a Python value of a column's type, and raises on any other."""
    if isinstance(kind, StructType):
        fields = [(field.name, _make_type_validator(field.dataType)) for field in kind]
        allowed, convert = dict, lambda found: {
            name: inner(found.get(name)) for name, inner in fields
        }
    elif isinstance(kind, ArrayType):
        element = _make_type_validator(kind.elementType)
        allowed, convert = (list, tuple), lambda found: [
            element(item) for item in found
        ]
    elif isinstance(kind, MapType):
        key = _make_type_validator(kind.keyType)
        item = _make_type_validator(kind.valueType)
        allowed, convert = dict, lambda found: [
            (key(k), item(v)) for k, v in found.items() if k is not None
        ]
    elif isinstance(kind, IntegralType):
        allowed = convert = int
    elif isinstance(kind, (FloatType, DoubleType)):
        allowed, convert = (int, float), float
    else:
        allowed = {StringType: str, BooleanType: bool, BinaryType: bytes}.get(
            type(kind), object
        )
        convert = _identity
    name = kind.simpleString()

    def conform(value):
        if value is None:
            return None
        if not isinstance(value, allowed) or (
            isinstance(value, bool) and allowed is not bool
        ):
            raise ValueError(f"{type(value).__name__} where {name} is declared")
        return convert(value)

    return conform


def _identity(value):
    return value
