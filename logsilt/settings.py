"""Build consumer groups from settings, such as a TOML file. See the README for the format.

Top-level settings are shared defaults that each entry in ``groups`` can override. All settings are
validated at load time, before any log is read.
"""

import importlib
import inspect
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.functions import explode, lit

from logsilt.functions.json_types import declared_type
from logsilt.functions.paths import DAYS, TimeLayout
from logsilt.jobs.finalize import Finalizer
from logsilt.jobs.spec import ArchiveSpec
from logsilt.model import LOG_SCHEMA
from logsilt.operators import decoding, event_time, routing
from logsilt.operators.batching import BatchLimits
from logsilt.operators.flush import FlushPolicy
from logsilt.operators.messages import Step, Subscription, chain_steps, parse_json
from logsilt.operators.naming import DestinationConfig, PathTemplate
from logsilt.session import create_empty_df, temporary_checkpoints, union_all
from logsilt.sinks.archive import Archive
from logsilt.sinks.catalog import Tables
from logsilt.sinks.file_format import FileFormat
from logsilt.sinks.raw_formats import SequenceFiles, TextFiles
from logsilt.sinks.table_formats import AvroFiles, OrcFiles, ParquetFiles
from logsilt.sources.broker import BrokerConfig
from logsilt.sources.tables import ParquetLogSource

FORMATS = {
    "sequence": SequenceFiles,
    "text": TextFiles,
    "parquet": ParquetFiles,
    "orc": OrcFiles,
    "avro": AvroFiles,
}
STEPS = {"parse_json": parse_json} | {
    name: step
    for module in (decoding, event_time, routing)
    for name, step in vars(module).items()
    if re.fullmatch(r"time_from_\w+|partition_by_\w+|\w+_to_table", name)
}


@dataclass(frozen=True)
class Group:
    """An independent archiver with its own source, processing spec, archive and optional finalizer."""

    source: BrokerConfig | ParquetLogSource
    spec: ArchiveSpec
    archive: Archive
    finalizer: Finalizer | None


def load_groups(
    spark: SparkSession, settings: Mapping, names: Sequence[str] = ()
) -> list[Group]:
    """Load the named consumer groups, or all groups by default. Each writes under ``<root>/<group name>``."""
    defaults = dict(settings)
    overrides = defaults.pop("groups", {})
    if not overrides or set(names) - set(overrides):
        raise ValueError(
            f"the settings define these groups only: {', '.join(overrides) or 'none'}"
        )
    try:
        with temporary_checkpoints():
            return [
                _build_group(spark, name, **(defaults | overrides[name]))
                for name in names or overrides
            ]
    except (TypeError, PySparkException, Py4JJavaError) as error:
        raise ValueError(f"invalid settings: {error}") from error


def build_file_format(name: str = "parquet", **options) -> FileFormat:
    """Build a file format from its configured name and options."""
    if name not in FORMATS:
        raise ValueError(f"the format must be one of {', '.join(FORMATS)}")
    if "delimiter" in options:
        options["delimiter"] = options["delimiter"].encode("latin-1")
    return FORMATS[name](**options)


def _build_group(
    spark: SparkSession, name: str, root: str, source: Mapping, **settings
) -> Group:
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(f"{name!r} cannot name a group's folder")
    file_format = build_file_format(**settings.pop("format", {}))
    finalize_config = dict(settings.pop("finalize", {}))
    spec = ArchiveSpec(
        **{
            key: _SPEC_PARSERS.get(key, _identity)(value)
            for key, value in settings.items()
        }
    )
    _validate_routes(spark, spec)

    finalizer = None
    if not spec.template and (layout := _get_time_layout(settings.get("route", []))):
        if "tables" in finalize_config:
            finalize_config["tables"] = Tables(**finalize_config["tables"]).over(
                file_format, spec.record_types(spark)
            )
        finalizer = Finalizer(
            layout, spec.timed, destinations=spec.destinations, **finalize_config
        )
    elif finalize_config:
        raise ValueError(
            "only a group whose folders are event times alone can be finalized"
        )
    reader = (
        BrokerConfig(**source) if "servers" in source else ParquetLogSource(**source)
    )
    spec.check_order(reader.in_order)
    return Group(
        reader,
        spec,
        Archive(spark, f"{root.rstrip('/')}/{name}", file_format, name),
        finalizer,
    )


def _validate_routes(spark: SparkSession, spec: ArchiveSpec) -> None:
    """Dry-run each route on an empty JSON object to catch invalid columns, time zones, patterns and placeholders."""
    topics = (
        list(spec.route) if isinstance(spec.route, Mapping) else [decoding.ANY_TOPIC]
    )
    sample_df = spark.range(1).selectExpr(
        "id AS partition_no", "id AS msg_offset", "binary('{}') AS payload"
    )
    messages = union_all(
        [
            create_empty_df(spark, LOG_SCHEMA),
            sample_df.withColumn("topic", explode(lit(topics))),
        ]
    )
    routed_df = union_all(df.drop("record") for df in spec.routed(messages, clock_ms=0))
    paths_df = spec.named(
        routed_df.withColumnRenamed("msg_offset", "batch_offset"),
        extension="",
        clock_ms=0,
    )
    paths_df.select("path", spec.subscription.keeps()).collect()


def _get_time_layout(route: Sequence | Mapping) -> TimeLayout | None:
    """Return the time layout if every route partitions only by the same ``partition_by_time`` step, else None."""
    routes = route.values() if isinstance(route, Mapping) else [route]
    first, *others = (
        [step for step in steps if step["step"].startswith("partition_by")]
        for steps in routes
    )
    if [step["step"] for step in first] != ["partition_by_time"] or any(
        other != first for other in others
    ):
        return None
    return TimeLayout(**first[0]["layout"]) if "layout" in first[0] else DAYS


def _build_route(steps: Sequence | Mapping) -> Step | dict[str, Step]:
    if isinstance(steps, Mapping):
        return {
            topic: _build_route(topic_steps) for topic, topic_steps in steps.items()
        }
    return chain_steps(*(_build_step(**step) for step in steps))


def _build_step(step: str, **kwargs) -> Step:
    function = STEPS.get(step) or _import_callable(step)
    kwargs = {
        key: _STEP_ARGUMENT_PARSERS.get(key, _identity)(value)
        for key, value in kwargs.items()
    }
    inspect.signature(function).bind(None, **kwargs)
    return partial(function, **kwargs)


def _import_callable(name: str) -> Callable:
    module_name, separator, function_name = name.partition(":")
    if not separator:
        raise ValueError(
            f"{name!r} is no built-in step, nor a function given as module:name"
        )
    return getattr(importlib.import_module(module_name), function_name)


def _schemas(given: str | Mapping) -> str | dict[int, str]:
    """Parse the ``schemas`` setting: either a schema table path or a mapping of schema IDs to definitions."""
    return (
        given
        if isinstance(given, str)
        else {int(schema_id): definition for schema_id, definition in given.items()}
    )


def _identity(value):
    return value


def _make_config_parser(config_class: type) -> Callable[[Mapping], object]:
    return lambda options: config_class(**options)


_SPEC_PARSERS = {
    "route": _build_route,
    "transform": _import_callable,
    "subscription": _make_config_parser(Subscription),
    "limits": _make_config_parser(BatchLimits),
    "flush": _make_config_parser(FlushPolicy),
    "template": _make_config_parser(PathTemplate),
    "destinations": _make_config_parser(DestinationConfig),
}
_STEP_ARGUMENT_PARSERS = {
    "layout": _make_config_parser(TimeLayout),
    "record_type": declared_type,
    "descriptors": lambda path: Path(path).read_bytes(),
    "schemas": _schemas,
    "decoder": _import_callable,
    "router": _import_callable,
}
