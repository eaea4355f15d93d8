"""The command line: ``python -m logsilt COMMAND ...``."""

import argparse
import signal
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, explode, lit, make_valid_utf8

from logsilt.functions.json_types import render
from logsilt.functions.paths import OFFSETS_PER_FOLDER
from logsilt.jobs import maintenance
from logsilt.jobs.spec import ArchiveSpec
from logsilt.model import MESSAGE_KEYS
from logsilt.operators import audits
from logsilt.operators.decoding import topic_filter
from logsilt.operators.listing import FOLDER_COLUMNS, filter_data_files, markers
from logsilt.operators.messages import Subscription, select_topics
from logsilt.operators.progress import compute_lag_metrics, compute_shard_progress
from logsilt.operators.side_tables import SideTable
from logsilt.plans.index import PLANS
from logsilt.session import (
    build_session,
    checkpoint_to_table,
    temporary_checkpoints,
    union_all,
    wall_clock_ms,
)
from logsilt.settings import Group, load_groups
from logsilt.sinks.raw_formats import TextFiles
from logsilt.sources.tables import TABLE_SCHEMAS, read_validated_parquet
from logsilt.streaming.service import ArchiverService
from logsilt.streaming.spool import Spool


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a check finds faults, or nothing to check."""
    options = _build_parser().parse_args(argv)
    with temporary_checkpoints():
        result = options.command(
            SparkSession.getActiveSession() or build_session(), options
        )
        return 0 if result is None else _report_result(result, options)


def archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run consumer groups until they have caught up, or with --trigger-seconds until terminated."""
    service = ArchiverService(_groups(spark, options, options.group))
    if options.trigger_seconds:
        for stop_signal in (signal.SIGTERM, signal.SIGINT):
            signal.signal(stop_signal, lambda *_: service.stop())
    service.run(options.trigger_seconds)


def finalize(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Register and mark a group's completed time folders."""
    group = _load_group(spark, options)
    if group.finalizer is None:
        raise ValueError(
            "only a group whose folders are event times alone can be finalized"
        )
    return group.finalizer.run(
        *_read_log_and_commits(group),
        group.archive.group,
        group.archive.root,
        options.now,
    )


def lag(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report how far groups are behind the producers."""
    groups = _groups(spark, options, options.group)
    progress = union_all(
        compute_shard_progress(*_read_log_and_commits(group), group.spec.timed)
        for group in groups
    )
    return compute_lag_metrics(
        select_topics(progress, Subscription(exclude=options.exclude)), options.now
    )


def verify(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check a group's files for miscounted batches and for doubled or missing offsets."""
    group = _load_group(spark, options)
    files = _files(group, options.topic)
    if options.offsets:
        records = _read_audit_records(
            group, audits.covering_files(files, *options.offsets)
        )
        return audits.audit_offset_range(records, *options.offsets).withColumn(
            "passed", col("bad_batches") == 0
        )
    offsets = checkpoint_to_table(
        _read_audit_records(group, files).select("path", "msg_offset")
    )
    return audits.verify(offsets, expected_total=options.expected_total)


def audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check a group's files against its ledger, which allows for filtered and quarantined messages."""
    group = _load_group(spark, options)
    stored = union_all(
        records.drop("record") for records in _read_stored_tables(group, _files(group))
    )
    return audits.audit_ledger(stored, group.archive.files())


def show(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Print a group's stored records: payloads as text, and typed rows as JSON."""
    group = _load_group(spark, options)

    def as_text(records: DataFrame) -> DataFrame:
        typed = "record" in records.columns
        content = (
            render(records.record, records.schema["record"].dataType)
            if typed
            else records.payload.cast("string")
        )
        return records.select(
            "path", *MESSAGE_KEYS, make_valid_utf8(content).alias("content")
        )

    return union_all(
        map(as_text, _read_stored_tables(group, _files(group, options.topic)))
    )


def reset(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Forget a group's offsets of a topic or shard. Raise its generation before running it again."""
    store = _load_group(spark, options).archive
    store.reset(options.topic, options.partition)
    return store.offsets()


def backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild folders of a group from a backup group, and list the files that are retired."""
    group, backup = _groups(spark, options, [options.group, options.backup_group])
    maintenance.check_backup_covers(group.archive, backup.archive)
    messages = maintenance.records_to_messages(
        filter_data_files(_read_message_records(backup))
    )
    maintenance.backfill(
        group.archive,
        messages,
        _get_rebuild_spec(group, options),
        options.folder,
        options.now,
    )
    return group.archive.retired_files()


def replay(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a group's quarantine through its present route, and count what remains."""
    group = _load_group(spark, options)
    maintenance.replay_quarantine(
        group.archive, _get_rebuild_spec(group, options), options.now
    )
    return group.archive.quarantine().groupBy("topic", "error").count()


def compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the files of each marked folder into one per shard and range of offsets."""
    group = _load_group(spark, options)
    if group.spec.template or group.spec.destinations:
        raise ValueError("only files with their usual names can be compacted")
    marked = SideTable(markers(group.archive.listing()))
    complete = marked.join_to(
        filter_data_files(_read_message_records(group)),
        FOLDER_COLUMNS,
        "semi",
        salt_by="msg_offset",
    )
    generation = _get_rebuild_spec(group, options).generation
    return maintenance.compact(
        group.archive, complete, generation, options.offsets_per_file
    )


def adopt(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Take over the files and offsets that another archiver left, and list the uncommitted files that are retired."""
    store = _load_group(spark, options).archive
    maintenance.adopt_existing_files(
        store,
        read_validated_parquet(spark, options.commits, TABLE_SCHEMAS["offset_commits"]),
    )
    return store.retired_files()


def leftovers(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List what a stopped group no longer needs: retired files, and held-back messages since published."""
    group = _load_group(spark, options)
    deliveries = lit(Spool(group.archive, group.spec).leftovers(options.now)).cast(
        "array<string>"
    )
    spooled = spark.range(1).select(
        lit("delivery").alias("kind"), explode(deliveries).alias("location")
    )
    return spooled.union(
        group.archive.retired_files().select(lit("retired file"), "kept_at")
    )


def plan(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made plan over a folder of tables."""
    return PLANS[options.name](spark, options.data_dir)


def _report_result(result: DataFrame, options: argparse.Namespace) -> int:
    is_check = "passed" in result.columns
    result = checkpoint_to_table(result) if is_check else result
    if options.output:
        result.write.mode("append").parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
    return int(is_check and not result.agg(bool_and("passed")).first()[0])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logsilt", description="Archive broker logs, and look after the archive."
    )
    commands = parser.add_subparsers(required=True)

    def add(command: Callable, groups: str | None = "one") -> Callable:
        own = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        own.set_defaults(command=command)
        if groups:
            own.add_argument("settings", type=Path, help="a TOML file")
            how_many = (
                {"required": True}
                if groups == "one"
                else {"action": "append", "default": []}
            )
            own.add_argument("--group", **how_many)
            own.add_argument(
                "--now",
                type=_instant_ms,
                default=wall_clock_ms(),
                help="the present, as an ISO time",
            )
        own.add_argument(
            "--output",
            help="append the result to this Parquet folder instead of printing it",
        )
        own.add_argument("--rows", type=int, default=100, help="how many rows to print")
        return own.add_argument

    add(archive, groups="any")(
        "--trigger-seconds",
        type=float,
        help="keep running, and look for messages this often",
    )
    add(finalize)
    add(lag, groups="any")("--exclude", help="leave out topics that match this pattern")
    option = add(verify)
    option("--topic")
    option("--expected-total", type=int, help="fail unless this many records are found")
    option(
        "--offsets",
        type=int,
        nargs=2,
        metavar=("START", "END"),
        help="only count the batches covering these",
    )
    add(audit)
    add(show)("--topic")
    option = add(reset)
    option("--topic", required=True)
    option("--partition", type=int)
    rebuilding = add(backfill)
    rebuilding("--backup-group", required=True)
    rebuilding(
        "--folder",
        action="append",
        required=True,
        help="such as dt=2024-10-31; may be repeated",
    )
    merging = add(compact)
    merging(
        "--offsets-per-file",
        type=int,
        default=OFFSETS_PER_FOLDER,
        help="0 for one file however large",
    )
    for option in (rebuilding, merging, add(replay)):
        option(
            "--generation",
            type=int,
            required=True,
            help="a generation that the archive does not have yet",
        )
    add(adopt)(
        "--commits",
        required=True,
        help="a Parquet table of the other archiver's offset commits",
    )
    add(leftovers)
    option = add(plan, groups=None)
    option("name", choices=PLANS, metavar="NAME", help=", ".join(PLANS))
    option("data_dir")
    return parser


def _instant_ms(text: str) -> int:
    moment = datetime.fromisoformat(text)
    return int(moment.replace(tzinfo=moment.tzinfo or UTC).timestamp() * 1_000)


def _groups(
    spark: SparkSession, options: argparse.Namespace, names: Sequence[str]
) -> list[Group]:
    return load_groups(spark, tomllib.loads(options.settings.read_text()), names)


def _load_group(spark: SparkSession, options: argparse.Namespace) -> Group:
    return _groups(spark, options, [options.group])[0]


def _read_log_and_commits(group: Group) -> tuple[DataFrame, DataFrame]:
    counts = group.archive.counts()
    return group.source.read_from(counts), counts.withColumnRenamed(
        "committed_count", "next_offset"
    )


def _get_rebuild_spec(group: Group, options: argparse.Namespace) -> ArchiveSpec:
    if options.generation == group.spec.generation:
        raise ValueError(
            f"the group itself archives under generation {options.generation}; choose another"
        )
    return replace(group.spec, generation=options.generation)


def _files(group: Group, topic: str | None = None) -> DataFrame:
    return group.archive.files().where(
        lit(True) if topic is None else col("topic") == topic
    )


def _read_stored_tables(group: Group, files: DataFrame) -> list[DataFrame]:
    types = group.spec.record_types(group.archive.spark)
    return [
        group.archive.read_files(files.where(topic_filter(entry, types)), kind)
        for entry, kind in types.items()
    ]


def _read_audit_records(group: Group, files: DataFrame) -> DataFrame:
    return union_all(
        audits.to_audit_records(stored, group.archive.root.name)
        for stored in _read_stored_tables(group, files)
    )


def _read_message_records(group: Group) -> DataFrame:
    if isinstance(group.archive.format, TextFiles) or any(
        group.spec.record_types(group.archive.spark).values()
    ):
        raise ValueError(
            f"group {group.archive.group} does not store whole messages with their offsets"
        )
    return _read_audit_records(group, _files(group))
