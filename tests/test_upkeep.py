"""Tests for archive finalization and maintenance, including idempotency and crash recovery."""

import shutil
import uuid
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from logsilt.functions.paths import HOURS, TimeLayout
from logsilt.jobs import maintenance
from logsilt.jobs.ingest import ingest
from logsilt.jobs.migrate import (
    TEXT_EXTENSIONS,
    migrate,
    read_by_extension,
    unpack_files,
)
from logsilt.jobs.spec import ArchiveSpec
from logsilt.operators.audits import to_audit_records
from logsilt.operators.completion import completed_partitions, lookback_periods
from logsilt.operators.event_time import time_from_broker, time_from_json
from logsilt.operators.listing import filter_data_files
from logsilt.operators.messages import chain_steps
from logsilt.operators.reconcile import merge_log_into_backup
from logsilt.operators.routing import partition_by_field, partition_by_time
from logsilt.plans.common import route_json_by_day
from logsilt.sinks.archive import Archive
from logsilt.sinks.table_formats import ParquetFiles
from logsilt.sources.objects import list_objects
from logsilt.storage import Folder
from tests.crashes import SimulatedCrash, inject_crash
from tests.logs import (
    committed_paths,
    get_committed_counts,
    events,
    read_visible_files,
    in_order,
    message,
    filter_parsable_offsets,
    get_stored_offsets,
    make_df,
)
from tests.models.terms import NOW_MS, parse_iso_time

DAILY_SPEC = ArchiveSpec(route_json_by_day)
WRONG_ZONE_SPEC = ArchiveSpec(
    chain_steps(
        time_from_json, partial(partition_by_time, layout=TimeLayout(zone="Asia/Tokyo"))
    )
)
MISROUTED_PARTITIONS = ["dt=2024-10-31", "dt=2024-11-01"]


def read_retired_files(archive):
    return {
        row.path: Path(archive.root.path, row.kept_at).read_bytes()
        for row in archive.retired_files().collect()
    }


def get_completed_folders(spark, watermark, folders, layout, lookback):
    watermarks_df = make_df(
        spark, [("t", parse_iso_time(watermark))], "topic string, watermark_ms bigint"
    )
    status_columns = {"present": col("folder").isin(folders), "marked": lit(False)}
    periods_df = lookback_periods(watermarks_df, layout, lookback).withColumns(
        status_columns
    )
    return [
        row.folder
        for row in completed_partitions(periods_df).orderBy("mark_order").collect()
    ]


def test_lookback_orders_daily_partition_after_its_hourly_partitions(spark):
    days = [f"dt=2014-07-{day}" for day in (19, 20, 21)]
    folders = [
        folder
        for day in days
        for folder in (*(f"{day}/hr={hour:02d}" for hour in range(24)), day)
    ]
    assert (
        get_completed_folders(spark, "2014-07-21T01:51:36", folders, HOURS, 28)
        == folders[23:51]
    )


def test_minute_partition_is_incomplete_until_dst_repeat_has_passed(spark):
    folders = ["dt=2024-11-03/hr=00/min=10", "dt=2024-11-03/hr=01/min=10"]
    layout = TimeLayout("minute", "America/New_York")
    assert (
        get_completed_folders(spark, "2024-11-03T01:30:00-04:00", folders, layout, 200)
        == folders[:1]
    )
    assert (
        get_completed_folders(spark, "2024-11-03T01:30:00-05:00", folders, layout, 200)
        == folders
    )


def test_backfill_and_compaction_never_overwrite_another_jobs_files(spark, archive):
    log_df = make_df(spark, events(range(3)))
    ingest(archive, log_df, DAILY_SPEC)
    maintenance.backfill(
        archive, log_df, replace(DAILY_SPEC, generation=2), MISROUTED_PARTITIONS, NOW_MS
    )
    old_files = read_visible_files(archive)
    records_df = filter_data_files(to_audit_records(archive.read(), "root"))
    with inject_crash("before publishing"):
        with pytest.raises(ValueError, match="itself archives under generation 1"):
            maintenance.backfill(
                archive, log_df, DAILY_SPEC, MISROUTED_PARTITIONS, NOW_MS
            )
        with pytest.raises(ValueError, match="itself archives under generation 1"):
            maintenance.compact(archive, records_df, generation=1)
        with pytest.raises(ValueError, match="another job"):
            maintenance.compact(archive, records_df, generation=2)
    assert read_visible_files(archive) == old_files


def test_adoption_preserves_committed_files_and_recovers_from_crash(
    spark, archive, tmp_path
):
    source_archive = Archive(spark, str(tmp_path / "other"), archive.format)
    log_df = make_df(spark, events(range(12)))
    for end in (5, 12):
        ingest(source_archive, log_df.where(f"msg_offset < {end}"), DAILY_SPEC)
    shutil.copytree(tmp_path / "other/t", tmp_path / "archive/t")
    commits_df = source_archive.commits().where("next_offset = 5")
    with inject_crash("while retiring"), pytest.raises(SimulatedCrash):
        maintenance.adopt_existing_files(archive, commits_df)
    for _ in range(2):
        maintenance.adopt_existing_files(archive, commits_df)
        ingest(archive, log_df, replace(DAILY_SPEC, generation=3))

    expected = [(n, 1 if n < 5 else 3) for n in filter_parsable_offsets(range(12))]
    assert (
        in_order(archive.read_files(archive.found_files()), "msg_offset", "generation")
        == expected
    )
    assert (
        read_visible_files(source_archive).items()
        <= (read_visible_files(archive) | read_retired_files(archive)).items()
    )
    assert set(read_visible_files(archive)) == committed_paths(archive)


def test_backfill_recovers_from_crash_and_is_idempotent(spark, archive):
    log_df = make_df(spark, events(range(12)))
    ingest(archive, log_df.where("msg_offset < 10"), WRONG_ZONE_SPEC)
    old_files = read_visible_files(archive)
    run_backfill = partial(
        maintenance.backfill,
        archive,
        log_df,
        replace(DAILY_SPEC, generation=2),
        MISROUTED_PARTITIONS,
        NOW_MS,
    )
    with inject_crash("before committing"), pytest.raises(SimulatedCrash):
        run_backfill()
    assert set(in_order(archive.read(), "generation")) == {1}

    for _ in range(2):
        run_backfill()
        assert in_order(archive.read(), "msg_offset", "folder") == [
            (n, MISROUTED_PARTITIONS[n >= 6])
            for n in filter_parsable_offsets(range(10))
        ]
    assert read_retired_files(archive) == old_files
    assert set(read_visible_files(archive)) == committed_paths(archive)
    assert get_committed_counts(archive) == {("t", 0): 10}


def test_quarantine_replay_skips_messages_recovered_by_backfill(spark, archive):
    log_df = make_df(spark, events(range(5)))
    lenient_router = chain_steps(time_from_broker, partition_by_time)
    ingest(archive, log_df, DAILY_SPEC)
    maintenance.backfill(
        archive,
        log_df,
        ArchiveSpec(lenient_router, generation=2),
        MISROUTED_PARTITIONS,
        NOW_MS,
    )
    maintenance.replay_quarantine(
        archive, ArchiveSpec(lenient_router, generation=3), NOW_MS
    )
    assert get_stored_offsets(archive) == list(range(5))


def test_replay_moves_messages_out_of_quarantine_exactly_once(spark, archive):
    ingest(archive, make_df(spark, events(range(3, 12))), DAILY_SPEC)
    old_files = read_visible_files(archive)
    lenient_spec = ArchiveSpec(chain_steps(time_from_broker, partition_by_time))
    with pytest.raises(ValueError, match="generation"):
        maintenance.replay_quarantine(archive, lenient_spec, NOW_MS)

    for _ in range(2):
        maintenance.replay_quarantine(
            archive, replace(lenient_spec, generation=2), NOW_MS
        )
    assert (get_stored_offsets(archive), archive.quarantine().count()) == (
        list(range(3, 12)),
        0,
    )
    assert old_files.items() <= read_visible_files(archive).items()
    assert archive.ledger().last_commit("files").number == 1


def test_compaction_records_replaced_files(spark, tmp_path):
    archive = Archive(spark, str(tmp_path), ParquetFiles())
    headers = [{"header_key": "k", "header_value": b"v"}]
    for end in (2, 5):
        ingest(
            archive,
            make_df(
                spark,
                [row | {"headers": headers} for row in events(range(end), topic="_t")],
            ),
            DAILY_SPEC,
        )
    records_df = filter_data_files(to_audit_records(archive.read(), "root"))
    with inject_crash("before committing"), pytest.raises(SimulatedCrash):
        maintenance.compact(archive, records_df, generation=2)

    old_paths, new_paths = (
        [f"%5Ft/dt=2024-10-31/{generation}_0_{n:020d}.parquet" for n in (0, 2)]
        for generation in (1, 2)
    )
    assert maintenance.compact(archive, records_df, generation=2).collect() == [
        (new_paths[0], 2, 0)
    ]
    assert sorted(archive.retired_files().drop("kept_at").collect()) == [
        (path, new_paths[0]) for path in old_paths
    ]
    assert in_order(archive.read(), "msg_offset", "headers") == [
        (n, [("k", b"v")]) for n in (0, 1, 2, 4)
    ]


def test_compaction_preserves_truncated_partition_name(spark, archive):
    long_type = "x" * 300
    by_type_spec = ArchiveSpec(partial(partition_by_field, field="type"))
    ingest(archive, make_df(spark, [message(0, {"type": long_type})]), by_type_spec)
    (old_path,) = read_visible_files(archive)
    maintenance.compact(
        archive,
        filter_data_files(to_audit_records(archive.read(), "root")),
        generation=2,
    )
    assert list(read_visible_files(archive)) == [old_path.replace("/1_0_", "/2_0_")]
    assert in_order(archive.read(), "segments") == [[long_type]]


def test_compaction_can_split_large_topic_partition_across_files(spark, archive):
    ingest(
        archive, make_df(spark, map(message, range(300))), ArchiveSpec(batch_offsets=64)
    )
    maintenance.compact(
        archive,
        filter_data_files(to_audit_records(archive.read(), "root")),
        generation=2,
        offsets_per_file=128,
    )
    assert in_order(archive.read(), "generation", "batch_offset") == [
        (2, n // 128 * 128) for n in range(300)
    ]


def test_merging_log_into_intact_backup_is_noop(spark, archive):
    log_df = make_df(spark, events(range(9)))
    ingest(archive, log_df, ArchiveSpec())
    merged_df = merge_log_into_backup(
        log_df,
        filter_data_files(to_audit_records(archive.read(), "backup")),
        archive.offsets(),
    )
    assert in_order(merged_df, "action", "dropped_copies") == [("kept", 0)] * 9


def test_migration_records_skipped_files(spark, archive, tmp_path):
    store = Folder.of(spark, str(tmp_path / "old"))
    contents = {"r/t/f/1_0_5.log": b"{}\n\n", "r/t/f/1_0_7.log": b"{}\n{"}
    unpack_files(make_df(spark, contents.items(), "path string, content binary"), store)
    migrate(
        archive,
        read_by_extension(
            filter_data_files(list_objects(spark, store)), store, TEXT_EXTENSIONS
        ),
        DAILY_SPEC,
    )
    assert (
        get_stored_offsets(archive),
        in_order(archive.quarantine(), "msg_offset"),
    ) == ([5], [6])
    assert archive.set_aside_files().collect() == [("r/t/f/1_0_7.log",)]
