"""Tests for query plan properties that cannot be detected from results on small tables."""

import re

import pytest
from pyspark.sql.functions import col

from logsilt.jobs.ingest import ingest
from logsilt.jobs.spec import ArchiveSpec
from logsilt.operators.listing import filter_data_files
from logsilt.operators.messages import split_rejects
from logsilt.operators.routing import partition_by_channel
from logsilt.operators.side_tables import SideTable
from logsilt.plans.common import route_json_by_day
from logsilt.session import checkpoint_to_table, temporary_checkpoints
from logsilt.sinks.archive import Archive
from logsilt.sinks.file_format import sort_and_deduplicate
from logsilt.sinks.table_formats import ParquetFiles
from logsilt.sources.tables import read_table
from logsilt.storage import Folder
from tests.logs import events, make_df


@pytest.fixture
def explained(capsys):
    def get_query_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_query_plan


def test_filters_on_routed_columns_do_not_reparse_payloads(spark, odd_dir, explained):
    valid_df, _ = split_rejects(
        route_json_by_day(read_table(spark, odd_dir, "json_log"))
    )
    assert (
        explained(valid_df.where("event_ms > 0 AND segments[0] > 'dt=2024'")).count(
            "from_json("
        )
        == 1
    )


@pytest.mark.parametrize("session_name", ["spark", "strained"])
@pytest.mark.parametrize("base", [ParquetFiles])
def test_publishing_shuffles_payloads_once_for_any_number_of_files(
    request, session_name, base, tmp_path, explained
):
    class PlanCapturingFormat(base):
        def write(self, rows, files, root, order):
            plans.append(explained(sort_and_deduplicate(rows, order, col("payload"))))

    session = request.getfixturevalue(session_name)
    plans = []
    archive = Archive(session, str(tmp_path), PlanCapturingFormat())
    ingest(archive, make_df(session, events(range(30))), ArchiveSpec(route_json_by_day))
    assert len(re.findall(r"\) Exchange\nInput .*payload", plans[0])) == 1


def test_root_filter_is_pushed_down_to_scan(spark, odd_dir, explained):
    plan = explained(
        filter_data_files(
            read_table(spark, odd_dir, "archive_records"), "daily"
        ).select("topic")
    )
    assert (
        "StringStartsWith(path,daily/)" in plan
        and "ReadSchema: struct<path:string>" in plan
    )


def test_only_temporary_checkpoints_are_cleaned_up(spark):
    persistent_df = checkpoint_to_table(spark.range(3))
    with temporary_checkpoints():
        temp_file = Folder(checkpoint_to_table(persistent_df).inputFiles()[0])
        assert temp_file.exists()
    assert (temp_file.exists(), persistent_df.count()) == (False, 3)


def test_large_side_table_is_broadcast_from_files_and_not_inlined_in_plan(
    spark, explained
):
    joined_df = SideTable(spark.range(20_000), costly=True).join_to(
        spark.range(19_990, 30_000), ["id"], "inner"
    )
    plan = explained(joined_df)
    assert "BroadcastHashJoin" in plan and "LocalTableScan" not in plan
    assert joined_df.count() == 10


def test_channel_is_parsed_once_per_json_path(spark, odd_dir, explained):
    routed_df = partition_by_channel(
        read_table(spark, odd_dir, "json_log"),
        ["context.channel", "dimensions.channel"],
    )
    assert explained(routed_df).count("from_json(StructField( channel") == 2
