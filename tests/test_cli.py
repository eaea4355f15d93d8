"""Tests for settings loading and the command-line interface."""

import json
import tomllib
from pathlib import Path

import pytest

from logsilt.cli import main
from logsilt.operators.messages import Subscription
from logsilt.settings import load_groups
from logsilt.sources.broker import BrokerConfig, kafka_records_to_log
from tests.logs import (
    get_committed_counts,
    write_input_file,
    events,
    filter_parsable_offsets,
    make_df,
)

CONFIG_TEMPLATE = """
root = "{folder}/store"
source = {{ location = "{folder}/inbox", in_order = true }}

[groups.backup]
format = {{ name = "sequence", keep_keys = true }}

[groups.daily]
format = {{ name = "parquet" }}
route = [{{ step = "time_from_json" }}, {{ step = "partition_by_time" }}]

[groups.typed]
format = {{ name = "orc" }}
route = [{{ step = "json_to_table", record_type = "struct<n:int>" }}, {{ step = "partition_by_offset", size = 5 }}]
"""


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command with CONFIG_TEMPLATE and returns its exit code and output rows."""
    (tmp_path / "settings.toml").write_text(CONFIG_TEMPLATE.format(folder=tmp_path))
    output_paths = (tmp_path / f"output{n}" for n in range(99))

    def run_command(name, *options):
        output_path = next(output_paths)
        exit_code = main(
            [
                name,
                str(tmp_path / "settings.toml"),
                *options,
                "--output",
                str(output_path),
            ]
        )
        return exit_code, (
            sorted(spark.read.parquet(str(output_path)).collect())
            if output_path.exists()
            else None
        )

    return run_command


def test_groups_run_independently_and_report_lag(spark, run, tmp_path):
    write_input_file(tmp_path / "inbox", events(range(3)))
    run("archive")
    write_input_file(tmp_path / "inbox", events(range(3, 6)))
    run("archive", "--group", "backup")

    lag = {(row.consumer_group, row.metric): row.metric_value for row in run("lag")[1]}
    assert [lag[group, "lag.offsets"] for group in ("backup", "daily", "typed")] == [
        0,
        3,
        3,
    ]
    assert [lag[group, "lag.seconds"] for group in ("backup", "daily", "typed")] == [
        0,
        9 * 3_600,
        0,
    ]
    assert [row.content for row in run("show", "--group", "typed")[1]] == [
        f'{{"n":{n}}}' for n in range(3)
    ]
    assert [
        run("verify", "--group", "backup", "--expected-total", total)[0]
        for total in ("6", "7")
    ] == [0, 1]
    assert (
        run("verify", "--group", "backup", "--topic", "other", "--expected-total", "6")[
            0
        ]
        == 1
    )
    # Corrupt a file outside the requested offset range to check that it is not read.
    (tmp_path / f"store/backup/t/offset=0/1_0_{0:020d}").write_bytes(b"spoiled")
    assert run("verify", "--group", "backup", "--offsets", "4", "9") == (
        0,
        [("backup", "t", 0, 3, 3, 1, 3, 0, True)],
    )

    assert run("reset", "--group", "backup", "--topic", "t", "--partition", "0") == (
        0,
        [],
    )
    with pytest.raises(ValueError, match="has not caught up"):
        run(
            "backfill",
            "--group",
            "daily",
            "--backup-group",
            "backup",
            "--folder",
            "any",
            "--generation",
            "2",
        )
    groups = load_groups(spark, tomllib.loads((tmp_path / "settings.toml").read_text()))
    assert [get_committed_counts(group.archive) for group in groups] == [
        {},
        {("t", 0): 3},
        {("t", 0): 3},
    ]


def test_audits_finalizes_and_backfills_parsed_group(run, tmp_path):
    write_input_file(tmp_path / "inbox", events(range(9)))
    run("archive", "--group", "backup", "--group", "daily")
    daily_args = ("--group", "daily")
    now_args = ("--now", "2024-11-01T12:00:00Z")

    assert (run("verify", *daily_args)[0], run("audit", *daily_args)[0]) == (1, 0)
    assert run("finalize", *daily_args, *now_args) == (
        0,
        [("t", "dt=2024-10-31", 1, False)],
    )
    assert run("compact", *daily_args, "--generation", "2")[1] == [
        (f"t/dt=2024-10-31/2_0_{0:020d}.parquet", 1, 0)
    ]
    backfill_args = (
        "--backup-group",
        "backup",
        "--folder",
        "dt=2024-11-01",
        "--generation",
        "3",
    )
    assert len(run("backfill", *daily_args, *backfill_args)[1]) == 2
    assert [row.kind for row in run("leftovers", *daily_args)[1]] == [
        "retired file"
    ] * 2
    assert run("replay", *daily_args, "--generation", "4")[1] == [
        ("t", "payload is no JSON object", 1)
    ]
    assert [
        json.loads(row.content)["n"] for row in run("show", *daily_args)[1]
    ] == filter_parsable_offsets(range(9))
    assert run("audit", *daily_args)[0] == 0


def test_plan_command_prints_rows(spark, odd_dir, capsys):
    assert main(["plan", "select_topics", odd_dir]) == 0
    assert "billing.charges" in capsys.readouterr().out


def test_loads_example_settings(spark, tmp_path):
    settings = tomllib.loads(
        (Path(__file__).parents[1] / "examples/archiver.toml").read_text()
    )
    assert len(load_groups(spark, settings | {"root": str(tmp_path)})) == len(
        settings["groups"]
    )


@pytest.mark.parametrize(
    "group",
    [
        {"genration": 2},
        {"route": [{"step": "guess"}]},
        {"route": [{"step": "time_from_json"}]},
        {"route": [{"step": "partition_by_time"}]},
        {"route": [{"step": "partition_by_offset", "seize": 5}]},
        {
            "route": [
                {"step": "time_from_json", "unit": "days"},
                {"step": "partition_by_time"},
            ]
        },
        {
            "route": [
                {"step": "partition_by_arrival", "layout": {"zone": "Mars/Olympus"}}
            ]
        },
        {"format": {"name": "text", "delimiter": "ab"}},
        {"subscription": {"include": "a", "exclude": "b"}},
        {"subscription": {"include": "("}},
        {"limits": {}},
        {"flush": {}},
        {"finalize": {"lookback": 3}},
        {"format": {"name": "text", "compression": {".*": "lzo"}}},
        {
            "format": {"name": "sequence"},
            "route": [{"step": "time_from_json"}, {"step": "partition_by_time"}],
            "finalize": {"tables": {"database": "logs"}},
        },
    ],
    ids=json.dumps,
)
def test_rejects_invalid_settings_before_reading_source(spark, tmp_path, group):
    with pytest.raises(ValueError):
        load_groups(
            spark,
            {
                "root": str(tmp_path),
                "source": {"location": "/nowhere"},
                "groups": {"g": group},
            },
        )


def test_broker_options(spark):
    broker = BrokerConfig(
        "broker.invalid:9093", "latest", 500, {"security.protocol": "SSL"}
    )
    options = broker.stream_options(Subscription(exclude="a|b"))
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "latest",
        "500",
    )
    assert options["kafka.security.protocol"] == "SSL"
    assert options["subscribePattern"] == "(?!(?:a|b)$).*"
    assert broker.stream_options(
        Subscription(topics=["a", "b"]), resuming=True
    ).items() >= {
        ("subscribe", "a,b"),
        ("startingOffsets", "earliest"),
    }
    committed_counts_df = make_df(
        spark,
        [("t", 2, 7)],
        "topic string, partition_no bigint, committed_count bigint",
    )
    (tail_options,) = broker.tail_options(committed_counts_df)
    assert (tail_options["assign"], tail_options["startingOffsets"]) == (
        '{"t": [2]}',
        '{"t": {"2": 6}}',
    )


def test_converts_kafka_records_to_log_schema(spark):
    kafka_df = spark.sql(
        """SELECT X'01' AS key, X'02' AS value, 't' AS topic, 3 AS partition, 4L AS offset,
                  timestamp_millis(-1) AS timestamp, array(named_struct('key', 'k', 'value', X'05')) AS headers"""
    )
    assert kafka_records_to_log(kafka_df).dtypes == make_df(spark, []).dtypes
    assert kafka_records_to_log(kafka_df).collect() == [
        ("t", 3, 4, b"\x01", b"\x02", None, [("k", b"\x05")])
    ]
