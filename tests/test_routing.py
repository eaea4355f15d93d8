from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from logsilt.functions.paths import TimeLayout, escape_level, unescape_level
from logsilt.operators import routing
from logsilt.operators.event_time import time_from_first_of, time_from_json
from logsilt.operators.messages import Subscription, select_topics, transform_log
from logsilt.operators.naming import DestinationConfig, PathTemplate, with_file_path
from tests.logs import in_order, make_log_df, message, make_df
from tests.models.terms import NOW_MS, md5

INDIA_DATE_LAYOUT = TimeLayout(zone="Asia/Kolkata", prefixes=[""])


def folders(df):
    return in_order(df, "if(error IS NULL, array_join(segments, '/'), NULL)")


def make_late_evening_log(spark, *payloads):
    log_df = make_log_df(
        spark, *({"t": "2014-07-30 22:53:20"} | payload for payload in payloads)
    )
    return time_from_first_of(log_df.withColumn("clock_ms", lit(NOW_MS)), ["t"])


@pytest.mark.parametrize(
    ("layout", "expected"),
    [
        (TimeLayout(), "dt=2014-07-21"),
        (TimeLayout("hour", "IST"), "dt=2014-07-21/hr=08"),
        (TimeLayout("minute"), "dt=2014-07-21/hr=02/min=51"),
        (
            TimeLayout("hour", prefixes=["", "it's "], formats=["yyyy/MM, dd", "H"]),
            "2014/07, 21/it's 2",
        ),
    ],
)
def test_time_partition_paths(spark, layout, expected):
    timestamped_df = time_from_json(make_log_df(spark, {"@timestamp": 1405911096123}))
    assert folders(routing.partition_by_time(timestamped_df, layout)) == [expected]


@pytest.mark.parametrize(
    ("default", "unmapped"), [("raw", "raw/2014-07-31"), (None, "2014-07-31")]
)
def test_mapped_prefixes(spark, default, unmapped):
    total_payload = {"kind": "total"}
    timestamped_df = make_late_evening_log(
        spark,
        total_payload,
        {"kind": "view"},
        {},
        total_payload | {"t": "?"},
        total_payload | {"t": None},
    )
    routed_df = routing.partition_by_mapping(
        timestamped_df, "kind", {"total": "summary"}, default
    )
    expected = [
        "summary/2014-07-31",
        unmapped,
        "raw/1970-01-01",
        "raw/1970-01-01",
        "summary/2024-11-05",
    ]
    assert (
        folders(
            routing.partition_by_time(
                routed_df, INDIA_DATE_LAYOUT, undated="raw/1970-01-01"
            )
        )
        == expected
    )


def test_path_segments_follow_routing_step_order(spark):
    timestamped_df = make_late_evening_log(
        spark,
        {"a": {"b": {"c": "North Shore"}}},
        {"d": "second"},
        {"a": {"b": {"c": ""}}, "d": "x"},
    )
    routed_df = routing.partition_by_channel(
        routing.partition_by_time(timestamped_df, INDIA_DATE_LAYOUT), ["a.b.c", "d"]
    )
    assert folders(routed_df) == [
        "2014-07-31/NorthShore",
        "2014-07-31/second",
        "2014-07-31/others",
    ]


def test_python_router_errors_are_isolated_per_message(spark):
    log_df = make_log_df(spark, "4", "0", None)
    routed_df = routing.partition_by_function(
        log_df, lambda msg: [msg["topic"], 8 // int(msg["payload"])]
    )
    assert folders(routed_df) == ["t/2", None, None]
    assert "zero" in in_order(routed_df, "error")[1]


def test_escaping_produces_unique_non_hidden_path_segments(spark):
    round_trip_values = [
        *"a A a/b a%2Fb a+b _a .a a_ . .. é * {a} dt=1 ~".split(),
        "a b",
        "\n",
        "a\n",
    ]
    lossy_values = ["", "長" * 100, "長" * 101, "x" * 201]
    df = make_df(
        spark,
        list(enumerate(round_trip_values + lossy_values)),
        "msg_offset bigint, text string",
    )
    escaped_df = df.withColumn("name", escape_level(col("text")))
    names = in_order(escaped_df, "name")
    assert len(set(names)) == len(names)
    assert all(
        0 < len(name) <= 200 and name[0] not in "._" and not set(name) & set("/*{ \n")
        for name in names
    )
    assert (
        in_order(escaped_df.withColumn("back", unescape_level(col("name"))), "back")[
            : len(round_trip_values)
        ]
        == round_trip_values
    )


def named(spark, segments, topic="t", **options):
    schema = "topic string, partition_no long, segments array<string>, generation int, batch_offset long, clock_ms long"
    return (
        with_file_path(
            make_df(spark, [(topic, 0, segments, 10, 100, NOW_MS)], schema),
            ".gz",
            **options,
        )
        .first()
        .path
    )


def test_default_file_path(spark):
    assert named(spark, ["a", "b"]) == "t/a/b/10_0_00000000000000000100.gz"


def test_path_templates(spark):
    template = PathTemplate(
        "{site}/{partition}/{currentTimestamp}-{kafkaPartition}-{randomHex}",
        {"site": "eu"},
    )
    hash_prefix = md5(b"t/a/b/10_0_00000000000000000100")[:4]
    assert (
        named(spark, ["a", "b"], template=template)
        == f"eu/a/{NOW_MS}-0-{hash_prefix}.gz"
    )
    with pytest.raises(ValueError, match="nonsense"):
        named(spark, ["a"], template=PathTemplate("{nonsense}"))


def test_destinations(spark):
    config = DestinationConfig("old", {"own": "special"}, date(2024, 11, 1), "new")
    assert named(spark, ["dt=2024-10-31"], destinations=config).startswith("old/t/")
    assert named(spark, ["dt=2024-10-31"], "own", destinations=config).startswith(
        "special/own/"
    )
    assert named(spark, ["x", "dt=2024-11-01"], "own", destinations=config).startswith(
        "new/own/"
    )
    assert named(spark, ["offset=0"], destinations=config) is None
    hash_prefix_config = DestinationConfig("lake", spread=True)
    assert named(spark, ["a"], destinations=hash_prefix_config).startswith(
        f"{md5(b't/a')[:4]}/lake/t/a/"
    )


@pytest.mark.parametrize(
    ("subscription", "kept"),
    [
        (Subscription(), ["a", "ab", "b", "A"]),
        (Subscription(include="a|b"), ["a", "b"]),
        (Subscription(exclude="a.*"), ["b", "A"]),
        (Subscription(include="a", topics=["b"]), ["b"]),
    ],
)
def test_subscription_filters_topics(spark, subscription, kept):
    log_df = make_df(
        spark,
        [message(n, topic=topic) for n, topic in enumerate(["a", "ab", "b", "A"])],
    )
    assert in_order(select_topics(log_df, subscription), "topic") == kept


def test_subscription_include_and_exclude_are_mutually_exclusive():
    with pytest.raises(ValueError, match="not both"):
        Subscription(include="a", exclude="b")


def test_transform_must_preserve_log_columns(spark):
    with pytest.raises(ValueError, match="payload"):
        transform_log(make_log_df(spark, ""), lambda df: df.drop("payload"))
