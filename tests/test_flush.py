import pytest

from logsilt.operators.flush import FlushPolicy, evaluate_flush_policy
from tests.logs import make_df
from tests.models.terms import HOUR_MS, NOW_MS

OPEN_FILES = [
    ("g", "large", 0, 60, NOW_MS),
    ("g", "large", 0, 40, NOW_MS),
    ("g", "mixed", 0, 1, NOW_MS - HOUR_MS),
    ("g", "mixed", 0, 1, NOW_MS),
    ("other", "old", 0, 1, NOW_MS - HOUR_MS),
]


@pytest.mark.parametrize(
    ("policy", "due"),
    [
        (FlushPolicy(), {"old"}),
        (FlushPolicy(max_age_seconds=3_601), set()),
        (FlushPolicy(age_of_youngest=False), {"old", "mixed"}),
        (FlushPolicy(max_bytes=100), {"old", "large"}),
        (FlushPolicy(max_open_files=4), {"old"}),
        (FlushPolicy(max_open_files=3, max_age_seconds=3_601), {"large", "mixed"}),
        (FlushPolicy(mark_topics="mix.*"), {"old", "mixed"}),
        (FlushPolicy(mark_topics="mix.*", minute_mark=1), {"old"}),
    ],
)
def test_flush_is_triggered_by_size_age_open_files_or_minute_mark(spark, policy, due):
    schema = "consumer_group string, topic string, partition_no bigint, n_bytes bigint, created_ms bigint"
    partitions_df = evaluate_flush_policy(
        make_df(spark, OPEN_FILES, schema), policy, NOW_MS
    )
    assert {row.topic for row in partitions_df.where("due").collect()} == due
