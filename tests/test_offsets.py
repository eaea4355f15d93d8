import random

from pyspark.sql.functions import lit

from logsilt.operators.offsets import (
    encode_offset_runs,
    merge_offset_runs,
    offset_sets,
    filter_unseen_offsets,
    compute_start_positions,
)
from tests.logs import in_order, message, make_df


def test_contiguous_offsets_are_run_length_encoded(spark):
    log_df = (
        spark.range(10, 3_000_000)
        .where("id != 2000000")
        .selectExpr("'t' topic", "0L partition_no", "id msg_offset")
    )
    even_runs_df, odd_runs_df = (
        encode_offset_runs(offset_sets(log_df.where(f"msg_offset div 1000 % 2 = {n}")))
        for n in range(2)
    )
    seen_df = merge_offset_runs(
        even_runs_df.union(odd_runs_df).withColumn("entry_no", lit(1))
    )
    # Expect two bitmap words with gaps and four runs of full words, since the range spans three blocks.
    assert seen_df.count() == 6
    incoming_df = make_df(
        spark,
        map(
            message,
            [9, 10, 2**20 - 1, 2**20, 1_999_999, 2_000_000, 2_999_999, 3_000_000],
        ),
    )
    assert in_order(filter_unseen_offsets(incoming_df, seen_df), "msg_offset") == [
        9,
        2_000_000,
        3_000_000,
    ]


def test_start_positions_for_over_a_thousand_consumer_groups(spark):
    rng = random.Random(0)
    offsets = [*range(100, 300), *rng.sample(range(300, 5_000_000), 200)]
    committed_offsets = {f"group{n}": rng.choice(offsets) + n % 2 for n in range(1_001)}
    schema = (
        "consumer_group string, next_offset bigint, topic string, partition_no bigint"
    )
    commits_df = make_df(
        spark, [(*entry, "t", 0) for entry in committed_offsets.items()], schema
    )
    positions = (
        compute_start_positions(make_df(spark, map(message, offsets)), commits_df)
        .where("policy = 'latest'")
        .collect()
    )
    expected_pending = {
        group: sum(offset >= next_offset for offset in offsets)
        for group, next_offset in committed_offsets.items()
    }
    assert {row.consumer_group: row.n_pending for row in positions} == expected_pending
