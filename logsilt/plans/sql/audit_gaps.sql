SELECT
    root, topic, partition_no,
    lag(msg_offset) OVER shard + 1 AS gap_start,
    msg_offset - 1 AS gap_end,
    msg_offset - lag(msg_offset) OVER shard - 1 AS n_missing,
    lag(path) OVER shard AS path_before,
    path AS path_after
FROM records
WHERE copy_no = 1
WINDOW shard AS (PARTITION BY root, topic, partition_no ORDER BY msg_offset)
QUALIFY n_missing > 0
