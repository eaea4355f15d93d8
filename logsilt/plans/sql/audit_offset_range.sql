WITH selected AS (
    SELECT *, batch_offset = max(batch_offset) OVER shard AS is_last
    FROM batches
    WHERE batch_offset < 20000000
    WINDOW shard AS (PARTITION BY root, topic, partition_no)
    QUALIFY batch_offset >= coalesce(max(batch_offset) FILTER (batch_offset <= 10000000) OVER shard, 10000000)
)
SELECT
    root, topic, partition_no, min(batch_offset) AS first_batch, max(batch_offset) AS last_batch,
    count(*) AS n_batches, sum(n_records)::BIGINT AS n_records,
    count(*) FILTER (n_records != expected AND NOT is_last) AS bad_batches
FROM selected
GROUP BY ALL
