WITH ticks AS (
    SELECT *, (SELECT now_ms FROM snapshot) - 3600000 * unnest(range(168)) AS tick_ms
    FROM (SELECT DISTINCT consumer_group, topic FROM counts)
),
counts_then AS (
    SELECT consumer_group, topic, partition_no, tick_ms, max(next_offset) AS committed_count
    FROM ticks JOIN offset_commits USING (consumer_group, topic)
    WHERE epoch_ms(committed_at) <= tick_ms
    GROUP BY ALL
),
waiting AS (
    SELECT consumer_group, topic, partition_no, tick_ms, count(*) AS n, sum(size) AS size
    FROM ticks
    JOIN json_messages USING (topic)
    LEFT JOIN counts_then USING (consumer_group, topic, partition_no, tick_ms)
    WHERE broker_ms <= tick_ms AND msg_offset >= coalesce(committed_count, 0)
    GROUP BY ALL
)
SELECT
    consumer_group, topic, tick_ms,
    coalesce(sum(n), 0)::BIGINT AS n_waiting,
    coalesce(sum(size), 0)::BIGINT AS waiting_bytes,
    coalesce(max(n), 0) AS worst_shard_waiting
FROM ticks LEFT JOIN waiting USING (consumer_group, topic, tick_ms)
GROUP BY ALL
