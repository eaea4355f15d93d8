WITH shards AS (
    SELECT
        unnest((SELECT list(DISTINCT consumer_group) FROM counts)) AS consumer_group,
        topic, partition_no, min(msg_offset) AS low, max(msg_offset) + 1 AS high
    FROM json_messages
    GROUP BY topic, partition_no
),
states AS (
    SELECT *, unnest(['earliest', 'latest']) AS policy, CASE
        WHEN committed_count IS NULL THEN 'new'
        WHEN committed_count < low THEN 'expired'
        WHEN committed_count > high THEN 'ahead'
        ELSE 'resume'
    END AS state
    FROM shards LEFT JOIN counts USING (consumer_group, topic, partition_no)
),
starts AS (
    SELECT *, if(state = 'resume', committed_count, if(policy = 'earliest', low, high)) AS start_offset FROM states
)
SELECT
    consumer_group, topic, partition_no, policy, state, start_offset,
    count(*) FILTER (msg_offset >= start_offset) AS n_pending,
    if(state = 'expired', low - committed_count, 0) AS lost_offsets
FROM starts JOIN json_messages USING (topic, partition_no)
GROUP BY ALL
