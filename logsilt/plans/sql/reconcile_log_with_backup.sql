WITH backup AS (
    SELECT topic, partition_no, msg_offset, payload AS stored FROM records WHERE root = 'backup'
),
classed AS (
    SELECT topic, partition_no, msg_offset, CASE
        WHEN coalesce(msg_offset >= committed_count, true) THEN 'pending'
        WHEN count(stored) = 0 THEN 'lost'
        WHEN bool_or(stored != payload) THEN 'altered'
        WHEN count(stored) > 1 THEN 'doubled'
        ELSE 'intact'
    END AS state
    FROM json_messages
    LEFT JOIN (SELECT * FROM counts WHERE consumer_group = 'backup') USING (topic, partition_no)
    LEFT JOIN backup USING (topic, partition_no, msg_offset)
    WHERE topic IN (SELECT topic FROM backup)
    GROUP BY topic, partition_no, msg_offset, committed_count
)
SELECT
    topic, partition_no,
    count(*) FILTER (state = 'pending') AS n_pending,
    count(*) FILTER (state = 'lost') AS n_lost,
    count(*) FILTER (state = 'altered') AS n_altered,
    count(*) FILTER (state = 'doubled') AS n_doubled,
    count(*) FILTER (state = 'intact') AS n_intact,
    min(msg_offset) FILTER (state IN ('lost', 'altered', 'doubled')) AS first_fault
FROM classed
GROUP BY ALL
