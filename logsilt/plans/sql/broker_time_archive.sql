WITH timed AS (
    SELECT *, coalesce(CASE WHEN broker_ms < 1000000000000 THEN broker_ms * 1000 ELSE broker_ms END, 0) AS ms
    FROM messages
    WHERE source NOT IN ('json_log', 'text_log')
)
SELECT
    source, topic, partition_no, strftime(make_timestamp(ms * 1000), 'dt=%Y-%m-%d') AS folder,
    count(*) AS n_messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    sum(size)::BIGINT AS n_bytes
FROM timed
WHERE year(make_timestamp(ms * 1000)) BETWEEN 1 AND 9999
GROUP BY ALL
