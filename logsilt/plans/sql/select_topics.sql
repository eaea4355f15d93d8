WITH topics AS (
    SELECT topic, count(DISTINCT partition_no) AS n_shards, count(*) AS n_messages, sum(size)::BIGINT AS n_bytes
    FROM json_messages
    GROUP BY topic
)
SELECT 'filter' AS subscription, * FROM topics WHERE regexp_full_match(topic, 'app\.events|web\..*')
UNION ALL SELECT 'blacklist', * FROM topics WHERE NOT regexp_full_match(topic, 'test\..*|.*\.retry')
UNION ALL SELECT 'list', * FROM topics WHERE topic IN ('billing.charges', 'webhooks', 'no.such.topic')
