WITH versions AS (
    SELECT subject, schema_id, version, version = max(version) OVER (PARTITION BY subject) AS is_latest
    FROM payload_schemas
    WHERE schema_format = 'avro'
),
framed AS (
    SELECT *, topic || '-value' AS subject, TRY_CAST('0x' || hex(payload)[3:10] AS BIGINT) AS schema_id
    FROM messages
    WHERE source = 'avro_log' AND size >= 5 AND hex(payload) LIKE '00%' AND topic NOT IN (SELECT subject FROM versions)
)
SELECT
    topic, schema_id, version, coalesce(is_latest, false) AS is_latest,
    count(*) AS n_messages, count(DISTINCT partition_no) AS n_shards, max(broker_ms) AS last_seen_ms
FROM framed LEFT JOIN versions USING (subject, schema_id)
GROUP BY ALL
