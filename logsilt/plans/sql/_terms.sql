WITH messages AS (
    SELECT DISTINCT
        source, topic, partition_no, msg_offset, headers,
        coalesce(msg_key, ''::BLOB) AS msg_key,
        coalesce(payload, ''::BLOB) AS payload,
        coalesce(octet_length(payload), 0) AS size,
        epoch_ms(broker_ts) AS broker_ms,
        'offset=' || (msg_offset // 10000000 * 10000000) AS offset_folder
    FROM (
        SELECT 'json_log' AS source, * FROM json_log
        UNION ALL SELECT 'text_log', * FROM text_log
        UNION ALL SELECT 'avro_log', * FROM avro_log
        UNION ALL SELECT 'proto_log', * FROM proto_log
        UNION ALL SELECT 'thrift_log', * FROM thrift_log
        UNION ALL SELECT 'msgpack_log', * FROM msgpack_log
    )
),
json_messages AS (
    SELECT * FROM messages WHERE source = 'json_log'
),
counts AS (
    SELECT consumer_group, topic, partition_no, max(next_offset) AS committed_count
    FROM offset_commits
    GROUP BY ALL
),
data_paths AS (
    SELECT * FROM (
        SELECT
            path, part.root, part.topic, part.folder,
            TRY_CAST(part.g AS BIGINT) AS generation,
            TRY_CAST(part.p AS BIGINT) AS partition_no,
            TRY_CAST(part.b AS BIGINT) AS batch_offset,
            part.extension
        FROM (
            SELECT path, regexp_extract(
                path,
                '^([^/]+)/([^/]+)/([^/]+(?:/[^/]+)*)/(\d+)_(\d+)_(\d+)(?:_[^./]*)?(\.[^./]*|)$',
                ['root', 'topic', 'folder', 'g', 'p', 'b', 'extension']
            ) AS part
            FROM (SELECT path FROM archive_listing UNION SELECT path FROM archive_records)
        )
    )
    WHERE generation IS NOT NULL AND partition_no IS NOT NULL AND batch_offset IS NOT NULL
),
files AS (
    SELECT * FROM archive_listing JOIN data_paths USING (path)
),
markers AS (
    SELECT unnest(regexp_extract(path, '^([^/]+)/([^/]+)/(.+)/_SUCCESS$', ['root', 'topic', 'folder'])),
        modified_at AS marked_at
    FROM archive_listing
    WHERE regexp_full_match(path, '([^/]+/){3,}_SUCCESS')
),
records AS (
    SELECT *, row_number() OVER (PARTITION BY root, topic, partition_no, msg_offset ORDER BY path, record_no) AS copy_no
    FROM archive_records JOIN data_paths USING (path)
),
batches AS (
    SELECT
        root, topic, partition_no, batch_offset, count(DISTINCT path) AS n_files, count(*) AS n_records,
        lead(batch_offset) OVER (PARTITION BY root, topic, partition_no ORDER BY batch_offset)
            - batch_offset AS expected
    FROM records
    GROUP BY root, topic, partition_no, batch_offset
),
snapshot AS (
    SELECT epoch_ms(TIMESTAMP '2024-11-05 06:00:00') AS now_ms
)
