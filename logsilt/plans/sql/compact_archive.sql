WITH completed AS (
    SELECT *, copy_no = min(copy_no) OVER (PARTITION BY topic, folder, partition_no, msg_offset) AS is_kept
    FROM records SEMI JOIN markers USING (root, topic, folder)
    WHERE root = 'daily'
)
SELECT
    printf('daily/%s/%s/3_%d_%020d.parquet', topic, folder, partition_no, min(batch_offset)) AS path,
    count(DISTINCT completed.path) AS n_old_files,
    count(*) FILTER (NOT is_kept) AS n_dropped,
    count(*) FILTER (is_kept) AS n_records,
    (sum(octet_length(payload)) FILTER (is_kept))::BIGINT AS n_bytes
FROM completed
GROUP BY topic, folder, partition_no
