SELECT
    path, batch_offset, committed_count, size_bytes,
    ((SELECT now_ms FROM snapshot) - epoch_ms(modified_at)) // 1000 AS age_seconds
FROM files LEFT JOIN (SELECT consumer_group AS root, * FROM counts) USING (root, topic, partition_no)
WHERE committed_count IS NULL OR batch_offset >= committed_count
