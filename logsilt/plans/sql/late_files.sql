SELECT
    root, topic, markers.folder, count(*) AS n_files,
    count(*) FILTER (modified_at > marked_at) AS n_late,
    (sum(size_bytes) FILTER (modified_at > marked_at))::BIGINT AS late_bytes,
    max(epoch_ms(modified_at) - epoch_ms(marked_at)) // 1000 AS max_delay_seconds
FROM markers JOIN files USING (root, topic)
WHERE starts_with(files.folder || '/', markers.folder || '/')
GROUP BY ALL
HAVING n_late > 0
