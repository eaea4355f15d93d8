SELECT
    consumer_group, topic, partition_no, committed_count,
    min(epoch_ms(committed_at)) FILTER (next_offset = committed_count) AS reached_ms,
    max(epoch_ms(committed_at)) AS last_commit_ms
FROM offset_commits JOIN counts USING (consumer_group, topic, partition_no)
GROUP BY ALL
